"""The inference stage answers large batches within bounded memory."""

import pyarrow as pa

from tessera.backends import CallableBackend
from tessera.operators import inference


def test_a_batch_is_answered_in_parts_of_bounded_size():
    size = inference.PART_BYTES // 4
    prompts = ["a" * size, None, "b" * size, "c" * 3 * inference.PART_BYTES, "", *["d" * size] * 9]
    n = len(prompts)
    batch = pa.RecordBatch.from_pydict({"id": list(range(n)), "p": prompts, "max": [8000] * n, "size": [4] * n})
    backend = CallableBackend(lambda p, _: p[:1] + "!", "first-letter")
    run = inference._worker(backend, [inference.PromptColumn("p", "raw", "err", "called")], "max", "size", None, ["id"])
    parts = list(run(iter([batch, batch.slice(0, 0)])))
    rows = [r for part in parts for r in part.to_pylist()]
    assert [(r["id"], r["raw"]) for r in rows] == [(i, None if p is None else p[:1] + "!") for i, p in enumerate(prompts)]
    sent = [[len(prompts[r["id"]] or "") for r in part.to_pylist()] for part in parts]
    assert all(sum(part) - max(part, default=0) <= inference.PART_BYTES for part in sent)
