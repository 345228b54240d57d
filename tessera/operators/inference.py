"""Model inference over a DataFrame: one `mapInArrow` stage for every prompt column.

Prompts are built by Catalyst before this stage; a null prompt means "do not
call the model" (null, empty or failing cells).  The worker loads the backend
lazily on the first prompt it must send, so a partition with nothing to send
loads no model.  An Arrow batch is answered in parts of a few megabytes of
prompts, so a worker's memory depends neither on the number of cells nor on
their length.  Prompts of one part are sorted by length and sent in model
batches of the job's batch size, which keeps padding low on a GPU.

Outputs per prompt column: the raw model text, an error message (the budget
check or the backend's exception) and whether a model call was made for it.

Inference is costly and may not be repeatable, so callers must materialize
this stage's output once (written to storage) before deriving anything else
from it; Spark would otherwise evaluate it again for every action.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tessera.backends import Backend
from tessera.operators.tokens import Tokenizer
from tessera.session import ship_package


# Prompts, in bytes, that a worker holds as Python text at a time, apart from the last one.
PART_BYTES = 2 << 20


@dataclass(frozen=True)
class PromptColumn:
    """One prompt column to send and the three columns it produces."""

    prompt: str
    raw: str
    error: str
    called: str


def _send(model, prompts: list[str], max_length: int) -> tuple[list, list]:
    """Generate a batch; if it raises, retry each prompt alone."""
    try:
        outs = model.generate(prompts, max_length)
        if len(outs) != len(prompts):
            raise RuntimeError("backend returned a different number of outputs than prompts")
        return list(outs), [None] * len(prompts)
    except Exception:
        if len(prompts) == 1:
            raise
    raws, errs = [], []
    for p in prompts:
        try:
            raws.append(model.generate([p], max_length)[0])
            errs.append(None)
        except Exception as e:
            raws.append(None)
            errs.append(f"{type(e).__name__}: {e}")
    return raws, errs


def _parts(rb: pa.RecordBatch, prompts: list[str]) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive parts of about PART_BYTES of prompts; a longer prompt is not cut."""
    sizes = sum(pc.fill_null(pc.binary_length(rb.column(name)), 0).to_numpy(zero_copy_only=False).astype("int64") for name in prompts)
    part = np.cumsum(sizes) // PART_BYTES
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), rb.num_rows]
    for start, end in zip(starts, starts[1:]):
        yield rb.slice(start, end - start)


def _worker(backend: Backend, columns: list[PromptColumn], max_length_col: str, batch_size_col: str, tokenizer: Tokenizer | None, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = None
        tok = tokenizer.loaded() if tokenizer is not None else None
        for rb in (part for batch in batches for part in _parts(batch, [c.prompt for c in columns])):
            n = rb.num_rows
            max_lengths = rb.column(max_length_col).to_pylist()
            batch_sizes = rb.column(batch_size_col).to_pylist()
            arrays = [rb.column(name) for name in keep]
            names = list(keep)
            for column in columns:
                prompts = rb.column(column.prompt).to_pylist()
                raws: list = [None] * n
                errs: list = [None] * n
                called = [False] * n
                todo = [i for i in range(n) if prompts[i] is not None]
                if tok is not None and todo:
                    counts = tok.count([prompts[i] for i in todo])
                    ok = []
                    for i, k in zip(todo, counts):
                        if k >= int(max_lengths[i]):
                            errs[i] = f"prompt has {k} tokens; the limit of {max_lengths[i]} leaves no room to generate"
                        else:
                            ok.append(i)
                    todo = ok
                # Similar lengths together; one model call per batch.
                todo.sort(key=lambda i: (max_lengths[i], batch_sizes[i], len(prompts[i])))
                start = 0
                while start < len(todo):
                    ml, bs = max_lengths[todo[start]], max(1, int(batch_sizes[todo[start]] or 1))
                    group = [todo[start]]
                    while (
                        len(group) < bs
                        and start + len(group) < len(todo)
                        and max_lengths[todo[start + len(group)]] == ml
                        and batch_sizes[todo[start + len(group)]] == batch_sizes[todo[start]]
                    ):
                        group.append(todo[start + len(group)])
                    start += len(group)
                    if model is None:
                        model = backend.loaded()
                    try:
                        outs, fails = _send(model, [prompts[i] for i in group], int(ml))
                    except Exception as e:
                        outs, fails = [None], [f"{type(e).__name__}: {e}"]
                    for i, o, f in zip(group, outs, fails):
                        raws[i], errs[i], called[i] = o, f, True
                arrays += [pa.array(raws, pa.string()), pa.array(errs, pa.string()), pa.array(called, pa.bool_())]
                names += [column.raw, column.error, column.called]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return run


def generate(
    df: DataFrame,
    columns: list[PromptColumn],
    backend: Backend,
    max_length_col: str,
    batch_size_col: str,
    tokenizer: Tokenizer | None = None,
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """Call the backend once per non-null prompt of each prompt column.

    `max_length_col` and `batch_size_col` name per-row settings, so one stage
    can serve rows of many jobs.  Columns in `drop` are not passed back.
    """
    ship_package(df.sparkSession)
    keep = [f.name for f in df.schema.fields if f.name not in drop]
    fields = [df.schema[name] for name in keep]
    for column in columns:
        fields += [
            StructField(column.raw, StringType(), True),
            StructField(column.error, StringType(), True),
            StructField(column.called, BooleanType(), False),
        ]
    return df.mapInArrow(_worker(backend, columns, max_length_col, batch_size_col, tokenizer, keep), StructType(fields))
