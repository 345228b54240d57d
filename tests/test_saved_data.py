"""Saved datasets and chunk folders: reading them, and going on from them."""

import datetime as dt
import json
import os

import pyarrow as pa
import pytest

from tessera.backends import DryRunBackend
from tessera.operators.store import Store
from tessera.plans import translate as TR
from tessera.plans.takeover import resume_chunk_folder
from tessera.sources.saved import read_saved_dataset
from tests.test_pipeline import expected_output, make_tables


def save(path, table):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with pa.ipc.new_stream(path, table.schema) as out:
        out.write_table(table, max_chunksize=2)


def table(numbers):
    return pa.table(
        {
            "text": pa.array([None if n % 4 == 3 else f"t{n}" for n in numbers], pa.string()),
            "tags": pa.array([[] if n % 2 else None for n in numbers], pa.list_(pa.string())),
            "at": pa.array([dt.datetime(2026, 3, 1, 2, 3, 4, n) for n in numbers], pa.timestamp("us")),
            "meta": pa.array([{"a": None if n % 3 else n} for n in numbers], pa.struct([("a", pa.int32())])),
        }
    )


@pytest.fixture()
def dataset(work):
    # Eleven files, so that their order by name and by number differs without padding.
    for i in range(11):
        save(f"{work}/d/train/data-{i:05d}-of-00011.arrow", table(range(i * 5, i * 5 + (5 if i < 10 else 2))))
    save(f"{work}/d/a b%/data-00000-of-00001.arrow", table(range(3)))
    with open(f"{work}/d/dataset_dict.json", "w") as file:
        json.dump({"splits": ["train", "a b%"]}, file)
    return f"{work}/d"


def test_positions_run_across_files(spark, dataset):
    back = read_saved_dataset(spark, dataset)
    assert back.schema["at"].dataType.simpleString() == "timestamp_ntz"
    rows = {(r["split"], r["position"]): r for r in back.collect()}
    assert sorted(rows) == [*[("a b%", i) for i in range(3)], *[("train", i) for i in range(52)]]
    for (_, n), r in rows.items():
        assert r["text"] == (None if n % 4 == 3 else f"t{n}")
        assert r["tags"] == ([] if n % 2 else None)
        assert r["at"] == dt.datetime(2026, 3, 1, 2, 3, 4, n)
        assert r["meta"]["a"] == (None if n % 3 else n)


def test_only_the_chosen_split_is_read(spark, dataset):
    with open(f"{dataset}/train/data-00000-of-00011.arrow", "wb") as file:
        file.write(b"broken")
    assert read_saved_dataset(spark, f"file:{dataset}", "a b%").count() == 3
    with pytest.raises(Exception, match="(?i)arrow|ipc|schema|stream|message"):
        read_saved_dataset(spark, dataset)


def chunk(work, number, rows):
    at = range(number * 20, number * 20 + rows)
    columns = {"problem": [f"question {i}" for i in at], "problem_German": [f"kept {i}" for i in at], "solution_German": [None if i % 7 == 0 else "x" for i in at]}
    save(f"{work}/chunks/chunk_{number:05d}/data-00000-of-00001.arrow", pa.table({k: pa.array(v, pa.string()) for k, v in columns.items()}))


def test_a_chunk_folder_is_taken_over_once(spark, work):
    t = make_tables(spark, f"{work}/tables")
    job = TR.JobSpec.from_row(t.job_specs.first())
    chunk(work, 0, 20)
    chunk(work, 1, 20)
    path = f"{work}/chunks/chunk_00001/data-00000-of-00001.arrow"
    os.truncate(path, os.path.getsize(path) // 2)
    store = Store(spark, f"{work}/store")
    run, taken = resume_chunk_folder(t, job, store, f"{work}/chunks", DryRunBackend())
    assert {r["chunk_id"]: r["status"] for r in taken.collect()} == {0: "saved", 1: "failed"}
    assert run.outcome.calls.first()["cells_generated"] == 50
    got = run.result.collect()
    assert [r["row_pos"] for r in got] == list(range(45))
    assert [r["problem_German"] for r in got[:20]] == [f"kept {i}" for i in range(20)]
    assert got[14]["solution_German"] is None and got[25]["problem_German"] == expected_output("question 25")

    again, taken = resume_chunk_folder(t, job, store, f"{work}/chunks", DryRunBackend())
    assert taken.count() == 0 and again.outcome.staging_path is None
    assert again.result.collect() == got


def test_chunks_above_five_digits_follow_by_number(spark, work):
    from tessera.sources.saved import chunk_folders

    for name in ("chunk_100000", "chunk_99999", "chunk_00002", "other"):
        os.makedirs(f"{work}/chunks/{name}")
    assert chunk_folders(f"{work}/chunks") == [(2, "chunk_00002"), (99999, "chunk_99999"), (100000, "chunk_100000")]
