"""Dataset files on storage: split layouts, formats, snapshots and shards."""

import os

import pyarrow as pa
import pytest
from tessera.sources.shards import read_saved_shards

DATASET = "quillmath/olympiad-steps"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_arrow_stream_shards(spark, work):
    folder = os.path.join(work, "shards")
    os.makedirs(folder)
    for i in range(3):
        table = pa.table({"id": pa.array([i * 10 + k for k in range(4)], pa.int64()), "text": [f"t{i}{k}" for k in range(4)]})
        with pa.OSFile(os.path.join(folder, f"data-{i:05d}-of-00003.arrow"), "wb") as sink:
            with pa.ipc.new_stream(sink, table.schema) as w:
                w.write_table(table)
    with open(os.path.join(folder, "data-00009-of-00003.arrow"), "wb") as f:
        f.write(b"made-up corrupt shard for the test")
    df = read_saved_shards(spark, folder, ignore_corrupt=True)
    assert sorted(r.id for r in df.collect()) == [i * 10 + k for i in range(3) for k in range(4)]
