"""Chunk bounds, dense numbering and range selection on hand-made splits."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.operators import chunks as C
from tessera.operators.jobs import JobError, JobSpec

SCHEMA = "dataset string, config string, split string, row_pos long, problem string, added_at timestamp_ntz"


def job(chunk_size=20, start=0):
    return JobSpec("k", "d", "default", "train", ("problem",), "English", "German", chunk_size, start)


def rows(spark, n, partitions=3):
    base = dt.datetime(2026, 1, 1)
    data = [("d", "default", "train", i, f"p{i}", base + dt.timedelta(seconds=(i * 7) % 11)) for i in range(n)]
    return spark.createDataFrame(data, SCHEMA).repartition(partitions)


@pytest.mark.parametrize(
    "n,size,start,ranges",
    [
        (0, 20, 0, []),
        (1, 20, 0, [(0, 1)]),
        (40, 20, 0, [(0, 20), (20, 40)]),
        (45, 20, 0, [(0, 20), (20, 40), (40, 45)]),
        (45, 20, 2, [(40, 45)]),
        (45, 20, 3, []),
    ],
)
def test_chunk_bounds(spark, n, size, start, ranges):
    plan = C.plan_chunks(rows(spark, n), job(size)).orderBy("chunk_id").collect()
    computed = [(r.start_pos, r.end_pos) for r in plan if r.chunk_id >= start]
    assert computed == ranges
    pending = C.resume_from(rows(spark, n), job(size, start)).count()
    assert pending == sum(e - s for s, e in ranges)


def test_plan_names_and_bad_sizes(spark):
    plan = C.plan_chunks(rows(spark, 45), job()).orderBy("chunk_id").collect()
    assert [r.name for r in plan] == ["chunk_00000", "chunk_00001", "chunk_00002"]
    with pytest.raises(JobError):
        C.plan_chunks(rows(spark, 5), job(0))
    with pytest.raises(JobError):
        C.resume_from(rows(spark, 5), job(20, -1))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=0, max_size=60, unique=True), st.integers(1, 7))
def test_number_rows_is_dense_and_ordered(spark, keys, partitions):
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(partitions)
    got = C.number_rows(df, ["k"], partitions=partitions).collect()
    assert sorted((r.position, r.k) for r in got) == list(enumerate(sorted(keys)))


def test_assign_chunks_by_time_ties_by_row_pos(spark):
    df = rows(spark, 45)
    got = {r.row_pos: (r.position, r.chunk_id) for r in C.assign_chunks(df, job(), "added_at").collect()}
    expected = sorted(((dt.datetime(2026, 1, 1) + dt.timedelta(seconds=(i * 7) % 11), i) for i in range(45)))
    assert {i: (p, p // 20) for p, (_, i) in enumerate(expected)} == got


def test_select_rows_half_open(spark):
    got = [r.row_pos for r in C.select_rows(rows(spark, 45), job(), 20, 25).orderBy("row_pos").collect()]
    assert got == [20, 21, 22, 23, 24]
    assert C.select_rows(rows(spark, 45), job(), 30, 30).count() == 0


def test_number_rows_dense_past_the_sample_size(spark, data_root):
    """Large enough that range bounds come from a sample, not from every row."""
    from pyspark.sql import functions as F

    li = spark.read.parquet(f"{data_root}/sf0.1/lineitem.parquet").select("l_orderkey", "l_linenumber")
    got = C.number_rows(li, ["l_orderkey", "l_linenumber"], partitions=16)
    stats = got.agg(F.count("*"), F.count_distinct("position"), F.min("position"), F.max("position")).first()
    n = li.count()
    assert tuple(stats) == (n, n, 0, n - 1)
    keyed = got.select("position", F.struct("l_orderkey", "l_linenumber").alias("k"))
    w = keyed.alias("a").join(keyed.alias("b"), F.col("b.position") == F.col("a.position") + 1)
    # The synthetic keys may repeat, so only a strict decrease is wrong.
    assert w.where(F.col("a.k") > F.col("b.k")).count() == 0
