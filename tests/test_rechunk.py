"""Recovering unrecorded chunks, changing the chunk size, and numbered files, on a small made-up split."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.backends import DryRunBackend
from tessera.operators.jobs import JobError
from tessera.operators.store import Store
from tessera.plans import translate as TR
from tessera.plans.rechunk import rechunk_job, recover_unrecorded_chunks
from tests.test_pipeline import expected_output, make_tables


def first_job(t):
    return TR.JobSpec.from_row(t.job_specs.first())


def test_whole_unrecorded_chunks_are_recorded_once(spark, work):
    empty = ("qa", "default", "train", 45, "", None, None, 1, ["x"], None)
    t = make_tables(spark, f"{work}/tables", extra_rows=[empty])
    job = first_job(t)
    full = Store(spark, f"{work}/full")
    expected = TR.run_job(t, job, full, DryRunBackend()).result.collect()
    # The run stopped before it recorded anything; chunk 1 had lost a cell, and chunk 0 was written again later.
    store = Store(spark, f"{work}/store")
    cells = full.cells().where("not (row_pos = 25 and column_name = 'problem')")
    store.write_cells(cells)
    store.write_cells(cells.where("chunk_id = 0").withColumn("wave", F.lit(3).cast("long")))
    found = {tuple(r) for r in recover_unrecorded_chunks(t, store).select("chunk_id", "wave", "n_rows", "status", "calls_spared").collect()}
    assert found == {(0, 3, 20, "saved", 40), (2, 0, 6, "saved", 10)}
    assert recover_unrecorded_chunks(t, store).count() == 0
    merged = TR.run_job(t, job, store, None, compute=False).result.collect()
    assert merged == [r for r in expected if r["chunk_id"] != 1]


def test_a_new_chunk_size_keeps_finished_rows(spark, work):
    t = make_tables(spark, f"{work}/tables")
    job, store = first_job(t), Store(spark, f"{work}/store")
    TR.run_job(t, job, store, DryRunBackend(fail_on=["question 25"]))
    saved = store.cells().count()
    # Only rows 20 to 39 are not finished; a backend that fails on any other proves that they are not sent.
    others = DryRunBackend(fail_on=[f'"question {i}"' for i in (*range(20), *range(40, 45))])
    rows = rechunk_job(t, job, 8, store, others).collect()
    assert [(r["row_pos"], r["chunk_id"], r["reused"]) for r in rows] == [(i, i // 8, not 20 <= i < 40) for i in range(45)]
    assert all(r["problem_German"] == expected_output(f"question {r['row_pos']}") for r in rows)
    assert store.cells().count() == saved + 90
    again = rechunk_job(t, job, 8, store, DryRunBackend(fail_on=["question", "answer"])).collect()
    assert again == rows and store.cells().count() == saved + 90
    # The old size still has its own chunks, and neither merge sees the other's.
    assert TR.job_state(t, store, job).done_chunks().count() == 2
