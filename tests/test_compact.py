"""Compacting a store keeps every merged result and frees no wave number."""

from pyspark.sql import functions as F

from tessera import catalog
from tessera.operators.store import Store, StoreState
from tessera.plans.compact import compact_store
from tessera.sources.tables import JobTables


def test_merged_cells_survive_and_a_second_pass_drops_nothing(spark, sf01, work):
    t = JobTables(spark, sf01)
    old = Store(spark, f"{work}/old", t.saved_cells, t.chunk_log)
    new = Store(spark, f"{work}/new")
    report = catalog.compact_store(spark, sf01, new.root)
    assert report.agg(F.sum("n_cells")).first()[0] == t.saved_cells.count()
    before = StoreState(t.job_specs, old.manifest(), old.cells()).current_cells()
    after = StoreState(t.job_specs, new.manifest(), new.cells()).current_cells()
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
    assert new.cells().exceptAll(before).isEmpty()
    for job in (catalog.EXAMPLE_JOB, catalog.EXAMPLE_HARD_JOB):
        assert new.next_wave(job) == old.next_wave(job)
    again = compact_store(t.job_specs, new, Store(spark, f"{work}/again"))
    assert {r.outcome for r in again.collect()} == {"kept"}
