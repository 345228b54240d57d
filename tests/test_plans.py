"""Physical plans keep the properties the jobs rely on at scale."""

from tessera import catalog
from tessera.operators.store import StoreState, widen_cells
from tessera.sources.tables import JobTables


import pytest


@pytest.fixture(autouse=True)
def full_metadata(spark):
    """Print scan metadata (such as pushed filters) without truncation."""
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_store_state_reads_key_columns_and_combines_before_every_shuffle(spark, sf01):
    t = JobTables(spark, sf01)
    p = plan(StoreState(t.job_specs, t.chunk_log, t.saved_cells).wave_contents())
    scans = [line for line in p.splitlines() if "saved_cells" in line and "FileScan" in line]
    assert scans and all("value" not in line.split("ReadSchema")[-1] for line in scans)
    lines = [line.strip(" +-:") for line in p.splitlines()]
    exchanges = [i for i, line in enumerate(lines) if line.startswith("Exchange hashpartitioning")]
    assert len(exchanges) == 3
    # Each shuffle is fed by a map-side partial aggregate, so neither copies
    # of a cell nor the positions of one large chunk reach a single task.
    for i in exchanges:
        assert lines[i + 1].startswith("HashAggregate") and "partial_" in lines[i + 1]


def test_one_job_filters_reach_the_scans(spark, sf01):
    p = plan(catalog.merge_chunks(spark, sf01))
    assert "EqualTo(job_key,77dd1a55882ecaeb)" in p
    p = plan(catalog.select_rows(spark, sf01))
    assert "GreaterThanOrEqual(row_pos,20)" in p and "LessThan(row_pos,60)" in p
    assert "EqualTo(split,train)" in p


def test_reports_stay_in_the_jvm(spark, sf01):
    for name in ("clean_raw_log", "read_chunks", "pending_cells", "job_progress", "render_with_template", "source_cell_profile"):
        p = plan(getattr(catalog, name)(spark, sf01))
        assert "Python" not in p and "ArrowEval" not in p, name


def test_translation_has_one_python_stage(spark, sf01):
    p = plan(catalog.translate_columns(spark, sf01))
    assert p.count("MapInArrow") == 1
    assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_pivot_of_current_cells_shuffles_by_row_after_combining(spark, sf01):
    t = JobTables(spark, sf01)
    state = StoreState(t.job_specs, t.chunk_log, t.saved_cells)
    p = plan(widen_cells(state.current_cells(), ["problem", "solution"], "German"))
    lines = [line.strip(" +-:") for line in p.splitlines()]
    top = next(i for i, line in enumerate(lines) if line.startswith("Exchange"))
    # The topmost shuffle is by row, not by chunk, and copies of a cell are
    # already combined on the map side.
    assert lines[top].startswith("Exchange hashpartitioning(job_key") and "row_pos" in lines[top]
    assert "Aggregate(key" in lines[top + 1] and "partial_first" in lines[top + 1]


def test_source_rows_are_not_shuffled_by_split(spark, sf01):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    try:
        for name in ("pending_cells", "job_progress"):
            p = plan(getattr(catalog, name)(spark, sf01))
            assert "hashpartitioning(dataset" not in p, name
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_a_run_moves_texts_only_to_spread_and_to_order_them(spark, work):
    """Neither the job's description nor its list of done chunks makes the merge shuffle texts."""
    from tessera.backends import DryRunBackend
    from tessera.operators.store import Store
    from tessera.plans import translate as TR
    from tests.test_pipeline import make_tables

    t = make_tables(spark, f"{work}/tables")
    result = TR.run_job(t, TR.JobSpec.from_row(t.job_specs.first()), Store(spark, f"{work}/store"), DryRunBackend()).result
    assert [r["row_pos"] for r in result.collect()] == list(range(45))
    p = plan(result).split("== Initial Plan ==")[0]
    shuffles = [line for line in p.splitlines() if " Exchange " in line]
    assert len(shuffles) == 1 and "rangepartitioning(row_pos" in shuffles[0]
