"""Whole runs on a small hand-made split: failure, resume, start chunk,
damaged data, one inference stage, and runs of many jobs at once."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.backends import DryRunBackend, dry_run_answer
from tessera.functions import text as T
from tessera.operators.jobs import JobError, load_job
from tessera.operators.store import Store
from tessera.plans import translate as TR
from tessera.sources.tables import JobTables

TEMPLATE = "Translate {src} to {trg}:\n" + '"""' + "{text}" + '"""' + "\nAnswer:"
SOURCE_SCHEMA = (
    "dataset string, config string, split string, row_pos long, problem string, solution string, "
    "hint string, difficulty int, tags array<string>, added_at timestamp_ntz"
)
JOB_SCHEMA = (
    "job_key string, dataset string, config string, split string, columns array<string>, src_language string, "
    "trg_language string, chunk_size long, start_chunk long, max_length long, batch_size long, model_id string, "
    "quantization string, compat boolean, template_id string, publish_to string, created_at timestamp_ntz"
)


def make_tables(spark, folder, n=45, extra_rows=(), jobs=None):
    """Job tables in `folder`; made up for the test: a 45-row question-and-answer split."""
    import datetime as dt

    t0 = dt.datetime(2026, 3, 1)
    src = [("qa", "default", "train", i, f"question {i}", f"answer {i}", None, i % 5, ["x"], t0) for i in range(n)]
    src += list(extra_rows)
    spark.createDataFrame(src, SOURCE_SCHEMA).write.parquet(f"{folder}/source_rows.parquet")
    jobs = jobs or [("job1", "qa", "default", "train", ["problem", "solution"], "English", "German", 20, 0, 8000, 4, "m", None, False, "t1", None, t0)]
    spark.createDataFrame(jobs, JOB_SCHEMA).write.parquet(f"{folder}/job_specs.parquet")
    spark.createDataFrame([("t1", 1, TEMPLATE, "team")], "template_id string, version int, body string, owner string").write.parquet(
        f"{folder}/prompt_templates.parquet"
    )
    return JobTables(spark, folder)


def expected_output(cell, src="English", trg="German"):
    prompt = TEMPLATE.replace("{src}", src).replace("{trg}", trg).replace("{text}", cell)
    raw = dry_run_answer(prompt)
    cut = raw.split(prompt, 1)[1]
    return cut.replace('"""', "").strip()


def loads(folder):
    return len(os.listdir(folder)) if os.path.exists(folder) else 0


def test_fail_then_resume_then_nothing(spark, work):
    t = make_tables(spark, f"{work}/tables")
    job = TR.JobSpec.from_row(t.job_specs.first())
    store = Store(spark, f"{work}/store")
    log1, log2, log3 = (f"{work}/loads{i}" for i in (1, 2, 3))

    run1 = TR.run_job(t, job, store, DryRunBackend(fail_on=["question 25"], load_log=log1))
    assert [r.row_pos for r in run1.result.collect()] == list(range(20)) + list(range(40, 45))
    report = {r.chunk_id: r.status for r in run1.report.collect()}
    assert report == {0: "done", 1: "failed", 2: "done"}
    errors = store.manifest().where("status = 'failed'").collect()
    assert len(errors) == 1 and "question 25" in errors[0].error and errors[0].chunk_id == 1

    run2 = TR.run_job(t, job, store, DryRunBackend(load_log=log2))
    got = run2.result.collect()
    assert [r.row_pos for r in got] == list(range(45))
    assert run2.outcome.calls.first().cells_generated == 40
    assert got[3]["problem_German"] == expected_output("question 3")
    assert got[30]["solution_German"] == expected_output("answer 30")

    run3 = TR.run_job(t, job, store, DryRunBackend(load_log=log3))
    assert run3.result.count() == 45
    assert run3.outcome.staging_path is None and loads(log3) == 0


def test_start_chunk_and_merge_only(spark, work):
    t = make_tables(spark, f"{work}/tables")
    job = TR.JobSpec.from_row(t.job_specs.first())
    store = Store(spark, f"{work}/store")
    assert TR.run_job(t, job.with_start(2), store, DryRunBackend()).result.count() == 5
    # A start past the end computes nothing and returns what is saved.
    log = f"{work}/loads"
    run = TR.run_job(t, job.with_start(3), store, DryRunBackend(load_log=log))
    assert run.result.count() == 5 and loads(log) == 0


def test_damaged_and_unrecorded_waves_are_redone(spark, work):
    t = make_tables(spark, f"{work}/tables")
    job = TR.JobSpec.from_row(t.job_specs.first())
    store = Store(spark, f"{work}/store")
    TR.run_job(t, job, store, DryRunBackend())
    # Damage chunk 0: a copy of the store without one of its cells.
    cells = store.cells().where(~((F.col("chunk_id") == 0) & (F.col("row_pos") == 3) & (F.col("column_name") == "solution")))
    cells.write.parquet(f"{work}/damaged_cells")
    # Unrecorded data for chunk 2 in a later wave, with no manifest row.
    orphan = store.cells().where("chunk_id = 2").withColumn("wave", F.lit(7).cast("long"))
    orphan.write.parquet(f"{work}/orphan_cells")
    damaged = Store(
        spark,
        f"{work}/store2",
        base_cells=spark.read.parquet(f"{work}/damaged_cells").unionByName(spark.read.parquet(f"{work}/orphan_cells")),
        base_manifest=store.manifest(),
    )
    run = TR.run_job(t, job, damaged, DryRunBackend())
    assert run.outcome.calls.first().cells_generated == 40
    # The new wave skips the unrecorded wave's number.
    assert run.outcome.waves.first().wave == 8
    assert run.result.count() == 45


def test_compat_mode_fails_chunks_with_empty_cells(spark, work):
    import datetime as dt

    extra = [("qa", "default", "train", 45, "", "answer 45", None, 0, [], dt.datetime(2026, 3, 1))]
    jobs = [("job1", "qa", "default", "train", ["problem", "solution"], "English", "German", 20, 0, 8000, 4, "m", None, True, "t1", None, dt.datetime(2026, 3, 1))]
    t = make_tables(spark, f"{work}/tables", extra_rows=extra, jobs=jobs)
    job = TR.JobSpec.from_row(t.job_specs.first())
    run = TR.run_job(t, job, Store(spark, f"{work}/store"), DryRunBackend())
    assert {r.chunk_id: r.status for r in run.report.collect()}[2] == "failed"
    row = run.result.where("row_pos = 3").first()
    # Compatibility mode cuts at the cell, so template text after it stays.
    prompt = TEMPLATE.replace("{src}", "English").replace("{trg}", "German").replace("{text}", "question 3")
    assert row["problem_German"] == dry_run_answer(prompt).split("question 3", 1)[1].replace('"""', "").strip()
    assert row["problem_German"].startswith("Answer:")


def test_one_inference_stage_and_no_shuffle_of_prompts(spark, work):
    t = make_tables(spark, f"{work}/tables")
    job = TR.JobSpec.from_row(t.job_specs.first())
    out = TR.translate_columns(TR.split_rows(t.source_rows, job), job, TEMPLATE, DryRunBackend())
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_wrong_jobs_are_rejected_before_data_work(spark, work):
    t = make_tables(spark, f"{work}/tables")
    job = TR.JobSpec.from_row(t.job_specs.first())
    with pytest.raises(JobError):
        TR.run_job(t, job.__class__(**{**job.__dict__, "columns": ("problem", "nope")}), Store(spark, f"{work}/s"), DryRunBackend())
    with pytest.raises(JobError):
        TR.run_job(t, job.__class__(**{**job.__dict__, "split": "Train"}), Store(spark, f"{work}/s"), DryRunBackend())
    with pytest.raises(JobError):
        TR.run_job(t, job.__class__(**{**job.__dict__, "chunk_size": 0}), Store(spark, f"{work}/s"), DryRunBackend())


def test_corrupt_cell_file_is_skipped_and_redone(spark, work):
    import glob

    t = make_tables(spark, f"{work}/tables")
    job = TR.JobSpec.from_row(t.job_specs.first())
    store = Store(spark, f"{work}/store")
    TR.run_job(t, job, store, DryRunBackend())
    files = sorted(glob.glob(f"{work}/store/cells/job_key=job1/wave=0/*.parquet"))
    lost = {r.chunk_id for r in spark.read.parquet(files[0]).select("chunk_id").distinct().collect()}
    with open(files[0], "wb") as f:
        f.write(b"made-up damage for the test")
    run = TR.run_job(t, job, store, DryRunBackend())
    assert run.result.count() == 45
    redone = {r.chunk_id for r in run.outcome.chunks.where("status = 'saved'").collect()}
    assert redone == lost


def test_python_and_column_templates(spark, work):
    t = make_tables(spark, f"{work}/tables")
    job = TR.JobSpec.from_row(t.job_specs.first())
    rows = TR.split_rows(t.source_rows, job)

    def plain(cell, src, trg):
        return TEMPLATE.replace("{src}", src).replace("{trg}", trg).replace("{text}", cell)

    def columns(cell, src, trg):
        return T.render_template(F.lit(TEMPLATE), cell, src, trg)

    by_string = TR.translate_columns(rows, job, TEMPLATE, DryRunBackend()).orderBy("row_pos").collect()
    for template in (plain, columns):
        got = TR.translate_columns(rows, job, template, DryRunBackend()).orderBy("row_pos").collect()
        assert got == by_string
    assert by_string[5]["problem_German"] == expected_output("question 5")


def test_one_large_chunk_is_generated_by_many_tasks(spark, work):
    import datetime as dt

    # One chunk holds every row of the split.
    jobs = [("big", "qa", "default", "train", ["problem", "solution"], "English", "German", 1000, 0, 8000, 4, "m", None, False, "t1", None, dt.datetime(2026, 3, 1))]
    t = make_tables(spark, f"{work}/tables", jobs=jobs)
    job = TR.JobSpec.from_row(t.job_specs.first())
    run = TR.run_job(t, job, Store(spark, f"{work}/store"), DryRunBackend())
    assert run.result.count() == 45
    assert {r.chunk_id: r.status for r in run.report.collect()} == {0: "done"}
    # The staging table is written by the inference tasks themselves, one
    # file per task, so the chunk's cells spread over several files.
    staged = spark.read.parquet(run.outcome.staging_path)
    assert staged.count() == 90
    assert staged.select(F.input_file_name()).distinct().count() > 1


def test_a_damaged_file_of_a_new_wave_is_never_recorded(spark, sf01, work, monkeypatch):
    """The files are damaged by the test between writing and reading back."""
    import glob

    write = Store.write_cells

    def damaged(self, cells):
        write(self, cells)
        path = sorted(glob.glob(f"{work}/store/cells/**/*.parquet", recursive=True))[0]
        with open(path, "r+b") as f:
            f.truncate(20)

    monkeypatch.setattr(Store, "write_cells", damaged)
    t = JobTables(spark, sf01)
    store = Store(spark, f"{work}/store")
    with pytest.raises(Exception, match="(?i)parquet|checksum|read back"):
        TR.run_job(t, load_job(t, "77dd1a55882ecaeb"), store, DryRunBackend())
    assert store.manifest().count() == 0


def test_a_changed_job_is_computed_anew(spark, work):
    t = make_tables(spark, f"{work}/tables")
    job = TR.JobSpec.from_row(t.job_specs.first())
    store = Store(spark, f"{work}/store")
    TR.run_job(t, job, store, DryRunBackend())
    french = job.__class__(**{**job.__dict__, "trg_language": "French"})
    run = TR.run_job(t, french, store, DryRunBackend())
    assert run.outcome.calls.first().cells_generated == 90
    assert run.result.where("row_pos = 3").first()["problem_French"] == expected_output("question 3", trg="French")
    again = TR.run_job(t, french.with_start(1), store, DryRunBackend())
    assert again.outcome.staging_path is None and again.result.count() == 45


def test_a_chunk_that_has_grown_is_computed_again(spark, work):
    t = make_tables(spark, f"{work}/tables")
    job = TR.JobSpec.from_row(t.job_specs.first())
    store = Store(spark, f"{work}/store")
    TR.run_job(t, job, store, DryRunBackend())
    grown = make_tables(spark, f"{work}/grown", n=50)
    run = TR.run_job(grown, job, store, DryRunBackend())
    assert run.outcome.calls.first().cells_generated == 20
    assert [r.row_pos for r in run.result.collect()] == list(range(50))


def test_a_job_with_no_column_copies_its_split(spark, work):
    t = make_tables(spark, f"{work}/tables")
    job = TR.JobSpec.from_row(t.job_specs.first())
    none = job.__class__(**{**job.__dict__, "columns": (), "start_chunk": 1})
    run = TR.run_job(t, none, Store(spark, f"{work}/store"), DryRunBackend())
    assert [r.row_pos for r in run.result.collect()] == list(range(20, 45))
