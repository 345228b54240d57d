"""Streams over the sample tables, delivered in pieces, with restarts."""

import os

from pyspark.sql import functions as F

from tessera import catalog
from tessera.operators import rawlog, store
from tessera.sources.tables import JobTables, text_columns
from tessera.streaming import jobs as SJ


def deliver(spark, table, folder, parts, seed=7):
    """Append a table to `folder` in `parts` random pieces, repeated rows kept."""
    df = table.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    for p in range(parts):
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_log_stream_survives_restart_and_repeats(spark, sf01, work):
    t = JobTables(spark, sf01)
    incoming = f"{work}/incoming"
    raw = t.raw_generations
    # Part of the log first; after a restart the rest, then the whole log
    # again as repeated deliveries.
    first = raw.sample(0.6, seed=3)
    rest = raw.subtract(first)
    deliver(spark, first, incoming, 2)
    stream = SJ.table_stream(spark, incoming, raw.schema, max_files=1)
    SJ.run_clean_log(stream, t, text_columns(t.source_rows), f"{work}/sink", f"{work}/ckpt")
    deliver(spark, rest, incoming, 2)
    deliver(spark, raw, incoming, 1)
    stream = SJ.table_stream(spark, incoming, raw.schema, max_files=1)
    SJ.run_clean_log(stream, t, text_columns(t.source_rows), f"{work}/sink", f"{work}/ckpt")
    got = spark.read.parquet(f"{work}/sink")
    expected = rawlog.clean_raw_log(raw, t.job_specs, t.prompt_templates, t.source_rows, text_columns(t.source_rows))
    assert got.count() == got.select("gen_id").distinct().count()
    assert rows(got) == rows(expected.select(*got.columns))


def test_chunk_status_stream_matches_batch(spark, sf01, work):
    t = JobTables(spark, sf01)
    incoming = f"{work}/incoming"
    deliver(spark, t.chunk_log.unionAll(t.chunk_log.sample(0.3, seed=1)), incoming, 3)
    stream = SJ.table_stream(spark, incoming, t.chunk_log.schema, max_files=1)
    SJ.run_chunk_status(stream, f"{work}/sink", f"{work}/ckpt")
    got = SJ.current_status(spark, f"{work}/sink")
    batch = store.latest_chunk_status(t.chunk_log)
    last = t.chunk_log.join(batch.select("job_key", "chunk_id", "wave"), ["job_key", "chunk_id", "wave"]).groupBy("job_key", "chunk_id").agg(
        F.max("written_at").alias("last_written")
    )
    expected = batch.join(last, ["job_key", "chunk_id"]).select(
        "job_key", "chunk_id", "wave", "status", F.col("n_attempts").alias("attempts"), "last_written"
    )
    assert rows(got.select(*expected.columns)) == rows(expected)


def test_translate_appends_once(spark, sf01, work):
    from tessera.backends import DryRunBackend

    t = JobTables(spark, sf01)
    incoming = f"{work}/incoming"
    deliver(spark, t.source_rows, incoming, 3)
    job = catalog._job(t, catalog.EXAMPLE_JOB)
    log = f"{work}/loads"
    stream = SJ.table_stream(spark, incoming, t.source_rows.schema, max_files=1)
    SJ.run_translate_appends(stream, t, job, DryRunBackend(load_log=log), f"{work}/sink", f"{work}/ckpt")
    loads_after_first = len(os.listdir(log))
    # A restart with nothing new calls nothing.
    stream = SJ.table_stream(spark, incoming, t.source_rows.schema, max_files=1)
    SJ.run_translate_appends(stream, t, job, DryRunBackend(load_log=log), f"{work}/sink", f"{work}/ckpt")
    assert len(os.listdir(log)) == loads_after_first
    cols = [*t.source_rows.columns, "chunk_id", *job.output_names()]
    got = SJ.translated_appends(spark, f"{work}/sink", cols)
    fresh = catalog.translate_split(spark, sf01, backend=DryRunBackend(), store_root=f"{work}/store")
    assert rows(got) == rows(fresh)


def test_upsert_published_stream_in_pieces(spark, sf01, work):
    t = JobTables(spark, sf01)
    job = catalog._job(t, catalog.EXAMPLE_JOB)
    man_dir, cell_dir = f"{work}/manifest", f"{work}/cells"
    # Cells of later waves arrive before their manifest rows and the reverse.
    deliver(spark, t.saved_cells.where("wave >= 20"), cell_dir, 2, seed=1)
    deliver(spark, t.chunk_log.where("wave < 20"), man_dir, 2, seed=2)

    def run():
        m = SJ.table_stream(spark, man_dir, t.chunk_log.schema, max_files=1)
        c = SJ.table_stream(spark, cell_dir, t.saved_cells.schema, max_files=1)
        SJ.run_upsert_published(m, c, t, job, f"{work}/landing", f"{work}/published", f"{work}/ckpt")

    run()
    deliver(spark, t.saved_cells.where("wave < 20"), cell_dir, 2, seed=3)
    deliver(spark, t.chunk_log, man_dir, 2, seed=4)
    run()
    got = SJ.published_table(spark, f"{work}/published")
    expected = catalog.upsert_published(spark, sf01, cutoff_wave=0)
    assert rows(got.select(*expected.columns)) == rows(expected)


def test_a_failing_cell_keeps_its_error_and_drops_its_chunk(spark, sf01, work):
    from tessera.backends import DryRunBackend

    t = JobTables(spark, sf01)
    job = catalog._job(t, catalog.EXAMPLE_JOB)
    # A folder of part files is read like a single file.
    deliver(spark, t.source_rows, f"{work}/source_rows.parquet", 3)
    text = t.source_rows.where(f"dataset = '{job.dataset}' and split = '{job.split}' and row_pos = 45").first()["problem"]
    backend = DryRunBackend(fail_on=[text])
    stream = SJ.named_table_stream(spark, work, "source_rows", t.source_rows.schema, max_files=1)
    SJ.run_translate_appends(stream, t, job, backend, f"{work}/sink", f"{work}/ckpt")
    errors = [r.error for r in spark.read.parquet(f"{work}/sink/data").where("row_pos = 45").collect()]
    assert errors and all(e.startswith("problem: ") for e in errors)
    cols = [*t.source_rows.columns, "chunk_id", *job.output_names()]
    fresh = catalog.translate_split(spark, sf01, backend=backend, store_root=f"{work}/store")
    assert rows(SJ.translated_appends(spark, f"{work}/sink", cols)) == rows(fresh)
