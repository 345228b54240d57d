"""Keeping finished work when chunks were not recorded or change their size."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.backends import Backend
from tessera.functions import text as T
from tessera.operators.chunks import require_chunk_size
from tessera.operators.jobs import JobError, JobSpec, check_job, chunk_of, split_rows, template_body
from tessera.operators.profile import job_split_cells
from tessera.operators.store import WAVE_KEY, Store, StoreState
from tessera.operators.tokens import Tokenizer
from tessera.plans.runs import runnable_jobs
from tessera.plans.translate import job_cells, job_frame, job_hashes, job_state, merged_result, reusable_chunks, save_wave, stage_cells
from tessera.session import materialize
from tessera.sources.tables import JobTables, text_columns

CHUNK = ["job_key", "chunk_id"]


def recover_unrecorded_chunks(tables: JobTables, store: Store) -> DataFrame:
    """Record the whole chunks that a run wrote before it stopped; returns the manifest rows appended.

    A chunk that is not done gets a row for its highest unrecorded wave that
    holds exactly one cell for each of the job's columns and each row that the
    chunk has in the split.  No cell is written and no model called.
    `calls_spared` counts the cells that would have been sent again.  A second
    run finds nothing.
    """
    jobs = runnable_jobs(tables)
    hashes = job_hashes(jobs)
    state = StoreState(jobs, store.manifest(hashes), store.cells())
    recorded = store.manifest().select(*WAVE_KEY).distinct()
    cells = state.cells_of_jobs().where("in_job").join(recorded, WAVE_KEY, "left_anti").join(state.done_chunks(), CHUNK, "left_anti")
    cells = cells.select(*WAVE_KEY, "row_pos", "column_name")
    source = job_split_cells(jobs, tables.source_rows, text_columns(tables.source_rows))
    source = source.select("job_key", chunk_of("row_pos", F.col("chunk_size")).alias("chunk_id"), "row_pos", "column_name", T.needs_model(F.col("cell")).alias("sent"))
    source = source.join(cells.select(*CHUNK).distinct(), CHUNK, "left_semi")
    expected = source.groupBy(*CHUNK).agg(
        F.count("*").alias("expected"), F.count_distinct("row_pos").alias("n_rows"), F.count_if("sent").alias("calls_spared")
    )
    # Copies of a cell collapse before the join, which keeps one row per cell.
    stored = cells.groupBy(*WAVE_KEY, "row_pos", "column_name").agg(F.count("*").alias("copies"))
    stored = stored.join(source.withColumn("in_split", F.lit(True)), [*CHUNK, "row_pos", "column_name"], "left")
    waves = stored.groupBy(*WAVE_KEY).agg(F.sum("copies").alias("stored"), F.count("in_split").alias("matched"))
    whole = waves.join(expected, CHUNK).where("stored = expected and matched = expected")
    best = whole.groupBy(*CHUNK).agg(F.max("wave").alias("wave"), F.first("n_rows").alias("n_rows"), F.first("calls_spared").alias("calls_spared"))
    found = materialize(best.select(*WAVE_KEY, "n_rows", F.lit("saved").alias("status"), "calls_spared"), "recovered-chunks")
    rows = found.withColumns({"error": F.lit(None).cast("string"), "written_at": F.localtimestamp()})
    store.append_manifest(rows.join(hashes, "job_key"))
    return found


def rechunk_job(tables: JobTables, job: JobSpec, chunk_size: int, store: Store, backend: Backend, tokenizer: Tokenizer | None = None) -> DataFrame:
    """Finish a job in chunks of another size; its merged rows with `reused`, true for those translated before.

    Cells of finished chunks are copied into the new chunks, and only the other
    rows of the split, from its first on, are sent to the model.  The new
    chunks are a wave of their own under the changed description, so merges
    never mix the sizes, and the old chunks stay.  A chunk in which a cell fails
    is recorded as failed and tried again by the next run, which computes
    nothing else.
    """
    check_job(tables, job)
    if job.compat:
        raise JobError("a job in compatibility mode keeps its chunks, as they decide which rows fail together")
    resized = replace(job, chunk_size=chunk_size, start_chunk=0)
    require_chunk_size(resized)
    spark = tables.spark
    rows = split_rows(tables.source_rows, job)
    finished = job_state(tables, store, job).current_cells().join(rows.select("row_pos"), "row_pos", "left_semi")
    finished = materialize(finished.select("job_key", "row_pos", "column_name", "value"), "finished-cells")
    jobs = job_frame(spark, resized, template_body(tables, job.template_id))
    hashes = job_hashes(jobs)

    done = materialize(reusable_chunks(jobs, rows, job_state(tables, store, resized)), "resized-chunks")
    asked = job_cells(jobs, rows, done).join(finished.select("row_pos").distinct(), "row_pos", "left_anti")
    answers = spark.read.parquet(stage_cells(asked, jobs, store, backend, tokenizer, job.job_key))
    wave = store.next_wave(job.job_key)
    kept = finished.select("row_pos", "column_name", "value", F.lit(None).cast("string").alias("error"))
    new = kept.unionByName(answers.select("row_pos", "column_name", "value", "error"))
    new = new.select(F.lit(job.job_key).alias("job_key"), F.lit(wave).cast("long").alias("wave"), chunk_of("row_pos", chunk_size).alias("chunk_id"), "*")
    new = materialize(new.join(done, CHUNK, "left_anti"), "resized-cells")
    if not new.isEmpty():
        errors = new.groupBy(*WAVE_KEY).agg(F.count_distinct("row_pos").alias("n_rows"), F.min(F.when(F.col("error").isNotNull(), F.concat_ws(": ", "column_name", "error"))).alias("error"))
        failed = errors.where("error is not null").select(*WAVE_KEY, "n_rows", F.lit("failed").alias("status"), "error")
        saved = new.join(failed, CHUNK, "left_anti").select("job_key", "wave", "chunk_id", "row_pos", "column_name", "value", F.localtimestamp().alias("saved_at"))
        save_wave(store, saved, spark.createDataFrame([(job.job_key, wave)], "job_key string, wave long"), failed, hashes)
    merged = merged_result(tables.source_rows, resized, job_state(tables, store, resized), order=False)
    reused = finished.select("row_pos").distinct().withColumn("reused", F.lit(True))
    return merged.join(reused, "row_pos", "left").select(*merged.columns, F.coalesce("reused", F.lit(False)).alias("reused")).orderBy("row_pos")
