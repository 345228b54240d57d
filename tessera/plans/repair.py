"""Translating again the saved cells whose output shows that something went wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.backends import Backend
from tessera.operators import audit
from tessera.operators.store import StoreState, Store
from tessera.operators.tokens import Tokenizer
from tessera.plans.runs import runnable_jobs
from tessera.plans.translate import job_hashes, requests, save_wave, stage_cells
from tessera.session import materialize
from tessera.sources.tables import JobTables, text_columns

CELL = ["job_key", "row_pos", "column_name"]
CHUNK = ["job_key", "chunk_id"]


def repair_translations(tables: JobTables, store: Store, backend: Backend, tokenizer: Tokenizer | None = None) -> DataFrame:
    """Send every finished cell that leaks its prompt or equals its source to the model again.

    Each chunk with such a cell is written whole as a new wave, its other cells
    as they were, so earlier waves stay as a record and merges take the new one.
    A chunk where a call fails is recorded as failed and keeps its current wave.
    Jobs in compatibility mode, whose rules leak prompts by design, are left
    alone.  Returns the cells written: job_key, chunk_id, row_pos, column_name,
    value and whether it was repaired.
    """
    spark = tables.spark
    jobs = runnable_jobs(tables).where("not compat")
    hashes = job_hashes(jobs)
    specs = tables.job_specs.join(jobs.select("job_key"), "job_key", "left_semi")
    columns = text_columns(tables.source_rows)
    state = StoreState(specs, store.manifest(hashes), store.cells())
    current = state.current_cells()
    bad = audit.echo_leak_audit(state, tables.prompt_templates).select(*CELL)
    bad = materialize(bad.union(audit.untranslated_outputs(state, tables.source_rows, columns).select(*CELL)).distinct(), "bad-cells")
    marked = current.join(bad.withColumn("bad", F.lit(True)), CELL, "left")
    chunks = marked.where("bad").select(*CHUNK).distinct()
    marked = marked.join(chunks, CHUNK, "left_semi")
    cells = audit.with_source(marked, specs, tables.source_rows, columns)
    cells = materialize(cells.select(*CELL, "chunk_id", "value", "source", F.coalesce("bad", F.lit(False)).alias("repaired")), "cells-to-repair")

    asked = cells.where("repaired").select("job_key", "chunk_id", "row_pos", "column_name", F.col("source").alias("cell"))
    answers = spark.read.parquet(stage_cells(requests(asked, jobs), jobs, store, backend, tokenizer))
    # One row per job.
    waves = materialize(answers.select("job_key", "wave").distinct(), "repair-waves")
    if waves.isEmpty():
        return cells.select("job_key", "chunk_id", "row_pos", "column_name", "value", "repaired")
    errors = answers.where("error is not null").groupBy(*CHUNK, "wave").agg(F.min(F.concat_ws(": ", "column_name", "error")).alias("error"))
    sizes = cells.groupBy(*CHUNK).agg(F.count_distinct("row_pos").alias("n_rows"))
    failed = errors.join(sizes, CHUNK).select("job_key", "chunk_id", "wave", "n_rows", F.lit("failed").alias("status"), "error")
    new = cells.join(answers.select(*CELL, F.col("value").alias("answer")), CELL, "left").join(errors, CHUNK, "left_anti")
    new = new.join(F.broadcast(waves), "job_key").select(
        "job_key", "wave", "chunk_id", "row_pos", "column_name", F.when(F.col("repaired"), F.col("answer")).otherwise(F.col("value")).alias("value"), F.localtimestamp().alias("saved_at")
    )
    save_wave(store, new, waves, failed, hashes)
    saved = store.written_cells().join(F.broadcast(waves), ["job_key", "wave"], "left_semi")
    return saved.join(cells.select(*CELL, "repaired"), CELL).select("job_key", "chunk_id", "row_pos", "column_name", "value", "repaired")
