"""Structured Streaming versions of the log, manifest and translation jobs.

Each job reads its input table as a stream of files, in any order and
batching, and keeps its progress in a checkpoint folder, so a restarted
query resumes where it stopped.  None uses a watermark: the rules are about
ids and waves, not event time, and no row may be dropped for arriving late.

* `clean_log_stream`: raw model outputs, de-duplicated by `gen_id` with one
  state entry per id, joined to the static job tables and cleaned; appended
  to a Parquet sink (exactly once through the file sink's own log).
* `chunk_status_stream`: manifest rows folded into one state entry per
  (job, chunk) with `applyInPandasWithState`; every micro-batch writes the
  keys it changed, and the current table is the latest row per key.
* `translate_appends_stream`: rows appended to a split are translated by
  micro-batch; a batch whose output is completely written is skipped, so a
  restart never sends a cell to the model twice.
* `upsert_published_stream`: manifest rows and cells land in tables of their
  own; after each micro-batch the chunks it touched are re-judged against
  everything landed so far, and the rows of those with a new current wave are
  written as the next version.  A version holds its changes alone, so writing
  one never copies the table; the table as of a version is each chunk's latest
  rows up to it.
"""

from __future__ import annotations

import json
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tessera.backends import Backend
from tessera.functions import text as T
from tessera.operators import jobs as J
from tessera.operators import rawlog
from tessera.operators.store import CELL_COLUMNS, MANIFEST_COLUMNS, StoreState
from tessera.plans import translate as TR
from tessera.session import is_written, path_exists, ship_package
from tessera.sources.tables import JobTables


def table_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """The Parquet files of one table under `path` (a folder) as a stream."""
    r = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(path)


def named_table_stream(spark: SparkSession, folder: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """A table kept in `folder` as `<name>*.parquet`, files or folders of part files, as a stream."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---- Cleaning the raw log as it arrives ---------------------------------------------


def clean_log_stream(stream: DataFrame, tables: JobTables, columns: list[str]) -> DataFrame:
    log = stream.where(F.col("raw_text").isNotNull()).dropDuplicates(["gen_id"])
    j = rawlog.with_source_cells(log, tables.job_specs, tables.prompt_templates, tables.source_rows, columns)
    return j.select(
        *rawlog.LOG_KEY,
        T.clean(F.col("raw_text"), F.col("prompt")).alias("text"),
        T.echo_found(F.col("raw_text"), F.col("prompt")).alias("echo_found"),
    )


def run_clean_log(stream: DataFrame, tables: JobTables, columns: list[str], sink: str, checkpoint: str) -> None:
    q = (
        clean_log_stream(stream, tables, columns)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )
    _run_to_end(q)


# ---- Latest status per chunk -------------------------------------------------------

STATUS_SCHEMA = "job_key string, chunk_id long, wave long, status string, attempts long, last_written timestamp_ntz"


def _fold_status(key, batches: Iterator[pd.DataFrame], state):
    """State: {wave: [saved, failed, last_written in microseconds]} as JSON."""
    waves = json.loads(state.get[0]) if state.exists else {}
    for pdf in batches:
        for w, status, t in zip(pdf["wave"], pdf["status"], pdf["written_at"]):
            k = str(int(w))
            cur = waves.get(k, [False, False, None])
            cur[0] = cur[0] or status == "saved"
            cur[1] = cur[1] or status == "failed"
            micros = int(pd.Timestamp(t).value // 1000)
            cur[2] = micros if cur[2] is None else max(cur[2], micros)
            waves[k] = cur
    state.update((json.dumps(waves),))
    top = max(waves, key=int)
    saved, failed, last = waves[top]
    yield pd.DataFrame(
        {
            "job_key": [key[0]],
            "chunk_id": [int(key[1])],
            "wave": [int(top)],
            "status": ["saved" if saved else "failed"],
            "attempts": [len(waves)],
            "last_written": [pd.Timestamp(last, unit="us")],
        }
    )


def chunk_status_stream(stream: DataFrame) -> DataFrame:
    ship_package(stream.sparkSession)
    return stream.select("job_key", "chunk_id", "wave", "status", "written_at").groupBy("job_key", "chunk_id").applyInPandasWithState(
        _fold_status, STATUS_SCHEMA, "waves string", "update", GroupStateTimeout.NoTimeout
    )


def run_chunk_status(stream: DataFrame, sink: str, checkpoint: str) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own folder makes a replayed batch harmless.
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    q = (
        chunk_status_stream(stream)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run_to_end(q)


def current_status(spark: SparkSession, sink: str) -> DataFrame:
    """The latest row per chunk among all batches written so far."""
    rows = spark.read.parquet(sink)
    latest = rows.groupBy("job_key", "chunk_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, ["job_key", "chunk_id", "batch_id"]).drop("batch_id")


# ---- Translating appended rows --------------------------------------------------------


def run_translate_appends(stream: DataFrame, tables: JobTables, job: J.JobSpec, backend: Backend, sink: str, checkpoint: str) -> None:
    """Translate each micro-batch of appended split rows once, keeping the errors of failed cells."""
    J.check_job(tables, job)
    body = J.template_body(tables, job.template_id)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = f"{sink}/data/batch_id={batch_id}"
        if is_written(spark, path):
            return
        rows = J.split_rows(batch, job).where(F.col("row_pos") >= F.lit(job.start_chunk * job.chunk_size))
        out = TR.translate_columns(rows, job, body, backend, messages=True)
        out = out.withColumn("chunk_id", J.chunk_of("row_pos", job.chunk_size))
        out.write.mode("overwrite").parquet(path)

    q = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _run_to_end(q)


def translated_appends(spark: SparkSession, sink: str, columns: list[str]) -> DataFrame:
    """The translated rows so far, without the chunks in which a cell failed."""
    rows = spark.read.parquet(f"{sink}/data")
    failed = rows.where("error is not null").select("chunk_id").distinct()
    return rows.join(failed, "chunk_id", "left_anti").select(*columns)


# ---- Upserting a published table as chunks complete ------------------------------------


def run_upsert_published(
    manifest_stream: DataFrame,
    cells_stream: DataFrame,
    tables: JobTables,
    job: J.JobSpec,
    landing: str,
    published: str,
    checkpoint: str,
    on_landed: Callable[[int], None] | None = None,
) -> None:
    """Land manifest rows and cells; after each micro-batch re-judge the
    chunks it touched and write those with a new current wave as a version.

    `on_landed` is called with each micro-batch's number once its rows have
    landed and before its version is written.  A micro-batch that stops
    anywhere is repeated as a whole by the next run.
    """
    m = manifest_stream.where(F.col("job_key") == job.job_key).select(
        F.lit("manifest").alias("kind"), F.to_json(F.struct(*MANIFEST_COLUMNS)).alias("payload"),
        "chunk_id",
    )
    c = cells_stream.where(F.col("job_key") == job.job_key).select(
        F.lit("cells").alias("kind"), F.to_json(F.struct(*CELL_COLUMNS)).alias("payload"), "chunk_id"
    )
    events = m.unionByName(c)
    manifest_schema = tables.chunk_log.schema
    cells_schema = tables.saved_cells.schema
    specs = tables.job_specs.where(F.col("job_key") == job.job_key)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{landing}/batch_id={batch_id}")
        if on_landed is not None:
            on_landed(batch_id)
        landed = spark.read.parquet(landing)
        touched = landed.where(F.col("batch_id") == batch_id).select("chunk_id").distinct()
        # Only the chunks this batch touched are judged again.
        landed = landed.join(touched, "chunk_id", "left_semi")
        man = landed.where(F.col("kind") == "manifest").select(F.from_json("payload", manifest_schema).alias("r")).select("r.*")
        cel = landed.where(F.col("kind") == "cells").select(F.from_json("payload", cells_schema).alias("r")).select("r.*")
        state = StoreState(specs, man, cel, job.job_key)
        updates = TR.merged_result(tables.source_rows, job, state, order=False, with_chunk=True, with_wave=True)
        updates = updates.join(touched, "chunk_id", "left_semi")
        if path_exists(spark, published):
            earlier = spark.read.parquet(published).where(F.col("version") < batch_id)
            current = earlier.groupBy("chunk_id").agg(F.max("wave").alias("wave"))
            updates = updates.join(current, ["chunk_id", "wave"], "left_anti").select(*updates.columns)
        updates.write.mode("overwrite").parquet(f"{published}/version={batch_id}")

    q = events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _run_to_end(q)


def published_table(spark: SparkSession, published: str, version: int | None = None) -> DataFrame:
    """The published table as of a version (default: the latest)."""
    rows = spark.read.parquet(published)
    if version is not None:
        rows = rows.where(F.col("version") <= version)
    latest = rows.groupBy("chunk_id").agg(F.max("version").alias("version"))
    return rows.join(latest, ["chunk_id", "version"]).select(*[c for c in rows.columns if c not in ("chunk_id", "version")])


def published_changes(spark: SparkSession, published: str) -> DataFrame:
    """Every row that a version inserted or updated, with `version` and `change`."""
    rows = spark.read.parquet(published)
    history = Window.partitionBy("row_pos").orderBy("version")
    change = F.when(F.row_number().over(history) == 1, "insert").otherwise("update")
    return rows.withColumns({"version": F.col("version").cast("long"), "change": change}).drop("chunk_id")
