"""Translation jobs: prompt, generate, clean, save in waves, merge.

The core, `run_jobs`, runs any number of jobs in one pass:

1. the pending cells of every job (chunks at or after the start chunk that
   are not done in the store) in long form, one row per (row, column);
2. prompts rendered by Catalyst from each job's template;
3. one inference stage (`mapInArrow`) for all of them;
4. the echo cut and clean-up as Catalyst expressions;
5. the result is written once to a staging table, so inference never runs
   twice; everything after reads the staging table;
6. cells of chunks with no failed cell are appended to the store as one new
   wave per job, and only then are manifest rows appended, their row counts
   taken from the cells just written.  Failed chunks get a manifest row with
   their first error and are retried by the next run.

A crash before step 6 finishes leaves either nothing or unrecorded cells in
a wave number that is never used again; the next run redoes those chunks.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tessera.backends import Backend
from tessera.functions import text as T
from tessera.operators import inference
from tessera.operators.chunks import require_chunk_size, require_start
from tessera.operators.formulas import formulas_in, keeps_marks, mark_tag, mask, unmask
from tessera.operators.jobs import JobError, JobSpec, chunk_of, check_job, split_rows, template_body
from tessera.operators.pieces import join_pieces, pieces_of
from tessera.operators.store import MAX_BROADCAST_CHUNKS, WAVE_KEY, Store, StoreState
from tessera.operators.tokens import Tokenizer
from tessera.session import broadcast_small, is_written, materialize, shuffle_partitions, ship_package
from tessera.sources.tables import JobTables, text_columns

JOB_FIELDS = StructType(
    [
        StructField("job_key", StringType(), False),
        StructField("dataset", StringType()),
        StructField("config", StringType()),
        StructField("split", StringType()),
        StructField("columns", ArrayType(StringType())),
        StructField("src_language", StringType()),
        StructField("trg_language", StringType()),
        StructField("chunk_size", LongType()),
        StructField("start_chunk", LongType()),
        StructField("max_length", LongType()),
        StructField("batch_size", LongType()),
        StructField("compat", BooleanType()),
        StructField("model_id", StringType()),
        StructField("quantization", StringType()),
        StructField("body", StringType()),
    ]
)
JOB_COLUMNS = [f.name for f in JOB_FIELDS.fields]
# Fields that may change without changing any saved cell.
_FREE_FIELDS = ("job_key", "start_chunk", "batch_size")


def job_frame(spark: SparkSession, job: JobSpec, body: str) -> DataFrame:
    """A one-row job table for running a single job description.

    Marked for broadcast: a shuffle join with it would put the whole split in one task.
    """
    row = (
        job.job_key,
        job.dataset,
        job.config,
        job.split,
        list(job.columns),
        job.src_language,
        job.trg_language,
        int(job.chunk_size),
        int(job.start_chunk),
        int(job.max_length),
        int(job.batch_size),
        bool(job.compat),
        job.model_id,
        job.quantization,
        body,
    )
    return F.broadcast(spark.createDataFrame([row], JOB_FIELDS))


def job_hashes(jobs: DataFrame) -> DataFrame:
    """(job_key, job_hash): a hash of everything in a job's description that its output depends on.

    It is recorded with each wave, so a changed job computes its chunks anew.
    """
    fields = F.struct(*[c for c in JOB_COLUMNS if c not in _FREE_FIELDS])
    return jobs.select("job_key", F.sha2(F.to_json(fields, {"ignoreNullFields": "false"}), 256).alias("job_hash"))


# ---- Cell rules -----------------------------------------------------------------


def cell_request(cell: Column, prompt: Column, compat: Column) -> tuple[Column, Column, Column]:
    """(prompt to send or null, error before any call, needle for the echo cut).

    Null and empty cells are never sent.  By default they pass through as
    null and empty outputs; in compatibility mode they fail, as they did in
    the legacy rules.  Compatibility mode also cuts at the cell instead of
    at the whole prompt.
    """
    sendable = T.needs_model(cell)
    send = F.when(sendable, prompt)
    pre_error = (
        F.when(compat & cell.isNull(), F.lit("cell is null"))
        .when(compat & (F.length(cell) == 0), F.lit("cell is empty"))
    )
    needle = F.when(compat, cell).otherwise(prompt)
    return send, pre_error, needle


def cell_value(cell: Column, raw: Column, error: Column, needle: Column) -> Column:
    """The saved output of a cell: null on error or for a null cell, empty
    for an empty cell, otherwise the cleaned raw text."""
    return (
        F.when(error.isNotNull(), F.lit(None).cast("string"))
        .when(cell.isNull(), F.lit(None).cast("string"))
        .when(F.length(cell) == 0, F.lit(""))
        .otherwise(T.clean(raw, needle))
    )


def _inference_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism * 2)


# ---- Wide translation of one job, without a store ------------------------------


def translate_columns(
    rows: DataFrame, job: JobSpec, template, backend: Backend, tokenizer: Tokenizer | None = None, messages: bool = False
) -> DataFrame:
    """Append `<column>_<trg_language>` for every job column, plus `error`.

    `template` is a placeholder string, a function of Columns or a plain
    Python function of (cell, src, trg) (see `functions.text.render_with`).
    One inference stage serves every column; rows keep all their columns.
    `error` names the first column whose cell failed, whose output is null;
    with `messages` it holds each failed column with its message instead.
    """
    compat = F.lit(bool(job.compat))

    def prompt_of(c: str) -> Column:
        return T.render_with(template, F.col(f"`{c}`"), F.lit(job.src_language), F.lit(job.trg_language))

    if not isinstance(template, str):
        ship_package(rows.sparkSession)
    df = rows.withColumn("_max_length", F.lit(int(job.max_length))).withColumn("_batch_size", F.lit(int(job.batch_size)))
    specs, drop = [], ["_max_length", "_batch_size"]
    for i, c in enumerate(job.columns):
        send, pre_error, _ = cell_request(F.col(f"`{c}`"), prompt_of(c), compat)
        df = df.withColumn(f"_send_{i}", F.when(pre_error.isNull(), send)).withColumn(f"_pre_{i}", pre_error)
        specs.append(inference.PromptColumn(f"_send_{i}", f"_raw_{i}", f"_err_{i}", f"_called_{i}"))
    df = df.repartition(_inference_partitions(df))
    out = inference.generate(df, specs, backend, "_max_length", "_batch_size", tokenizer, drop=tuple(drop))
    first_error = F.lit(None).cast("string")
    for i, c in reversed(list(enumerate(job.columns))):
        err = F.coalesce(F.col(f"_pre_{i}"), F.col(f"_err_{i}"))
        first_error = F.when(err.isNotNull(), F.lit(c)).otherwise(first_error)
    if messages and job.columns:
        errors = [F.concat(F.lit(f"{c}: "), F.coalesce(F.col(f"_pre_{i}"), F.col(f"_err_{i}"))) for i, c in enumerate(job.columns)]
        first_error = F.nullif(F.concat_ws("; ", *errors), F.lit(""))
    outputs = []
    for i, c in enumerate(job.columns):
        # The prompt was sent; it is the needle of the echo cut.
        needle = F.when(compat, F.col(f"`{c}`")).otherwise(F.col(f"_send_{i}"))
        err = F.coalesce(F.col(f"_pre_{i}"), F.col(f"_err_{i}"))
        outputs.append(cell_value(F.col(f"`{c}`"), F.col(f"_raw_{i}"), err, needle).alias(T.output_name(c, job.trg_language)))
    return out.select(*[F.col(f"`{c}`") for c in rows.columns], *outputs, first_error.alias("error"))


# ---- Multi-job runs against a store --------------------------------------------


def _job_settings(jobs: DataFrame) -> DataFrame:
    return jobs.select(
        "job_key",
        F.posexplode("columns").alias("column_index", "column_name"),
        "compat",
        "max_length",
        "batch_size",
    )


def reusable_chunks(jobs: DataFrame, source_rows: DataFrame, state: StoreState) -> DataFrame:
    """Done chunks (job_key, chunk_id) that hold every row of the split.

    A chunk that was saved before its split grew is left out, so that it is computed again.
    """
    saved = state.wave_stats().where("complete").groupBy("job_key", "chunk_id").agg(F.max_by("n_rows", "wave").alias("saved"))
    rows = source_rows.select("dataset", "config", "split", "row_pos").join(
        jobs.select("job_key", "dataset", "config", "split", "chunk_size"), ["dataset", "config", "split"]
    )
    rows = rows.select("job_key", chunk_of("row_pos", F.col("chunk_size")).alias("chunk_id"), "row_pos").distinct()
    now = rows.groupBy("job_key", "chunk_id").agg(F.count("*").alias("now"))
    return saved.join(now, ["job_key", "chunk_id"]).where("saved >= now").select("job_key", "chunk_id")


def job_cells(jobs: DataFrame, source_rows: DataFrame, done: DataFrame) -> DataFrame:
    """Pending cells of every job with their settings."""
    cols = text_columns(source_rows)
    rows = source_rows.join(
        jobs.select("job_key", "dataset", "config", "split", "chunk_size", "start_chunk"), ["dataset", "config", "split"]
    )
    rows = rows.withColumn("chunk_id", chunk_of("row_pos", F.col("chunk_size"))).where(
        F.col("chunk_id") >= F.col("start_chunk")
    )
    rows = rows.join(done.select("job_key", "chunk_id"), ["job_key", "chunk_id"], "left_anti")
    long = rows.select("job_key", "chunk_id", "row_pos", *cols).unpivot(
        ["job_key", "chunk_id", "row_pos"], cols, "column_name", "cell"
    )
    return requests(long, jobs)


def requests(long: DataFrame, jobs: DataFrame) -> DataFrame:
    """The settings of cells (job_key, chunk_id, row_pos, column_name, cell) of the jobs' columns, and the errors known before any call."""
    cells = long.join(_job_settings(jobs), ["job_key", "column_name"])
    _, pre_error, _ = cell_request(F.col("cell"), F.lit(None), F.col("compat"))
    return cells.select(
        "job_key",
        "chunk_id",
        "row_pos",
        "column_name",
        "column_index",
        "cell",
        pre_error.alias("_pre_error"),
        F.col("max_length").alias("_max_length"),
        F.col("batch_size").alias("_batch_size"),
    )


def _cut_cells(cells: DataFrame, jobs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """The same cells in pieces that fit the model, each with its number (`piece`) and the `gap` before it."""
    ship_package(cells.sparkSession)
    cells = cells.join(F.broadcast(_job_rules(jobs)), "job_key")
    limit = F.when(F.col("compat"), F.lit(1 << 62)).otherwise(F.col("_max_length"))
    cells = cells.select("*", F.posexplode(pieces_of(F.col("cell"), F.col("segments"), limit, tokenizer)).alias("piece", "_part"))
    return cells.withColumns({"cell": F.col("_part.text"), "gap": F.col("_part.gap")}).drop("_part", "segments", "compat")


def _mask_formulas(cells: DataFrame) -> DataFrame:
    """The same cells with marks for their `formulas`, named by `tag`."""
    cells = cells.withColumns({"formulas": formulas_in(F.col("cell")), "tag": mark_tag(F.col("cell"))})
    return cells.withColumn("cell", mask(F.col("cell"), F.col("tag")))


def _restore_formulas(staged: DataFrame) -> DataFrame:
    """The answers with their formulas; one that lost or repeated a formula gets an error instead."""
    parts = F.col("value"), F.col("formulas"), F.col("tag")
    lost = F.when(~keeps_marks(*parts), F.lit("the model lost or repeated a formula"))
    staged = staged.withColumns({"error": F.coalesce("error", lost), "value": unmask(*parts)})
    return staged.withColumn("value", F.when(F.col("error").isNull(), F.col("value"))).drop("formulas", "tag")


def _job_rules(jobs: DataFrame) -> DataFrame:
    """Per job: its template segments and mode, joined back after inference so
    they do not travel through the Python stage with every cell."""
    return jobs.select(
        "job_key",
        "compat",
        T.template_segments(F.col("body"), F.col("src_language"), F.col("trg_language")).alias("segments"),
    )


@dataclass
class RunOutcome:
    """What one run wrote: per job, its wave, calls made and chunk outcomes."""

    staging_path: str | None
    waves: DataFrame  # job_key, wave
    chunks: DataFrame  # job_key, chunk_id, wave, n_rows, status, error
    calls: DataFrame  # job_key, cells_generated


def next_waves(jobs: DataFrame, store: Store, job_key: str | None = None) -> DataFrame:
    """Per job, 1 + the highest wave it has ever used in the store."""
    return jobs.select("job_key").join(store.used_waves(job_key), "job_key", "left").select(
        "job_key", F.coalesce(F.col("wave") + 1, F.lit(0)).cast("long").alias("wave")
    )


def stage_cells(
    cells: DataFrame, jobs: DataFrame, store: Store, backend: Backend, tokenizer: Tokenizer | None, job_key: str | None = None, piece: list[str] | None = None
) -> str:
    """Send the cells' prompts to the model and write their outputs once, with each job's next wave; returns the path.

    `piece` names further columns to keep; the first tells the parts of a cell apart.
    """
    piece = piece or []
    # Spread by cell, not by chunk: one job with a huge chunk (or most rows in
    # one chunk) must not put the model calls of that chunk in one task.
    # Per-chunk outcomes are aggregated later from the staging table.
    cells = cells.repartition(_inference_partitions(cells), "job_key", "chunk_id", "row_pos", "column_name", *piece[:1])
    # Prompts are rendered after the shuffle, which so moves each text once.
    cells = cells.join(F.broadcast(_job_rules(jobs)), "job_key")
    send, _, _ = cell_request(F.col("cell"), T.render_segments(F.col("segments"), F.col("cell")), F.col("compat"))
    cells = cells.withColumn("_send", F.when(F.col("_pre_error").isNull(), send)).drop("segments", "compat")
    generated = inference.generate(
        cells,
        [inference.PromptColumn("_send", "_raw", "_gen_error", "_called")],
        backend,
        "_max_length",
        "_batch_size",
        tokenizer,
        drop=("_send",),
    )
    prompt = T.render_segments(F.col("segments"), F.col("cell"))
    needle = F.when(F.col("compat"), F.col("cell")).otherwise(prompt)
    error = F.coalesce(F.col("_pre_error"), F.col("_gen_error"))
    # Each job's wave is fixed by this plan, before inference, and stored with
    # every staged cell: a crash leaves that wave number unused.  Job-level
    # tables hold one row per job.
    staged = (
        generated.join(F.broadcast(next_waves(jobs, store, job_key)), "job_key")
        .join(F.broadcast(_job_rules(jobs)), "job_key")
    ).select(
        "job_key",
        "wave",
        "chunk_id",
        "row_pos",
        "column_name",
        "column_index",
        cell_value(F.col("cell"), F.col("_raw"), error, needle).alias("value"),
        error.alias("error"),
        F.col("_called").cast("long").alias("calls"),
        *piece,
    )
    staging_path = f"{store.root}/staging/run-{uuid.uuid4().hex}"
    # The single action that runs inference.  With nothing pending no task
    # sends a prompt, so no backend is loaded.
    staged.write.parquet(staging_path)
    return staging_path


def run_jobs(
    spark: SparkSession,
    jobs: DataFrame,
    source_rows: DataFrame,
    store: Store,
    backend: Backend,
    tokenizer: Tokenizer | None = None,
    job_specs: DataFrame | None = None,
    job_key: str | None = None,
    cut_long: bool = False,
    keep_formulas: bool = False,
) -> RunOutcome:
    """Compute every pending chunk of every job once and save it as a new wave.

    `jobs` must hold valid jobs only (see `jobs.validation`), in the
    JOB_COLUMNS layout.  `job_specs` (default: `jobs`) tells which columns
    each job lists when the store's completeness is judged.  Given a
    `job_key`, every store scan is limited to that job's files and rows.

    With `cut_long`, cells that are too long for the model by the tokenizer's
    count are sent in pieces (see `operators.pieces`), except in compatibility mode.
    With `keep_formulas`, the model sees marks instead of formulas (see
    `operators.formulas`), and a cell whose answer lacks one fails.
    """
    specs = job_specs if job_specs is not None else jobs.select("job_key", "columns")
    hashes = job_hashes(jobs)
    state = StoreState(specs, store.manifest(hashes), store.cells(), job_key)
    done = broadcast_small(materialize(reusable_chunks(jobs, source_rows, state), "reusable-chunks"), MAX_BROADCAST_CHUNKS)
    cells = job_cells(jobs, source_rows, done)
    piece = []
    if keep_formulas:
        if cut_long:
            raise JobError("formulas are kept in whole cells only; cells cannot be cut as well")
        cells, piece = _mask_formulas(cells), ["formulas", "tag"]
    if cut_long:
        if tokenizer is None:
            raise JobError("cutting long cells needs a tokenizer")
        cells, piece = _cut_cells(cells, jobs, tokenizer), ["piece", "gap"]
    staging_path = stage_cells(cells, jobs, store, backend, tokenizer, job_key, piece)
    staged = spark.read.parquet(staging_path)
    if cut_long:
        staged = join_pieces(staged, ["job_key", "wave", "chunk_id", "row_pos", "column_name", "column_index"])
    if keep_formulas:
        staged = _restore_formulas(staged)
    waves = [tuple(r) for r in staged.select("job_key", "wave").distinct().collect()]
    wave_df = spark.createDataFrame(waves, "job_key string, wave long")
    if not waves:
        empty_calls = spark.createDataFrame([], "job_key string, cells_generated long")
        empty_chunks = spark.createDataFrame([], "job_key string, chunk_id long, wave long, n_rows long, status string, error string")
        return RunOutcome(None, wave_df, empty_chunks, empty_calls)

    per_chunk = staged.groupBy("job_key", "wave", "chunk_id").agg(
        F.count_distinct("row_pos").alias("n_rows"),
        F.min(
            F.when(
                F.col("error").isNotNull(),
                F.struct("row_pos", "column_index", F.concat_ws(": ", "column_name", "error").alias("msg")),
            )
        ).alias("_first_error"),
    )
    per_chunk = materialize(per_chunk, "chunk-outcomes")
    # Failures are few, as a rule, and then leave the cells unshuffled.
    bad_chunks = broadcast_small(per_chunk.where(F.col("_first_error").isNotNull()).select("job_key", "wave", "chunk_id"), MAX_BROADCAST_CHUNKS)
    saved = staged.join(bad_chunks, ["job_key", "wave", "chunk_id"], "left_anti").select(
        "job_key", "wave", "chunk_id", "row_pos", "column_name", "value", F.localtimestamp().alias("saved_at")
    )
    failed = per_chunk.where(F.col("_first_error").isNotNull()).select(
        "job_key", "chunk_id", "wave", "n_rows", F.lit("failed").alias("status"), F.col("_first_error.msg").alias("error")
    )
    chunk_rows = save_wave(store, saved, wave_df, failed, hashes)
    calls = staged.groupBy("job_key").agg(F.sum("calls").alias("cells_generated"))
    return RunOutcome(staging_path, wave_df, chunk_rows, calls)


def _only_waves(cells: DataFrame, waves: DataFrame) -> DataFrame:
    """Cells limited to the listed (job, wave) pairs by literal filters, which
    prune the store's job and wave folders before the join checks them."""
    pairs = [tuple(r) for r in waves.collect()]
    if not pairs:
        return cells.where(F.lit(False))
    cond = None
    for k, w in pairs:
        c = (F.col("job_key") == k) & (F.col("wave") == w)
        cond = c if cond is None else (cond | c)
    return cells.where(cond)


def save_wave(
    store: Store, cells: DataFrame, waves: DataFrame, failed: DataFrame | None = None, hashes: DataFrame | None = None
) -> DataFrame:
    """Write finished chunks' cells, then their manifest rows; return the rows appended.

    `waves` lists the (job_key, wave) pairs being written.  Row counts in the
    manifest are taken from the cells as written, read back from storage; a
    file that cannot be read, or a difference in the number of cells, fails
    the run before anything is recorded, so the chunks stay pending.
    Failed chunk attempts (job_key, chunk_id, wave, n_rows, status, error)
    are recorded in the same append, with the job's hash if `hashes` has it.
    """
    spark = cells.sparkSession
    store.write_cells(cells)
    saved = _only_waves(store.written_cells(), waves).join(
        F.broadcast(waves.select("job_key", "wave")), ["job_key", "wave"], "left_semi"
    )
    expected, found = cells.count(), saved.count()
    if found != expected:
        raise RuntimeError(f"{found} of {expected} cells can be read back; nothing is recorded")
    written = (
        saved.groupBy("job_key", "chunk_id", "wave")
        .agg(F.count_distinct("row_pos").alias("n_rows"))
        .select(*WAVE_KEY, "n_rows", F.lit("saved").alias("status"), F.lit(None).cast("string").alias("error"))
    )
    rows = written if failed is None else written.unionByName(failed)
    path = f"{store.root}/staging/manifest-{uuid.uuid4().hex}"
    rows.withColumn("written_at", F.localtimestamp()).write.parquet(path)
    rows = spark.read.parquet(path)
    store.append_manifest(rows if hashes is None else rows.join(hashes, "job_key", "left"))
    return rows.drop("written_at")


# ---- Single jobs -----------------------------------------------------------------


def merged_result(source_rows: DataFrame, job: JobSpec, state: StoreState, order: bool = True, with_chunk: bool = True, with_wave: bool = False) -> DataFrame:
    """The job's split rows of done chunks with their current-wave outputs.

    A job that lists no column has nothing to wait for: its rows from the start chunk on are copied.
    """
    return merge_cells(source_rows, job, state.current_cells(), order, with_chunk, with_wave)


def merge_cells(source_rows: DataFrame, job: JobSpec, cells: DataFrame, order: bool = True, with_chunk: bool = True, with_wave: bool = False) -> DataFrame:
    """The same from the current cells of the job's done chunks."""
    rows = split_rows(source_rows, job)
    if job.columns:
        out = _with_outputs(rows, job, cells, order, with_wave)
    else:
        out = rows.where(chunk_of("row_pos", job.chunk_size) >= job.start_chunk)
        out = out.withColumn("wave", F.lit(None).cast("long")) if with_wave else out
    cols = [F.col(f"`{c}`") for c in rows.columns]
    if with_chunk:
        cols.append(chunk_of("row_pos", job.chunk_size).alias("chunk_id"))
    cols += [F.col(f"`{n}`") for n in job.output_names()]
    if with_wave:
        cols.append(F.col("wave"))
    out = out.select(*cols)
    return out.orderBy("row_pos") if order else out


def _with_outputs(rows: DataFrame, job: JobSpec, cells: DataFrame, order: bool, with_wave: bool) -> DataFrame:
    """Rows that have cells, with one output column per job column and, if asked for, the cells' `wave`.

    Rows and cells are stacked and shuffled together by position, and each row
    then finds its cells beside it.  If the result is to be in order, this is a
    range shuffle, which serves the final sort as well.
    """
    position = F.col("row_pos").cast(rows.schema["row_pos"].dataType).alias("row_pos")
    found = cells.where("row_pos is not null").select(position, F.struct("column_name", "value", "wave").alias("_cell"))
    both = rows.withColumn("_is_row", F.lit(True)).unionByName(found, allowMissingColumns=True)
    if order:
        both = both.repartitionByRange("row_pos")
    beside = Window.partitionBy("row_pos")
    outputs = {
        T.output_name(c, job.trg_language): F.first(F.when(F.col("_cell.column_name") == c, F.col("_cell.value")), ignorenulls=True).over(beside)
        for c in job.columns
    }
    if with_wave:
        outputs["wave"] = F.max("_cell.wave").over(beside)
    return both.withColumns({**outputs, "_cells": F.count("_cell").over(beside)}).where("_is_row and _cells > 0")


def chunk_report(source_rows: DataFrame, job: JobSpec, state: StoreState) -> DataFrame:
    """Each chunk of the split with its outcome: done, below_start, unreadable, failed or pending."""
    rows = split_rows(source_rows, job).select(chunk_of("row_pos", job.chunk_size).alias("chunk_id"))
    per_chunk = rows.groupBy("chunk_id").agg(F.count("*").alias("n_rows"))
    done = state.done_chunks().select("chunk_id", F.col("wave").alias("current_wave"))
    saved = state.manifest.where(F.col("status") == "saved").select("chunk_id").distinct().withColumn("_saved", F.lit(True))
    failed = state.manifest.where(F.col("status") == "failed").select("chunk_id").distinct().withColumn("_failed", F.lit(True))
    c = per_chunk.join(done, "chunk_id", "left").join(saved, "chunk_id", "left").join(failed, "chunk_id", "left")
    status = (
        F.when(F.col("current_wave").isNotNull(), "done")
        .when(F.col("chunk_id") < F.lit(job.start_chunk), "below_start")
        .when(F.col("_saved").isNotNull(), "unreadable")
        .when(F.col("_failed").isNotNull(), "failed")
        .otherwise("pending")
    )
    return c.select("chunk_id", "n_rows", "current_wave", status.alias("status"))


@dataclass
class JobRun:
    job: JobSpec
    result: DataFrame
    report: DataFrame
    outcome: RunOutcome | None


def job_state(tables: JobTables, store: Store, job: JobSpec) -> StoreState:
    described = job_frame(tables.spark, job, template_body(tables, job.template_id))
    return StoreState(described, store.manifest(job_hashes(described)), store.cells(), job.job_key)


def run_job(
    tables: JobTables,
    job: JobSpec,
    store: Store,
    backend: Backend | None,
    tokenizer: Tokenizer | None = None,
    source_rows: DataFrame | None = None,
    compute: bool = True,
    cut_long: bool = False,
    keep_formulas: bool = False,
) -> JobRun:
    """Run one job as a resumable run and return its merged table in source order.

    Chunks with a complete saved wave are reused; pending chunks at or after
    the start chunk are computed; nothing is computed below it.  With
    `compute=False` (or a start past the last chunk) this is a merge-only run
    that loads no model.  `cut_long` sends cells that are too long in pieces,
    and `keep_formulas` sends marks instead of formulas.
    """
    spark = tables.spark
    source = source_rows if source_rows is not None else tables.source_rows
    check_job(tables, job)
    require_chunk_size(job)
    require_start(job.start_chunk)
    body = template_body(tables, job.template_id)
    outcome = None
    if compute:
        if backend is None:
            raise JobError("a backend is needed to compute chunks")
        jobs = job_frame(spark, job, body)
        outcome = run_jobs(
            spark, jobs, split_rows(source, job), store, backend, tokenizer, job_key=job.job_key, cut_long=cut_long, keep_formulas=keep_formulas
        )
    state = job_state(tables, store, job)
    return JobRun(job, merged_result(source, job, state), chunk_report(source, job, state), outcome)


def fresh_store(spark: SparkSession, root: str) -> Store:
    return Store(spark, root)


def resume_store(tables: JobTables, root: str) -> Store:
    """A store that layers new waves under `root` over the tables' own store.

    The first time, the descriptions that the tables hold are recorded as those
    that their chunks were made under, so a job edited later doesn't reuse them.
    """
    spark = tables.spark
    path = f"{root.rstrip('/')}/base_descriptions"
    if not is_written(spark, path):
        described = tables.job_specs.join(tables.prompt_templates.select("template_id", "body"), "template_id", "left")
        job_hashes(described.select(*JOB_COLUMNS).fillna({"max_length": 8000, "compat": False})).write.mode("overwrite").parquet(path)
    return Store(spark, root, base_cells=tables.saved_cells, base_manifest=tables.chunk_log, base_hashes=spark.read.parquet(path))
