"""State of the chunk store: which waves are complete, which chunks are done.

The store holds two tables:

* cells    (job_key, wave, chunk_id, row_pos, column_name, value, saved_at):
           one row per translated cell written in a wave;
* manifest (job_key, chunk_id, wave, n_rows, status, error, written_at):
           one row per chunk attempt, appended only after the wave's data.

A wave w of a chunk is *complete* when the manifest has a `saved` row for it
and the cells of (job, w, chunk) hold exactly `n_rows` distinct positions,
each with one cell for every column the job lists.  A chunk is *done* when it
has a complete wave; its highest complete wave is its *current* wave.  Failed
attempts, damaged waves (missing rows or columns) and waves with no manifest
row never make a chunk done, and repeated manifest rows count once.

All of it is aggregation over the key columns of the cells (no value text):
copies collapse map-side first, per-position counts shuffle by position, and
per-wave counts are combined map-side before the last, small shuffle, so a
chunk that holds most of the store's rows never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType
from pyspark.sql.utils import AnalysisException

from tessera.functions import text as T
from tessera.session import broadcast_small, materialize

CELL_SCHEMA = StructType(
    [
        StructField("job_key", StringType()),
        StructField("wave", LongType()),
        StructField("chunk_id", LongType()),
        StructField("row_pos", LongType()),
        StructField("column_name", StringType()),
        StructField("value", StringType()),
        StructField("saved_at", TimestampNTZType()),
    ]
)
MANIFEST_SCHEMA = StructType(
    [
        StructField("job_key", StringType()),
        StructField("chunk_id", LongType()),
        StructField("wave", LongType()),
        StructField("n_rows", LongType()),
        StructField("status", StringType()),
        StructField("error", StringType()),
        StructField("written_at", TimestampNTZType()),
    ]
)
# Manifest rows also say which description of the job they belong to.
OWN_MANIFEST_SCHEMA = StructType([*MANIFEST_SCHEMA.fields, StructField("job_hash", StringType())])
CELL_COLUMNS = [f.name for f in CELL_SCHEMA.fields]
MANIFEST_COLUMNS = [f.name for f in MANIFEST_SCHEMA.fields]
WAVE_KEY = ["job_key", "chunk_id", "wave"]
# A list of at most this many chunks, some 100 bytes each, is sent to every executor.
MAX_BROADCAST_CHUNKS = 500_000


class Store:
    """A chunk store: the cells and manifest tables of any number of jobs.

    `root` is where new waves and manifest rows are appended:
    `<root>/cells/job_key=<k>/wave=<w>/` and `<root>/manifest/`.  Optional
    base tables (cells and manifest left by earlier runs, or by another
    writer) are read along with it but never modified.  `base_hashes`
    (job_key, job_hash) says which descriptions they were made under.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base_cells: DataFrame | None = None,
        base_manifest: DataFrame | None = None,
        base_hashes: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_cells = base_cells
        self.base_manifest = base_manifest
        self.base_hashes = base_hashes

    @property
    def cells_path(self) -> str:
        return f"{self.root}/cells"

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/manifest"

    def _read(self, path: str, schema: StructType, skip_corrupt: bool = True) -> DataFrame:
        """Read a store table; an unreadable file is skipped, so the chunks it
        held count as damaged and are computed again."""
        try:
            return (
                self.spark.read.schema(schema)
                .option("basePath", path)
                .option("ignoreCorruptFiles", str(skip_corrupt).lower())
                .parquet(path)
            )
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
                return self.spark.createDataFrame([], schema)
            raise

    def cells(self) -> DataFrame:
        own = self._read(self.cells_path, CELL_SCHEMA).select(*CELL_COLUMNS)
        if self.base_cells is not None:
            own = self.base_cells.select(*CELL_COLUMNS).unionByName(own)
        return own

    def written_cells(self) -> DataFrame:
        """Cells written under this root; an unreadable file fails the read."""
        return self._read(self.cells_path, CELL_SCHEMA, skip_corrupt=False).select(*CELL_COLUMNS)

    def manifest(self, hashes: DataFrame | None = None) -> DataFrame:
        """All manifest rows, or, given (job_key, job_hash), only those of these descriptions.

        Rows that name no description belong to any.
        """
        return self.described_manifest(hashes).select(*MANIFEST_COLUMNS)

    def described_manifest(self, hashes: DataFrame | None = None) -> DataFrame:
        """The rows of `manifest` with the description (`job_hash`) that each belongs to."""
        rows = self._read(self.manifest_path, OWN_MANIFEST_SCHEMA).select(*MANIFEST_COLUMNS, "job_hash")
        if self.base_manifest is not None:
            base = self.base_manifest.select(*MANIFEST_COLUMNS)
            if self.base_hashes is None:
                base = base.withColumn("job_hash", F.lit(None).cast("string"))
            else:
                base = base.join(self.base_hashes, "job_key", "left")
            rows = base.select(*rows.columns).unionByName(rows)
        if hashes is not None:
            rows = rows.join(hashes.withColumnRenamed("job_hash", "_current"), "job_key", "left")
            rows = rows.where("job_hash is null or job_hash = _current").drop("_current")
        return rows.select(*MANIFEST_COLUMNS, "job_hash")

    def write_cells(self, cells: DataFrame) -> None:
        """Append one wave's cells; each (job, wave) lands in its own folder."""
        (
            cells.select(*CELL_COLUMNS)
            .write.mode("append")
            .partitionBy("job_key", "wave")
            .parquet(self.cells_path)
        )

    def append_manifest(self, rows: DataFrame) -> None:
        """Append manifest rows.  No coalesce: that would pull the aggregation
        feeding the rows into one task; adaptive execution already merges
        small post-shuffle partitions, so a small append stays one file."""
        if "job_hash" not in rows.columns:
            rows = rows.withColumn("job_hash", F.lit(None).cast("string"))
        rows.select(*MANIFEST_COLUMNS, "job_hash").write.mode("append").parquet(self.manifest_path)

    def retired_waves(self) -> DataFrame:
        """(job_key, wave): the highest wave of each job that was in use before the store was compacted."""
        return self._read(f"{self.root}/retired_waves", StructType([CELL_SCHEMA["job_key"], CELL_SCHEMA["wave"]]))

    def used_waves(self, job_key: str | None = None) -> DataFrame:
        """(job_key, wave): the highest wave of each job ever used, also by cells without a manifest row or before compacting."""
        tables = (self.manifest(), self.cells(), self.retired_waves())
        if job_key is not None:
            tables = tuple(t.where(F.col("job_key") == job_key) for t in tables)
        used = [t.groupBy("job_key").agg(F.max("wave").alias("wave")) for t in tables]
        return used[0].unionByName(used[1]).unionByName(used[2]).groupBy("job_key").agg(F.max("wave").alias("wave"))

    def next_wave(self, job_key: str) -> int:
        """1 + the highest wave the job has used anywhere in the store."""
        used = self.used_waves(job_key).first()
        return 0 if used is None else used["wave"] + 1


def job_column_lists(job_specs: DataFrame) -> DataFrame:
    """Per job: its column list and the number of distinct columns in it."""
    return job_specs.select(
        "job_key",
        F.coalesce(F.col("columns"), F.array().cast("array<string>")).alias("columns"),
        F.size(F.array_distinct(F.coalesce(F.col("columns"), F.array().cast("array<string>")))).alias("n_columns"),
    )


class StoreState:
    """Completeness of every recorded wave, for the jobs of `job_specs`.

    Pass `job_key` to restrict every scan to one job; the filter reaches the
    Parquet readers of both store tables.
    """

    def __init__(self, job_specs: DataFrame, manifest: DataFrame, cells: DataFrame, job_key: str | None = None):
        if job_key is not None:
            job_specs = job_specs.where(F.col("job_key") == job_key)
            manifest = manifest.where(F.col("job_key") == job_key)
            cells = cells.where(F.col("job_key") == job_key)
        self.job_specs = job_specs
        self.manifest = manifest
        self.cells = cells
        self.jobs = job_column_lists(job_specs)

    def cells_of_jobs(self) -> DataFrame:
        """Cells of known jobs, flagged when their column is one the job lists."""
        return self.cells.join(self.jobs, "job_key").withColumn(
            "in_job", F.array_contains("columns", F.col("column_name"))
        )

    def wave_contents(self) -> DataFrame:
        """Per stored (job, wave, chunk): positions, cells and whether every
        position holds one cell for each listed column."""
        c = self.cells_of_jobs().select("job_key", "wave", "chunk_id", "row_pos", "column_name", "in_job", "n_columns")
        # Copies of a cell collapse in the map-side part of this aggregate, so
        # a hot group of repeated rows never reaches one task whole.
        distinct_cells = c.groupBy("job_key", "wave", "chunk_id", "row_pos", "column_name").agg(
            F.count("*").alias("copies"), F.first("in_job").alias("in_job"), F.first("n_columns").alias("n_columns")
        )
        # Per position, then per wave.  The per-wave aggregate is partial on
        # the map side, so its shuffle moves one row per chunk and task, and a
        # chunk with most of the rows still spreads over many tasks.
        per_row = distinct_cells.groupBy("job_key", "wave", "chunk_id", "row_pos").agg(
            F.sum("copies").alias("n_cells"),
            F.count(F.when(F.col("in_job"), True)).alias("job_cells"),
            F.first("n_columns").alias("n_columns"),
        )
        return per_row.groupBy("job_key", "wave", "chunk_id").agg(
            F.count("*").alias("found_rows"),
            F.sum("n_cells").alias("found_cells"),
            F.bool_and(F.col("job_cells") == F.col("n_columns")).alias("rows_whole"),
        )

    def saved_waves(self) -> DataFrame:
        """Distinct saved manifest rows of known jobs, one per (job, chunk, wave)."""
        saved = self.manifest.where(F.col("status") == "saved").groupBy(*WAVE_KEY).agg(F.max("n_rows").alias("n_rows"))
        return saved.join(self.jobs.select("job_key"), "job_key", "left_semi")

    def wave_stats(self) -> DataFrame:
        """Every saved wave with what the store holds for it and `complete`."""
        s = self.saved_waves().join(self.wave_contents(), WAVE_KEY, "left")
        return s.select(
            *WAVE_KEY,
            "n_rows",
            F.coalesce(F.col("found_rows"), F.lit(0)).cast("long").alias("found_rows"),
            F.coalesce(F.col("found_cells"), F.lit(0)).cast("long").alias("found_cells"),
            (
                (F.coalesce(F.col("found_rows"), F.lit(0)) == F.col("n_rows"))
                & F.coalesce(F.col("rows_whole"), F.lit(False))
            ).alias("complete"),
        )

    def complete_waves(self) -> DataFrame:
        return self.wave_stats().where("complete").select(*WAVE_KEY)

    def done_chunks(self) -> DataFrame:
        """(job_key, chunk_id, wave): each done chunk with its current wave."""
        return self.complete_waves().groupBy("job_key", "chunk_id").agg(F.max("wave").alias("wave"))

    def current_cells(self) -> DataFrame:
        """Cells of the current wave of each done chunk, listed columns only.

        The done side holds one row per chunk.  It is settled first and
        broadcast, so that the cells' texts stay where they are.  Past
        MAX_BROADCAST_CHUNKS the join is on (job, chunk) with the wave as a join
        condition rather than a third key, and adaptive execution splits a
        chunk that holds most of the cells.
        """
        listed = self.cells.join(self.jobs, "job_key").where(F.array_contains("columns", F.col("column_name")))
        done = broadcast_small(materialize(self.done_chunks(), "done-chunks"), MAX_BROADCAST_CHUNKS).withColumnRenamed("wave", "_current")
        # Written as a difference, the wave test stays a join condition instead
        # of becoming a third join key, which would partition by wave too.
        on = (
            (listed["job_key"] == done["job_key"])
            & (listed["chunk_id"] == done["chunk_id"])
            & ((listed["wave"] - done["_current"]) == 0)
        )
        return listed.join(done, on).select(*[listed[c] for c in CELL_COLUMNS])

    def complete_wave_cells(self) -> DataFrame:
        """Cells of every complete wave, listed columns only (earlier waves too)."""
        listed = self.cells.join(self.jobs, "job_key").where(F.array_contains("columns", F.col("column_name")))
        return listed.join(self.complete_waves(), WAVE_KEY, "left_semi").select(*CELL_COLUMNS)


def widen_cells(cells: DataFrame, columns: list[str], trg_language: str, keys=("job_key", "chunk_id", "row_pos"), extra=()) -> DataFrame:
    """Pivot long cells (row, column_name, value) into one column per job column.

    A cell is unique per (row, column) within one wave, so `first` simply
    picks it; copies collapse in the map-side part of the aggregate.  With
    the session's `requireAllClusterKeysForDistribution`, the shuffle is on
    (job, chunk, row), so one large chunk spreads over many tasks.
    """
    aggs = [
        F.first(F.when(F.col("column_name") == c, F.col("value")), ignorenulls=True).alias(T.output_name(c, trg_language))
        for c in columns
    ]
    aggs += [F.first(e).alias(e) for e in extra]
    if not aggs:
        return cells.select(*keys).distinct()
    return cells.groupBy(*keys).agg(*aggs)


# ---- Manifest and store audits -------------------------------------------------


def read_chunks(state: StoreState) -> DataFrame:
    """Cells of the current wave of every done chunk of every known job."""
    return state.current_cells().select("job_key", "chunk_id", "wave", "row_pos", "column_name", "value")


def left_out_chunks(state: StoreState) -> DataFrame:
    """Chunk waves a reader leaves out: damaged saved waves and unrecorded data."""
    damaged = state.wave_stats().where(~F.col("complete")).select(*WAVE_KEY, F.lit("damaged").alias("reason"))
    recorded = state.manifest.select(*WAVE_KEY).distinct()
    unrecorded = (
        state.cells.join(state.jobs.select("job_key"), "job_key", "left_semi")
        .select(*WAVE_KEY)
        .distinct()
        .join(recorded, WAVE_KEY, "left_anti")
        .select(*WAVE_KEY, F.lit("unrecorded").alias("reason"))
    )
    return damaged.unionByName(unrecorded)


def merge_chunks(state: StoreState) -> DataFrame:
    """Every complete wave's cells: a chunk complete in two waves appears twice."""
    return state.complete_wave_cells().select("job_key", "chunk_id", "wave", "row_pos", "column_name", "value")


def damaged_chunks(state: StoreState) -> DataFrame:
    return state.wave_stats().where(~F.col("complete")).select(
        "job_key", "chunk_id", "wave", "n_rows", "found_rows", "found_cells"
    )


def orphan_chunk_data(manifest: DataFrame, cells: DataFrame) -> DataFrame:
    """Saved chunk data that no manifest row of any status records."""
    recorded = manifest.select(*WAVE_KEY).distinct()
    return (
        cells.join(recorded, WAVE_KEY, "left_anti")
        .groupBy("job_key", "wave", "chunk_id")
        .agg(
            F.count_distinct("row_pos").alias("n_rows"),
            F.count("*").alias("n_cells"),
            F.max("saved_at").alias("last_saved"),
        )
    )


def latest_chunk_status(manifest: DataFrame) -> DataFrame:
    """Per recorded chunk: latest wave and status, attempts, first saved wave, last error."""
    m = manifest.select("job_key", "chunk_id", "wave", "status", "error").distinct()
    per_wave = m.groupBy("job_key", "chunk_id", "wave").agg(
        F.bool_or(F.col("status") == "saved").alias("saved"),
        F.bool_or(F.col("status") == "failed").alias("failed"),
        F.min(F.when(F.col("status") == "failed", F.col("error"))).alias("min_error"),
    )
    agg = per_wave.groupBy("job_key", "chunk_id").agg(
        F.max("wave").alias("wave"),
        F.max_by(F.when(F.col("saved"), "saved").otherwise("failed"), "wave").alias("status"),
        F.count("*").alias("n_attempts"),
        F.min(F.when(F.col("saved"), F.col("wave"))).alias("first_saved_wave"),
        F.max(F.when(F.col("failed"), F.col("wave"))).alias("_last_failed_wave"),
        F.max_by(F.col("min_error"), F.when(F.col("failed"), F.col("wave"))).alias("last_error"),
    )
    return agg.select("job_key", "chunk_id", "wave", "status", F.col("n_attempts").cast("long"), "first_saved_wave", "last_error")


def wave_throughput(manifest: DataFrame) -> DataFrame:
    saved = manifest.where(F.col("status") == "saved")
    per_chunk = saved.groupBy("job_key", "wave", "chunk_id").agg(
        F.max("n_rows").alias("n_rows"), F.min("written_at").alias("first"), F.max("written_at").alias("last")
    )
    agg = per_chunk.groupBy("job_key", "wave").agg(
        F.count("*").alias("saved_chunks"),
        F.sum("n_rows").alias("saved_rows"),
        F.min("first").alias("first_written"),
        F.max("last").alias("last_written"),
    )
    seconds = F.unix_micros(F.col("last_written").cast("timestamp")) - F.unix_micros(F.col("first_written").cast("timestamp"))
    return agg.select(
        "job_key",
        "wave",
        F.col("saved_chunks").cast("long"),
        F.col("saved_rows").cast("long"),
        "first_written",
        "last_written",
        (seconds / F.lit(60_000_000.0)).alias("minutes"),
    )


def error_key(error) -> "F.Column":
    """An error message compared without case or outer whitespace."""
    return F.lower(T.trim_ws(error))


def failed_chunk_errors(state: StoreState) -> DataFrame:
    failed = (
        state.manifest.where(F.col("status") == "failed")
        .select(*WAVE_KEY, error_key(F.col("error")).alias("error_key"))
        .distinct()
    )
    done = state.done_chunks().select("job_key", "chunk_id", F.lit(True).alias("_done"))
    f = failed.join(done, ["job_key", "chunk_id"], "left")
    return f.groupBy("job_key", "error_key").agg(
        F.count_distinct("chunk_id", "wave").alias("n_attempts"),
        F.count_distinct("chunk_id").alias("n_chunks"),
        F.count_distinct(F.when(F.col("_done").isNull(), F.col("chunk_id"))).alias("n_unresolved"),
    ).select("job_key", "error_key", *[F.col(c).cast("long") for c in ("n_attempts", "n_chunks", "n_unresolved")])


def stuck_chunks(state: StoreState) -> DataFrame:
    failed = state.manifest.where(F.col("status") == "failed").select(*WAVE_KEY, "error").distinct()
    per_wave = failed.groupBy(*WAVE_KEY).agg(F.min("error").alias("error"))
    per_chunk = per_wave.groupBy("job_key", "chunk_id").agg(
        F.count("*").alias("n_failed_waves"),
        F.max("wave").alias("last_failed_wave"),
        F.max_by("error", "wave").alias("last_error"),
    )
    return per_chunk.join(state.done_chunks(), ["job_key", "chunk_id"], "left_anti").select(
        "job_key", "chunk_id", F.col("n_failed_waves").cast("long"), "last_failed_wave", "last_error"
    )


def rerun_disagreement(state: StoreState) -> DataFrame:
    """Cells of chunks complete in two or more waves, and whether the waves agree."""
    complete = state.complete_waves()
    multi = complete.groupBy("job_key", "chunk_id").agg(F.count("*").alias("n_waves")).where("n_waves >= 2")
    cells = state.complete_wave_cells().join(multi, ["job_key", "chunk_id"])
    # Null is a value of its own: count distinct over a wrapper that keeps it.
    agg = cells.groupBy("job_key", "row_pos", "column_name", "chunk_id").agg(
        F.first("n_waves").alias("n_waves"),
        F.count_distinct(F.struct(F.col("value"))).alias("n_values"),
    )
    return agg.select(
        "job_key",
        "row_pos",
        "column_name",
        "chunk_id",
        F.col("n_waves").cast("long"),
        F.col("n_values").cast("long"),
        (F.col("n_values") == 1).alias("same"),
    )


def stale_store_chunks(job_specs: DataFrame, source_rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Cells that do not fit their job's current description, with the first problem."""
    jobs = job_specs.select("job_key", "dataset", "config", "split", "columns", "chunk_size")
    c = cells.select("job_key", "wave", "chunk_id", "row_pos", "column_name").join(jobs, "job_key", "left")
    in_split = source_rows.select("dataset", "config", "split", "row_pos").distinct().withColumn("_in_split", F.lit(True))
    c = c.join(in_split, ["dataset", "config", "split", "row_pos"], "left")
    problem = (
        F.when(F.col("columns").isNull() & F.col("chunk_size").isNull() & F.col("dataset").isNull(), "unknown_job")
        .when(~F.coalesce(F.array_contains("columns", F.col("column_name")), F.lit(False)), "column_not_in_job")
        .when(
            (F.col("chunk_size") < 1)
            | (F.col("chunk_id") != F.call_function("div", F.col("row_pos"), F.col("chunk_size"))),
            "wrong_chunk",
        )
        .when(F.col("_in_split").isNull(), "row_not_in_split")
    )
    return c.withColumn("problem", problem).where(F.col("problem").isNotNull()).select(
        "job_key", "wave", "chunk_id", "row_pos", "column_name", "problem"
    )


# ---- Equivalent SQL (DuckDB, tables as views) -------------------------------------

# Complete waves and done chunks of every known job, as common table expressions.
DONE_CHUNKS_CTE = """
WITH jobs AS (
  SELECT job_key, coalesce(columns, []) AS columns, len(list_distinct(coalesce(columns, []))) AS n_columns FROM job_specs),
stored AS (
  SELECT DISTINCT s.job_key, s.wave, s.chunk_id, s.row_pos, s.column_name,
         list_contains(j.columns, s.column_name) AS in_job, j.n_columns
  FROM saved_cells s JOIN jobs j USING (job_key)),
per_row AS (
  SELECT job_key, wave, chunk_id, row_pos,
         count(DISTINCT CASE WHEN in_job THEN column_name END) AS job_cells, any_value(n_columns) AS n_columns
  FROM stored GROUP BY ALL),
contents AS (
  SELECT job_key, wave, chunk_id, count(*) AS found_rows, bool_and(job_cells = n_columns) AS whole
  FROM per_row GROUP BY ALL),
saved AS (
  SELECT job_key, chunk_id, wave, max(n_rows) AS n_rows FROM chunk_log
  WHERE status = 'saved' AND job_key IN (SELECT job_key FROM jobs) GROUP BY ALL),
wave_stats AS (
  SELECT s.job_key, s.chunk_id, s.wave, s.n_rows,
         coalesce(c.found_rows, 0) AS found_rows,
         coalesce(c.found_rows, 0) = s.n_rows AND coalesce(c.whole, false) AS complete
  FROM saved s LEFT JOIN contents c USING (job_key, chunk_id, wave)),
complete_waves AS (SELECT job_key, chunk_id, wave FROM wave_stats WHERE complete),
done AS (SELECT job_key, chunk_id, max(wave) AS wave FROM complete_waves GROUP BY ALL),
current_cells AS (
  SELECT s.* FROM saved_cells s JOIN done d USING (job_key, chunk_id, wave) JOIN jobs j USING (job_key)
  WHERE list_contains(j.columns, s.column_name))
"""

READ_CHUNKS_SQL = DONE_CHUNKS_CTE + """
SELECT job_key, chunk_id, wave, row_pos, column_name, value FROM current_cells
"""

MERGE_CHUNKS_SQL = DONE_CHUNKS_CTE + """
SELECT s.job_key, s.chunk_id, s.wave, s.row_pos, s.column_name, s.value
FROM saved_cells s JOIN complete_waves w USING (job_key, chunk_id, wave) JOIN jobs j USING (job_key)
WHERE list_contains(j.columns, s.column_name) AND s.job_key = '77dd1a55882ecaeb'
"""

DAMAGED_CHUNKS_SQL = DONE_CHUNKS_CTE + """
SELECT w.job_key, w.chunk_id, w.wave, w.n_rows, w.found_rows,
       (SELECT count(*) FROM saved_cells s WHERE s.job_key = w.job_key AND s.wave = w.wave AND s.chunk_id = w.chunk_id) AS found_cells
FROM wave_stats w WHERE NOT complete
"""

ORPHAN_CHUNK_DATA_SQL = """
SELECT job_key, wave, chunk_id, count(DISTINCT row_pos) AS n_rows, count(*) AS n_cells, max(saved_at) AS last_saved
FROM saved_cells s
WHERE NOT EXISTS (SELECT 1 FROM chunk_log m WHERE m.job_key = s.job_key AND m.chunk_id = s.chunk_id AND m.wave = s.wave)
GROUP BY ALL
"""

LATEST_CHUNK_STATUS_SQL = """
WITH m AS (SELECT DISTINCT job_key, chunk_id, wave, status, error FROM chunk_log),
per_wave AS (
  SELECT job_key, chunk_id, wave, bool_or(status = 'saved') AS saved, bool_or(status = 'failed') AS failed,
         min(CASE WHEN status = 'failed' THEN error END) AS min_error
  FROM m GROUP BY ALL)
SELECT job_key, chunk_id, max(wave) AS wave,
       arg_max(CASE WHEN saved THEN 'saved' ELSE 'failed' END, wave) AS status,
       count(*) AS n_attempts,
       min(CASE WHEN saved THEN wave END) AS first_saved_wave,
       arg_max(min_error, wave) FILTER (WHERE failed) AS last_error
FROM per_wave GROUP BY ALL
"""

WAVE_THROUGHPUT_SQL = """
WITH c AS (
  SELECT job_key, wave, chunk_id, max(n_rows) AS n_rows, min(written_at) AS f, max(written_at) AS l
  FROM chunk_log WHERE status = 'saved' GROUP BY ALL)
SELECT job_key, wave, count(*) AS saved_chunks, sum(n_rows) AS saved_rows, min(f) AS first_written, max(l) AS last_written,
       (epoch_us(max(l)) - epoch_us(min(f))) / 60000000.0 AS minutes
FROM c GROUP BY ALL
"""

FAILED_CHUNK_ERRORS_SQL = DONE_CHUNKS_CTE + """
, failed AS (
  SELECT DISTINCT job_key, chunk_id, wave, lower(trim(error, {ws})) AS error_key FROM chunk_log WHERE status = 'failed')
SELECT f.job_key, f.error_key, count(DISTINCT (f.chunk_id, f.wave)) AS n_attempts, count(DISTINCT f.chunk_id) AS n_chunks,
       count(DISTINCT CASE WHEN d.chunk_id IS NULL THEN f.chunk_id END) AS n_unresolved
FROM failed f LEFT JOIN done d USING (job_key, chunk_id) GROUP BY ALL
""".replace("{ws}", T.WHITESPACE_SQL)

STUCK_CHUNKS_SQL = DONE_CHUNKS_CTE + """
, per_wave AS (
  SELECT job_key, chunk_id, wave, min(error) AS error FROM chunk_log WHERE status = 'failed' GROUP BY ALL)
SELECT p.job_key, p.chunk_id, count(*) AS n_failed_waves, max(p.wave) AS last_failed_wave, arg_max(p.error, p.wave) AS last_error
FROM per_wave p WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.job_key = p.job_key AND d.chunk_id = p.chunk_id)
GROUP BY ALL
"""

RERUN_DISAGREEMENT_SQL = DONE_CHUNKS_CTE + """
, multi AS (SELECT job_key, chunk_id, count(*) AS n_waves FROM complete_waves GROUP BY ALL HAVING count(*) >= 2),
cw AS (
  SELECT s.* FROM saved_cells s JOIN complete_waves w USING (job_key, chunk_id, wave) JOIN jobs j USING (job_key)
  WHERE list_contains(j.columns, s.column_name))
SELECT c.job_key, c.row_pos, c.column_name, c.chunk_id, any_value(m.n_waves) AS n_waves,
       count(DISTINCT coalesce('v' || c.value, 'null')) AS n_values,
       count(DISTINCT coalesce('v' || c.value, 'null')) = 1 AS same
FROM cw c JOIN multi m USING (job_key, chunk_id) GROUP BY c.job_key, c.row_pos, c.column_name, c.chunk_id
"""

STALE_STORE_CHUNKS_SQL = """
WITH j AS (SELECT job_key, dataset, config, split, columns, chunk_size, true AS known FROM job_specs)
SELECT s.job_key, s.wave, s.chunk_id, s.row_pos, s.column_name,
  CASE WHEN j.known IS NULL THEN 'unknown_job'
       WHEN NOT coalesce(list_contains(j.columns, s.column_name), false) THEN 'column_not_in_job'
       WHEN j.chunk_size < 1 OR s.chunk_id <> s.row_pos // j.chunk_size THEN 'wrong_chunk'
       WHEN NOT EXISTS (SELECT 1 FROM source_rows r WHERE r.dataset = j.dataset AND r.config = j.config
                        AND r.split = j.split AND r.row_pos = s.row_pos) THEN 'row_not_in_split'
  END AS problem
FROM saved_cells s LEFT JOIN j USING (job_key)
WHERE problem IS NOT NULL
"""

RESTORE_ORDER_SQL = DONE_CHUNKS_CTE + """
, w AS (
  SELECT row_pos, chunk_id,
         max(CASE WHEN column_name = 'problem' THEN value END) AS problem_Vietnamese,
         max(CASE WHEN column_name = 'solution' THEN value END) AS solution_Vietnamese
  FROM current_cells WHERE job_key = '77dd1a55882ecaeb' GROUP BY ALL)
SELECT row_number() OVER (ORDER BY row_pos) - 1 AS seq, row_pos, row_pos // 20 AS chunk_id, problem_Vietnamese, solution_Vietnamese
FROM w
"""

MERGE_STORES_SQL = DONE_CHUNKS_CTE + """
, w AS (
  SELECT c.job_key, c.row_pos, js.trg_language,
         max(CASE WHEN column_name = 'problem' THEN value END) AS p,
         max(CASE WHEN column_name = 'solution' THEN value END) AS s
  FROM current_cells c JOIN job_specs js USING (job_key)
  WHERE c.job_key IN ('77dd1a55882ecaeb', '46032b5d2c71027d') GROUP BY ALL),
x AS (
  SELECT w.* FROM w JOIN job_specs js USING (job_key)
  WHERE EXISTS (SELECT 1 FROM source_rows r WHERE r.dataset = js.dataset AND r.config = js.config AND r.split = js.split AND r.row_pos = w.row_pos))
SELECT job_key, row_pos, row_pos // 20 AS chunk_id,
       CASE WHEN trg_language = 'Vietnamese' THEN p END AS problem_Vietnamese,
       CASE WHEN trg_language = 'Vietnamese' THEN s END AS solution_Vietnamese,
       CASE WHEN trg_language = 'German' THEN p END AS problem_German,
       CASE WHEN trg_language = 'German' THEN s END AS solution_German
FROM x
"""
