"""Chunking: row positions, chunk ids, chunk plans and position ranges.

A split's rows are cut into consecutive runs of `chunk_size` positions.  The
chunk of position p is `p div chunk_size`.  When positions must be computed
from an ordering (rather than read from a stored `row_pos`), `number_rows`
assigns dense 0-based positions without a global window: it range-partitions
on the ordering, writes the sorted partitions once, numbers rows inside each
and adds each partition's offset from a table of per-partition counts (one
row per partition, broadcast by construction).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.operators.jobs import JobError, JobSpec, chunk_of, split_rows
from tessera.session import materialize, shuffle_partitions

_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order_by: list[str], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add a dense 0-based position following `order_by` (which must be a total order).

    One range shuffle.  Its sorted partitions are written once under the shared
    checkpoint folder, so the per-partition counts and the numbered rows are
    read from the same fixed data: a range partitioner that sampled again
    could draw other bounds.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    keys = [F.col(c).asc_nulls_first() for c in order_by]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    # Within a partition the generated id counts rows in sorted order; the
    # partition index sits in the upper bits.
    ranged = materialize(ranged.withColumn("_rid", F.monotonically_increasing_id()), "numbered-rows")
    ranged = ranged.withColumn("_part", F.shiftright("_rid", 33)).withColumn("_idx", F.col("_rid").bitwiseAND(F.lit(_LOW_BITS)))
    counts = ranged.groupBy("_part").agg(F.count("*").alias("_n"))
    # One row per partition: a window without partitioning is fine here.
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(materialize(offsets, "numbered-offsets")), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_idx")).cast("long"))
        .drop("_rid", "_part", "_idx", "_offset")
    )


def require_chunk_size(job: JobSpec) -> None:
    if job.chunk_size is None or job.chunk_size < 1:
        raise JobError(f"chunk size must be at least 1, got {job.chunk_size}")


def require_start(start: int) -> None:
    if start is None or start < 0:
        raise JobError(f"start chunk must not be negative, got {start}")


def with_chunks(rows: DataFrame, chunk_size: int, position: str = "row_pos") -> DataFrame:
    return rows.withColumn("chunk_id", chunk_of(position, chunk_size))


def assign_chunks(source_rows: DataFrame, job: JobSpec, order_by: str = "row_pos") -> DataFrame:
    """Number the split's rows by `order_by` (ties by row_pos) and give each its chunk."""
    require_chunk_size(job)
    if order_by not in ("row_pos", "added_at"):
        raise JobError(f"cannot order by {order_by!r}")
    order = ["row_pos"] if order_by == "row_pos" else [order_by, "row_pos"]
    rows = split_rows(source_rows, job).select(*dict.fromkeys(["row_pos", *order]))
    numbered = number_rows(rows, order)
    return numbered.select("row_pos", "position", chunk_of("position", job.chunk_size).alias("chunk_id"))


def plan_chunks(source_rows: DataFrame, job: JobSpec) -> DataFrame:
    """One row per chunk holding a split row: bounds, row count and store name."""
    require_chunk_size(job)
    rows = split_rows(source_rows, job).select("row_pos")
    last = rows.agg(F.max("row_pos")).first()[0]
    if last is None:
        return rows.select(
            F.lit(None).cast("long").alias("chunk_id"),
            F.lit(None).cast("long").alias("start_pos"),
            F.lit(None).cast("long").alias("end_pos"),
            F.lit(None).cast("long").alias("n_rows"),
            F.lit(None).cast("string").alias("name"),
        ).where(F.lit(False))
    b = job.chunk_size
    per_chunk = with_chunks(rows, b).groupBy("chunk_id").agg(F.count("*").alias("n_rows"))
    start = F.col("chunk_id") * F.lit(b)
    return per_chunk.select(
        "chunk_id",
        start.cast("long").alias("start_pos"),
        F.least(start + F.lit(b), F.lit(last + 1)).cast("long").alias("end_pos"),
        F.col("n_rows").cast("long"),
        T.chunk_name("chunk_id").alias("name"),
    )


def select_rows(source_rows: DataFrame, job: JobSpec, start: int, end: int) -> DataFrame:
    """Split rows with start <= row_pos < end; the range reaches the Parquet scan."""
    return split_rows(source_rows, job).where((F.col("row_pos") >= start) & (F.col("row_pos") < end))


def resume_from(source_rows: DataFrame, job: JobSpec, start_chunk: int | None = None) -> DataFrame:
    """Split rows whose chunk is at or after the start chunk."""
    require_chunk_size(job)
    start = job.start_chunk if start_chunk is None else start_chunk
    require_start(start)
    rows = split_rows(source_rows, job).where(F.col("row_pos") >= F.lit(start) * F.lit(job.chunk_size))
    return with_chunks(rows.select("row_pos"), job.chunk_size)


def split_counts(source_rows: DataFrame) -> DataFrame:
    return source_rows.groupBy("dataset", "config", "split").agg(F.count("*").alias("n_rows"))


def split_chunk_counts(job_specs: DataFrame, source_rows: DataFrame) -> DataFrame:
    """Per runnable job: split rows, chunks and the size of the last chunk."""
    jobs = job_specs.where(F.col("chunk_size") >= 1).select("job_key", "dataset", "config", "split", "chunk_size")
    j = jobs.join(split_counts(source_rows), ["dataset", "config", "split"])
    n, b = F.col("n_rows"), F.col("chunk_size")
    n_chunks = F.call_function("div", n + b - F.lit(1), b)
    return j.select(
        "job_key",
        n.cast("long").alias("n_rows"),
        n_chunks.cast("long").alias("n_chunks"),
        F.when(n > 0, n - (n_chunks - 1) * b).cast("long").alias("last_chunk_rows"),
    )


# ---- Equivalent SQL (DuckDB, tables as views), for the example job ------------------

_EXAMPLE_SPLIT = """
WITH j AS (SELECT * FROM job_specs WHERE job_key = '{job}'),
rows AS (SELECT r.* FROM source_rows r JOIN j USING (dataset, config, split))
"""

ASSIGN_CHUNKS_SQL = _EXAMPLE_SPLIT.replace("{job}", "77dd1a55882ecaeb") + """
SELECT row_pos, row_number() OVER (ORDER BY row_pos) - 1 AS position,
       (row_number() OVER (ORDER BY row_pos) - 1) // (SELECT chunk_size FROM j) AS chunk_id
FROM rows
"""

PLAN_CHUNKS_SQL = _EXAMPLE_SPLIT.replace("{job}", "77dd1a55882ecaeb") + """
SELECT row_pos // (SELECT chunk_size FROM j) AS chunk_id,
       row_pos // (SELECT chunk_size FROM j) * (SELECT chunk_size FROM j) AS start_pos,
       least(row_pos // (SELECT chunk_size FROM j) * (SELECT chunk_size FROM j) + (SELECT chunk_size FROM j),
             (SELECT max(row_pos) FROM rows) + 1) AS end_pos,
       count(*) AS n_rows, printf('chunk_%05d', row_pos // (SELECT chunk_size FROM j)) AS name
FROM rows GROUP BY ALL
"""

SELECT_ROWS_SQL = _EXAMPLE_SPLIT.replace("{job}", "77dd1a55882ecaeb") + """
SELECT * FROM rows WHERE row_pos >= 20 AND row_pos < 60
"""

RESUME_FROM_SQL = _EXAMPLE_SPLIT.replace("{job}", "dde37083d0f04b58") + """
SELECT row_pos, row_pos // (SELECT chunk_size FROM j) AS chunk_id FROM rows
WHERE row_pos // (SELECT chunk_size FROM j) >= (SELECT start_chunk FROM j)
"""

SPLIT_CHUNK_COUNTS_SQL = """
WITH c AS (SELECT dataset, config, split, count(*) AS n FROM source_rows GROUP BY ALL)
SELECT j.job_key, c.n AS n_rows, (c.n + j.chunk_size - 1) // j.chunk_size AS n_chunks,
       c.n - ((c.n + j.chunk_size - 1) // j.chunk_size - 1) * j.chunk_size AS last_chunk_rows
FROM job_specs j JOIN c USING (dataset, config, split) WHERE j.chunk_size >= 1
"""

DROP_FAILED_CHUNKS_SQL = _EXAMPLE_SPLIT.replace("{job}", "7c790d3e71481ac2") + """
, bad AS (
  SELECT DISTINCT row_pos // 20 AS chunk_id FROM rows
  WHERE problem IS NULL OR problem = '' OR solution IS NULL OR solution = '')
SELECT row_pos, row_pos // 20 AS chunk_id FROM rows WHERE row_pos // 20 NOT IN (SELECT chunk_id FROM bad)
"""
