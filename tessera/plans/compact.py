"""Compacting a chunk store, and gathering its translations by source cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import store as S
from tessera.session import materialize


def cell_outcomes(state: S.StoreState) -> DataFrame:
    """Every stored cell with its `outcome`: `kept`, or the first reason why merged results do not use it."""
    stats = materialize(state.wave_stats(), "wave-stats")
    current = stats.where("complete").groupBy("job_key", "chunk_id").agg(F.max("wave").alias("current"))
    waves = stats.join(current, ["job_key", "chunk_id"], "left").select(*S.WAVE_KEY, "complete", "current")
    outcome = (
        F.when(F.col("columns").isNull(), "unknown_job")
        .when(~F.array_contains("columns", F.col("column_name")), "foreign_column")
        .when(F.col("complete").isNull(), "unrecorded")
        .when(~F.col("complete"), "damaged")
        .when(F.col("wave") != F.col("current"), "superseded")
        .otherwise("kept")
    )
    cells = state.cells.join(state.jobs, "job_key", "left").join(waves, S.WAVE_KEY, "left")
    return cells.select(*S.CELL_COLUMNS, outcome.alias("outcome"))


def compact_store(job_specs: DataFrame, old: S.Store, new: S.Store, hashes: DataFrame | None = None) -> DataFrame:
    """Write the cells that merged results use to the empty store `new`, and count all cells by outcome.

    `old` is only read, so it stays valid until its users switch to `new`.
    The manifest, without which no chunk counts as done, is written last, once
    the cells are read back whole.  It keeps failed attempts and the rows of
    kept waves.  Wave numbers that `old` used are never given out again.  Pass
    `hashes` (job_key, job_hash) to keep only chunks of these descriptions.
    """
    records = old.described_manifest(hashes)
    state = S.StoreState(job_specs, records.select(*S.MANIFEST_COLUMNS), old.cells())
    cells = materialize(cell_outcomes(state), "cell-outcomes")
    per_chunk = cells.groupBy("job_key", "outcome", "chunk_id").agg(F.count("*").alias("n"))
    report = materialize(
        per_chunk.groupBy("job_key", "outcome").agg(F.sum("n").alias("n_cells"), F.count("chunk_id").alias("n_chunks")), "compacted"
    )
    kept = cells.where("outcome = 'kept'")
    # Few files per wave, while a wave with most of the cells still spreads over tasks.
    new.write_cells(old.spark.sql("SELECT /*+ REBALANCE(job_key, wave) */ * FROM {kept}", kept=kept))
    expected = report.where("outcome = 'kept'").agg(F.coalesce(F.sum("n_cells"), F.lit(0))).first()[0]
    if new.written_cells().count() != expected:
        raise RuntimeError(f"the compacted store at {new.root} does not hold all {expected} cells; keep using the old one")
    used = old.manifest().select("job_key", "wave").unionByName(cells.select("job_key", "wave")).unionByName(old.retired_waves())
    used.groupBy("job_key").agg(F.max("wave").alias("wave")).write.parquet(f"{new.root}/retired_waves")
    waves = kept.select(*S.WAVE_KEY).distinct()
    # Chunks of jobs without columns have no cells: their saved rows alone make them done.
    bare = state.jobs.where("n_columns = 0").select("job_key")
    saved = records.where("status = 'saved'")
    new.append_manifest(
        records.where("status <> 'saved'")
        .unionByName(saved.join(waves, S.WAVE_KEY, "left_semi").select(*records.columns))
        .unionByName(saved.join(bare, "job_key", "left_semi").select(*records.columns))
    )
    return report


def multilingual_corpus(state: S.StoreState, source_rows: DataFrame) -> DataFrame:
    """One row per translated source cell, with its finished translations sorted by language.

    Where several jobs translate a cell into one language, the latest job
    counts, then the greatest job_key.  Languages are compared exactly.
    """
    row = ["dataset", "config", "split", "row_pos"]
    jobs = state.job_specs.select("job_key", "dataset", "config", "split", "trg_language", "created_at")
    cells = state.current_cells().where("value is not null").join(jobs, "job_key")
    latest = cells.groupBy(*row, "column_name", "trg_language").agg(F.max(F.struct("created_at", "job_key", "value")).alias("latest"))
    entry = F.struct(F.col("trg_language").alias("language"), F.col("latest.value").alias("value"))
    translated = latest.groupBy(*row, "column_name").agg(F.sort_array(F.collect_list(entry)).alias("translations"))
    texts = [f.name for f in source_rows.schema.fields if f.dataType.simpleString() == "string"]
    sources = source_rows.groupBy(*row).agg(F.first(F.struct(*[F.col(c).alias(f"_{c}") for c in texts])).alias("texts"))
    text = F.coalesce(*[F.when(F.col("column_name") == c, F.col(f"texts._{c}")) for c in texts])
    return translated.join(sources, row).select(*row, "column_name", text.alias("text"), "translations")


# ---- Equivalent SQL (DuckDB, tables as views) -------------------------------------

COMPACT_STORE_SQL = S.DONE_CHUNKS_CTE + """,
outcomes AS (
  SELECT s.job_key, s.chunk_id,
         CASE WHEN j.job_key IS NULL THEN 'unknown_job'
              WHEN NOT list_contains(j.columns, s.column_name) THEN 'foreign_column'
              WHEN w.job_key IS NULL THEN 'unrecorded'
              WHEN NOT w.complete THEN 'damaged'
              WHEN d.wave <> s.wave THEN 'superseded'
              ELSE 'kept' END AS outcome
  FROM saved_cells s LEFT JOIN jobs j USING (job_key)
  LEFT JOIN wave_stats w ON w.job_key = s.job_key AND w.chunk_id = s.chunk_id AND w.wave = s.wave
  LEFT JOIN done d ON d.job_key = s.job_key AND d.chunk_id = s.chunk_id)
SELECT job_key, outcome, count(*) AS n_cells, count(DISTINCT chunk_id) AS n_chunks FROM outcomes GROUP BY ALL
"""

MULTILINGUAL_CORPUS_SQL = S.DONE_CHUNKS_CTE + """,
ranked AS (
  SELECT j.dataset, j.config, j.split, c.row_pos, c.column_name, j.trg_language, c.value,
         row_number() OVER (PARTITION BY j.dataset, j.config, j.split, c.row_pos, c.column_name, j.trg_language
                            ORDER BY j.created_at DESC, j.job_key DESC) AS n
  FROM current_cells c JOIN job_specs j USING (job_key) WHERE c.value IS NOT NULL),
sources AS (
  SELECT DISTINCT ON (dataset, config, split, row_pos) dataset, config, split, row_pos, problem, solution, hint, origin FROM source_rows)
SELECT r.dataset, r.config, r.split, r.row_pos, r.column_name,
       any_value(CASE r.column_name WHEN 'problem' THEN s.problem WHEN 'solution' THEN s.solution
                                    WHEN 'hint' THEN s.hint WHEN 'origin' THEN s.origin END) AS text,
       list({'language': r.trg_language, 'value': r.value} ORDER BY r.trg_language) AS translations
FROM ranked r JOIN sources s USING (dataset, config, split, row_pos) WHERE r.n = 1 GROUP BY ALL
"""
