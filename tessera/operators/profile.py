"""Profiles of source cells and of the prompts they make, per job or per split.

These size and de-risk a job before any model runs: how long cells are, how
many repeat, which would break the clean-up, which prompts exceed the token
limit.  All are aggregations over the long form of the source columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.operators import jobs as jobs_module
from tessera.operators.jobs import chunk_of

SPLIT_KEY = ["dataset", "config", "split"]
PROFILE_COLUMNS = ("problem", "solution", "hint")


def split_cells(source_rows: DataFrame, columns=PROFILE_COLUMNS) -> DataFrame:
    """One row per (split row, column): the long form of the text columns."""
    return source_rows.select(*SPLIT_KEY, "row_pos", *columns).unpivot(
        [*SPLIT_KEY, "row_pos"], list(columns), "column_name", "cell"
    )


def length_bucket(n) -> F.Column:
    return (
        F.when(n.isNull(), "null")
        .when(n == 0, "0")
        .when(n < 100, "1-99")
        .when(n < 1000, "100-999")
        .when(n < 8000, "1000-7999")
        .otherwise("8000+")
    )


def prompt_length_histogram(source_rows: DataFrame, columns=PROFILE_COLUMNS) -> DataFrame:
    cells = split_cells(source_rows, columns)
    return cells.groupBy(*SPLIT_KEY, "column_name", length_bucket(F.length("cell")).alias("bucket")).agg(
        F.count("*").cast("long").alias("n")
    )


def approx_length_quantiles(source_rows: DataFrame, columns=PROFILE_COLUMNS, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 of cell lengths; rank error at most 1/accuracy of the cells."""
    cells = split_cells(source_rows, columns).where(F.col("cell").isNotNull())
    g = cells.groupBy(*SPLIT_KEY, "column_name").agg(
        F.count("*").cast("long").alias("n_cells"),
        F.percentile_approx(F.length("cell"), [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        *SPLIT_KEY,
        "column_name",
        "n_cells",
        *[F.col("_q")[i].cast("long").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def approx_distinct_cells(source_rows: DataFrame, columns=PROFILE_COLUMNS, rsd: float = 0.01) -> DataFrame:
    """Distinct non-null texts per split column, by HyperLogLog++ (relative standard error `rsd`)."""
    cells = split_cells(source_rows, columns).where(F.col("cell").isNotNull())
    return cells.groupBy(*SPLIT_KEY, "column_name").agg(
        F.count("*").cast("long").alias("n_cells"),
        F.approx_count_distinct("cell", rsd).cast("double").alias("n_distinct"),
    )


def source_cell_profile(source_rows: DataFrame, columns=PROFILE_COLUMNS) -> DataFrame:
    cells = split_cells(source_rows, columns)
    c = F.col("cell")

    def n(cond):
        return F.count(F.when(cond, True)).cast("long")

    return cells.groupBy(*SPLIT_KEY, "column_name").agg(
        F.count("*").cast("long").alias("n_rows"),
        n(c.isNull()).alias("n_null"),
        n(F.length(c) == 0).alias("n_empty"),
        n(T.is_blank(c)).alias("n_blank"),
        n(T.is_padded(c)).alias("n_padded"),
        n(F.call_function("instr", c, F.lit(T.TRIPLE_QUOTE)) > 0).alias("n_triple_quote"),
        F.max(F.length(c)).cast("long").alias("max_chars"),
    )


def job_split_cells(jobs: DataFrame, source_rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (job, split row, listed column) with the job's settings.

    `jobs` needs job_key, dataset, config, split, columns, chunk_size,
    start_chunk, max_length, src_language, trg_language and body.  The join
    to the source rows is on the split; each source row meets only the jobs
    of its own split.
    """
    j = jobs.select(
        "job_key",
        *SPLIT_KEY,
        "columns",
        "chunk_size",
        "start_chunk",
        "max_length",
        "compat",
        T.template_segments(F.col("body"), F.col("src_language"), F.col("trg_language")).alias("segments"),
    )
    rows = source_rows.select(*SPLIT_KEY, "row_pos", *columns).join(j, SPLIT_KEY)
    long = rows.unpivot(
        ["job_key", "row_pos", "columns", "chunk_size", "start_chunk", "max_length", "compat", "segments"],
        list(columns),
        "column_name",
        "cell",
    )
    return long.where(F.array_contains("columns", F.col("column_name"))).withColumn(
        "chunk_id", chunk_of("row_pos", F.col("chunk_size"))
    )


def prompt_length(segments, cell) -> F.Column:
    """Code points of the rendered prompt, without building it: fixed text
    plus one copy of the cell per `{text}` place."""
    fixed = F.aggregate(segments, F.lit(0), lambda acc, s: acc + F.length(s))
    return fixed + (F.size(segments) - 1) * F.length(cell)


def over_budget_prompts(cells: DataFrame) -> DataFrame:
    """Cells whose prompt alone, one token per code point, reaches the limit."""
    c = cells.where(T.needs_model(F.col("cell"))).withColumn("prompt_chars", prompt_length(F.col("segments"), F.col("cell")).cast("long"))
    return c.where(F.col("prompt_chars") >= F.col("max_length")).select("job_key", "row_pos", "column_name", "prompt_chars")


def risky_cells(cells: DataFrame) -> DataFrame:
    """Cells of compatibility-mode jobs that fail their chunk or cut too early.

    A cut is early when the cell first occurs in its prompt before the place
    it was inserted, such as a cell that equals a word of the template.
    """
    c = cells.where(F.col("compat"))
    prompt = T.render_segments(F.col("segments"), F.col("cell"))
    inserted_at = F.length(F.element_at(F.col("segments"), 1)) + 1
    first_at = F.call_function("instr", prompt, F.col("cell"))
    reason = (
        F.when(F.col("cell").isNull(), "null")
        .when(F.length("cell") == 0, "empty")
        .when(first_at < inserted_at, "early_cut")
    )
    return c.withColumn("reason", reason).where(F.col("reason").isNotNull()).select("job_key", "row_pos", "column_name", "reason")


# ---- Equivalent SQL (DuckDB, tables as views) -------------------------------------

_SPLIT_CELLS = """
WITH cells AS (
  SELECT dataset, config, split, row_pos, 'problem' AS column_name, problem AS cell FROM source_rows
  UNION ALL SELECT dataset, config, split, row_pos, 'solution', solution FROM source_rows
  UNION ALL SELECT dataset, config, split, row_pos, 'hint', hint FROM source_rows)
"""

PROMPT_LENGTH_HISTOGRAM_SQL = _SPLIT_CELLS + """
SELECT dataset, config, split, column_name,
       CASE WHEN cell IS NULL THEN 'null' WHEN length(cell) = 0 THEN '0' WHEN length(cell) < 100 THEN '1-99'
            WHEN length(cell) < 1000 THEN '100-999' WHEN length(cell) < 8000 THEN '1000-7999' ELSE '8000+' END AS bucket,
       count(*) AS n
FROM cells GROUP BY ALL
"""

SOURCE_CELL_PROFILE_SQL = _SPLIT_CELLS + """
SELECT dataset, config, split, column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE cell IS NULL) AS n_null,
       count(*) FILTER (WHERE cell = '') AS n_empty,
       count(*) FILTER (WHERE length(cell) > 0 AND length(trim(cell, {ws})) = 0) AS n_blank,
       count(*) FILTER (WHERE length(trim(cell, {ws})) > 0 AND
                        (instr({ws}, cell[1]) > 0 OR instr({ws}, cell[-1]) > 0)) AS n_padded,
       count(*) FILTER (WHERE instr(cell, '\"\"\"') > 0) AS n_triple_quote,
       max(length(cell)) AS max_chars
FROM cells GROUP BY ALL
""".replace("{ws}", T.WHITESPACE_SQL)

OVER_BUDGET_PROMPTS_SQL = """
, cells AS (
  SELECT v.job_key, r.row_pos, c.column_name, v.max_length, v.body, v.src_language, v.trg_language,
         CASE c.column_name WHEN 'problem' THEN r.problem WHEN 'solution' THEN r.solution
                            WHEN 'hint' THEN r.hint WHEN 'origin' THEN r.origin END AS cell
  FROM valid_jobs v JOIN source_rows r USING (dataset, config, split)
  CROSS JOIN LATERAL (SELECT unnest(v.columns) AS column_name) c),
p AS (SELECT *, length({render}) AS prompt_chars FROM cells WHERE cell IS NOT NULL AND cell <> '')
SELECT job_key, row_pos, column_name, prompt_chars FROM p WHERE prompt_chars >= max_length
""".replace("{render}", T.render_sql("body", "cell", "src_language", "trg_language"))

OVER_BUDGET_PROMPTS_SQL = jobs_module.VALID_JOBS_CTE + OVER_BUDGET_PROMPTS_SQL

RISKY_CELLS_SQL = jobs_module.VALID_JOBS_CTE + """
, cells AS (
  SELECT v.job_key, r.row_pos, c.column_name, v.body, v.src_language, v.trg_language,
         CASE c.column_name WHEN 'problem' THEN r.problem WHEN 'solution' THEN r.solution
                            WHEN 'hint' THEN r.hint WHEN 'origin' THEN r.origin END AS cell
  FROM valid_jobs v JOIN source_rows r USING (dataset, config, split)
  CROSS JOIN LATERAL (SELECT unnest(v.columns) AS column_name) c
  WHERE v.compat),
p AS (SELECT *, {render} AS prompt, {head} AS head FROM cells)
SELECT job_key, row_pos, column_name,
       CASE WHEN cell IS NULL THEN 'null' WHEN cell = '' THEN 'empty' ELSE 'early_cut' END AS reason
FROM p WHERE cell IS NULL OR cell = '' OR instr(prompt, cell) < length(head) + 1
""".replace("{render}", T.render_sql("body", "cell", "src_language", "trg_language")).replace(
    "{head}", T.render_sql("string_split(body, '{text}')[1]", "''", "src_language", "trg_language")
)
