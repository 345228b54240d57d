"""The raw model-output log: cleaning, choosing calls, errors and overhead.

The log holds one row per model call delivered (a call may be delivered
twice, identically).  A row's prompt is rebuilt from its job's template and
the source cell it translated, so cleaning never needs the prompt stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.operators.store import error_key
from tessera.sources.tables import distinct_generations


def pick_cell(column_name: Column, columns: list[str]) -> Column:
    """The value of the column whose name a row holds, from a wide row."""
    out = F.lit(None).cast("string")
    for c in reversed(columns):
        out = F.when(column_name == F.lit(c), F.col(f"`{c}`")).otherwise(out)
    return out


def job_prompt_parts(job_specs: DataFrame, templates: DataFrame) -> DataFrame:
    """Per job: its split, languages and template segments (null without a template)."""
    t = templates.select("template_id", "body")
    return job_specs.join(t, "template_id", "left").select(
        "job_key",
        "dataset",
        "config",
        "split",
        "trg_language",
        "max_length",
        T.template_segments(F.col("body"), F.col("src_language"), F.col("trg_language")).alias("segments"),
    )


def with_source_cells(log: DataFrame, job_specs: DataFrame, templates: DataFrame, source_rows: DataFrame, columns: list[str]) -> DataFrame:
    """Log rows with their source cell and rendered prompt.

    Rows whose job, template or source row is unknown keep a null cell and
    prompt.  The join to the source rows is on (dataset, config, split,
    row_pos); the cell is then picked by column name, so source rows are
    not unpivoted first.
    """
    parts = job_prompt_parts(job_specs, templates)
    src = source_rows.select("dataset", "config", "split", "row_pos", *columns)
    j = log.join(parts, "job_key", "left").join(src, ["dataset", "config", "split", "row_pos"], "left")
    cell = pick_cell(F.col("column_name"), columns)
    return j.withColumn("cell", cell).withColumn("prompt", T.render_segments(F.col("segments"), F.col("cell")))


LOG_KEY = ["gen_id", "job_key", "row_pos", "column_name", "attempt"]


def clean_raw_log(raw: DataFrame, job_specs, templates, source_rows, columns: list[str]) -> DataFrame:
    """Each delivered call once, cut after its echoed prompt and cleaned."""
    log = distinct_generations(raw.where(F.col("raw_text").isNotNull()))
    j = with_source_cells(log, job_specs, templates, source_rows, columns)
    return j.select(
        *LOG_KEY,
        T.clean(F.col("raw_text"), F.col("prompt")).alias("text"),
        T.echo_found(F.col("raw_text"), F.col("prompt")).alias("echo_found"),
    )


def clean_raw_log_compat(raw: DataFrame, job_specs, templates, source_rows, columns: list[str]) -> DataFrame:
    """Each delivered call once, cut after the source cell, as the legacy rules do."""
    log = distinct_generations(raw.where(F.col("raw_text").isNotNull()))
    j = with_source_cells(log, job_specs, templates, source_rows, columns)
    ok = T.needs_model(F.col("cell"))
    return j.select(
        *LOG_KEY,
        F.when(ok, T.clean(F.col("raw_text"), F.col("cell"))).alias("text"),
        F.when(ok, T.echo_found(F.col("raw_text"), F.col("cell"))).otherwise(F.lit(False)).alias("echo_found"),
    )


def strip_echo_log(raw: DataFrame, job_specs, templates, source_rows, columns: list[str]) -> DataFrame:
    log = distinct_generations(raw.where(F.col("raw_text").isNotNull()))
    j = with_source_cells(log, job_specs, templates, source_rows, columns)
    return j.select("gen_id", T.strip_echo(F.col("raw_text"), F.col("prompt")).alias("cut"))


def clean_output_log(raw: DataFrame) -> DataFrame:
    log = distinct_generations(raw.where(F.col("raw_text").isNotNull()))
    return log.select("gen_id", T.clean_output(F.col("raw_text")).alias("text"))


def chosen_call(ok: Column) -> Column:
    """The winning successful call of a group: highest attempt, then latest
    produced_at, then highest gen_id (null when none succeeded)."""
    return F.max(F.when(ok, F.struct("attempt", "produced_at", "gen_id")))


def latest_generation_per_cell(raw: DataFrame) -> DataFrame:
    """Per logged cell: the call that counts, calls made and calls failed.

    Repeated deliveries are identical rows, so distinct counts and a max
    need no separate de-duplication pass: one shuffle on the cell key.
    """
    g = raw.groupBy("job_key", "row_pos", "column_name").agg(
        chosen_call(F.col("error").isNull()).alias("_pick"),
        F.count_distinct("gen_id").alias("n_calls"),
        F.count_distinct(F.when(F.col("error").isNotNull(), F.col("gen_id"))).alias("n_failed"),
    )
    return g.select(
        "job_key",
        "row_pos",
        "column_name",
        F.col("_pick.gen_id").alias("gen_id"),
        F.col("_pick.attempt").alias("attempt"),
        F.col("n_calls").cast("long"),
        F.col("n_failed").cast("long"),
    )


def generation_error_summary(raw: DataFrame) -> DataFrame:
    failed = distinct_generations(raw.where(F.col("error").isNotNull()))
    return failed.groupBy("job_key", "column_name", error_key(F.col("error")).alias("error_key")).agg(
        F.count("*").cast("long").alias("n_calls"), F.count_distinct("row_pos").cast("long").alias("n_cells")
    )


def retry_overhead(raw: DataFrame) -> DataFrame:
    """Per job: deliveries, calls, cells and what exceeded one call per cell."""
    per_call = raw.groupBy("job_key", "gen_id").agg(
        F.count("*").alias("deliveries"), F.first("row_pos").alias("row_pos"), F.first("column_name").alias("column_name")
    )
    g = per_call.groupBy("job_key").agg(
        F.sum("deliveries").alias("n_rows"),
        F.count("*").alias("n_calls"),
        F.count_distinct("row_pos", "column_name").alias("n_cells"),
    )
    return g.select(
        "job_key",
        F.col("n_rows").cast("long"),
        F.col("n_calls").cast("long"),
        F.col("n_cells").cast("long"),
        (F.col("n_calls") - F.col("n_cells")).cast("long").alias("extra_calls"),
        (F.col("n_rows") - F.col("n_calls")).cast("long").alias("repeat_deliveries"),
    )


def truncated_generations(raw: DataFrame, job_specs: DataFrame) -> DataFrame:
    """Calls cut off by the token limit: reported as such, or reaching it."""
    log = distinct_generations(raw).join(job_specs.select("job_key", "max_length"), "job_key", "left")
    hit = (F.col("finish_reason") == "length") | (
        F.col("new_tokens").isNotNull()
        & F.col("max_length").isNotNull()
        & ((F.col("prompt_tokens") + F.col("new_tokens")) >= F.col("max_length"))
    )
    return log.where(F.coalesce(hit, F.lit(False))).select(
        "gen_id", "job_key", "row_pos", "column_name", "prompt_tokens", "new_tokens", "max_length"
    )


# ---- Equivalent SQL (DuckDB, tables as views) -------------------------------------

_LOG_WITH_PROMPT = """
WITH log AS (SELECT DISTINCT * FROM raw_generations WHERE raw_text IS NOT NULL),
j AS (SELECT s.job_key, s.dataset, s.config, s.split, s.src_language, s.trg_language, t.body
      FROM job_specs s LEFT JOIN prompt_templates t USING (template_id)),
x AS (
  SELECT l.*, CASE l.column_name WHEN 'problem' THEN r.problem WHEN 'solution' THEN r.solution
                                 WHEN 'hint' THEN r.hint WHEN 'origin' THEN r.origin END AS cell, j.body, j.src_language, j.trg_language
  FROM log l LEFT JOIN j USING (job_key)
  LEFT JOIN source_rows r ON r.dataset = j.dataset AND r.config = j.config AND r.split = j.split AND r.row_pos = l.row_pos),
p AS (SELECT *, {prompt} AS prompt FROM x)
""".replace("{prompt}", T.render_sql("body", "cell", "src_language", "trg_language"))

CLEAN_RAW_LOG_SQL = _LOG_WITH_PROMPT + """
SELECT gen_id, job_key, row_pos, column_name, attempt, {clean} AS text,
       coalesce(instr(raw_text, prompt) > 0, false) AS echo_found
FROM p
""".replace("{clean}", T.clean_sql("raw_text", "prompt"))

CLEAN_RAW_LOG_COMPAT_SQL = _LOG_WITH_PROMPT + """
SELECT gen_id, job_key, row_pos, column_name, attempt,
       CASE WHEN cell IS NULL OR cell = '' THEN NULL ELSE {clean} END AS text,
       CASE WHEN cell IS NULL OR cell = '' THEN false ELSE instr(raw_text, cell) > 0 END AS echo_found
FROM p
""".replace("{clean}", T.clean_sql("raw_text", "cell"))

STRIP_ECHO_SQL = _LOG_WITH_PROMPT + """
SELECT gen_id, CASE WHEN coalesce(instr(raw_text, prompt), 0) > 0
                    THEN substr(raw_text, instr(raw_text, prompt) + length(prompt)) ELSE raw_text END AS cut
FROM p
"""

CLEAN_OUTPUT_SQL = """
SELECT DISTINCT gen_id, trim(replace(raw_text, '\"\"\"', ''), {ws}) AS text FROM raw_generations WHERE raw_text IS NOT NULL
""".replace("{ws}", T.WHITESPACE_SQL)

LATEST_GENERATION_PER_CELL_SQL = """
WITH d AS (SELECT DISTINCT * FROM raw_generations),
pick AS (
  SELECT job_key, row_pos, column_name,
         arg_max(gen_id, (attempt, produced_at, gen_id)) FILTER (WHERE error IS NULL) AS gen_id,
         arg_max(attempt, (attempt, produced_at, gen_id)) FILTER (WHERE error IS NULL) AS attempt,
         count(DISTINCT gen_id) AS n_calls,
         count(DISTINCT gen_id) FILTER (WHERE error IS NOT NULL) AS n_failed
  FROM d GROUP BY ALL)
SELECT * FROM pick
"""

GENERATION_ERROR_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM raw_generations WHERE error IS NOT NULL)
SELECT job_key, column_name, lower(trim(error, {ws})) AS error_key, count(DISTINCT gen_id) AS n_calls, count(DISTINCT row_pos) AS n_cells
FROM d GROUP BY ALL
""".replace("{ws}", T.WHITESPACE_SQL)

RETRY_OVERHEAD_SQL = """
SELECT job_key, count(*) AS n_rows, count(DISTINCT gen_id) AS n_calls, count(DISTINCT (row_pos, column_name)) AS n_cells,
       count(DISTINCT gen_id) - count(DISTINCT (row_pos, column_name)) AS extra_calls,
       count(*) - count(DISTINCT gen_id) AS repeat_deliveries
FROM raw_generations GROUP BY ALL
"""

TRUNCATED_GENERATIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM raw_generations)
SELECT d.gen_id, d.job_key, d.row_pos, d.column_name, d.prompt_tokens, d.new_tokens, j.max_length
FROM d LEFT JOIN job_specs j USING (job_key)
WHERE d.finish_reason = 'length' OR (d.new_tokens IS NOT NULL AND d.prompt_tokens + d.new_tokens >= j.max_length)
"""
