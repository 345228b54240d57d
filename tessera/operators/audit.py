"""Quality audits of saved translations (current wave of done chunks).

They flag outputs that betray a wrong clean-up cut (the template's response
marker left in), copies of the input, and length ratios per language.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.operators.profile import SPLIT_KEY
from tessera.operators.rawlog import pick_cell
from tessera.operators import store as store_module
from tessera.operators.store import StoreState


def response_markers(job_specs: DataFrame, templates: DataFrame) -> DataFrame:
    """Per job: the template text after its last `{text}`, rendered and trimmed."""
    j = job_specs.join(templates.select("template_id", "body"), "template_id", "left")
    segs = T.template_segments(F.col("body"), F.col("src_language"), F.col("trg_language"))
    return j.select("job_key", T.trim_ws(F.element_at(segs, -1)).alias("marker"))


def echo_leak_audit(state: StoreState, templates: DataFrame) -> DataFrame:
    cells = state.current_cells().join(response_markers(state.job_specs, templates), "job_key")
    hit = (F.length("marker") > 0) & (F.call_function("instr", F.col("value"), F.col("marker")) > 0)
    return cells.where(F.coalesce(hit, F.lit(False))).select(
        "job_key", "row_pos", "column_name", "wave", F.call_function("startswith", F.col("value"), F.col("marker")).alias("at_start")
    )


def with_source(cells: DataFrame, job_specs: DataFrame, source_rows: DataFrame, columns: list[str]) -> DataFrame:
    """Saved cells with the source cell they translate."""
    jobs = job_specs.select("job_key", *SPLIT_KEY, "trg_language")
    src = source_rows.select(*SPLIT_KEY, "row_pos", *columns)
    j = cells.join(jobs, "job_key").join(src, [*SPLIT_KEY, "row_pos"], "left")
    return j.withColumn("source", pick_cell(F.col("column_name"), columns))


def untranslated_outputs(state: StoreState, source_rows: DataFrame, columns: list[str]) -> DataFrame:
    j = with_source(state.current_cells(), state.job_specs, source_rows, columns)
    v, s = T.trim_ws(F.col("value")), T.trim_ws(F.col("source"))
    return j.where((F.length(v) > 0) & (v == s)).select("job_key", "row_pos", "column_name", "wave")


def length_ratio_by_language(state: StoreState, source_rows: DataFrame, columns: list[str]) -> DataFrame:
    j = with_source(state.current_cells(), state.job_specs, source_rows, columns)
    j = j.where((F.length("value") > 0) & (F.length("source") > 0))
    g = j.groupBy(F.lower(T.trim_ws(F.col("trg_language"))).alias("language")).agg(
        F.count("*").cast("long").alias("n_cells"),
        F.sum(F.length("source")).cast("long").alias("src_chars"),
        F.sum(F.length("value")).cast("long").alias("out_chars"),
    )
    return g.withColumn("ratio", F.col("out_chars") / F.col("src_chars"))


# ---- Equivalent SQL (DuckDB, tables as views), after store.DONE_CHUNKS_CTE ----------

_CELLS_WITH_SOURCE = """
, cs AS (
  SELECT c.*, js.trg_language,
         CASE c.column_name WHEN 'problem' THEN r.problem WHEN 'solution' THEN r.solution
                            WHEN 'hint' THEN r.hint WHEN 'origin' THEN r.origin END AS source
  FROM current_cells c JOIN job_specs js USING (job_key)
  LEFT JOIN source_rows r ON r.dataset = js.dataset AND r.config = js.config AND r.split = js.split AND r.row_pos = c.row_pos)
"""

UNTRANSLATED_OUTPUTS_SQL = _CELLS_WITH_SOURCE + """
SELECT job_key, row_pos, column_name, wave FROM cs
WHERE length(trim(value, {ws})) > 0 AND trim(value, {ws}) = trim(source, {ws})
""".replace("{ws}", T.WHITESPACE_SQL)

LENGTH_RATIO_BY_LANGUAGE_SQL = _CELLS_WITH_SOURCE + """
SELECT lower(trim(trg_language, {ws})) AS language, count(*) AS n_cells, sum(length(source)) AS src_chars,
       sum(length(value)) AS out_chars, sum(length(value)) / sum(length(source)) AS ratio
FROM cs WHERE length(value) > 0 AND length(source) > 0 GROUP BY ALL
""".replace("{ws}", T.WHITESPACE_SQL)

ECHO_LEAK_AUDIT_SQL = """
, markers AS (
  SELECT js.job_key, trim(({render})[-1], {ws}) AS marker
  FROM job_specs js LEFT JOIN prompt_templates t USING (template_id))
SELECT c.job_key, c.row_pos, c.column_name, c.wave, starts_with(c.value, m.marker) AS at_start
FROM current_cells c JOIN markers m USING (job_key)
WHERE length(m.marker) > 0 AND instr(c.value, m.marker) > 0
""".replace(
    "{render}",
    "list_transform(string_split(t.body, '{text}'), lambda seg: list_reduce(list_transform(string_split(seg, '{src}'), "
    "lambda part: list_reduce(string_split(part, '{trg}'), lambda a, b: a || js.trg_language || b)), lambda a, b: a || js.src_language || b))",
).replace("{ws}", T.WHITESPACE_SQL)

UNTRANSLATED_OUTPUTS_SQL = store_module.DONE_CHUNKS_CTE + UNTRANSLATED_OUTPUTS_SQL
LENGTH_RATIO_BY_LANGUAGE_SQL = store_module.DONE_CHUNKS_CTE + LENGTH_RATIO_BY_LANGUAGE_SQL
ECHO_LEAK_AUDIT_SQL = store_module.DONE_CHUNKS_CTE + ECHO_LEAK_AUDIT_SQL
