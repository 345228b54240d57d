"""Column expressions for prompts and model-output clean-up.

Everything here builds Catalyst expressions, so it runs inside whole-stage
codegen on the executors and never needs a Python worker.  Positions and
lengths are counted in Unicode code points, which is what Spark's string
functions (`instr`, `substring`, `length`) use.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace that Python's str.strip() removes: 29 code points.
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028,
# U+2029, U+202F, U+205F, U+3000.  U+200B (zero-width space) is not one.
WHITESPACE = (
    "\t\n\x0b\x0c\r"
    "\x1c\x1d\x1e\x1f\x20"
    "\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

TRIPLE_QUOTE = '"""'

# The legacy fixed instruction prompt.
FIXED_TEMPLATE = """\
Below is an instruction that describes a task, paired with an input that provides further context. \
Write a response that appropriately completes the request.
### Instruction:
Translate the following sentences from {src} to {trg}.
### Input:
\"\"\"{text}\"\"\"
### Response:"""

PLACEHOLDER_TEXT = "{text}"
PLACEHOLDER_SRC = "{src}"
PLACEHOLDER_TRG = "{trg}"


def _col(c) -> Column:
    if isinstance(c, Column):
        return c
    return F.col(c)


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def _split_literal(s: Column, sep: str) -> Column:
    """Split on a literal separator, keeping leading and trailing empties."""
    # split() takes a regex; \Q...\E quotes the separator.
    return F.split(s, "\\Q" + sep + "\\E", -1)


def _join(parts: Column, sep: Column) -> Column:
    """Join array elements with a separator that may itself be a column."""
    return F.call_function("array_join", parts, sep)


def template_segments(body, src, trg) -> Column:
    """The literal pieces of a template between its `{text}` placeholders.

    `{src}` and `{trg}` inside each piece are replaced by the languages in a
    single pass, so an inserted language is never scanned again.  The prompt
    for a cell is then `array_join(segments, cell)`.
    """
    src_c, trg_c = _lit(src), _lit(trg)
    pieces = _split_literal(_lit(body), PLACEHOLDER_TEXT)
    return F.transform(
        pieces,
        lambda piece: _join(
            F.transform(
                _split_literal(piece, PLACEHOLDER_SRC),
                lambda part: _join(_split_literal(part, PLACEHOLDER_TRG), trg_c),
            ),
            src_c,
        ),
    )


def template_pieces(body: str, src: str, trg: str) -> list[str]:
    """The same pieces as plain strings."""
    return [src.join(part.replace(PLACEHOLDER_TRG, trg) for part in piece.split(PLACEHOLDER_SRC)) for piece in body.split(PLACEHOLDER_TEXT)]


def render_segments(segments: Column, text) -> Column:
    """Insert a cell at every `{text}` place; a null cell gives a null prompt."""
    t = _col(text)
    return F.when(t.isNull(), F.lit(None).cast("string")).otherwise(_join(segments, t))


def render_template(body, text, src, trg) -> Column:
    """Render a template: `{text}`, `{src}`, `{trg}` replaced verbatim, not rescanned."""
    return render_segments(template_segments(body, src, trg), text)


def fixed_prompt(text, src, trg) -> Column:
    """The legacy fixed instruction prompt for one cell, as a Column."""
    return render_template(F.lit(FIXED_TEMPLATE), text, src, trg)


def insert_offset(body, src, trg) -> Column:
    """Code points before the first `{text}` of a rendered template."""
    return F.length(F.element_at(template_segments(body, src, trg), 1))


def strip_echo(raw, needle) -> Column:
    """Text after the first literal, case-sensitive occurrence of `needle`.

    With no occurrence, or a null needle, the raw text is kept whole.
    """
    r, n = _col(raw), _col(needle)
    pos = F.call_function("instr", r, n)
    return F.when(pos > 0, F.call_function("substr", r, pos + F.length(n))).otherwise(r)


def clean_output(text) -> Column:
    """Delete every triple quote, then trim the 29 whitespace code points."""
    return F.call_function(
        "btrim", F.call_function("replace", _col(text), F.lit(TRIPLE_QUOTE), F.lit("")), F.lit(WHITESPACE)
    )


def clean(raw, needle) -> Column:
    """Cut after the echoed needle, then remove quotes and outer whitespace."""
    return clean_output(strip_echo(raw, needle))


def echo_found(raw, needle) -> Column:
    return F.coalesce(F.call_function("instr", _col(raw), _col(needle)) > 0, F.lit(False))


def trim_ws(text) -> Column:
    return F.call_function("btrim", _col(text), F.lit(WHITESPACE))


def is_blank(text) -> Column:
    """Non-empty and made only of whitespace."""
    t = _col(text)
    return (F.length(t) > 0) & (F.length(trim_ws(t)) == 0)


def is_padded(text) -> Column:
    """Not blank, and its first or last code point is whitespace."""
    t = _col(text)
    first = F.substring(t, 1, 1)
    last = F.call_function("substr", t, F.lit(-1))
    ws = F.lit(WHITESPACE)
    return (
        (F.length(trim_ws(t)) > 0)
        & ((F.call_function("instr", ws, first) > 0) | (F.call_function("instr", ws, last) > 0))
    )


def needs_model(text) -> Column:
    """A cell is sent to a model only when it is neither null nor empty."""
    t = _col(text)
    return t.isNotNull() & (F.length(t) > 0)


def chunk_name(chunk_id) -> Column:
    """`chunk_` plus the id zero-padded to five digits, longer ids kept whole."""
    return F.format_string("chunk_%05d", _col(chunk_id))


def output_name(column: str, trg_language: str) -> str:
    """Name of the translated column: the source column, `_`, the language verbatim."""
    return f"{column}_{trg_language}"


def sql_string(value: str) -> str:
    """A SQL string literal holding `value` verbatim."""
    return "'" + value.replace("'", "''") + "'"


# SQL (DuckDB dialect) for the same rules, used by equivalent SQL statements of queries.
WHITESPACE_SQL = sql_string(WHITESPACE)


def render_sql(body: str, cell: str, src: str, trg: str) -> str:
    """SQL rendering a template: `{text}`, `{src}`, `{trg}` replaced in one pass."""
    return (
        f"CASE WHEN {cell} IS NULL THEN NULL ELSE list_reduce(list_transform(string_split({body}, '{{text}}'), "
        f"lambda seg: list_reduce(list_transform(string_split(seg, '{{src}}'), "
        f"lambda part: list_reduce(string_split(part, '{{trg}}'), lambda a, b: a || {trg} || b)), lambda a, b: a || {src} || b)), "
        f"lambda a, b: a || {cell} || b) END"
    )


def clean_sql(raw: str, needle: str) -> str:
    """SQL for the echo cut followed by quote removal and whitespace trim."""
    cut = f"CASE WHEN coalesce(instr({raw}, {needle}), 0) > 0 THEN substr({raw}, instr({raw}, {needle}) + length({needle})) ELSE {raw} END"
    return f"trim(replace({cut}, '\"\"\"', ''), {WHITESPACE_SQL})"


def render_with(template, text, src, trg) -> Column:
    """A prompt from any template.

    * a string with `{text}`, `{src}`, `{trg}` placeholders (JVM-side);
    * a function of three Columns returning a Column (JVM-side);
    * a plain Python function of (cell, src, trg) strings, run as a pandas
      UDF over Arrow batches.

    A null cell always gives a null prompt.
    """
    t, s, g = _col(text), _lit(src), _lit(trg)
    if isinstance(template, (str, Column)):
        return render_template(_lit(template), t, s, g)
    try:
        out = template(t, s, g)
    except Exception:
        out = None
    if isinstance(out, Column):
        return F.when(t.isNull(), F.lit(None).cast("string")).otherwise(out)
    return python_template(template)(t, s, g)


def python_template(fn):
    """Wrap a Python function of (cell, src, trg) as a vectorized prompt renderer."""

    @F.pandas_udf("string")
    def render(cells: pd.Series, srcs: pd.Series, trgs: pd.Series) -> pd.Series:
        return pd.Series([None if c is None else fn(c, s, g) for c, s, g in zip(cells, srcs, trgs)], dtype=object)

    return render


# Prompts of the example job's cells, by its template and by the legacy fixed
# template, as SQL over the job tables.
_EXAMPLE_CELLS = """
WITH j AS (SELECT s.*, t.body FROM job_specs s LEFT JOIN prompt_templates t USING (template_id) WHERE s.job_key = '77dd1a55882ecaeb'),
cells AS (
  SELECT r.row_pos, 'problem' AS column_name, r.problem AS cell, j.body, j.src_language, j.trg_language FROM source_rows r JOIN j USING (dataset, config, split)
  UNION ALL
  SELECT r.row_pos, 'solution', r.solution, j.body, j.src_language, j.trg_language FROM source_rows r JOIN j USING (dataset, config, split))
"""

RENDER_WITH_TEMPLATE_SQL = _EXAMPLE_CELLS + "SELECT row_pos, column_name, {p} AS prompt FROM cells".replace(
    "{p}", render_sql("body", "cell", "src_language", "trg_language")
)

RENDER_PROMPT_SQL = _EXAMPLE_CELLS + "SELECT row_pos, column_name, {p} AS prompt FROM cells".replace(
    "{p}", render_sql(sql_string(FIXED_TEMPLATE), "cell", "src_language", "trg_language")
)
