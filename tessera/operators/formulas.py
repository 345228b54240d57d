"""Keeping the formulas of a text out of the model's reach while it translates the whole text.

Each formula is replaced by a numbered mark such as `<x0>`, which the model is
expected to copy, and put back afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions import text as T

_INNER = f"[^${T.WHITESPACE}]"
#: A dollar sign, text without dollar signs or white space at its ends, and a dollar sign.
FORMULA = rf"\${_INNER}(?:[^$]*{_INNER})?\$"


def formulas_in(text: Column) -> Column:
    """The formulas of a text from left to right."""
    return F.regexp_extract_all(text, F.lit(FORMULA), F.lit(0))


def _mark(tag: Column, number: Column) -> Column:
    return F.concat(F.lit("<"), tag, number.cast("string"), F.lit(">"))


def mark_tag(text: Column) -> Column:
    """The letters of the text's marks: more in a row than follow any `<` in it."""
    # The clean-up of answers deletes triple quotes, which may bring a `<` and an x together.
    runs = F.regexp_extract_all(F.replace(text, F.lit('"""'), F.lit("")), F.lit("<(x+)"), F.lit(1))
    longest = F.array_max(F.transform(F.concat(runs, F.array(F.lit(""))), F.length))
    return F.repeat(F.lit("x"), longest + 1)


def mask(text: Column, tag: Column) -> Column:
    """The text with a mark in place of each formula."""
    between = F.split(text, FORMULA, -1)
    return F.array_join(F.transform(between, lambda part, i: F.when(i < F.size(between) - 1, F.concat(part, _mark(tag, i))).otherwise(part)), "")


def unmask(answer: Column, formulas: Column, tag: Column) -> Column:
    """The answer with the formulas in place of their marks."""
    numbered = F.transform(formulas, lambda formula, i: F.struct(formula.alias("formula"), _mark(tag, i).alias("mark")))
    return F.aggregate(numbered, answer, lambda text, f: F.replace(text, f["mark"], f["formula"]))


def keeps_marks(answer: Column, formulas: Column, tag: Column) -> Column:
    """Whether the answer holds the mark of each formula exactly once, in any order."""
    found = F.regexp_extract_all(answer, F.concat(F.lit("<"), tag, F.lit("[0-9]+>")), F.lit(0))
    return F.sort_array(found) == F.sort_array(F.transform(formulas, lambda _, i: _mark(tag, i)))
