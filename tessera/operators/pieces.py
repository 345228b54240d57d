"""Cut cells that are too long for the model into pieces that fit, and join the translated pieces.

A text fits when its prompt leaves room for an answer as long as the text.  Cuts
fall between words, after a sentence or line where there is one near.  White
space and triple quotes around a cut are not sent: clean-up would remove them at
the ends of each answer.  They are put back when the pieces are joined, so the
result is the same wherever a cell was cut.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.operators.tokens import Tokenizer

_GAP = re.compile(f'(?:[{re.escape(T.WHITESPACE)}]|""")+')
_SENTENCE_END = re.compile(r"[.!?…。！？]['\")\]»”’]*$")
PIECES = "array<struct<gap:string,text:string>>"


def _most(fits: Callable[[int], bool], low: int, high: int) -> int:
    """The largest n from `low` to `high` that fits, given that `low` does."""
    step = 1
    while low + step <= high and fits(low + step):
        low, step = low + step, step * 2
    high = min(high, low + step)
    while low < high:
        middle = (low + high + 1) // 2
        if fits(middle):
            low = middle
        else:
            high = middle - 1
    return low


def cut_text(text: str, fits: Callable[[str], bool]) -> list[tuple[str, str]]:
    """(gap, piece) pairs that make up the text; the last piece is empty if a gap ends it.

    A word that doesn't fit is cut anywhere; a single character that doesn't is left as a piece.
    """
    gaps = [m.span() for m in _GAP.finditer(text)]
    starts, ends = [0, *(e for _, e in gaps)], [*(s for s, _ in gaps), len(text)]
    pieces, done, word = [], 0, 0
    while word < len(starts):
        start = max(starts[word], done)
        if start >= ends[word]:
            word += 1
            continue
        gap = text[done:start]
        if not fits(text[start : ends[word]]):
            end = start + _most(lambda n: fits(text[start : start + n]), 1, ends[word] - start)
        else:
            last = _most(lambda n: fits(text[start : ends[n]]), word, len(ends) - 1)
            if last < len(ends) - 1:
                breaks = (n for n in range(last, word + (last - word) // 2, -1) if "\n" in text[ends[n] : starts[n + 1]] or _SENTENCE_END.search(text[max(start, ends[n] - 8) : ends[n]]))
                last = next(breaks, last)
            while last > word and starts[last] >= ends[last]:
                last -= 1
            end, word = ends[last], last + 1
        pieces.append((gap, text[start:end]))
        done = end
    return pieces if done == len(text) and pieces else [*pieces, (text[done:], "")]


def pieces_of(cell: Column, segments: Column, max_length: Column, tokenizer: Tokenizer) -> Column:
    """The pieces of each cell: (gap before it, text to send).  A cell that fits, or is null or empty, is one piece."""

    @F.pandas_udf(PIECES)
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        tok = tokenizer.loaded()
        for cells, parts, limits in batches:
            out = []
            for text, between, limit in zip(cells, parts, limits, strict=True):
                if text is None:
                    out.append(None)
                    continue

                def fits(piece: str, between=list(between), limit=int(limit)) -> bool:
                    return sum(tok.count([piece.join(between), piece])) <= limit

                out.append([{"gap": "", "text": text}] if fits(text) else [{"gap": g, "text": p} for g, p in cut_text(text, fits)])
            yield pd.Series(out, dtype=object)

    whole = F.array(F.struct(F.lit("").alias("gap"), cell.alias("text"))).cast(PIECES)
    long_cell = F.when(T.needs_model(cell), cell)
    sizes = [tokenizer.count_column(c) for c in (T.render_segments(segments, cell), cell)]
    if all(s is not None for s in sizes):
        # Only cells that don't fit go to Python.
        long_cell = F.when(T.needs_model(cell) & (sizes[0] + sizes[1] > max_length), cell)
    return F.coalesce(cut(long_cell, segments, max_length), whole)


def join_pieces(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """One row per cell from its pieces (piece, gap, value, error, calls): the joined value, or the first error."""
    part = F.struct("piece", F.concat(F.replace(F.col("gap"), F.lit(T.TRIPLE_QUOTE), F.lit("")), F.coalesce("value", F.lit(""))).alias("text"))
    whole = F.array_join(F.transform(F.array_sort(F.collect_list(part)), lambda p: p["text"]), "")
    return pieces.groupBy(*keys).agg(
        F.when(~F.bool_or(F.col("value").isNull()), T.trim_ws(whole)).alias("value"),
        F.min_by("error", F.when(F.col("error").isNotNull(), F.col("piece"))).alias("error"),
        F.sum("calls").alias("calls"),
    )
