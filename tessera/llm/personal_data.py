"""Find personal data in texts: by format, and by contexts learned from what the formats find.

E-mail and IP addresses, card and phone numbers of a strict format are the
seeds.  The two words before a seed are a lexical pattern.  Patterns and
identifiers form a bipartite graph that is scored in turns: a pattern is as
good as the identifiers it introduces, an identifier as good as its patterns.
Looser identifiers, such as a phone number without its country code, are added
where trusted patterns introduce them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import slices
from tessera.session import materialize, ship_package

KINDS = ("email", "ip", "card", "phone")
#: A pattern needs so many different seeds, and identifiers this score, to be trusted.
MIN_SEEDS, MIN_SCORE = 3, 0.8
ROUNDS = 5

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match that starts inside a run of digits could start at the run's first
# digit, so only those are tried; this keeps long runs linear.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_LOOSE_EMAIL = re.compile(r"(?<!\S)[^\s@]++@[^\s@]++")
_LOOSE_NUMBER = re.compile(r"[0-9](?<![\w.+-][0-9])(?:[ ().-]{0,2}[0-9])++(?!\w)")
_SPAN = "struct<kind:int,start:int,end:int>"
_SCHEMA = f"doc_id long, base array<{_SPAN}>, mentions array<struct<kind:int,start:int,end:int,seed:boolean,value:string,pattern:string>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans of strictly formatted identifiers as (kind number, start, end), in that order."""
    found = [(0, *span) for span in _emails(text)]
    if not _DIGIT.search(text):
        return found
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _digits(m[0]) if m.end() - m.start() >= 13 else ""
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def _loose_spans(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Spans that may be identifiers, apart from the known ones, once for each kind they may be of."""
    taken = sorted((start, end) for _, start, end in known)
    spans = [(0, *m.span()) for m in _LOOSE_EMAIL.finditer(text)] if "@" in text else []
    if _DIGIT.search(text):
        for m in _LOOSE_NUMBER.finditer(text):
            n = len(_digits(m[0]))
            spans += [(3, *m.span())] * (7 <= n <= 15) + [(2, *m.span())] * (13 <= n <= 19)
    spans.sort(key=lambda s: s[1])
    at = 0
    for kind, start, end in spans:
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at == len(taken) or taken[at][0] >= end:
            yield kind, start, end


def _pattern(text: str, start: int) -> str | None:
    before = text[max(0, start - 80) : start].lower().split()[-2:]
    return " ".join(before) if len(before) == 2 else None


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            base, mentions = [], []
            for text in part.column("text").to_pylist():
                strict = strict_spans(text or "")
                loose = list(_loose_spans(text, strict)) if text else []
                base.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in strict])
                mentions.append(
                    [
                        {"kind": k, "start": s, "end": e, "seed": seed, "value": re.sub(r"[^\w@]", "", text[s:e]).lower(), "pattern": _pattern(text, s)}
                        for seed, spans in ((True, strict), (False, loose))
                        for k, s, e in spans
                    ]
                )
            span = [("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]
            mention = [*span, ("seed", pa.bool_()), ("value", pa.string()), ("pattern", pa.string())]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(base, pa.list_(pa.struct(span))), pa.array(mentions, pa.list_(pa.struct(mention)))],
                ["doc_id", "base", "mentions"],
            )


def discover(mentions: DataFrame) -> DataFrame:
    """Kind and value of the looser identifiers that trusted patterns introduce.

    `mentions` has kind, value, pattern and seed.  In each round a pattern's
    trust is the sum of its identifiers' scores over their number plus one; it
    needs `MIN_SEEDS` identifiers that are known by then.  An identifier's score
    is the chance that one of its patterns is right, and 1 for seeds.  Those of
    a high score count as known in the next round, so they lead to patterns that
    no seed has.
    """
    edges = mentions.where("pattern is not null").groupBy("kind", "pattern", "value").agg(F.max("seed").alias("seed"))
    edges = materialize(edges, "pattern-graph")
    scores = edges.groupBy("kind", "value").agg(F.max("seed").alias("seed"), F.max("seed").cast("double").alias("score"))
    for _ in range(ROUNDS):
        known = F.count_if(F.col("score") >= MIN_SCORE)
        patterns = edges.join(scores.select("kind", "value", "score"), ["kind", "value"]).groupBy("kind", "pattern")
        patterns = patterns.agg(known.alias("known"), (F.sum("score") / (F.count("*") + 1)).alias("trust")).where(F.col("known") >= MIN_SEEDS)
        found = edges.join(patterns, ["kind", "pattern"], "left").groupBy("kind", "value").agg(
            F.max("seed").alias("seed"), (1 - F.exp(F.sum(F.log(1 - F.coalesce("trust", F.lit(0.0)))))).alias("score")
        )
        scores = materialize(found.withColumn("score", F.when(F.col("seed"), F.lit(1.0)).otherwise(F.col("score"))), "identifier-scores")
    return scores.where((F.col("score") >= MIN_SCORE) & ~F.col("seed")).select("kind", "value")


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, base and spans, arrays of (kind, start, end).

    `base` has the strictly formatted identifiers, `spans` also those found by
    context.  Kinds are numbered as in `KINDS`; bounds are code points, the end
    exclusive; both arrays are sorted.  Null or empty text has no spans.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(_find, _SCHEMA)
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()), "strict-spans")
    mentions = rows.where(F.size("mentions") > 0).select("row", F.inline("mentions"))
    found = mentions.where("not seed").join(discover(mentions), ["kind", "value"], "left_semi")
    found = found.groupBy("row").agg(F.collect_set(F.struct("kind", "start", "end")).alias("found"))
    spans = F.array_sort(F.concat("base", F.coalesce("found", F.array().cast(f"array<{_SPAN}>"))))
    return rows.join(found, "row", "left").select("doc_id", "base", spans.alias("spans"))


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts of strict identifiers by kind, their digest, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{tables}/documents.parquet"))

    def count(kind: int) -> Column:
        # Spark would pass the element's index as a second parameter of the lambda.
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
