"""Compact fingerprints of documents, whose likeness estimates how much the texts share.

A text's set of five-word shingles is hashed once.  The top bits of a hash name
its bin, and each bin keeps its smallest hash (one-permutation MinHash).  A bin
without a hash borrows that of another, which it looks for along its own random
sequence of bins (optimal densification).  Of every bin a few low-order bits are
stored, packed into 64-bit words; as some of those agree by chance, likeness is
corrected for that share.

All of it is column expressions, evaluated row by row without Python or a shuffle.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import shuffle_partitions

SHINGLE_WORDS = 5
BINS, BITS = 512, 4
_WHITE_SPACE = " \t\n\x0b\f\r"
_BIN_SHIFT = 64 - BINS.bit_length() + 1
_PER_WORD = 64 // BITS
#: Bins that an empty bin looks at before all that are filled are weighed at once.
_PROBES = 12
_random = random.Random(5)
_PROBE_HASHES = [(_random.getrandbits(31) | 1, _random.getrandbits(31)) for _ in range(_PROBES)]
#: The highest hash of each bin stands for an empty bin.
_EMPTY = [((b - BINS // 2) << _BIN_SHIFT) | ((1 << _BIN_SHIFT) - 1) for b in range(BINS)]


def _fixed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns as rows of a generator, so that a lambda that uses them doesn't evaluate them anew for each element."""
    return df.select(*[f"`{c}`" for c in df.columns if c not in columns], F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def _bin(h: Column) -> Column:
    return F.shiftright(h, _BIN_SHIFT)


def with_fingerprint(df: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column: an array of 64-bit words with `BITS` bits of each bin.

    Words are separated by ASCII white space and compared in lower case.  Fewer
    than five words are one shingle; null, empty and blank texts share the
    shingle of no words.  Equal texts have equal fingerprints.  An existing column
    called `name` is replaced.
    """
    words = F.split(F.lower(F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(_WHITE_SPACE))), "[ \\t\\n\\x0B\\f\\r]+")
    df = _fixed(df, _words=words)
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - SHINGLE_WORDS + 1, F.lit(1)))
    shingles = F.transform(starts, lambda i: F.xxhash64(F.slice("_words", i, SHINGLE_WORDS)))
    df = _fixed(df, _sorted=F.sort_array(F.concat(shingles, F.lit(_EMPTY)))).drop("_words")
    firsts = F.filter("_sorted", lambda h, i: (i == 0) | (_bin(h) != _bin(F.get("_sorted", i - 1))))
    last = F.lit((1 << _BIN_SHIFT) - 1)
    df = _fixed(df, _bins=F.transform(firsts, lambda h: F.when(h.bitwiseAND(last) != last, h))).drop("_sorted")
    df = _fixed(df, _filled=F.array_compact("_bins"))

    def code(h: Column, i: Column) -> Column:
        at = i.cast("long")
        probes = [F.get("_bins", F.shiftright(at * a + b, 16).bitwiseAND(F.lit(BINS - 1)).cast("int")) for a, b in _PROBE_HASHES]
        lowest = F.array_min(F.transform("_filled", lambda v: F.xxhash64(v, i)))
        # Mixed with the bin's number, so that copies of one hash agree by chance in single bins, not in all at once.
        return F.xxhash64(F.coalesce(h, *probes, lowest), i).bitwiseAND(F.lit((1 << BITS) - 1))

    df = _fixed(df, _codes=F.transform("_bins", code)).drop("_bins", "_filled")
    packed = F.transform(
        F.sequence(F.lit(0), F.lit(BINS // _PER_WORD - 1)),
        lambda w: F.aggregate(F.slice("_codes", w * _PER_WORD + 1, _PER_WORD), F.lit(0).cast("long"), lambda word, c: F.shiftleft(word, BITS).bitwiseOR(c)),
    )
    return _fixed(df, **{name: packed}).drop("_codes")


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share (0 to 1) of the shingles of two fingerprinted texts that both have."""

    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        step = 1
        while step < BITS:
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, step))
            step *= 2
        return F.bit_count(bits.bitwiseAND(F.lit(sum(1 << (i * BITS) for i in range(_PER_WORD)))))

    differ = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda n, d: n + d)
    chance = 0.5**BITS
    return F.greatest(F.lit(0.0), ((1 - differ / BINS) - chance) / (1 - chance))


def as_hex(fingerprint: Column | str) -> Column:
    """A fingerprint as a string of hexadecimal digits."""
    return F.array_join(F.transform(fingerprint, lambda w: F.lpad(F.lower(F.hex(w)), 16, "0")), "")


def with_next(docs: DataFrame, columns: list[str], doc_id: str = "doc_id", ids: DataFrame | None = None) -> DataFrame:
    """Add `next_<column>` of the document with the next smaller id; after the smallest comes the largest.

    Documents are cut into ranges of ids with about as many rows each, and only
    the one at each border is in two of them, so rows move once and no range
    grows beyond its share.  A null id counts as the smallest.  `ids` may name a
    table with the same ids that is cheaper to read than `docs`.
    """
    key = F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63)))
    ranges = 8 * shuffle_partitions(docs.sparkSession)
    cuts = F.percentile_approx(key, F.lit([i / ranges for i in range(1, ranges)]), F.lit(20 * ranges))
    found, largest = (docs if ids is None else ids).select(cuts, F.max(key)).first()
    borders = sorted({*(found or []), *([] if largest is None else [largest])})
    listed = F.lit(borders or [0])
    # Binary search for the first border that is not below the id.
    bounds = F.struct(F.lit(0).alias("low"), F.lit(max(0, len(borders) - 1)).alias("high"))

    def halve(b: Column, _: Column) -> Column:
        middle = F.shiftright(b["low"] + b["high"], 1)
        right = F.get(listed, middle) < F.col("_key")
        return F.struct(F.when(right, middle + 1).otherwise(b["low"]).alias("low"), F.when(right, b["high"]).otherwise(middle).alias("high"))

    steps = F.sequence(F.lit(0), F.lit(len(borders).bit_length()))
    keyed = _fixed(docs, _key=key)
    keyed = _fixed(keyed, _range=F.aggregate(steps, bounds, halve)["low"])
    is_border, is_largest = F.get(listed, F.col("_range")) == F.col("_key"), F.col("_key") == F.lit(borders[-1] if borders else 0)
    # 0: the row itself; 1: a copy that ends the range above; 2: one that ends the lowest range.
    places = F.array_compact(
        F.array(
            F.struct(F.col("_range").alias("_in"), F.lit(0).alias("_copy")),
            F.when(is_border & ~is_largest, F.struct((F.col("_range") + 1).alias("_in"), F.lit(1).alias("_copy"))),
            F.when(is_largest, F.struct(F.lit(0).alias("_in"), F.lit(2).alias("_copy"))),
        )
    )
    order = Window.partitionBy("_in").orderBy("_copy", F.desc("_key"), *[F.xxhash64(c) for c in columns])
    placed = keyed.select("*", F.inline(places))
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    return placed.select("*", *following).where("_copy = 0").drop("_key", "_range", "_in", "_copy")


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of a version whose second half is taken from the next document.

    `near_edited` is the likeness of the two, `near_next` that of the document and the next one.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(with_fingerprint(docs), ["text", "fingerprint"], ids=docs)
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - half), F.substring(F.col("next_text"), F.lit(1), half))
    docs = docs.select("doc_id", n.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint", edited.alias("edited"))
    docs = with_fingerprint(docs, "edited", "edited_fingerprint")
    return docs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_hex("fingerprint").alias("fingerprint"),
        as_hex("edited_fingerprint").alias("edited_fingerprint"),
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
