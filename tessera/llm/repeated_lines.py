"""Remove lines that repeat across documents, keeping each where it first occurs.

Lines are compared by a 128-bit hash of their trimmed, lower-case form.  The
hashes are partitioned by range and sorted by hash, document and position, so
one pass over each range meets every line first where it stays.  Lines so
frequent that they would fill a range by themselves are settled before: a
sketch names them, and their first documents, a table of bounded size, are
broadcast instead.  What comes back is not text but one bitmap per document of
the lines it loses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import materialize, shuffle_partitions

MIN_KEY_CHARS = 10
#: This many of the most frequent lines are settled apart from the others.
FREQUENT_LINES = 1000
_WHITE_SPACE = " \t\n\x0b\f\r"
_WORD_BITS = 64


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    key = F.btrim(line, F.lit(_WHITE_SPACE))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # lower() changes letters beyond A-Z too, so it serves pure ASCII lines only.
    return F.when(F.octet_length(key) == F.char_length(key), F.lower(key)).otherwise(F.translate(key, upper, upper.lower()))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _frequent(hashes: DataFrame) -> DataFrame:
    """The first hashes (h1) of the most frequent lines, `FREQUENT_LINES` at most."""
    top = F.expr(f"approx_top_k(h1, {FREQUENT_LINES}, {10 * FREQUENT_LINES})")
    return materialize(hashes.agg(top.alias("top")).select(F.explode("top.item").alias("h1")), "frequent-lines")


def _frequent_repeats(hashes: DataFrame, frequent: DataFrame) -> DataFrame:
    """Occurrences of frequent lines outside their first document."""
    first = hashes.join(F.broadcast(frequent), "h1").groupBy("h1", "h2").agg(F.min("doc_id").alias("first_doc"))
    return hashes.join(F.broadcast(first), ["h1", "h2"]).where("not doc_id <=> first_doc").select("doc_id", "content", "pos")


def _other_repeats(hashes: DataFrame) -> DataFrame:
    """Occurrences of lines outside their first document, met in sorted order."""
    ranged = hashes.repartitionByRange(shuffle_partitions(hashes.sparkSession), "h1", "h2")
    in_order = Window.partitionBy("h1", "h2").orderBy(F.asc_nulls_last("doc_id"), "pos")
    return ranged.withColumn("first_doc", F.first("doc_id").over(in_order)).where("not doc_id <=> first_doc").select("doc_id", "content", "pos")


def drop_bitmaps(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document that loses lines: doc_id, content and dropped.

    `dropped` maps the number of a 64-line word to its bits, where a set bit
    is a line to drop; words without one are left out, which compresses the
    bitmap.  `content` is a hash of the text: it tells apart rows that share
    a doc_id, whose lines count as one document's.  A null doc_id counts as
    one document after all others.
    """
    lines = docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("content"), F.posexplode(_lines(F.col(text))).alias("pos", "line")
    ).withColumn("line", line_key(F.col("line")))
    hashes = lines.where(F.char_length("line") >= MIN_KEY_CHARS).select(
        F.xxhash64("line").alias("h1"), F.xxhash64(F.lit("second"), "line").alias("h2"), "doc_id", "content", "pos"
    )
    hashes = materialize(hashes, "line-hashes")
    frequent = _frequent(hashes)
    others = hashes.join(F.broadcast(frequent), "h1", "left_anti")
    repeats = _frequent_repeats(hashes, frequent).unionByName(_other_repeats(others))
    bit = F.expr(f"shiftleft(1L, pos % {_WORD_BITS})")
    words = repeats.groupBy("doc_id", "content", F.expr(f"pos div {_WORD_BITS}").alias("word")).agg(F.bit_or(bit).alias("bits"))
    return words.groupBy("doc_id", "content").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def drop_repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows of `docs` with `n_lines`, `n_dropped` and the text of the lines that stay.

    A line is dropped if its key (see `line_key`) has at least ten characters,
    occurs in two documents or more, and this is not the one with the smallest
    doc_id.  Null text becomes one empty line, which stays.  Existing columns
    named like the new ones are replaced.
    """
    # Written first, so that the join knows their size and broadcasts them if they are few.
    bitmaps = materialize(drop_bitmaps(docs, text, doc_id).select(F.col("doc_id").alias("_doc"), F.col("content").alias("_content"), F.col("dropped").alias("_dropped")), "dropped-lines")
    joined = docs.join(bitmaps, F.col(doc_id).eqNullSafe(F.col("_doc")) & (F.xxhash64(text) == F.col("_content")), "left")
    lines = _lines(F.col(text))

    def stays(line: Column, pos: Column) -> Column:
        word = F.try_element_at("_dropped", (pos / _WORD_BITS).cast("long"))
        return F.coalesce(F.getbit(word, pos % _WORD_BITS) == 0, F.lit(True))

    kept = F.when(F.col("_dropped").isNull(), F.coalesce(F.col(text), F.lit(""))).otherwise(F.array_join(F.filter(lines, stays), "\n"))
    n_dropped = F.aggregate(F.map_values("_dropped"), F.lit(0).cast("long"), lambda n, bits: n + F.bit_count(bits))
    return joined.withColumns(
        {"n_lines": F.size(lines).cast("long"), "n_dropped": F.coalesce(n_dropped, F.lit(0).cast("long")), text: kept}
    ).drop("_doc", "_content", "_dropped")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents, columns unchanged, without repeated lines; those left with no text go."""
    cleaned = drop_repeated_lines(docs)
    emptied = (F.col("n_dropped") > 0) & (F.btrim("text", F.lit(_WHITE_SPACE)) == "")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cleaned.where(~emptied).select(*docs.columns)


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: lines before dropping, lines dropped, and the digest of the kept text."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


REPEATED_LINES_SQL = """
WITH docs AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS pos FROM docs),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
firsts AS (SELECT key, min(doc_id) AS first_doc FROM keyed WHERE length(key) >= 10
           GROUP BY key HAVING count(DISTINCT doc_id) > 1),
marked AS (SELECT k.*, f.first_doc IS NOT NULL AND k.doc_id <> f.first_doc AS dropped
           FROM keyed k LEFT JOIN firsts f USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
