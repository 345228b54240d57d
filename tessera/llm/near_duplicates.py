"""Near-duplicate documents by weighted MinHash, checked exactly.

A document is the multiset of its five-word shingles.  Two documents are
linked if the weighted Jaccard similarity of those multisets is at least 0.8,
and a class is a connected component of links.

Signatures follow DartMinHash (Christiani 2020): hashed darts fall on each
element's region, whose width is the element's weight; a coordinate of the
signature is the dart of the lowest rank that falls to it.  A long document
needs few darts per shingle, so the work grows with the text and not with
text times signature length.  Signatures are cut into bands, documents that
share a band are candidates, and every candidate link is verified on the full
texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.words import mix, slices, utf8, word_hashes
from tessera.session import materialize, ship_package

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair at the similarity threshold shares a band with probability 0.99995.
BANDS, BAND_ROWS = 25, 5
#: Buckets of up to so many texts have all their pairs compared at once.
SMALL_BUCKET = 8
#: Size of the blocks in which the rest of a larger bucket is compared.
BLOCK_ROWS, BLOCK_BYTES, BLOCK_CELLS = 512, 8 << 20, 4096

_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words within a row, and each row's bounds among them.

    A row of fewer words has one shingle of all its words; an empty row none.
    """
    counts = np.diff(bounds)
    sizes = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(sizes)])
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    first = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], sizes)
    left = np.repeat(bounds[1:], sizes) - first
    out = np.zeros(len(first), np.uint64)
    for i in range(size):
        out = out * _STEP + np.where(left > i, padded[first + i], np.uint64(0))
    return mix(out), ends


def weighted(elements: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit cells of each element's region, in row order: its n-th copy in a row is cell n.

    Two rows share as many cells of an element as the lower of its two weights.
    """
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((elements, rows))
    e, r = elements[order], rows[order]
    new = np.ones(len(e), bool)
    new[1:] = (e[1:] != e[:-1]) | (r[1:] != r[:-1])
    at = np.arange(len(e))
    copy = at - np.maximum.accumulate(np.where(new, at, 0))
    return np.where(copy == 0, e, mix(e + copy.astype(np.uint64) * _STEP)), r


def dart_signatures(cells: np.ndarray, rows: np.ndarray, n_rows: int, length: int) -> np.ndarray:
    """One signature per row: for each coordinate the dart of the lowest rank.

    The darts of a unit cell arrive along the rank axis as a Poisson process
    that depends on the cell alone.  Ranks are searched in equal steps until
    every coordinate of every row that has cells is taken.
    """
    best = np.full(n_rows * length, np.inf)
    darts = np.zeros(n_rows * length, np.uint64)
    weight = np.bincount(rows, minlength=n_rows)
    step = 2.0 * length / np.maximum(weight, 1)
    state = mix(cells ^ _STEP)
    rank = _gap(state)
    limit = step.copy()
    open_rows = weight > 0
    while len(cells):
        live = np.flatnonzero(rank < limit[rows])
        while len(live):
            seed = mix(state[live])
            slot = rows[live] * length + (seed % np.uint64(length)).astype(np.int64)
            np.minimum.at(best, slot, rank[live])
            won = rank[live] == best[slot]
            darts[slot[won]] = seed[won]
            state[live] = seed
            rank[live] += _gap(seed ^ _STEP)
            live = live[rank[live] < limit[rows[live]]]
        open_rows &= np.isinf(best.reshape(n_rows, length)).any(axis=1)
        if not open_rows.any():
            break
        keep = open_rows[rows]
        rows, state, rank = rows[keep], state[keep], rank[keep]
        limit[open_rows] += step[open_rows]
    return darts.reshape(n_rows, length)


def _gap(seed: np.ndarray) -> np.ndarray:
    """Exponential gaps between arrivals, from hashes."""
    return -np.log(((mix(seed) >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53)


def band_hashes(text: pa.Array) -> np.ndarray:
    """The band hashes of each text; a text with no word has a row of zeros."""
    data, bounds = utf8(text)
    cells, rows = weighted(*shingles(*word_hashes(data, bounds)))
    signature = dart_signatures(cells, rows, len(text), BANDS * BAND_ROWS).reshape(len(text), BANDS, BAND_ROWS)
    out = np.zeros((len(text), BANDS), np.uint64)
    for i in range(BAND_ROWS):
        out = out * _STEP + signature[:, :, i]
    out = mix(out + np.arange(1, BANDS + 1, dtype=np.uint64) * _STEP)
    out[np.bincount(rows, minlength=len(text)) == 0] = 0
    return out


def similarity(a: str, b: str) -> float:
    """Weighted Jaccard similarity of two texts' shingle multisets; 0 if either has no word."""
    data, bounds = utf8(pa.array([a, b]))
    cells, rows = weighted(*shingles(*word_hashes(data, bounds)))
    left, right = cells[rows == 0], cells[rows == 1]
    both = len(np.intersect1d(left, right, assume_unique=True))
    return both / max(1, len(left) + len(right) - both)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            bands = band_hashes(part.column("text")).view(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("content"), lists], ["doc_id", "content", "bands"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = zip(batch.column("text_a"), batch.column("text_b"), strict=True)
        close = pa.array([similarity(a.as_py(), b.as_py()) >= SIMILARITY for a, b in texts], pa.bool_())
        yield batch.select(["a", "b"]).filter(close)


def near_duplicate_classes(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: doc_id and class_id.

    class_id is the smallest doc_id of the document's class.  Documents of
    equal text are one node of the similarity graph, so copies are never
    compared with each other.  Texts that are null, empty or without a word
    match nothing: each such document is its own class.  A null doc_id is
    kept, and its class takes the smallest id among the others, if any.  Other
    columns of `docs` are ignored.
    """
    return _classes(docs, text, doc_id).select("doc_id", "class_id")


def _classes(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The classes, with the hash of each document's text and that of the one that stands for its class."""
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("content", _content("text"))
    sketches = materialize(rows.mapInArrow(_sketch, "doc_id long, content binary, bands array<long>"), "sketches")
    worded = sketches.where(F.element_at("bands", 1) != 0)
    nodes = worded.select("content", F.posexplode("bands").alias("band", "bucket")).groupBy("bucket", "content").agg(F.lit(1).alias("one"))
    members = materialize(_shared(nodes.drop("one")), "band-members")
    texts = rows.join(members.select("content").distinct(), "content", "left_semi").groupBy("content").agg(F.first("text").alias("text"))
    component = _components(members, materialize(texts, "candidate-texts"))
    labelled = (
        sketches.select("doc_id", "content", (F.element_at("bands", 1) != 0).alias("worded"))
        .join(component, "content", "left")
        .withColumn("class", F.when(F.col("worded"), F.coalesce("component", "content")))
    )
    smallest = labelled.where("class is not null and doc_id is not null").groupBy("class").agg(F.min(F.struct("doc_id", "content")).alias("first"))
    return labelled.join(smallest, "class", "left").select(
        "doc_id", "content", F.coalesce("first.doc_id", "doc_id").alias("class_id"), F.coalesce("first.content", "content").alias("class_content")
    )


def _content(text: str) -> Column:
    """A hash of the text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))


def _shared(members: DataFrame) -> DataFrame:
    """Members of the buckets that hold at least two texts, with that number as `n`."""
    buckets = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    return members.join(buckets, "bucket").select("bucket", "content", "n")


def _components(members: DataFrame, texts: DataFrame) -> DataFrame:
    """The component of each text that has a verified link.

    All pairs of a small bucket are compared.  In a large one, each member is
    first compared with the most central text alone, the one that shares the
    most of its buckets' members; this joins most families of near copies at
    the cost of one comparison per member.  Members left outside the bucket's
    main component get a central text of their own.  Those still outside are
    compared with the whole bucket, in blocks, so no link is left out.
    """
    small = members.where(F.col("n") <= SMALL_BUCKET).select("bucket", "content")
    pairs = small.join(small.withColumnRenamed("content", "other"), "bucket").where("content < other").select(F.col("content").alias("a"), F.col("other").alias("b"))
    large = members.where(F.col("n") > SMALL_BUCKET)
    central = large.groupBy("content").agg(F.sum("n").alias("central"))
    large = materialize(large.join(central, "content").select("bucket", "content", "central"), "large-buckets")
    links = _verified(pairs.unionByName(_with_center(large)), texts)
    component = connected_components(links).withColumnRenamed("node", "content")
    for compare in (lambda split: _verified(_with_center(split.where("outside")), texts), lambda split: _linked_in_blocks(split, texts)):
        found = compare(materialize(_split_buckets(large, component), "split-buckets"))
        if not found.isEmpty():
            known = component.select(F.col("content").alias("a"), F.col("component").alias("b"))
            component = connected_components(known.unionByName(found)).withColumnRenamed("node", "content")
    return component


def _with_center(members: DataFrame) -> DataFrame:
    """Each member paired with its bucket's most central text."""
    heads = members.groupBy("bucket").agg(F.min(F.struct(-F.col("central"), "content")).alias("head"))
    return members.join(heads, "bucket").where("content <> head.content").select(
        F.least("content", "head.content").alias("a"), F.greatest("content", "head.content").alias("b")
    )


def _split_buckets(members: DataFrame, component: DataFrame) -> DataFrame:
    """Members of the buckets that hold several components, and whether they are `outside` the largest."""
    placed = members.join(component, "content", "left").withColumn("component", F.coalesce("component", "content"))
    sizes = placed.groupBy("bucket", "component").agg(F.count("*").alias("size"))
    main = sizes.groupBy("bucket").agg(F.max(F.struct("size", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    return placed.join(main, "bucket").select("bucket", "content", "central", "component", (F.col("component") != F.col("main.component")).alias("outside"))


def _linked_in_blocks(split: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between the members outside a bucket's main component and all its members.

    Both sides are cut into blocks of bounded rows and bytes, and a task takes
    one block of each.  It returns as many links as join the block's
    components, not every pair.
    """
    sized = split.join(texts.select("content", F.octet_length("text").alias("bytes")), "content")

    def blocks(which: Column) -> Column:
        rows, size = F.count(F.when(which, 1)), F.sum(F.when(which, F.col("bytes")).otherwise(0))
        return F.ceil(F.greatest(rows / BLOCK_ROWS, size / BLOCK_BYTES, F.lit(1))).cast("int")

    counts = sized.groupBy("bucket").agg(blocks(F.col("outside")).alias("n_outside"), blocks(F.lit(True)).alias("n_all"))
    dealt = split.join(counts, "bucket")
    own = F.xxhash64("content", "bucket")
    left = dealt.where("outside").withColumn("i", F.pmod(own, "n_outside").cast("int")).withColumn("j", F.explode(F.expr("sequence(0, n_all - 1)")))
    right = dealt.withColumn("j", F.pmod(own, "n_all").cast("int")).withColumn("i", F.explode(F.expr("sequence(0, n_outside - 1)")))
    both = left.withColumn("left", F.lit(True)).unionByName(right.withColumn("left", F.lit(False)))
    both = both.select("bucket", "i", "j", "left", "content", "component").join(texts, "content")
    found = both.groupBy("bucket", "i", "j").applyInArrow(_block_links, "a binary, b binary")
    return materialize(found.distinct(), "block-links")


def _block_links(block: pa.Table) -> pa.Table:
    """Links that join the components of a block's left rows with those of the others."""
    block = block.combine_chunks()
    left = np.asarray(block.column("left"))
    order = np.concatenate([np.flatnonzero(left), np.flatnonzero(~left)])
    n = int(left.sum())
    content = block.column("content").take(order)
    part = np.unique(np.array(block.column("component").take(order).to_pylist(), object), return_inverse=True)[1]
    close = similarities(block.column("text").take(order).combine_chunks(), n) >= SIMILARITY
    a, b = joining_links(close & (part[:n, None] != part[None, n:]))
    ids = np.array(content.to_pylist(), object)
    pairs = [(min(x, y), max(x, y)) for x, y in zip(ids[a], ids[n + b], strict=True)]
    return pa.table({"a": pa.array([x for x, _ in pairs], pa.binary()), "b": pa.array([y for _, y in pairs], pa.binary())})


def similarities(text: pa.Array, n: int) -> np.ndarray:
    """Weighted Jaccard similarity of each of the first `n` texts with each of the others."""
    data, bounds = utf8(text)
    cells, rows = weighted(*shingles(*word_hashes(data, bounds)))
    size = np.bincount(rows, minlength=len(text))
    _, ids, copies = np.unique(cells, return_inverse=True, return_counts=True)
    shared = copies[ids] > 1
    columns = np.cumsum(copies > 1) - 1
    ids, rows = columns[ids[shared]], rows[shared]
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], rows[order]
    both = np.zeros((n, len(text) - n), np.float64)
    for start in range(0, int(ids[-1]) + 1 if len(ids) else 0, BLOCK_CELLS):
        low, high = np.searchsorted(ids, [start, start + BLOCK_CELLS])
        held = np.zeros((len(text), BLOCK_CELLS), np.float32)
        held[rows[low:high], ids[low:high] - start] = 1
        both += held[:n] @ held[n:].T
    return both / np.maximum(size[:n, None] + size[None, n:] - both, 1)


def joining_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of a spanning forest of the links in a boolean matrix."""
    free_rows, free_columns = linked.any(axis=1), linked.any(axis=0)
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while free_rows.any():
        queue = [int(np.argmax(free_rows))]
        free_rows[queue[0]] = False
        while queue:
            row = queue.pop()
            columns = np.flatnonzero(linked[row] & free_columns)
            if not len(columns):
                continue
            free_columns[columns] = False
            reached = linked[:, columns] & free_rows[:, None]
            rows = np.flatnonzero(reached.any(axis=1))
            free_rows[rows] = False
            a += [np.full(len(columns), row), rows]
            b += [columns, columns[reached[rows].argmax(axis=1)]]
            queue += rows.tolist()
    return np.concatenate(a), np.concatenate(b)


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose texts are similar enough, each once."""
    pairs = pairs.groupBy("a", "b").agg(F.lit(1).alias("one")).drop("one")
    with_texts = pairs.join(texts.select(F.col("content").alias("b"), F.col("text").alias("text_b")), "b").join(
        texts.select(F.col("content").alias("a"), F.col("text").alias("text_a")), "a"
    )
    return materialize(with_texts.select("a", "b", "text_a", "text_b").mapInArrow(_verify, "a binary, b binary"), "links")


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates: of each class, the one with the smallest doc_id stays.

    All columns of `docs` are kept.  Rows that share a doc_id are told apart by
    their text; those that repeat both the doc_id and the text of a kept row
    stay too.
    """
    removed = _classes(docs).where("doc_id <> class_id or content <> class_content").select("doc_id", F.col("content").alias("_content")).distinct()
    marked = docs.withColumn("_content", _content("text"))
    return marked.join(materialize(removed, "near-duplicates"), ["doc_id", "_content"], "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate classes of all documents of a tables folder."""
    return near_duplicate_classes(spark.read.parquet(f"{tables}/documents.parquet"))
