"""Find benchmark passages in documents despite small edits.

Edit distance is hard to index, Hamming distance is not.  The random walk of
Chakraborty, Goldenberg and Koucky (2016) reads a window of words and emits one
word per step; whether it then moves on depends on the step and the word alone.
Two windows a few edits apart fall back into step, so their walks mostly agree.
Repeated samples of a few steps are the keys of a locality-sensitive hash, and
a hit is confirmed by the exact edit distance between the item and the text
around the window.

Windows start at every word pair that some item has, and at a few others picked
by their content, so an edit spoils only the windows around it.

An item too short for several windows is cut into one run of words more than
it may have edits.  Every copy holds one of the runs unchanged, so looking up
the runs finds them all.  Words are runs of letters and digits whatever their
case, and single characters in scripts that put no space between words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import letter_words, mix, slices
from tessera.session import ship_package

#: Share of an item's words that may be inserted, deleted or replaced.
MAX_EDITS = 0.2
#: Least words of a window; items of fewer than two windows are found by their runs.
WINDOW_WORDS = 8
#: Walks per window, samples per walk and steps per sample.
WALKS, SAMPLES, SAMPLED_STEPS = 3, 5, 4
#: Besides the items' own word pairs, one pair in so many starts a window.
ANCHOR_EVERY = 5
#: Benchmarks are broadcast in parts of about this many characters, one search each.
PART_CHARS = 20_000_000
#: What an item takes in memory besides its text, in characters.
_ITEM_CHARS = 100

_STEP = np.uint64(0xD6E8FEB86659FD93)
_FILTER_BITS = 20


class Index(NamedTuple):
    """Benchmark items and the hash tables over their windows."""

    items: dict[int, list[int]]
    size: int
    runs: list[int]
    anchors: np.ndarray
    keys: list[np.ndarray]
    filters: list[np.ndarray]
    order: list[np.ndarray]
    places: np.ndarray


def _pairs(words: np.ndarray) -> np.ndarray:
    """A hash of each word with its successor."""
    return mix(words + np.append(words[1:], np.uint64(0)) * _STEP)


def _window_starts(words: np.ndarray, forced: np.ndarray) -> np.ndarray:
    pairs = _pairs(words)
    return np.flatnonzero((pairs % np.uint64(ANCHOR_EVERY) == 0) | _maybe_in(forced, pairs))


def window_keys(words: np.ndarray, starts: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each repetition, the hash of each window's sampled steps.

    A walk advances every other step on average, so 2 * size steps read a
    window of `size` words.  A sample takes one step from each quarter of the
    walk, as neighbouring steps often read the same word.
    """
    padded = np.append(words, np.zeros(2 * size, np.uint64))
    rng = np.random.default_rng(size)
    for walk in range(WALKS):
        sampled = [set(((np.arange(SAMPLED_STEPS) + rng.random(SAMPLED_STEPS)) * 2 * size // SAMPLED_STEPS).tolist()) for _ in range(SAMPLES)]
        keys = [np.full(len(starts), k + 1, np.uint64) for k in range(SAMPLES)]
        # Whether the walk moves on from a word at a step is a bit of the word's code.
        codes = mix(padded ^ np.uint64((walk + 1) * int(_STEP) % 2**64))
        at = starts.copy()
        for step in range(int(max(map(max, sampled))) + 1):
            word = padded[at]
            for k in range(SAMPLES):
                if step in sampled[k]:
                    keys[k] = keys[k] * _STEP + word
            at += (codes[at] >> np.uint64(step % 64) & np.uint64(1)).astype(np.int64)
        yield from map(mix, keys)


def run_keys(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of the `size` words from each position on."""
    padded = np.append(words, np.zeros(size, np.uint64))
    key = np.zeros(len(words), np.uint64)
    for i in range(size):
        key = key * _STEP + padded[i : i + len(words)]
    return mix(key)


def build_index(texts: list[str]) -> Index | None:
    """Index the items that have a word, numbered as in the list; None if there are none."""
    hashed = {}
    for number, text in enumerate(texts):
        words = letter_words(pa.array([text], pa.string()))[0]
        if len(words):
            hashed[number] = words
    if not hashed:
        return None
    windowed = {i: words for i, words in hashed.items() if len(words) >= 2 * WINDOW_WORDS}
    # Windows are sized by the shortest item, so that each item holds several.
    size = min(map(len, windowed.values()), default=2 * WINDOW_WORDS) // 2
    pairs = np.concatenate([np.zeros(0, np.uint64), *(_pairs(words)[:-1] for words in windowed.values())])
    forced = _leading_bits(pairs, max(_FILTER_BITS, (8 * len(pairs)).bit_length()))
    keys: list[list[np.ndarray]] = [[np.zeros(0, np.uint64)] for _ in range(WALKS * SAMPLES)]
    places = [np.zeros((2, 0), np.int64)]
    for item_id, words in windowed.items():
        starts = _window_starts(words, forced)
        starts = starts[starts <= len(words) - size]
        places.append(np.stack([np.full(len(starts), item_id, np.int64), starts]))
        for table, key in zip(keys, window_keys(words, starts, size), strict=True):
            table.append(key)
    tables = [np.concatenate(table) for table in keys]
    order = [np.argsort(table, kind="stable").astype(np.int32) for table in tables]
    runs: dict[int, list[tuple[int, int, np.uint64]]] = {}
    for item_id in hashed.keys() - windowed.keys():
        words = hashed[item_id]
        parts = int(len(words) * MAX_EDITS) + 1
        cuts = [len(words) * i // parts for i in range(parts + 1)]
        for start, end in pairwise(cuts):
            runs.setdefault(end - start, []).append((item_id, start, run_keys(words[start:end], end - start)[0]))
    for found in runs.values():
        tables.append(np.array([key for *_, key in found], np.uint64))
        order.append((np.argsort(tables[-1], kind="stable") + sum(p.shape[1] for p in places)).astype(np.int32))
        places.append(np.array([place for *place, _ in found], np.int64).T)
    return Index(
        {i: w.tolist() for i, w in hashed.items()},
        size,
        list(runs),
        forced,
        [np.sort(table) for table in tables],
        [_leading_bits(table) for table in tables],
        order,
        np.concatenate(places, axis=1),
    )


def _leading_bits(keys: np.ndarray, bits: int = _FILTER_BITS) -> np.ndarray:
    """A table of the leading bits that occur among the keys."""
    table = np.zeros(1 << bits, bool)
    table[keys >> np.uint64(64 - bits)] = True
    return table


def _maybe_in(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the leading bits of each key are in the table."""
    return table[keys >> np.uint64(65 - len(table).bit_length())]


def passage_distance(item: list[int], text: list[int]) -> tuple[int, int]:
    """The least word edit distance between the item and any run of `text`, and that run's end.

    Myers' bit-parallel algorithm, one bit per word of the item.
    """
    masks: dict[int, int] = {}
    for i, word in enumerate(item):
        masks[word] = masks.get(word, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best = (distance, 0)
    for end, word in enumerate(text, 1):
        equal = masks.get(word, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up, right_down = down | (full & ~(diagonal | up)), up & diagonal
        distance += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = (right_up << 1) & full, (right_down << 1) & full
        up, down = right_down | (full & ~(diagonal | right_up)), right_up & diagonal
        if distance < best[0]:
            best = (distance, end)
    return best


def find_passages(index: Index, words: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], int]:
    """Rows and items whose passage occurs in the row, with the least distance found."""
    starts = _window_starts(words, index.anchors)
    found: dict[tuple[int, int], int] = {}
    tried = set()
    everywhere = np.arange(len(words))
    looked_up = chain(((starts, key) for key in window_keys(words, starts, index.size)), ((everywhere, run_keys(words, size)) for size in index.runs))
    for (begins, key), known, leading, order in zip(looked_up, index.keys, index.filters, index.order, strict=True):
        hits = np.flatnonzero(_maybe_in(leading, key))
        low = np.searchsorted(known, key[hits], side="left")
        high = np.searchsorted(known, key[hits], side="right")
        for at, lo, hi in zip(begins[hits[low < high]].tolist(), low[low < high].tolist(), high[low < high].tolist(), strict=True):
            row = int(np.searchsorted(bounds, at, side="right")) - 1
            for item_id, offset in index.places[:, order[lo:hi]].T.tolist():
                begin = at - offset
                if found.get((row, item_id)) == 0 or (row, item_id, begin) in tried:
                    continue
                tried.add((row, item_id, begin))
                item = index.items[item_id]
                extra = int(len(item) * MAX_EDITS)
                near = words[max(bounds[row], begin - extra) : min(bounds[row + 1], begin + len(item) + extra)].tolist()
                # Each edit loses one word of the item at most.
                if sum(map(set(near).__contains__, item)) < len(item) - extra:
                    continue
                distance, _ = passage_distance(item, near)
                if distance <= extra:
                    found[row, item_id] = min(distance, found.get((row, item_id), distance))
    return found


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item whose passage it contains: doc_id, item_id, edits.

    A passage is contained if some run of the document's words is within 20%
    of the item's words in edits; `edits` is the distance found.  Case,
    punctuation and white space are ignored.  An item of fewer than five words
    must occur unchanged.  Null texts and those without a word match nothing,
    items without an id are left out, and of items that share an id each is
    searched for.  The benchmark is collected and broadcast in parts of bounded
    size, each of which takes one pass over the documents.
    """
    ship_package(docs.sparkSession)
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")).distinct()
    size = items.agg(F.sum(F.length("text") + _ITEM_CHARS)).first()[0] or 0
    n_parts = size // PART_CHARS + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts))
    texts = docs.select(F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text"))
    found = reduce(DataFrame.union, (_search(texts, items.where(part == i).collect()) for i in range(n_parts)))
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits")) if n_parts > 1 else found


def _search(docs: DataFrame, items: list[Row]) -> DataFrame:
    """The documents (doc_id, text) and items (item_id, text) that match."""
    items = sorted(items)
    ids = [item_id for item_id, _ in items]
    index = docs.sparkSession.sparkContext.broadcast(build_index([text for _, text in items]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text") if index.value else ():
                found: dict[tuple[int, int], int] = {}
                for (row, number), edits in find_passages(index.value, *letter_words(part.column("text"))).items():
                    found[row, ids[number]] = min(edits, found.get((row, ids[number]), edits))
                rows = part.column("doc_id").take(pa.array([r for r, _ in found], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [rows, pa.array([i for _, i in found], pa.int64()), pa.array(list(found.values()), pa.int64())], ["doc_id", "item_id", "edits"]
                )

    return docs.mapInArrow(search, "doc_id long, item_id long, edits long")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, columns unchanged, that contain no benchmark passage."""
    leaked = benchmark_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def document_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in all documents of a tables folder."""
    return benchmark_leaks(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
