"""Align the tokens that two tokenizers make of the same texts.

Tokens of both cover the same bytes, so their ends are two sorted lists.  These
are merged along the merge path: a binary search on evenly spaced diagonals
cuts the merge into pieces of equal work, each of which finds the overlapping
tokens of its own stretch.  A piece looks one end beyond its border, so that a
place where both tokenizers end is seen even if it is cut there; these places
divide the tokens into groups.

How many documents link a pair of tokens is counted over all documents.  A table
of bounded size with the most frequent pairs is broadcast to score the links;
pairs beyond it are joined by shuffle.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import slices, utf8
from tessera.session import materialize, ship_package

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Ends merged in one piece, and bytes of text or of packed ids handled at once (or one longer document).
PIECE_ENDS, SLICE_BYTES = 1 << 17, 1 << 19
#: Pairs in the broadcast table, and in a task's table of counts before it is passed on.
FREQUENT_PAIRS, COUNTED_PAIRS = 200_000, 2_000_000
_CACHED_BYTES = 100_000_000
_SPACE = "▁"
# Neither tokenizer has a token that goes on from a word into the space after it,
# so texts are encoded in runs of spaces with what follows, and each run once.
_RUN = re.compile(r" +[^ ]*(?:(?<=\s) +[^ ]*)*")


def _byte_of() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


# How text is split before byte-level merging: contractions, words, numbers, other signs, white space.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokenizers:
    """A byte-level BPE (A) and a SentencePiece model (B), with the bytes of each token."""

    def __init__(self, byte_model: str, piece_model: bytes):
        import sentencepiece
        import tiktoken

        described = json.loads(byte_model)
        if described["pre_tokenizer"].get("type") != "ByteLevel" or not described["pre_tokenizer"].get("use_regex", True):
            raise ValueError("the first tokenizer must be a byte-level BPE with the usual splitting")
        byte_of, vocabulary = _byte_of(), described["model"]["vocab"]
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in described["model"]["merges"]]
        names = [*byte_of, *merged]
        ranks = {bytes(byte_of[c] for c in name): rank for rank, name in enumerate(names)}
        self.a = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a_ids = np.array([vocabulary[name] for name in names], np.int32)
        self.a_bytes = [b""] * (1 + max([*vocabulary.values(), *(t["id"] for t in described.get("added_tokens", []))]))
        for token, i in zip(ranks, self.a_ids, strict=True):
            self.a_bytes[i] = token
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.by_runs = not any(_SPACE in p.lstrip(_SPACE) for p in pieces)
        self._a_of_rank = list(ranks)
        self._known: dict[str, tuple[bytes, bytes] | None] = {}
        self._known_bytes = 0

    def runs(self, text: str) -> list[str]:
        """Parts of a text, each beginning with a space, that can be encoded apart."""
        found = _RUN.findall(text) if self.by_runs else [text]
        if len(found) > 1 and not found[-1].strip(" "):
            found[-2:] = ["".join(found[-2:])]
        return found

    def encode(self, runs: list[str]) -> list[tuple[bytes, bytes] | None]:
        """For each run A's ranks and B's ids as 32-bit numbers, or None where the tokens' bytes are not the run's."""
        if self._known_bytes > _CACHED_BYTES:
            self._known, self._known_bytes = {}, 0
        new = [r for r in runs if r not in self._known]
        for run, y in zip(new, self.b.encode([r[1:] for r in new], num_threads=1), strict=True):
            x, whole = self.a.encode_ordinary(run), run.encode()
            same = b"".join(map(self._a_of_rank.__getitem__, x)) == whole == b"".join(map(self.b_bytes.__getitem__, y))
            self._known[run] = (array("i", x).tobytes(), array("i", y).tobytes()) if same else None
            self._known_bytes += 250 + 2 * len(whole) + 4 * (len(x) + len(y))
        return [self._known[r] for r in runs]


@lru_cache(maxsize=1)
def _tokenizers(byte_model: str, piece_model: bytes) -> Tokenizers:
    """The tokenizers of this worker process, read once."""
    return Tokenizers(byte_model, piece_model)


def _gather(parts: list[bytes], order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the chosen parts one after the other, and how many each has."""
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
    flat, starts = np.frombuffer(b"".join(parts), np.int32), np.cumsum(sizes) - sizes
    taken = sizes[order]
    at = np.repeat(starts[order] - (np.cumsum(taken) - taken), taken) + np.arange(taken.sum())
    return flat[at], taken


def _id_type(vocabulary: int) -> type:
    """The shortest numbers that hold the ids of a vocabulary."""
    return np.uint16 if vocabulary <= 1 << 16 else np.uint32


def encode_texts(models: Tokenizers, texts: list[str | None]) -> tuple[pa.Array, pa.Array]:
    """Token ids of A and B for each text as packed numbers, both empty for a text that is null, empty or not covered exactly."""
    places: dict[str, int] = {}
    runs = [models.runs(" " + t) if t else [] for t in texts]
    order = np.array([places.setdefault(r, len(places)) for found in runs for r in found], np.int64)
    encoded = models.encode(list(places))
    row = np.repeat(np.arange(len(texts)), [len(r) for r in runs])
    lost = np.fromiter((e is None for e in encoded), bool, len(encoded))[order]
    whole = ~np.isin(row, row[lost])
    order, row = order[whole], row[whole]
    out = []
    for side in (0, 1):
        ids, sizes = _gather([b"" if e is None else e[side] for e in encoded], order)
        ids = (ids if side else models.a_ids[ids]).astype(_id_type(len(models.b_bytes if side else models.a_bytes)))
        bounds = np.concatenate([[0], np.cumsum(np.bincount(row, sizes, len(texts)).astype(np.int64))]) * ids.itemsize
        out.append(pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(ids)]))
    return out[0], out[1]


def cut_merge(a: np.ndarray, b: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the merge of two sorted arrays stands in each of them after every `piece` elements, `a` first in ties."""
    total = len(a) + len(b)
    diagonal = np.minimum(np.arange(0, total + piece, piece), total)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        further = a[middle] <= b[diagonal[open_] - middle - 1]
        low[open_[further]] = middle[further] + 1
        high[open_[~further]] = middle[~further]
    return low, diagonal - low


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = PIECE_ENDS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each piece of the merge: indexes of overlapping A and B tokens, and whether both end there.

    `a` and `b` are the ends of tokens that cover the same bytes.
    """
    in_a, in_b = cut_merge(a, b, piece)
    for a0, a1, b0, b1 in zip(in_a[:-1], in_a[1:], in_b[:-1], in_b[1:], strict=True):
        own_a = np.arange(a0, a1)
        with_a = b0 + np.searchsorted(b[b0:b1], a[a0:a1])
        own_b = np.arange(b0, b1)
        with_b = a0 + np.searchsorted(a[a0:a1], b[b0:b1], side="right")
        # An end that both have belongs to the A token's overlap, even if the piece before has that.
        alone = (with_b == 0) | (a[with_b - 1] != b[b0:b1])
        closes = np.concatenate([b[with_a] == a[a0:a1], np.zeros(alone.sum(), bool)])
        yield np.concatenate([own_a, with_b[alone]]), np.concatenate([with_a, own_b[alone]]), closes


def _packed(column: pa.Array, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of a packed column, and how many each row has."""
    data, bounds = utf8(column.cast(pa.large_binary()).view(pa.large_string()))
    return data.view(_id_type(vocabulary)), np.diff(bounds) // np.dtype(_id_type(vocabulary)).itemsize


@lru_cache(maxsize=1)
def _digits(numbers: int) -> np.ndarray:
    """The decimal digits of the numbers below a bound, one row each, filled up with zero bytes."""
    return np.array([str(i) for i in range(numbers)], "S").view(np.uint8).reshape(numbers, -1)


class Aligned:
    """The links and groups of a batch of documents with columns `a` and `b`, their packed token ids."""

    def __init__(self, batch: pa.RecordBatch, a_sizes: np.ndarray, b_sizes: np.ndarray):
        self.n, self.vocabulary = len(batch), max(len(a_sizes), len(b_sizes))
        self.a, self.n_a = _packed(batch.column("a"), len(a_sizes))
        self.b, self.n_b = _packed(batch.column("b"), len(b_sizes))
        row = np.repeat(np.arange(self.n), self.n_a)
        self.a_closes, self.b_closes = np.zeros(len(self.a), bool), np.zeros(len(self.b), bool)
        pairs = len(a_sizes) * len(b_sizes)
        found, uses = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, j, closes in overlaps(np.cumsum(a_sizes[self.a]), np.cumsum(b_sizes[self.b])):
            self.a_closes[i[closes]] = self.b_closes[j[closes]] = True
            keys, n = np.unique(row[i] * pairs + self.a[i].astype(np.int64) * len(b_sizes) + self.b[j], return_counts=True)
            found.append(keys)
            uses.append(n)
        keys, at = np.unique(np.concatenate(found), return_inverse=True)
        #: Distinct linked pairs of each document: its row, the pair as one number, and how often it is linked.
        self.row, self.pair = np.divmod(keys, pairs)
        self.uses = np.bincount(at, np.concatenate(uses), len(keys)).astype(np.int64)
        self.n_links = np.bincount(self.row, self.uses, self.n).astype(np.int64)
        self.n_groups = np.bincount(row, self.a_closes, self.n).astype(np.int64)

    def written_groups(self) -> list[bytes]:
        """Each document's groups as `a1,a2|b1;a3|b2,b3`."""
        group_a, group_b = (np.cumsum(c) - c for c in (self.a_closes, self.b_closes))
        n = int(self.a_closes.sum())
        before_a, before_b = np.cumsum(np.bincount(group_a, minlength=n)), np.concatenate([[0], np.cumsum(np.bincount(group_b, minlength=n))])
        place_a, place_b = np.arange(len(self.a)) + before_b[group_a], np.arange(len(self.b)) + before_a[group_b]
        digits = _digits(self.vocabulary)
        width = digits.shape[1]
        out = np.zeros((len(self.a) + len(self.b), width + 1), np.uint8)
        for place, ids, closes, mark in ((place_a, self.a, self.a_closes, b"|"), (place_b, self.b, self.b_closes, b";")):
            out[place, :width] = digits[ids]
            out[place, width] = np.where(closes, mark[0], ord(","))
        filled = out != 0
        ends = np.concatenate([[0], np.cumsum(filled.sum(axis=1))])[np.concatenate([[0], np.cumsum(self.n_a + self.n_b)])]
        text = out[filled].tobytes()
        return [text[s : e - 1] if e > s else b"" for s, e in zip(ends[:-1], ends[1:], strict=True)]


def tokenized(docs: DataFrame, byte_model: str, piece_model: str, text: str = "text", doc_id: str = "doc_id") -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Packed token ids (`a`, `b`) of every text by both tokenizers, and how many bytes each token of A and B has."""
    spark = docs.sparkSession
    ship_package(spark)
    with open(byte_model, encoding="utf-8") as file, open(piece_model, "rb") as pieces:
        files = file.read(), pieces.read()
    models = Tokenizers(*files)
    shared = spark.sparkContext.broadcast(files)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                found = encode_texts(_tokenizers(*shared.value), part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *found], ["doc_id", "a", "b"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sizes = (np.array([len(x) for x in side], np.int64) for side in (models.a_bytes, models.b_bytes))
    return rows.mapInArrow(encode, "doc_id long, a binary, b binary"), *sizes


def pair_counts(tokens: DataFrame, a_sizes: np.ndarray, b_sizes: np.ndarray) -> DataFrame:
    """For each linked pair of ids: the documents that link it, and whether none of its A id has more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, docs = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for part in slices(batch, "a", SLICE_BYTES):
                new = Aligned(part, a_sizes, b_sizes).pair
                pairs, at = np.unique(np.concatenate([pairs, new]), return_inverse=True)
                docs = np.bincount(at, np.concatenate([docs, np.ones(len(new), np.int64)]), len(pairs)).astype(np.int64)
                if len(pairs) > COUNTED_PAIRS:
                    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(docs)], ["pair", "docs"])
                    pairs, docs = pairs[:0], docs[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(docs)], ["pair", "docs"])

    counted = tokens.select("a", "b").mapInArrow(count, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
    counted = materialize(counted.withColumn("a_id", F.expr(f"pair div {len(b_sizes)}")), "pair-counts")
    # At most one row for each id of A's vocabulary.
    most = counted.groupBy("a_id").agg(F.max("docs").alias("most"))
    return counted.join(F.broadcast(most), "a_id").select("pair", "docs", (F.col("docs") == F.col("most")).cast("long").alias("best"))


def _frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that the most documents link, sorted, at most `FREQUENT_PAIRS`, with their docs and best."""
    level = F.floor(F.log2("docs") * 16)
    least, taken = None, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        taken += row["count"]
        if taken > FREQUENT_PAIRS:
            break
        least = row["level"]
    rows = counts.where(level >= least).toPandas().sort_values("pair") if least is not None else None
    if rows is None:
        return np.zeros(0, np.int64), np.zeros((0, 2), np.int64)
    return rows["pair"].to_numpy(np.int64), rows[["docs", "best"]].to_numpy(np.int64)


def align_tokens(
    docs: DataFrame, byte_model: str | None = None, piece_model: str | None = None, text: str = "text", doc_id: str = "doc_id", groups: bool = False
) -> DataFrame:
    """Align both tokenizers' tokens in every text.

    One row per document: doc_id, n_a and n_b (tokens), n_groups, n_links
    (overlapping tokens), groups_sha256 (digest of the groups written as
    `a1,a2|b1;a3|b2,b3`), count_sum (over links, the documents that link the
    same pair of ids) and n_best (links to the B id that the most documents
    link to their A id).  With `groups` set, that column holds the written
    groups.  A text that is null or empty, or whose tokens' bytes are not those
    of a space and the text, has no tokens, and '' as its groups and digest.

    The models are a `tokenizers` file with a byte-level BPE and a SentencePiece
    file, by default those of these names in the folder that TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    byte_model, piece_model = (path or os.path.join(os.environ["TOKENIZER_DIR"], name) for path, name in ((byte_model, BYTE_FILE), (piece_model, PIECE_FILE)))
    tokens, a_sizes, b_sizes = tokenized(docs, byte_model, piece_model, text, doc_id)
    tokens = materialize(tokens, "token-ids")
    counts = materialize(pair_counts(tokens, a_sizes, b_sizes), "linked-pairs")
    table = spark.sparkContext.broadcast(_frequent(counts))
    numbers = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "count_sum", "n_best"]
    texts = ["groups_sha256", *["groups"] * groups]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, values = table.value
        for batch in batches:
            for part in slices(batch, "a", SLICE_BYTES):
                found = Aligned(part, a_sizes, b_sizes)
                at = np.searchsorted(pairs, found.pair)
                known = np.append(pairs, -1)[at] == found.pair
                sums = [np.bincount(found.row[known], found.uses[known] * v, found.n).astype(np.int64) for v in values[at[known]].T]
                bounds = pa.array(np.concatenate([[0], np.cumsum(np.bincount(found.row[~known], minlength=found.n))]), pa.int32())
                rest = [pa.ListArray.from_arrays(bounds, pa.array(x[~known])) for x in (found.pair, found.uses)]
                written = found.written_groups()
                digests = pa.array([hashlib.sha256(g).hexdigest() if g else "" for g in written])
                columns = [part.column("doc_id"), *map(pa.array, (found.n_a, found.n_b, found.n_groups, found.n_links, *sums)), digests]
                columns += [pa.array([g.decode() for g in written])] * groups
                yield pa.RecordBatch.from_arrays([*columns, *rest], [*numbers, *texts, "pair", "uses"])

    schema = ", ".join([*[f"{n} long" for n in numbers], *[f"{t} string" for t in texts], "pair array<long>, uses array<long>"])
    scored = materialize(tokens.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "link-scores")
    rest = scored.select("row", F.inline(F.arrays_zip("pair", "uses"))).join(counts, "pair")
    rest = rest.groupBy("row").agg(F.sum(F.col("uses") * F.col("docs")).alias("rest_sum"), F.sum(F.col("uses") * F.col("best")).alias("rest_best"))
    whole = {"count_sum": F.col("count_sum") + F.coalesce("rest_sum", F.lit(0)), "n_best": F.col("n_best") + F.coalesce("rest_best", F.lit(0))}
    return scored.join(rest, "row", "left").withColumns(whole).select(*numbers, *texts)


def document_token_groups(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of a byte-level and a subword tokenizer line up in every document of a tables folder."""
    return align_tokens(spark.read.parquet(f"{tables}/documents.parquet"))
