"""Score documents with a subword language model over all segmentations.

The vocabulary is that of an existing tokenizer; how often its pieces occur in
the training documents gives their scores.  A word's probability is the sum
over every way to cut it into pieces, by the forward recursion in log space,
and a document's is the product over its words and its end.  A whole word of
the training documents is one more way, weighted by its own frequency; the
pieces share what is left, in proportion to how often training met new words.

A word is scored once, however often it occurs.  Most tokens of a corpus are
copies of its most frequent words, so a table of fixed size with those is
broadcast, and only the rest are joined by shuffle.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import slices
from tessera.session import materialize, ship_package

VOCABULARY_FILE = "piece_bpe_32k.model"
#: Words in the broadcast table, and in a task's table before it is passed on.
FREQUENT_WORDS, COUNTED_WORDS = 100_000, 400_000
#: Added to each piece's count.
SMOOTHING = 0.1
_CODE_POINTS = 0x110000
_LONG_WORD = 64
_SPACE = "▁"
_WORD_COUNTS = "word binary, known long, uses long"


def tokens(text: str | None) -> list[bytes]:
    """The words of a text with A-Z in lower case; white space is that of ASCII."""
    return (text or "").encode().lower().split()


class PieceModel:
    """Log10 probabilities of pieces, of an unknown character and of a document's end."""

    def __init__(self, pieces: dict[str, float], unknown: float, end: float):
        self.pieces, self.unknown, self.end = pieces, unknown, end
        self.longest = max(map(len, pieces), default=1)
        self.table = _PieceTable(pieces)

    def score_word(self, word: str) -> float:
        """Forward recursion for one word, marked as following a space."""
        text = _SPACE + word
        total = [0.0]
        for end in range(1, len(text) + 1):
            ways = [total[end - 1] + self.pieces.get(text[end - 1], self.unknown)]
            for start in range(max(0, end - self.longest), end - 1):
                if (piece := self.pieces.get(text[start:end])) is not None:
                    ways.append(total[start] + piece)
            best = max(ways)
            total.append(best + float(np.log10(sum(10.0 ** (w - best) for w in ways))))
        return total[-1]

    def score_words(self, words: list[str]) -> np.ndarray:
        """The same for many words: those of one length take each step together."""
        out = np.empty(len(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for n in np.unique(lengths):
            rows = np.flatnonzero(lengths == n)
            if n > _LONG_WORD:
                out[rows] = [self.score_word(words[r]) for r in rows]
                continue
            joined = "".join(_SPACE + words[r] for r in rows)
            codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).reshape(len(rows), n + 1).T.astype(np.uint64)
            total = np.full((n + 2, len(rows)), -np.inf)
            total[0] = 0
            for end in range(1, n + 2):
                key = np.zeros(len(rows), np.uint64)
                for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
                    key = self.table.extend(key, codes[start])
                    piece = self.table.find(key)
                    if start == end - 1:
                        piece = np.where(np.isinf(piece), self.unknown, piece)
                    hit = np.flatnonzero(piece > -np.inf)
                    total[end, hit] = np.logaddexp(total[end, hit] * _LN10, (total[start, hit] + piece[hit]) * _LN10) / _LN10
            out[rows] = total[-1]
        return out


_LN10 = np.log(10.0)


class _PieceTable:
    """Finds the scores of pieces by a 64-bit hash that grows by one character to the left."""

    _FACTOR, _BITS = np.uint64(0x9E3779B97F4A7C15), 22

    def __init__(self, pieces: dict[str, float]):
        keys = np.zeros(len(pieces), np.uint64)
        for i, piece in enumerate(pieces):
            key = np.zeros(1, np.uint64)
            for c in reversed(piece):
                key = self.extend(key, np.uint64(ord(c)))
            keys[i] = key[0]
        order = np.argsort(keys)
        self.keys, self.scores = keys[order], np.fromiter(pieces.values(), float, len(pieces))[order]
        self.leading = np.zeros(1 << self._BITS, bool)
        self.leading[self.keys >> np.uint64(64 - self._BITS)] = True

    def extend(self, key: np.ndarray, code: np.ndarray) -> np.ndarray:
        key = (key ^ (key >> np.uint64(29))) + code + np.uint64(1)
        return key * self._FACTOR

    def find(self, key: np.ndarray) -> np.ndarray:
        """Scores of the keys, minus infinity for those that are no piece."""
        out = np.full(len(key), -np.inf)
        maybe = np.flatnonzero(self.leading[key >> np.uint64(64 - self._BITS)])
        at = np.minimum(np.searchsorted(self.keys, key[maybe]), len(self.keys) - 1)
        found = self.keys[at] == key[maybe]
        out[maybe[found]] = self.scores[at[found]]
        return out


def word_counts(docs: DataFrame) -> DataFrame:
    """Each word's uses in all texts, and in those with `learn` set, as `known`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned: Counter[bytes] = Counter()
        other: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            words = list(learned.keys() | other.keys())
            known = [learned[w] for w in words]
            uses = [k + other[w] for k, w in zip(known, words, strict=True)]
            learned.clear()
            other.clear()
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(known, pa.int64()), pa.array(uses, pa.int64())], ["word", "known", "uses"])

        for batch in batches:
            for part in slices(batch, "text"):
                for text, learn in zip(part.column("text").to_pylist(), part.column("learn").to_pylist(), strict=True):
                    (learned if learn else other).update(tokens(text))
                if len(learned) + len(other) > COUNTED_WORDS:
                    yield flush()
        yield flush()

    counted = docs.select("text", "learn").mapInArrow(count, _WORD_COUNTS)
    return counted.groupBy("word").agg(F.sum("known").alias("known"), F.sum("uses").alias("uses"))


def fit_pieces(words: DataFrame, documents: int, vocabulary: str) -> PieceModel:
    """Learn how often each piece of a SentencePiece vocabulary occurs in counted words.

    Counts are taken along the tokenizer's own segmentation, smoothed, and
    share their sum with the document's end and one unknown character.
    """
    import sentencepiece

    with open(vocabulary, "rb") as file:
        model = file.read()
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    size = processor.get_piece_size()
    shared = words.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        total = np.zeros(size, np.int64)
        for batch in batches:
            for start in range(0, len(batch), 10_000):
                part = batch.slice(start, 10_000)
                pieces = split.encode([w.decode() for w in part.column("word").to_pylist()], num_threads=1)
                uses = np.repeat(np.asarray(part.column("known")), [len(p) for p in pieces])
                np.add.at(total, np.fromiter((i for p in pieces for i in p), np.int64, len(uses)), uses)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen])], ["piece", "n"])

    counts = dict(words.where("known > 0").select("word", "known").mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n")).collect())
    special = [processor.is_byte(i) or processor.is_unknown(i) or processor.is_control(i) for i in range(size)]
    known = {processor.id_to_piece(i): counts.get(i, 0) + SMOOTHING for i in range(size) if not special[i]}
    unknown = SMOOTHING + sum(n for i, n in counts.items() if special[i])
    total = np.log10(sum(known.values()) + unknown + documents + SMOOTHING)
    scores = {piece: float(np.log10(n) - total) for piece, n in known.items()}
    return PieceModel(scores, float(np.log10(unknown / _CODE_POINTS) - total), float(np.log10(documents + SMOOTHING) - total))


def score_documents(docs: DataFrame, learn: Column, vocabulary: str | None = None, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Score every document with a model of those for which `learn` is true.

    One row per document: doc_id, held_out (not learned from), n_tokens (words
    and the end), n_known (tokens seen in training), train_tokens (all tokens
    of training), base_score (log10 probability under smoothed word counts)
    and score (log10 probability under the piece model).  Null or empty text
    has only its end.  With nothing to learn from, all scores rest on smoothing.

    `vocabulary` is a SentencePiece model file, by default the one of that
    name in the folder that TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    words = materialize(word_counts(rows), "word-counts")
    n_docs = rows.where("learn").count()
    n_words, distinct = words.agg(F.coalesce(F.sum("known"), F.lit(0)), F.count_if(F.col("known") > 0)).first()
    train_tokens, distinct = n_words + n_docs, distinct + (n_docs > 0)
    pieces = fit_pieces(words, n_docs, vocabulary)
    shared = spark.sparkContext.broadcast(pieces)

    def add_score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score_words([w.decode() for w in batch.column("word").to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    def base(count: Column | int) -> Column:
        return F.log10((F.lit(count) + 0.5) / F.lit(train_tokens + 0.5 * (distinct + 1)))

    def whole_or_pieces(count: Column | int, cut: Column | float) -> Column:
        whole, new = F.lit(count) / F.lit(train_tokens + distinct + 1.0), F.lit((distinct + 1.0) / (train_tokens + distinct + 1.0))
        return F.when(F.lit(count) > 0, F.log10(whole + new * F.pow(F.lit(10.0), F.lit(cut)))).otherwise(F.log10(new) + F.lit(cut))

    scored = words.mapInArrow(add_score, f"{_WORD_COUNTS}, score double")
    scored = scored.withColumn("score", whole_or_pieces(F.col("known"), F.col("score"))).withColumn("base", base(F.col("known")))
    scored = materialize(scored.select("word", "uses", (F.col("known") > 0).cast("long").alias("known"), "base", "score"), "word-scores")
    frequent = scored.orderBy(F.desc("uses"), "word").limit(FREQUENT_WORDS).collect()
    places = spark.sparkContext.broadcast({bytes(r["word"]): i for i, r in enumerate(frequent)})
    # The last row is for words outside the table, which count nothing here.
    values = spark.sparkContext.broadcast(np.array([[r["known"], r["base"], r["score"]] for r in frequent] + [[0.0, 0.0, 0.0]]))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, table = places.value.get, values.value
        other = len(table) - 1
        for batch in batches:
            for part in slices(batch, "text"):
                sums, rest, sizes = np.zeros((len(part), 3)), [], []
                for i, text in enumerate(part.column("text").to_pylist()):
                    found = tokens(text)
                    at = np.fromiter((find(w, other) for w in found), np.int64, len(found))
                    sums[i] = table[at].sum(axis=0)
                    rest.append([found[k] for k in np.flatnonzero(at == other)])
                    sizes.append(len(found))
                columns = [part.column("doc_id"), part.column("learn"), pa.array(sizes, pa.int64()), *map(pa.array, sums.T.copy()), pa.array(rest, pa.list_(pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "learn", "words", "known", "base", "score", "rest"])

    partial = rows.mapInArrow(add_up, "doc_id long, learn boolean, words long, known double, base double, score double, rest array<binary>")
    partial = materialize(partial.withColumn("row", F.monotonically_increasing_id()), "partial-scores")
    rest = partial.select("row", F.explode("rest").alias("word")).join(scored, "word")
    rest = rest.groupBy("row").agg(*[F.sum(c).alias(f"rest_{c}") for c in ("known", "base", "score")])
    both = lambda c: F.col(c) + F.coalesce(f"rest_{c}", F.lit(0.0))
    return partial.join(rest, "row", "left").select(
        "doc_id",
        (~F.col("learn")).alias("held_out"),
        (F.col("words") + 1).alias("n_tokens"),
        (both("known") + int(n_docs > 0)).cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (both("base") + base(n_docs)).alias("base_score"),
        (both("score") + whole_or_pieces(n_docs, pieces.end)).alias("score"),
    )


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents of a tables folder, holding out a fixed fifth of them by id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return score_documents(spark.read.parquet(f"{tables}/documents.parquet"), ~held_out)
