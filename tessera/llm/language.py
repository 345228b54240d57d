"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts, per language, the hashed bigrams and trigrams of lower-case
letters (anything else is a word boundary).  The smoothed log-probabilities
are broadcast, for each language those of the buckets it has, so their number
is bounded by the training sample and not by the number of languages.  Whole
batches of texts are scored in numpy, one language at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import mix, slices
from tessera.session import ship_package

BUCKETS = 1 << 16
ORDERS = (2, 3)
#: Documents of the training sample, and the least share of a language in it.
TRAINING_DOCUMENTS, LEAST_SHARE = 40_000, 20
#: Languages whose n-grams a task counts before it passes the counts on.
COUNTED_AT_ONCE = 250
UNDETERMINED = "und"
_PAD = max(ORDERS)


@cache
def _letters() -> np.ndarray:
    """Each code point, or 0 if it is not a letter."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], np.uint32)


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts (orders by positions), each text's start, and its letters.

    Positions between texts, and n-grams that begin with two boundaries, go to
    the extra bucket `BUCKETS`, which carries no weight.
    """
    low = [(t or "").lower() for t in texts]
    sizes = np.array([len(t) for t in low], np.int64) + _PAD
    joined = ("\0" * _PAD).join(low) + "\0" * (2 * _PAD)
    code = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.uint64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    n = int(starts[-1])
    out, value = np.empty((len(ORDERS), n), np.int32), np.zeros(n, np.uint64)
    empty = (code[:n] == 0) & (code[1 : n + 1] == 0)
    for i in range(_PAD):
        value = value * np.uint64(0x110001) + code[i : i + n]
        if i + 1 in ORDERS:
            k = ORDERS.index(i + 1)
            out[k] = mix(value + np.uint64(k)) >> np.uint64(64 - 16)
            out[k][empty] = BUCKETS
    letters = np.add.reduceat((code[:n] != 0).astype(np.int64), starts[:-1])
    return out, starts[:-1], letters


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts per language number, a row for each bucket seen."""
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for part in slices(batch, "text"):
            labels = np.asarray(part.column("label"))
            grams, starts, _ = ngrams(part.column("text").to_pylist())
            ends = np.append(starts[1:], grams.shape[1])
            for label in np.unique(labels).tolist():
                rows = np.flatnonzero(labels == label)
                of = np.concatenate([grams[:, starts[r] : ends[r]].ravel() for r in rows])
                counts[label] = counts.get(label, 0) + np.bincount(of, minlength=BUCKETS + 1)[:BUCKETS]
                if len(counts) >= COUNTED_AT_ONCE:
                    yield from _seen(counts)
                    counts = {}
    yield from _seen(counts)


def _seen(counts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for label, count in counts.items():
        seen = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seen), label, np.int32)), pa.array(seen.astype(np.int32)), pa.array(count[seen], pa.int64())], ["label", "bucket", "n"])


class LanguageModel:
    """Languages in order, their log-priors and their log-probabilities per bucket.

    `counts` holds, per language, the buckets seen and how often each was.
    """

    def __init__(self, languages: list[str], priors: np.ndarray, counts: list[tuple[np.ndarray, np.ndarray]]):
        self.languages = languages
        self.priors = np.log(priors / priors.sum()) if len(languages) else priors
        self.unseen = [float(np.log(0.5 / (n.sum() + 0.5 * BUCKETS))) for _, n in counts]
        self.seen = [(buckets, np.log(2 * n + 1).astype(np.float32)) for buckets, n in counts]
        self.mean = np.full(BUCKETS, np.mean(self.unseen) if counts else 0.0)
        for buckets, more in self.seen:
            self.mean[buckets] += more / len(counts)

    def weights(self, language: int) -> np.ndarray:
        """The language's log-probability per bucket, less the mean of all languages.

        Scores matter only against each other, so each bucket is centred for precision.
        """
        out = np.zeros(BUCKETS + 1, np.float32)
        out[:BUCKETS] = self.unseen[language] - self.mean
        buckets, more = self.seen[language]
        out[buckets] += more
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The most probable language of each text and its posterior probability."""
        grams, starts, letters = ngrams(texts)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        best, top, total = np.zeros(len(texts), np.int64), np.full(len(texts), -np.inf), np.zeros(len(texts))
        for language, prior in enumerate(self.priors):
            weights = self.weights(language)
            score = prior + sum(np.add.reduceat(weights[g], starts, dtype=np.float64) for g in grams)
            # `total` sums the probabilities so far, relative to the highest.
            higher, ratio = score > top, np.exp(-np.abs(score - top))
            total = np.where(higher, total * ratio + 1, total + ratio)
            best[higher] = language
            top = np.maximum(top, score)
        posterior = 1 / total
        return (
            [self.languages[b] if n else UNDETERMINED for b, n in zip(best, letters, strict=True)],
            np.where(letters > 0, posterior, 0.0),
        )


def train(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id") -> LanguageModel:
    """Learn from the labelled documents.

    Every label is learned.  About `TRAINING_DOCUMENTS` are read at most, an
    equal share per language but no less than `LEAST_SHARE`, picked by a hash
    of doc_id, so a language with few documents keeps all of them.  Rows whose text or label is null teach nothing.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        "text is not null and lang is not null"
    )
    found = sorted(rows.groupBy("lang").count().collect())
    if not found:
        return LanguageModel([], np.zeros(0), [])
    share = max(LEAST_SHARE, TRAINING_DOCUMENTS / len(found))
    shares = docs.sparkSession.createDataFrame([(r["lang"], i, share / r["count"]) for i, r in enumerate(found)], "lang string, label int, share double")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    picked = rows.join(F.broadcast(shares), "lang").where(draw < F.col("share")).select("label", "text")
    counted = picked.mapInArrow(_count, "label int, bucket int, n long")
    table = counted.groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas().sort_values("label", kind="stable")
    ends = np.searchsorted(table["label"], np.arange(len(found) + 1))
    counts = [(table["bucket"].to_numpy()[a:b], table["n"].to_numpy()[a:b]) for a, b in pairwise(ends)]
    return LanguageModel([r["lang"] for r in found], np.array([float(r["count"]) for r in found]), counts)


def add_language(docs: DataFrame, model: LanguageModel, text: str = "text", label: str = "lang_pred", score: str = "score") -> DataFrame:
    """The rows of `docs` with the predicted language of the whole text and its probability.

    A text that is null or has no letter is `und` with score 0.  Columns of
    the two new names are replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in (label, score)]
    schema = docs.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*kept, text])]).schema
    out = schema.add(label, "string").add(score, "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                labels, scores = shared.value.predict(part.column(text).to_pylist())
                columns = [*part.columns, pa.array(labels, pa.string()), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, label, score])

    return docs.select(*schema.names[:-2]).mapInArrow(predict, out)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, by id, which training leaves out; never null."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def keep_identified(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The documents, columns unchanged, whose text is in a learned language with at least `min_score`."""
    named = add_language(docs, train(docs), label="_language", score="_language_score")
    return named.where((F.col("_language") != UNDETERMINED) & (F.col("_language_score") >= min_score)).select(*docs.columns)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the language of every document, learning from the documents not held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumn("held_out", held_out())
    model = train(docs.where("not held_out"))
    return add_language(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")
