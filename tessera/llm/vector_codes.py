"""Compress vectors to one small code per part, by codebooks learned from all of them.

Vectors are cut into parts, and each part position has a codebook of entries
(product quantization by Lloyd's method).  Between two rounds many entries stay
where they are.  Each vector therefore keeps its codes and exact distances: a
part whose entry has not moved is compared only with the entries that have, and
only the other parts look at the whole codebook again.  The result is the same
as that of full scans, ties included.

A round is one pass: it writes the vectors' new codes together with each task's
sums for the next codebooks, whose size does not depend on the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.vector_search import quantize
from tessera.session import broadcast_small, materialize, ship_package

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components handled at once.
_BLOCK = 1 << 20
_SUMS = "part int, entry int, uses long, sums array<long>"


def _nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry, the lowest in ties, and the squared distance."""
    distance = (parts**2).sum(axis=1)[:, None] - 2 * (parts @ entries.T) + (entries**2).sum(axis=1)
    index = distance.argmin(axis=1)
    return index, distance[np.arange(len(parts)), index]


def assign(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, codes: np.ndarray, distances: np.ndarray) -> None:
    """Bring the codes and distances of one part position up to date with its codebook.

    `moved` marks entries that have changed since codes and distances were right.
    """
    again = moved[codes]
    rescan, rest = np.flatnonzero(again), np.flatnonzero(~again)
    if len(rescan):
        codes[rescan], distances[rescan] = _nearest(parts[rescan], entries)
    active = np.flatnonzero(moved)
    if len(rest) and len(active):
        index, distance = _nearest(parts[rest], entries[active])
        index = active[index]
        closer = (distance < distances[rest]) | ((distance == distances[rest]) & (index < codes[rest]))
        codes[rest[closer]], distances[rest[closer]] = index[closer], distance[closer]


def compress(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, vec_id: str = "vec_id", embedding: str = "embedding", keep: tuple[str, ...] = ()
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks: an array (part, entry, component).

    The codes have vec_id, the columns of `keep`, `codes` (one byte per part) and
    `error`, the squared distance between the vector and what its codes stand for.

    Components x become floor(256 * x).  The codebooks start as the parts of the
    vectors with the smallest ids (of equal ids, the smallest vectors), and each
    round replaces every used entry by the mean of its parts, rounded down.
    Vectors that are null or hold a null or non-finite component are left out;
    shorter ones are compared as if padded with zeros.  Components so large that
    errors could leave 64 bits are limited to the largest that cannot.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code is one byte: give 1 to 256 entries")
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.struct(*keep, F.lit(None).alias("_none")).alias("kept"), F.col(embedding).alias("embedding"))
    rows = rows.where(F.col("embedding").isNotNull() & finite)
    longest, largest = rows.agg(F.max(F.size("embedding")), F.max(F.array_max(F.transform("embedding", lambda x: F.abs(x.cast("double")))))).first()
    width = ceil(max(1, longest or 1) / parts)
    limit = isqrt(2**62 // (parts * width)) // 2
    # Sums of doubles are exact, and much faster, as long as they stay below 2^53.
    number = np.float64 if 8 * width * (256 * (largest or 0) + 1) ** 2 < 2**53 else np.int64

    def whole(column: pa.Array) -> np.ndarray:
        return np.clip(quantize(column, parts * width), -limit, limit).astype(number).reshape(-1, parts, width)

    first = rows.orderBy("vec_id", "embedding").limit(entries).select("embedding").toArrow().column(0).combine_chunks()
    books = whole(first if isinstance(first, pa.Array) else first.chunk(0)).transpose(1, 0, 2).astype(np.int64)
    moved = np.ones(books.shape[:2], bool)
    state = rows.select("*", F.lit(None).cast("binary").alias("codes"), F.lit(None).cast("array<long>").alias("distances"))
    fields = f"vec_id long, kept {rows.schema['kept'].dataType.simpleString()}, embedding {rows.schema['embedding'].dataType.simpleString()}, codes binary, distances array<long>"
    for turn in range(rounds + 1):
        final = turn == rounds
        shared = spark.sparkContext.broadcast((books, moved))

        def update(batches: Iterator[pa.RecordBatch], shared=shared, final=final) -> Iterator[pa.RecordBatch]:
            books, moved = shared.value
            now = books.astype(number)
            uses, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
            for batch in batches:
                for start in range(0, len(batch), step := max(1, _BLOCK // (parts * width))):
                    block = batch.slice(start, step)
                    x = whole(block.column("embedding"))
                    old = block.column("codes")
                    if old.null_count:
                        codes, distances = np.zeros((len(x), parts), np.int64), np.zeros((len(x), parts), np.int64)
                    else:
                        codes = np.frombuffer(b"".join(old.to_pylist()), np.uint8).reshape(-1, parts).astype(np.int64)
                        distances = np.array(block.column("distances").flatten()).reshape(-1, parts)
                    for p in range(parts):
                        assign(x[:, p], now[p], moved[p], codes[:, p], distances[:, p])
                        if not final:
                            uses[p] += np.bincount(codes[:, p], minlength=uses.shape[1])
                            np.add.at(sums[p], codes[:, p], x[:, p].astype(np.int64))
                    bounds = pa.array(np.arange(0, codes.size + 1, parts), pa.int32())
                    done = pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary()), pa.ListArray.from_arrays(bounds, pa.array(distances.ravel()))
                    none = [pa.nulls(len(x), t) for t in (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()))]
                    yield pa.RecordBatch.from_arrays([*[block.column(c) for c in ("vec_id", "kept", "embedding")], *done, *none], names)
            used = np.argwhere(uses)
            if len(used):
                at = tuple(used.T)
                bounds = pa.array(np.arange(0, len(used) * width + 1, width), pa.int32())
                none = [pa.nulls(len(used), block.schema.field(c).type) for c in ("vec_id", "kept", "embedding", "codes", "distances")]
                found = *(pa.array(i, pa.int32()) for i in at), pa.array(uses[at]), pa.ListArray.from_arrays(bounds, pa.array(sums[at].ravel()))
                yield pa.RecordBatch.from_arrays([*none, *found], names)

        names = ["vec_id", "kept", "embedding", "codes", "distances", "part", "entry", "uses", "sums"]
        written = state.select("vec_id", "kept", "embedding", "codes", "distances").mapInArrow(update, f"{fields}, {_SUMS}")
        if final:
            written = written.drop("embedding")
        written = materialize(written, "vector-codes")
        state = written.where("part is null")
        if not final:
            new = books.copy()
            sums = written.where("part is not null").select("part", "entry", "uses", F.posexplode("sums").alias("at", "sum"))
            for r in sums.groupBy("part", "entry", "at").agg(F.sum("uses").alias("uses"), F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum")).collect():
                new[r["part"], r["entry"], r["at"]] = int(r["sum"]) // r["uses"]
            books, moved = new, (new != books).any(axis=2)
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, d: total + d)
    return state.select("vec_id", *[F.col(f"kept.`{c}`") for c in keep], "codes", error.alias("error")), books


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's code and error, the error of all that share its label, and a digest of the codebooks."""
    codes, books = compress(spark.read.parquet(f"{tables}/embeddings.parquet"), keep=("label",))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    # Summed as decimals, and limited to what the column holds.
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(2**63 - 1)).cast("long")
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(total.alias("label_error"))
    by_label = broadcast_small(materialize(by_label, "label-errors"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
