"""Exact top-k inner-product search by branch and bound over columns.

Vectors are held in vertical layout, one array per dimension.  Scores are
summed one block of dimensions after the other.  What a candidate can still
gain or lose is bounded by the remaining mass of both vectors; candidates that
cannot reach the best k any more are compacted away before the next block.

Queries and candidates are dealt into blocks of bounded size, and each pair of
blocks is one task's work, so any number of either fits in memory.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import materialize, ship_package

QUERY_BLOCK, CANDIDATE_BLOCK = 16_384, 65_536
#: Small inputs are still spread over the session's cores, in blocks of at least so many.
LEAST_BLOCK = 4_096
DIMENSIONS = 16
_ROWS, _BATCH = 8_192, 128
_SCALE = 256


def quantize(vectors: pa.Array, width: int) -> np.ndarray:
    """One row per vector: floor(256 * component), padded with zeros to `width`."""
    sizes = np.diff(np.asarray(vectors.offsets))
    out = np.zeros((len(vectors), width))
    inside = np.arange(width) < sizes[:, None]
    out[inside] = np.floor(np.asarray(vectors.flatten(), np.float64) * _SCALE)
    return out


def _tails(vectors: np.ndarray) -> np.ndarray:
    """Norm of what remains of each vector before each block of dimensions and after the last."""
    squares = np.add.reduceat(vectors**2, np.arange(0, vectors.shape[1], DIMENSIONS), axis=1)
    left = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
    return np.concatenate([np.sqrt(left), np.zeros((len(vectors), 1))], axis=1)


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, candidate id and score of each query's k best candidates in the block.

    Ties go to smaller ids; a candidate with the query's own id is left out.
    Scores are exact: where sums could leave the exact range of doubles, whole
    numbers of any size are used, and scores beyond 64 bits are clipped.
    """
    if not len(ids) or not len(query_ids):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.argsort(-(vectors**2).sum(axis=0), kind="stable")
    queries, vectors = queries[:, order], vectors[:, order]
    query_tails, tails = _tails(queries), _tails(vectors).T.copy()
    if query_tails[:, 0].max() * tails[0].max() >= 2.0**52:
        as_whole = np.vectorize(int, otypes=[object])
        queries, vectors = as_whole(queries), as_whole(vectors)
    columns = np.ascontiguousarray(vectors.T)
    width = len(columns)
    best: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, columns.dtype)) for _ in query_ids]
    for begin in range(0, len(ids), _ROWS):
        part = slice(begin, begin + _ROWS)
        part_ids, part_columns, part_tails = ids[part], columns[:, part], tails[:, part]
        for first in range(0, len(query_ids), _BATCH):
            sums = queries[first : first + _BATCH, :DIMENSIONS] @ part_columns[:DIMENSIONS]
            for q, score in enumerate(sums, first):
                alive = np.flatnonzero(part_ids != query_ids[q])
                score = score[alive]
                known_ids, known = best[q]
                floor = known.min() if len(known) == k else -np.inf
                for block in range(1, tails.shape[0]):
                    # Slightly widened, so that rounding never drops a candidate.
                    slack = query_tails[q, block] * part_tails[block, alive] * (1 + 1e-9)
                    if len(alive) > k:
                        low = (score - slack).astype(np.float64)
                        floor = max(floor, np.partition(low, len(low) - k)[len(low) - k])
                    stay = score + slack >= floor
                    alive, score = alive[stay], score[stay]
                    at = block * DIMENSIONS
                    if at < width and len(alive):
                        score = score + queries[q, at : at + DIMENSIONS] @ part_columns[at : at + DIMENSIONS, alive]
                all_ids, all_scores = np.append(known_ids, part_ids[alive]), np.append(known, score)
                top = np.lexsort((all_ids, -all_scores))[:k]
                best[q] = all_ids[top], all_scores[top]
    limit = 2**63 - 1
    scores = [max(-limit - 1, min(limit, int(s))) for _, found in best for s in found]
    return np.repeat(query_ids, [len(i) for i, _ in best]), np.concatenate([i for i, _ in best]), np.array(scores, np.int64)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """For each query its k highest-scoring vectors: query_id, rank, vec_id, score.

    The score is the inner product of the vectors after each component x has
    become floor(256 * x).  Ties rank by smaller vec_id, and a row with the
    query's id is never its own result.  Rows without id, and vectors that are
    null, empty or hold a null or non-finite component, take no part.  Vectors
    of different lengths are compared as if padded with zeros.  Of queries
    that share an id, the smallest vector is taken.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("embedding"))
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)

    rows = usable(vectors)
    asked = materialize(usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vector-queries")
    n, width = rows.agg(F.count("*"), F.max(F.size("embedding"))).first()
    n_queries, query_width = asked.agg(F.count("*"), F.max(F.size("embedding"))).first()
    width = max(width or 1, query_width or 1)
    query_blocks = max(1, ceil(n_queries / QUERY_BLOCK))
    spread = min(spark.sparkContext.defaultParallelism, ceil(n / LEAST_BLOCK))
    blocks = max(1, ceil(n / CANDIDATE_BLOCK), spread)

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row in one block of its own side, once for every block of the other side."""
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int").alias(own)
        return df.select("*", block, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        sides = [t.select(["vec_id", "embedding"]).combine_chunks() for t in (left, right)]
        arrays = [(np.asarray(t["vec_id"]), quantize(_whole(t["embedding"]), width)) for t in sides if len(t)]
        found = search_block(*arrays[0], *arrays[1], k) if len(arrays) == 2 else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    cells = ["query_block", "block"]
    found = (
        dealt(asked, "query_block", query_blocks, "block", blocks)
        .groupBy(*cells)
        .cogroup(dealt(rows, "block", blocks, "query_block", query_blocks).groupBy(*cells))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _whole(column: pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding of a tables folder, among all embeddings."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))


NEAREST_EMBEDDINGS_SQL = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS e FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scored AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.e, c.e)::BIGINT AS score
  FROM v q JOIN v c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""
