import math

import numpy as np
import pytest

from tessera.llm import vector_codes as M

SCHEMA = "vec_id long, embedding array<float>, label int, codes string"


def plain(rows, parts, entries, rounds):
    """Lloyd's method with full scans, over whole numbers of any size."""
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    size = max(1, -(-max((len(r[1]) for r in rows), default=1) // parts))
    x = np.zeros((len(rows), parts * size), object)
    for i, (_, v, *_) in enumerate(rows):
        x[i, : len(v)] = [math.floor(256 * float(np.float32(c))) for c in v]
    x = x.reshape(len(rows), parts, size)
    books = [[list(v[p]) for v in x[:entries]] for p in range(parts)]

    def scan(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            own = [scan(p, v[p])[1] for v in x]
            for k in set(own):
                members = [v[p] for v, o in zip(x, own, strict=True) if o == k]
                books[p][k] = [sum(c) // len(members) for c in zip(*members, strict=True)]
    found = [[scan(p, v[p]) for p in range(parts)] for v in x]
    return {r[0]: (bytes(k for _, k in f), sum(d for d, _ in f)) for r, f in zip(rows, found, strict=True)}, books


def check(spark, rows, parts=4, entries=8, rounds=3):
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    codes, books = M.compress(df, parts, entries, rounds, keep=("label",))
    want, want_books = plain(rows, parts, entries, rounds)
    assert {r["vec_id"]: (bytes(r["codes"]), r["error"]) for r in codes.collect()} == want
    assert books.tolist() == want_books


def test_same_as_full_scans(spark):
    random = np.random.default_rng(3)
    check(spark, [(int(i), (random.normal(0, 0.05, 12) + i % 5 * 0.02).tolist(), int(i % 3)) for i in random.permutation(300)])


def test_ties_and_repeated_vectors(spark):
    check(spark, [(i, [float(i % 3), 0.0, float(i % 2), 1.0], None) for i in range(40)], entries=16)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None, 1), (2, [0.1, nan, 0.0, 0.0], 1), (3, [inf, 0.0, 0.0, 0.0], 1), (4, [0.5, None, 0.0, 0.0], 1), (5, [], 1), (6, [0.25], None), (7, [-0.001, 0.3, 0.7, 2.0, 0.9], 2)]
    check(spark, rows)


def test_large_components_stay_exact(spark):
    random = np.random.default_rng(4)
    check(spark, [(i, (random.normal(0, 40_000, 8)).tolist(), 0) for i in range(60)])


def test_components_beyond_any_limit(spark):
    codes, _ = M.compress(spark.createDataFrame([(1, [3e38, 0.0], 1, "x"), (2, [-3e38, 1.0], 1, "x"), (3, [1.0, 1.0], 1, "x")], SCHEMA), 2, 1, 1)
    assert codes.where("error >= 0").count() == 3


def test_queries_of_tables(spark, work):
    rows = [(i, [i * 0.01 + k * 0.003 for k in range(32)], None if i % 3 == 0 else i % 2, "x") for i in range(90)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{work}/embeddings.parquet")
    got = M.embedding_codes(spark, work).collect()
    want, _ = plain([r[:3] for r in rows], 16, 64, 2)
    label = {r[0]: r[2] for r in rows}
    for r in got:
        assert (bytes.fromhex(r["code"]), r["error"]) == want[r["vec_id"]]
        assert r["label_error"] == sum(e for i, (_, e) in want.items() if label[i] == label[r["vec_id"]])
    assert len(got) == 90


def test_empty_table(spark, work):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{work}/embeddings.parquet")
    assert M.embedding_codes(spark, work).count() == 0


def test_codes_are_one_byte(spark):
    with pytest.raises(ValueError, match="one byte"):
        M.compress(spark.createDataFrame([], SCHEMA), entries=257)
