import re

import pytest
from pyspark.sql import functions as F

from tessera.llm import fingerprints as M

PROSE = [f"w{i * i % 97} x{i % 13} y{i}" for i in range(400)]


def shingles(text):
    words = re.split("[ \t\n\x0b\f\r]+", (text or "").strip(" \t\n\x0b\f\r").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def near(spark, pairs):
    """Estimated and true likeness of pairs of texts."""
    df = spark.createDataFrame(pairs, "left string, right string")
    df = M.with_fingerprint(M.with_fingerprint(df, "left", "a"), "right", "b")
    found = {(r["left"], r["right"]): r["near"] for r in df.select("left", "right", M.likeness("a", "b").alias("near")).collect()}
    sets = [(shingles(a), shingles(b)) for a, b in pairs]
    return [(found[p], len(a & b) / len(a | b)) for p, (a, b) in zip(pairs, sets, strict=True)]


def test_likeness_follows_the_shared_shingles(spark):
    base = " ".join(PROSE)
    pairs = [(base, " ".join(PROSE[k:] + [f"other {i}" for i in range(k)])) for k in (1, 40, 130, 250, 400)]
    for estimate, truth in near(spark, pairs):
        assert estimate == pytest.approx(truth, abs=0.1)


def test_odd_texts(spark):
    pairs = [("", None), ("  \n", ""), ("One two", "one  TWO"), ("same " * 50_000, "same same same same same"), ("a b c", "a b d"), ("", "a"), ("ß é 語", "ß é 話")]
    got = near(spark, pairs)
    assert [e for e, _ in got[:4]] == [1, 1, 1, 1]
    assert all(e < 0.15 for e, _ in got[4:])


def test_equal_texts_have_equal_fingerprints_of_fixed_size(spark):
    df = spark.createDataFrame([("a b c d e f", 1), ("a b c d e f", 2), (None, 3)], "text string, fingerprint int")
    rows = M.with_fingerprint(df).select(M.as_hex("fingerprint").alias("f")).collect()
    assert rows[0] == rows[1] != rows[2]
    assert {len(r["f"]) for r in rows} == {M.BINS * M.BITS // 4}


@pytest.mark.parametrize("ids", [[], [7], [3, 1, 2], [5, None, -4, 900, 12], list(range(500)), [10**15 + 7**i for i in range(17)]])
def test_next_document(spark, ids):
    df = spark.createDataFrame([(i, f"t{i}", "x") for i in ids], "doc_id long, text string, next_text string")
    got = {r["doc_id"]: r["next_text"] for r in M.with_next(df.drop("next_text").repartition(4), ["text"]).collect()}
    order = sorted(ids, key=lambda i: -(10**19) if i is None else i, reverse=True)
    assert got == {i: f"t{order[(k + 1) % len(order)]}" for k, i in enumerate(order)}


def test_next_document_of_repeated_ids(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (2, "c")], "doc_id long, text string")
    rows = M.with_next(df, ["text"]).collect()
    assert sorted(r["text"] for r in rows) == sorted(r["next_text"] for r in rows) == ["a", "b", "c", "c"]


def test_edited_halves(spark, work):
    spark.createDataFrame([(1, "abcde", "x"), (2, "😀é", "x"), (3, None, "x"), (4, "xyz" * 9, "x")], "doc_id long, text string, edited string").write.parquet(f"{work}/documents.parquet")
    got = {r["doc_id"]: r for r in M.document_fingerprints(spark, work).collect()}
    texts = {4: "xyz" * 9, 3: "", 2: "😀é", 1: "abcde"}
    after = {4: "", 3: "😀é", 2: "abcde", 1: "xyz" * 9}
    for i, text in texts.items():
        half = len(text) // 2
        edited = text[: len(text) - half] + after[i][:half]
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_sha256"] == spark.range(1).select(F.sha2(F.lit(edited), 256)).first()[0]
    assert got[3]["near_edited"] == 1 and got[3]["fingerprint"] == got[3]["edited_fingerprint"]
