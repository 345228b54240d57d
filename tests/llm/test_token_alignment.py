import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import tokenizers

from tessera.llm import token_alignment as M

TEXTS = [
    "The quick brown fox, it's 12,345 times faster!",
    "  two spaces  and a tail ",
    "tab\tnew\n line\n\n  deep indent\r\n",
    "naïve café — 東京は大きい。 Привет, мир 😀👍🏽",
    "<|endoftext|> and <s> are </s> plain <0x41> text",
    "▁ is no space",
    "nul \x00 and \x1c \x85 \xa0 odd 　 blanks  ",
    " ",
    "",
    None,
    "word " * 3000,
    "x" * 5000,
    "The quick brown fox, it's 12,345 times faster!",
]


@pytest.fixture(scope="module")
def byte_tokenizer():
    t = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], M.BYTE_FILE))
    t.encode_special_tokens = True
    return t


@pytest.fixture(scope="module")
def models():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/{M.BYTE_FILE}", encoding="utf-8") as a, open(f"{folder}/{M.PIECE_FILE}", "rb") as b:
        return M.Tokenizers(a.read(), b.read())


def plain(models, byte_tokenizer, text):
    """Whole texts encoded at once, ends merged one by one: tokens of A and B, links and groups."""
    if not text:
        return [], [], [], ""
    a, b = byte_tokenizer.encode(" " + text, add_special_tokens=False).ids, models.b.encode(text)
    sides = [models.a_bytes[i] for i in a], [models.b_bytes[i] for i in b]
    if any(b"".join(s) != (" " + text).encode() for s in sides):
        return [], [], [], ""
    ends = [np.cumsum([len(t) for t in s]).tolist() for s in sides]
    links, groups, i, j, from_i, from_j = [], [], 0, 0, 0, 0
    while i < len(a):
        links.append((a[i], b[j]))
        both = ends[0][i] == ends[1][j]
        i, j = i + (ends[0][i] <= ends[1][j]), j + (both or ends[1][j] < ends[0][i])
        if both:
            groups.append(",".join(map(str, a[from_i:i])) + "|" + ",".join(map(str, b[from_j:j])))
            from_i, from_j = i, j
    return a, b, links, ";".join(groups)


@pytest.mark.parametrize("frequent", [M.FREQUENT_PAIRS, 20, 0])
def test_same_as_plain_merging(spark, models, byte_tokenizer, monkeypatch, frequent):
    monkeypatch.setattr(M, "FREQUENT_PAIRS", frequent)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, pair int").repartition(3)
    got = {r["doc_id"]: r for r in M.align_tokens(docs, groups=True).collect()}
    want = [plain(models, byte_tokenizer, t) for t in TEXTS]
    docs_of = Counter(p for *_, links, _ in want for p in set(links))
    most = Counter()
    for (a, _), n in docs_of.items():
        most[a] = max(most[a], n)
    assert len(got) == len(TEXTS)
    for i, (a, b, links, groups) in enumerate(want):
        r = got[i]
        assert r["groups"] == groups, TEXTS[i]
        assert r["groups_sha256"] == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        assert (r["n_a"], r["n_b"], r["n_links"]) == (len(a), len(b), len(links))
        assert r["n_groups"] == (groups.count(";") + 1 if groups else 0)
        assert r["count_sum"] == sum(docs_of[p] for p in links)
        assert r["n_best"] == sum(docs_of[p] == most[p[0]] for p in links)


def test_text_with_the_mark_for_spaces_has_no_tokens(models):
    a, b = (x.to_pylist() for x in M.encode_texts(models, ["▁ is no space", "fine"]))
    assert len(a[0]) == len(b[0]) == 0 < len(a[1])


@pytest.mark.parametrize("piece", [1, 2, 3, 7, 1000])
def test_pieces_of_any_size_find_the_same_overlaps(piece):
    random = np.random.default_rng(piece)
    a, b = (np.unique(np.append(random.integers(1, 300, n), 300)) for n in (90, 140))
    found = [x for i, j, closes in M.overlaps(a, b, piece) for x in zip(i.tolist(), j.tolist(), closes.tolist(), strict=True)]
    starts = [np.concatenate([[0], e[:-1]]) for e in (a, b)]
    want = [(i, j, bool(a[i] == b[j])) for i in range(len(a)) for j in range(len(b)) if max(starts[0][i], starts[1][j]) < min(a[i], b[j])]
    assert sorted(found) == want


def test_empty_table(spark):
    assert M.align_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0
