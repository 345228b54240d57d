"""Web archives, article extraction and vector search on small rows made up for the tests."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.llm.article_text import ADJACENT, SAME_PARENT, Block, add_article_text, article_text, label_blocks, page_blocks
from tessera.llm.vector_search import nearest, search_block
from tessera.llm.web_archive import read_bundles, read_record, write_bundles
from tessera.session import scratch_path


def test_archives_round_trip(spark):
    long = "<p>" + "é text " * 40
    pages = [(3, "u3", long), (1, "u 1\r\n", long), (2, None, "short"), (4, "u4", "short"), (5, "u5", None), (6, "", "x\r\n\r\nWARC/1.1" * 30), (None, "u", long)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = write_bundles(df, scratch_path(spark, "archive"))
    got = {r.page_id: r for r in read_bundles(index).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        r = got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 1) if html == long and page_id != 1 else ("response", None))
        assert r.payload is None if r.refers_to else bytes(r.payload) == payload
    place = index.where("page_id = 6").first().asDict()
    assert read_record(place)[-1] == pages[5][2].encode()
    assert read_bundles(write_bundles(df.limit(0), scratch_path(spark, "archive"))).count() == 0


PAGE = """<html><head><title>t</title></head><body class="has-sidebar"><header><h1>Site</h1></header><nav><a href=x>Home</a></nav>
<div class="wrap sidebar"><article><h1>A &amp; B</h1><p>First long paragraph of the article with many words in it.<p>Ok.
<div class="ad">Buy the very best thing you can get for little money today.</div><p>Second para<b>graph</b>\n goes on.</p>
<section id="comments"><article><p>I am a reader and I think that this is a really long comment.</p></article></section></article></div>
<form><label>Name</label></form><div class="cookie-notice">We use cookies here.</div><footer>&copy;</footer><script>var a="</p>";</script></body></html>"""


def test_article_text_leaves_out_the_rest(spark):
    want = "A & B First long paragraph of the article with many words in it. Ok. Second paragraph goes on."
    assert article_text(PAGE) == want
    df = spark.createDataFrame([(1, PAGE, "old"), (2, None, "old"), (3, "", "old"), (4, "<div><", "old")], "page_id long, html string, text string")
    assert [r.text for r in add_article_text(df).orderBy("page_id").collect()][:3] == [want, "", ""]


PROSE = "<p>This is the article text that has more than ten words in it.</p>"
BARE = re.sub("<[^>]*>", "", PROSE)


@pytest.mark.parametrize(
    "html, want",
    [
        (f"<head><title>T</title><meta charset=utf-8><body>{PROSE}", BARE),
        (f"<form id=page><nav><a href=x>Home</a></nav>{PROSE}{PROSE}<input></form>", f"{BARE} {BARE}"),
        (f"<div class=related>{PROSE}</div><div class=footer-links>Imprint</div>", BARE),
        (f"<article>{PROSE}<p class=share-price>It rose.</p><div class=share-buttons>Send</div></article>", f"{BARE} It rose."),
        (f"<div class=menu><a href=x>Home</a></div><h1>Title</h1>{PROSE}", f"Title {BARE}"),
        (f"<article>{PROSE}</article><div class=related>{PROSE * 5}</div>", BARE),
        (f"<div>{PROSE}</div><div class=comments>{PROSE * 5}</div>", BARE),
        (f"<article>{PROSE}<form><p>Write to us</p></form></article>", BARE),
    ],
)
def test_marks_are_weighed_against_the_page(html, want):
    assert article_text(html) == want


def test_short_lines_follow_their_neighbours():
    blocks = page_blocks(f'<div>{PROSE}<p>"No."</p>{PROSE}</div><div>Hi there</div>')
    assert [b.odds > 0 for b in blocks] == [True, False, True, False]
    assert label_blocks(blocks) == [True, True, True, False]


@given(st.lists(st.tuples(st.sampled_from([-4.0, -1.1, -0.9, -0.5, -0.2, 0.3, 0.7, 1.2, 3.0]), st.integers(0, 2)), max_size=9))
@settings(deadline=None)
def test_cut_costs_no_more_than_any_labelling(rows):
    blocks = [Block("x", odds, parent) for odds, parent in rows]

    def cost(labels):
        total = sum(abs(b.odds) for b, content in zip(blocks, labels, strict=True) if content != (b.odds > 0))
        last = {}
        for i, b in enumerate(blocks):
            total += ADJACENT * (i > 0 and labels[i] != labels[i - 1])
            total += SAME_PARENT * (b.parent in last and labels[i] != labels[last[b.parent]])
            last[b.parent] = i
        return total

    best = min(map(cost, product([False, True], repeat=len(blocks))))
    assert cost(label_blocks(blocks)) == pytest.approx(best)


def test_search_matches_brute_force_with_ties_and_odd_vectors(spark):
    rng = random.Random(1)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.1]) for _ in range(20)]) for i in range(150)] + [(i, [0.5] * 20) for i in range(150, 170)]
    odd = [(200, None), (201, []), (202, [1.0, None]), (203, [float("nan")]), (204, [float("inf")]), (205, [3.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest(df, df.where(F.col("vec_id") % 5 == 0)).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = {i: np.pad(np.floor(np.array(v, np.float32).astype(float) * 256), (0, 20 - len(v))) for i, v in [*rows, odd[-1]]}
    for q in (i for i in whole if i % 5 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert sorted(got.pop(q)) == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert not got


def test_large_components_stay_exact():
    ids, vectors = np.arange(3), np.array([[2.0**40, 1.0], [2.0**20, 3.0], [2.0**20, 4.0]])
    _, found, scores = search_block(ids[:1], vectors[:1], ids, vectors, 2)
    assert list(zip(found.tolist(), scores.tolist())) == [(2, 2**60 + 4), (1, 2**60 + 3)]
