"""Operators on documents against plain versions, on small rows made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm.benchmark_leaks import benchmark_leaks, build_index, find_passages, passage_distance, without_leaks
from tessera.llm.components import connected_components
from tessera.llm.language import add_language, keep_identified, train
from tessera.llm.language_model import PieceModel, score_documents
from tessera.llm.near_duplicates import joining_links, keep_one_per_class, near_duplicate_classes, similarities, similarity
from tessera.llm.personal_data import document_personal_data, find_personal_data, strict_spans
from tessera.llm.repeated_lines import drop_repeated_lines
from tessera.llm.source_mix import mix_sources
from tessera.llm.words import letter_words

ODD = [(900, None, None, None), (901, "", "en", "a"), (902, " \n\t", "en", "b"), (903, "1 2 3", None, "b")]


def words(rng, n):
    return [rng.choice("stone river cloud amber walk quiet seven lamp often green under paper".split()) + str(rng.randrange(40)) for _ in range(n)]


def classes_by_all_pairs(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        return x if parent[x] == x else find(parent[x])

    for i, a in enumerate(rows):
        for b in rows[:i]:
            if similarity(a[1] or "", b[1] or "") >= 0.8:
                low, high = sorted((find(a[0]), find(b[0])))
                parent[high] = low
    return {d: find(d) for d in parent}


def test_near_duplicate_classes_match_all_pairs(docs):
    rng = random.Random(4)
    rows = []
    for group in range(6):
        base = words(rng, 120)
        for copy in range(4):
            text = list(base)
            for _ in range(copy * 2):
                text[rng.randrange(120)] = "changed"
            rows.append((group * 10 + copy, " ".join(text), "en", "s"))
    rows += [(700, rows[0][1], "en", "s"), (701, "only three words", "en", "s"), (702, "only three words", "en", "s"), *ODD]
    got = dict(near_duplicate_classes(docs(rows)).collect())
    expected = classes_by_all_pairs(rows)
    assert got == expected
    kept = keep_one_per_class(docs(rows))
    assert kept.columns[-1] == "rank"
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


def test_rows_that_share_an_id_are_removed_by_their_text(docs):
    rng = random.Random(3)
    one, other = " ".join(words(rng, 80)), " ".join(words(rng, 80))
    rows = [(1, one, "en", "s"), (5, one + " end", "en", "s"), (5, other, "en", "s"), (5, other + " end", "en", "s"), (9, other + " last", "en", "s")]
    kept = sorted((r.doc_id, r.text[: len(other)]) for r in keep_one_per_class(docs(rows)).collect())
    assert kept == [(1, one[: len(other)]), (5, other)]


def test_a_family_around_the_threshold_keeps_every_link(docs, monkeypatch):
    monkeypatch.setattr("tessera.llm.near_duplicates.BLOCK_ROWS", 20)
    rng = random.Random(7)
    base = words(rng, 120)
    rows = []
    for copy in range(90):
        text = list(base)
        for at in rng.sample(range(2, 120, 5), 3):  # linked if two of three edits are the same
            text[at] = "changed"
        rows.append((copy, " ".join(text), "en", "s"))
    expected = classes_by_all_pairs(rows)
    assert 5 < len(set(expected.values())) < 85
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs(rows)).collect()} == expected


def test_similarities_in_a_block_equal_those_of_pairs():
    rng = random.Random(1)
    texts = ["", "a b", *(" ".join(rng.choice("abc") for _ in range(n)) for n in (4, 30, 60, 61))]
    got = similarities(pa.array(texts), 3)
    assert got == pytest.approx(np.array([[similarity(a, b) for b in texts[3:]] for a in texts[:3]]))


def test_joining_links_join_what_all_links_join():
    rng = np.random.default_rng(2)
    for share in (0, 0.02, 0.1, 1):
        linked = rng.random((30, 40)) < share
        a, b = joining_links(linked)
        assert linked[a, b].all()

        def groups(rows, columns):
            part = np.arange(70)
            for _ in range(70):
                for x, y in zip(rows, columns + 30, strict=True):
                    part[[x, y]] = min(part[x], part[y])
            return part.tolist()

        assert groups(a, b) == groups(*np.nonzero(linked))
        assert len(a) == sum(i != p for i, p in enumerate(groups(a, b)))


def test_similarity_counts_repeated_shingles():
    shingles = lambda t: Counter(zip(*[t.split()[i:] for i in range(5)]))
    a, b = "a b c d e f a b c d e f g h", "a b c d e f g h i"
    x, y = shingles(a), shingles(b)
    assert similarity(a, b) == pytest.approx(sum((x & y).values()) / sum((x | y).values()))


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}


def test_repeated_lines_stay_in_the_first_document(docs):
    line = "A line that\x0b is shared"
    rows = [
        (5, f"{line}\nown line of five\n{line}", "en", "s"),
        (7, f"  {line.upper()} \nshort\n", "en", "s"),
        (8, "short\n" + line + "\n" + "\n".join(f"line number {i} of eight" for i in range(200)) + "\n" + line, "en", "s"),
        *ODD,
    ]
    got = {r.doc_id: r for r in drop_repeated_lines(docs(rows)).collect()}
    assert (got[5].n_lines, got[5].n_dropped, got[5].text) == (3, 0, rows[0][1])
    assert (got[7].n_lines, got[7].n_dropped, got[7].text) == (3, 1, "short\n")
    assert got[8].n_dropped == 2 and line not in got[8].text and got[8].text.count("\n") == 200
    assert (got[900].n_lines, got[900].n_dropped, got[900].text) == (1, 0, "")
    assert got[5].rank == "x" and len(got) == len(rows)


def test_leaks_are_found_despite_edits_and_clean_documents_stay(spark, docs):
    rng = random.Random(1)
    items = [(i, " ".join(words(rng, 40))) for i in range(20)]
    rows = []
    for i, text in items:
        edited = text.upper().split()
        for _ in range(i % 5):
            edited[rng.randrange(40)] = "other,"
        rows.append((i, " ".join([*words(rng, 60), *edited, *words(rng, 60)]), "en", "s"))
    rows += [(100 + i, " ".join(words(rng, 200)), "en", "s") for i in range(20)] + ODD
    benchmark = spark.createDataFrame([*items, (77, None), (78, "too short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs(rows), benchmark).collect()} == {(i, i) for i in range(20)}
    assert without_leaks(docs(rows), benchmark).count() == 20 + len(ODD)
    assert benchmark_leaks(docs(rows), benchmark.limit(0)).count() == 0


def test_leaks_of_short_items_are_found_wherever_the_edit_is():
    rng = random.Random(8)
    items = [(i, " ".join(words(rng, 16))) for i in range(100)]
    index = build_index([text for _, text in items])
    for at in range(16):
        copies = [text.split() for _, text in items]
        for copy in copies:
            copy[at] = "other"
        texts = [" ".join([*words(rng, 20), *copy, *words(rng, 20)]) for copy in copies]
        found = find_passages(index, *letter_words(pa.array(texts)))
        assert found == {(i, i): 1 for i in range(100)}


def test_leaks_of_items_shorter_than_two_windows_are_found():
    rng = random.Random(9)
    items = [(n, " ".join(words(rng, n))) for n in range(1, 16)] + [(0, "?!")]
    index = build_index([text for _, text in items])
    for _ in range(40):
        texts = []
        for n, text in items:
            copy = text.split()
            for at in rng.sample(range(len(copy)), n // 5):
                copy[at] = rng.choice(["other", "", copy[at] + " more"])
            texts.append(" ".join(["before", *copy, "after"]))
        hashed = letter_words(pa.array(texts))
        assert {(i, i) for i in range(15)} == {(row, row) for row, n in find_passages(index, *hashed) if n == row}


def test_leaks_in_other_scripts_and_quotes(spark, docs, monkeypatch):
    rng = random.Random(3)
    plain = words(rng, 30)
    accented = [w.replace("a", "é").replace("e", "ö") for w in words(rng, 30)]
    chinese = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(40))
    around = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(40))
    # Two items share an id; both are searched for.
    items = [(1, " ".join(plain)), (1, " ".join(accented)), (2, chinese)]
    rows = [
        (10, " ".join(f"\u201c{w}\u201d" if i % 3 == 0 else w for i, w in enumerate(plain)), "en", "s"),
        (11, " ".join(accented).upper(), "en", "s"),
        (12, around + chinese + around, "zh", "s"),
        (13, around * 3, "zh", "s"),
    ]
    expected = {(10, 1, 0), (11, 1, 0), (12, 2, 0)}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(r) for r in benchmark_leaks(docs(rows), benchmark).collect()} == expected
    monkeypatch.setattr("tessera.llm.benchmark_leaks.PART_CHARS", 200)
    assert {tuple(r) for r in benchmark_leaks(docs(rows), benchmark).collect()} == expected


def brute_force_repeats(rows):
    """Lines before dropping, lines dropped and the kept text of each document, by plain loops."""
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\f\r"))

    first = {}
    for doc, text, *_ in sorted(rows, key=lambda r: r[0]):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), doc)
    out = {}
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or first[key(line)] == doc]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


@pytest.mark.parametrize("frequent", [1, 1000])
def test_repeated_lines_match_plain_loops(docs, monkeypatch, frequent):
    monkeypatch.setattr("tessera.llm.repeated_lines.FREQUENT_LINES", frequent)
    rng = random.Random(6)
    lines = [" ".join(words(rng, 3)) for _ in range(60)] + ["short", "", "ÀÉ accented LINE", "\tàé accented line", "Subscribe to our letter"]
    rows = [(i, "\n".join([*rng.choices(lines, k=rng.randrange(90)), lines[-1]]), "en", "s") for i in range(80)] + ODD
    rows.append((950, "\n".join(lines * 40), "en", "s"))
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in drop_repeated_lines(docs(rows)).collect()}
    assert got == brute_force_repeats(rows)


def test_passage_distance_is_exact():
    rng = random.Random(2)
    for _ in range(300):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(lo, 14))] for lo in (1, 0))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert passage_distance(a, b)[0] == min(row)


def test_language_of_held_out_texts(docs):
    rng = random.Random(3)
    syllables = {"xx": "ka ro mi tu".split(), "yy": "schl eng bür ost".split()}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30))
    model = train(docs([(i, text(lang), lang, "s") for i, lang in enumerate(["xx", "yy"] * 40)] + ODD))
    got = add_language(docs([(i, text(lang), lang, "s") for i, lang in enumerate(["xx", "yy"] * 20)] + ODD), model).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in got if r.doc_id < 900)
    assert {(r.lang_pred, r.score) for r in got if r.doc_id >= 900} == {("und", 0.0)}
    assert keep_identified(docs(ODD)).count() == 0


def test_every_label_is_learned(docs):
    letters = [chr(0x4E00 + i) for i in range(300)]
    rows = [(i, f"{c}{c} {c}{c}{c}", f"l{i:03}", "s") for i, c in enumerate(letters)]
    got = add_language(docs(rows), train(docs(rows))).collect()
    assert len(got) == 300 and all(r.lang_pred == r.lang for r in got)


def test_scores_follow_their_definition(docs):
    rows = [(i, " ".join(words(random.Random(i), 30)), "en", "s") for i in range(30)] + ODD
    learns = lambda d: zlib.crc32(str(d).encode()) % 5 != 1
    count = Counter(w for d, t, *_ in rows if learns(d) for w in [*(t or "").split(), None])
    total, distinct = sum(count.values()), len(count)
    from pyspark.sql import functions as F

    for r in score_documents(docs(rows), F.crc32(F.col("doc_id").cast("string")) % 5 != 1).collect():
        own = [*(next(t for d, t, *_ in rows if d == r.doc_id) or "").split(), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(count[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own))
        assert r.score < 0 and r.held_out != learns(r.doc_id)


def test_words_of_one_length_score_like_single_words():
    model = PieceModel({"▁": -1, "a": -2, "▁a": -1.5, "ab": -1.2, "b": -2.2, "bab": -3}, -9, -1)
    some = ["", "a", "ab", "bab", "abab", "cab", "ccc", "a" * 70]
    assert np.allclose(model.score_words(some), [model.score_word(w) for w in some])
    assert model.score_word("ab") == pytest.approx(math.log10(10**-2.2 + 10**-3.7 + 10**-5.2))


def test_strict_identifiers_match_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(5)
    for _ in range(5000):
        text = "".join(rng.choice(["a", "_", "@", ".", "1", "23", "4", " ", "-", "é", "b.c"]) for _ in range(30))
        want = [(0, *m.span()) for m in email.finditer(text)]
        want += [(1, *m.span()) for m in address.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s for s in strict_spans(text) if s[0] < 2] == want


def test_contexts_find_looser_identifiers(docs):
    # Phone numbers and addresses are made up.
    rows = [(i, f"please call back +1 (555) 010-{1000 + i} or write", "en", "s") for i in range(12)]
    rows += [(50, "please call back 555 010 7777 today", "en", "s"), (51, "lot number 555 010 8888", "en", "s"), *ODD]
    got = {r.doc_id: r for r in find_personal_data(docs(rows)).collect()}
    assert not got[50].base and [tuple(s) for s in got[50].spans] == [(3, 17, 29)]
    assert not got[51].spans and not got[900].spans and len(got[0].base) == 1


def test_discovered_identifiers_lead_to_new_patterns(docs):
    # Phone numbers are made up.  No number after "ring at" has the strict format, but some follow "please call" too.
    rows = [(i, f"so please call +1 (555) 010-{1000 + i} or write", "en", "s") for i in range(30)]
    rows += [(100 + i, f"so please call 555 010 20{10 + i} today", "en", "s") for i in range(8)]
    rows += [(200 + i, f"then ring at 555 010 20{10 + i} today", "en", "s") for i in range(8)]
    rows += [(300, "then ring at 555 010 9999 today", "en", "s"), (301, "serial no 555 010 9998 today", "en", "s")]
    got = {r.doc_id: len(r.spans) for r in find_personal_data(docs(rows)).collect()}
    assert got[100] == got[200] == got[300] == 1 and got[301] == 0


def test_counts_by_kind_are_those_of_the_patterns(spark, work):
    # Addresses and numbers are made up.
    texts = ["a@b.co, c@d.org and 10.0.0.1", "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "+44 20 7946 0000 or +1 555 010 2000; 999.1.1.1", "none", "", None]
    spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string").write.parquet(f"{work}/documents.parquet")
    got = {r["doc_id"]: tuple(r[f"n_{k}"] for k in ("email", "ip", "card", "phone")) for r in document_personal_data(spark, work).collect()}
    assert got == {0: (2, 1, 0, 0), 1: (0, 0, 1, 0), 2: (0, 0, 0, 2), 3: (0,) * 4, 4: (0,) * 4, 5: (0,) * 4}


def test_mix_meets_its_targets(docs):
    rng = random.Random(6)
    rows = [(i, " ".join(words(rng, rng.randrange(1, 60))), "en", "abc"[min(i % 7, 2)]) for i in range(300)] + ODD
    got = mix_sources(docs(rows)).collect()
    assert sorted(got) == sorted(mix_sources(docs(rows)).collect())
    by_source = {}
    for r in got:
        assert r.taken <= 3 * r.size
        by_source.setdefault((r.source, r.source_size, r.target), []).append(r)
    for (_, size, target), members in by_source.items():
        assert sum(r.size for r in members) == size and target <= 3 * size
        assert abs(sum(r.taken for r in members) - target) <= 1 + 1e-6
    assert sum(t for _, _, t in by_source) == pytest.approx(sum(s for _, s, _ in by_source))


def test_empty_tables_give_empty_results(docs):
    none = docs([])
    for operator in (near_duplicate_classes, drop_repeated_lines, find_personal_data, mix_sources, keep_identified):
        assert operator(none).count() == 0
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0c442")
