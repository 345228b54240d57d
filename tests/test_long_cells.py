"""Cells too long for the model: cutting, joining, and whole runs with them."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera import catalog
from tessera.backends import DryRunBackend, rotate_vowels
from tessera.functions import text as T
from tessera.operators.pieces import cut_text
from tessera.operators.store import Store
from tessera.operators.tokens import CodePointTokenizer
from tessera.plans import translate as TR
from tests.test_pipeline import TEMPLATE, make_tables

ODD = 'ab é. \n\t"　​😀'


def clean(text):
    return text.replace('"""', "").strip(T.WHITESPACE)


def joined(text, limit):
    pieces = cut_text(text, lambda s: len(s) <= limit)
    assert "".join(g + p for g, p in pieces) == text
    assert all(len(p) <= limit for _, p in pieces)
    return clean("".join(g.replace('"""', "") + clean('"""' + p + '"""') for g, p in pieces))


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet=ODD, max_size=60), st.integers(1, 12))
def test_cuts_do_not_show(text, limit):
    assert joined(text, limit) == clean(text)


@pytest.mark.parametrize("text", ["", " ", '"""', '"' * 50, "word " * 400, "x" * 300, 'a """ b """" c', " lead and tail \n\n"])
def test_cuts_of_odd_texts(text):
    for limit in (1, 2, 3, 7, 40):
        assert joined(text, limit) == clean(text)


def test_cuts_fall_after_sentences():
    text = "One two three. Four five six seven. Eight nine ten eleven twelve."
    assert [p for _, p in cut_text(text, lambda s: len(s) <= 40)] == ["One two three. Four five six seven.", "Eight nine ten eleven twelve."]


def run(t, work, max_length, fail_on=()):
    job = TR.JobSpec(**{**TR.JobSpec.from_row(t.job_specs.first()).__dict__, "max_length": max_length})
    backend = DryRunBackend(fail_on, segments=T.template_pieces(TEMPLATE, "English", "German"))
    return TR.run_job(t, job, Store(t.spark, work), backend, CodePointTokenizer(), cut_long=True)


def test_runs_with_long_cells(spark, work):
    import datetime as dt

    long = "A sentence of a long cell,  with   spaces.\n" * 30 + 'and """quotes"""'
    rows = [("qa", "default", "train", 45 + i, c, None, None, 1, [], dt.datetime(2026, 3, 1)) for i, c in enumerate([long, "", None, "   ", "unbroken" * 40])]
    t = make_tables(spark, f"{work}/tables", extra_rows=rows)
    whole = run(t, f"{work}/whole", 100_000)
    cut = run(t, f"{work}/cut", 200)
    got = cut.result.collect()
    assert got == whole.result.collect()
    assert got[45]["problem_German"] == clean(rotate_vowels(long))
    assert (got[46]["problem_German"], got[47]["problem_German"], got[48]["problem_German"]) == ("", None, "")
    calls = [r.outcome.calls.first()["cells_generated"] for r in (whole, cut)]
    assert calls[0] == 93 and calls[1] > 93 + 10
    again = run(t, f"{work}/cut", 200)
    assert again.outcome.staging_path is None and again.result.collect() == got


def test_a_failed_piece_fails_its_chunk_only(spark, work):
    t = make_tables(spark, f"{work}/tables")
    out = run(t, f"{work}/store", 140, fail_on=["question 25"])
    assert {r.chunk_id: r.status for r in out.report.collect()} == {0: "done", 1: "failed", 2: "done"}


def test_template_without_room_is_an_error(spark, work):
    out = run(make_tables(spark, f"{work}/tables", n=3), f"{work}/store", len(TEMPLATE) - 10)
    assert out.result.count() == 0
    assert "leaves no room" in out.outcome.chunks.first()["error"]


def test_long_cells_of_sample_tables(spark, sf01):
    t = catalog._tables(spark, sf01)
    job = catalog._job(t, catalog.EXAMPLE_JOB)
    body = len("".join(T.template_pieces(catalog.J.template_body(t, job.template_id), job.src_language, job.trg_language)))
    got = catalog.translate_long_cells(spark, sf01).collect()
    assert len(got) == catalog.J.split_rows(t.source_rows, job).where(f"row_pos div {job.chunk_size} >= {job.start_chunk}").count()
    for r in got:
        least = 0
        for c in job.columns:
            out = r[f"{c}_{job.trg_language}"]
            assert out == (None if r[c] is None else clean(rotate_vowels(r[c])))
            if r[c]:
                least += 1 if body + 2 * len(r[c]) <= job.max_length else max(2, len(re.sub(r"\s|\"", "", r[c])) // job.max_length)
        assert r["pieces"] >= least
