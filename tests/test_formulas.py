"""Formulas come through a translation unchanged, on a small made-up split."""

import re

from tessera.backends import CallableBackend, DryRunBackend
from tessera.functions import text as T
from tessera.operators.store import Store
from tessera.plans import translate as TR
from tests.test_pipeline import TEMPLATE, make_tables

CELLS = [
    "area $a^2 + b$ and $e$, again $a^2 + b$",
    "$5 and $ 6 cost $7 in all",
    "mark <x0> and <xx1> beside $i$",
    'quotes <"""x0> then $a \"\"\" e$ """',
    "$$ a $$ $o$$u$",
    "$a$",
    " many " + " ".join(f"$a_{i}$ o" for i in range(12)) + "\n",
]


def expected(cell):
    parts = re.split(r"(\$[^$\s](?:[^$]*[^$\s])?\$)", cell)
    turn = str.maketrans("aeiou", "eioua")
    return "".join(p if i % 2 else p.translate(turn).replace('"""', "") for i, p in enumerate(parts)).strip()


def test_formulas_come_through(spark, work):
    extra = [("qa", "default", "train", i, cell, None, None, 1, ["x"], None) for i, cell in enumerate(CELLS)]
    t = make_tables(spark, f"{work}/tables", n=0, extra_rows=extra)
    job = TR.JobSpec.from_row(t.job_specs.first())
    backend = DryRunBackend(segments=T.template_pieces(TEMPLATE, "English", "German"))
    run = TR.run_job(t, job, Store(spark, f"{work}/store"), backend, keep_formulas=True)
    assert [r["problem_German"] for r in run.result.collect()] == [expected(c) for c in CELLS]


def test_a_lost_or_repeated_formula_fails_its_chunk(spark, work):
    extra = [("qa", "default", "train", 20 * i, f"text {i} $a$ and $b$", None, None, 1, ["x"], None) for i in range(3)]
    t = make_tables(spark, f"{work}/tables", n=0, extra_rows=extra)
    job, store = TR.JobSpec.from_row(t.job_specs.first()), Store(spark, f"{work}/store")
    answers = {"text 0": "<x1> <x0>", "text 1": "<x0>", "text 2": "<x0> <x1> <x0>"}
    backend = CallableBackend(lambda p, _: p + next(a for k, a in answers.items() if k in p), "careless-1")
    run = TR.run_job(t, job, store, backend, keep_formulas=True)
    assert [r["problem_German"] for r in run.result.collect()] == ["$b$ $a$"]
    errors = {r["chunk_id"]: r["error"] for r in store.manifest().where("status = 'failed'").collect()}
    assert errors.keys() == {1, 2} and all("formula" in e for e in errors.values())
