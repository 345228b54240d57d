"""Runs that reuse what earlier ones saved: edited jobs, new releases, conversations and repairs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera import catalog
from tessera.backends import CallableBackend, DryRunBackend
from tessera.operators.jobs import JobError
from tessera.operators.store import CELL_SCHEMA, MANIFEST_SCHEMA, Store, StoreState
from tessera.plans import memory as M
from tessera.plans import translate as TR
from tessera.plans.messages import translate_messages
from tessera.plans.repair import repair_translations
from tessera.sources.tables import JobTables
from tests.test_pipeline import expected_output, make_tables

NOW = dt.datetime(2026, 3, 1)


def first_job(t):
    return TR.JobSpec.from_row(t.job_specs.first())


def test_edited_job_over_given_tables_computes_again(spark, sf01, work):
    t = catalog._tables(spark, sf01)
    job = catalog._job(t, catalog.EXAMPLE_JOB)
    store = TR.resume_store(t, f"{work}/store")
    assert TR.job_state(t, store, job).done_chunks().count() > 0
    edited = TR.JobSpec(**{**job.__dict__, "trg_language": "Italian"})
    assert TR.job_state(t, store, edited).done_chunks().count() == 0


def test_wave_numbers_are_not_reused_after_compacting(spark, work):
    from tessera.plans.compact import compact_store

    t = make_tables(spark, f"{work}/tables")
    job, old, new = first_job(t), Store(spark, f"{work}/old"), Store(spark, f"{work}/new")
    cell, done = (job.job_key, 9, 0, 0, "hint", "x", NOW), (job.job_key, 0, 9, 1, "saved", None, NOW)
    old.write_cells(spark.createDataFrame([cell], CELL_SCHEMA))
    old.append_manifest(spark.createDataFrame([done], MANIFEST_SCHEMA))
    compact_store(t.job_specs, old, new)
    assert new.next_wave(job.job_key) == 10
    assert TR.run_job(t, job, new, DryRunBackend()).outcome.waves.first()["wave"] == 10


def test_new_release_sends_each_new_text_once(spark, work):
    texts = ["same", "Same", "same ", "new", "new", "é", "é", "", None]
    rows = [("qa", "default", "train", i, c, "old answer", None, 1, [], NOW) for i, c in enumerate(texts)]
    t = make_tables(spark, f"{work}/tables", n=0, extra_rows=rows)
    job, memory = first_job(t), M.TranslationMemory(spark, f"{work}/memory")
    old = spark.createDataFrame([("same", "old answer", "kept", "kept answer"), ("é", None, "kept é", None)], "problem string, solution string, problem_German string, solution_German string")
    M.remember(t, job, old, memory)
    log = f"{work}/calls"

    def answer(prompt, _):
        with open(log, "a") as file:
            file.write(prompt.split('"""')[1] + "|")
        return prompt + "new answer"

    got = M.translate_release(t, job, memory, CallableBackend(answer, "log-1")).collect()
    a = "new answer"
    assert [r["problem_German"] for r in got] == ["kept", a, a, a, a, a, "kept é", "", None]
    assert {r["solution_German"] for r in got} == {"kept answer"}
    with open(log) as file:
        assert sorted(file.read().split("|")) == sorted(["", "Same", "same ", "new", "é"])
    # The next release builds on this one; another language does not.
    again = M.translate_release(t, job, memory, CallableBackend(lambda p, _: 1 / 0, "none"))
    assert again.collect() == got
    assert memory.entries(M.made_under(t, TR.JobSpec(**{**job.__dict__, "trg_language": "Dutch"}))).count() == 0


def test_conversations_keep_their_form(spark, work):
    t = make_tables(spark, f"{work}/tables")
    job = TR.JobSpec(**{**first_job(t).__dict__, "chunk_size": 2})
    # Made-up chats.
    chats = [(0, [("user", "Hi"), ("assistant", "Hello"), ("user", "Hi")]), (1, []), (2, None), (3, [("system", None), ("user", "")]), (4, [("user", "stop")]), (5, [("user", "fine")])]
    df = spark.createDataFrame(chats, "row_pos long, messages array<struct<role:string,content:string>>")
    store = Store(spark, f"{work}/store")
    got = {r["row_pos"]: r["messages_German"] for r in translate_messages(t, job, df, store, DryRunBackend(fail_on=["stop"])).collect()}
    hi, hello = expected_output("Hi"), expected_output("Hello")
    assert got == {0: [("user", hi), ("assistant", hello), ("user", hi)], 1: [], 2: None, 3: [("system", None), ("user", "")]}
    log = f"{work}/loads"
    again = translate_messages(t, job, df, store, DryRunBackend(load_log=log)).collect()
    assert [r["row_pos"] for r in again] == list(range(6))
    assert again[0]["messages"] == df.first()["messages"]


def test_repairs_send_only_bad_cells(spark, work):
    t = make_tables(spark, f"{work}/tables")
    templates = spark.createDataFrame([("t1", "{trg}: {text}\nAnswer:")], "template_id string, body string")
    t = JobTables.from_frames(spark, job_specs=t.job_specs, source_rows=t.source_rows, prompt_templates=templates)
    job, store = first_job(t), Store(spark, f"{work}/store")

    def careless(prompt, _):
        cell = prompt.removeprefix("German: ").removesuffix("\nAnswer:")
        return prompt + {"question 3": "question 3", "answer 4": "Answer: leaked"}.get(cell, "fine")

    TR.run_job(t, job, store, CallableBackend(careless, "careless-1"))
    rows = repair_translations(t, store, CallableBackend(lambda p, _: p + "repaired", "careful-1")).collect()
    assert len(rows) == 40 and {r["chunk_id"] for r in rows} == {0}
    repaired = {(r["row_pos"], r["column_name"]): r["value"] for r in rows if r["repaired"]}
    assert repaired == {(3, "problem"): "repaired", (4, "solution"): "repaired"}
    assert {r["value"] for r in rows if not r["repaired"]} == {"fine"}
    merged = TR.merged_result(t.source_rows, job, TR.job_state(t, store, job)).collect()
    assert merged[3]["problem_German"] == repaired[3, "problem"] and len(merged) == 45
    waves = {r["chunk_id"]: r["wave"] for r in TR.job_state(t, store, job).done_chunks().collect()}
    assert waves == {0: 1, 1: 0, 2: 0}


def test_repairs_that_fail_leave_the_chunk(spark, work):
    t = make_tables(spark, f"{work}/tables", n=5)
    job, store = first_job(t), Store(spark, f"{work}/store")
    TR.run_job(t, job, store, CallableBackend(lambda p, _: p + p.split('"""')[1], "copies-1"))
    assert repair_translations(t, store, DryRunBackend(fail_on=["question 2"])).count() == 0
    assert store.manifest().where(F.col("status") == "failed").count() == 1
    assert TR.job_state(t, store, job).done_chunks().first()["wave"] == 0
