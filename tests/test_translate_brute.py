"""Whole-job queries against a plain-Python version of their rules, on the
sample tables, with the dry-run backend."""

import pyarrow.parquet as pq
import pytest

from tessera import catalog
from tessera.backends import DryRunBackend, dry_run_answer

JOB = "77dd1a55882ecaeb"
COMPAT_JOB = "7c790d3e71481ac2"


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def render(body, cell, src, trg):
    pieces = body.split("{text}")
    pieces = [src.join(trg.join(q.split("{trg}")) for q in p.split("{src}")) for p in pieces]
    return cell.join(pieces)


def clean(raw, needle):
    cut = raw.split(needle, 1)[1] if needle and needle in raw else raw
    return cut.replace('"""', "").strip()


def job_row(folder, key):
    return next(j for j in table(folder, "job_specs") if j["job_key"] == key)


def split_rows(folder, job):
    return [r for r in table(folder, "source_rows") if (r["dataset"], r["config"], r["split"]) == (job["dataset"], job["config"], job["split"])]


def body_of(folder, job):
    return next(t["body"] for t in table(folder, "prompt_templates") if t["template_id"] == job["template_id"])


def translate(cell, job, body, compat):
    if compat:
        if cell is None or cell == "":
            return None, True
        return clean(dry_run_answer(render(body, cell, job["src_language"], job["trg_language"])), cell), False
    if cell is None:
        return None, False
    if cell == "":
        return "", False
    p = render(body, cell, job["src_language"], job["trg_language"])
    return clean(dry_run_answer(p), p), False


def done_chunks(folder, job):
    """{chunk_id: current wave} by the store rules."""
    cols = set(job["columns"])
    saved = {}
    for m in table(folder, "chunk_log"):
        if m["job_key"] == job["job_key"] and m["status"] == "saved":
            saved[(m["chunk_id"], m["wave"])] = m["n_rows"]
    cells = {}
    for c in table(folder, "saved_cells"):
        if c["job_key"] == job["job_key"]:
            cells.setdefault((c["chunk_id"], c["wave"]), {}).setdefault(c["row_pos"], set()).add(c["column_name"])
    done = {}
    for (chunk, wave), n in saved.items():
        rows = cells.get((chunk, wave), {})
        if len(rows) == n and all(len(v & cols) == len(cols) for v in rows.values()):
            done[chunk] = max(done.get(chunk, -1), wave)
    return done


@pytest.mark.parametrize("key,compat", [(JOB, False), (COMPAT_JOB, True)])
def test_translate_columns(spark, sf01, key, compat):
    job = job_row(sf01, key)
    body = body_of(sf01, job)
    fn = catalog.translate_columns_compat if compat else catalog.translate_columns
    got = {r["row_pos"]: r.asDict() for r in fn(spark, sf01, job_key=key).collect()}
    rows = split_rows(sf01, job)
    assert len(got) == len(rows)
    for r in rows:
        g = got[r["row_pos"]]
        first_error = None
        for c in job["columns"]:
            out, failed = translate(r[c], job, body, compat)
            assert g[f"{c}_{job['trg_language']}"] == out
            if failed and first_error is None:
                first_error = c
        assert g["error"] == first_error
        assert g["problem"] == r["problem"] and g["tags"] == r["tags"]


def test_translate_split_and_resume(spark, sf01, work):
    job = job_row(sf01, JOB)
    body = body_of(sf01, job)
    rows = split_rows(sf01, job)
    fresh = catalog.translate_split(spark, sf01, backend=DryRunBackend(), store_root=f"{work}/fresh").collect()
    assert [r["row_pos"] for r in fresh] == sorted(r["row_pos"] for r in rows)
    for g in fresh:
        src = next(r for r in rows if r["row_pos"] == g["row_pos"])
        assert g["chunk_id"] == g["row_pos"] // job["chunk_size"]
        for c in job["columns"]:
            assert g[f"{c}_Vietnamese"] == translate(src[c], job, body, False)[0]

    done = done_chunks(sf01, job)
    saved = {(c["row_pos"], c["column_name"]): c["value"] for c in table(sf01, "saved_cells") if c["job_key"] == JOB and done.get(c["chunk_id"]) == c["wave"]}
    resumed = catalog.resume_translation(spark, sf01, backend=DryRunBackend(), store_root=f"{work}/resumed").collect()
    assert [r["row_pos"] for r in resumed] == sorted(r["row_pos"] for r in rows)
    for g in resumed:
        src = next(r for r in rows if r["row_pos"] == g["row_pos"])
        for c in job["columns"]:
            if g["chunk_id"] in done:
                assert g[f"{c}_Vietnamese"] == saved[(g["row_pos"], c)]
            else:
                assert g[f"{c}_Vietnamese"] == translate(src[c], job, body, False)[0]


def test_merge_only_and_from_chunk(spark, sf01, work):
    job = job_row(sf01, JOB)
    done = done_chunks(sf01, job)
    rows = split_rows(sf01, job)
    merged = catalog.merge_only_run(spark, sf01).collect()
    assert [r["row_pos"] for r in merged] == sorted(r["row_pos"] for r in rows if r["row_pos"] // 20 in done)
    start = 2
    got = catalog.translate_from_chunk(spark, sf01, start=start, backend=DryRunBackend(), store_root=f"{work}/from").collect()
    expect = sorted(r["row_pos"] for r in rows if r["row_pos"] // 20 >= start or r["row_pos"] // 20 in done)
    assert [r["row_pos"] for r in got] == expect


def test_run_all_jobs_counts_calls(spark, sf01, work):
    from pyspark.sql import functions as F

    from tessera.operators.jobs import validate_job_specs
    from tessera.sources.tables import JobTables

    t = JobTables(spark, sf01)
    valid = {r.job_key: r.valid for r in validate_job_specs(t).collect()}
    out = {r.job_key: r for r in catalog.run_all_jobs(spark, sf01, backend=DryRunBackend(), store_root=f"{work}/all").collect()}
    assert set(out) == set(valid)
    for key, ok in valid.items():
        if not ok:
            assert (out[key].status, out[key].rows_out, out[key].cells_generated) == ("invalid", 0, 0)
            continue
        job = job_row(sf01, key)
        done = done_chunks(sf01, job)
        pending = [
            r[c]
            for r in split_rows(sf01, job)
            if r["row_pos"] // job["chunk_size"] >= job["start_chunk"] and r["row_pos"] // job["chunk_size"] not in done
            for c in job["columns"]
        ]
        sendable = sum(1 for v in pending if v is not None and v != "")
        if job["compat"]:
            assert out[key].cells_generated <= sendable
        else:
            assert out[key].cells_generated == sendable
            if job["columns"]:
                assert out[key].status == "complete"
