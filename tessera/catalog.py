"""Named jobs over a folder of job tables.

Every function takes a SparkSession and the folder that holds the job tables
(`job_specs`, `prompt_templates`, `source_rows`, `chunk_log`, `saved_cells`,
`raw_generations`, each `<name>.parquet`) and returns a DataFrame.  Extra
keyword arguments choose the job and settings; their defaults name the
example job of the sample tables.  Jobs that write (runs, snapshots,
salvage) write under a new folder inside the session's shared checkpoint
folder, and read the tables' own store as the record of earlier runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.backends import Backend, CausalLMBackend, DryRunBackend, dry_run_answer_sql
from tessera.functions import text as T
from tessera.operators import audit, chunks, inference, jobs as J, profile, progress, rawlog, store as S
from tessera.operators.formulas import formulas_in
from tessera.operators.tokens import CodePointTokenizer, Tokenizer, decode_column, token_budget as _token_budget, tokenize_column
from tessera.plans import compact as C
from tessera.plans import publish as P
from tessera.plans import rechunk as RC
from tessera.plans import repair as RP
from tessera.plans import runs as R
from tessera.plans import translate as TR
from tessera.session import scratch_path
from tessera.sources import datasets as D
from tessera.sources.tables import JobTables, text_columns
from tessera.streaming import jobs as SJ

EXAMPLE_JOB = "77dd1a55882ecaeb"
EXAMPLE_COMPAT_JOB = "7c790d3e71481ac2"
EXAMPLE_HARD_JOB = "dde37083d0f04b58"
EXAMPLE_OTHER_JOB = "46032b5d2c71027d"
EXAMPLE_EDITED_JOB = "79c8980157eb98b4"
EXAMPLE_DATASET = "quillmath/olympiad-steps"


def _tables(spark: SparkSession, root: str) -> JobTables:
    return JobTables(spark, root)


def _backend(backend: Backend | None, store_root: str | None = None, segments=()) -> Backend:
    """The given backend, or a dry run, which only a scratch store may keep."""
    if backend is None and store_root is not None:
        raise J.JobError("name a backend: a dry run's answers must not be saved as translations")
    return backend or DryRunBackend(segments=segments)


def _job(t: JobTables, job_key: str) -> J.JobSpec:
    return J.load_job(t, job_key)


def _state(t: JobTables, job_key: str | None = None) -> S.StoreState:
    return S.StoreState(t.job_specs, t.chunk_log, t.saved_cells, job_key)


def _cols(t: JobTables) -> list[str]:
    return text_columns(t.source_rows)


def _prompts(t: JobTables, job: J.JobSpec, body: str | None = None, keep_null: bool = True) -> DataFrame:
    """(row_pos, column_name, cell, prompt) for every split row and job column."""
    body = J.template_body(t, job.template_id) if body is None else body
    rows = J.split_rows(t.source_rows, job).select("row_pos", *job.columns)
    long = rows.unpivot(["row_pos"], list(job.columns), "column_name", "cell")
    prompt = T.render_template(F.lit(body), F.col("cell"), F.lit(job.src_language), F.lit(job.trg_language))
    out = long.withColumn("prompt", prompt)
    return out if keep_null else out.where(T.needs_model(F.col("cell")))


# ---- Chunking -----------------------------------------------------------------


def assign_chunks(spark, root, job_key=EXAMPLE_JOB, order_by="row_pos") -> DataFrame:
    t = _tables(spark, root)
    return chunks.assign_chunks(t.source_rows, _job(t, job_key), order_by)


def plan_chunks(spark, root, job_key=EXAMPLE_JOB) -> DataFrame:
    t = _tables(spark, root)
    return chunks.plan_chunks(t.source_rows, _job(t, job_key))


def select_rows(spark, root, job_key=EXAMPLE_JOB, start=20, end=60) -> DataFrame:
    t = _tables(spark, root)
    return chunks.select_rows(t.source_rows, _job(t, job_key), start, end)


def resume_from(spark, root, job_key=EXAMPLE_HARD_JOB) -> DataFrame:
    t = _tables(spark, root)
    return chunks.resume_from(t.source_rows, _job(t, job_key))


def split_chunk_counts(spark, root) -> DataFrame:
    t = _tables(spark, root)
    return chunks.split_chunk_counts(t.job_specs, t.source_rows)


def skip_completed(spark, root, job_key=EXAMPLE_JOB) -> DataFrame:
    """Rows at or after the start whose chunk has no complete saved wave."""
    t = _tables(spark, root)
    job = _job(t, job_key)
    rows = chunks.resume_from(t.source_rows, job)
    return rows.join(_state(t, job_key).done_chunks().select("chunk_id"), "chunk_id", "left_anti").select("row_pos", "chunk_id")


def failing_cells(t: JobTables, job: J.JobSpec) -> DataFrame:
    """Cells that fail a compatibility-mode chunk: null or empty in a job column."""
    rows = J.split_rows(t.source_rows, job).select("row_pos", *job.columns)
    long = rows.unpivot(["row_pos"], list(job.columns), "column_name", "cell").withColumn(
        "chunk_id", J.chunk_of("row_pos", job.chunk_size)
    )
    return long.where(F.col("cell").isNull() | (F.length("cell") == 0))


def failed_chunk_report(spark, root, job_key=EXAMPLE_COMPAT_JOB) -> DataFrame:
    """Each chunk dropped for a failing cell, with its first failing cell."""
    t = _tables(spark, root)
    job = _job(t, job_key)
    order = {c: i for i, c in enumerate(job.columns)}
    idx = F.coalesce(*[F.when(F.col("column_name") == c, F.lit(i)) for c, i in order.items()]) if order else F.lit(0)
    f = failing_cells(t, job).withColumn("_idx", idx)
    first = f.groupBy("chunk_id").agg(F.min(F.struct("row_pos", "_idx", "column_name", "cell")).alias("_f"))
    kind = F.when(F.col("_f.cell").isNull(), F.lit("null")).otherwise(F.lit("empty"))
    return first.select(
        "chunk_id",
        F.lit("failed").alias("status"),
        F.col("_f.row_pos").alias("row_pos"),
        F.col("_f.column_name").alias("column_name"),
        F.concat(F.col("_f.column_name"), F.lit(": cell is "), kind).alias("error"),
    )


def drop_failed_chunks(spark, root, job_key=EXAMPLE_COMPAT_JOB) -> DataFrame:
    """Rows of chunks with no null or empty cell in a job column."""
    t = _tables(spark, root)
    job = _job(t, job_key)
    bad = failing_cells(t, job).select("chunk_id").distinct()
    rows = J.split_rows(t.source_rows, job).select("row_pos").withColumn("chunk_id", J.chunk_of("row_pos", job.chunk_size))
    return rows.join(bad, "chunk_id", "left_anti").select("row_pos", "chunk_id")


def restore_order(spark, root, job_key=EXAMPLE_JOB) -> DataFrame:
    """The merged translation with `seq`, its 0-based index in row_pos order."""
    t = _tables(spark, root)
    job = _job(t, job_key)
    state = _state(t, job_key)
    wide = S.widen_cells(state.current_cells(), list(job.columns), job.trg_language).drop("job_key", "chunk_id")
    numbered = chunks.number_rows(wide, ["row_pos"], name="seq")
    outs = [F.col(f"`{n}`") for n in job.output_names()]
    return numbered.select("seq", "row_pos", J.chunk_of("row_pos", job.chunk_size).alias("chunk_id"), *outs).orderBy("row_pos")


def run_report(spark, root, job_key=EXAMPLE_JOB) -> DataFrame:
    t = _tables(spark, root)
    job = _job(t, job_key)
    return progress.run_report(TR.chunk_report(t.source_rows, job, _state(t, job_key)))


# ---- Raw output log -------------------------------------------------------------


def clean_raw_log(spark, root) -> DataFrame:
    t = _tables(spark, root)
    return rawlog.clean_raw_log(t.raw_generations, t.job_specs, t.prompt_templates, t.source_rows, _cols(t))


def clean_raw_log_compat(spark, root) -> DataFrame:
    t = _tables(spark, root)
    return rawlog.clean_raw_log_compat(t.raw_generations, t.job_specs, t.prompt_templates, t.source_rows, _cols(t))


def strip_echo(spark, root) -> DataFrame:
    t = _tables(spark, root)
    return rawlog.strip_echo_log(t.raw_generations, t.job_specs, t.prompt_templates, t.source_rows, _cols(t))


def clean_output(spark, root) -> DataFrame:
    return rawlog.clean_output_log(_tables(spark, root).raw_generations)


def latest_generation_per_cell(spark, root) -> DataFrame:
    return rawlog.latest_generation_per_cell(_tables(spark, root).raw_generations)


def generation_error_summary(spark, root) -> DataFrame:
    return rawlog.generation_error_summary(_tables(spark, root).raw_generations)


def retry_overhead(spark, root) -> DataFrame:
    return rawlog.retry_overhead(_tables(spark, root).raw_generations)


def truncated_generations(spark, root) -> DataFrame:
    t = _tables(spark, root)
    return rawlog.truncated_generations(t.raw_generations, t.job_specs)


def salvage_from_raw_log(spark, root, job_key=EXAMPLE_JOB, store_root=None) -> DataFrame:
    t = _tables(spark, root)
    store = TR.resume_store(t, store_root or scratch_path(spark, "salvage"))
    return R.salvage_from_raw_log(t, _job(t, job_key), store)


# ---- Store ------------------------------------------------------------------------


def read_chunks(spark, root) -> DataFrame:
    return S.read_chunks(_state(_tables(spark, root)))


def read_chunks_left_out(spark, root) -> DataFrame:
    """Chunk waves the reader leaves out, and why: damaged or unrecorded."""
    return S.left_out_chunks(_state(_tables(spark, root)))


def merge_chunks(spark, root, job_key=EXAMPLE_JOB) -> DataFrame:
    return S.merge_chunks(_state(_tables(spark, root), job_key))


def merge_stores(spark, root, job_a=EXAMPLE_JOB, job_b=EXAMPLE_OTHER_JOB) -> DataFrame:
    """Merged results of two jobs, unioned by column name; missing columns are null."""
    t = _tables(spark, root)
    parts = []
    for key in (job_a, job_b):
        job = _job(t, key)
        m = TR.merged_result(t.source_rows, job, _state(t, key), order=False)
        parts.append(m.select(F.lit(key).alias("job_key"), "row_pos", "chunk_id", *[F.col(f"`{n}`") for n in job.output_names()]))
    a, b = parts
    names = {n.lower(): n for n in a.columns}
    for n in b.columns:
        if names.get(n.lower(), n) != n:
            raise J.JobError(f"columns {names[n.lower()]!r} and {n!r} differ only in case; rename one job's target language")
    types_a = {f.name.lower(): f.dataType for f in a.schema.fields}
    for f in b.schema.fields:
        if f.name.lower() in types_a and types_a[f.name.lower()] != f.dataType:
            raise J.JobError(f"column {f.name!r} is {types_a[f.name.lower()].simpleString()} in one job and {f.dataType.simpleString()} in the other")
    return a.unionByName(b, allowMissingColumns=True)


def compact_store(spark, root, new_root: str | None = None) -> DataFrame:
    """Copy the cells that merged results use to a new store; counts of all cells by job and outcome."""
    t = _tables(spark, root)
    old = S.Store(spark, scratch_path(spark, "store"), t.saved_cells, t.chunk_log)
    return C.compact_store(t.job_specs, old, S.Store(spark, new_root or scratch_path(spark, "compacted-store")))


def multilingual_corpus(spark, root) -> DataFrame:
    """All finished translations of each source cell side by side."""
    t = _tables(spark, root)
    return C.multilingual_corpus(_state(t), t.source_rows)


def latest_chunk_status(spark, root) -> DataFrame:
    return S.latest_chunk_status(_tables(spark, root).chunk_log)


def damaged_chunks(spark, root) -> DataFrame:
    return S.damaged_chunks(_state(_tables(spark, root)))


def orphan_chunk_data(spark, root) -> DataFrame:
    t = _tables(spark, root)
    return S.orphan_chunk_data(t.chunk_log, t.saved_cells)


def stale_store_chunks(spark, root) -> DataFrame:
    t = _tables(spark, root)
    return S.stale_store_chunks(t.job_specs, t.source_rows, t.saved_cells)


def failed_chunk_errors(spark, root) -> DataFrame:
    return S.failed_chunk_errors(_state(_tables(spark, root)))


def stuck_chunks(spark, root) -> DataFrame:
    return S.stuck_chunks(_state(_tables(spark, root)))


def wave_throughput(spark, root) -> DataFrame:
    return S.wave_throughput(_tables(spark, root).chunk_log)


def rerun_disagreement(spark, root) -> DataFrame:
    return S.rerun_disagreement(_state(_tables(spark, root)))


# ---- Progress -----------------------------------------------------------------------


def _valid(t: JobTables) -> DataFrame:
    return R.runnable_jobs(t)


def pending_cells(spark, root) -> DataFrame:
    t = _tables(spark, root)
    cells = profile.job_split_cells(_valid(t), t.source_rows, _cols(t))
    return progress.pending_cells(cells, _state(t))


def model_call_estimate(spark, root) -> DataFrame:
    t = _tables(spark, root)
    jobs = _valid(t)
    cells = profile.job_split_cells(jobs, t.source_rows, _cols(t))
    return progress.model_call_estimate(jobs, t.source_rows, cells, _state(t))


def job_progress(spark, root) -> DataFrame:
    t = _tables(spark, root)
    return progress.job_progress(_valid(t), t.source_rows, _state(t))


def coverage_gaps(spark, root) -> DataFrame:
    t = _tables(spark, root)
    return progress.coverage_gaps(_valid(t), t.source_rows, _state(t))


# ---- Audits and profiles -----------------------------------------------------------


def echo_leak_audit(spark, root) -> DataFrame:
    t = _tables(spark, root)
    return audit.echo_leak_audit(_state(t), t.prompt_templates)


def untranslated_outputs(spark, root) -> DataFrame:
    t = _tables(spark, root)
    return audit.untranslated_outputs(_state(t), t.source_rows, _cols(t))


def length_ratio_by_language(spark, root) -> DataFrame:
    t = _tables(spark, root)
    return audit.length_ratio_by_language(_state(t), t.source_rows, _cols(t))


def duplicate_job_specs(spark, root) -> DataFrame:
    return J.duplicate_job_specs(_tables(spark, root))


def validate_job_specs(spark, root) -> DataFrame:
    return J.validate_job_specs(_tables(spark, root))


def over_budget_prompts(spark, root) -> DataFrame:
    t = _tables(spark, root)
    return profile.over_budget_prompts(profile.job_split_cells(_valid(t), t.source_rows, _cols(t)))


def risky_cells(spark, root) -> DataFrame:
    t = _tables(spark, root)
    return profile.risky_cells(profile.job_split_cells(_valid(t), t.source_rows, _cols(t)))


def prompt_length_histogram(spark, root) -> DataFrame:
    return profile.prompt_length_histogram(_tables(spark, root).source_rows)


def approx_prompt_length_quantiles(spark, root) -> DataFrame:
    return profile.approx_length_quantiles(_tables(spark, root).source_rows)


def approx_distinct_cells(spark, root) -> DataFrame:
    return profile.approx_distinct_cells(_tables(spark, root).source_rows)


def source_cell_profile(spark, root) -> DataFrame:
    return profile.source_cell_profile(_tables(spark, root).source_rows)


# ---- Prompts, tokens, generation ------------------------------------------------------


def render_prompt(spark, root, job_key=EXAMPLE_JOB) -> DataFrame:
    """The legacy fixed instruction prompt for every cell of the job."""
    t = _tables(spark, root)
    job = _job(t, job_key)
    return _prompts(t, job, body=T.FIXED_TEMPLATE).select("row_pos", "column_name", "prompt")


def render_with_template(spark, root, job_key=EXAMPLE_JOB) -> DataFrame:
    t = _tables(spark, root)
    return _prompts(t, _job(t, job_key)).select("row_pos", "column_name", "prompt")


def tokenize_cells(spark, root, job_key=EXAMPLE_JOB, tokenizer: Tokenizer | None = None) -> DataFrame:
    t = _tables(spark, root)
    tok = tokenizer or CodePointTokenizer()
    p = _prompts(t, _job(t, job_key), keep_null=False)
    return p.select("row_pos", "column_name", tokenize_column("prompt", tok).alias("ids")).withColumn(
        "n_tokens", F.size("ids").cast("int")
    )


def token_budget(spark, root, job_key=EXAMPLE_JOB, tokenizer: Tokenizer | None = None) -> DataFrame:
    t = _tables(spark, root)
    job = _job(t, job_key)
    p = _prompts(t, job, keep_null=False)
    return _token_budget(p, "prompt", int(job.max_length), tokenizer or CodePointTokenizer()).select(
        "row_pos", "column_name", "prompt_tokens", "budget", "over_budget"
    )


def decode_tokens(spark, root, job_key=EXAMPLE_JOB, tokenizer: Tokenizer | None = None) -> DataFrame:
    tok = tokenizer or CodePointTokenizer()
    ids = tokenize_cells(spark, root, job_key, tok)
    return ids.select("row_pos", "column_name", decode_column("ids", tok).alias("text"))


def generate_cells(spark, root, job_key=EXAMPLE_JOB, backend: Backend | None = None, tokenizer: Tokenizer | None = None, out_path=None) -> DataFrame:
    """One model call per non-null, non-empty cell prompt; raw text or error.

    The calls run once: their results are written to a new folder and the
    returned rows are read back from it.
    """
    t = _tables(spark, root)
    job = _job(t, job_key)
    p = _prompts(t, job, keep_null=False).select(
        "row_pos", "column_name", "prompt", F.lit(int(job.max_length)).alias("_ml"), F.lit(int(job.batch_size)).alias("_bs")
    )
    p = p.repartition(TR._inference_partitions(p), "row_pos")
    out = inference.generate(
        p,
        [inference.PromptColumn("prompt", "raw_text", "error", "called")],
        backend or DryRunBackend(),
        "_ml",
        "_bs",
        tokenizer or CodePointTokenizer(),
        drop=("_ml", "_bs"),
    ).select("row_pos", "column_name", "raw_text", "error")
    path = out_path or scratch_path(spark, "generate")
    out.write.parquet(path)
    return spark.read.parquet(path)


def translate_columns(spark, root, job_key=EXAMPLE_JOB, backend: Backend | None = None) -> DataFrame:
    t = _tables(spark, root)
    job = _job(t, job_key)
    J.check_job(t, job)
    body = J.template_body(t, job.template_id)
    return TR.translate_columns(J.split_rows(t.source_rows, job), job, body, backend or DryRunBackend())


def translate_columns_compat(spark, root, job_key=EXAMPLE_COMPAT_JOB, backend: Backend | None = None) -> DataFrame:
    """The same with the legacy cell rules (compatibility mode)."""
    t = _tables(spark, root)
    job = _job(t, job_key)
    if not job.compat:
        job = J.JobSpec(**{**job.__dict__, "compat": True})
    body = J.template_body(t, job.template_id)
    return TR.translate_columns(J.split_rows(t.source_rows, job), job, body, backend or DryRunBackend())


def translate_with_model(spark, root, job_key=EXAMPLE_JOB, model_id: str | None = None) -> DataFrame:
    """Translate with the job's own local language model, then audit the output.

    Needs `torch` and `transformers` on the executors and the model's weights;
    returns the translations with per-cell checks: echo leak, copy of the
    input, and output-to-input length ratio.
    """
    t = _tables(spark, root)
    job = _job(t, job_key)
    backend = CausalLMBackend(model_id or job.model_id, job.quantization, echo_decoded=job.compat)
    body = J.template_body(t, job.template_id)
    out = TR.translate_columns(J.split_rows(t.source_rows, job), job, body, backend)
    marker = T.trim_ws(F.element_at(T.template_segments(F.lit(body), F.lit(job.src_language), F.lit(job.trg_language)), -1))
    checks = []
    for c, n in zip(job.columns, job.output_names()):
        o = F.col(f"`{n}`")
        checks += [
            (F.length(marker) > 0) & (F.call_function("instr", o, marker) > 0),
            (F.length(T.trim_ws(o)) > 0) & (T.trim_ws(o) == T.trim_ws(F.col(c))),
            F.length(o) / F.length(F.col(c)),
        ]
    names = []
    for c in job.columns:
        names += [f"{c}_echo_leak", f"{c}_copied", f"{c}_length_ratio"]
    return out.select("*", *[e.alias(n) for e, n in zip(checks, names)])


# ---- Whole jobs ------------------------------------------------------------------------


def _run(spark, root, job_key, backend, store, compute=True, start=None, source_rows=None, tokenizer: Tokenizer | None = None) -> TR.JobRun:
    t = _tables(spark, root)
    job = _job(t, job_key)
    if start is not None:
        chunks.require_start(start)
        job = job.with_start(start)
    return TR.run_job(t, job, store, backend, tokenizer, source_rows=source_rows, compute=compute)


def translate_split(spark, root, job_key=EXAMPLE_JOB, backend: Backend | None = None, store_root=None, tokenizer: Tokenizer | None = None) -> DataFrame:
    """Fresh run into an empty store; the merged table in source order."""
    store = TR.fresh_store(spark, store_root or scratch_path(spark, "store"))
    return _run(spark, root, job_key, _backend(backend, store_root), store, tokenizer=tokenizer).result


def resume_translation(spark, root, job_key=EXAMPLE_JOB, backend: Backend | None = None, store_root=None, tokenizer: Tokenizer | None = None) -> DataFrame:
    """Rerun over the tables' own store: only chunks with no complete wave are computed."""
    t = _tables(spark, root)
    store = TR.resume_store(t, store_root or scratch_path(spark, "store"))
    return _run(spark, root, job_key, _backend(backend, store_root), store, tokenizer=tokenizer).result


def translate_from_chunk(spark, root, job_key=EXAMPLE_JOB, start=2, backend: Backend | None = None, store_root=None) -> DataFrame:
    t = _tables(spark, root)
    store = TR.resume_store(t, store_root or scratch_path(spark, "store"))
    return _run(spark, root, job_key, _backend(backend, store_root), store, start=start).result


def merge_only_run(spark, root, job_key=EXAMPLE_JOB) -> DataFrame:
    """Merge the saved chunks in source order; no model is loaded."""
    t = _tables(spark, root)
    store = TR.resume_store(t, scratch_path(spark, "store"))
    return _run(spark, root, job_key, None, store, compute=False).result


def merge_only_report(spark, root, job_key=EXAMPLE_JOB) -> DataFrame:
    """Chunks of a merge-only run that are not done, with their outcome."""
    t = _tables(spark, root)
    job = _job(t, job_key)
    return TR.chunk_report(t.source_rows, job, _state(t, job_key)).where(F.col("status") != "done")


def snapshot_dataset(spark, root, dataset=EXAMPLE_DATASET, config="default", target=None) -> DataFrame:
    t = _tables(spark, root)
    rows = t.source_rows.where((F.col("dataset") == dataset) & (F.col("config") == config))
    return D.snapshot_dataset(rows, target or scratch_path(spark, "snapshot"), dataset, config)


def snapshot_and_translate(spark, root, job_key=EXAMPLE_JOB, backend: Backend | None = None, snapshot_root=None, store_root=None) -> DataFrame:
    """Snapshot every split of the job's dataset configuration, then run from the copy."""
    t = _tables(spark, root)
    job = _job(t, job_key)
    J.check_job(t, job)
    rows = t.source_rows.where((F.col("dataset") == job.dataset) & (F.col("config") == job.config))
    snap = D.snapshot_dataset(rows, snapshot_root or scratch_path(spark, "snapshot"), job.dataset, job.config)
    store = TR.fresh_store(spark, store_root or scratch_path(spark, "store"))
    return _run(spark, root, job_key, _backend(backend, store_root), store, source_rows=snap).result


def publish_translation(spark, root, job_key=EXAMPLE_JOB, allow_partial=False, publish_root=None) -> DataFrame:
    t = _tables(spark, root)
    job = _job(t, job_key)
    return P.publish_translation(t.source_rows, job, _state(t, job_key), publish_root or scratch_path(spark, "published"), allow_partial)


def publish_finished_chunks(spark, root, job_key=EXAMPLE_JOB, publish_root=None) -> DataFrame:
    """Publish what a job has finished so far, although chunks are missing."""
    return publish_translation(spark, root, job_key, True, publish_root)


def publish_numbered_files(spark, root, job_key=EXAMPLE_JOB, rows_per_file=25, target=None) -> DataFrame:
    """Publish what a job has finished as numbered files in source order; each row with its file and place."""
    t = _tables(spark, root)
    job = _job(t, job_key)
    table = TR.merged_result(t.source_rows, job, _state(t, job_key), order=False, with_chunk=False)
    return P.write_numbered_files(table, target or scratch_path(spark, "numbered-files"), job.config, job.split, rows_per_file)


def publish_all_jobs(spark, root, allow_partial=True, publish_root=None) -> DataFrame:
    """Publish every valid job that names a destination; what became of each."""
    t = _tables(spark, root)
    return P.publish_all_jobs(t, _state(t), publish_root or scratch_path(spark, "published"), allow_partial)


def upsert_published(spark, root, job_key=EXAMPLE_JOB, cutoff_wave=20) -> DataFrame:
    """Publish from waves below the cutoff, then upsert every wave by row_pos.

    Each state of the published table is a version folder; the last is returned.
    """
    t = _tables(spark, root)
    job = _job(t, job_key)
    early = S.StoreState(t.job_specs, t.chunk_log.where(F.col("wave") < cutoff_wave), t.saved_cells.where(F.col("wave") < cutoff_wave), job_key)
    published = P.publish_translation(t.source_rows, job.__class__(**{**job.__dict__, "publish_to": None}), early, allow_partial=True, with_wave=True)
    path = scratch_path(spark, "published")
    published.write.parquet(f"{path}/version=0")
    current = spark.read.parquet(f"{path}/version=0")
    updates = TR.merged_result(t.source_rows, job, _state(t, job_key), order=False, with_chunk=False, with_wave=True)
    P.upsert_by_key(current, updates).write.parquet(f"{path}/version=1")
    return spark.read.parquet(f"{path}/version=1").orderBy("row_pos")


def run_all_jobs(spark, root, backend: Backend | None = None, store_root=None) -> DataFrame:
    t = _tables(spark, root)
    store = TR.resume_store(t, store_root or scratch_path(spark, "store"))
    return R.run_all_jobs(t, store, _backend(backend, store_root))


def translate_long_cells(spark, root, job_key=EXAMPLE_JOB, backend: Backend | None = None, tokenizer: Tokenizer | None = None, store_root=None) -> DataFrame:
    """Fresh run that sends cells too long for the model in pieces; `pieces` counts the prompts sent for each row.

    Without a backend, the dry run answers with each cell alone.
    """
    t = _tables(spark, root)
    job = _job(t, job_key)
    backend = _backend(backend, store_root, T.template_pieces(J.template_body(t, job.template_id), job.src_language, job.trg_language))
    store = TR.fresh_store(spark, store_root or scratch_path(spark, "store"))
    run = TR.run_job(t, job, store, backend, tokenizer or CodePointTokenizer(), cut_long=True)
    if run.outcome.staging_path is None:
        return run.result.withColumn("pieces", F.lit(0).cast("long"))
    sent = spark.read.parquet(run.outcome.staging_path).groupBy("row_pos").agg(F.sum("calls").alias("pieces"))
    return run.result.join(sent, "row_pos", "left").select(*run.result.columns, F.coalesce("pieces", F.lit(0)).alias("pieces")).orderBy("row_pos")


def translate_keep_formulas(spark, root, job_key=EXAMPLE_JOB, backend: Backend | None = None, store_root=None) -> DataFrame:
    """Fresh run that brings every formula through unchanged; `n_formulas` counts those of each row.

    Without a backend, the dry run answers with each cell alone.
    """
    t = _tables(spark, root)
    job = _job(t, job_key)
    backend = _backend(backend, store_root, T.template_pieces(J.template_body(t, job.template_id), job.src_language, job.trg_language))
    store = TR.fresh_store(spark, store_root or scratch_path(spark, "store"))
    result = TR.run_job(t, job, store, backend, keep_formulas=True).result.drop("chunk_id")
    counts = [F.coalesce(F.size(formulas_in(F.col(f"`{c}`"))), F.lit(0)) for c in job.columns]
    n_formulas = sum((F.greatest(n, F.lit(0)) for n in counts), F.lit(0))
    return result.withColumn("n_formulas", n_formulas.cast("long"))


def repair_translations(spark, root, backend: Backend | None = None, store_root=None) -> DataFrame:
    """Translate again every finished cell that leaks its prompt or copies its source; the rewritten chunks."""
    t = _tables(spark, root)
    store = TR.resume_store(t, store_root or scratch_path(spark, "store"))
    return RP.repair_translations(t, store, _backend(backend, store_root))


def recover_unrecorded_chunks(spark, root, store_root=None) -> DataFrame:
    """Record whole chunks that a stopped run wrote but never recorded; the manifest rows appended."""
    t = _tables(spark, root)
    return RC.recover_unrecorded_chunks(t, TR.resume_store(t, store_root or scratch_path(spark, "store")))


def rechunk_job(spark, root, job_key=EXAMPLE_JOB, chunk_size=32, backend: Backend | None = None, store_root=None) -> DataFrame:
    """Go on with a half-finished job in chunks of another size; `reused` marks rows translated before."""
    t = _tables(spark, root)
    store = TR.resume_store(t, store_root or scratch_path(spark, "store"))
    return RC.rechunk_job(t, _job(t, job_key), chunk_size, store, _backend(backend, store_root))


#: Edits of `rerun_edited_job`, in the order they are tried: field and new value, or a function of the old one.
RERUN_EDITS = (
    (None, None),
    (None, None),
    ("batch_size", lambda n: n * 2),
    ("trg_language", "Italian"),
    ("template_id", "terse_v1"),
    ("chunk_size", lambda n: n + 1),
    (None, None),
)


def rerun_edited_job(spark, root, job_key=EXAMPLE_EDITED_JOB, edits=RERUN_EDITS, backend: Backend | None = None, store_root=None) -> DataFrame:
    """Run a job once for each edit of its description, over one store, and report what each run reuses."""
    t = _tables(spark, root)
    job = _job(t, job_key)
    store = TR.fresh_store(spark, store_root or scratch_path(spark, "store"))
    return R.rerun_edited(t, job, edits, store, _backend(backend, store_root))


def translate_until_complete(spark, root, job_key=EXAMPLE_JOB, backend: Backend | None = None, max_rounds=5, store_root=None) -> DataFrame:
    t = _tables(spark, root)
    store = TR.resume_store(t, store_root or scratch_path(spark, "store"))
    return R.translate_until_complete(t, _job(t, job_key), store, _backend(backend, store_root), max_rounds).chunks


def select_split(spark, root, dataset=EXAMPLE_DATASET, config="default", split="train") -> DataFrame:
    t = _tables(spark, root)
    return D.select_split(t.source_rows, split, dataset, config)


# ---- Streams ------------------------------------------------------------------------------


def stream_clean_raw_log(spark, root, work=None) -> DataFrame:
    """Clean the raw log read as a stream; returns the sink's final content."""
    t = _tables(spark, root)
    base = work or scratch_path(spark, "stream-clean")
    stream = SJ.named_table_stream(spark, root, "raw_generations", t.raw_generations.schema)
    SJ.run_clean_log(stream, t, _cols(t), f"{base}/sink", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/sink")


def stream_chunk_status(spark, root, work=None) -> DataFrame:
    t = _tables(spark, root)
    base = work or scratch_path(spark, "stream-status")
    stream = SJ.named_table_stream(spark, root, "chunk_log", t.chunk_log.schema)
    SJ.run_chunk_status(stream, f"{base}/sink", f"{base}/checkpoint")
    return SJ.current_status(spark, f"{base}/sink")


def stream_translate_appends(spark, root, job_key=EXAMPLE_JOB, backend: Backend | None = None, work=None) -> DataFrame:
    t = _tables(spark, root)
    job = _job(t, job_key)
    base = work or scratch_path(spark, "stream-translate")
    stream = SJ.named_table_stream(spark, root, "source_rows", t.source_rows.schema)
    SJ.run_translate_appends(stream, t, job, backend or DryRunBackend(), f"{base}/sink", f"{base}/checkpoint")
    cols = [*t.source_rows.columns, "chunk_id", *job.output_names()]
    return SJ.translated_appends(spark, f"{base}/sink", cols).orderBy("row_pos")


def stream_upsert_published(spark, root, job_key=EXAMPLE_JOB, work=None) -> DataFrame:
    t = _tables(spark, root)
    job = _job(t, job_key)
    base = work or scratch_path(spark, "stream-publish")
    manifest = SJ.named_table_stream(spark, root, "chunk_log", t.chunk_log.schema)
    cells = SJ.named_table_stream(spark, root, "saved_cells", t.saved_cells.schema)
    SJ.run_upsert_published(manifest, cells, t, job, f"{base}/landing", f"{base}/published", f"{base}/checkpoint")
    return SJ.published_table(spark, f"{base}/published").orderBy("row_pos")


# ---- Equivalent SQL (DuckDB, tables as views), default arguments, dry-run backend ----


def _example_prompts_sql(job: str) -> str:
    """Rows of a job's split with the job and, per text column, its prompt."""
    def prompt(c):
        return T.render_sql("j.body", f"r.{c}", "j.src_language", "j.trg_language")

    return f"""
WITH j AS (SELECT s.*, t.body FROM job_specs s LEFT JOIN prompt_templates t USING (template_id) WHERE s.job_key = '{job}'),
p AS (
  SELECT r.*, r.row_pos // j.chunk_size AS chunk_id, j.start_chunk,
         {prompt('problem')} AS _pp, {prompt('solution')} AS _ps
  FROM source_rows r JOIN j USING (dataset, config, split))
"""


def _value_sql(cell: str, prompt: str, compat: bool = False) -> str:
    raw = dry_run_answer_sql(prompt)
    if compat:
        return f"CASE WHEN {cell} IS NULL OR {cell} = '' THEN NULL ELSE {T.clean_sql(raw, cell)} END"
    return f"CASE WHEN {cell} IS NULL THEN NULL WHEN {cell} = '' THEN '' ELSE {T.clean_sql(raw, prompt)} END"


_SOURCE_COLUMNS = "dataset, config, split, row_pos, problem, solution, hint, difficulty, origin, tags, meta, added_at"

TRANSLATE_COLUMNS_SQL = _example_prompts_sql(EXAMPLE_JOB) + f"""
SELECT {_SOURCE_COLUMNS},
       {_value_sql('problem', '_pp')} AS problem_Vietnamese, {_value_sql('solution', '_ps')} AS solution_Vietnamese,
       CAST(NULL AS VARCHAR) AS error
FROM p
"""

TRANSLATE_COLUMNS_COMPAT_SQL = _example_prompts_sql(EXAMPLE_COMPAT_JOB) + f"""
SELECT {_SOURCE_COLUMNS},
       {_value_sql('problem', '_pp', True)} AS problem_vietnamese, {_value_sql('solution', '_ps', True)} AS solution_vietnamese,
       CASE WHEN problem IS NULL OR problem = '' THEN 'problem' WHEN solution IS NULL OR solution = '' THEN 'solution' END AS error
FROM p
"""

TRANSLATE_SPLIT_SQL = _example_prompts_sql(EXAMPLE_JOB) + f"""
SELECT {_SOURCE_COLUMNS}, chunk_id,
       {_value_sql('problem', '_pp')} AS problem_Vietnamese, {_value_sql('solution', '_ps')} AS solution_Vietnamese
FROM p WHERE chunk_id >= start_chunk
"""


def _store_merge_sql(job: str, start: int | None, computed: bool, with_wave: bool = False, with_chunk: bool = True) -> str:
    """Rows of done chunks with saved values, plus (when `computed`) the rows of
    chunks at or after `start` that are not done, with dry-run values."""
    start_sql = "start_chunk" if start is None else str(int(start))
    keep_computed = f"OR (d.chunk_id IS NULL AND p.chunk_id >= {start_sql})" if computed else ""
    chunk = "p.chunk_id, " if with_chunk else ""
    wave = ", d.wave" if with_wave else ""
    return (
        S.DONE_CHUNKS_CTE
        + ","
        + _example_prompts_sql(job).replace("WITH ", "", 1)
        + f"""
, kept AS (
  SELECT row_pos, max(CASE WHEN column_name = 'problem' THEN value END) AS sp,
         max(CASE WHEN column_name = 'solution' THEN value END) AS ss
  FROM current_cells WHERE job_key = '{job}' GROUP BY ALL),
d AS (SELECT chunk_id, wave FROM done WHERE job_key = '{job}')
SELECT {", ".join("p." + c.strip() for c in _SOURCE_COLUMNS.split(","))}, {chunk}
       CASE WHEN d.chunk_id IS NOT NULL THEN s.sp ELSE {_value_sql('p.problem', 'p._pp')} END AS problem_Vietnamese,
       CASE WHEN d.chunk_id IS NOT NULL THEN s.ss ELSE {_value_sql('p.solution', 'p._ps')} END AS solution_Vietnamese{wave}
FROM p LEFT JOIN d ON d.chunk_id = p.chunk_id LEFT JOIN kept s ON s.row_pos = p.row_pos
WHERE d.chunk_id IS NOT NULL {keep_computed}
"""
    )


RESUME_TRANSLATION_SQL = _store_merge_sql(EXAMPLE_JOB, None, True)
TRANSLATE_FROM_CHUNK_SQL = _store_merge_sql(EXAMPLE_JOB, 2, True)
MERGE_ONLY_RUN_SQL = _store_merge_sql(EXAMPLE_JOB, None, False)
UPSERT_PUBLISHED_SQL = _store_merge_sql(EXAMPLE_JOB, None, False, with_wave=True, with_chunk=False)

GENERATE_CELLS_SQL = _example_prompts_sql(EXAMPLE_JOB) + f"""
, c AS (
  SELECT row_pos, 'problem' AS column_name, problem AS cell, _pp AS prompt FROM p
  UNION ALL SELECT row_pos, 'solution', solution, _ps FROM p)
SELECT row_pos, column_name,
       CASE WHEN length(prompt) < (SELECT max_length FROM j) THEN {dry_run_answer_sql('prompt')} END AS raw_text,
       CASE WHEN length(prompt) >= (SELECT max_length FROM j)
            THEN 'prompt has ' || length(prompt) || ' tokens; the limit of ' || (SELECT max_length FROM j) || ' leaves no room to generate'
       END AS error
FROM c WHERE cell IS NOT NULL AND cell <> ''
"""

_EXAMPLE_PROMPT_CELLS = _example_prompts_sql(EXAMPLE_JOB) + """
, c AS (
  SELECT row_pos, 'problem' AS column_name, problem AS cell, _pp AS prompt FROM p
  UNION ALL SELECT row_pos, 'solution', solution, _ps FROM p)
"""

TOKENIZE_CELLS_SQL = _EXAMPLE_PROMPT_CELLS + """
SELECT row_pos, column_name, list_transform(string_split(prompt, ''), lambda ch: unicode(ch)) AS ids, length(prompt) AS n_tokens
FROM c WHERE cell IS NOT NULL AND cell <> ''
"""

TOKEN_BUDGET_SQL = _EXAMPLE_PROMPT_CELLS + """
SELECT row_pos, column_name, length(prompt) AS prompt_tokens,
       greatest((SELECT max_length FROM j) - length(prompt), 0) AS budget,
       length(prompt) >= (SELECT max_length FROM j) AS over_budget
FROM c WHERE cell IS NOT NULL AND cell <> ''
"""

DECODE_TOKENS_SQL = _EXAMPLE_PROMPT_CELLS + """
SELECT row_pos, column_name, prompt AS text FROM c WHERE cell IS NOT NULL AND cell <> ''
"""
