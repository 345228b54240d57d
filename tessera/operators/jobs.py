"""Job descriptions: loading, validation and the rows a job works on.

A job description names a dataset split, the string columns to translate,
the languages, a prompt template and the chunk size.  The job tables are
small configuration tables (one row per job or template); the data tables
they refer to are large, so every check here is a join or an aggregate on
the executors, and only a single job's own description is brought to the
driver when one job is run.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.functions import text as T
from tessera.session import broadcast_small, materialize
from tessera.sources.tables import JobTables

# Validation rules in the order they are checked; a job gets the first it fails.
VALIDATION_RULES = (
    "unknown_split",
    "unknown_column",
    "non_string_column",
    "bad_chunk_size",
    "bad_start",
    "unknown_template",
    "name_clash",
)


class JobError(ValueError):
    """A job description that cannot run as described."""


@dataclass(frozen=True)
class JobSpec:
    job_key: str
    dataset: str
    config: str
    split: str
    columns: tuple[str, ...]
    src_language: str
    trg_language: str
    chunk_size: int
    start_chunk: int = 0
    max_length: int = 8000
    batch_size: int = 1
    model_id: str | None = None
    quantization: str | None = None
    compat: bool = False
    template_id: str | None = None
    publish_to: str | None = None
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @classmethod
    def from_row(cls, row) -> "JobSpec":
        d = row.asDict()
        return cls(
            job_key=d["job_key"],
            dataset=d["dataset"],
            config=d["config"],
            split=d["split"],
            columns=tuple(d.get("columns") or ()),
            src_language=d["src_language"],
            trg_language=d["trg_language"],
            chunk_size=int(d["chunk_size"]),
            start_chunk=int(d.get("start_chunk") or 0),
            max_length=int(d.get("max_length") or 8000),
            batch_size=int(d.get("batch_size") or 1),
            model_id=d.get("model_id"),
            quantization=d.get("quantization"),
            compat=bool(d.get("compat")),
            template_id=d.get("template_id"),
            publish_to=d.get("publish_to"),
        )

    def output_names(self) -> list[str]:
        return [T.output_name(c, self.trg_language) for c in self.columns]

    def with_start(self, start_chunk: int) -> "JobSpec":
        return JobSpec(**{**self.__dict__, "start_chunk": int(start_chunk)})


def load_job(tables: JobTables, job_key: str) -> JobSpec:
    rows = tables.job_specs.where(F.col("job_key") == job_key).collect()
    if not rows:
        raise JobError(f"unknown job {job_key!r}")
    if len(rows) > 1:
        raise JobError(f"job {job_key!r} is described twice")
    return JobSpec.from_row(rows[0])


def template_body(tables: JobTables, template_id: str | None) -> str:
    if template_id is None:
        raise JobError("job names no template")
    rows = tables.prompt_templates.where(F.col("template_id") == template_id).select("body").collect()
    if not rows:
        raise JobError(f"unknown template {template_id!r}")
    return rows[0]["body"]


def split_filter(job: JobSpec):
    return (F.col("dataset") == job.dataset) & (F.col("config") == job.config) & (F.col("split") == job.split)


def split_rows(source_rows: DataFrame, job: JobSpec) -> DataFrame:
    """The rows of the job's split; the filter reaches the Parquet scan."""
    return source_rows.where(split_filter(job))


def chunk_of(row_pos, chunk_size) -> Column:
    """Chunk of a position: position div chunk size."""
    rp = F.col(row_pos) if isinstance(row_pos, str) else row_pos
    cs = F.lit(chunk_size) if isinstance(chunk_size, int) else chunk_size
    return F.call_function("div", rp.cast("long"), cs.cast("long"))


def validation(tables: JobTables, job: JobSpec | None = None) -> DataFrame:
    """Every job description with `valid` and the first rule it fails.

    Given one job, only that job and the rows of its own split are read.
    """
    src = tables.source_rows
    jobs = tables.job_specs
    if job is not None:
        jobs = job_row(tables.spark, job)
        src = split_rows(src, job)
    fields = src.schema.fields
    all_cols = [f.name for f in fields]
    string_cols = [f.name for f in fields if isinstance(f.dataType, StringType)]
    lower_cols = F.array(*[F.lit(c.lower()) for c in all_cols])

    if job is None:
        splits = src.select("dataset", "config", "split").distinct()
    else:
        # One job: whether its split has a row at all, without scanning it whole.
        found = not src.select("row_pos").isEmpty()
        splits = tables.spark.createDataFrame(
            [(job.dataset, job.config, job.split)] if found else [], "dataset string, config string, split string"
        )
    splits = splits.withColumn("_split_found", F.lit(True))
    templates = tables.prompt_templates.select("template_id").distinct().withColumn("_template_found", F.lit(True))

    # Both lookups are tiny after aggregation; adaptive execution picks a
    # broadcast from their measured size.
    j = jobs.join(splits, ["dataset", "config", "split"], "left").join(templates, ["template_id"], "left")
    cols = F.coalesce(F.col("columns"), F.array().cast("array<string>"))
    outputs = F.transform(cols, lambda c: F.lower(F.concat(c, F.lit("_"), F.col("trg_language"))))
    unknown_column = F.exists(cols, lambda c: c.isNull() | ~F.array_contains(F.array(*[F.lit(c2) for c2 in all_cols]), c))
    non_string = F.exists(cols, lambda c: ~F.array_contains(F.array(*[F.lit(c2) for c2 in string_cols]), c))
    clash = (F.size(F.array_distinct(outputs)) < F.size(outputs)) | F.arrays_overlap(outputs, lower_cols)
    reason = (
        F.when(F.col("_split_found").isNull(), "unknown_split")
        .when(unknown_column, "unknown_column")
        .when(non_string, "non_string_column")
        .when(F.col("chunk_size").isNull() | (F.col("chunk_size") < 1), "bad_chunk_size")
        .when(F.col("start_chunk").isNull() | (F.col("start_chunk") < 0), "bad_start")
        .when(F.col("template_id").isNull() | F.col("_template_found").isNull(), "unknown_template")
        .when(F.coalesce(clash, F.lit(False)), "name_clash")
    )
    return j.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop(
        "_split_found", "_template_found"
    )


def job_row(spark, job: JobSpec) -> DataFrame:
    """A one-row table of the description fields that validation reads."""
    return spark.createDataFrame(
        [(job.job_key, job.dataset, job.config, job.split, list(job.columns), job.trg_language, job.chunk_size, job.start_chunk, job.template_id)],
        "job_key string, dataset string, config string, split string, columns array<string>, trg_language string, "
        "chunk_size long, start_chunk long, template_id string",
    )


def validate_job_specs(tables: JobTables) -> DataFrame:
    return validation(tables).select("job_key", "valid", "reason")


def valid_jobs(tables: JobTables) -> DataFrame:
    """Job descriptions that pass validation, with their template body.

    Validated once and written, so that joins with the source rows can
    broadcast them: a shuffle by split would put each split in one task.
    """
    v = validation(tables).where("valid").drop("valid", "reason")
    v = v.join(tables.prompt_templates.select("template_id", "body"), "template_id", "left")
    return broadcast_small(materialize(v, "valid-jobs"), 10_000)


def check_job(tables: JobTables, job: JobSpec) -> None:
    """Raise if the job fails a validation rule, before any data work."""
    rows = validation(tables, job).select("reason").collect()
    if rows and rows[0]["reason"] is not None:
        raise JobError(f"job {job.job_key} is invalid: {rows[0]['reason']}")


def job_columns(jobs: DataFrame) -> DataFrame:
    """One row per (job, listed column), with the job's column count."""
    return jobs.select(
        "job_key",
        F.size(F.array_distinct("columns")).alias("n_columns"),
        F.explode_outer("columns").alias("column_name"),
    )


def duplicate_job_specs(tables: JobTables) -> DataFrame:
    """Jobs that describe the same work under different keys."""
    keys = ["dataset", "config", "split", "columns", "src_language", "trg_language", "template_id", "max_length", "chunk_size", "compat"]
    # Partitioning by the description groups null values together, as the
    # rule asks; the table holds one row per job, so a window over it is cheap.
    w = Window.partitionBy(*keys)
    return (
        tables.job_specs.select(
            "job_key",
            F.min("job_key").over(w).alias("group_key"),
            F.count("*").over(w).cast("long").alias("group_size"),
        )
        .where("group_size >= 2")
    )


# ---- Equivalent SQL (DuckDB, tables as views) -------------------------------------
# Column facts come from the source table's schema; `{columns}` and
# `{string_columns}` are filled with its column names.

VALIDATE_JOB_SPECS_TEMPLATE = """
WITH splits AS (SELECT DISTINCT dataset, config, split FROM source_rows),
r AS (
  SELECT j.*,
    CASE
      WHEN NOT EXISTS (SELECT 1 FROM splits s WHERE s.dataset = j.dataset AND s.config = j.config AND s.split = j.split) THEN 'unknown_split'
      WHEN len(list_filter(coalesce(j.columns, []), lambda c: c IS NULL OR NOT list_contains({columns}, c))) > 0 THEN 'unknown_column'
      WHEN len(list_filter(coalesce(j.columns, []), lambda c: NOT list_contains({string_columns}, c))) > 0 THEN 'non_string_column'
      WHEN j.chunk_size IS NULL OR j.chunk_size < 1 THEN 'bad_chunk_size'
      WHEN j.start_chunk IS NULL OR j.start_chunk < 0 THEN 'bad_start'
      WHEN j.template_id IS NULL OR j.template_id NOT IN (SELECT template_id FROM prompt_templates) THEN 'unknown_template'
      WHEN len(list_distinct(list_transform(coalesce(j.columns, []), lambda c: lower(c || '_' || j.trg_language))))
             < len(coalesce(j.columns, []))
        OR len(list_intersect(list_transform(coalesce(j.columns, []), lambda c: lower(c || '_' || j.trg_language)),
                              list_transform({columns}, lambda c: lower(c)))) > 0 THEN 'name_clash'
    END AS reason
  FROM job_specs j)
"""


def validate_job_specs_sql(columns: list[str], string_columns: list[str]) -> str:
    def lst(xs):
        return "[" + ", ".join(T.sql_string(x) for x in xs) + "]"

    return VALIDATE_JOB_SPECS_TEMPLATE.replace("{columns}", lst(columns)).replace("{string_columns}", lst(string_columns))


# Columns and string columns of the job tables' `source_rows`.
SOURCE_ROW_COLUMNS = ["dataset", "config", "split", "row_pos", "problem", "solution", "hint", "difficulty", "origin", "tags", "meta", "added_at"]
SOURCE_ROW_STRING_COLUMNS = ["dataset", "config", "split", "problem", "solution", "hint", "origin"]

VALIDATE_JOB_SPECS_SQL = validate_job_specs_sql(SOURCE_ROW_COLUMNS, SOURCE_ROW_STRING_COLUMNS) + """
SELECT job_key, reason IS NULL AS valid, reason FROM r
"""

# Valid jobs with their template body, for queries over runnable jobs.
VALID_JOBS_CTE = validate_job_specs_sql(SOURCE_ROW_COLUMNS, SOURCE_ROW_STRING_COLUMNS) + """
, valid_jobs AS (SELECT r.*, t.body FROM r LEFT JOIN prompt_templates t USING (template_id) WHERE r.reason IS NULL)
"""

DUPLICATE_JOB_SPECS_SQL = """
SELECT job_key,
  min(job_key) OVER w AS group_key, count(*) OVER w AS group_size
FROM job_specs
WINDOW w AS (PARTITION BY dataset, config, split, columns, src_language, trg_language, template_id, max_length, chunk_size, compat)
QUALIFY count(*) OVER w >= 2
"""
