"""Translation memory: finished translations by exact text, for new releases of a dataset.

A release changes a few rows, moves others and leaves most texts as they were.
Texts are compared exactly; those the memory has are not sent to the model again,
in whatever row they now stand.  The others are sent once each, however often
they occur, and join the memory for the next release.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from tessera.backends import Backend
from tessera.functions import text as T
from tessera.operators.jobs import JobSpec, check_job, split_rows, template_body
from tessera.operators.tokens import Tokenizer
from tessera.plans.translate import JOB_COLUMNS, job_frame, translate_columns
from tessera.sources.tables import JobTables

ENTRIES = StructType([StructField(c, StringType()) for c in ("made_under", "column_name", "text", "value")])
# What the translation of a text does not depend on.
_FREE_FIELDS = ("job_key", "dataset", "config", "split", "columns", "chunk_size", "start_chunk", "batch_size")


class TranslationMemory:
    """Finished translations under a folder, each with the description it was made under."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def entries(self, made_under: str) -> DataFrame:
        """column_name, text and value, each text once per column."""
        try:
            rows = self.spark.read.schema(ENTRIES).parquet(f"{self.root}/entries")
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e):
                raise
            rows = self.spark.createDataFrame([], ENTRIES)
        rows = rows.where(F.col("made_under") == made_under)
        # Of different translations of a text the smallest counts, so that reruns agree.
        return rows.groupBy("column_name", "text").agg(F.min("value").alias("value"))

    def add(self, rows: DataFrame, made_under: str) -> None:
        """Append translations (column_name, text, value); those without text or value are left out."""
        rows = rows.where(T.needs_model(F.col("text")) & F.col("value").isNotNull())
        rows.select(F.lit(made_under).alias("made_under"), "column_name", "text", "value").write.mode("append").parquet(f"{self.root}/entries")


def made_under(tables: JobTables, job: JobSpec) -> str:
    """A hash of what the translation of a text depends on: languages, prompt, model and limits."""
    described = job_frame(tables.spark, job, template_body(tables, job.template_id))
    fields = F.struct(*[c for c in JOB_COLUMNS if c not in _FREE_FIELDS])
    return described.select(F.sha2(F.to_json(fields, {"ignoreNullFields": "false"}), 256)).first()[0]


def _cells(rows: DataFrame, columns: list[str], name: str) -> DataFrame:
    return rows.unpivot(["row_pos"], columns, "column_name", name)


def remember(tables: JobTables, job: JobSpec, translated: DataFrame, memory: TranslationMemory) -> None:
    """Add a job's merged translation, with its source columns, to the memory."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("text"), F.col(f"`{o}`").alias("value")) for c, o in zip(job.columns, job.output_names(), strict=True)]))
    memory.add(translated.select(pairs.alias("p")).select("p.*"), made_under(tables, job))


def translate_release(tables: JobTables, job: JobSpec, memory: TranslationMemory, backend: Backend, tokenizer: Tokenizer | None = None) -> DataFrame:
    """All rows of the job's split with their outputs, sending only texts that the memory lacks.

    The row order is that of the split.  Null and empty cells stay as they are.
    The output of a cell whose model call failed is null; it is not remembered,
    so the next run tries it again.
    """
    spark = tables.spark
    check_job(tables, job)
    rows, columns = split_rows(tables.source_rows, job), list(dict.fromkeys(job.columns))
    if not columns:
        return rows.orderBy("row_pos")
    key = made_under(tables, job)
    cells = _cells(rows.select("row_pos", *columns), columns, "text").where(T.needs_model(F.col("text")))
    # Copies of a text collapse before the shuffle.
    new = cells.groupBy("column_name", "text").agg(F.count("*").alias("uses")).join(memory.entries(key), ["column_name", "text"], "left_anti")
    one = JobSpec(**{**job.__dict__, "columns": ("text",)})
    sent = translate_columns(new, one, template_body(tables, job.template_id), backend, tokenizer)
    # The one action that calls the model; the result is read back from the memory.
    memory.add(sent.withColumn("value", F.col(f"`{one.output_names()[0]}`")), key)
    found = cells.join(memory.entries(key), ["column_name", "text"])
    outputs = [F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(f"_out_{i}") for i, c in enumerate(columns)]
    wide = found.groupBy("row_pos").agg(*outputs)
    at = {c: i for i, c in enumerate(columns)}
    outs = [
        F.when(F.length(F.col(f"`{c}`")) == 0, F.lit("")).otherwise(F.col(f"_out_{at[c]}")).alias(o)
        for c, o in zip(job.columns, job.output_names(), strict=True)
    ]
    return rows.join(wide, "row_pos", "left").select(*[F.col(f"`{c}`") for c in rows.columns], *outs).orderBy("row_pos")
