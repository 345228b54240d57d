"""The job tables: job descriptions, templates, source rows and the store.

All are Parquet.  `JobTables` reads them lazily from one folder that holds
`<name>.parquet` for each table, so a query touches only what it names and
Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = (
    "job_specs",
    "prompt_templates",
    "source_rows",
    "chunk_log",
    "saved_cells",
    "raw_generations",
)

# Columns of the source tables that describe where a row comes from rather
# than what it holds.
ROW_IDENTITY = ("dataset", "config", "split")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class JobTables:
    """Lazy handles on the tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "JobTables":
        """Job tables given as DataFrames (any of TABLE_NAMES); the rest stay unread."""
        unknown = set(frames) - set(TABLE_NAMES)
        if unknown:
            raise ValueError(f"unknown tables {sorted(unknown)}")
        t = cls(spark, "")
        t.__dict__.update(frames)
        return t

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def job_specs(self) -> DataFrame:
        return self.table("job_specs")

    @cached_property
    def prompt_templates(self) -> DataFrame:
        return self.table("prompt_templates")

    @cached_property
    def source_rows(self) -> DataFrame:
        return self.table("source_rows")

    @cached_property
    def chunk_log(self) -> DataFrame:
        return self.table("chunk_log")

    @cached_property
    def saved_cells(self) -> DataFrame:
        """Cells of earlier runs; those in an unreadable file count as missing and are computed again."""
        return self.spark.read.option("ignoreCorruptFiles", "true").parquet(f"{self.root}/saved_cells.parquet")

    @cached_property
    def raw_generations(self) -> DataFrame:
        return self.table("raw_generations")


def distinct_generations(raw: DataFrame) -> DataFrame:
    """One row per gen_id: repeated deliveries of a call are identical rows."""
    return raw.dropDuplicates(["gen_id"])


def text_columns(df: DataFrame) -> list[str]:
    """String columns of a source table, leaving out the row identity."""
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name not in ROW_IDENTITY]


def unpivot_cells(df: DataFrame, keys: list[str], columns: list[str], name: str = "column_name", value: str = "cell") -> DataFrame:
    """One row per (row, column): the long form of chosen string columns."""
    if not columns:
        return df.select(*keys, F.lit(None).cast("string").alias(name), F.lit(None).cast("string").alias(value)).where(F.lit(False))
    return df.unpivot(keys, columns, name, value)
