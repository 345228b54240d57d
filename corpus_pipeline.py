"""Prepare a training corpus: each stage narrows the documents of the one before.

Stages take (spark, docs, tables folder) and return the documents they keep.
`run` writes each stage's result as Parquet under the shared checkpoint folder
and reads it back, so a failure repeats one stage and not those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.benchmark_leaks import without_leaks
from tessera.llm.language import keep_identified
from tessera.llm.near_duplicates import keep_one_per_class
from tessera.llm.repeated_lines import without_repeated_lines
from tessera.llm.source_mix import sampled_documents
from tessera.session import materialize


def identify_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents whose text is in a known language."""
    return keep_identified(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut lines that an earlier document has."""
    return without_repeated_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return keep_one_per_class(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    return without_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take documents by source weight; `taken` says how many words, repeats included."""
    return sampled_documents(docs)


STAGES = [
    ("language", identify_language),
    ("repeated lines", remove_repeated_lines),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
