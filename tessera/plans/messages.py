"""Translating conversations: text that sits in lists of messages."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.backends import Backend
from tessera.functions import text as T
from tessera.operators.jobs import JobSpec, chunk_of
from tessera.operators.store import Store
from tessera.operators.tokens import Tokenizer
from tessera.plans.translate import run_job
from tessera.sources.tables import JobTables

# Positions that each conversation takes in the list of all messages.
_PLACES = 1 << 24


def translate_messages(
    tables: JobTables, job: JobSpec, conversations: DataFrame, store: Store, backend: Backend, tokenizer: Tokenizer | None = None, messages: str = "messages", content: str = "content"
) -> DataFrame:
    """Add `<messages>_<language>` to conversations (row_pos and a list of structs): the list with each content translated.

    Every message becomes a row of its own, placed so that the messages of a
    chunk's conversations form one chunk.  The job therefore saves, fails and
    resumes by whole conversations like any other; its columns are ignored.
    Length, order and other fields of the lists stay.  Conversations before the
    start chunk, or in a chunk with a failed message, are left out.
    """
    place = F.when(F.col("at") < _PLACES, F.col("row_pos") * _PLACES + F.col("at")).otherwise(F.raise_error(F.lit(f"a conversation has more than {_PLACES} messages")))
    listed = conversations.select("row_pos", F.posexplode(messages).alias("at", "message"))
    identity = [F.lit(getattr(job, c)).alias(c) for c in ("dataset", "config", "split")]
    rows = listed.select(*identity, place.cast("long").alias("row_pos"), F.col("message")[content].alias(content))
    flat = replace(job, columns=(content,), chunk_size=job.chunk_size * _PLACES)
    given = JobTables.from_frames(tables.spark, job_specs=tables.job_specs, prompt_templates=tables.prompt_templates, source_rows=rows)
    if rows.isEmpty():
        done = tables.spark.createDataFrame([], "_row long, _found array<struct<at:long,text:string>>")
    else:
        # Read from the store, so the model is not called again.
        run = run_job(given, flat, store, backend, tokenizer)
        part = F.struct((F.col("row_pos") % _PLACES).alias("at"), F.col(f"`{flat.output_names()[0]}`").alias("text"))
        done = run.result.groupBy(chunk_of("row_pos", _PLACES).alias("_row")).agg(F.array_sort(F.collect_list(part)).alias("_found"))
    out = conversations.join(done, F.col("row_pos") == F.col("_row"), "left").where(chunk_of("row_pos", job.chunk_size) >= job.start_chunk)
    whole = F.coalesce(F.size("_found"), F.lit(0)) == F.greatest(F.coalesce(F.size(messages), F.lit(0)), F.lit(0))
    translated = F.transform(messages, lambda m, i: m.withField(content, F.get("_found", i)["text"]))
    return out.where(whole).select(*[F.col(f"`{c}`") for c in conversations.columns], translated.alias(T.output_name(messages, job.trg_language))).orderBy("row_pos")
