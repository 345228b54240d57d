"""Going on from chunks that another tool has saved as folders of Arrow files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.backends import Backend
from tessera.operators.jobs import JobSpec, template_body
from tessera.operators.store import Store
from tessera.operators.tokens import Tokenizer
from tessera.plans.translate import JobRun, job_frame, job_hashes, job_state, run_job, save_wave
from tessera.session import materialize
from tessera.sources.saved import read_chunk_columns
from tessera.sources.tables import JobTables


def take_over_chunks(tables: JobTables, job: JobSpec, store: Store, folder: str) -> DataFrame:
    """Save the chunks of a chunk folder as a wave of the store; returns what was recorded.

    A chunk's number comes from its folder's name, and its rows follow each
    other in the split from number * chunk size on.  Chunks that cannot be read
    are recorded as failed with their error, and computed by the next run.
    Those that the store already has are left alone.
    """
    spark = tables.spark
    outputs = dict(zip(job.output_names(), job.columns, strict=True))
    found = read_chunk_columns(spark, folder, outputs)
    done = job_state(tables, store, job).done_chunks().select("chunk_id")
    found = materialize(found.join(done, "chunk_id", "left_anti"), "foreign-chunks")
    wave = store.next_wave(job.job_key)
    named = [F.lit(job.job_key).alias("job_key"), F.lit(wave).cast("long").alias("wave"), "chunk_id"]
    cells = found.where("error is null").select(
        *named, (F.col("chunk_id") * job.chunk_size + F.col("place")).alias("row_pos"), "column_name", "value", F.localtimestamp().alias("saved_at")
    )
    failed = found.where("error is not null").select(*named, F.lit(0).cast("long").alias("n_rows"), F.lit("failed").alias("status"), "error")
    failed = failed.select("job_key", "chunk_id", "wave", "n_rows", "status", "error")
    waves = spark.createDataFrame([(job.job_key, wave)], "job_key string, wave long")
    return save_wave(store, cells, waves, failed, job_hashes(job_frame(spark, job, template_body(tables, job.template_id))))


def resume_chunk_folder(tables: JobTables, job: JobSpec, store: Store, folder: str, backend: Backend, tokenizer: Tokenizer | None = None) -> tuple[JobRun, DataFrame]:
    """Take over a half-finished chunk folder, then run the job: the run, and what the takeover recorded."""
    taken = take_over_chunks(tables, job, store, folder)
    return run_job(tables, job, store, backend, tokenizer), taken
