"""tessera: resumable, chunked translation of text datasets on Apache Spark.

A job translates chosen string columns of one dataset split with a language
model that the caller supplies.  Rows are cut into fixed-size chunks by
position; chunks are the unit of failure and resuming.  Many chunks are
written together as one *wave* of cells, and a manifest records each chunk
attempt after its data, so an interrupted job redoes only missing chunks.

Subpackages:
  functions  Column expressions: prompt rendering, echo cut, clean-up.
  sources    Dataset readers and writers, the job tables, saved shards.
  operators  DataFrame operators: chunking, store state, raw-log analysis,
             profiling, tokenizing and model inference.
  plans      Whole jobs: fresh run, resume, merge, publish, run all jobs.
  streaming  Structured Streaming versions of the log and manifest jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
