"""Datasets and chunks saved to disk as folders of Arrow stream files.

A saved dataset has one folder per split with files `data-<i>-of-<n>.arrow`,
and `dataset_dict.json` beside them that lists the splits.  A chunk folder has
one such folder per finished chunk, `chunk_<number>`.  The driver only lists
files; executors read them, whole files at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.session import shuffle_partitions, ship_package
from tessera.sources.datasets import DatasetError
from tessera.sources.shards import filesystem

_FILE = re.compile(r"^data-(\d+)-of-(\d+)\.arrow$")
_CHUNK = re.compile(r"chunk_(\d+)$")


def _names(root: str, path: str) -> list[str]:
    import pyarrow.fs as pafs

    fs, base = filesystem(root)
    return sorted(i.base_name for i in fs.get_file_info(pafs.FileSelector(f"{base}{path}")))


def _open(root: str, path: str) -> pa.ipc.RecordBatchStreamReader:
    fs, base = filesystem(root)
    return pa.ipc.open_stream(fs.open_input_stream(f"{base}{path}"))


def listed_splits(root: str) -> list[str]:
    """The splits that a saved dataset lists."""
    fs, base = filesystem(root)
    try:
        with fs.open_input_stream(f"{base}/dataset_dict.json") as file:
            return json.loads(file.read())["splits"]
    except FileNotFoundError as e:
        raise DatasetError(f"no saved dataset at {root}") from e


def _split_files(root: str, split: str) -> list[str]:
    """The files of a split in number order; a missing one is an error."""
    try:
        found = {int(m[1]): (name, int(m[2])) for name in _names(root, f"/{split}") if (m := _FILE.match(name))}
    except FileNotFoundError as e:
        raise DatasetError(f"split {split!r} of {root} has no folder") from e
    expected = max((n for _, n in found.values()), default=1)
    if missing := set(range(expected)) - set(found):
        raise DatasetError(f"split {split!r} of {root} lacks {len(missing)} of {expected} files")
    return [f"/{split}/{found[i][0]}" for i in sorted(found)]


def _spread(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of files, a few for each task."""
    df = spark.createDataFrame(rows, schema)
    return df.repartition(max(1, min(len(rows), 8 * shuffle_partitions(spark))), df.columns[0])


def read_saved_dataset(spark: SparkSession, root: str, split: str | None = None) -> DataFrame:
    """Every row of a saved dataset, or of one split, with `split` and `position`, its place in the split.

    Only the files of the chosen splits are opened.  They are read once to count
    their rows, which fails on a broken file before any row is returned.  An
    unknown split or a missing file fails at once.
    """
    ship_package(spark)
    splits = listed_splits(root)
    if split is not None:
        if split not in splits:
            raise DatasetError(f"unknown split {split!r}; {root} has {splits}")
        splits = [split]
    files = [(path, s) for s in splits for path in _split_files(root, s)]
    if not files:
        raise DatasetError(f"{root} lists no split")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array([sum(len(b) for b in _open(root, p)) for p in paths], pa.int64())], ["path", "n"])

    # One row per file.
    sizes = dict(_spread(spark, files, "path string, split string").select("path").mapInArrow(count, "path string, n long").collect())
    starts, at = [], dict.fromkeys(splits, 0)
    for path, s in files:
        starts.append((path, s, at[s]))
        at[s] += sizes[path]

    from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

    fields = from_arrow_schema(_open(root, files[0][0]).schema, prefer_timestamp_ntz=True).fields
    if clash := {"split", "position"} & {f.name.lower() for f in fields}:
        raise DatasetError(f"saved columns {sorted(clash)} clash with those that say where a row lies")
    schema = StructType([StructField("split", StringType(), False), StructField("position", LongType(), False), *fields])
    columns = to_arrow_schema(StructType(fields))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, s, position in zip(*[batch.column(c).to_pylist() for c in ("path", "split", "start")], strict=True):
                for rows in _open(root, path):
                    rows = rows.select(columns.names).cast(columns)
                    places = pa.array(range(position, position + len(rows)), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array([s] * len(rows), pa.string()), places, *rows.columns], ["split", "position", *columns.names])
                    position += len(rows)

    return _spread(spark, starts, "path string, split string, start long").mapInArrow(read, schema)


def chunk_folders(root: str) -> list[tuple[int, str]]:
    """(number, name) of the chunk folders under `root`, in number order."""
    return sorted((int(m[1]), name) for name in _names(root, "") if (m := _CHUNK.search(name)))


def read_chunk_columns(spark: SparkSession, root: str, columns: dict[str, str]) -> DataFrame:
    """Saved columns of all chunk folders in long form: chunk_id, place, column_name, value, error.

    `columns` maps saved columns to the names they are returned under.  `place`
    is the row's place in its chunk.  A chunk that cannot be read whole, or
    lacks a column, gives a single row with its error instead.
    """
    ship_package(spark)
    schema = "chunk_id long, place long, column_name string, value string, error string"
    folders = chunk_folders(root)
    if not folders:
        return spark.createDataFrame([], schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["chunk_id", "place", "column_name", "value", "error"]
        for batch in batches:
            for number, folder in zip(batch.column("number").to_pylist(), batch.column("name").to_pylist(), strict=True):
                try:
                    files = [f for f in _names(root, f"/{folder}") if f.endswith(".arrow")]
                    if not files:
                        raise FileNotFoundError("no .arrow file")
                    # Chunks are small; each is read whole before any of its rows counts.
                    table = pa.concat_tables([_open(root, f"/{folder}/{f}").read_all() for f in files]).select(list(columns))
                except (OSError, ValueError, KeyError) as e:
                    yield pa.RecordBatch.from_pylist([{"chunk_id": number, "error": f"{folder}: {type(e).__name__}: {e}"}], _LONG)
                    continue
                n = len(table)
                for saved, name in columns.items():
                    value = pa.concat_arrays(table[saved].cast(pa.string()).chunks) if n else pa.array([], pa.string())
                    fixed = pa.array([number] * n, pa.int64()), pa.array(range(n), pa.int64()), pa.array([name] * n, pa.string())
                    yield pa.RecordBatch.from_arrays([*fixed, value, pa.nulls(n, pa.string())], names)

    return _spread(spark, folders, "number long, name string").mapInArrow(read, schema)


_LONG = pa.schema([("chunk_id", pa.int64()), ("place", pa.int64()), ("column_name", pa.string()), ("value", pa.string()), ("error", pa.string())])
