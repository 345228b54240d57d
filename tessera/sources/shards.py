"""Reader for datasets saved as Arrow IPC stream shards (`*.arrow` files).

This is the legacy on-disk format of saved datasets and chunks (written by
a common Python dataset library).  The reader is a Python data source: the
driver lists the shards (one input partition each) and the executors stream
record batches straight out of each file, so no shard passes through the
driver.  Unreadable shards can be skipped with `ignoreCorruptFiles`, which
mirrors the legacy merge that warned and went on.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition


def filesystem(path: str):
    import pyarrow.fs as pafs

    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)


def _list_shards(path: str) -> list[str]:
    import pyarrow.fs as pafs

    fs, base = filesystem(path)
    infos = fs.get_file_info(pafs.FileSelector(base, recursive=True))
    return sorted(i.path for i in infos if i.type == pafs.FileType.File and i.path.endswith(".arrow"))


def _open(path: str, shard: str):
    import pyarrow as pa

    fs, _ = filesystem(path)
    return pa.ipc.open_stream(fs.open_input_stream(shard))


class _Shard(InputPartition):
    def __init__(self, shard: str):
        super().__init__(shard)
        self.shard = shard


class _ShardReader(DataSourceReader):
    def __init__(self, path: str, ignore_corrupt: bool):
        self.path = path
        self.ignore_corrupt = ignore_corrupt

    def partitions(self):
        return [_Shard(s) for s in _list_shards(self.path)]

    def read(self, partition):
        if self.ignore_corrupt and not self._readable(partition.shard):
            return
        yield from _open(self.path, partition.shard)

    def _readable(self, shard: str) -> bool:
        """Read a shard to its end once, so that a broken one is left out whole."""
        try:
            for _ in _open(self.path, shard):
                pass
        except (OSError, ValueError) as e:
            warnings.warn(f"left out the unreadable shard {shard}: {e}", stacklevel=2)
            return False
        return True


class ArrowShardSource(DataSource):
    """`spark.read.format("arrow_shards").load(path)`; the schema comes from the first shard."""

    @classmethod
    def name(cls):
        return "arrow_shards"

    def schema(self):
        from pyspark.sql.pandas.types import from_arrow_schema

        path = self.options["path"]
        shards = _list_shards(path)
        if not shards:
            raise FileNotFoundError(f"no .arrow shards under {path}")
        return from_arrow_schema(_open(path, shards[0]).schema)

    def reader(self, schema):
        ignore = str(self.options.get("ignoreCorruptFiles", "false")).lower() == "true"
        return _ShardReader(self.options["path"], ignore)


def read_saved_shards(spark: SparkSession, path: str, ignore_corrupt: bool = False) -> DataFrame:
    from tessera.session import ship_package

    ship_package(spark)
    spark.dataSource.register(ArrowShardSource)
    return spark.read.format("arrow_shards").option("ignoreCorruptFiles", str(ignore_corrupt).lower()).load(path)
