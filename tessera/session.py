"""Session settings and shared scratch space.

Jobs that materialize intermediate results write them under the folder that
the cluster names in `spark.checkpoint.dir`, which must be shared storage
that every executor and the driver can reach.  Only a local-mode session with
no such setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # An aggregate shuffles on all of its keys (after a map-side partial
    # aggregate) instead of reusing a coarser partitioning, such as by chunk:
    # a chunk padded with copies of its cells must not reach one task whole.
    "spark.sql.requireAllClusterKeysForDistribution": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Inference is not repeatable and costly: never race two copies of a task.
    "spark.speculation": "false",
    # Stream de-duplication keeps one state entry per id; RocksDB keeps it on
    # local disk of the executors instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tessera", **conf) -> SparkSession:
    """A session with the settings the jobs are tuned for."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    A local-mode session with none set gets a fresh temporary folder; a
    cluster session must name shared storage in `spark.checkpoint.dir`.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a write to `path` has finished, by the marker that it leaves last."""
    return path_exists(spark, f"{path}/_SUCCESS")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a table once under the shared checkpoint folder and read it back.

    Cuts the lineage, so later steps neither recompute it nor depend on the
    executors that made it, and gives the optimizer its true size.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark a materialized table of short rows for broadcast if it has at most `max_rows`.

    A larger one is returned as it is and joins by shuffle, where adaptive
    execution splits skewed keys.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in a local session's Python workers.

    In local mode the package is zipped once per session into the checkpoint
    folder and added with `addPyFile`, so workers import it whatever folder
    they start in.  On a cluster, ship it with `spark-submit --py-files` or
    install it on the executors; nothing is done here.
    """
    import hashlib
    import os
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED or not sc.master.startswith("local"):
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    files = []
    for dirpath, dirnames, filenames in os.walk(pkg):
        dirnames[:] = [d for d in dirnames if d != "__pycache__"]
        files += [os.path.join(dirpath, f) for f in filenames if f.endswith(".py")]
    digest = hashlib.sha256()
    for f in sorted(files):
        with open(f, "rb") as fh:
            digest.update(f.encode() + fh.read())
    root = checkpoint_root(spark)
    folder = root[len("file:"):] if root.startswith("file:") else root
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"tessera-{digest.hexdigest()[:16]}.zip")
    if not os.path.exists(path):
        tmp = path + f".{uuid.uuid4().hex}"
        with zipfile.ZipFile(tmp, "w", zipfile.ZIP_DEFLATED) as z:
            for f in sorted(files):
                z.write(f, os.path.join("tessera", os.path.relpath(f, pkg)))
        os.replace(tmp, path)
    sc.addPyFile(path)
    _SHIPPED.add(key)
