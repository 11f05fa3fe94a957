"""Session settings the operators rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings whose defaults would change results.

    Time columns are interpreted in UTC, and adaptive execution stays on so
    shuffles coalesce and skewed joins split at run time.  Streaming state uses
    RocksDB so large keyed state spills to local disk instead of the heap.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        conf.set(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    ``spark.checkpoint.dir`` is read from the session.  Where it is unset, a
    local session gets a fresh temporary folder, registered so that every later
    call agrees; a cluster's executors would not share one, so that is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="eventide-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unique path under the checkpoint root for one job's files."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Location of one parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from the files.

    For an expensive input read several times (parsing, deduplication), the
    later passes read the written files instead of recomputing it, and a lost
    executor costs a re-read, not a recomputation of the whole lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
