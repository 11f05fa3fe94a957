"""Several outputs from one pass: each route of a routed frame to its own writer."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_partitioned_routes(df: DataFrame, path: str, route: str = "route", fmt: str = "parquet") -> None:
    """All routes in one pass: one folder per route value (``route=<name>``), no caching."""
    df.write.mode("append").partitionBy(route).format(fmt).save(path)


def write_routes(df: DataFrame, writers: dict[str, Callable[[DataFrame], None]], route: str = "route") -> None:
    """Write each route's rows with its own writer (different sinks per route).

    The input is persisted so it is computed once for all writers; for
    routes that share one file sink, ``write_partitioned_routes`` needs no
    cache.
    """
    df.persist()
    try:
        for name, write in writers.items():
            write(df.where(F.col(route) == name).drop(route))
    finally:
        df.unpersist()


def stream_routes(df: DataFrame, writers: dict[str, Callable[[DataFrame], None]], checkpoint: str,
                  route: str = "route"):
    """The same inside one ``foreachBatch``, so a stream is read once for all routes."""
    return (
        df.writeStream.foreachBatch(lambda batch, _id: write_routes(batch, writers, route))
        .option("checkpointLocation", checkpoint)
        .start()
    )
