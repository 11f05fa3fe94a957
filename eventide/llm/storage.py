"""Temporary files of jobs with several steps."""

from __future__ import annotations

import gc
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows up to which a table of one row per group is sent to every task.
FEW_ROWS = 100_000


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark deletes an action's shuffle files as soon as it is done.

    Otherwise they stay until the driver's garbage collector finds their plan
    unused, which may be long after the next steps have filled the disks.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    Spark removes them once the driver's garbage collector finds that nothing
    refers to their plan, which may otherwise happen long after the next step has
    filled the disks.
    """
    # The listeners still hold the plan for a moment, and the files go in the background.
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.7)


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str] | str, how: str = "inner") -> DataFrame:
    """Join rows to a stored table with one small row per group.

    Up to ``FEW_ROWS`` groups are broadcast, so that a group with a large share of
    the rows is not gathered anywhere; more groups are joined by a shuffle.
    """
    return rows.join(F.broadcast(groups) if groups.count() <= FEW_ROWS else groups, keys, how)
