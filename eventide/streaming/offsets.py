"""Committed offsets of broker topics: where a new job goes on without the old one's checkpoint.

A stream's checkpoint belongs to its query.  When a changed job can't use it, the
table of offsets that the old job wrote as its batches finished tells the new one
where to start, so that no record is lost or read twice.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "topic string, msg_partition int, next_offset long, batch_id long"

#: Stands for the earliest record of a partition in starting offsets.
EARLIEST = -2


def create_commits(spark: SparkSession, commits: str) -> None:
    """Make the table of offsets if it is missing, so that a first job finds it empty."""
    spark.createDataFrame([], COMMIT_SCHEMA).write.mode("append").parquet(commits)


def committing(sink: Callable[[DataFrame, int], None], commits: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: ``sink``, then a commit of the offsets that the batch reached.

    Rows of the table ``commits`` are only added.  A batch that fails in the sink
    commits nothing, and one that runs again adds rows equal to its first ones.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        sink(batch, batch_id)
        reached = batch.groupBy("topic", "msg_partition").agg((F.max("msg_offset") + 1).alias("next_offset"))
        reached.withColumn("batch_id", F.lit(batch_id).cast("long")).coalesce(1).write.mode("append").parquet(commits)

    return each


def committed_offsets(spark: SparkSession, commits: str) -> DataFrame:
    """The first offset not yet read of every partition that has a commit."""
    table = spark.read.schema(COMMIT_SCHEMA).parquet(commits)
    return table.groupBy("topic", "msg_partition").agg(F.max("next_offset").alias("next_offset"))


def starting_offsets(committed: DataFrame, partitions: dict[str, int]) -> str:
    """Committed offsets as the Kafka source's ``startingOffsets``.

    The source wants every partition named; ``partitions`` gives their number per
    topic.  Those without a commit start at their earliest record.  Commits of
    other topics and partitions are left out.
    """
    starts = {topic: {str(number): EARLIEST for number in range(count)} for topic, count in partitions.items()}
    # One row per partition of the topics, as the option itself has.
    for row in committed.where(F.col("topic").isin(list(partitions))).collect():
        if str(row["msg_partition"]) in starts[row["topic"]]:
            starts[row["topic"]][str(row["msg_partition"])] = row["next_offset"]
    return json.dumps(starts, sort_keys=True)


def after_commits(records: DataFrame, committed: DataFrame) -> DataFrame:
    """Records at or beyond the committed offsets, for jobs that read a stored copy of the topics."""
    known = committed.select("topic", "msg_partition", "next_offset")
    ahead = records.join(F.broadcast(known), ["topic", "msg_partition"], "left")
    return ahead.where("next_offset is null or msg_offset >= next_offset").select(records.columns)
