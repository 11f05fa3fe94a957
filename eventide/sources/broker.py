"""Broker topics: Kafka reads and the record-table shape shared with stored feeds.

Records have the columns ``topic, msg_partition, msg_offset, msg_key,
msg_value, msg_time``.  ``read_kafka`` maps Spark's Kafka source onto them,
so every downstream operator runs unchanged on a live topic or a stored
copy of one.  Live records also keep their ``headers``, which hold the record
ids of published records.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def add_offsets(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add unseen, distinct offsets to sorted runs ``[start, end)``; runs that touch become one."""
    starts, ends = np.concatenate([starts, offsets]), np.concatenate([ends, offsets + 1])
    order = np.argsort(starts)
    starts, ends = starts[order], ends[order]
    apart = starts[1:] != ends[:-1]
    return starts[np.append(True, apart)[: starts.size]], ends[np.append(apart, True)[: ends.size]]


def first_deliveries(records: DataFrame) -> DataFrame:
    """Records of a stream without redelivered copies, however old a record or its copy is.

    The state of a topic partition is the runs of offsets seen so far: one run
    when all have arrived, one more per gap.  Records need a partition and an offset.
    """
    def step(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        starts, ends = (np.array(x, dtype=np.int64) for x in (state.get if state.exists else ([], [])))
        for chunk in chunks:
            chunk = chunk.drop_duplicates("msg_offset")
            offsets = chunk["msg_offset"].to_numpy()
            # An offset inside a run has more starts than ends at or below it.
            new = np.searchsorted(starts, offsets, "right") == np.searchsorted(ends, offsets, "right")
            starts, ends = add_offsets(starts, ends, offsets[new])
            yield chunk[new]
        state.update((starts.tolist(), ends.tolist()))

    return records.groupBy("topic", "msg_partition").applyInPandasWithState(
        step, records.schema, "starts array<long>, ends array<long>", "append", GroupStateTimeout.NoTimeout
    )


def topic_records(feed: DataFrame, topic: str | None = None) -> DataFrame:
    """Records of one topic (or all), each redelivered copy kept once.

    A redelivered copy repeats every column of its record, including
    partition and offset, so ``distinct`` removes exactly the copies -- as a
    hash aggregation, where a dedupe on the identity alone would have to
    sort to carry the binary payloads.  On a stream the offsets seen decide.
    """
    recs = feed.where(F.col("topic") == topic) if topic is not None else feed
    if recs.isStreaming:
        return first_deliveries(recs)
    return recs.distinct()


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str,
    streaming: bool = True,
    options: dict[str, str] | None = None,
    max_offsets_per_trigger: int | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Kafka topics from their earliest offsets, or from ``starting_offsets``, as broker records.

    A job without a checkpoint goes on where an earlier one stopped if it gets that
    one's commits (``eventide.streaming.offsets.starting_offsets``).

    Streams resume from the offsets stored in their checkpoint, so
    ``startingOffsets`` only matters on the first run.  Stateful jobs should
    bound ``max_offsets_per_trigger``: their processors sort one key's rows
    of a micro-batch.
    """
    reader = spark.readStream if streaming else spark.read
    r = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", "true")
    )
    if streaming and max_offsets_per_trigger:
        r = r.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return r.load().select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("msg_time"),
        "headers",
    )


def topic_values(records: DataFrame) -> DataFrame:
    """Record values as UTF-8 text, keys ignored."""
    return records.select("msg_partition", "msg_offset", F.col("msg_value").cast("string").alias("value"))
