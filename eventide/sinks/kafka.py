"""Broker sinks: keyed or value-only JSON records.

Spark's Kafka sink is at-least-once.  Every record carries a stable id in a
header so consumers can drop redelivered copies
(``dropDuplicatesWithinWatermark`` on the id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def records(df: DataFrame, value: Column, key: Column | None = None, record_id: Column | None = None) -> DataFrame:
    """``key``/``value`` as UTF-8 bytes, plus a ``headers`` array with the record id."""
    cols = [F.encode(value, "UTF-8").alias("value")]
    if key is not None:
        cols.insert(0, F.encode(key, "UTF-8").alias("key"))
    if record_id is not None:
        header = F.struct(F.lit("id").alias("key"), F.encode(record_id.cast("string"), "UTF-8").alias("value"))
        cols.append(F.array(header).alias("headers"))
    return df.select(*cols)


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str | None = None,
                options: dict[str, str] | None = None):
    """Write ``key``/``value`` records to a topic, as a batch or as a stream (returns the query)."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, **(options or {})}
    mode = opts.pop("outputMode", "append")
    if df.isStreaming:
        w = df.writeStream.format("kafka").outputMode(mode).options(**opts)
        if checkpoint:
            w = w.option("checkpointLocation", checkpoint)
        return w.start()
    df.write.format("kafka").options(**opts).save()
    return None


def drop_redelivered(records: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Reader side of at-least-once publishing: keep each record id once.

    The id is read from the ``id`` header.  A stream remembers ids for ``delay``
    after their arrival, which bounds the state; as the clock is that of arrival,
    old records are never late.
    """
    rid = F.try_element_at(F.filter(F.col("headers"), lambda h: h["key"] == "id"), F.lit(1))["value"]
    with_id = records.withColumn("record_id", F.decode(rid, "UTF-8"))
    if records.isStreaming:
        arrived = with_id.withColumn("arrived", F.current_timestamp()).withWatermark("arrived", delay)
        return arrived.dropDuplicatesWithinWatermark(["record_id"]).drop("arrived")
    return with_id.dropDuplicates(["record_id"])
