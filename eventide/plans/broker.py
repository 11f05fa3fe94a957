"""Broker feed queries: replay dedupe, topic reads, parsing, and the two click pipelines.

A broker record is identified by (topic, partition, offset); a redelivered
copy repeats every column and counts once.  The feed is read as a table of
records here; ``eventide.sources.broker`` reads the same shape from Kafka.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.json import click_json
from eventide.functions.time import micros
from eventide.operators import parsing as P
from eventide.operators.scan import Measure, running
from eventide.operators.windows import assign_tumbling
from eventide.session import cut_lineage, fresh_path, table_path
from eventide.sources.broker import topic_records
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.offsets import after_commits, committed_offsets, committing, create_commits

CLICKS_JSON = "web.clicks.json"
CLICKS_CSV = "web.clicks.csv"
LEVELS_CSV = "plant.levels.csv"
ORDERS_CSV = "shop.orders.csv"
DETAILS_CSV = "shop.details.csv"


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_messages")


def replay_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every broker record once, all columns unchanged."""
    return topic_records(_feed(spark, data_dir))


REPLAY_DEDUPE_SQL = """
SELECT DISTINCT topic, msg_partition, msg_offset, msg_key, msg_value, msg_time FROM feed_messages
"""


def read_topic_values(spark: SparkSession, data_dir: str, topic: str = CLICKS_JSON) -> DataFrame:
    """One topic from its earliest offset: values as UTF-8 text, keys ignored."""
    recs = topic_records(_feed(spark, data_dir), topic)
    return recs.select("msg_partition", "msg_offset", F.col("msg_value").cast("string").alias("value"))


READ_TOPIC_VALUES_SQL = """
SELECT DISTINCT msg_partition, msg_offset, decode(msg_value) AS value
FROM feed_messages WHERE topic = 'web.clicks.json'
"""

CLICK_FIELDS = [("user", P.TEXT), ("url", P.TEXT), ("ts", P.LONG)]
SENSOR_FIELDS = [("id", P.TEXT), ("vc", P.INT), ("ts", P.LONG)]
ORDER_FIELDS = [("order_id", P.TEXT), ("ts", P.LONG)]
DETAIL_FIELDS = [("detail_id", P.TEXT), ("order_id", P.TEXT), ("ts", P.LONG)]


def parse_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-separated click lines as typed clicks; bad lines carry an error."""
    recs = topic_records(_feed(spark, data_dir), CLICKS_CSV)
    return P.parse_delimited(recs, "msg_value", CLICK_FIELDS).select(
        "msg_partition", "msg_offset", "user", "url", "ts", "error"
    )


def parse_sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-separated sensor readings as typed rows; bad lines carry an error."""
    recs = topic_records(_feed(spark, data_dir), LEVELS_CSV)
    return P.parse_delimited(recs, "msg_value", SENSOR_FIELDS).select(
        "msg_partition", "msg_offset", "id", "vc", "ts", "error"
    )


def parse_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines and detail lines as typed rows; bad lines carry an error."""
    feed = _feed(spark, data_dir)
    orders = P.parse_delimited(topic_records(feed, ORDERS_CSV), "msg_value", ORDER_FIELDS).select(
        "topic", "msg_partition", "msg_offset", "order_id", F.lit(None).cast("string").alias("detail_id"),
        "ts", "error",
    )
    details = P.parse_delimited(topic_records(feed, DETAILS_CSV), "msg_value", DETAIL_FIELDS).select(
        "topic", "msg_partition", "msg_offset", "order_id", "detail_id", "ts", "error"
    )
    return orders.unionByName(details)


def decode_click_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON click messages as typed clicks; records that do not decode carry an error."""
    recs = topic_records(_feed(spark, data_dir), CLICKS_JSON)
    return P.decode_json_clicks(recs, "msg_value").select(
        "msg_partition", "msg_offset", "user", "url", "ts", "error"
    )


def url_counts_from_json(records: DataFrame) -> DataFrame:
    """Accepted JSON click records counted per URL (null URL is one URL)."""
    return (
        P.json_url(records, "msg_value")
        .where("accepted")
        .groupBy("url")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def broker_url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per URL from the JSON topic; the last published count of each URL."""
    recs = topic_records(_feed(spark, data_dir), CLICKS_JSON)
    return url_counts_from_json(recs)


def user_windows_dropping_late(clicks: DataFrame, order: list, size_ms: int) -> DataFrame:
    """Clicks per user per window, dropping a click once an earlier one passed its window end.

    ``order`` is the delivery order; its first column must be numeric.
    """
    w = assign_tumbling(clicks, "ts", size_ms)
    m = running(w, [], order, [Measure("_m", "max", "ts", inclusive=False)])
    kept = m.where(F.col("_m").isNull() | (F.col("_m") < F.col("window_end")))
    return kept.groupBy("user", "window_start", "window_end").agg(F.count(F.lit(1)).alias("count"))


def broker_user_window_counts(spark: SparkSession, data_dir: str, size_ms: int = 10000) -> DataFrame:
    """Comma-separated clicks from the broker counted per user per window, late ones dropped."""
    recs = topic_records(_feed(spark, data_dir), CLICKS_CSV)
    parsed = P.parse_delimited(recs, "msg_value", CLICK_FIELDS).where(F.col("error").isNull())
    # The parsed clicks feed three passes of the delivery-order scan.
    clicks = cut_lineage(parsed.select(
        micros("msg_time").alias("_t"), "msg_partition", "msg_offset", "user", "ts"
    ))
    return user_windows_dropping_late(clicks, ["_t", "msg_partition", "msg_offset"], size_ms).select(
        "user", "window_start", "window_end", "count"
    )


def union_click_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged clicks and decoded JSON clicks as one click stream, duplicates kept."""
    logged = read_table(spark, data_dir, "click_log").select(
        F.lit("log").alias("source"), "user", "url", "ts"
    )
    decoded = decode_click_json(spark, data_dir).where(F.col("error").isNull())
    return logged.unionByName(decoded.select(F.lit("feed").alias("source"), "user", "url", "ts"))


def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, redelivered copies, gaps and rejects per topic and partition.

    Every record is parsed once, after its copies are gone, by its topic's own rule.
    """
    feed, place = _feed(spark, data_dir), ["topic", "msg_partition"]
    rows = feed.groupBy(*place).agg(F.count("*").alias("rows"))
    parsed = [
        decode_click_json(spark, data_dir).withColumn("topic", F.lit(CLICKS_JSON)),
        parse_click_lines(spark, data_dir).withColumn("topic", F.lit(CLICKS_CSV)),
        parse_sensor_lines(spark, data_dir).withColumn("topic", F.lit(LEVELS_CSV)),
        parse_order_lines(spark, data_dir),
    ]
    bad = F.count(F.when(F.col("error").isNotNull(), 1))
    spans = [
        part.groupBy(*place).agg(
            F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"), F.count("*").alias("records"), bad.alias("rejected")
        )
        for part in parsed
    ]
    found = spans[0].unionByName(spans[1]).unionByName(spans[2]).unionByName(spans[3]).join(rows, place)
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")
    return found.select(
        *place, "first_offset", "last_offset", "records", (F.col("rows") - F.col("records")).alias("copies"), missing.alias("missing"), "rejected"
    )


def clean_click_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good clicks of both click topics as keyed JSON records, each with an id that never changes."""
    decoded = decode_click_json(spark, data_dir).withColumn("topic", F.lit(CLICKS_JSON))
    clicks = decoded.unionByName(parse_click_lines(spark, data_dir).withColumn("topic", F.lit(CLICKS_CSV)))
    return clicks.where(F.col("error").isNull()).select(
        "topic",
        "msg_partition",
        "msg_offset",
        F.concat_ws("/", "topic", "msg_partition", "msg_offset").alias("record_id"),
        F.encode("user", "UTF-8").alias("msg_key"),
        F.encode(click_json(), "UTF-8").alias("msg_value"),
    )


def _read_by_job(records: DataFrame, folder: str, commits: str | None = None) -> DataFrame:
    """Run a stream of broker records to its end; the number of records that it read per partition.

    The records' places go to a table, where copies and repeated batches count once.
    """
    spark, read = records.sparkSession, f"{folder}/read"
    places = records.select("topic", "msg_partition", "msg_offset")
    spark.createDataFrame([], places.schema).write.parquet(read)

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(read)

    writer = places.writeStream.foreachBatch(committing(keep, commits) if commits else keep)
    writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(read).distinct().groupBy("topic", "msg_partition").count()


def topic_handover(spark: SparkSession, data_dir: str, stop: datetime = datetime(2025, 11, 3, 11, tzinfo=UTC)) -> DataFrame:
    """Records read by a job that ends at ``stop``, and by one that goes on at its committed offsets.

    The second job has a checkpoint of its own and knows the first only by the offsets
    that it committed.  Partitions without a commit start at their earliest record.
    """
    feed, place = _feed(spark, data_dir), ["topic", "msg_partition"]
    # A pattern, because the table may be one file.
    stream = stream_table(spark, table_path(data_dir, "{feed_messages}"), "feed_messages")
    folder = fresh_path(spark, "topic-handover")
    commits = f"{folder}/commits"
    create_commits(spark, commits)

    ends = feed.where(F.col("msg_time") >= F.lit(stop)).groupBy(*place).agg(F.min("msg_offset").alias("end"))
    until_stop = stream.join(F.broadcast(ends), place, "left").where("end is null or msg_offset < end")
    first = _read_by_job(until_stop, f"{folder}/first", commits)
    committed = committed_offsets(spark, commits)
    second = _read_by_job(after_commits(stream, committed), f"{folder}/second")

    counts = first.withColumnRenamed("count", "first"), second.withColumnRenamed("count", "second")
    found = feed.select(*place).distinct().join(committed, place, "left").join(counts[0], place, "left").join(counts[1], place, "left")
    return found.select(
        *place,
        F.col("next_offset").alias("committed_offset"),
        F.coalesce("first", F.lit(0)).alias("first_records"),
        F.coalesce("second", F.lit(0)).alias("second_records"),
    )


TOPIC_HANDOVER_SQL = """
WITH ends AS (
  SELECT topic, msg_partition, min(msg_offset) FILTER (WHERE msg_time >= TIMESTAMP '2025-11-03 11:00:00') AS stop_at
  FROM feed_messages GROUP BY ALL
), records AS (
  SELECT DISTINCT topic, msg_partition, msg_offset, coalesce(msg_offset < stop_at, true) AS first
  FROM feed_messages JOIN ends USING (topic, msg_partition)
)
SELECT topic, msg_partition, max(msg_offset) FILTER (WHERE first) + 1 AS committed_offset,
       count(*) FILTER (WHERE first) AS first_records, count(*) FILTER (WHERE NOT first) AS second_records
FROM records GROUP BY ALL
"""
