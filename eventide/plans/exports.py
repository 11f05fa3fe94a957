"""Click exports: JSON rendering, broker records, bucketed files, database tables, a guarded sink.

Each query returns exactly what its sink ends up holding; the writers in
``eventide.sinks`` put those rows into files, topics or tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.json import click_json
from eventide.sinks.files import minute_bucket
from eventide.sinks.guard import offending
from eventide.sinks.jdbc import latest_per_key
from eventide.sources.tables import read_table


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_log")


def encode_click_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click as compact JSON, keys in alphabetical order, nulls left out."""
    return _clicks(spark, data_dir).select("seq", click_json().alias("json"))


_JSON_TEXT = """'{' || concat_ws(',', '"ts":' || ts,
    CASE WHEN url IS NOT NULL THEN '"url":"' || replace(replace(url, '\\', '\\\\'), '"', '\\"') || '"' END,
    CASE WHEN "user" IS NOT NULL THEN '"user":"' || replace(replace("user", '\\', '\\\\'), '"', '\\"') || '"' END) || '}'"""

ENCODE_CLICK_JSON_SQL = f"SELECT seq, {_JSON_TEXT} AS json FROM click_log"


def click_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value-only records published for every click (``seq`` is the record id)."""
    return _clicks(spark, data_dir).select("seq", click_json().alias("value"))


CLICK_TOPIC_PUBLISH_SQL = f"SELECT seq, {_JSON_TEXT} AS value FROM click_log"


def click_keyed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed records published for every click: user as key, JSON as value."""
    return _clicks(spark, data_dir).select(
        "seq", F.encode("user", "UTF-8").alias("msg_key"), F.encode(click_json(), "UTF-8").alias("msg_value")
    )


CLICK_KEYED_PUBLISH_SQL = f"""
SELECT seq, CASE WHEN "user" IS NULL THEN NULL ELSE encode("user") END AS msg_key,
       encode({_JSON_TEXT}) AS msg_value FROM click_log
"""


def bucketed_click_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click as a JSON line with the receive-minute folder it is written under."""
    return _clicks(spark, data_dir).select(
        "seq", minute_bucket("ingest_ts").alias("bucket"), click_json().alias("line")
    )


BUCKETED_CLICK_EXPORT_SQL = f"""
SELECT seq, strftime(ingest_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H-%M') AS bucket, {_JSON_TEXT} AS line FROM click_log
"""


def click_jdbc_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The content of the clicks table after appending every click."""
    return _clicks(spark, data_dir).select("user", "url", "ts")


CLICK_JDBC_APPEND_SQL = 'SELECT "user", url, ts FROM click_log'


def click_jdbc_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table content after merging every user's latest click (url and ts updated)."""
    clicks = _clicks(spark, data_dir).where(F.col("user").isNotNull()).select("user", "url", "ts", "seq")
    return latest_per_key(clicks, ["user"], "seq").select("user", "url", "ts")


CLICK_JDBC_UPSERT_SQL = """
SELECT "user", arg_max_null(url, seq) AS url, arg_max(ts, seq) AS ts FROM click_log
WHERE "user" IS NOT NULL GROUP BY 1
"""


def click_jdbc_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table content after replacing each user's row with the latest click."""
    return click_jdbc_upsert(spark, data_dir)


CLICK_JDBC_REPLACE_SQL = CLICK_JDBC_UPSERT_SQL


def guarded_line_sink(spark: SparkSession, data_dir: str, forbidden: str = "x") -> DataFrame:
    """The lines that stop the guarded sink: those containing ``forbidden`` (case-sensitive)."""
    lines = read_table(spark, data_dir, "text_lines")
    return offending(lines, F.col("value").contains(forbidden)).select("line_id", "value")


GUARDED_LINE_SINK_SQL = "SELECT line_id, value FROM text_lines WHERE contains(value, 'x')"
