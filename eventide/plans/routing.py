"""Click routing and stream merging: filters, side outputs, partitioning, replication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import routing as R
from eventide.sources.tables import read_table

# Default user sets of the routing queries; callers pass their own.
WATCHED_USERS = ("u1234567891", "u8234567891")
SIDE_A_USERS = ("u1234567891", "u2234567892")
SIDE_B_USERS = ("u8234567891", "u8234568724")


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_log")


def filter_users(spark: SparkSession, data_dir: str, users=WATCHED_USERS) -> DataFrame:
    """Clicks of the given users only."""
    return R.keep_members(_clicks(spark, data_dir), "user", users)


FILTER_USERS_SQL = """
SELECT seq, "user", url, ts, ingest_ts FROM click_log WHERE "user" IN ('u1234567891', 'u8234567891')
"""


def split_user_routes(spark: SparkSession, data_dir: str, side_a=SIDE_A_USERS, side_b=SIDE_B_USERS) -> DataFrame:
    """Every click with its route: ``side_a``, ``side_b`` or ``main``."""
    clicks = _clicks(spark, data_dir).select("seq", "user")
    rules = [("side_a", R.in_set("user", side_a)), ("side_b", R.in_set("user", side_b))]
    return R.route_by_rules(clicks, rules, "main")


SPLIT_USER_ROUTES_SQL = """
SELECT seq, "user", CASE WHEN "user" IN ('u1234567891', 'u2234567892') THEN 'side_a'
                         WHEN "user" IN ('u8234567891', 'u8234568724') THEN 'side_b'
                         ELSE 'main' END AS route
FROM click_log
"""


def partition_by_user_rule(spark: SparkSession, data_dir: str, side_a=SIDE_A_USERS,
                           side_b=SIDE_B_USERS) -> DataFrame:
    """Every click placed in group 0, 1 or 2 by a user rule; each group has physical partitions of its own."""
    clicks = _clicks(spark, data_dir).select("seq", "user")
    rule = F.when(R.in_set("user", side_a), 0).when(R.in_set("user", side_b), 1).otherwise(2)
    return R.partition_by_rule(clicks, rule, 3)


PARTITION_BY_USER_RULE_SQL = """
SELECT seq, "user", CAST(CASE WHEN "user" IN ('u1234567891', 'u2234567892') THEN 0
                              WHEN "user" IN ('u8234567891', 'u8234568724') THEN 1
                              ELSE 2 END AS INTEGER) AS partition_id
FROM click_log
"""


def replicate_rows(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Every click sent to each of ``n`` downstream tasks."""
    clicks = _clicks(spark, data_dir).select("seq", "url")
    return R.replicate(clicks, n).select("seq", "replica", "url")


REPLICATE_ROWS_SQL = """
SELECT seq, CAST(r AS INTEGER) AS replica, url FROM click_log, range(3) t(r)
"""


def redistribute_rows(spark: SparkSession, data_dir: str, mode: str = "round_robin", n: int | None = None) -> DataFrame:
    """Clicks spread round-robin, randomly or into one partition; ``partition_id`` shows where."""
    clicks = _clicks(spark, data_dir).select("seq", "user", "url", "ts")
    return R.redistribute(clicks, mode, n).withColumn("partition_id", F.spark_partition_id())


def connect_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor levels as text and upper-cased click URLs merged into one text stream."""
    levels = read_table(spark, data_dir, "sensor_readings").select(
        F.lit("sensor").alias("source"), "seq", F.col("vc").cast("string").alias("value")
    )
    urls = _clicks(spark, data_dir).select(F.lit("click").alias("source"), "seq", F.upper("url").alias("value"))
    return levels.unionByName(urls)


CONNECT_STREAMS_SQL = """
SELECT 'sensor' AS source, seq, CAST(vc AS VARCHAR) AS value FROM sensor_readings
UNION ALL
SELECT 'click' AS source, seq, upper(url) AS value FROM click_log
"""


def console_print(spark: SparkSession, data_dir: str, label: str = "clicks") -> DataFrame:
    """Clicks as the console sink prints them: a label and one line of text per row."""
    from eventide.sinks.console import labelled_lines

    return labelled_lines(_clicks(spark, data_dir).select("user", "url", "ts"), label)
