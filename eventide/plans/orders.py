"""Order and order-line matching: interval joins, window joins, match rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import joins as J
from eventide.operators.windows import assign_tumbling
from eventide.sources.tables import read_table


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    orders = read_table(spark, data_dir, "order_events").select(
        "order_id", F.col("seq").alias("order_seq"), F.col("ts").alias("order_ts")
    )
    details = (
        read_table(spark, data_dir, "order_details")
        .where(F.col("order_id").isNotNull())
        .select(
            "order_id",
            F.col("seq").alias("detail_seq"),
            "detail_id",
            F.col("ts").alias("detail_ts"),
        )
    )
    return orders, details


def order_interval_join(spark: SparkSession, data_dir: str, lower_ms: int = -2000,
                        upper_ms: int = 3000) -> DataFrame:
    """Each order paired with its lines from 2 s before to 3 s after it, bounds inclusive."""
    orders, details = _sides(spark, data_dir)
    return J.interval_join(orders, details, "order_id", "order_ts", "detail_ts", lower_ms, upper_ms).select(
        "order_id", "order_seq", "detail_seq", "detail_id", "order_ts", "detail_ts"
    )


ORDER_INTERVAL_JOIN_SQL = """
SELECT o.order_id, o.seq AS order_seq, d.seq AS detail_seq, d.detail_id, o.ts AS order_ts, d.ts AS detail_ts
FROM order_events o JOIN order_details d
  ON o.order_id = d.order_id AND d.ts >= o.ts - 2000 AND d.ts <= o.ts + 3000
"""


def order_interval_join_exclusive(spark: SparkSession, data_dir: str, lower_ms: int = -2000,
                                  upper_ms: int = 3000, lower_open: bool = True,
                                  upper_open: bool = True) -> DataFrame:
    """The interval join with either bound made exclusive."""
    orders, details = _sides(spark, data_dir)
    return J.interval_join(
        orders, details, "order_id", "order_ts", "detail_ts", lower_ms, upper_ms, lower_open, upper_open
    ).select("order_id", "order_seq", "detail_seq", "detail_id", "order_ts", "detail_ts")


ORDER_INTERVAL_JOIN_EXCLUSIVE_SQL = """
SELECT o.order_id, o.seq AS order_seq, d.seq AS detail_seq, d.detail_id, o.ts AS order_ts, d.ts AS detail_ts
FROM order_events o JOIN order_details d
  ON o.order_id = d.order_id AND d.ts > o.ts - 2000 AND d.ts < o.ts + 3000
"""


def order_window_join(spark: SparkSession, data_dir: str, size_ms: int = 10000) -> DataFrame:
    """Orders paired with their lines falling in the same tumbling window."""
    orders, details = _sides(spark, data_dir)
    return J.window_join(orders, details, "order_id", "order_ts", "detail_ts", size_ms).select(
        "order_id", "window_start", "window_end", "order_seq", "detail_seq", "order_ts", "detail_ts"
    )


ORDER_WINDOW_JOIN_SQL = """
SELECT o.order_id, o.ts - ((o.ts % 10000) + 10000) % 10000 AS window_start,
       o.ts - ((o.ts % 10000) + 10000) % 10000 + 10000 AS window_end,
       o.seq AS order_seq, d.seq AS detail_seq, o.ts AS order_ts, d.ts AS detail_ts
FROM order_events o JOIN order_details d
  ON o.order_id = d.order_id
 AND o.ts - ((o.ts % 10000) + 10000) % 10000 = d.ts - ((d.ts % 10000) + 10000) % 10000
"""


def order_match_rate(spark: SparkSession, data_dir: str, lower_ms: int = -2000, upper_ms: int = 3000,
                     size_ms: int = 3_600_000) -> DataFrame:
    """Per hour of order time, the share of distinct orders with a line inside the interval.

    Matching is a left-semi join, so an order with many lines is still
    counted once and no pair is materialised.
    """
    orders = (
        read_table(spark, data_dir, "order_events")
        .groupBy("order_id")
        .agg(F.min("ts").alias("ts"))
    )
    details = read_table(spark, data_dir, "order_details").where(F.col("order_id").isNotNull())
    d = details.select(F.col("order_id").alias("d_order_id"), F.col("ts").alias("d_ts"))
    cond = (
        (orders["order_id"] == d["d_order_id"])
        & (d["d_ts"] >= orders["ts"] + F.lit(lower_ms))
        & (d["d_ts"] <= orders["ts"] + F.lit(upper_ms))
    )
    matched = orders.join(d, cond, "left_semi").select("order_id", F.lit(1).alias("_m"))
    flagged = orders.join(matched, ["order_id"], "left")
    w = assign_tumbling(flagged, "ts", size_ms)
    return (
        w.groupBy("window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("orders"), F.count("_m").alias("matched"))
        .withColumn("rate", F.col("matched") / F.col("orders"))
    )


ORDER_MATCH_RATE_SQL = """
WITH o AS (SELECT order_id, min(ts) AS ts FROM order_events GROUP BY 1),
m AS (
  SELECT o.*, EXISTS (SELECT 1 FROM order_details d WHERE d.order_id = o.order_id
                      AND d.ts >= o.ts - 2000 AND d.ts <= o.ts + 3000) AS hit
  FROM o
)
SELECT ts - ((ts % 3600000) + 3600000) % 3600000 AS window_start,
       ts - ((ts % 3600000) + 3600000) % 3600000 + 3600000 AS window_end,
       count(*) AS orders, count(*) FILTER (WHERE hit) AS matched,
       count(*) FILTER (WHERE hit) / count(*) AS rate
FROM m GROUP BY 1, 2
"""


def detail_offset_report(spark: SparkSession, data_dir: str, lower_ms: int = -2000, upper_ms: int = 3000,
                         size_ms: int = 3_600_000) -> DataFrame:
    """Per hour of order time, how far detail lines lie from their order, to choose join bounds.

    Each line with an existing order is placed at ``offset = line ts - order
    ts`` (the order's earliest ts).  Reports lines, how many fall inside
    ``[lower_ms, upper_ms]``, the extremes and approximate quartiles of the
    offset.  The order side is one row per order id, joined on the id.
    """
    orders = read_table(spark, data_dir, "order_events").groupBy("order_id").agg(F.min("ts").alias("order_ts"))
    details = read_table(spark, data_dir, "order_details").where(F.col("order_id").isNotNull()).select(
        "order_id", F.col("ts").alias("detail_ts")
    )
    paired = orders.join(details, ["order_id"]).withColumn("offset_ms", F.col("detail_ts") - F.col("order_ts"))
    hourly = assign_tumbling(paired, "order_ts", size_ms)
    q = F.percentile_approx("offset_ms", [0.25, 0.5, 0.75], 10000)
    return (
        hourly.groupBy("window_start", "window_end")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("offset_ms").between(lower_ms, upper_ms), 1)).alias("inside"),
            F.min("offset_ms").alias("min_offset_ms"),
            F.max("offset_ms").alias("max_offset_ms"),
            q.alias("_q"),
        )
        .select(
            "window_start", "window_end", "lines", "inside", "min_offset_ms", "max_offset_ms",
            F.col("_q")[0].alias("q1_offset_ms"), F.col("_q")[1].alias("median_offset_ms"),
            F.col("_q")[2].alias("q3_offset_ms"),
        )
    )


DETAIL_OFFSET_REPORT_SQL = """
WITH o AS (SELECT order_id, min(ts) AS order_ts FROM order_events GROUP BY 1),
p AS (SELECT o.order_ts, d.ts - o.order_ts AS offset_ms FROM o JOIN order_details d ON d.order_id = o.order_id)
SELECT order_ts - ((order_ts % 3600000) + 3600000) % 3600000 AS window_start,
       order_ts - ((order_ts % 3600000) + 3600000) % 3600000 + 3600000 AS window_end,
       count(*) AS lines, count(*) FILTER (WHERE offset_ms BETWEEN -2000 AND 3000) AS inside,
       min(offset_ms) AS min_offset_ms, max(offset_ms) AS max_offset_ms,
       quantile_disc(offset_ms, 0.25) AS q1_offset_ms, quantile_disc(offset_ms, 0.5) AS median_offset_ms,
       quantile_disc(offset_ms, 0.75) AS q3_offset_ms
FROM p GROUP BY 1, 2
"""


def order_match_exceptions(spark: SparkSession, data_dir: str, lower_ms: int = -2000, upper_ms: int = 3000) -> DataFrame:
    """Orders without a detail line in their interval, and lines without an order, with the reason."""
    orders = read_table(spark, data_dir, "order_events").select("order_id", "ts").distinct()
    lines = read_table(spark, data_dir, "order_details").select("detail_id", "order_id", "ts").distinct()

    def alone(side: str, rows: DataFrame, others: DataFrame, low: int, high: int, detail_id) -> DataFrame:
        near = others.select(F.col("order_id").alias("other_id"), F.col("ts").alias("other_ts"))
        match = (F.col("order_id") == F.col("other_id")) & F.col("other_ts").between(F.col("ts") + low, F.col("ts") + high)
        known = near.select("other_id").distinct()
        left = rows.join(near, match, "left_anti").join(known, F.col("order_id") == F.col("other_id"), "left")
        reason = F.when(F.col("other_id").isNotNull(), "outside").otherwise("absent")
        return left.select(F.lit(side).alias("side"), "order_id", detail_id.alias("detail_id"), "ts", reason.alias("reason"))

    without_line = alone("order", orders, lines, lower_ms, upper_ms, F.lit(None).cast("string"))
    return without_line.unionByName(alone("line", lines, orders, -upper_ms, -lower_ms, F.col("detail_id")))


ORDER_MATCH_EXCEPTIONS_SQL = """
WITH o AS (SELECT DISTINCT order_id, ts FROM order_events), l AS (SELECT DISTINCT detail_id, order_id, ts FROM order_details)
SELECT 'order' AS side, order_id, CAST(NULL AS VARCHAR) AS detail_id, ts,
       CASE WHEN order_id IN (SELECT order_id FROM l WHERE order_id IS NOT NULL) THEN 'outside' ELSE 'absent' END AS reason
FROM o WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.order_id = o.order_id AND l.ts BETWEEN o.ts - 2000 AND o.ts + 3000)
UNION ALL
SELECT 'line', order_id, detail_id, ts,
       CASE WHEN order_id IN (SELECT order_id FROM o WHERE order_id IS NOT NULL) THEN 'outside' ELSE 'absent' END
FROM l WHERE NOT EXISTS (SELECT 1 FROM o WHERE l.order_id = o.order_id AND l.ts BETWEEN o.ts - 2000 AND o.ts + 3000)
"""
