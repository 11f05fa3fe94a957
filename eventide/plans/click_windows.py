"""Click-stream window metrics: page views, visitors, URL views, sessions.

Each query reads ``click_log`` from a data folder and returns a DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over the stored
tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import micros, millis
from eventide.operators import windows as W
from eventide.sources.tables import read_table


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_log")


def sliding_url_views(spark: SparkSession, data_dir: str, size_ms: int = 10000, slide_ms: int = 5000) -> DataFrame:
    """Views per URL over sliding windows (every click lands in size/slide windows)."""
    clicks = _clicks(spark, data_dir).where(F.col("url").isNotNull()).select("url", "ts")
    return W.sliding_counts(clicks, ["url"], "ts", size_ms, slide_ms).select(
        "url", "count", "window_start", "window_end"
    )


SLIDING_URL_VIEWS_SQL = """
WITH s AS (
  SELECT url, ts, ts - ((ts % 5000) + 5000) % 5000 AS s0 FROM click_log WHERE url IS NOT NULL
), w AS (
  SELECT url, s0 AS window_start FROM s
  UNION ALL
  SELECT url, s0 - 5000 AS window_start FROM s
)
SELECT url, count(*) AS count, window_start, window_start + 10000 AS window_end
FROM w GROUP BY url, window_start
"""


def user_tumbling_counts(spark: SparkSession, data_dir: str, size_ms: int = 10000) -> DataFrame:
    """Clicks per user per tumbling event-time window."""
    clicks = _clicks(spark, data_dir).where(F.col("user").isNotNull()).select("user", "ts")
    return W.tumbling_counts(clicks, ["user"], "ts", size_ms).select(
        "user", "window_start", "window_end", "count"
    )


USER_TUMBLING_COUNTS_SQL = """
SELECT "user", ts - ((ts % 10000) + 10000) % 10000 AS window_start,
       ts - ((ts % 10000) + 10000) % 10000 + 10000 AS window_end, count(*) AS count
FROM click_log WHERE "user" IS NOT NULL GROUP BY 1, 2, 3
"""


def window_report(spark: SparkSession, data_dir: str, size_ms: int = 10000) -> DataFrame:
    """The per-user window count rendered as one line of text."""
    counts = user_tumbling_counts(spark, data_dir, size_ms)
    return counts.withColumn(
        "report",
        F.format_string(
            "window [%d, %d) user %s: %d clicks", "window_start", "window_end", "user", "count"
        ),
    )


WINDOW_REPORT_SQL = """
SELECT *, 'window [' || window_start || ', ' || window_end || ') user ' || "user" || ': '
       || count || ' clicks' AS report
FROM (""" + USER_TUMBLING_COUNTS_SQL + """)
"""


def page_views(spark: SparkSession, data_dir: str, size_ms: int = 10000) -> DataFrame:
    """All clicks per tumbling window."""
    clicks = _clicks(spark, data_dir).select("ts")
    return W.tumbling_counts(clicks, [], "ts", size_ms, name="pv")


PAGE_VIEWS_SQL = """
SELECT ts - ((ts % 10000) + 10000) % 10000 AS window_start,
       ts - ((ts % 10000) + 10000) % 10000 + 10000 AS window_end, count(*) AS pv
FROM click_log GROUP BY 1, 2
"""


def visitor_ratio(spark: SparkSession, data_dir: str, size_ms: int = 10000) -> DataFrame:
    """Page views, exact unique visitors and uv / pv per tumbling window."""
    clicks = _clicks(spark, data_dir).select("user", "ts")
    return W.window_traffic(clicks, "ts", "user", size_ms).select(
        "window_start", "window_end", "pv", "uv", "ratio"
    )


VISITOR_RATIO_SQL = """
SELECT ts - ((ts % 10000) + 10000) % 10000 AS window_start,
       ts - ((ts % 10000) + 10000) % 10000 + 10000 AS window_end,
       count(*) AS pv, count(DISTINCT "user") AS uv,
       count(DISTINCT "user") / count(*) AS ratio
FROM click_log GROUP BY 1, 2
"""


def unique_visitors(spark: SparkSession, data_dir: str, size_ms: int = 10000) -> DataFrame:
    """Exact distinct users per tumbling window."""
    return visitor_ratio(spark, data_dir, size_ms).select("window_start", "window_end", "uv")


UNIQUE_VISITORS_SQL = """
SELECT window_start, window_end, uv FROM (""" + VISITOR_RATIO_SQL + """)
"""


def unique_visitors_approx(spark: SparkSession, data_dir: str, size_ms: int = 10000, lg_k: int = 16) -> DataFrame:
    """Estimated distinct users per tumbling window, in bounded memory per window."""
    clicks = _clicks(spark, data_dir).select("user", "ts")
    return W.approx_visitors(clicks, "ts", "user", size_ms, lg_k).select(
        "window_start", "window_end", "uv_est"
    )


def session_counts(spark: SparkSession, data_dir: str, gap_ms: int = 5000) -> DataFrame:
    """Clicks per user session (a gap of more than ``gap_ms`` starts a new one)."""
    clicks = _clicks(spark, data_dir).where(F.col("user").isNotNull()).select("user", "ts")
    return W.session_counts(clicks, ["user"], "ts", gap_ms).select(
        "user", "session_start", "session_end", "count"
    )


_SESSIONS_CTE = """
WITH o AS (
  SELECT "user", url, ts, seq,
         lag(ts) OVER (PARTITION BY "user" ORDER BY ts, seq) AS prev
  FROM click_log WHERE "user" IS NOT NULL
), f AS (
  SELECT *, max(CASE WHEN prev IS NULL OR ts - prev > 5000 THEN ts END)
         OVER (PARTITION BY "user" ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS session_start
  FROM o
)
"""

SESSION_COUNTS_SQL = _SESSIONS_CTE + """
SELECT "user", session_start, max(ts) + 5000 AS session_end, count(*) AS count
FROM f GROUP BY 1, 2
"""


def user_session_summary(spark: SparkSession, data_dir: str, gap_ms: int = 5000) -> DataFrame:
    """Per user session: bounds, clicks, distinct pages, entry and exit page."""
    clicks = _clicks(spark, data_dir).where(F.col("user").isNotNull()).select("user", "url", "ts", "seq")
    s = W.sessionize(clicks, ["user"], "ts", gap_ms, seq="seq")
    order = F.struct("ts", "seq")
    return s.groupBy("user", "session_start").agg(
        (F.max("ts") + F.lit(gap_ms)).alias("session_end"),
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("url").alias("pages"),
        F.min_by("url", order).alias("entry_url"),
        F.max_by("url", order).alias("exit_url"),
    )


USER_SESSION_SUMMARY_SQL = _SESSIONS_CTE + """
SELECT "user", session_start, max(ts) + 5000 AS session_end, count(*) AS clicks,
       count(DISTINCT url) AS pages,
       arg_min_null(url, (ts, seq)) AS entry_url, arg_max_null(url, (ts, seq)) AS exit_url
FROM f GROUP BY 1, 2
"""


def all_time_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per user over all time."""
    clicks = _clicks(spark, data_dir).where(F.col("user").isNotNull())
    return clicks.groupBy("user").agg(F.count(F.lit(1)).alias("count"))


ALL_TIME_USER_TOTALS_SQL = """
SELECT "user", count(*) AS count FROM click_log WHERE "user" IS NOT NULL GROUP BY 1
"""


def click_dedupe_window_counts(spark: SparkSession, data_dir: str, size_ms: int = 10000) -> DataFrame:
    """Clicks per user per window, each redelivered click counted once."""
    clicks = _clicks(spark, data_dir).where(F.col("user").isNotNull()).select("user", "url", "ts")
    w = W.assign_tumbling(clicks, "ts", size_ms)
    return w.groupBy("user", "window_start", "window_end").agg(
        F.count_distinct(F.struct("url", "ts")).alias("count")
    )


CLICK_DEDUPE_WINDOW_COUNTS_SQL = """
SELECT "user", window_start, window_start + 10000 AS window_end, count(*) AS count
FROM (SELECT DISTINCT "user", url, ts, ts - ((ts % 10000) + 10000) % 10000 AS window_start
      FROM click_log WHERE "user" IS NOT NULL)
GROUP BY 1, 2
"""


def top_urls_per_window(spark: SparkSession, data_dir: str, n: int = 3,
                        size_ms: int = 10000, slide_ms: int = 5000) -> DataFrame:
    """The ``n`` most-viewed URLs of each sliding window."""
    counts = sliding_url_views(spark, data_dir, size_ms, slide_ms)
    return W.top_n_per_window(counts, "url", n).select(
        "window_start", "window_end", F.col("rank").cast("int").alias("rank"), "url", "count"
    )


TOP_URLS_PER_WINDOW_SQL = """
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, url, count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, url ASC) AS rank
  FROM (""" + SLIDING_URL_VIEWS_SQL + """)
) WHERE rank <= 3
"""


def processing_time_count(spark: SparkSession, data_dir: str, size_ms: int = 10000) -> DataFrame:
    """All clicks per tumbling window of receive time, with the first click's URL."""
    clicks = _clicks(spark, data_dir).select(millis("ingest_ts").alias("r"), "url", "seq")
    w = W.assign_tumbling(clicks, "r", size_ms)
    return w.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("count"), F.min_by("url", "seq").alias("first_url")
    )


PROCESSING_TIME_COUNT_SQL = """
WITH c AS (SELECT (epoch_us(ingest_ts) // 1000) AS r, url, seq FROM click_log)
SELECT r - ((r % 10000) + 10000) % 10000 AS window_start,
       r - ((r % 10000) + 10000) % 10000 + 10000 AS window_end,
       count(*) AS count, arg_min_null(url, seq) AS first_url
FROM c GROUP BY 1, 2
"""


def processing_time_user_counts(spark: SparkSession, data_dir: str, size_ms: int = 5000) -> DataFrame:
    """Clicks per user per tumbling window of receive time."""
    clicks = _clicks(spark, data_dir).where(F.col("user").isNotNull()).select(
        "user", millis("ingest_ts").alias("r")
    )
    return W.tumbling_counts(clicks, ["user"], "r", size_ms).select(
        "user", "window_start", "window_end", "count"
    )


PROCESSING_TIME_USER_COUNTS_SQL = """
WITH c AS (SELECT "user", (epoch_us(ingest_ts) // 1000) AS r FROM click_log WHERE "user" IS NOT NULL)
SELECT "user", r - ((r % 5000) + 5000) % 5000 AS window_start,
       r - ((r % 5000) + 5000) % 5000 + 5000 AS window_end, count(*) AS count
FROM c GROUP BY 1, 2, 3
"""


def processing_time_sliding(spark: SparkSession, data_dir: str, size_ms: int = 10000,
                            slide_ms: int = 5000) -> DataFrame:
    """Clicks per user per sliding window of receive time."""
    clicks = _clicks(spark, data_dir).where(F.col("user").isNotNull()).select(
        "user", millis("ingest_ts").alias("r")
    )
    return W.sliding_counts(clicks, ["user"], "r", size_ms, slide_ms).select(
        "user", "window_start", "window_end", "count"
    )


PROCESSING_TIME_SLIDING_SQL = """
WITH s AS (
  SELECT "user", (epoch_us(ingest_ts) // 1000) - (((epoch_us(ingest_ts) // 1000) % 5000) + 5000) % 5000 AS s0
  FROM click_log WHERE "user" IS NOT NULL
), w AS (
  SELECT "user", s0 AS window_start FROM s UNION ALL SELECT "user", s0 - 5000 FROM s
)
SELECT "user", window_start, window_start + 10000 AS window_end, count(*) AS count
FROM w GROUP BY 1, 2
"""


def processing_time_sessions(spark: SparkSession, data_dir: str, gap_s: int = 5) -> DataFrame:
    """Clicks per user session of receive time, in microseconds, bounds as TIMESTAMP."""
    gap_us = gap_s * 1_000_000
    clicks = _clicks(spark, data_dir).where(F.col("user").isNotNull()).select(
        "user", micros("ingest_ts").alias("r")
    )
    counts = W.session_counts(clicks, ["user"], "r", gap_us)
    return counts.select(
        "user",
        F.timestamp_micros("session_start").alias("session_start"),
        F.timestamp_micros("session_end").alias("session_end"),
        "count",
    )


PROCESSING_TIME_SESSIONS_SQL = """
WITH o AS (
  SELECT "user", epoch_us(ingest_ts) AS r,
         lag(epoch_us(ingest_ts)) OVER (PARTITION BY "user" ORDER BY ingest_ts) AS prev
  FROM click_log WHERE "user" IS NOT NULL
), f AS (
  SELECT *, max(CASE WHEN prev IS NULL OR r - prev > 5000000 THEN r END)
         OVER (PARTITION BY "user" ORDER BY r ROWS UNBOUNDED PRECEDING) AS s
  FROM o
)
SELECT "user", make_timestamp(s) AS session_start, make_timestamp(max(r) + 5000000) AS session_end,
       count(*) AS count
FROM f GROUP BY "user", s
"""


def session_checkout_rate(spark: SparkSession, data_dir: str, gap_ms: int = 5000, size_ms: int = 3_600_000,
                          basket: str = "/basket", checkout: str = "/checkout") -> DataFrame:
    """Per hour of session start: sessions, sessions visiting the basket, and those reaching checkout after it.

    A session converts when some checkout click comes after (in ts, then seq
    order) its first basket click.  Sessions come from the range-split
    sessionizer; everything after is aggregation.
    """
    clicks = _clicks(spark, data_dir).where(F.col("user").isNotNull()).select("user", "url", "ts", "seq")
    s = W.sessionize(clicks, ["user"], "ts", gap_ms, seq="seq")
    order = F.struct("ts", "seq")
    per_session = s.groupBy("user", "session_start").agg(
        F.min(F.when(F.col("url") == basket, order)).alias("_first_basket"),
        F.max(F.when(F.col("url") == checkout, order)).alias("_last_checkout"),
    )
    converted = F.col("_last_checkout") > F.col("_first_basket")
    hourly = W.assign_tumbling(per_session, "session_start", size_ms)
    return (
        hourly.groupBy("window_start", "window_end")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count("_first_basket").alias("with_basket"),
            F.count(F.when(converted, 1)).alias("converted"),
        )
        # Null for an hour without basket sessions.
        .withColumn("rate", F.try_divide(F.col("converted"), F.col("with_basket")).cast("double"))
    )


SESSION_CHECKOUT_RATE_SQL = _SESSIONS_CTE + """
, s AS (
  SELECT "user", session_start,
         min(CASE WHEN url = '/basket' THEN (ts, seq) END) AS first_basket,
         max(CASE WHEN url = '/checkout' THEN (ts, seq) END) AS last_checkout
  FROM f GROUP BY 1, 2
)
SELECT session_start - ((session_start % 3600000) + 3600000) % 3600000 AS window_start,
       session_start - ((session_start % 3600000) + 3600000) % 3600000 + 3600000 AS window_end,
       count(*) AS sessions, count(first_basket) AS with_basket,
       count(*) FILTER (WHERE last_checkout > first_basket) AS converted,
       count(*) FILTER (WHERE last_checkout > first_basket) / NULLIF(count(first_basket), 0) AS rate
FROM s GROUP BY 1, 2
"""


def new_visitor_counts(spark: SparkSession, data_dir: str, size_ms: int = 10000) -> DataFrame:
    """Distinct visitors per window, and how many of them the site had never seen before."""
    clicks = W.assign_tumbling(_clicks(spark, data_dir).where(F.col("user").isNotNull()), "ts", size_ms)
    bounds = ["window_start", "window_end"]
    seen = clicks.groupBy(*bounds, "user").agg(F.min("seq").alias("seq"))
    first = clicks.groupBy("user").agg(F.min("seq").alias("first_seq"))
    is_new = F.count(F.when(F.col("seq") == F.col("first_seq"), 1))
    return seen.join(first, "user").groupBy(*bounds).agg(F.count("*").alias("visitors"), is_new.alias("new_visitors"))


NEW_VISITOR_COUNTS_SQL = """
WITH c AS (SELECT *, ts - ((ts % 10000) + 10000) % 10000 AS w, min(seq) OVER (PARTITION BY "user") AS first_seq
           FROM click_log WHERE "user" IS NOT NULL)
SELECT w AS window_start, w + 10000 AS window_end, count(DISTINCT "user") AS visitors,
       count(*) FILTER (WHERE seq = first_seq) AS new_visitors
FROM c GROUP BY w
"""
