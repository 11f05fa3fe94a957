"""How visitors move and return: page flow, retention by cohort, sessions open at once.

Each query reads ``click_log``; the ``*_SQL`` constants state the same results in
plain SQL, which the tests run in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import tumble_start
from eventide.operators import windows as W
from eventide.operators.scan import Measure, running
from eventide.sources.tables import read_table


def _user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_log").where(F.col("user").isNotNull())


def page_flow(spark: SparkSession, data_dir: str, gap_ms: int = 5000) -> DataFrame:
    """Where visitors go from each page within a session, and how often the session ends there.

    ``next_url`` is null for the last click of a session.  Copies of a click (same
    user, URL and time) count once.  The next click is the previous one of the
    reversed order, so a user with very many clicks is spread over many tasks.
    """
    clicks = _user_clicks(spark, data_dir).where(F.col("url").isNotNull())
    clicks = clicks.groupBy("user", "url", "ts").agg(F.min("seq").alias("seq"))
    back = clicks.select("user", "url", "ts", (-F.col("ts")).alias("_back"), (-F.col("seq")).alias("_back_seq"), F.struct("ts", "url").alias("click"))
    moves = running(back, ["user"], ["_back", "_back_seq"], [Measure("next", "prev", "click")])
    next_url = F.when(F.col("next.ts") - F.col("ts") <= gap_ms, F.col("next.url"))
    counts = moves.groupBy("url", next_url.alias("next_url")).agg(F.count(F.lit(1)).alias("moves"))
    return counts.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("url")))


PAGE_FLOW_SQL = """
WITH c AS (
  SELECT "user", url, ts, min(seq) AS seq FROM click_log WHERE "user" IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2, 3
), n AS (
  SELECT url, ts, lead(url) OVER w AS later_url, lead(ts) OVER w AS later_ts FROM c WINDOW w AS (PARTITION BY "user" ORDER BY ts, seq)
), m AS (
  SELECT url, CASE WHEN later_ts - ts <= 5000 THEN later_url END AS next_url, count(*) AS moves FROM n GROUP BY 1, 2
)
SELECT url, next_url, moves, moves / sum(moves) OVER (PARTITION BY url) AS share FROM m
"""


def visitor_retention(spark: SparkSession, data_dir: str, period_ms: int = 3_600_000) -> DataFrame:
    """Of the visitors first seen in each period, how many come back in every later one.

    Clicks are reduced to one row per visitor and period before anything else, so a
    visitor has at most as many rows as there are periods.
    """
    visits = _user_clicks(spark, data_dir).select("user", tumble_start("ts", period_ms).alias("period")).distinct()
    cohort = F.min("period").over(Window.partitionBy("user"))
    later = ((F.col("period") - F.col("cohort_start")) / period_ms).cast("bigint")
    active = (
        visits.withColumn("cohort_start", cohort)
        .groupBy("cohort_start", later.alias("periods_later"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    size = F.max(F.when(F.col("periods_later") == 0, F.col("active"))).over(Window.partitionBy("cohort_start"))
    return active.select("cohort_start", "periods_later", size.alias("cohort_size"), "active", (F.col("active") / size).alias("rate"))


VISITOR_RETENTION_SQL = """
WITH p AS (SELECT DISTINCT "user", ts - ((ts % 3600000) + 3600000) % 3600000 AS period FROM click_log WHERE "user" IS NOT NULL),
f AS (SELECT "user", min(period) AS cohort_start FROM p GROUP BY 1),
s AS (SELECT cohort_start, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_start, (period - cohort_start) // 3600000 AS periods_later, cohort_size, count(*) AS active, count(*) / cohort_size AS rate
FROM p JOIN f USING ("user") JOIN s USING (cohort_start) GROUP BY 1, 2, 3
"""


def peak_sessions(spark: SparkSession, data_dir: str, gap_ms: int = 5000, size_ms: int = 3_600_000) -> DataFrame:
    """Per hour, the most sessions open at one time, and when that was first reached.

    Every session adds one at its start and takes one off at its end.  Changes at the
    same time are summed first; their running sum over the whole feed is the number of
    open sessions.  A session also marks, with a change of nothing, the start of each
    hour that it runs into.
    """
    sessions = W.session_counts(_user_clicks(spark, data_dir).select("user", "ts"), ["user"], "ts", gap_ms)
    start, end = F.col("session_start"), F.col("session_end")
    first_hour = tumble_start("session_start", size_ms)
    hours = F.transform(F.sequence(first_hour, end - 1, F.lit(size_ms).cast("bigint")), lambda h: F.struct(F.greatest(h, start).alias("t"), F.lit(0).alias("by")))
    change = lambda t, by: F.struct(t.alias("t"), F.lit(by).alias("by"))
    changes = sessions.select(F.explode(F.concat(F.array(change(start, 1), change(end, -1)), hours)).alias("c"))
    totals = changes.groupBy(F.col("c.t").alias("t")).agg(F.sum("c.by").alias("by"))
    opened = running(totals, [], ["t"], [Measure("open", "sum", "by")]).where("open > 0")
    peak = F.max(F.struct("open", (-F.col("t")).alias("back")))
    return W.assign_tumbling(opened, "t", size_ms).groupBy("window_start", "window_end").agg(peak.alias("p")).select(
        "window_start", "window_end", F.col("p.open").alias("peak"), (-F.col("p.back")).alias("peak_ts")
    )


PEAK_SESSIONS_SQL = """
WITH o AS (
  SELECT "user", ts, lag(ts) OVER (PARTITION BY "user" ORDER BY ts) AS prev FROM click_log WHERE "user" IS NOT NULL
), f AS (
  SELECT "user", ts, count(*) FILTER (WHERE prev IS NULL OR ts - prev > 5000) OVER (PARTITION BY "user" ORDER BY ts) AS no FROM o
), s AS (SELECT min(ts) AS a, max(ts) + 5000 AS b FROM f GROUP BY "user", no),
t AS (
  SELECT a AS t FROM s
  UNION SELECT unnest(range(a - ((a % 3600000) + 3600000) % 3600000 + 3600000, b, 3600000)) FROM s
), n AS (SELECT t, count(*) AS open FROM t JOIN s ON a <= t AND t < b GROUP BY t)
SELECT t - ((t % 3600000) + 3600000) % 3600000 AS window_start, t - ((t % 3600000) + 3600000) % 3600000 + 3600000 AS window_end,
       max(open) AS peak, arg_max(t, (open, -t)) AS peak_ts
FROM n GROUP BY 1, 2
"""
