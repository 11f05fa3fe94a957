"""Click queries that depend on arrival order: lateness, timers, running state.

Arrival order is ``seq``.  Every "so far" value is computed with the
range-split scan, so neither the whole feed nor a hot user ever sits in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import millis
from eventide.operators import lateness as L
from eventide.operators import stateful as S
from eventide.operators import windows as W
from eventide.operators.scan import Measure, running
from eventide.sources.tables import read_table


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_log")


def _user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clicks(spark, data_dir).where(F.col("user").isNotNull())


def count_window_all_max(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Largest event time per consecutive group of ``n`` clicks of the whole feed."""
    groups = W.whole_feed_groups(_clicks(spark, data_dir).select("seq", "url", "ts"), n)
    return groups.where(F.col("rows") == n).select("group_no", "first_seq", "first_url", "max_ts")


COUNT_WINDOW_ALL_MAX_SQL = """
WITH n AS (SELECT seq, url, ts, (row_number() OVER (ORDER BY seq) - 1) // 5 AS group_no FROM click_log)
SELECT group_no, min(seq) AS first_seq, arg_min_null(url, seq) AS first_url, max(ts) AS max_ts
FROM n GROUP BY group_no HAVING count(*) = 5
"""


def lateness_audit(spark: SparkSession, data_dir: str, delay_ms: int = 2000) -> DataFrame:
    """Every click with the largest time seen so far, its watermark and lateness."""
    return L.lateness_audit(_clicks(spark, data_dir).select("seq", "ts"), "ts", "seq", delay_ms)


LATENESS_AUDIT_SQL = """
WITH m AS (SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS max_ts_seen FROM click_log)
SELECT seq, ts, max_ts_seen, max_ts_seen - 2000 AS watermark, max_ts_seen - ts AS lateness_ms,
       ts < max_ts_seen - 2000 AS is_late
FROM m
"""


def _classified(spark, data_dir, size_ms, delay_ms, allowed_ms):
    clicks = _user_clicks(spark, data_dir).select("seq", "user", "url", "ts")
    return L.classify_lateness(clicks, "ts", "seq", size_ms, delay_ms, allowed_ms)


def drop_late_windows(spark: SparkSession, data_dir: str, size_ms: int = 10000, delay_ms: int = 2000) -> DataFrame:
    """Clicks per user per window, without those arriving after their window closed."""
    c = _classified(spark, data_dir, size_ms, delay_ms, 0)
    return (
        c.where(F.col("lateness") == L.ON_TIME)
        .groupBy("user", "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("count"))
    )


_CLASSIFIED_CTE = """
WITH c AS (
  SELECT seq, "user", url, ts, ts - ((ts % 10000) + 10000) % 10000 AS window_start,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM click_log WHERE "user" IS NOT NULL
), k AS (
  SELECT *, window_start + 10000 AS window_end,
         CASE WHEN m IS NULL OR m < window_start + 10000 + 2000 THEN 'on_time'
              WHEN m < window_start + 10000 + 2000 + 5000 THEN 'allowed'
              ELSE 'dropped' END AS cls,
         CASE WHEN m IS NULL OR m < window_start + 10000 + 2000 THEN 'on_time'
              ELSE 'dropped' END AS strict_cls
  FROM c
)
"""

DROP_LATE_WINDOWS_SQL = _CLASSIFIED_CTE + """
SELECT "user", window_start, window_end, count(*) AS count FROM k
WHERE strict_cls = 'on_time' GROUP BY 1, 2, 3
"""


def late_click_windows(spark: SparkSession, data_dir: str, size_ms: int = 10000,
                       delay_ms: int = 2000, allowed_ms: int = 5000) -> DataFrame:
    """First and revised counts per user window under a watermark with allowed lateness."""
    c = _classified(spark, data_dir, size_ms, delay_ms, allowed_ms)
    return L.windows_with_lateness(c, ["user"]).select(
        "user", "window_start", "window_end", "on_time_count", "final_count", "revisions"
    )


LATE_CLICK_WINDOWS_SQL = _CLASSIFIED_CTE + """
SELECT "user", window_start, window_end,
       count(*) FILTER (WHERE cls = 'on_time') AS on_time_count,
       count(*) AS final_count,
       count(*) FILTER (WHERE cls = 'allowed') AS revisions
FROM k WHERE cls <> 'dropped' GROUP BY 1, 2, 3
"""


def late_click_side_output(spark: SparkSession, data_dir: str, size_ms: int = 10000,
                           delay_ms: int = 2000, allowed_ms: int = 5000) -> DataFrame:
    """Clicks too late even for the allowed lateness, with their window start."""
    c = _classified(spark, data_dir, size_ms, delay_ms, allowed_ms)
    return c.where(F.col("lateness") == L.DROPPED).select("seq", "user", "url", "ts", "window_start")


LATE_CLICK_SIDE_OUTPUT_SQL = _CLASSIFIED_CTE + """
SELECT seq, "user", url, ts, window_start FROM k WHERE cls = 'dropped'
"""


def url_views_late_aware(spark: SparkSession, data_dir: str, size_ms: int = 10000, slide_ms: int = 5000,
                         delay_ms: int = 2000, allowed_ms: int = 5000) -> DataFrame:
    """Views per URL and sliding window: a first total, then a revised one for each late click still allowed.

    ``revision`` 0 counts the clicks in time; revision k adds the k-th late click,
    whose ``seq`` it has.  Only late clicks are numbered, which are few.  The stream
    form is ``streaming.jobs.classify_late`` by URL.
    """
    clicks = _clicks(spark, data_dir).where(F.col("url").isNotNull()).select("seq", "url", "ts")
    seen = W.assign_sliding(L.max_seen_before(clicks, "ts", ["seq"]), "ts", size_ms, slide_ms)
    kind = L.lateness_class(F.col("max_before"), F.col("window_end"), delay_ms, allowed_ms)
    classified = seen.withColumn("lateness", kind)
    window = ["url", "window_start", "window_end"]
    first = classified.where(F.col("lateness") == L.ON_TIME).groupBy(*window).agg(F.count(F.lit(1)).alias("on_time"))
    late = classified.where(F.col("lateness") == L.ALLOWED).select(*window, "seq")
    revised = running(late, ["url", "window_start"], ["seq"], [Measure("revision", "count")]).join(first, window, "left")
    total = F.coalesce("on_time", F.lit(0)) + F.col("revision")
    return first.select(
        *window, F.lit(0).cast("bigint").alias("revision"), F.col("on_time").alias("count"), F.lit(None).cast("bigint").alias("seq")
    ).unionByName(revised.select(*window, "revision", total.alias("count"), "seq"))


URL_VIEWS_LATE_AWARE_SQL = """
WITH c AS (
  SELECT seq, url, ts - ((ts % 5000) + 5000) % 5000 AS s,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM click_log WHERE url IS NOT NULL
), w AS (
  SELECT seq, url, m, s AS window_start FROM c UNION ALL SELECT seq, url, m, s - 5000 FROM c
), k AS (
  SELECT *, m >= window_start + 12000 AS late, window_start + 10000 AS window_end FROM w WHERE m IS NULL OR m < window_start + 17000
), n AS (
  SELECT *, count(*) FILTER (WHERE late) OVER (PARTITION BY url, window_start ORDER BY seq) AS revision,
         count(*) FILTER (WHERE late IS NOT TRUE) OVER (PARTITION BY url, window_start) AS on_time
  FROM k
)
SELECT url, window_start, window_end, revision, on_time + revision AS count, seq FROM n WHERE late
UNION ALL
SELECT DISTINCT url, window_start, window_end, 0, on_time, NULL::BIGINT FROM n WHERE on_time > 0
"""


def click_followup_timers(spark: SparkSession, data_dir: str, delay_ms: int = 5000) -> DataFrame:
    """When each per-user follow-up, due ``delay_ms`` after a click, fires."""
    clicks = _user_clicks(spark, data_dir).select("user", "ts", "seq")
    return L.followup_timers(clicks, ["user"], "ts", "seq", delay_ms)


CLICK_FOLLOWUP_TIMERS_SQL = """
WITH c AS (SELECT "user", ts, seq FROM click_log WHERE "user" IS NOT NULL),
t AS (SELECT "user", ts + 5000 AS due_ts, min(seq) AS r FROM c GROUP BY 1, 2),
f AS (
  SELECT t."user", t.due_ts, t.r, (SELECT min(seq) FROM c WHERE c.ts > t.due_ts) AS s FROM t
)
SELECT "user", due_ts, s IS NOT NULL AS fired, CASE WHEN s IS NULL THEN NULL ELSE greatest(r, s) END AS fire_seq
FROM f
"""


def processing_time_followups(spark: SparkSession, data_dir: str, delay_ms: int = 5000) -> DataFrame:
    """Per-user follow-ups ``delay_ms`` of receive time after each click, and which are due."""
    clicks = _user_clicks(spark, data_dir).select("user", millis("ingest_ts").alias("r"))
    latest = clicks.agg(F.max("r")).scalar()
    due = clicks.select("user", (F.col("r") + F.lit(delay_ms)).alias("due_ms")).distinct()
    return due.withColumn("fired", F.col("due_ms") < latest)


PROCESSING_TIME_FOLLOWUPS_SQL = """
WITH c AS (SELECT "user", epoch_us(ingest_ts) // 1000 AS r FROM click_log WHERE "user" IS NOT NULL)
SELECT DISTINCT "user", r + 5000 AS due_ms, r + 5000 < (SELECT max(r) FROM c) AS fired
FROM c
"""


def config_tagged_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click upper-cased and tagged with the branch of the latest earlier control flag."""
    from eventide.operators.joins import latest_control

    clicks = _clicks(spark, data_dir).select("seq", "user", "url")
    control = read_table(spark, data_dir, "control_flags")
    tagged = latest_control(clicks, control, "seq", "flag")
    flag = F.col("flag")
    branch = F.when(flag == "1", "1").when(flag == "2", "2").otherwise("default")
    return tagged.select(
        "seq", F.upper("user").alias("user_upper"), F.upper("url").alias("url_upper"), branch.alias("branch")
    )


CONFIG_TAGGED_CLICKS_SQL = """
WITH e AS (
  SELECT seq, "user", url, NULL AS flag, 1 AS is_click FROM click_log
  UNION ALL
  SELECT seq, NULL, NULL, flag, 0 FROM control_flags
), g AS (
  SELECT *, last_value(flag IGNORE NULLS) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gov
  FROM e
)
SELECT seq, upper("user") AS user_upper, upper(url) AS url_upper,
       CASE WHEN gov = '1' THEN '1' WHEN gov = '2' THEN '2' ELSE 'default' END AS branch
FROM g WHERE is_click = 1
"""


def url_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each click, the running number of clicks on its URL."""
    clicks = _clicks(spark, data_dir).where(F.col("url").isNotNull()).select("seq", "url")
    return running(clicks, ["url"], ["seq"], [Measure("count", "count")]).select("seq", "url", "count")


URL_RUNNING_COUNTS_SQL = """
SELECT seq, url, count(*) OVER (PARTITION BY url ORDER BY seq ROWS UNBOUNDED PRECEDING) AS count
FROM click_log WHERE url IS NOT NULL
"""


def running_min_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each click, the user's smallest event time so far and the URL of the user's first click."""
    clicks = _user_clicks(spark, data_dir).select("seq", "user", "url", "ts")
    firsts = clicks.groupBy("user").agg(F.min_by("url", "seq").alias("_first_url"))
    mins = running(clicks, ["user"], ["seq"], [Measure("min_ts", "min", "ts")])
    return mins.join(firsts, ["user"]).select("seq", "user", "min_ts", F.col("_first_url").alias("url"))


RUNNING_MIN_TS_SQL = """
SELECT seq, "user", min(ts) OVER (PARTITION BY "user" ORDER BY seq ROWS UNBOUNDED PRECEDING) AS min_ts,
       first_value(url) OVER (PARTITION BY "user" ORDER BY seq ROWS UNBOUNDED PRECEDING) AS url
FROM click_log WHERE "user" IS NOT NULL
"""


def url_history(spark: SparkSession, data_dir: str, cap: int = 10) -> DataFrame:
    """After each click, the user's last ``cap`` URLs, oldest first, nulls kept."""
    clicks = _user_clicks(spark, data_dir).select("seq", "user", "url")
    return S.recent_history(clicks, "user", "seq", "url", cap)


URL_HISTORY_SQL = """
SELECT seq, "user",
       list(url ORDER BY seq) OVER (PARTITION BY "user" ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS history
FROM click_log WHERE "user" IS NOT NULL
"""


def watermark_delay_report(spark: SparkSession, data_dir: str, delay_ms: int = 2000,
                           size_ms: int = 3_600_000) -> DataFrame:
    """Per hour of event time, how late clicks arrive: counts late under ``delay_ms`` and lateness quantiles.

    Lateness is the largest event time seen so far minus the click's own, as
    in ``lateness_audit``; the quantiles (``percentile_approx``, mergeable
    sketches) show which delay would have kept 50, 95 or 99 percent of the
    clicks on time.
    """
    audit = L.lateness_audit(_clicks(spark, data_dir).select("seq", "ts"), "ts", "seq", delay_ms)
    hourly = W.assign_tumbling(audit, "ts", size_ms)
    q = F.percentile_approx("lateness_ms", [0.5, 0.95, 0.99], 10000)
    return (
        hourly.groupBy("window_start", "window_end")
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.count(F.when(F.col("is_late"), 1)).alias("late"),
            F.max("lateness_ms").alias("max_lateness_ms"),
            q.alias("_q"),
        )
        .select(
            "window_start", "window_end", "clicks", "late", "max_lateness_ms",
            F.col("_q")[0].alias("p50_lateness_ms"),
            F.col("_q")[1].alias("p95_lateness_ms"),
            F.col("_q")[2].alias("p99_lateness_ms"),
        )
    )


WATERMARK_DELAY_REPORT_SQL = """
WITH a AS (""" + LATENESS_AUDIT_SQL + """)
SELECT ts - ((ts % 3600000) + 3600000) % 3600000 AS window_start,
       ts - ((ts % 3600000) + 3600000) % 3600000 + 3600000 AS window_end,
       count(*) AS clicks, count(*) FILTER (WHERE is_late) AS late, max(lateness_ms) AS max_lateness_ms,
       quantile_disc(lateness_ms, 0.5) AS p50_lateness_ms,
       quantile_disc(lateness_ms, 0.95) AS p95_lateness_ms,
       quantile_disc(lateness_ms, 0.99) AS p99_lateness_ms
FROM a GROUP BY 1, 2
"""
