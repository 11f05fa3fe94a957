"""Water-level sensor queries: jump alerts, count windows, running levels, hourly summaries.

Readings are taken per sensor in arrival order (``seq``); rows without a
level are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import stateful as S
from eventide.operators import windows as W
from eventide.operators.scan import Measure, running
from eventide.sources.tables import read_table


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings").where(F.col("vc").isNotNull())


def sensor_jump_alerts(spark: SparkSession, data_dir: str, threshold: int = 10) -> DataFrame:
    """Readings whose level moved by more than ``threshold`` from the sensor's previous one."""
    r = _readings(spark, data_dir).select("seq", "id", "vc")
    return S.jump_alerts(r, "id", "seq", "vc", threshold).select("seq", "id", "prev_vc", "vc")


SENSOR_JUMP_ALERTS_SQL = """
WITH p AS (
  SELECT seq, id, vc, ts, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev_vc
  FROM sensor_readings WHERE vc IS NOT NULL
)
SELECT seq, id, prev_vc, vc FROM p WHERE prev_vc IS NOT NULL AND abs(vc - prev_vc) > 10
"""


def sensor_alert_rollup(spark: SparkSession, data_dir: str, threshold: int = 10,
                        size_ms: int = 3_600_000) -> DataFrame:
    """Jump alerts per sensor per hour of reading time, with the largest jump."""
    r = _readings(spark, data_dir).select("seq", "id", "vc", "ts")
    alerts = S.jump_alerts(r, "id", "seq", "vc", threshold)
    w = W.assign_tumbling(alerts, "ts", size_ms)
    return w.groupBy("id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("alerts"), F.max(F.abs(F.col("vc") - F.col("prev_vc"))).alias("max_jump")
    )


SENSOR_ALERT_ROLLUP_SQL = """
WITH p AS (
  SELECT seq, id, vc, ts, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev_vc
  FROM sensor_readings WHERE vc IS NOT NULL
), a AS (SELECT * FROM p WHERE prev_vc IS NOT NULL AND abs(vc - prev_vc) > 10)
SELECT id, ts - ((ts % 3600000) + 3600000) % 3600000 AS window_start,
       ts - ((ts % 3600000) + 3600000) % 3600000 + 3600000 AS window_end,
       count(*) AS alerts, CAST(max(abs(vc - prev_vc)) AS INTEGER) AS max_jump
FROM a GROUP BY 1, 2, 3
"""


def count_window_sums(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Sum of levels per consecutive group of ``n`` readings of a sensor, full groups only."""
    r = _readings(spark, data_dir).select("seq", "id", "vc")
    return W.count_windows(r, ["id"], ["seq"], n, "vc").select(
        "id", "group_no", "first_seq", "last_seq", "vc_sum"
    )


COUNT_WINDOW_SUMS_SQL = """
WITH n AS (
  SELECT id, seq, vc, (row_number() OVER (PARTITION BY id ORDER BY seq) - 1) // 5 AS group_no
  FROM sensor_readings WHERE vc IS NOT NULL
)
SELECT id, group_no, min(seq) AS first_seq, max(seq) AS last_seq, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM n GROUP BY id, group_no HAVING count(*) = 5
"""


def sliding_count_window_sums(spark: SparkSession, data_dir: str, size: int = 5, slide: int = 3) -> DataFrame:
    """On every ``slide``-th reading of a sensor, the sum of its last ``size`` readings."""
    r = _readings(spark, data_dir).select("seq", "id", "vc")
    return W.sliding_count_windows(r, ["id"], "seq", size, slide, "vc").select(
        "id", "emit_seq", "n_rows", "vc_sum"
    )


SLIDING_COUNT_WINDOW_SUMS_SQL = """
WITH n AS (
  SELECT id, seq, vc, row_number() OVER (PARTITION BY id ORDER BY seq) AS k,
         CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS BIGINT) AS s,
         CAST(count(*) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS INTEGER) AS c
  FROM sensor_readings WHERE vc IS NOT NULL
)
SELECT id, seq AS emit_seq, c AS n_rows, s AS vc_sum FROM n WHERE k % 3 = 0
"""


def sensor_top_levels(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """After each reading, the sensor's ``n`` highest levels so far, repeats kept."""
    r = _readings(spark, data_dir).select("seq", "id", "vc")
    return S.running_top_n(r, "id", "seq", "vc", n).select("seq", "id", "top")


SENSOR_TOP_LEVELS_SQL = """
WITH h AS (
  SELECT seq, id, list(vc) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS seen
  FROM sensor_readings WHERE vc IS NOT NULL
)
SELECT seq, id, list_slice(list_reverse_sort(seen), 1, 3) AS top FROM h
"""


def sensor_distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each reading, the ascending distinct levels of the sensor so far."""
    r = _readings(spark, data_dir).select("seq", "id", "vc")
    return S.running_distinct(r, "id", "seq", "vc").select("seq", "id", "levels", "new_level")


SENSOR_DISTINCT_LEVELS_SQL = """
WITH h AS (
  SELECT seq, id, vc,
         list(vc) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS seen,
         list(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM sensor_readings WHERE vc IS NOT NULL
)
SELECT seq, id, list_sort(list_distinct(seen)) AS levels,
       NOT coalesce(list_contains(before, vc), false) AS new_level
FROM h
"""


def sensor_level_summary(spark: SparkSession, data_dir: str, size_ms: int = 3_600_000) -> DataFrame:
    """Per sensor per hour of reading time: readings, missing levels, faults (-1), lowest, highest and mean level.

    Faults are excluded from the level statistics; repeated readings count
    as separate readings.  One aggregation with map-side partial results.
    """
    r = read_table(spark, data_dir, "sensor_readings").select("id", "vc", "ts")
    w = W.assign_tumbling(r, "ts", size_ms)
    level = F.when(F.col("vc") != -1, F.col("vc"))
    return w.groupBy("id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("vc").isNull(), 1)).alias("missing"),
        F.count(F.when(F.col("vc") == -1, 1)).alias("faults"),
        F.min(level).alias("min_vc"),
        F.max(level).alias("max_vc"),
        F.avg(level).alias("avg_vc"),
    )


SENSOR_LEVEL_SUMMARY_SQL = """
SELECT id, ts - ((ts % 3600000) + 3600000) % 3600000 AS window_start,
       ts - ((ts % 3600000) + 3600000) % 3600000 + 3600000 AS window_end,
       count(*) AS readings, count(*) FILTER (WHERE vc IS NULL) AS missing,
       count(*) FILTER (WHERE vc = -1) AS faults,
       min(vc) FILTER (WHERE vc <> -1) AS min_vc, max(vc) FILTER (WHERE vc <> -1) AS max_vc,
       avg(vc) FILTER (WHERE vc <> -1) AS avg_vc
FROM sensor_readings GROUP BY 1, 2, 3
"""


def sensor_silences(spark: SparkSession, data_dir: str, limit_ms: int = 300_000) -> DataFrame:
    """Times when a sensor sent nothing for more than ``limit_ms``, and when it came back (null if it has not).

    Any reading is a sign of life, faulty ones too.  The end of the data is the latest
    reading of any sensor.
    """
    readings = read_table(spark, data_dir, "sensor_readings").select("id", "ts")
    # In falling order of time, the previous reading is the next one.
    times = readings.distinct().withColumn("_back", -F.col("ts"))
    following = running(times, ["id"], ["_back"], [Measure("back_ts", "prev", "ts")])
    now = readings.agg(F.max("ts")).scalar()
    return following.where(F.coalesce("back_ts", now) - F.col("ts") > limit_ms).select(
        "id", F.col("ts").alias("last_ts"), (F.col("ts") + limit_ms).alias("alert_ts"), "back_ts"
    )


SENSOR_SILENCES_SQL = """
WITH t AS (SELECT DISTINCT id, ts FROM sensor_readings),
n AS (SELECT id, ts, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS back_ts FROM t)
SELECT id, ts AS last_ts, ts + 300000 AS alert_ts, back_ts
FROM n WHERE coalesce(back_ts, (SELECT max(ts) FROM t)) - ts > 300000
"""
