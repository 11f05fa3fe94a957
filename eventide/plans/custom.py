"""Queries driven by user functions: keyed folds, window functions, keyed state, per-task set-up.

Each shows one hook of ``eventide.operators.udfs`` or
``eventide.streaming.processors`` with a concrete function; callers pass
their own.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators import udfs as U
from eventide.operators.scan import BUCKET, CUT, never_null, with_key_range
from eventide.operators.stateful import KEY
from eventide.operators.windows import assign_tumbling
from eventide.sources.tables import read_table
from eventide.streaming.processors import JUMP_ALERT_SCHEMA, JumpAlerts


def _url_init():
    return (0, None, None)


def _url_step(acc, row):
    n, lo, hi = acc
    ts = int(row.ts)
    return (n + 1, ts if lo is None else min(lo, ts), ts if hi is None else max(hi, ts))


def _url_merge(a, b):
    if a[0] == 0:
        return b
    if b[0] == 0:
        return a
    return (a[0] + b[0], min(a[1], b[1]), max(a[2], b[2]))


def _url_finish(acc) -> str:
    return f"clicks={acc[0]} first_ts={acc[1]} last_ts={acc[2]}"


def keyed_custom_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per URL, a fold of its clicks into (clicks, first and last event time).

    The fold is associative, so each URL's rows are folded in parallel
    arrival-order ranges and the partial results merged in order.
    """
    clicks = read_table(spark, data_dir, "click_log").where(F.col("url").isNotNull()).select("url", "seq", "ts")
    return U.keyed_fold(clicks, "url", "seq", _url_init, _url_step, _url_finish, merge=_url_merge).select(
        F.col("key").alias("url"), "result"
    )


WINDOW_REPORT_SCHEMA = "user string, window_start bigint, window_end bigint, clicks bigint, pages bigint, report string"


def _render_windows(pdf: pd.DataFrame) -> pd.DataFrame:
    report = [
        f"{u} made {c} clicks on {p} pages in [{s}, {e})"
        for u, c, p, s, e in zip(pdf["user"], pdf["clicks"], pdf["pages"], pdf["window_start"], pdf["window_end"])
    ]
    return pdf.assign(report=report)[["user", "window_start", "window_end", "clicks", "pages", "report"]]


def window_custom_function(spark: SparkSession, data_dir: str, size_ms: int = 10000) -> DataFrame:
    """A user function over each user window's pre-aggregate (clicks, distinct pages)."""
    clicks = read_table(spark, data_dir, "click_log").where(F.col("user").isNotNull()).select("user", "url", "ts")
    agg = (
        assign_tumbling(clicks, "ts", size_ms)
        .groupBy("user", "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("url").alias("pages"))
    )
    return U.window_aggregate_apply(agg, _render_windows, WINDOW_REPORT_SCHEMA)


def keyed_custom_state(spark: SparkSession, data_dir: str, threshold: int = 10,
                       rows_per_range: int = 1_000_000) -> DataFrame:
    """The jump-alert state processor run over all readings (the same code serves streams).

    A sensor with more rows than a range holds is cut into arrival-order ranges
    of bounded size; each of its (sensor, range) groups starts from the level
    the sensor had at the end of the previous range, handed to the processor as
    initial state.  Every other sensor is one group, since each group costs
    several calls to the state store, however few rows it has.
    """
    readings = read_table(spark, data_dir, "sensor_readings").where(F.col("vc").isNotNull()).select("seq", "id", "vc")
    ranged = with_key_range(readings.withColumn(KEY, never_null(readings, "id")), [KEY], "seq", rows_per_range=rows_per_range)
    last = ranged.where(CUT).groupBy("id", BUCKET).agg(F.max_by("vc", "seq").alias("_last"))
    carried = last.select(
        "id", BUCKET, F.lag("_last", 1).over(Window.partitionBy("id").orderBy(BUCKET)).alias("vc")
    ).where(F.col("vc").isNotNull())
    # State stores register with a coordinator that the session's streaming
    # query manager starts; a batch-only session has not created it yet.
    spark.streams.active
    rows = ranged.select("seq", "id", "vc", BUCKET)
    return rows.groupBy("id", BUCKET).transformWithStateInPandas(
        JumpAlerts(threshold), JUMP_ALERT_SCHEMA, "Append", "None", initialState=carried.groupBy("id", BUCKET)
    )


TOKEN_COUNT_SCHEMA = "line_id bigint, tokens int, task string"


def partition_setup_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per line from a function that compiles its splitter once per task."""
    lines = read_table(spark, data_dir, "text_lines")

    def setup():
        return {"splitter": re.compile(" "), "task": U.task_label()}

    def count_tokens(res, pdf: pd.DataFrame) -> pd.DataFrame:
        n = [len(res["splitter"].split(v.rstrip(" "))) if v.strip(" ") or v == "" else 0 for v in pdf["value"]]
        return pd.DataFrame({"line_id": pdf["line_id"], "tokens": n, "task": res["task"]})

    def teardown(res) -> None:
        res.clear()

    return U.map_with_setup(lines, setup, count_tokens, teardown, TOKEN_COUNT_SCHEMA)
