"""Event-time progress: watermarks, late rows, allowed lateness and timers.

For a row in arrival order let ``M`` be the largest event time among the rows
that arrived before it.  A watermark with delay ``D`` stands at ``M - D``; a
window ending at ``E`` fires once the watermark passes it.  With allowed
lateness ``A`` the window stays open for ``A`` more, re-emitting its total
for each late row, and after that late rows go to a side output:

=========  ====================================  =========================
class      condition                             effect
=========  ====================================  =========================
on_time    no earlier row, or ``M < E + D``      counted in the first total
allowed    ``E + D <= M < E + D + A``            counted, revised total
dropped    ``M >= E + D + A``                    side output only
=========  ====================================  =========================

``M`` is a prefix maximum over the whole feed, computed with the range-split
scan (``eventide.operators.scan``): no single task ever sees every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import Measure, running
from eventide.operators.windows import assign_tumbling
from eventide.session import cut_lineage

ON_TIME = "on_time"
ALLOWED = "allowed"
DROPPED = "dropped"


def max_seen_before(df: DataFrame, ts: str, order: list, name: str = "max_before") -> DataFrame:
    """Add the largest ``ts`` among rows strictly earlier in ``order`` (null for the first)."""
    return running(df, [], order, [Measure(name, "max", ts, inclusive=False)])


def max_seen_so_far(df: DataFrame, ts: str, order: list, name: str = "max_ts_seen") -> DataFrame:
    """Add the largest ``ts`` among rows up to and including this one."""
    return running(df, [], order, [Measure(name, "max", ts, inclusive=True)])


def lateness_audit(df: DataFrame, ts: str, seq: str, delay_ms: int, floor: Column | None = None) -> DataFrame:
    """Per row: largest time so far, the watermark it implies, and how late the row is.

    ``floor`` is the largest time of rows that came before all of ``df``.
    """
    m = max_seen_so_far(df, ts, [seq])
    if floor is not None:
        m = m.withColumn("max_ts_seen", F.greatest("max_ts_seen", floor))
    return m.select(
        seq,
        ts,
        "max_ts_seen",
        (F.col("max_ts_seen") - F.lit(delay_ms)).alias("watermark"),
        (F.col("max_ts_seen") - F.col(ts)).alias("lateness_ms"),
        (F.col(ts) < F.col("max_ts_seen") - F.lit(delay_ms)).alias("is_late"),
    )


def lateness_class(before: Column, end: Column, delay_ms: int, allowed_ms: int) -> Column:
    """Class of a row in a window that ends at ``end``, given the largest time ``before`` the row."""
    return (
        F.when(before.isNull() | (before < end + F.lit(delay_ms)), F.lit(ON_TIME))
        .when(before < end + F.lit(delay_ms + allowed_ms), F.lit(ALLOWED))
        .otherwise(F.lit(DROPPED))
    )


def classify_lateness(
    df: DataFrame, ts: str, seq: str, size_ms: int, delay_ms: int, allowed_ms: int
) -> DataFrame:
    """Add the tumbling window and the lateness class of every row."""
    w = assign_tumbling(df, ts, size_ms)
    m = max_seen_before(w, ts, [seq])
    return m.withColumn("lateness", lateness_class(F.col("max_before"), F.col("window_end"), delay_ms, allowed_ms))


def windows_with_lateness(classified: DataFrame, keys: list[str]) -> DataFrame:
    """First and revised totals per key and window from classified rows."""
    c = F.col("lateness")
    return (
        classified.where(c != DROPPED)
        .groupBy(*keys, "window_start", "window_end")
        .agg(
            F.count(F.when(c == ON_TIME, 1)).alias("on_time_count"),
            F.count(F.lit(1)).alias("final_count"),
            F.count(F.when(c == ALLOWED, 1)).alias("revisions"),
        )
    )


def revised_totals(classified: DataFrame, keys: list[str], seq: str) -> DataFrame:
    """Every total a window emits: its first total, then one per allowed-late row.

    ``emitted_at`` is the ``seq`` of the allowed row that caused a revision
    (null for the first total); ``total`` is the window's count at that point.
    """
    c = F.col("lateness")
    kept = classified.where(c != DROPPED)
    first = kept.groupBy(*keys, "window_start", "window_end").agg(
        F.count(F.when(c == ON_TIME, 1)).alias("total")
    ).withColumn("emitted_at", F.lit(None).cast("bigint"))
    numbered = running(
        kept.withColumn("_allowed", F.when(c == ALLOWED, 1).otherwise(0)),
        [*keys, "window_start"],
        [seq],
        [Measure("_allowed_so_far", "sum", "_allowed")],
    )
    on_time = kept.groupBy(*keys, "window_start").agg(
        F.count(F.when(c == ON_TIME, 1)).alias("_on_time")
    )
    revisions = (
        numbered.where(F.col("lateness") == ALLOWED)
        .join(on_time, [*keys, "window_start"])
        .select(
            *keys,
            "window_start",
            "window_end",
            (F.col("_on_time") + F.col("_allowed_so_far")).alias("total"),
            F.col(seq).alias("emitted_at"),
        )
    )
    return first.unionByName(revisions)


def followup_timers(df: DataFrame, keys: list[str], ts: str, seq: str, delay_ms: int) -> DataFrame:
    """When each (key, ts + delay) follow-up fires as event time advances.

    A follow-up due at ``T``, first registered by row ``r``, fires at the
    first row ``s >= r`` by which some row with time greater than ``T`` has
    arrived.  That is ``max(r, first seq of any row with ts > T)``: a suffix
    minimum of ``seq`` in descending time order.  Rows are first reduced to
    one per distinct time (its smallest seq) and due times to distinct
    values, so equal times -- millions per millisecond on a large feed --
    never pile into one range of the scan; the answers are joined back on
    the due time.
    """
    due = (
        df.select(*keys, (F.col(ts) + F.lit(delay_ms)).alias("due_ts"), F.col(seq))
        .groupBy(*keys, "due_ts")
        .agg(F.min(seq).alias("_registered"))
    )
    # One small row per distinct time, read by every pass of the scan.
    times = cut_lineage(df.groupBy(F.col(ts).alias("_t")).agg(F.min(seq).alias("_s")))
    points = times.select((-F.col("_t")).alias("_neg_t"), F.lit(1).alias("_kind"), "_s")
    dues = times.select(
        (-F.col("_t") - F.lit(delay_ms)).alias("_neg_t"), F.lit(0).alias("_kind"), F.lit(None).cast("bigint").alias("_s")
    )
    scanned = running(points.unionByName(dues), [], ["_neg_t", "_kind"], [Measure("_first_after", "min", "_s")])
    answers = scanned.where(F.col("_kind") == 0).select((-F.col("_neg_t")).alias("due_ts"), "_first_after")
    fired_at = F.greatest(F.col("_registered"), F.col("_first_after"))
    return due.join(answers, ["due_ts"]).select(
        *keys,
        "due_ts",
        F.col("_first_after").isNotNull().alias("fired"),
        F.when(F.col("_first_after").isNotNull(), fired_at).alias("fire_seq"),
    )
