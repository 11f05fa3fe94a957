"""Time, session and count windows.

Time windows use epoch-aligned ``[start, end)`` ranges on a millisecond
column.  Aggregates are plain ``groupBy`` aggregations, so Spark combines
partial results map-side before the shuffle and a hot key only costs its
partial rows.  Session and count windows depend on order; they are built on
the range-split scan of ``eventide.operators.scan`` so no key, however hot,
lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import hop_starts, tumble_start
from eventide.operators.scan import BUCKET, CUT, Measure, never_null, running, with_key_range


def assign_tumbling(df: DataFrame, ts: str, size_ms: int) -> DataFrame:
    """Add ``window_start``/``window_end`` of the tumbling window of ``ts``."""
    start = tumble_start(ts, size_ms)
    return df.withColumn("window_start", start).withColumn(
        "window_end", F.col("window_start") + F.lit(size_ms)
    )


def assign_sliding(df: DataFrame, ts: str, size_ms: int, slide_ms: int) -> DataFrame:
    """One row per (row, sliding window holding it)."""
    return df.withColumn("window_start", F.explode(hop_starts(ts, size_ms, slide_ms))).withColumn(
        "window_end", F.col("window_start") + F.lit(size_ms)
    )


def tumbling_counts(df: DataFrame, keys: list[str], ts: str, size_ms: int, name: str = "count") -> DataFrame:
    """Rows per key per tumbling window."""
    return (
        assign_tumbling(df, ts, size_ms)
        .groupBy(*keys, "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias(name))
    )


def sliding_counts(
    df: DataFrame, keys: list[str], ts: str, size_ms: int, slide_ms: int, name: str = "count"
) -> DataFrame:
    """Rows per key per sliding window; each row counts in every window holding it."""
    return (
        assign_sliding(df, ts, size_ms, slide_ms)
        .groupBy(*keys, "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias(name))
    )


def window_traffic(df: DataFrame, ts: str, user: str, size_ms: int) -> DataFrame:
    """Page views, exact unique visitors and their ratio per tumbling window.

    Distinct users are counted by deduplicating (window, user) first, which
    Spark plans as two partial aggregations, so no window ever holds a set of
    users in one buffer.
    """
    w = assign_tumbling(df, ts, size_ms)
    return (
        w.groupBy("window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct(F.col(user)).alias("uv"))
        .withColumn("ratio", F.col("uv") / F.col("pv"))
    )


def approx_visitors(df: DataFrame, ts: str, user: str, size_ms: int, lg_k: int = 16) -> DataFrame:
    """Estimated distinct users per tumbling window with an HLL sketch.

    The sketch (``hll_sketch_agg``) keeps exact coupon lists while a window
    is small and switches to a fixed ``2**lg_k``-register array when it grows,
    so memory per window is bounded (about 32 KiB at the default) and the
    relative error stays near ``1.04 / sqrt(2**lg_k)``.  Sketches merge, so
    partial sketches combine before the shuffle; repeated rows and nulls do
    not change them.
    """
    return (
        assign_tumbling(df, ts, size_ms)
        .groupBy("window_start", "window_end")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(user), lg_k)).alias("uv_est"))
    )


def top_n_per_window(counts: DataFrame, item: str, n: int, count_col: str = "count") -> DataFrame:
    """The ``n`` items with the highest count per window, ties by item ascending.

    ``row_number() <= n`` is planned as a per-partition group limit before
    the shuffle, so each task forwards at most ``n`` rows per window.
    """
    w = Window.partitionBy("window_start").orderBy(F.col(count_col).desc(), F.col(item).asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def sessionize(
    df: DataFrame, keys: list[str], ts: str, gap: int, seq: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Add ``session_start``: the first ``ts`` of each row's session.

    A session of a key is a run of rows, sorted by ``ts`` (then ``seq``),
    whose consecutive times differ by at most ``gap``.  ``ts`` may be any
    orderable numeric column (milliseconds, microseconds).

    Large keys are cut into ranges of ``ts``: inside a range, ``lag`` finds the
    session starts; a summary per (large key, range) -- first and last time and
    the latest start inside -- is small, so a window over it carries starts
    across range borders.  A hot key is thus spread over many tasks.
    """
    order = [ts] + ([seq] if seq else [])
    # Keys that are never null, so that windows and join share one exchange.
    names = [f"_e{i}" for i in range(len(keys))]
    named = df.withColumns({name: never_null(df, key) for name, key in zip(names, keys)})
    ranged = with_key_range(named, names, ts, n_buckets)
    part = [*names, BUCKET]
    w = Window.partitionBy(*part).orderBy(*order)
    t = F.col(ts)
    prev = F.lag(t, 1).over(w)
    inner = ranged.select(
        "*",
        F.when((prev.isNull() & ~F.col(CUT)) | (t - prev > F.lit(gap)), t).alias("_inner_start"),
    ).withColumn(
        "_inner_running", F.max("_inner_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    summary = inner.where(CUT).groupBy(*part).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.max("_inner_start").alias("_inner_max")
    )
    ordered = Window.partitionBy(*names).orderBy(BUCKET)
    prev_last = F.lag("_last", 1).over(ordered)
    summary = summary.select(
        *part,
        "_first",
        "_inner_max",
        F.when(prev_last.isNull() | (F.col("_first") - prev_last > F.lit(gap)), F.col("_first")).alias(
            "_range_start"
        ),
    )
    summary = summary.select(
        *part,
        "_range_start",
        F.max(F.greatest("_range_start", "_inner_max"))
        .over(ordered.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carried_start"),
    )
    joined = inner.join(summary, part, "left")
    return joined.withColumn(
        "session_start", F.greatest("_inner_running", "_range_start", "_carried_start")
    ).drop(
        *part,
        CUT,
        "_inner_start",
        "_inner_running",
        "_range_start",
        "_carried_start",
    )


def session_counts(df: DataFrame, keys: list[str], ts: str, gap: int) -> DataFrame:
    """Rows per session: ``session_start``, ``session_end`` (last + gap), ``count``."""
    s = sessionize(df, keys, ts, gap)
    return s.groupBy(*keys, "session_start").agg(
        (F.max(ts) + F.lit(gap)).alias("session_end"), F.count(F.lit(1)).alias("count")
    )


def count_windows(df: DataFrame, keys: list[str], order: list[str], n: int, value: str) -> DataFrame:
    """Sum of ``value`` over consecutive groups of ``n`` rows per key; full groups only."""
    numbered = running(df, keys, order, [Measure("_row_no", "count")])
    grouped = numbered.withColumn("group_no", F.floor((F.col("_row_no") - 1) / n).cast("bigint"))
    return (
        grouped.groupBy(*keys, "group_no")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.min(order[0]).alias("first_seq"),
            F.max(order[0]).alias("last_seq"),
            F.sum(value).cast("bigint").alias("vc_sum"),
        )
        .where(F.col("_rows") == n)
        .drop("_rows")
    )


def whole_feed_groups(clicks: DataFrame, n: int, done: int = 0) -> DataFrame:
    """Consecutive groups of ``n`` clicks of one feed in order of ``seq``, ``done`` clicks having come before.

    Per group: ``group_no``, its ``rows`` in ``clicks``, ``first_seq``, ``first_url`` and ``max_ts``.
    """
    numbered = running(clicks, [], ["seq"], [Measure("_row_no", "count")])
    group = F.floor((F.col("_row_no") - 1 + done) / n).cast("bigint")
    return numbered.groupBy(group.alias("group_no")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("seq").alias("first_seq"),
        F.min_by("url", "seq").alias("first_url"),
        F.max("ts").alias("max_ts"),
    )


def sliding_count_windows(
    df: DataFrame, keys: list[str], seq: str, size: int, slide: int, value: str
) -> DataFrame:
    """On every ``slide``-th row of a key, the sum over its last ``size`` rows.

    Each row is sent to the (at most ``ceil(size / slide)``) emitting rows whose
    frame holds it, then a ``groupBy`` adds them up: no per-key buffer, and
    partial sums combine before the shuffle.
    """
    numbered = running(df, keys, [seq], [Measure("_k", "count")])
    k = F.col("_k")
    # Emitting positions e = slide * j with k <= e <= k + size - 1.
    first = (F.floor((k + F.lit(slide - 1)) / slide) * slide).cast("bigint")
    last = k + F.lit(size - 1)
    targets = F.when(
        first <= last, F.sequence(first, last, F.lit(slide).cast("bigint"))
    ).otherwise(F.array().cast("array<bigint>"))
    fanned = numbered.select(*keys, seq, value, k, F.explode(targets).alias("_emit"))
    return (
        fanned.groupBy(*keys, "_emit")
        .agg(
            F.max(F.when(k == F.col("_emit"), F.col(seq))).alias("emit_seq"),
            F.count(F.lit(1)).cast("int").alias("n_rows"),
            F.sum(value).cast("bigint").alias("vc_sum"),
        )
        .where(F.col("emit_seq").isNotNull())
        .drop("_emit")
    )


def ms_bounds(start: Column, end: Column) -> list[Column]:
    """Window bounds of ``window()`` structs as epoch milliseconds."""
    return [F.unix_millis(start).alias("window_start"), F.unix_millis(end).alias("window_end")]
