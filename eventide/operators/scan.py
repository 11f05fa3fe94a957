"""Ordered running aggregates that stay parallel under skew.

Many event operators need a value "so far" in arrival order: a running count
per URL, the largest event time seen before a click, the previous level of a
sensor.  The textbook plan, ``Window.partitionBy(key).orderBy(seq)``, sends
every row of a key to one task, and with no key at all sends the whole table
to one task.  A key that holds a third of the rows then becomes one enormous
task.

The scan here splits the order column into ranges of about equal row count
(quantiles of a hashed sample, whose size depends on the number of ranges
only).  A key with more rows than a range holds is cut along these ranges;
there are fewer such keys than ranges.  Any other key stays whole:

1. each row of a large key gets the index of its order range (``Bucketizer``:
   a JVM binary search over the split points);
2. one partial aggregate per (large key, range) gives a small summary table,
   however many small keys there are;
3. a window over that summary -- at most ``n_buckets`` rows per key -- gives
   the aggregate of all earlier ranges of the key;
4. joined back, a window over each (key, range) finishes the running value.

The summary is joined on (key, range), a partitioning the final window
reuses, so the rows cross the network once, as the plain window would.  Keys
are joined in a form that is never null, because a null-safe comparison would
hash on another expression and move every row again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_range_no"
CUT = "_is_cut"


@dataclass(frozen=True)
class Measure:
    """One running value.

    kind is ``count`` (rows), ``sum``, ``max``, ``min`` or ``prev`` (the
    column's value on the previous row of the key, null on the first).
    ``inclusive`` says whether the current row is part of its own running
    value; it is ignored for ``prev``.
    """

    name: str
    kind: str
    column: str | None = None
    inclusive: bool = True


def default_buckets(df: DataFrame) -> int:
    """Default number of order ranges: the session's shuffle parallelism."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


# Largest number of rows a range should hold, and sampled rows per range that place the split points.
ROWS_PER_RANGE = 4_000_000
SAMPLE_PER_RANGE = 1_000


def auto_splits(df: DataFrame, order_col: str, rows_per_range: int = ROWS_PER_RANGE) -> list[float]:
    """Split points giving at least the default number of ranges and about ``rows_per_range`` rows each at most."""
    rows = df.count()
    return order_splits(df, order_col, max(default_buckets(df), -(-rows // rows_per_range)), rows)


def order_splits(df: DataFrame, order_col: str, n_buckets: int, rows: int | None = None) -> list[float]:
    """Split points cutting ``order_col`` into ``n_buckets`` near-equal ranges.

    They are quantiles of a sample drawn by a hash of the order value, so what
    meets in one task grows with the number of ranges, not with the rows.
    """
    if n_buckets <= 1:
        return []
    rows = df.count() if rows is None else rows
    every = max(1, rows // (n_buckets * SAMPLE_PER_RANGE))
    sample = df.where(F.pmod(F.xxhash64(order_col), F.lit(every)) == 0)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    points = sample.agg(F.percentile_approx(F.col(order_col), probs, max(10000, 20 * n_buckets)).alias("p")).first()["p"]
    return sorted({float(p) for p in points or [] if p is not None})


def with_range(df: DataFrame, order_col: str, splits: list[float], name: str = BUCKET) -> DataFrame:
    """Add the order-range index of every row (0 when there is one range)."""
    if not splits:
        return df.withColumn(name, F.lit(0))
    tmp = f"{name}_d"
    bucketizer = Bucketizer(
        splits=[float("-inf"), *splits, float("inf")],
        inputCol=f"{name}_in",
        outputCol=tmp,
        handleInvalid="keep",
    )
    staged = df.withColumn(f"{name}_in", F.col(order_col).cast("double"))
    return (
        bucketizer.transform(staged)
        .withColumn(name, F.col(tmp).cast("int"))
        .drop(tmp, f"{name}_in")
    )


def with_key_range(df: DataFrame, keys: list[str], order_col: str, n_buckets: int | None = None,
                   rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add the order range of every row within its key, and whether the key is cut into ranges at all.

    A key is cut if it has more rows than the average range, so fewer keys than
    ranges are, and their list is small enough to broadcast.  All rows of another
    key are in range 0.  ``keys`` must not be null; without any, the whole table
    is one key.  Unless ``n_buckets`` is given, there are enough ranges for about
    ``rows_per_range`` rows each at most.
    """
    rows = df.count()
    splits = order_splits(df, order_col, n_buckets or max(default_buckets(df), -(-rows // rows_per_range)), rows)
    ranged = with_range(df, order_col, splits)
    if not keys or not splits:
        return ranged.withColumn(CUT, F.lit(bool(splits)))
    large = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > rows / (len(splits) + 1))
    marked = ranged.join(F.broadcast(large.select(*keys, F.lit(True).alias(CUT))), keys, "left")
    return marked.withColumns({BUCKET: F.when(F.col(CUT), F.col(BUCKET)).otherwise(0), CUT: F.col(CUT).isNotNull()})


def _summary_agg(m: Measure, order: list) -> Column:
    alias = f"_s_{m.name}"
    if m.kind == "count":
        return F.count(F.lit(1)).alias(alias)
    if m.kind == "sum":
        return F.sum(m.column).alias(alias)
    if m.kind == "max":
        return F.max(m.column).alias(alias)
    if m.kind == "min":
        return F.min(m.column).alias(alias)
    if m.kind == "prev":
        return F.max_by(F.col(m.column), F.struct(*[o for o in order if isinstance(o, str)])).alias(alias)
    raise ValueError(f"unknown running kind: {m.kind}")


def _prefix(m: Measure, keys: list[str]) -> Column:
    s = F.col(f"_s_{m.name}")
    ordered = Window.partitionBy(*keys).orderBy(BUCKET)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    if m.kind in ("count", "sum"):
        out = F.sum(s).over(before)
    elif m.kind == "max":
        out = F.max(s).over(before)
    elif m.kind == "min":
        out = F.min(s).over(before)
    else:
        out = F.lag(s, 1).over(ordered)
    return out.alias(f"_p_{m.name}")


def _finish(m: Measure, keys: list[str], order: list) -> Column:
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    frame = w.rowsBetween(Window.unboundedPreceding, 0 if m.inclusive else -1)
    pre = F.col(f"_p_{m.name}")
    if m.kind == "count":
        inner = F.count(F.lit(1)).over(frame)
        return (F.coalesce(pre, F.lit(0)) + inner).alias(m.name)
    if m.kind == "sum":
        inner = F.sum(m.column).over(frame)
        return F.when(pre.isNull() & inner.isNull(), F.lit(None)).otherwise(
            F.coalesce(pre, F.lit(0)) + F.coalesce(inner, F.lit(0))
        ).alias(m.name)
    if m.kind == "max":
        return F.greatest(pre, F.max(m.column).over(frame)).alias(m.name)
    if m.kind == "min":
        return F.least(pre, F.min(m.column).over(frame)).alias(m.name)
    first_in_range = F.row_number().over(w) == 1
    return F.when(first_in_range, pre).otherwise(F.lag(m.column, 1).over(w)).alias(m.name)


def never_null(df: DataFrame, key: str) -> Column:
    """A key as text that tells null from every value."""
    value = F.col(key)
    if df.schema[key].dataType.typeName() in ("double", "float"):
        value = value + F.lit(0.0)  # -0.0 and 0.0 are one key
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def running(
    df: DataFrame,
    keys: list[str],
    order: list,
    measures: list[Measure],
    n_buckets: int | None = None,
) -> DataFrame:
    """Add running values per key in ``order`` (ties must not occur).

    ``order[0]`` must name a numeric column; it decides the ranges, and the
    full ``order`` list (names, or sort expressions after the first) decides
    the order inside a range.  Rows with equal ``order[0]`` always share a
    range.  Keys may be null; null keys form one group, as in ``groupBy``.
    """
    names = [f"_e{i}" for i in range(len(keys))]
    named = df.withColumns({name: never_null(df, key) for name, key in zip(names, keys)})
    ranged = with_key_range(named, names, order[0], n_buckets)
    part = [*names, BUCKET]

    summary = ranged.where(CUT).groupBy(*part).agg(*[_summary_agg(m, order) for m in measures])
    summary = summary.select(*part, *[_prefix(m, names) for m in measures])
    joined = ranged.join(summary, part, "left")
    out = joined.select("*", *[_finish(m, names, order) for m in measures])
    return out.drop(*part, CUT, *[f"_p_{m.name}" for m in measures])


def row_numbers(df: DataFrame, keys: list[str], order: list[str], name: str = "row_no",
                n_buckets: int | None = None) -> DataFrame:
    """1-based position of every row within its key, in ``order``."""
    return running(df, keys, order, [Measure(name, "count")], n_buckets)
