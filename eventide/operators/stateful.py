"""Per-key state carried along arrival order, as batch operators.

Each function answers "after each row, what does the key's state hold?" for
the whole table at once.  All of them cut large keys into ranges of the
arrival order (see ``eventide.operators.scan``) so a hot key is spread over
many tasks; the state carried across range borders is a small summary per
(large key, range).  The streaming forms live in ``eventide.streaming``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventide.operators.scan import BUCKET, CUT, Measure, never_null, running, with_key_range
from eventide.session import cut_lineage

KEY = "_key_text"


def jump_alerts(df: DataFrame, key: str, seq: str, value: str, threshold: int) -> DataFrame:
    """Rows whose value differs from the key's previous value by more than ``threshold``."""
    prev = running(df, [key], [seq], [Measure("prev_" + value, "prev", value)])
    p = F.col("prev_" + value)
    return prev.where(p.isNotNull() & (F.abs(F.col(value) - p) > F.lit(threshold)))


def _ranged(df: DataFrame, key: str, seq: str, n_buckets: int | None) -> DataFrame:
    """Rows with their order range and a form of the key that is never null."""
    return with_key_range(df.withColumn(KEY, never_null(df, key)), [KEY], seq, n_buckets)


def _push(rows: DataFrame, value: str, window: WindowSpec, n: int, carried: bool = False) -> DataFrame:
    """Add ``_top0`` to ``_top{n-1}``: the ``n`` largest values so far.

    The largest is a running maximum.  What it leaves behind on each row, the
    smaller of the new value and the maximum before, has the second largest as
    its own running maximum, and so on.  With ``carried``, the columns
    ``_from{i}`` hold the largest values before the first row.
    """
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_pushed", F.col(value))
    for i in range(n):
        highest = F.max("_pushed").over(before)
        rows = rows.withColumn("_held", F.greatest(F.col(f"_from{i}"), highest) if carried else highest)
        held, pushed = F.col("_held"), F.col("_pushed")
        rows = rows.withColumns({
            f"_top{i}": F.greatest(held, pushed),
            "_pushed": F.when(held.isNotNull() & pushed.isNotNull(), F.least(held, pushed)),
        })
    return rows


def running_top_n(df: DataFrame, key: str, seq: str, value: str, n: int,
                  n_buckets: int | None = None) -> DataFrame:
    """After each row, the key's ``n`` largest values so far, descending, repeats kept.

    The largest values of each (key, range), found by a group limit, are small;
    running over them gives what is carried into every range.
    """
    ranged = _ranged(df.select(key, seq, value), key, seq, n_buckets)
    part = [KEY, BUCKET]
    tops = [f"_top{i}" for i in range(n)]
    largest = (
        ranged.where(CUT)
        .withColumn("_r", F.row_number().over(Window.partitionBy(*part).orderBy(F.col(value).desc())))
        .where(F.col("_r") <= n)
    )
    by_range = Window.partitionBy(KEY).orderBy(BUCKET)
    pushed = _push(largest, value, Window.partitionBy(KEY).orderBy(BUCKET, "_r"), n)
    # Running maxima never fall, so a range's last ones are its largest.
    after = pushed.groupBy(*part).agg(*[F.max(t).alias(t) for t in tops])
    carried = after.select(*part, *[F.lag(t).over(by_range).alias(f"_from{i}") for i, t in enumerate(tops)])
    joined = ranged.join(carried, part, "left")
    out = _push(joined, value, Window.partitionBy(*part).orderBy(seq), n, carried=True)
    return out.select(seq, key, F.array_compact(F.array(*tops)).alias("top"))


def running_distinct(df: DataFrame, key: str, seq: str, value: str,
                     n_buckets: int | None = None) -> DataFrame:
    """After each row, the ascending distinct values of its key so far, and whether it is new.

    A value is new at its first row, found with a ``groupBy`` (key, value)
    minimum; the growing set is then a running collection of first
    sightings only, carried across ranges by a per-(key, range) summary.
    """
    first = df.groupBy(key, value).agg(F.min(seq).alias("_first_seq"))
    flagged = df.join(first, [key, value]).withColumn("new_level", F.col(seq) == F.col("_first_seq"))
    # The flagged rows feed the split, summary and finishing passes.
    ranged = _ranged(cut_lineage(flagged.drop("_first_seq")), key, seq, n_buckets)
    part = [KEY, BUCKET]
    new_value = F.when(F.col("new_level"), F.col(value))
    summary = ranged.where(CUT).groupBy(*part).agg(F.collect_list(new_value).alias("_range_new"))
    ordered = Window.partitionBy(KEY).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *part, F.flatten(F.collect_list("_range_new").over(ordered)).alias("_carried")
    )
    joined = ranged.join(summary, part, "left")
    w = Window.partitionBy(*part).orderBy(seq).rowsBetween(Window.unboundedPreceding, 0)
    inner = F.collect_list(new_value).over(w)
    return joined.select(
        seq,
        key,
        F.array_sort(F.concat(F.coalesce("_carried", F.array().cast("array<int>")), inner)).alias("levels"),
        "new_level",
    )


def recent_history(df: DataFrame, key: str, seq: str, value: str, cap: int,
                   n_buckets: int | None = None) -> DataFrame:
    """After each row, the values of the key's last ``cap`` rows, oldest first, nulls kept.

    Inside a range a bounded ``rowsBetween(1 - cap, 0)`` frame collects the
    tail.  Only the first ``cap - 1`` rows of a range reach into earlier ranges;
    they alone are given the last values from there.
    """
    ranged = _ranged(df.select(key, seq, value), key, seq, n_buckets)
    part = [KEY, BUCKET]
    boxed = F.struct(F.col(seq).alias("s"), F.col(value).alias("v"))
    w_last = Window.partitionBy(*part).orderBy(F.col(seq).desc())
    tails = (
        ranged.where(CUT)
        .withColumn("_r", F.row_number().over(w_last))
        .where(F.col("_r") < cap)
        .groupBy(*part)
        .agg(F.array_sort(F.collect_list(boxed)).alias("_tail"))
    )
    before = Window.partitionBy(KEY).orderBy(BUCKET).rowsBetween(-cap, -1)
    earlier = F.array_sort(F.flatten(F.collect_list("_tail").over(before)))
    carried = tails.select(*part, earlier.alias("_all")).select(
        F.col(KEY).alias("_k"), F.col(BUCKET).alias("_b"), _last("_all", cap - 1).alias("_carried")
    )
    w = Window.partitionBy(*part).orderBy(seq)
    rows = ranged.select(
        "*", F.row_number().over(w).alias("_n"), F.collect_list(boxed).over(w.rowsBetween(1 - cap, 0)).alias("_inner")
    )
    joined = rows.join(carried, (F.col(KEY) == F.col("_k")) & (F.col(BUCKET) == F.col("_b")) & (F.col("_n") < cap), "left")
    merged = joined.withColumn("_merged", F.when(F.col("_carried").isNull(), F.col("_inner")).otherwise(F.concat("_carried", "_inner")))
    return merged.select(seq, key, F.transform(_last("_merged", cap), lambda x: x["v"]).alias("history"))


def _last(array: str, n: int) -> Column:
    """The last ``n`` elements of an array column."""
    size = F.size(array)
    return F.slice(array, F.greatest(size - F.lit(n) + 1, F.lit(1)), F.lit(n))
