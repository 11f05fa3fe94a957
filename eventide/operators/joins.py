"""Joins over event time and arrival order.

* ``interval_join``: equi-join plus a time range, e.g. details from 2 s
  before to 3 s after their order.  Spark plans it as a sort-merge join on
  the key with the range as a join condition; on streams the same call with
  watermarks on both sides lets Spark drop buffered rows once no match is
  possible.
* ``window_join``: equi-join of rows falling in the same tumbling window, a
  join on (key, window start).
* ``latest_control``: each row tagged with the latest control message that
  arrived before it -- an as-of join on arrival order.  The control feed
  grows with the data, so instead of broadcasting it the two feeds are
  unioned and a running maximum of (seq, flag) carries the latest message
  forward through the range-split scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import Measure, running
from eventide.operators.windows import assign_tumbling


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ts: str,
    right_ts: str,
    lower_ms: int,
    upper_ms: int,
    lower_open: bool = False,
    upper_open: bool = False,
) -> DataFrame:
    """Pairs with equal non-null keys and ``l + lower <(=) r <(=) l + upper``.

    Both inputs must already carry distinct column names except ``key``.
    """
    lt, rt = left[left_ts], right[right_ts]
    lo = lt + F.lit(lower_ms)
    hi = lt + F.lit(upper_ms)
    cond_lo = rt > lo if lower_open else rt >= lo
    cond_hi = rt < hi if upper_open else rt <= hi
    return left.join(right, (left[key] == right[key]) & cond_lo & cond_hi, "inner").drop(right[key])


def window_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                size_ms: int) -> DataFrame:
    """Pairs with equal non-null keys whose times fall in the same tumbling window."""
    lw = assign_tumbling(left, left_ts, size_ms)
    rw = assign_tumbling(right, right_ts, size_ms).drop("window_end")
    return lw.join(rw, [key, "window_start"], "inner")


def latest_control(rows: DataFrame, control: DataFrame, seq: str, flag: str) -> DataFrame:
    """Add ``flag``: the value of the control row with the largest ``seq`` below each row's.

    Rows with no earlier control message get null.  ``seq`` values of the two
    feeds never coincide.
    """
    payload = [c for c in rows.columns if c != seq]
    tagged_rows = rows.select(
        seq, *payload, F.lit(None).cast("struct<s:bigint,f:string>").alias("_ctl"), F.lit(True).alias("_is_row")
    )
    ctl = control.select(
        F.col(seq),
        *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in payload],
        F.struct(F.col(seq).cast("bigint").alias("s"), F.col(flag).alias("f")).alias("_ctl"),
        F.lit(False).alias("_is_row"),
    )
    both = tagged_rows.unionByName(ctl)
    scanned = running(both, [], [seq], [Measure("_gov", "max", "_ctl", inclusive=False)])
    return scanned.where("_is_row").select(seq, *payload, F.col("_gov.f").alias(flag))
