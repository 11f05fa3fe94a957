"""Window arithmetic on epoch-millisecond columns.

Windows are half-open ``[start, start + size)`` and aligned to the epoch, the
same rule as Spark's ``window()``; computing them on the ``BIGINT`` directly
keeps the batch plans inside whole-stage code generation and exact to the
millisecond, with negative times floored correctly (``pmod``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tumble_start(ts: str | Column, size_ms: int) -> Column:
    """Start of the tumbling window holding ``ts``."""
    t = _c(ts)
    return t - F.pmod(t, F.lit(size_ms))


def hop_starts(ts: str | Column, size_ms: int, slide_ms: int) -> Column:
    """Starts of every sliding window holding ``ts``, oldest first.

    A row belongs to ``ceil(size / slide)`` windows; the array is exploded
    by the caller.
    """
    t = _c(ts)
    last = t - F.pmod(t, F.lit(slide_ms))
    first = last - F.lit((-(-size_ms // slide_ms) - 1) * slide_ms)
    starts = F.sequence(first, last, F.lit(slide_ms))
    return F.filter(starts, lambda s: (s <= t) & (t < s + F.lit(size_ms)))


def event_time(ts_ms: str | Column) -> Column:
    """Event time as a UTC ``TIMESTAMP`` for watermarks and ``window()``."""
    return F.timestamp_millis(_c(ts_ms))


def millis(ts: str | Column) -> Column:
    """A ``TIMESTAMP`` as epoch milliseconds, rounded down."""
    return F.unix_millis(_c(ts))


def micros(ts: str | Column) -> Column:
    """A ``TIMESTAMP`` as epoch microseconds."""
    return F.unix_micros(_c(ts))


def with_event_time(df: DataFrame, ts_ms: str = "ts", delay: str = "0 seconds", name: str = "event_time") -> DataFrame:
    """Add ``event_time`` from a millisecond column and a watermark tolerating ``delay`` of disorder.

    ``delay`` of ``"0 seconds"`` is the form for ordered input.
    """
    return df.withColumn(name, event_time(ts_ms)).withWatermark(name, delay)
