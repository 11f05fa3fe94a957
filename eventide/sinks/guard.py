"""A data-quality gate in front of any writer.

Every batch is checked before anything is written: when a row breaks the
rule, the job fails naming the row and the sink receives nothing of that
batch.  On a stream the failed batch is not committed, so a restart from the
checkpoint resumes at that batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class GateFailure(RuntimeError):
    """A batch held a row that the gate forbids."""


def offending(df: DataFrame, bad: Column) -> DataFrame:
    """Rows breaking the rule."""
    return df.where(F.coalesce(bad, F.lit(False)))


def guarded_write(df: DataFrame, bad: Column, ident: str, write: Callable[[DataFrame], None]) -> None:
    """Check a batch, then write it whole, or raise naming the first offending row."""
    first = offending(df, bad).select(ident).orderBy(ident).limit(1).collect()
    if first:
        raise GateFailure(f"forbidden content in {ident}={first[0][0]}")
    write(df)


def guarded_stream(df: DataFrame, bad: Column, ident: str, write: Callable[[DataFrame], None],
                   checkpoint: str, available_now: bool = True):
    """Run ``guarded_write`` on every micro-batch of a stream (returns the query)."""

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            guarded_write(batch, bad, ident, write)
        finally:
            batch.unpersist()

    w = df.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()
