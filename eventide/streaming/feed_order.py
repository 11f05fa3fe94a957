"""Whole-stream jobs in arrival order, each batch of which equals a piece of the batch query.

The jobs are ``foreachBatch`` functions for streams whose batches arrive in order
of ``seq``.  Inside a batch they run the batch operators, spread over all tasks; from
batch to batch they carry one row (``eventide.streaming.carried``), so neither state
nor rereading grows with the length of the stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.joins import latest_control
from eventide.operators.lateness import lateness_audit
from eventide.operators.windows import whole_feed_groups
from eventide.session import cut_lineage
from eventide.streaming.carried import Carried

Sink = Callable[[DataFrame, int], None]


def audit_lateness(state: str, sink: Sink, delay_ms: int = 2000) -> Sink:
    """Every click with the largest event time of the stream so far, its watermark and lateness."""
    largest = Carried(state, "ts long")

    def each(batch: DataFrame, batch_id: int) -> None:
        before = largest.before(batch.sparkSession, batch_id)
        floor = F.lit(before["ts"] if before else None).cast("long")
        sink(lateness_audit(batch.select("seq", "ts"), "ts", "seq", delay_ms, floor), batch_id)
        largest.store(batch.agg(F.greatest(F.max("ts"), floor).alias("ts")), batch_id)

    return each


def group_maxima(state: str, sink: Sink, n: int = 5) -> Sink:
    """The largest event time of every ``n`` consecutive clicks of the stream, with the first one's URL.

    A group that a batch leaves unfinished is carried as one row and completed by later batches.
    """
    schema = "rows long, open_rows long, first_seq long, first_url string, max_ts long"
    progress = Carried(state, schema)

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = progress.before(spark, batch_id)
        done = before["rows"] if before else 0
        groups = cut_lineage(whole_feed_groups(batch.select("seq", "url", "ts"), n, done))
        if before and before["open_rows"]:
            group = (done // n, before["open_rows"], before["first_seq"], before["first_url"], before["max_ts"])
            opened = spark.createDataFrame([group], groups.schema)
            groups = groups.unionByName(opened).groupBy("group_no").agg(
                F.sum("rows").alias("rows"),
                F.min("first_seq").alias("first_seq"),
                F.min_by("first_url", "first_seq").alias("first_url"),
                F.max("max_ts").alias("max_ts"),
            )
        sink(groups.where(F.col("rows") == n).drop("rows"), batch_id)
        # At most one group is unfinished; without one, its columns are null.
        unfinished = groups.where(F.col("rows") < n).agg(
            F.lit(done + batch.count()).cast("long").alias("rows"),
            F.max("rows").alias("open_rows"),
            *(F.max(c).alias(c) for c in ("first_seq", "first_url", "max_ts")),
        )
        progress.store(unfinished, batch_id)

    return each


def follow_control(control: Callable[[], DataFrame], state: str, sink: Sink) -> Sink:
    """Every click with ``flag``, the latest control message before it.

    ``control`` opens the table of control messages (``seq``, ``flag``) anew for every
    batch.  Only messages later than the carried one and earlier than the batch's last
    click are read; a filter on ``seq`` reaches the scan.  A message must be in the table
    before a click that follows it arrives.
    """
    latest = Carried(state, "seq long, flag string")

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = latest.before(spark, batch_id)
        known = before["seq"] if before else None
        last = batch.agg(F.max("seq")).first()[0]
        messages = control().select("seq", "flag")
        messages = messages.where(F.col("seq") < F.lit(last).cast("long"))
        if known is not None:
            carried = spark.createDataFrame([(known, before["flag"])], "seq long, flag string")
            messages = messages.where(F.col("seq") > known).unionByName(carried)
        clicks = batch.select("seq", "user", "url")
        sink(latest_control(clicks, messages, "seq", "flag"), batch_id)
        newest = messages.agg(F.max(F.struct("seq", "flag")).alias("latest"))
        latest.store(newest.select("latest.seq", "latest.flag"), batch_id)

    return each
