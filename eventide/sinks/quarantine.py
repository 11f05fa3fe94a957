"""Quarantine table: records that did not parse, with the reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_quarantine(parsed: DataFrame, path: str, checkpoint: str | None = None, reason: str = "error",
                     available_now: bool = False):
    """Append the records of ``parsed`` whose ``reason`` column is set to a parquet table.

    ``parsed`` is what the parsers return for broker records.  A stream needs a
    ``checkpoint``; it writes each bad record once, also after a restart, and the
    query is returned.
    """
    bad = parsed.where(F.col(reason).isNotNull()).select(
        "topic", "msg_partition", "msg_offset", "msg_time", "msg_value", F.col(reason).alias("reason")
    )
    if not parsed.isStreaming:
        bad.write.mode("append").parquet(path)
        return None
    writer = bad.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
