"""File sinks: JSON lines bucketed into folders by receive minute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def minute_bucket(ts: str | Column, pattern: str = "yyyy-MM-dd HH-mm") -> Column:
    """Folder name of a receive time (session time zone, UTC by default)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(col, pattern)


def write_bucketed_lines(df: DataFrame, path: str, bucket: str = "bucket", line: str = "line",
                         checkpoint: str | None = None, max_records_per_file: int | None = None,
                         trigger_seconds: int = 10, available_now: bool = False):
    """Write ``line`` text under ``path/bucket=<value>/`` folders.

    A batch frame is written once (``maxRecordsPerFile`` caps file size); a
    stream appends one set of files per trigger.  The file sink records each
    committed batch in ``_spark_metadata`` and the checkpoint records source
    progress, so after a restart no line is lost or written twice; the
    trigger interval and record cap stand in for size and age based rolling.
    ``available_now`` processes what exists and stops.
    """
    out = df.select(F.col(bucket), F.col(line).alias("value"))
    if df.isStreaming:
        w = (
            out.writeStream.format("text")
            .partitionBy(bucket)
            .option("path", path)
            .option("checkpointLocation", checkpoint)
        )
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=f"{trigger_seconds} seconds")
        if max_records_per_file:
            w = w.option("maxRecordsPerFile", max_records_per_file)
        return w.start()
    w = out.write.mode("append").partitionBy(bucket)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.text(path)
    return None
