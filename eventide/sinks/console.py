"""Console output with an optional label, for batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_lines(df: DataFrame, label: str | None = None) -> DataFrame:
    """``label`` and ``line``: each row rendered as ``label> {json}`` text."""
    body = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    line = F.concat(F.lit(f"{label}> "), body) if label else body
    return df.select(F.lit(label).cast("string").alias("label"), line.alias("line"))


def _print_lines(rows) -> None:
    for row in rows:
        print(row["line"], flush=True)


def print_rows(df: DataFrame, label: str | None = None):
    """Print every row, from the tasks that hold it; a stream returns its query."""
    lines = labelled_lines(df, label).select("line")
    if df.isStreaming:
        return lines.writeStream.foreachBatch(lambda batch, _: batch.foreachPartition(_print_lines)).start()
    lines.foreachPartition(_print_lines)
    return None
