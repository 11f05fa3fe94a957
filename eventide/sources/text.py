"""Text files: one row per line, bounded or as a stream.

Lines are split on LF only and one trailing CR is removed, so a lone CR
inside a line stays part of it (Spark's default would also split there).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _strip_cr(df: DataFrame) -> DataFrame:
    return df.select(F.regexp_replace("value", "\r\\z", "").alias("value"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every text file under ``path`` (a file, folder or glob)."""
    return _strip_cr(spark.read.option("lineSep", "\n").text(path))


def stream_lines(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """New text files of a watched folder, one row per line, as a stream.

    Each file is read once; the processed files are recorded in the query's
    checkpoint, so a restarted query neither skips nor repeats a file.  Run
    with ``trigger(availableNow=True)`` to process what exists and stop.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return _strip_cr(reader.text(path))


def stream_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket, as a stream (no replay: for demos only)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
