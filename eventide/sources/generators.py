"""Synthetic inputs generated in parallel from ``spark.range`` or the rate source.

Both generators are deterministic functions of the row index, so a rerun
gives the same rows and every task generates its own slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How many users and pages generated clicks are drawn from, uniformly.
N_CHOICES = 5


def _pick(prefix: str, index, salt: int):
    return F.concat(F.lit(prefix), F.pmod(F.xxhash64(F.lit(salt), index), F.lit(N_CHOICES)).cast("string"))


def clicks_from_index(df: DataFrame, index: str, start_ms: int, step_ms: int, seed: int) -> DataFrame:
    """One click per row: user and URL drawn uniformly by a seeded hash of the index."""
    i = F.col(index)
    return df.select(
        _pick("user-", i, seed).alias("user"),
        _pick("/page/", i, seed + 1).alias("url"),
        (F.lit(start_ms) + i * F.lit(step_ms)).alias("ts"),
    )


def generate_clicks(spark: SparkSession, n: int, start_ms: int = 0, step_ms: int = 1000, seed: int = 1) -> DataFrame:
    """``n`` clicks, one every ``step_ms`` of event time, as a table."""
    return clicks_from_index(spark.range(n), "id", start_ms, step_ms, seed)


def stream_clicks(spark: SparkSession, rows_per_second: int = 1, seed: int = 1) -> DataFrame:
    """An endless click stream at ``rows_per_second``, stamped with the rate source's time."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return rate.select(
        _pick("user-", F.col("value"), seed).alias("user"),
        _pick("/page/", F.col("value"), seed + 1).alias("url"),
        F.unix_millis("timestamp").alias("ts"),
    )


def generate_sequence(spark: SparkSession, n: int, repeatable: bool = True) -> DataFrame:
    """``n`` rows of ``<token>--<index>``; the token is an md5 of the index, or a random UUID."""
    token = F.md5(F.col("id").cast("string")) if repeatable else F.expr("uuid()")
    return spark.range(n).select(F.concat_ws("--", token, F.col("id").cast("string")).alias("value"))


def stream_sequence(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    """``<md5>--<index>`` rows at ``rows_per_second`` from the rate source."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return rate.select(
        F.concat_ws("--", F.md5(F.col("value").cast("string")), F.col("value").cast("string")).alias("value")
    )
