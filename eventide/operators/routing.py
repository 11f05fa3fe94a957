"""Routing rows: filters, side outputs, explicit partitioning, replication.

Routes are columns, not separate DataFrames, so one pass over the input
feeds every output: write with ``partitionBy("route")``, or split inside one
``foreachBatch`` (see ``eventide.sinks``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def default_parallelism(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def in_set(col: str, members: Iterable[str]) -> Column:
    """Byte-for-byte membership; a null value never matches.

    The test is null for a null value, which ``where`` and ``when`` treat as
    false; left as a plain ``IN`` it reaches the parquet scan as a pushed
    filter.
    """
    values = [m for m in members if m is not None]
    if not values:
        return F.lit(False)
    return F.col(col).isin(*values)


def keep_members(df: DataFrame, col: str, members: Iterable[str]) -> DataFrame:
    """Rows whose ``col`` is one of ``members``."""
    return df.where(in_set(col, members))


def route_by_rules(df: DataFrame, rules: list[tuple[str, Column]], default: str, name: str = "route") -> DataFrame:
    """Add the first matching rule's route name, else ``default``: exactly one route per row."""
    expr = None
    for route, cond in rules:
        expr = F.when(cond, F.lit(route)) if expr is None else expr.when(cond, F.lit(route))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(name, expr)


def partition_by_rule(df: DataFrame, rule: Column, n: int, name: str = "partition_id", width: int | None = None) -> DataFrame:
    """Place each row by ``rule`` (0..n-1), exactly, not by hash.

    Every rule value has ``width`` physical partitions of its own, over which a
    hash of the row spreads it, so a value that most rows share is not one task.
    By default all values together fill the session's shuffle partitions.
    """
    width = width or -(-default_parallelism(df) // n)
    ruled = df.withColumn(name, rule.cast("int"))
    place = F.col(name) * width + F.pmod(F.xxhash64(*df.columns), F.lit(width)).cast("int")
    return ruled.repartitionById(n * width, place)


def replicate(df: DataFrame, n: int, name: str = "replica") -> DataFrame:
    """``n`` copies of every row, numbered ``0..n-1`` (fan-out to every downstream task)."""
    return df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))


def redistribute(df: DataFrame, mode: str, n: int | None = None, seed: int = 7) -> DataFrame:
    """Round-robin, random, or single-partition placement of the rows.

    ``n`` partitions, by default the session's shuffle partitions.

    "random" places rows by a seeded hash of their content rather than
    ``rand()``, so a retried task sends every row where the first attempt
    did and no row is lost or doubled after an executor loss.
    """
    n = n or default_parallelism(df)
    if mode == "round_robin":
        return df.repartition(n)
    if mode == "random":
        return df.repartition(n, F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]))
    if mode == "single":
        return df.repartition(1)
    raise ValueError(f"unknown mode: {mode}")
