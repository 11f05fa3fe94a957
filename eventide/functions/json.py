"""JSON rendering of records: compact objects with a fixed key order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def compact_json(*cols: str) -> Column:
    """Compact JSON object of the named columns, keys in the given order.

    Null fields are left out, numbers are plain, strings use the standard
    escapes and keep non-ASCII characters as they are.
    """
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "true"})


def click_json() -> Column:
    """A click as ``{"ts":..,"url":..,"user":..}``: keys in alphabetical order."""
    return compact_json("ts", "url", "user")
