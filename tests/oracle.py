"""Compare a Spark query with a SQL statement of the same result run in DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = [
    "click_log", "control_flags", "feed_messages", "sensor_readings",
    "order_events", "order_details", "text_lines", "store_commands",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(data_dir)
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def assert_same(df, data_dir: str, sql: str) -> None:
    cols, expected = rows_of_sql(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = rows_of_spark(df)
    g, e = Counter(got), Counter(expected)
    missing = list((e - g).items())[:5]
    extra = list((g - e).items())[:5]
    assert not missing and not extra, f"rows {len(got)} vs {len(expected)}; missing {missing}; extra {extra}"
