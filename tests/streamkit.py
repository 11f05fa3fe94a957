"""Helpers for streaming tests: ordered parquet drops and available-now runs."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq


def scratch() -> str:
    return tempfile.mkdtemp(prefix="eventide-stream-")


def drop_files(folder: str, tables: list[pa.Table], start: int = 0) -> None:
    """Write each table as its own parquet file, with rising modification times."""
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 10_000
    for i, t in enumerate(tables, start=start):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(t, path)
        os.utime(path, (base + i, base + i))


def chunks(table: pa.Table, order: str, n: int) -> list[pa.Table]:
    """Split a table into ``n`` pieces of consecutive ``order`` values."""
    t = table.sort_by(order)
    size = -(-t.num_rows // n)
    return [t.slice(i * size, size) for i in range(n) if i * size < t.num_rows]


def run_available_now(df, sink: str, checkpoint: str, mode: str = "append") -> None:
    q = (
        df.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode(mode)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
