"""Streams through the user's own functions: the same ones that ``eventide.operators.udfs`` runs on tables."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from eventide.functions.time import event_time
from eventide.operators.ordered import RowView
from eventide.operators.udfs import FOLD_SCHEMA, keyed_fold
from eventide.operators.windows import assign_tumbling
from eventide.session import prepare


class UserFold(StatefulProcessor):
    """A fold whose accumulator is the key's state; input columns are free but for the order ``seq``."""

    def __init__(self, seq: str, init: Callable[[], Any], step: Callable[[Any, Any], Any], finish: Callable[[Any], str]):
        self.seq, self.begin, self.step, self.finish = seq, init, step, finish

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("accumulator", "acc binary")

    def handleInitialState(self, key, initialState, timerValues) -> None:
        """Start from the accumulator of earlier rows, see ``accumulators``."""
        self.state.update((bytes(initialState["acc"].iloc[0]),))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(self.seq, kind="stable")
        acc = pickle.loads(self.state.get()[0]) if self.state.exists() else self.begin()
        row = RowView(list(batch.columns))
        for row.values in batch.itertuples(index=False, name=None):
            acc = self.step(acc, row)
        self.state.update((pickle.dumps(acc),))
        yield pd.DataFrame({"key": [key[0]], "result": [self.finish(acc)]})

    def close(self) -> None:
        pass


def fold_stream(
    rows: DataFrame,
    key: str,
    seq: str,
    init: Callable[[], Any],
    step: Callable[[Any, Any], Any],
    finish: Callable[[Any], str] = str,
    start: DataFrame | None = None,
) -> DataFrame:
    """Fold each key's rows as they arrive; every micro-batch gives ``(key, result)`` of the keys it has.

    ``init``, ``step`` and ``finish`` are those of ``keyed_fold``, and after the last row
    the results are the same.  ``start`` holds ``accumulators`` of rows that a batch job
    has folded already; the stream goes on from there.  ``seq`` must rise from one
    micro-batch to the next.
    """
    prepare(rows.sparkSession)
    initial = start.groupBy("key") if start is not None else None
    processor = UserFold(seq, init, step, finish)
    return rows.groupBy(key).transformWithStateInPandas(processor, FOLD_SCHEMA, "Update", "None", initial)


def accumulators(df: DataFrame, key: str, seq: str, init: Callable, step: Callable, merge: Callable | None = None) -> DataFrame:
    """The accumulator of every key after all rows of a table, as ``fold_stream`` takes it."""
    folded = keyed_fold(df, key, seq, init, step, lambda acc: pickle.dumps(acc).hex(), merge)
    return folded.select("key", F.unhex("result").alias("acc"))


class WindowRows(StatefulProcessor):
    """Hold a window's rows until it closes, then pass them all to the user's function."""

    def __init__(self, fn: Callable[[pd.DataFrame], pd.DataFrame]):
        self.fn = fn

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.held = handle.getListState("rows", "chunk binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        if not self.held.exists():
            self.handle.registerTimer(int(key[-1]))
        for chunk in rows:
            self.held.appendValue((pickle.dumps(chunk),))
        yield from ()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pickle.loads(chunk) for (chunk,) in self.held.get()], ignore_index=True)
        self.held.clear()
        yield self.fn(rows)

    def close(self) -> None:
        pass


def window_rows_stream(
    rows: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str, size_ms: int, delay_ms: int = 0
) -> DataFrame:
    """Run ``fn`` once on all rows of each key and tumbling window of ``ts``, when the window closes.

    ``fn`` is that of ``window_rows_apply``.  A window closes in the micro-batch after the
    first row of a window that starts ``delay_ms`` or more after its end.  It still gets
    that batch's rows; then they are freed, and later ones for it are dropped.
    """
    prepare(rows.sparkSession)
    # The watermark runs on window ends, so that no row of an open window counts as late.
    windowed = assign_tumbling(rows, "ts", size_ms).withColumn("closes", event_time("window_end"))
    timed = windowed.withWatermark("closes", f"{size_ms + delay_ms} milliseconds")
    return timed.groupBy(*keys, "window_start", "window_end").transformWithStateInPandas(WindowRows(fn), schema, "Append", "EventTime")
