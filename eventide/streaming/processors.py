"""Stateful processors for ``transformWithStateInPandas``.

Each processor keeps one key's state in the state store (RocksDB on a
cluster), so the state survives restarts through the checkpoint and never
has to fit in one task's memory as a whole.  A micro-batch hands a key's
rows over unordered and possibly in several chunks, so each processor
gathers the key's chunk of the batch and sorts it by arrival order first;
``seq`` must rise from one micro-batch to the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType


def _gather(rows: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    return pd.concat(list(rows), ignore_index=True).sort_values(order, kind="stable")


JUMP_ALERT_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("id", StringType()),
        StructField("prev_vc", IntegerType()),
        StructField("vc", IntegerType()),
    ]
)


class JumpAlerts(StatefulProcessor):
    """Alert when a reading differs from the key's previous one by more than ``threshold``.

    State: the last level of the key.  Input columns ``seq, id, vc``; the
    grouping key starts with the sensor id (it may add an order range).
    """

    def __init__(self, threshold: int = 10):
        self.threshold = threshold

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last_level", StructType([StructField("vc", IntegerType())]))

    def handleInitialState(self, key, initialState, timerValues) -> None:
        """Start from a known previous level (a column ``vc``), e.g. carried from earlier rows."""
        level = initialState["vc"].iloc[0]
        if not pd.isna(level):
            self.last.update((int(level),))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _gather(rows, ["seq"])
        prev = self.last.get()[0] if self.last.exists() else None
        out = []
        for seq, vc in zip(batch["seq"], batch["vc"]):
            if pd.isna(vc):
                continue
            vc = int(vc)
            if prev is not None and abs(vc - prev) > self.threshold:
                out.append((int(seq), key[0], prev, vc))
            prev = vc
        if prev is not None:
            self.last.update((prev,))
        yield pd.DataFrame(out, columns=JUMP_ALERT_SCHEMA.names)

    def close(self) -> None:
        pass


HISTORY_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("user", StringType()),
        StructField("history", ArrayType(StringType())),
    ]
)


class RecentHistory(StatefulProcessor):
    """After each row, the key's last ``cap`` values, oldest first; list state holds the tail."""

    def __init__(self, cap: int = 10, value: str = "url"):
        self.cap = cap
        self.value = value

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.tail = handle.getListState("tail", StructType([StructField("v", StringType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _gather(rows, ["seq"])
        tail = [t[0] for t in self.tail.get()] if self.tail.exists() else []
        seqs, hist = [], []
        for seq, v in zip(batch["seq"], batch[self.value]):
            tail.append(None if pd.isna(v) else v)
            tail = tail[-self.cap:]
            seqs.append(int(seq))
            hist.append(list(tail))
        self.tail.put([(v,) for v in tail])
        yield pd.DataFrame({"seq": seqs, "user": [key[0]] * len(seqs), "history": hist})

    def close(self) -> None:
        pass


RUNNING_COUNT_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("position", IntegerType()),
        StructField("word", StringType()),
        StructField("count", LongType()),
    ]
)


class RunningCount(StatefulProcessor):
    """For each row of a key, the key's count so far in ``order``.

    Emits the ``order`` columns, the key under ``key_name`` and ``count``;
    the default suits token streams ordered by (line_id, position).
    """

    def __init__(self, order: tuple[str, ...] = ("line_id", "position"), key_name: str = "word"):
        self.order = list(order)
        self.key_name = key_name

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", StructType([StructField("n", LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _gather(rows, self.order)
        start = self.count.get()[0] if self.count.exists() else 0
        n = len(batch)
        self.count.update((start + n,))
        out = {c: batch[c].values for c in self.order}
        out[self.key_name] = [key[0]] * n
        out["count"] = list(range(start + 1, start + n + 1))
        yield pd.DataFrame(out)

    def close(self) -> None:
        pass


URL_RUNNING_COUNT_SCHEMA = StructType(
    [StructField("seq", LongType()), StructField("url", StringType()), StructField("count", LongType())]
)


FOLLOWUP_SCHEMA = StructType(
    [
        StructField("kind", StringType()),
        StructField("user", StringType()),
        StructField("due_ts", LongType()),
        StructField("payload", StringType()),
    ]
)


class Followups(StatefulProcessor):
    """Pass each click on as JSON and fire a follow-up ``delay_ms`` of event time after it.

    Equal follow-ups of a key collapse into one timer.  A follow-up due at
    ``T`` fires once some click later than ``T`` has been seen, so the timer
    is registered at ``T + 1`` (a timer fires when the watermark reaches it)
    and reported as ``T``.  Pending timers live in the state store and
    survive restarts.  Run with a zero-delay watermark on the event time, or
    with ``processing_time=True`` in ``ProcessingTime`` mode, where the
    follow-up is due ``delay_ms`` after the batch's clock.
    """

    def __init__(self, delay_ms: int = 5000, processing_time: bool = False):
        self.delay_ms = delay_ms
        self.processing_time = processing_time

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _gather(rows, ["seq"])
        pending = set(self.handle.listTimers())
        now = timerValues.getCurrentProcessingTimeInMs()
        out = []
        for ts, payload in zip(batch["ts"], batch["json"]):
            out.append(("click", key[0], None, payload))
            due = (now if self.processing_time else int(ts)) + self.delay_ms
            if due + 1 not in pending:
                self.handle.registerTimer(due + 1)
                pending.add(due + 1)
        yield pd.DataFrame(out, columns=FOLLOWUP_SCHEMA.names)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        due = expiredTimerInfo.getExpiryTimeInMs() - 1
        yield pd.DataFrame([("followup", key[0], due, None)], columns=FOLLOWUP_SCHEMA.names)

    def close(self) -> None:
        pass


TOP_LEVELS_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("id", StringType()),
        StructField("top", ArrayType(IntegerType())),
    ]
)


class TopLevels(StatefulProcessor):
    """After each reading, the key's ``n`` highest levels so far; list state holds only ``n`` values."""

    def __init__(self, n: int = 3):
        self.n = n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.top = handle.getListState("top", StructType([StructField("vc", IntegerType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _gather(rows, ["seq"])
        top = [t[0] for t in self.top.get()] if self.top.exists() else []
        seqs, tops = [], []
        for seq, vc in zip(batch["seq"], batch["vc"]):
            top.append(int(vc))
            top.sort(reverse=True)
            del top[self.n:]
            seqs.append(int(seq))
            tops.append(list(top))
        self.top.put([(v,) for v in top])
        yield pd.DataFrame({"seq": seqs, "id": [key[0]] * len(seqs), "top": tops})

    def close(self) -> None:
        pass


DISTINCT_LEVELS_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("id", StringType()),
        StructField("levels", ArrayType(IntegerType())),
        StructField("new_level", BooleanType()),
    ]
)


class DistinctLevels(StatefulProcessor):
    """After each reading, the key's distinct levels so far; map state keyed by level."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getMapState(
            "seen", StructType([StructField("vc", IntegerType())]), StructType([StructField("first_seq", LongType())])
        )

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _gather(rows, ["seq"])
        levels = sorted(k[0] for k in self.seen.keys()) if self.seen.exists() else []
        known = set(levels)
        seqs, out, new = [], [], []
        for seq, vc in zip(batch["seq"], batch["vc"]):
            vc = int(vc)
            fresh = vc not in known
            if fresh:
                known.add(vc)
                levels = sorted(known)
                self.seen.updateValue((vc,), (int(seq),))
            seqs.append(int(seq))
            out.append(list(levels))
            new.append(fresh)
        yield pd.DataFrame({"seq": seqs, "id": [key[0]] * len(seqs), "levels": out, "new_level": new})

    def close(self) -> None:
        pass


COUNT_WINDOW_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("group_no", LongType()),
        StructField("first_seq", LongType()),
        StructField("last_seq", LongType()),
        StructField("vc_sum", LongType()),
    ]
)


class CountWindows(StatefulProcessor):
    """Sum per consecutive group of ``n`` readings of a key; only full groups are emitted.

    State: the readings of the open group (fewer than ``n``) and the number
    of groups already emitted.
    """

    def __init__(self, n: int = 5):
        self.n = n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.open = handle.getListState(
            "open", StructType([StructField("seq", LongType()), StructField("vc", IntegerType())])
        )
        self.done = handle.getValueState("done", StructType([StructField("groups", LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _gather(rows, ["seq"])
        pending = list(self.open.get()) if self.open.exists() else []
        groups = self.done.get()[0] if self.done.exists() else 0
        out = []
        for seq, vc in zip(batch["seq"], batch["vc"]):
            pending.append((int(seq), int(vc)))
            if len(pending) == self.n:
                out.append((key[0], groups, pending[0][0], pending[-1][0], sum(v for _s, v in pending)))
                groups += 1
                pending = []
        if pending:
            self.open.put(pending)
        else:
            self.open.clear()
        self.done.update((groups,))
        yield pd.DataFrame(out, columns=COUNT_WINDOW_SCHEMA.names)

    def close(self) -> None:
        pass


SLIDING_COUNT_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("emit_seq", LongType()),
        StructField("n_rows", IntegerType()),
        StructField("vc_sum", LongType()),
    ]
)


class SlidingCountWindows(StatefulProcessor):
    """On every ``slide``-th reading of a key, the sum of its last ``size`` readings.

    State: the last ``size - 1`` levels and the key's reading count.
    """

    def __init__(self, size: int = 5, slide: int = 3):
        self.size = size
        self.slide = slide

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.tail = handle.getListState("tail", StructType([StructField("vc", IntegerType())]))
        self.count = handle.getValueState("count", StructType([StructField("k", LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _gather(rows, ["seq"])
        tail = [t[0] for t in self.tail.get()] if self.tail.exists() else []
        k = self.count.get()[0] if self.count.exists() else 0
        out = []
        for seq, vc in zip(batch["seq"], batch["vc"]):
            k += 1
            tail.append(int(vc))
            tail = tail[-self.size:]
            if k % self.slide == 0:
                out.append((key[0], int(seq), len(tail), sum(tail)))
        self.tail.put([(v,) for v in tail[-(self.size - 1):]] if self.size > 1 else [])
        self.count.update((k,))
        yield pd.DataFrame(out, columns=SLIDING_COUNT_SCHEMA.names)

    def close(self) -> None:
        pass


RUNNING_MIN_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("user", StringType()),
        StructField("min_ts", LongType()),
        StructField("url", StringType()),
    ]
)


class RunningMin(StatefulProcessor):
    """After each click, the user's smallest ``ts`` so far and the URL of the user's first click."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState(
            "min", StructType([StructField("min_ts", LongType()), StructField("url", StringType())])
        )

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _gather(rows, ["seq"])
        if self.state.exists():
            low, first_url = self.state.get()
        else:
            low, first_url = None, batch["url"].iloc[0]
            first_url = None if pd.isna(first_url) else first_url
        out = []
        for seq, ts in zip(batch["seq"], batch["ts"]):
            low = int(ts) if low is None else min(low, int(ts))
            out.append((int(seq), key[0], low, first_url))
        self.state.update((low, first_url))
        yield pd.DataFrame(out, columns=RUNNING_MIN_SCHEMA.names)

    def close(self) -> None:
        pass
