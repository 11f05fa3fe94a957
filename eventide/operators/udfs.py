"""Hooks for user functions: keyed folds, window functions, per-task set-up.

Built-in column expressions are always preferred; these hooks run user
Python on Arrow batches (``applyInPandas`` / ``mapInPandas``) where no
expression can state the logic.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from eventide.operators.ordered import walk_groups
from eventide.operators.scan import BUCKET, auto_splits, order_splits, with_range

FOLD_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("result", T.StringType())])
PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField(BUCKET, T.IntegerType()),
        T.StructField("_acc", T.BinaryType()),
    ]
)


def keyed_fold(
    df: DataFrame,
    key: str,
    seq: str,
    init: Callable[[], Any],
    step: Callable[[Any, Any], Any],
    finish: Callable[[Any], str] = str,
    merge: Callable[[Any, Any], Any] | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Fold each key's rows in ``seq`` order: ``acc = step(acc, row)``; one ``(key, result)`` per key.

    With ``merge`` (an associative combine of two accumulators, ``init()``
    being its identity) each key is cut into arrival-order ranges folded in
    parallel, and the partial accumulators -- at most ``n_buckets`` per key --
    are merged in range order, so a hot key costs no single long task.
    Without ``merge`` the fold is sequential per key.  Both walk sorted
    partitions holding one accumulator at a time.
    """
    def fold_step(acc, row):
        return step(acc, row), []

    if merge is None:
        return walk_groups(
            df, [key], [seq], lambda k: init(), fold_step,
            lambda k, acc: [(k[0], finish(acc))], FOLD_SCHEMA,
        )

    splits = order_splits(df, seq, n_buckets) if n_buckets else auto_splits(df, seq)
    ranged = with_range(df, seq, splits)
    partials = walk_groups(
        ranged, [key, BUCKET], [seq], lambda k: init(), fold_step,
        lambda k, acc: [(k[0], int(k[1]), pickle.dumps(acc))], PARTIAL_SCHEMA,
    )

    def merge_step(acc, row):
        return merge(acc, pickle.loads(row._acc)), []

    return walk_groups(
        partials, ["key"], [BUCKET], lambda k: init(), merge_step,
        lambda k, acc: [(k[0], finish(acc))], FOLD_SCHEMA,
    )


def window_rows_apply(
    windowed: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str
) -> DataFrame:
    """Run ``fn`` on each (key, window)'s rows, with ``window_start``/``window_end`` columns present."""
    return windowed.groupBy(*keys, "window_start", "window_end").applyInPandas(fn, schema)


def window_aggregate_apply(
    aggregated: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str
) -> DataFrame:
    """Run ``fn`` on batches of pre-aggregated window rows (key, bounds, aggregate).

    The aggregate is computed by Spark first (partial, mergeable), so the
    function only sees one row per window, as an incremental window
    aggregate followed by a window function does.
    """
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return aggregated.mapInPandas(each, schema)


def map_with_setup(
    df: DataFrame,
    setup: Callable[[], Any],
    fn: Callable[[Any, pd.DataFrame], pd.DataFrame],
    teardown: Callable[[Any], None],
    schema: T.StructType | str,
) -> DataFrame:
    """Map Arrow batches with a resource made once per task and released at the end.

    ``teardown`` runs even when the function fails.  On a stream this is
    once per partition per micro-batch.
    """
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup()
        try:
            for pdf in batches:
                yield fn(resource, pdf)
        finally:
            teardown(resource)

    return df.mapInPandas(each, schema)


def task_label() -> str:
    """Identity of the running task (stage, partition, attempt), for set-up code."""
    from pyspark import TaskContext

    ctx = TaskContext.get()
    if ctx is None:
        return "driver"
    return f"{ctx.stageId()}-{ctx.partitionId()}-{ctx.attemptNumber()}"

