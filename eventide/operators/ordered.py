"""Sequential folds over sorted partitions, for logic no column expression can state.

``walk_groups`` hash-partitions rows by a group key, sorts each partition by
(group, order) and walks it with one ``mapInPandas`` pass, keeping only the
state of the group it is on.  Memory is bounded by that state, not by the
size of a group, and there is no per-group Python call overhead.  Callers
split hot keys into arrival-order ranges first (``eventide.operators.scan``)
so no group is long.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


class RowView:
    """Attribute access to one row of a batch by column name (any name, even ``_x``)."""

    __slots__ = ("values", "index")

    def __init__(self, columns: list[str]):
        self.index = {c: i for i, c in enumerate(columns)}
        self.values: tuple = ()

    def __getattr__(self, name: str):
        try:
            return self.values[self.index[name]]
        except KeyError:
            raise AttributeError(name) from None


def walk_groups(
    df: DataFrame,
    part: list[str],
    order: list[str],
    start: Callable[[tuple], Any],
    step: Callable[[Any, Any], tuple[Any, list[tuple]]],
    end: Callable[[tuple, Any], list[tuple]],
    schema: T.StructType,
) -> DataFrame:
    """Fold every group of ``part`` in ``order``.

    ``start(group_key)`` makes the state, ``step(state, row)`` returns the
    new state and output records for that row (``row`` gives the columns as
    attributes and is reused: copy what you keep), and ``end(group_key, state)``
    returns the group's final records.  Records are tuples in ``schema``
    order.
    """
    names = schema.names
    arranged = df.repartition(*part).sortWithinPartitions(*part, *order)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current: tuple | None = None
        state: Any = None
        out: list[tuple] = []
        for pdf in batches:
            keys = list(zip(*[pdf[c] for c in part]))
            row = RowView(list(pdf.columns))
            for key, values in zip(keys, pdf.itertuples(index=False, name=None)):
                row.values = values
                if key != current:
                    if current is not None:
                        out.extend(end(current, state))
                    current, state = key, start(key)
                state, emitted = step(state, row)
                out.extend(emitted)
            if out:
                yield pd.DataFrame.from_records(out, columns=names)
                out = []
        if current is not None:
            out.extend(end(current, state))
        if out:
            yield pd.DataFrame.from_records(out, columns=names)

    return arranged.mapInPandas(walk, schema)
