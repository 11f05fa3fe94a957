"""Exact searches of many query vectors in many rows, cut into cells of bounded size.

Queries and rows are each dealt into blocks, and a cell is one block of queries
with one block of rows.  A task holds a cell's queries and streams its rows past
them, so its memory depends neither on the number of queries nor on that of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import default_buckets

#: Most queries that a task holds, on average, and least rows that it compares with them.
QUERIES_PER_CELL = 1 << 16
ROWS_PER_CELL = 1 << 13

#: Whole components stay below this, so that the products of up to 4,096 of them add up within 64 bits.
COMPONENT_LIMIT = 1 << 25


def whole_vectors(rows: DataFrame, vector: Column, scale: int, **columns: Column) -> DataFrame:
    """``columns`` and ``v``, each component x as floor(scale * x), of the rows that can be scored.

    Left out are rows whose vector is null, holds a null or non-finite component,
    or one of ``COMPONENT_LIMIT`` or more after scaling.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    taken = rows.select(*(c.alias(name) for name, c in columns.items()), scaled.alias("v"))
    fits = F.forall("v", lambda x: F.coalesce(F.abs(x) < COMPONENT_LIMIT, F.lit(False)))
    return taken.where(fits).withColumn("v", F.transform("v", lambda x: F.floor(x).cast("int")))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of numbers as rows of one matrix; shorter ones end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.asarray(vectors.value_lengths(), dtype=np.int64)
    width = int(lengths.max(initial=0))
    filled = np.zeros((lengths.size, width), dtype=np.int64)
    filled[np.arange(width) < lengths[:, None]] = np.asarray(vectors.flatten())
    return filled


def search_cells(
    queries: DataFrame,
    rows: DataFrame,
    search: Callable[[pa.Table, Iterable[pa.Table]], pa.Table],
    schema: str,
) -> DataFrame:
    """``search(queries, rows)`` on every cell; ``rows`` come as tables of some thousand rows each.

    Both inputs have a column ``id``.  Every query meets every row in exactly one cell.
    """
    n_rows, n_queries = rows.count(), queries.count()
    query_blocks = max(1, -(-n_queries // QUERIES_PER_CELL))
    row_blocks = max(1, min(-(-n_rows // ROWS_PER_CELL), default_buckets(rows) // query_blocks))

    def dealt(side: DataFrame, own: int, others: int, cell: Callable[[Column, Column], Column]) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(own)).cast("int")
        spread = side.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
        return spread.withColumn("cell", cell(block, F.col("other"))).drop("other")

    asked = dealt(queries, query_blocks, row_blocks, lambda q, r: q * row_blocks + r).withColumn("is_row", F.lit(False))
    held = dealt(rows, row_blocks, query_blocks, lambda r, q: q * row_blocks + r).withColumn("is_row", F.lit(True))
    cells = asked.unionByName(held, allowMissingColumns=True).repartitionById(query_blocks * row_blocks, F.col("cell"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in groupby(_pieces(batches), key=lambda piece: piece[0]):
            sides = groupby(parts, key=lambda piece: piece[1])
            is_row, first = next(sides)
            if is_row:
                continue  # no query in this cell
            asked = pa.concat_tables([table for _, _, table in first])
            found = search(asked, (table for _, side in sides for _, _, table in side))
            yield from found.combine_chunks().to_batches()

    return cells.sortWithinPartitions("cell", "is_row").mapInArrow(run, schema)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.Table]]:
    """Batches cut where the cell or the side changes."""
    for batch in batches:
        cell, is_row = np.asarray(batch["cell"]), batch["is_row"].to_numpy(zero_copy_only=False)
        changes = np.flatnonzero((cell[1:] != cell[:-1]) | (is_row[1:] != is_row[:-1])) + 1
        for start, end in pairwise([0, *changes.tolist(), batch.num_rows]):
            if start < end:
                yield int(cell[start]), bool(is_row[start]), pa.Table.from_batches([batch.slice(start, end - start)])


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores with their ids, ties to the smaller id."""
    if scores.size > k:
        reach = scores >= np.partition(scores, -k)[-k]
        scores, ids = scores[reach], ids[reach]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]
