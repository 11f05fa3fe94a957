"""Hard negatives: rows of another label that come close to an anchor, but not as close as a positive.

Every row is stored with a one-bit code and its alignment (``sign_codes``).  A
search bounds each inner product by the codes, drops the rows whose interval can't
reach the result, and scores the rest exactly in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.sign_codes import Codes, Query, encode, rotate
from eventide.llm.vector_grid import best, matrix, search_cells, whole_vectors
from eventide.session import cut_lineage


def _index(rows: DataFrame, width: int) -> DataFrame:
    """Rows with the code, alignment and length of their vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch["v"])
            codes, alignment = encode(vectors, width)
            lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
            stored = [pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(alignment), pa.array(lengths)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *stored], [*batch.schema.names, "code", "alignment", "length"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{fields}, code binary, alignment double, length double")


class _Batch:
    """A table of indexed rows, as arrays."""

    def __init__(self, table: pa.Table, width: int):
        self.ids, self.vectors = np.asarray(table["id"]), matrix(table["v"])
        codes = np.frombuffer(b"".join(table["code"].to_pylist()), dtype=np.uint64).reshape(-1, width // 64)
        self.codes = Codes(codes, np.asarray(table["alignment"]), np.asarray(table["length"]))
        self.labels = table["label"].to_numpy()

    def score(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        shared = min(query.size, self.vectors.shape[1])
        return self.vectors[rows, :shared] @ query[:shared]


def _reach(bound: np.ndarray, found: np.ndarray, k: int) -> float:
    """The score that the k-th best row has at least, by what is ``found`` and by lower bounds."""
    known = np.concatenate((bound, found))
    return np.partition(known, -k)[-k] if known.size >= k else -np.inf


NOTHING = (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))


def _positives(width: int, k: int):
    """The ``k`` best rows of every query's own label."""

    def search(queries: pa.Table, tables: Iterable[pa.Table]) -> pa.Table:
        own, vectors, labels = np.asarray(queries["id"]), matrix(queries["v"]), queries["label"].to_numpy()
        turned = [Query(row) for row in rotate(vectors, width)]
        found = [NOTHING] * len(own)
        for table in tables:
            batch = _Batch(table, width)
            alike = {label: np.flatnonzero(batch.labels == label) for label in np.unique(batch.labels)}
            for number, query in enumerate(turned):
                rows = alike.get(labels[number], NOTHING[0])
                rows = rows[batch.ids[rows] != own[number]]
                low, high = batch.codes.bounds(query, rows)
                scores, ids = found[number]
                rows = rows[high >= _reach(low, scores, k)]
                scores = np.concatenate((scores, batch.score(vectors[number], rows)))
                found[number] = best(scores, np.concatenate((ids, batch.ids[rows])), k)
        asked = np.repeat(np.arange(len(own)), [len(scores) for scores, _ in found])
        return pa.table({
            "query": queries["query"].take(pa.array(asked)),
            "id": np.concatenate([ids for _, ids in found]),
            "score": np.concatenate([scores for scores, _ in found]),
        })

    return search


def _negatives(width: int, k: int, least: int, most: int):
    """For every query and each of its positives, the ``k`` best rows of other labels inside the positive's range."""

    def search(queries: pa.Table, tables: Iterable[pa.Table]) -> pa.Table:
        vectors, labels = matrix(queries["v"]), queries["label"].to_numpy()
        turned = [Query(row) for row in rotate(vectors, width)]
        positives = queries["positives"].to_pylist()
        found = [[NOTHING] * len(some) for some in positives]
        for table in tables:
            batch = _Batch(table, width)
            for number, query in enumerate(turned):
                others = np.flatnonzero(batch.labels != labels[number])
                low, high = batch.codes.bounds(query, others)
                for at, positive in enumerate(positives[number]):
                    floor, ceiling = least * positive["score"], most * positive["score"]
                    scores, ids = found[number][at]
                    inside = (100 * low >= floor) & (100 * high <= ceiling)
                    open_ = (100 * high >= floor) & (100 * low <= ceiling) & (high >= _reach(low[inside], scores, k))
                    rows = others[open_]
                    exact = batch.score(vectors[number], rows)
                    fits = (100 * exact >= floor) & (100 * exact <= ceiling)
                    scores = np.concatenate((scores, exact[fits]))
                    found[number][at] = best(scores, np.concatenate((ids, batch.ids[rows[fits]])), k)
        flat = [(number, at, *pair) for number, some in enumerate(found) for at, pair in enumerate(some)]
        sizes = [len(scores) for _, _, scores, _ in flat]
        return pa.table({
            "query": queries["query"].take(pa.array(np.repeat([number for number, *_ in flat], sizes).astype(np.int64))),
            "place": pa.array(np.repeat([at for _, at, *_ in flat], sizes).astype(np.int32)),
            "id": np.concatenate([ids for *_, ids in flat] or [NOTHING[0]]),
            "score": np.concatenate([scores for *_, scores, _ in flat] or [NOTHING[0]]),
        })

    return search


def _ranked(partial: DataFrame, keys: list[str], k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    return partial.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_negatives(
    vectors: DataFrame,
    anchors: Column,
    scale: int,
    positives: int = 5,
    negatives: int = 10,
    least: int = 30,
    most: int = 90,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Hard negatives of every row that ``anchors`` selects.

    A score is the integer inner product with the anchor, each component x counting
    as floor(scale * x).  An anchor's positives are its ``positives`` best other rows
    of the same label.  For each of them, the negatives are the ``negatives`` best
    rows of other labels that score ``least`` to ``most`` per cent of the positive.
    Ties go to the smaller id; where there are fewer rows, all are returned, as
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows without an id or a label, and vectors that are null, hold null or non-finite
    components or components too large to score, take no part.  Shorter vectors count
    as ending in zeros.  Repeated rows each hold a rank of their own, but rows with an
    anchor's id are not among its positives; an anchor that repeats is answered once,
    and one id with several vectors or labels is answered for each of them.  An empty
    table gives no rows; other columns are ignored.
    """
    known = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    columns = {"id": F.col(id_col).cast("long"), "label": F.col(label_col), "asks": F.coalesce(anchors, F.lit(False))}
    rows = whole_vectors(known, F.col(vector_col), scale, **columns)
    longest = rows.agg(F.max(F.size("v"))).first()[0] or 0
    width = max(64, 1 << (longest - 1).bit_length() if longest else 0)
    index = cut_lineage(_index(rows, width))

    asked = index.where("asks").select("id", "label", "v").distinct().withColumn("query", F.xxhash64("id", "label", "v"))
    held = index.drop("asks")
    found = search_cells(asked, held, _positives(width, positives), "query long, id long, score long")
    nearest = F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives")
    ranked = asked.join(_ranked(found, ["query"], positives).groupBy("query").agg(nearest), "query")

    ranked = cut_lineage(ranked)
    found = search_cells(ranked, held, _negatives(width, negatives, least, most), "query long, place int, id long, score long")
    chosen = _ranked(found, ["query", "place"], negatives).join(ranked.select("query", F.col("id").alias("anchor_id"), "positives"), "query")
    positive = F.col("positives")[F.col("place")]
    return chosen.select(
        "anchor_id",
        positive["id"].alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
