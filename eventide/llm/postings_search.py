"""The highest inner products of every query, by adding up postings term after term.

A task turns each batch of rows into postings: for every component, the rows that
have it and their weights.  A query scatters its own weights times those postings
into one dense array of scores, from which a partition selects the highest.  The
selections of all tasks are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.vector_grid import best, matrix, search_cells, whole_vectors


class Postings:
    """The rows that have each component, with their weights."""

    def __init__(self, vectors: np.ndarray):
        self.size = len(vectors)
        self.largest = int(np.abs(vectors).max(initial=0))
        self.terms = []
        for weights in vectors.T:
            rows = np.flatnonzero(weights)
            # A component that many rows have is kept for all of them: adding zeros is faster than looking up rows.
            common = 4 * rows.size > self.size
            self.terms.append((slice(None), weights.copy()) if common else (rows, weights[rows]))
        self.small = [(rows, weights.astype(np.int32)) for rows, weights in self.terms]

    def scores(self, query: np.ndarray) -> np.ndarray:
        """The inner product of ``query`` with every row."""
        query = query[: len(self.terms)]
        fits = int(np.abs(query).sum()) * self.largest < 1 << 31
        terms, kind = (self.small, np.int32) if fits else (self.terms, np.int64)
        scores = np.zeros(self.size, dtype=kind)
        for term in np.flatnonzero(query):
            rows, weights = terms[term]
            scores[rows] += weights * kind(query[term])
        return scores.astype(np.int64)


def top_products(vectors: DataFrame, queries: Column, k: int, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest integer inner product for every row that ``queries`` selects.

    Components count as floor(scale * x).  Returns ``query_id``, ``rank`` (from 1),
    ``id`` and ``score``, ties in order of the id; all rows where there are fewer
    than ``k``.  Rows that share the query's id are not among its candidates.

    Rows without an id, and vectors that are null, hold null or non-finite
    components or components too large to score, take no part.  A shorter vector
    counts as ending in zeros.  Repeated rows each hold a rank of their own; a
    query that repeats is answered once, and one id with several vectors is
    answered for each of them.  An empty table gives no rows; other columns are ignored.
    """
    known = vectors.where(F.col(id_col).isNotNull())
    rows = whole_vectors(known, F.col(vector_col), scale, id=F.col(id_col).cast("long"), asks=F.coalesce(queries, F.lit(False)))
    asked = rows.where("asks").select("id", "v").distinct().withColumn("query", F.xxhash64("id", "v"))

    def search(queries: pa.Table, tables: Iterable[pa.Table]) -> pa.Table:
        own, weights = np.asarray(queries["id"]), matrix(queries["v"])
        found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))] * len(own)
        for table in tables:
            ids, postings = np.asarray(table["id"]), Postings(matrix(table["v"]))
            present = np.isin(own, ids)
            for number, query in enumerate(weights):
                scores, others = postings.scores(query), ids
                if present[number]:
                    scores, others = scores[ids != own[number]], ids[ids != own[number]]
                new, old = best(scores, others, k), found[number]
                found[number] = best(np.concatenate((old[0], new[0])), np.concatenate((old[1], new[1])), k)
        asked = np.repeat(np.arange(len(own)), [len(scores) for scores, _ in found])
        return pa.table({
            "query": queries["query"].take(pa.array(asked)),
            "query_id": own[asked],
            "id": np.concatenate([ids for _, ids in found]),
            "score": np.concatenate([scores for scores, _ in found]),
        })

    partial = search_cells(asked, rows.select("id", "v"), search, "query long, query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query", "query_id").orderBy(F.desc("score"), "id"))
    return partial.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
