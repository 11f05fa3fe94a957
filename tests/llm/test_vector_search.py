"""Vector searches against plain loops over invented vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import sign_codes
from eventide.llm.hard_negatives import mine_negatives
from eventide.llm.postings_search import top_products

SCHEMA = "vec_id long, embedding array<double>, label int, id string, v int, cell int"


def invented(seed, n=260, dim=9):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(dim)] for _ in range(3)]
    rows = []
    for i in range(n):
        label = rng.randrange(3)
        rows.append((i, [round(c + rng.gauss(0, 0.7), 1) if rng.random() < 0.7 else 0.0 for c in centres[label]], label))
    rows += [(n + i, rows[3][1], i % 3) for i in range(40)]  # ties
    rows += [(1000, None, 1), (1020, [0.5, None], 1), (1040, [math.nan] * dim, 1), (1060, [math.inf] + [0.0] * (dim - 1), 0)]
    rows += [(1080, [], 1), (1100, [2.0, -1.0], 2), (1120, [1.0] * dim, None), (None, [1.0] * dim, 1), (1140, [1e12] * dim, 1)]
    return [(*row, "x", 1, 2) for row in rows]


def usable(rows, scale, labelled):
    for i, v, label, *_ in rows:
        if i is not None and v is not None and (label is not None or not labelled) and all(x is not None and abs(x) < 1e6 for x in v):
            yield i, [math.floor(scale * x) for x in v], label


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


@pytest.mark.parametrize("cells", [(1 << 16, 1 << 13), (7, 50)])
def test_top_products(spark, monkeypatch, cells):
    monkeypatch.setattr("eventide.llm.vector_grid.QUERIES_PER_CELL", cells[0])
    monkeypatch.setattr("eventide.llm.vector_grid.ROWS_PER_CELL", cells[1])
    rows = invented(1)
    want = []
    known = list(usable(rows, 64, labelled=False))
    for q, v, _ in known:
        if q % 20 == 0:
            scored = sorted((-product(v, w), i) for i, w, _ in known if i != q)[:20]
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)]
    found = top_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=20, scale=64)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def mined(rows, scale):
    known = list(usable(rows, scale, labelled=True))
    for a, v, label in known:
        if a % 10:
            continue
        scored = sorted((-product(v, w), i, other) for i, w, other in known if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(i, -s) for s, i, other in scored if other != label and -30 * p <= -100 * s <= -90 * p]
            yield from ((a, positive, rank, i, -p, s) for rank, (i, s) in enumerate(fits[:10], 1))


@pytest.mark.parametrize(("seed", "dim", "cells"), [(2, 9, (1 << 16, 1 << 13)), (3, 70, (7, 50))])
def test_mine_negatives(spark, monkeypatch, seed, dim, cells):
    monkeypatch.setattr("eventide.llm.vector_grid.QUERIES_PER_CELL", cells[0])
    monkeypatch.setattr("eventide.llm.vector_grid.ROWS_PER_CELL", cells[1])
    rows = invented(seed, dim=dim)
    want = sorted(mined(rows, 256))
    found = mine_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, scale=256)
    assert len(want) > 500
    assert sorted(map(tuple, found.collect())) == want


def test_repeated_rows_and_empty_tables(spark):
    rows = [(0, [1.0, 1.0], 1), (0, [1.0, 1.0], 1), (3, [1.0, 0.0], 1), (3, [1.0, 0.0], 1), (4, [0.5, 0.0], 2)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    top = top_products(docs, F.col("vec_id") == 0, k=2, scale=2).collect()
    assert sorted(map(tuple, top)) == [(0, 1, 3, 4), (0, 2, 3, 4)]
    hard = mine_negatives(docs, F.col("vec_id") == 0, scale=2).collect()
    assert sorted(map(tuple, hard)) == [(0, 3, 1, 4, 4, 2), (0, 3, 1, 4, 4, 2)]
    assert top_products(docs.limit(0), F.col("vec_id") == 0, k=2, scale=2).collect() == []
    assert mine_negatives(docs.limit(0), F.col("vec_id") == 0, scale=2).collect() == []


def test_bounds_hold_and_filter():
    rng = np.random.default_rng(4)
    vectors = (rng.normal(0, 50, (20, 64))[rng.integers(0, 20, 2000)] + rng.normal(0, 10, (2000, 64))).round()
    codes, alignment = sign_codes.encode(vectors, 64)
    stored = sign_codes.Codes(codes, alignment, np.sqrt((vectors**2).sum(axis=1)))
    ruled_out = []
    for vector, turned in zip(vectors[:50], sign_codes.rotate(vectors[:50], 64), strict=True):
        low, high = stored.bounds(sign_codes.Query(turned), slice(None))
        exact = vectors @ vector
        assert (low <= exact).all() and (exact <= high).all()
        ruled_out.append(np.mean(high < np.sort(exact)[-5]))
    assert np.mean(ruled_out) > 0.3
