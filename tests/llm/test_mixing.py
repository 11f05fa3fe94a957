"""Targets and taken words of mixes over invented documents."""

import random

import pytest
from pyspark.sql import functions as F

from eventide.llm.mixing import fill_targets, mix_sources

SCHEMA = "doc_id long, text string, source string, size int, target int"


def fill(sizes, weights, cap):
    """Water-filling by hand: clamp, share the rest again, until none is above."""
    total, clamped = sum(sizes), set()
    while True:
        free = sum(w for i, w in enumerate(weights) if i not in clamped)
        rest = total - sum(cap * sizes[i] for i in clamped)
        targets = [cap * s if i in clamped else rest * w / free for i, (s, w) in enumerate(zip(sizes, weights, strict=True))]
        above = {i for i, t in enumerate(targets) if i not in clamped and t > cap * sizes[i]}
        if not above:
            return targets
        clamped |= above


@pytest.mark.parametrize(("sizes", "weights"), [([100, 100, 100], [5, 2, 1]), ([1000, 10, 1, 50], [1, 5, 5, 2]), ([10, 0, 500], [5, 2, 1]), ([7], [1])])
def test_targets(spark, sizes, weights):
    rows = [(str(i), s, w) for i, (s, w) in enumerate(zip(sizes, weights, strict=True))]
    found = fill_targets(spark.createDataFrame(rows, "source string, source_size long, weight int"), 3).orderBy("source").collect()
    assert [r.target for r in found] == pytest.approx(fill(sizes, weights, 3))


def equal(sources):
    return sources.withColumn("weight", F.when(F.col("name") == "rare", 8).otherwise(1))


def test_taken_words_come_near_targets_and_repeat(spark):
    rng = random.Random(5)
    rows = [(i, "w " * int(rng.lognormvariate(4, 1.2)), rng.choice(["big", "big", "big", "mid", "rare", None]), 0, 0) for i in range(600)]
    rows += [(900, None, "mid", 0, 0), (901, "", "none", 0, 0), (None, "a b", "mid", 0, 0), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mix_sources(docs.repartition(3), equal).collect()
    again = mix_sources(docs.repartition(7), equal).collect()
    plain = lambda rs: sorted(repr((r.row.doc_id, r.size, r.source_size, r.target, r.copies, r.taken)) for r in rs)
    assert plain(found) == plain(again)
    assert len(found) == len(rows)
    assert sum({r.row.source: r.target for r in found}.values()) == pytest.approx(sum(r.size for r in found))
    for source in {r.row.source for r in found}:
        own = [r for r in found if r.row.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(5, 0.005 * own[0].target)
        assert all(0 <= r.taken <= 3 * r.size for r in own)


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA), equal).collect() == []
