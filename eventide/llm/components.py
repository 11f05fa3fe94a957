"""Connected components of a link table, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import cut_lineage


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``component``.

    ``links`` has the columns ``a`` and ``b``, not null, in any order; repeats and
    self-links are harmless.  Alternating stars: every node passes its smallest
    neighbour to its larger neighbours, then to itself and its smaller ones, until
    nothing changes.  The number of rounds grows with the logarithm of the
    longest path, the work per round with the number of links.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    for _ in range(max_rounds):
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("least"))
        kept = large.join(low, "a")
        small = kept.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b").union(low.select("a", F.col("least").alias("b")))
        edges = cut_lineage(small.distinct())
        # Stars only: no node is both a centre and a leaf, and no leaf has two centres.
        tangled = edges.select("a").union(edges.select("b").distinct()).groupBy("a").count().where("count > 1")
        if tangled.isEmpty():
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
