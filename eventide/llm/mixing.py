"""Mix sources to target weights.

Every source gets a share of the words in proportion to its weight, but no more
than ``max_epochs`` times what it has; the excess goes to the other sources by
weight until none is above (water-filling).  A source's documents are then taken
whole times, and a seeded part of them once more, so that the words taken come
near the target.

Only totals per source leave the tasks.  Which documents a source repeats is
decided by a cut on a seeded hash, found from sums over hash ranges, so the
largest source needs no ordering of its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.storage import join_groups
from eventide.session import cut_lineage

#: Hash ranges per source whose sizes are summed; only documents of one range are put in order.
_RANGES_BITS = 16
#: Passes that fill what a document too large for the rest has left open.
_PASSES = 3


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, max_epochs: float, total: float | None = None) -> DataFrame:
    """Adds ``target`` to sources with ``weight`` and ``source_size``: capped water-filling.

    ``total`` is shared, by default the sum of all sizes, or all that the caps
    allow if that is less.  A null or negative weight counts as 0.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    sums = sources.agg(F.sum("source_size").alias("size"), F.sum(weight).alias("weight")).first()
    total = float(sums["size"] or 0) if total is None else float(total)
    level, clamped = total / sums["weight"] if sums["weight"] else 0.0, 0
    while True:
        full = cap <= weight * level
        now = sources.agg(
            F.count(F.when(full, 1)).alias("clamped"),
            F.sum(F.when(full, cap).otherwise(0.0)).alias("held"),
            F.sum(F.when(full, 0.0).otherwise(weight)).alias("free"),
        ).first()
        if now["clamped"] == clamped or not now["free"]:
            return sources.withColumn("target", F.least(cap, weight * F.lit(level)) if now["free"] else F.when(weight > 0, cap).otherwise(0.0))
        clamped, level = now["clamped"], (total - now["held"]) / now["free"]


def _taken(plan_cuts: int) -> Column:
    """Whether the part of a source that is taken once more has this document."""
    chosen = F.lit(False)
    for i in range(plan_cuts):
        chosen = chosen | ((F.col("size") <= F.col(f"room{i}")) & (F.col("draw") <= F.col(f"cut{i}")))
    return chosen


def _cut(rows: DataFrame, plan: DataFrame, step: int) -> DataFrame:
    """One more cut per source: documents that fit into its room, in hash order, as long as their sum fits."""
    room = F.col(f"room{step}")
    bucket = F.shiftright("draw", 64 - _RANGES_BITS)
    left = join_groups(rows, plan, "source").where((F.col("size") > 0) & (F.col("size") <= room) & ~_taken(step)).select("source", "size", "draw", room.alias("room"), bucket.alias("bucket"))
    ordered = Window.partitionBy("source").orderBy("bucket")
    sums = left.groupBy("source", "bucket").agg(F.sum("size").alias("sum"), F.max("draw").alias("last"), F.first("room").alias("room"))
    sums = sums.withColumn("upto", F.sum("sum").over(ordered))
    whole = F.col("upto") <= F.col("room")
    edge = sums.groupBy("source").agg(
        F.min(F.when(~whole, F.col("bucket"))).alias("bucket"),
        F.coalesce(F.max(F.when(whole, F.col("upto"))), F.lit(0)).alias("base"),
        F.max(F.when(whole, F.col("last"))).alias("last"),
    )
    # Equal hashes come in or stay out together: a range frame sums ties at once.
    within = Window.partitionBy("source", "bucket").orderBy("draw")
    inner = left.join(edge.select("source", "bucket", "base"), ["source", "bucket"]).withColumn("upto", F.col("base") + F.sum("size").over(within))
    inner = inner.where("upto <= room").groupBy("source").agg(F.max("draw").alias("inner_last"), F.max("upto").alias("inner_upto"))
    found = edge.join(inner, "source", "left").select(
        "source", F.coalesce("inner_last", "last").alias(f"cut{step}"), F.coalesce("inner_upto", "base").alias("filled")
    )
    return cut_lineage(plan.join(found, "source", "left").withColumn(f"room{step + 1}", room - F.coalesce("filled", F.lit(0))).drop("filled"))


def mix_sources(
    docs: DataFrame,
    weigh,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    max_epochs: int = 3,
    seed: int = 17,
) -> DataFrame:
    """How often each document enters the mix.

    ``weigh`` takes the sources (``name``, null for documents without one, and
    ``source_size`` in words) and returns them with a ``weight``.  Returns ``row``,
    a struct of the document's columns whatever their names, ``size`` (words),
    ``source_size``, ``target`` (both of its source), ``copies`` and ``taken``
    (``size * copies``).  The result depends on the seed and the documents alone.

    Null and empty texts have size 0; they are copied as often as their source is
    taken whole.  Rows that repeat an id and text are drawn together.
    """
    key = F.to_json(F.array(F.col(source_col).cast("string")))
    draw = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    frame = docs.select(F.struct("*").alias("row"), key.alias("source"), count_words(F.col(text_col)).alias("size"), draw.alias("draw"))
    named = docs.select(F.col(source_col).alias("name"), key.alias("source"), count_words(F.col(text_col)).alias("size"), draw.alias("draw"))
    rows = cut_lineage(named)
    sources = rows.groupBy("source").agg(F.first("name").alias("name"), F.sum("size").alias("source_size"))
    plan = fill_targets(cut_lineage(weigh(sources)), max_epochs)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = plan.withColumn("whole", F.floor(rate + 1e-12)).withColumn("room0", F.col("target") - F.col("whole") * F.col("source_size"))
    plan = cut_lineage(plan.select("source", "source_size", "target", "whole", "room0"))
    rows = rows.select("source", "size", "draw")
    for step in range(_PASSES):
        plan = _cut(rows, plan, step)
    # The smallest document left over goes in as well if that comes nearer to the target.
    left = join_groups(rows, plan, "source").where((F.col("size") > 0) & ~_taken(_PASSES) & (F.col("whole") < max_epochs))
    least = left.groupBy("source").agg(F.min(F.struct("size", "draw")).alias("least"))
    extra = F.when(F.col("least.size") < 2 * F.col(f"room{_PASSES}"), F.col("least.draw"))
    plan = cut_lineage(plan.join(least, "source", "left").withColumn("extra", extra).drop("least"))
    chosen = _taken(_PASSES) | (F.col("draw") == F.col("extra"))
    copies = F.col("whole") + F.when((F.col("size") > 0) & chosen, 1).otherwise(0)
    joined = join_groups(frame, plan, "source")
    mixed = joined.select("row", "size", "source_size", "target", F.coalesce(copies, F.col("whole")).cast("int").alias("copies"))
    return mixed.withColumn("taken", F.col("size") * F.col("copies"))
