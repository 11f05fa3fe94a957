"""Keyed collections answered for all keys at once: values, counters, lists, sets, ranked sets, maps.

The input is a command log (``key, op, member, value, num, score, seq``) in
arrival order.  Rather than replaying commands one by one, each question is
reduced to aggregates: the final text of a key is its last ``set`` plus the
increments after it; a ranked member's score is its last ``zadd`` plus the
increments after it; a set is a distinct (key, member) table.  Only list
edits, whose effect depends on the current content, are folded in order.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.scan import Measure, running
from eventide.session import cut_lineage


# Stands for a null member where commands are joined by member.
NO_MEMBER = "\x01"


def complete(cmds: DataFrame) -> DataFrame:
    """Commands with a member and score that can be compared: a null score counts as 0."""
    return cmds.withColumns({"member": F.coalesce("member", F.lit(NO_MEMBER)), "score": F.coalesce("score", F.lit(0.0))})


def restore_member(rows: DataFrame) -> DataFrame:
    return rows.withColumn("member", F.nullif("member", F.lit(NO_MEMBER)))


def _last_assignment_plus_increments(
    cmds: DataFrame,
    keys: list[str],
    assign_ops: list[str],
    first_only_ops: list[str],
    incr_ops: list[str],
    assigned: str,
    amount: str,
) -> DataFrame:
    """Per key: the last assignment, the first set-if-absent and the increments after them.

    Returns ``keys`` plus ``_assigned`` (value of the last assignment, or of
    the first set-if-absent when no assignment happened and it came before
    any increment; null otherwise), ``_increment`` (sum of increments that
    apply on top of it) and ``_n_increments``.
    """
    op, seq = F.col("op"), F.col("seq")
    assign_seq = F.when(op.isin(*assign_ops), seq)
    first_seq = F.when(op.isin(*first_only_ops), seq) if first_only_ops else F.lit(None).cast("bigint")
    incr_seq = F.when(op.isin(*incr_ops), seq)
    heads = cmds.groupBy(*keys).agg(
        F.max(assign_seq).alias("_last_assign_seq"),
        F.max_by(F.col(assigned), assign_seq).alias("_last_assign"),
        F.min(first_seq).alias("_first_seq"),
        F.min_by(F.col(assigned), first_seq).alias("_first_value"),
        F.min(incr_seq).alias("_first_incr_seq"),
    )
    # The value an increment applies on top of: the last assignment, else a
    # set-if-absent that came before every increment.
    first_wins = F.col("_first_seq").isNotNull() & (
        F.col("_first_incr_seq").isNull() | (F.col("_first_seq") < F.col("_first_incr_seq"))
    )
    heads = heads.select(
        *keys,
        F.col("_last_assign_seq").alias("_base_seq"),
        F.when(F.col("_last_assign_seq").isNotNull(), F.col("_last_assign"))
        .when(first_wins, F.col("_first_value"))
        .alias("_assigned"),
        (F.col("_last_assign_seq").isNotNull() | first_wins).alias("_has_base"),
    )
    incrs = cmds.where(op.isin(*incr_ops)).select(*keys, "seq", amount)
    after = (
        incrs.join(heads.select(*keys, "_base_seq"), keys, "inner")
        .where(F.col("_base_seq").isNull() | (F.col("seq") > F.col("_base_seq")))
        .groupBy(*keys)
        .agg(F.sum(amount).alias("_increment"), F.count(F.lit(1)).alias("_n_increments"))
    )
    return heads.join(after, keys, "left").select(
        *keys,
        "_assigned",
        "_has_base",
        F.coalesce("_increment", F.lit(0)).alias("_increment"),
        F.coalesce("_n_increments", F.lit(0)).alias("_n_increments"),
    )


def replay_text(cmds: DataFrame, keys: list[str], set_op: str, setnx_op: str, incr_op: str) -> DataFrame:
    """Final text per key after set / set-if-absent / integer increment commands."""
    r = _last_assignment_plus_increments(cmds, keys, [set_op], [setnx_op], [incr_op], "value", "num")
    base_int = F.coalesce(F.col("_assigned").try_cast("bigint"), F.lit(0))
    value = (
        F.when(F.col("_n_increments") == 0, F.col("_assigned"))
        .when(F.col("_has_base"), (base_int + F.col("_increment")).cast("string"))
        .otherwise(F.col("_increment").cast("string"))
    )
    return r.select(*keys, value.alias("value"))


def replay_scores(cmds: DataFrame, set_op: str = "zadd", incr_op: str = "zincrby") -> DataFrame:
    """Final score per (key, member) after score sets and increments."""
    r = _last_assignment_plus_increments(cmds, ["key", "member"], [set_op], [], [incr_op], "score", "score")
    score = F.when(F.col("_has_base"), F.col("_assigned") + F.col("_increment")).otherwise(F.col("_increment"))
    return r.select("key", "member", score.cast("double").alias("score"))


def rank_members(scores: DataFrame) -> DataFrame:
    """0-based rank by descending score (ties: member descending) and its mirror.

    Members are dealt into ranges of the whole order, so neither a huge ranked set
    nor a huge group of equal scores, alike as its members' names may be, sits in one
    task.  A rank is the number of members in the earlier ranges of the set plus the
    position in the range.  The ascending rank is ``size - 1 - rank``: the two orders
    are exact reverses.
    """
    order = [F.col("score").desc(), F.col("member").desc()]
    ranges = scores.select("key", "member", "score").repartitionByRange("key", *order)
    # Stored, because the ranges must be the same for the counts and the rows.
    dealt = cut_lineage(ranges.withColumn("_range", F.spark_partition_id()))
    counts = dealt.groupBy("key", "_range").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy("key")
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "key", "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.sum("_n").over(whole).alias("_size")
    )
    position = F.row_number().over(Window.partitionBy("key", "_range").orderBy(*order))
    rank = F.col("_before") + position - 1
    return dealt.join(starts, ["key", "_range"]).select(
        "key", "member", "score", rank.alias("rank"), (F.col("_size") - 1 - rank).alias("asc_rank")
    )


def distinct_members(cmds: DataFrame, op: str = "sadd") -> DataFrame:
    """Distinct (key, member) pairs of the set-add commands."""
    return cmds.where((F.col("op") == op) & F.col("member").isNotNull()).select("key", "member").distinct()


def with_key_size(pairs: DataFrame, name: str) -> DataFrame:
    """Add the number of rows of each key (a per-key count joined back)."""
    sizes = pairs.groupBy("key").agg(F.count(F.lit(1)).alias(name))
    return pairs.join(sizes, ["key"])


def sample_per_key(pairs: DataFrame, n: int, seed: int) -> DataFrame:
    """Up to ``n`` members per key, chosen by a seeded hash: repeatable and uniform.

    ``row_number() <= n`` becomes a per-partition group limit, so each task
    forwards at most ``n`` candidates per key.
    """
    h = F.xxhash64(F.lit(seed), F.col("member"))
    w = Window.partitionBy("key").orderBy(h, F.col("member"))
    return pairs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


def newest_first(pushes: DataFrame, start: int, stop: int) -> DataFrame:
    """Positions ``start..stop`` (inclusive, negative from the end) of lists built by head pushes.

    Position 0 is the newest push.  For a non-negative range the top
    ``stop + 1`` pushes per key come from a group limit; otherwise positions
    come from a running count in descending ``seq`` order.
    """
    lengths = pushes.groupBy("key").agg(F.count(F.lit(1)).alias("length"))
    if start >= 0 and stop >= 0:
        w = Window.partitionBy("key").orderBy(F.col("seq").desc())
        top = pushes.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= stop + 1)
        positioned = top.withColumn("pos", (F.col("_r") - 1).cast("int")).where(F.col("pos") >= start)
        return positioned.join(lengths, ["key"]).select("key", "pos", "value", "length")
    neg = pushes.withColumn("_neg_seq", -F.col("seq"))
    counted = running(neg, ["key"], ["_neg_seq"], [Measure("_c", "count")])
    with_len = counted.join(lengths, ["key"])
    lo = F.lit(start) if start >= 0 else F.col("length") + F.lit(start)
    hi = F.lit(stop) if stop >= 0 else F.col("length") + F.lit(stop)
    pos = F.col("_c") - 1
    return with_len.where((pos >= lo) & (pos <= hi)).select(
        "key", pos.cast("int").alias("pos"), "value", "length"
    )


LIST_EDIT_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)


def _replay_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    # A deque keeps pushes and pops at the head O(1); only a pivot search walks it.
    current = None
    items: deque = deque()
    out_k: list = []
    out_p: list = []
    out_v: list = []

    def flush(key, lst):
        out_k.extend([key] * len(lst))
        out_p.extend(range(len(lst)))
        out_v.extend(lst)

    for pdf in batches:
        for key, op, member, value in zip(pdf["key"], pdf["op"], pdf["member"], pdf["value"]):
            if key != current:
                if current is not None:
                    flush(current, items)
                current, items = key, deque()
            if op == "lpush":
                items.appendleft(value)
            elif op == "lpop":
                if items:
                    items.popleft()
            elif op == "linsert" and member is not None:
                for i, x in enumerate(items):
                    if x == member:
                        items.insert(i + 1, value)
                        break
        if out_k:
            yield pd.DataFrame({"key": out_k, "pos": out_p, "value": out_v})
            out_k, out_p, out_v = [], [], []
    if current is not None:
        flush(current, items)
    if out_k:
        yield pd.DataFrame({"key": out_k, "pos": out_p, "value": out_v})


def replay_lists(cmds: DataFrame) -> DataFrame:
    """Final lists after head pushes, head pops and insert-after-pivot, one row per element.

    A list edit depends on the list's current content, so each key is folded
    in ``seq`` order: rows are hash-partitioned by key and sorted within
    partitions, and a ``mapInPandas`` pass walks them holding only the list
    of the key it is on.
    """
    edits = cmds.where(F.col("op").isin("lpush", "lpop", "linsert")).select("key", "seq", "op", "member", "value")
    arranged = edits.repartition("key").sortWithinPartitions("key", "seq")
    return arranged.mapInPandas(_replay_lists, LIST_EDIT_SCHEMA)


def add_to_counters(base: DataFrame, deltas: DataFrame, keys: list[str], value: str = "total") -> DataFrame:
    """New counter values: ``base`` plus summed ``deltas``; a key missing on either side counts as 0.

    Both inputs have ``keys`` and ``value``; the deltas are summed per key
    (map-side partial sums) before one full outer join.
    """
    summed = deltas.groupBy(*keys).agg(F.sum(value).alias("_delta"))
    joined = base.join(summed, keys, "full_outer")
    return joined.select(
        *keys, (F.coalesce(F.col(value), F.lit(0)) + F.coalesce(F.col("_delta"), F.lit(0))).alias(value)
    )


def set_if_absent(existing: DataFrame, writes: DataFrame, key: str = "key", seq: str = "seq") -> DataFrame:
    """Values the set-if-absent writes add to a store: each new key's first write only."""
    first = writes.groupBy(key).agg(F.min_by("value", seq).alias("value"))
    return first.join(existing.select(key), [key], "left_anti")


def is_member(pairs: DataFrame, probes: DataFrame) -> DataFrame:
    """Each probe ``(key, member)`` with ``is_member``: whether the set ``key`` holds ``member``."""
    hits = probes.join(pairs, ["key", "member"], "left_semi").withColumn("is_member", F.lit(True))
    return probes.join(hits, ["key", "member"], "left").select(
        "key", "member", F.coalesce(F.col("is_member"), F.lit(False)).alias("is_member")
    )
