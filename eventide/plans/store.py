"""Key-value store questions over the whole command log.

The store's commands are replayed per key in ``seq`` order from an empty
store, retries included; each query answers for every key at once.
A null value is stored like any other, a null amount or score counts as 0, and
a null field or ranked member is one of its own; sets hold no null members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import keyed as K
from eventide.operators.windows import assign_tumbling
from eventide.session import cut_lineage
from eventide.sources.tables import read_table


def _all_cmds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_commands")


def _cmds(spark: SparkSession, data_dir: str, *ops: str) -> DataFrame:
    return _all_cmds(spark, data_dir).where(F.col("op").isin(*ops))


_COMMANDS = """wf AS (
  SELECT * REPLACE (coalesce(score, 0) AS score,
                    CASE WHEN op IN ('zadd', 'zincrby', 'hset', 'hsetnx') THEN coalesce(member, chr(1)) ELSE member END AS member)
  FROM store_commands WHERE op <> 'sadd' OR member IS NOT NULL
)"""


def latest_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final value and UTF-8 byte length of every text key."""
    cmds = _cmds(spark, data_dir, "set", "setnx", "incrby")
    v = K.replay_text(cmds, ["key"], "set", "setnx", "incrby")
    return v.select("key", "value", F.octet_length("value").cast("int").alias("byte_length"))


_TEXT_REPLAY_CTE = """
WITH """ + _COMMANDS + """, c AS (SELECT * FROM wf WHERE op IN ('set', 'setnx', 'incrby')),
h AS (
  SELECT key,
         max(seq) FILTER (WHERE op = 'set') AS last_set,
         arg_max_null(value, seq) FILTER (WHERE op = 'set') AS set_value,
         min(seq) FILTER (WHERE op = 'setnx') AS first_nx,
         arg_min_null(value, seq) FILTER (WHERE op = 'setnx') AS nx_value,
         min(seq) FILTER (WHERE op = 'incrby') AS first_incr
  FROM c GROUP BY key
), b AS (
  SELECT key,
         CASE WHEN last_set IS NOT NULL THEN set_value
              WHEN first_nx IS NOT NULL AND (first_incr IS NULL OR first_nx < first_incr) THEN nx_value END AS base,
         last_set IS NOT NULL OR (first_nx IS NOT NULL AND (first_incr IS NULL OR first_nx < first_incr)) AS has_base,
         last_set
  FROM h
), i AS (
  SELECT b.key, coalesce(sum(c.num), 0) AS inc, count(*) AS n
  FROM b JOIN c ON c.key = b.key AND c.op = 'incrby' AND (b.last_set IS NULL OR c.seq > b.last_set)
  GROUP BY b.key
)
SELECT b.key,
       CASE WHEN coalesce(i.n, 0) = 0 THEN b.base
            WHEN b.has_base THEN CAST(coalesce(TRY_CAST(b.base AS BIGINT), 0) + i.inc AS VARCHAR)
            ELSE CAST(i.inc AS VARCHAR) END AS value
FROM b LEFT JOIN i ON i.key = b.key
"""

LATEST_VALUE_SQL = """
SELECT key, value, CAST(octet_length(encode(value)) AS INTEGER) AS byte_length FROM (""" + _TEXT_REPLAY_CTE + ")"


def first_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value of each text key's first write, as if every write were set-if-absent."""
    cmds = _cmds(spark, data_dir, "set", "setnx")
    return cmds.groupBy("key").agg(F.min_by("value", "seq").alias("value"))


FIRST_VALUE_SQL = "WITH " + _COMMANDS + """
SELECT key, arg_min_null(value, seq) AS value FROM wf WHERE op IN ('set', 'setnx') GROUP BY key
"""


def counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of all increments per counter key and per map field."""
    cmds = _cmds(spark, data_dir, "incrby", "hincrby")
    keyed = cmds.select("key", F.when(F.col("op") == "hincrby", F.col("member")).alias("member"), "num")
    return keyed.groupBy("key", "member").agg(F.coalesce(F.sum("num"), F.lit(0)).cast("bigint").alias("total"))


COUNTERS_SQL = "WITH " + _COMMANDS + """
SELECT key, CASE WHEN op = 'hincrby' THEN member END AS member, CAST(coalesce(sum(num), 0) AS BIGINT) AS total
FROM wf WHERE op IN ('incrby', 'hincrby') GROUP BY 1, 2
"""


def recent_items(spark: SparkSession, data_dir: str, start: int = 0, stop: int = 4) -> DataFrame:
    """Newest-first positions ``start..stop`` of each pushed list, with its length."""
    pushes = _cmds(spark, data_dir, "lpush").select("key", "seq", "value")
    return K.newest_first(pushes, start, stop)


RECENT_ITEMS_SQL = "WITH " + _COMMANDS + """
SELECT key, CAST(pos AS INTEGER) AS pos, value, length FROM (
  SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY seq DESC) - 1 AS pos,
         count(*) OVER (PARTITION BY key) AS length
  FROM wf WHERE op = 'lpush'
) WHERE pos BETWEEN 0 AND 4
"""


def edit_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final content of every list after pushes, pops and inserts after a pivot."""
    return K.replay_lists(_all_cmds(spark, data_dir))


def member_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct members of every set, with the set's size."""
    pairs = K.distinct_members(_all_cmds(spark, data_dir))
    return K.with_key_size(pairs, "set_size").select("key", "member", "set_size")


MEMBER_SETS_SQL = "WITH " + _COMMANDS + """
SELECT key, member, count(*) OVER (PARTITION BY key) AS set_size
FROM (SELECT DISTINCT key, member FROM wf WHERE op = 'sadd')
"""


def set_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member of any set, with the number of sets holding it."""
    pairs = K.distinct_members(_all_cmds(spark, data_dir))
    return pairs.groupBy("member").agg(F.count(F.lit(1)).alias("key_count"))


SET_UNION_SQL = "WITH " + _COMMANDS + """
SELECT member, count(*) AS key_count FROM (SELECT DISTINCT key, member FROM wf WHERE op = 'sadd')
GROUP BY member
"""


def sample_members(spark: SparkSession, data_dir: str, n: int = 3, seed: int = 42) -> DataFrame:
    """Up to ``n`` distinct members of every set, repeatable for a seed."""
    pairs = K.distinct_members(_all_cmds(spark, data_dir))
    return K.sample_per_key(pairs, n, seed).select("key", "member")


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.replay_scores(K.complete(_cmds(spark, data_dir, "zadd", "zincrby")))


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final score and both ranks of every member of every ranked set.

    The replayed scores feed several ranking passes, so they are written to
    the checkpoint folder once instead of replaying the commands each time.
    """
    return K.restore_member(K.rank_members(cut_lineage(_scores(spark, data_dir))))


_SCORES_CTE = """
WITH """ + _COMMANDS + """, c AS (SELECT * FROM wf WHERE op IN ('zadd', 'zincrby')),
h AS (
  SELECT key, member, max(seq) FILTER (WHERE op = 'zadd') AS last_set,
         arg_max(score, seq) FILTER (WHERE op = 'zadd') AS set_score
  FROM c GROUP BY 1, 2
), s AS (
  SELECT h.key, h.member,
         coalesce(h.set_score, 0) + coalesce((SELECT sum(c.score) FROM c WHERE c.key = h.key AND c.member = h.member
             AND c.op = 'zincrby' AND (h.last_set IS NULL OR c.seq > h.last_set)), 0) AS score
  FROM h
)
"""

LEADERBOARD_SQL = _SCORES_CTE + """
SELECT key, nullif(member, chr(1)) AS member, score,
       row_number() OVER (PARTITION BY key ORDER BY score DESC, s.member DESC) - 1 AS rank,
       row_number() OVER (PARTITION BY key ORDER BY score ASC, s.member ASC) - 1 AS asc_rank
FROM s
"""


def score_range(spark: SparkSession, data_dir: str, lo: float = 0.0, hi: float = 20.0) -> DataFrame:
    """Per ranked set, how many members have a final score in ``[lo, hi]``."""
    s = _scores(spark, data_dir)
    return s.groupBy("key").agg(F.count(F.when(F.col("score").between(lo, hi), 1)).alias("in_range"))


SCORE_RANGE_SQL = _SCORES_CTE + """
SELECT key, count(*) FILTER (WHERE score BETWEEN 0 AND 20) AS in_range FROM s GROUP BY key
"""


def field_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final field values of every map, with the map's number of fields."""
    cmds = K.complete(_cmds(spark, data_dir, "hset", "hsetnx", "hincrby"))
    fields = K.replay_text(cmds, ["key", "member"], "hset", "hsetnx", "hincrby")
    return K.restore_member(K.with_key_size(fields, "n_fields")).select("key", "member", "value", "n_fields")


def city_traffic(spark: SparkSession, data_dir: str, size_ms: int = 3_600_000) -> DataFrame:
    """Clicks and exact visitors per hour and the city that the store has for the user.

    Clicks are summed per (window, user) before the look-up, so a busy user costs
    one row per window in the join.
    """
    fields = _cmds(spark, data_dir, "hset", "hsetnx").where(F.col("member") == "city")
    cities = K.replay_text(fields, ["key"], "hset", "hsetnx", "").select("key", F.col("value").alias("city"))
    clicks = assign_tumbling(read_table(spark, data_dir, "click_log"), "ts", size_ms)
    users = clicks.groupBy("window_start", "window_end", "user").agg(F.count("*").alias("clicks"))
    placed = users.withColumn("key", F.concat(F.lit("profile:"), "user")).join(cities, "key", "left")
    return placed.groupBy("window_start", "window_end", "city").agg(F.sum("clicks").alias("clicks"), F.count("user").alias("visitors"))


CITY_TRAFFIC_SQL = """
WITH f AS (
  SELECT key, CASE WHEN count(*) FILTER (WHERE op = 'hset') > 0 THEN arg_max_null(value, seq) FILTER (WHERE op = 'hset')
                   ELSE arg_min_null(value, seq) END AS city
  FROM store_commands WHERE op IN ('hset', 'hsetnx') AND member = 'city' GROUP BY key
)
SELECT ts - ((ts % 3600000) + 3600000) % 3600000 AS window_start, window_start + 3600000 AS window_end, city,
       count(*) AS clicks, count(DISTINCT "user") AS visitors
FROM click_log LEFT JOIN f ON f.key = 'profile:' || "user" GROUP BY ALL
"""
