"""Key-value store queries checked against a command-by-command Python replay."""

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from eventide.plans import store as st
from tests.conftest import data_root
from tests.oracle import assert_same, rows_of_spark

FOLDERS = ["sf0.001", "odd"]


def replay(data_dir):
    cmds = sorted(pq.read_table(os.path.join(data_dir, "store_commands.parquet")).to_pylist(), key=lambda r: r["seq"])
    text, lists, sets, boards, maps = {}, defaultdict(list), defaultdict(set), defaultdict(dict), defaultdict(dict)
    for c in cmds:
        # A null amount or score counts as 0.
        k, op, m, v, n, s = c["key"], c["op"], c["member"], c["value"], c["num"] or 0, c["score"] or 0.0
        if op == "set":
            text[k] = v
        elif op == "setnx":
            text.setdefault(k, v)
        elif op == "incrby":
            text[k] = str(int(text.get(k) or 0) + n)
        elif op == "lpush":
            lists[k].insert(0, v)
        elif op == "lpop":
            if lists[k]:
                lists[k].pop(0)
        elif op == "linsert":
            lst = lists[k]
            if m is not None and m in lst:
                lst.insert(lst.index(m) + 1, v)
        elif op == "sadd" and m is not None:
            sets[k].add(m)
        elif op == "zadd":
            boards[k][m] = s
        elif op == "zincrby":
            boards[k][m] = boards[k].get(m, 0.0) + s
        elif op == "hset":
            maps[k][m] = v
        elif op == "hsetnx":
            maps[k].setdefault(m, v)
        elif op == "hincrby":
            maps[k][m] = str(int(maps[k].get(m) or 0) + n)
    return text, lists, sets, boards, maps


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_value(spark, folder):
    d = os.path.join(data_root(), folder)
    text = replay(d)[0]
    exp = {(k, v, len(v.encode()) if v is not None else None) for k, v in text.items()}
    assert set(rows_of_spark(st.latest_value(spark, d))) == exp


@pytest.mark.parametrize("folder", FOLDERS)
def test_edit_lists(spark, folder):
    d = os.path.join(data_root(), folder)
    lists = replay(d)[1]
    exp = {(k, i, v) for k, lst in lists.items() for i, v in enumerate(lst)}
    got = rows_of_spark(st.edit_lists(spark, d))
    assert len(got) == len(exp) and set(got) == exp


@pytest.mark.parametrize("folder", FOLDERS)
def test_member_sets_and_samples(spark, folder):
    d = os.path.join(data_root(), folder)
    sets = replay(d)[2]
    exp = {(k, m, len(ms)) for k, ms in sets.items() for m in ms}
    assert set(rows_of_spark(st.member_sets(spark, d))) == exp
    sample = rows_of_spark(st.sample_members(spark, d))
    assert len(sample) == len(set(sample)) == sum(min(3, len(ms)) for ms in sets.values())
    assert all(m in sets[k] for k, m in sample)
    assert set(sample) == set(rows_of_spark(st.sample_members(spark, d)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_leaderboard(spark, folder):
    d = os.path.join(data_root(), folder)
    boards = replay(d)[3]
    exp = set()
    for k, b in boards.items():
        desc = sorted(b.items(), key=lambda kv: (kv[1], kv[0] or ""), reverse=True)
        for r, (m, s) in enumerate(desc):
            exp.add((k, m, round(s, 9), r, len(desc) - 1 - r))
    assert set(rows_of_spark(st.leaderboard(spark, d))) == exp
    rng = {(k, sum(1 for s in b.values() if 0 <= s <= 20)) for k, b in boards.items()}
    assert set(rows_of_spark(st.score_range(spark, d))) == rng


@pytest.mark.parametrize("folder", FOLDERS)
def test_field_maps(spark, folder):
    d = os.path.join(data_root(), folder)
    maps = replay(d)[4]
    exp = {(k, m, v, len(f)) for k, f in maps.items() for m, v in f.items()}
    assert set(rows_of_spark(st.field_maps(spark, d))) == exp


CASES = [
    (st.latest_value, st.LATEST_VALUE_SQL),
    (st.first_value, st.FIRST_VALUE_SQL),
    (st.counters, st.COUNTERS_SQL),
    (st.recent_items, st.RECENT_ITEMS_SQL),
    (st.member_sets, st.MEMBER_SETS_SQL),
    (st.set_union, st.SET_UNION_SQL),
    (st.leaderboard, st.LEADERBOARD_SQL),
    (st.score_range, st.SCORE_RANGE_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, query, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(query(spark, data_dir), data_dir, sql)
