"""Boundary cases on small rows built here, including odd ones (nulls, ties, exact bounds)."""

from pyspark.sql import functions as F

from eventide.functions.text import split_tokens, strict_long, trim_controls
from eventide.operators import joins as J
from eventide.operators import lateness as L
from eventide.operators import stateful as S
from eventide.operators import windows as W
from eventide.operators.parsing import LONG, TEXT, parse_delimited
from eventide.functions.json import click_json


def test_tokens_drop_trailing_empties(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), ("  ",), ("a\tb \r",), (None,)], "value string")
    got = [r[0] for r in df.select(split_tokens("value")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["a\tb", "\r"], None]


def test_trim_and_strict_numbers(spark):
    df = spark.createDataFrame([("\t 12\r",), ("-0",), ("1.5",), ("99999999999999999999",), ("",)], "v string")
    got = [r[0] for r in df.select(strict_long(trim_controls("v"))).collect()]
    assert got == [12, 0, None, None, None]


def test_tumbling_and_visitor_ratio(spark):
    df = spark.createDataFrame([("a", 1000), ("a", 2000), ("b", 9999), ("a", 10000), (None, 10001)], "user string, ts long")
    pv = {r["window_start"]: (r["pv"], r["uv"], r["ratio"]) for r in W.window_traffic(df, "ts", "user", 10000).collect()}
    assert pv[0] == (3, 2, 2 / 3) and pv[10000] == (2, 1, 0.5)


def test_sliding_windows_near_epoch(spark):
    df = spark.createDataFrame([("/p", 1000), ("/p", -1)], "url string, ts long")
    got = sorted((r["window_start"], r["count"]) for r in W.sliding_counts(df, ["url"], "ts", 10000, 5000).collect())
    assert got == [(-10000, 1), (-5000, 2), (0, 1)]


def test_sessions_merge_at_exact_gap(spark):
    df = spark.createDataFrame([("u", 1000), ("u", 6000), ("u", 11001), ("v", 5)], "user string, ts long")
    got = sorted(tuple(r) for r in W.session_counts(df, ["user"], "ts", 5000).collect())
    assert got == [("u", 1000, 11000, 2), ("u", 11001, 16001, 1), ("v", 5, 5005, 1)]


def test_sessions_split_across_ranges(spark):
    # Many rows of one user spread over several order ranges.
    rows = [("hot", t) for t in list(range(0, 40000, 1000)) + list(range(100000, 120000, 4000))]
    df = spark.createDataFrame(rows, "user string, ts long")
    got = sorted(tuple(r) for r in W.session_counts(df, ["user"], "ts", 5000).collect())
    assert got == [("hot", 0, 44000, 40), ("hot", 100000, 121000, 5)]


def test_count_windows(spark):
    df = spark.createDataFrame([(i, "k", i) for i in range(1, 12)], "seq long, id string, vc int")
    full = sorted(r["vc_sum"] for r in W.count_windows(df, ["id"], ["seq"], 5, "vc").collect())
    sliding = sorted(r["vc_sum"] for r in W.sliding_count_windows(df, ["id"], "seq", 5, 3, "vc").collect())
    assert full == [15, 40] and sliding == [6, 20, 35]


def test_interval_and_window_joins(spark):
    orders = spark.createDataFrame([("o", 10000)], "order_id string, order_ts long")
    details = spark.createDataFrame(
        [("o", t) for t in [7999, 8000, 10000, 13000, 13001, 20000]] + [(None, 10000)],
        "order_id string, detail_ts long",
    )
    inc = sorted(r["detail_ts"] for r in J.interval_join(orders, details, "order_id", "order_ts", "detail_ts", -2000, 3000).collect())
    exc = sorted(r["detail_ts"] for r in J.interval_join(orders, details, "order_id", "order_ts", "detail_ts", -2000, 3000, True, True).collect())
    win = sorted(r["detail_ts"] for r in J.window_join(orders, details, "order_id", "order_ts", "detail_ts", 10000).collect())
    assert inc == [8000, 10000, 13000] and exc == [10000] and win == [10000, 13000, 13001]


def test_lateness_classes_and_revisions(spark):
    times = [1000, 12000, 3000, 16999, 4000, 17000, 5000, 6000, 40000]
    df = spark.createDataFrame([(i, "a", t) for i, t in enumerate(times)], "seq long, user string, ts long")
    c = L.classify_lateness(df, "ts", "seq", 10000, 2000, 5000)
    cls = {r["ts"]: r["lateness"] for r in c.collect()}
    assert cls[3000] == cls[4000] == "allowed" and cls[5000] == cls[6000] == "dropped"
    totals = sorted((r["window_start"], r["total"]) for r in L.revised_totals(c, ["user"], "seq").collect())
    assert (0, 1) in totals and (0, 2) in totals and (0, 3) in totals and (10000, 3) in totals


def test_followups(spark):
    times = [1000, 1000, 6000, 6001, 20000]
    df = spark.createDataFrame([(i, "a", t) for i, t in enumerate(times)], "seq long, user string, ts long")
    got = {r["due_ts"]: (r["fired"], r["fire_seq"]) for r in L.followup_timers(df, ["user"], "ts", "seq", 5000).collect()}
    assert got == {6000: (True, 3), 11000: (True, 4), 11001: (True, 4), 25000: (False, None)}


def test_jump_alerts_and_levels(spark):
    levels = [10, 20, 31, 31, 5]
    df = spark.createDataFrame([(i, "s", v) for i, v in enumerate(levels)], "seq long, id string, vc int")
    alerts = sorted((r["prev_vc"], r["vc"]) for r in S.jump_alerts(df, "id", "seq", "vc", 10).collect())
    assert alerts == [(20, 31), (31, 5)]
    top = [r["top"] for r in S.running_top_n(df, "id", "seq", "vc", 3).orderBy("seq").collect()]
    assert top == [[10], [20, 10], [31, 20, 10], [31, 31, 20], [31, 31, 20]]
    distinct = S.running_distinct(df, "id", "seq", "vc").orderBy("seq").collect()
    assert distinct[-1]["levels"] == [5, 10, 20, 31] and [r["new_level"] for r in distinct] == [True, True, True, False, True]


def test_latest_control_as_of(spark):
    rows = spark.createDataFrame([(0, "p", None), (2, "q", None), (4, "r", None), (6, "s", None)], "seq long, user string, url string")
    control = spark.createDataFrame([(1, "1"), (3, "2"), (5, "9")], "seq long, flag string")
    got = {r["seq"]: r["flag"] for r in J.latest_control(rows, control, "seq", "flag").collect()}
    assert got == {0: None, 2: "1", 4: "2", 6: "9"}


def test_parse_and_encode_click(spark):
    # Made-up broker lines for the test.
    df = spark.createDataFrame([("a , /x , 7,extra",), ("a,/x",), ("a,/x,no",), (None,)], "msg_value string")
    parsed = parse_delimited(df, "msg_value", [("user", TEXT), ("url", TEXT), ("ts", LONG)]).collect()
    assert (parsed[0]["user"], parsed[0]["url"], parsed[0]["ts"], parsed[0]["error"]) == ("a", "/x", 7, None)
    assert all(r["error"] is not None and r["ts"] is None for r in parsed[1:])
    js = spark.createDataFrame([("a", "/x", 7), (None, "/é", 8)], "user string, url string, ts long").select(click_json()).collect()
    assert [r[0] for r in js] == ['{"ts":7,"url":"/x","user":"a"}', '{"ts":8,"url":"/é"}']


def test_token_table_function(spark):
    from eventide.functions.udf import Tokens

    lines = spark.createDataFrame([(1, " a  b  "), (2, ""), (3, "  ")], "line_id long, value string")
    got = sorted(
        (r["line_id"], r["position"], r["token"])
        for r in lines.lateralJoin(Tokens(F.col("value").outer(), F.lit(" "))).collect()
    )
    assert got == [(1, 0, ""), (1, 1, "a"), (1, 2, ""), (1, 3, "b"), (2, 0, "")]


def test_counter_and_set_helpers(spark):
    from eventide.operators import keyed as K

    base = spark.createDataFrame([("a", 123), ("b", 1)], "key string, total long")
    deltas = spark.createDataFrame([("a", 1), ("a", 10), ("c", -2)], "key string, total long")
    got = dict(K.add_to_counters(base, deltas, ["key"]).collect())
    assert got == {"a": 134, "b": 1, "c": -2}
    existing = spark.createDataFrame([("k3",)], "key string")
    writes = spark.createDataFrame([("k3", "x", 1), ("k4", "y", 2), ("k4", "z", 3)], "key string, value string, seq long")
    assert sorted(map(tuple, K.set_if_absent(existing, writes).collect())) == [("k4", "y")]
    pairs = spark.createDataFrame([("s", m) for m in ["2", "3", "5", "8", "77"]], "key string, member string")
    probes = spark.createDataFrame([("s", "3"), ("s", "4")], "key string, member string")
    assert dict((m, b) for _k, m, b in K.is_member(pairs, probes).collect()) == {"3": True, "4": False}


def test_hot_key_is_cut_into_bounded_ranges(spark):
    from eventide.operators.scan import BUCKET, order_splits, with_range

    # A made-up feed where one key holds a third of all rows.
    df = spark.range(60000).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 997).cast("string"))).alias("key"),
    )
    ranged = with_range(df, "seq", order_splits(df, "seq", 8))
    per_range = {r[0]: r[1] for r in ranged.groupBy(BUCKET).count().collect()}
    assert len(per_range) == 8 and max(per_range.values()) <= 1.2 * 60000 / 8
    hot = ranged.where("key = 'hot'").groupBy(BUCKET).count().collect()
    assert len(hot) == 8 and max(r[1] for r in hot) <= 1.2 * 20000 / 8


def test_row_count_raises_the_range_count(spark):
    from eventide.operators.scan import auto_splits

    df = spark.range(20000).withColumnRenamed("id", "seq")
    assert len(auto_splits(df, "seq")) == 7
    assert len(auto_splits(df, "seq", rows_per_range=1000)) >= 15


def test_ranks_with_many_ties(spark):
    from eventide.operators.keyed import rank_members

    # Made-up ranked set: most members share one score; members differ in case, accents and length.
    members = ["a", "ab", "abc", "B", "b", "é", "e", "zz", "z", "abé", "", "a b"]
    rows = [("k", m, 5.0) for m in members] + [("k", "top", 9.0), ("k", "low", 1.0), ("j", "solo", 5.0)]
    df = spark.createDataFrame(rows, "key string, member string, score double")
    got = {(r["key"], r["member"]): (r["rank"], r["asc_rank"]) for r in rank_members(df).collect()}
    ordered = sorted([(s, m.encode()) for _k, m, s in rows if _k == "k"], reverse=True)
    for pos, (s, m) in enumerate(ordered):
        assert got[("k", m.decode())] == (pos, len(ordered) - 1 - pos)
    assert got[("j", "solo")] == (0, 0)


def test_a_large_tie_is_ranked_by_many_tasks(spark, monkeypatch):
    from eventide.operators import keyed

    stored = []
    monkeypatch.setattr(keyed, "cut_lineage", lambda df: stored.append(df.checkpoint()) or stored[-1])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        members = spark.range(40000).select(F.lit("k").alias("key"), F.format_string("same-prefix-%06d", "id").alias("member"), F.lit(5.0).alias("score"))
        ranks = keyed.rank_members(members)
        wrong = ranks.where("rank != 39999 - int(substr(member, 13)) or asc_rank != 39999 - rank")
        assert (ranks.count(), wrong.count()) == (40000, 0)
        sizes = [row["count"] for row in stored[0].groupBy("_range").count().collect()]
        assert len(sizes) == 8 and max(sizes) < 10000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
