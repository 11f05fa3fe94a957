"""Broker parsing checked against straightforward Python versions of the rules."""

import json
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from eventide.plans import broker as b
from tests.conftest import data_root
from tests.oracle import assert_same, rows_of_spark

FOLDERS = ["sf0.001", "odd"]


def _records(data_dir, topic=None):
    t = pq.read_table(os.path.join(data_dir, "feed_messages.parquet")).to_pylist()
    seen = {}
    for r in t:
        if topic is None or r["topic"] == topic:
            seen[(r["topic"], r["msg_partition"], r["msg_offset"])] = r
    return list(seen.values())


def _trim(s):
    return re.sub(r"^[\x00-\x20]+|[\x00-\x20]+\Z", "", s)


def _int(s, bits):
    if not re.fullmatch(r"-?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def _split(value, kinds):
    if value is None:
        return None
    parts = value.decode("utf-8").split(",")
    if len(parts) < len(kinds):
        return None
    out = []
    for p, k in zip(parts, kinds):
        p = _trim(p)
        if k == "text":
            out.append(p)
        else:
            v = _int(p, 32 if k == "int" else 64)
            if v is None:
                return None
            out.append(v)
    return out


def _expect_delimited(data_dir, topic, kinds):
    rows = []
    for r in _records(data_dir, topic):
        parsed = _split(r["msg_value"], kinds)
        rows.append((r["msg_partition"], r["msg_offset"], parsed))
    return rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_click_lines(spark, folder):
    d = os.path.join(data_root(), folder)
    got = {(r[0], r[1]): r[2:] for r in rows_of_spark(b.parse_click_lines(spark, d))}
    exp = _expect_delimited(d, b.CLICKS_CSV, ["text", "text", "long"])
    assert len(got) == len(exp)
    for p, o, parsed in exp:
        g = got[(p, o)]
        if parsed is None:
            assert g[:3] == (None, None, None) and g[3] is not None
        else:
            assert g == (*parsed, None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_sensor_lines(spark, folder):
    d = os.path.join(data_root(), folder)
    got = {(r[0], r[1]): r[2:] for r in rows_of_spark(b.parse_sensor_lines(spark, d))}
    exp = _expect_delimited(d, b.LEVELS_CSV, ["text", "int", "long"])
    assert len(got) == len(exp)
    for p, o, parsed in exp:
        g = got[(p, o)]
        assert g == ((*parsed, None) if parsed else (None, None, None, g[3])) and (parsed or g[3])


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_order_lines(spark, folder):
    d = os.path.join(data_root(), folder)
    got = {(r[0], r[1], r[2]): r[3:] for r in rows_of_spark(b.parse_order_lines(spark, d))}
    exp = {}
    for p, o, parsed in _expect_delimited(d, b.ORDERS_CSV, ["text", "long"]):
        exp[(b.ORDERS_CSV, p, o)] = (parsed[0], None, parsed[1]) if parsed else None
    for p, o, parsed in _expect_delimited(d, b.DETAILS_CSV, ["text", "text", "long"]):
        exp[(b.DETAILS_CSV, p, o)] = (parsed[1], parsed[0], parsed[2]) if parsed else None
    assert set(got) == set(exp)
    for k, e in exp.items():
        g = got[k]
        if e is None:
            assert g[:3] == (None, None, None) and g[3] is not None
        else:
            assert g == (*e, None)


def _decode(value):
    if value is None:
        return None
    try:
        doc = json.loads(value.decode("utf-8"))
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    user, url, ts = doc.get("user"), doc.get("url"), doc.get("ts")
    if user is not None and not isinstance(user, str):
        return None
    if url is not None and not isinstance(url, str):
        return None
    if ts is not None and (isinstance(ts, bool) or not isinstance(ts, int) or not -(2**63) <= ts < 2**63):
        return None
    if ts is not None and not re.search(r'"ts"\s*:\s*-?[0-9]+\s*[,}]', value.decode("utf-8")):
        return None
    return (user, url, ts)


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_click_json(spark, folder):
    d = os.path.join(data_root(), folder)
    got = {(r[0], r[1]): r[2:] for r in rows_of_spark(b.decode_click_json(spark, d))}
    recs = _records(d, b.CLICKS_JSON)
    assert len(got) == len(recs)
    for r in recs:
        e = _decode(r["msg_value"])
        g = got[(r["msg_partition"], r["msg_offset"])]
        if e is None:
            assert g[:3] == (None, None, None) and g[3] is not None, (r["msg_value"], g)
        else:
            assert g == (*e, None), (r["msg_value"], g)


@pytest.mark.parametrize("folder", FOLDERS)
def test_broker_url_counts(spark, folder):
    d = os.path.join(data_root(), folder)
    exp = Counter()
    for r in _records(d, b.CLICKS_JSON):
        v = r["msg_value"]
        if v is None:
            continue
        try:
            doc = json.loads(v.decode("utf-8"))
        except ValueError:
            continue
        if isinstance(doc, dict) and (doc.get("url") is None or isinstance(doc.get("url"), str)):
            exp[doc.get("url")] += 1
    got = dict(rows_of_spark(b.broker_url_counts(spark, d)))
    assert got == dict(exp)


@pytest.mark.parametrize("folder", FOLDERS)
def test_broker_user_window_counts(spark, folder):
    d = os.path.join(data_root(), folder)
    recs = sorted(_records(d, b.CLICKS_CSV), key=lambda r: (r["msg_time"], r["msg_partition"], r["msg_offset"]))
    m = None
    exp = Counter()
    for r in recs:
        parsed = _split(r["msg_value"], ["text", "text", "long"])
        if parsed is None:
            continue
        user, _url, ts = parsed
        start = ts - ts % 10000
        if m is None or m < start + 10000:
            exp[(user, start, start + 10000)] += 1
        m = ts if m is None else max(m, ts)
    got = {tuple(r[:3]): r[3] for r in rows_of_spark(b.broker_user_window_counts(spark, d))}
    assert got == dict(exp)


@pytest.mark.parametrize("folder", FOLDERS)
def test_replay_dedupe(spark, folder):
    d = os.path.join(data_root(), folder)
    assert_same(b.replay_dedupe(spark, d), d, b.REPLAY_DEDUPE_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_read_topic_values(spark, folder):
    d = os.path.join(data_root(), folder)
    assert_same(b.read_topic_values(spark, d), d, b.READ_TOPIC_VALUES_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_union_click_streams(spark, folder):
    d = os.path.join(data_root(), folder)
    got = Counter(rows_of_spark(b.union_click_streams(spark, d)))
    logged = pq.read_table(os.path.join(d, "click_log.parquet")).to_pylist()
    exp = Counter(("log", r["user"], r["url"], r["ts"]) for r in logged)
    for r in _records(d, b.CLICKS_JSON):
        e = _decode(r["msg_value"])
        if e is not None:
            exp[("feed", *e)] += 1
    assert got == exp
