"""Audits and look-ups across the feeds."""

import json
import os

import pytest
from pyspark.sql import functions as F

from eventide.plans import broker, click_order, click_windows, orders, sensors, store, visits
from eventide.sources.tables import read_table
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (orders.order_match_exceptions, orders.ORDER_MATCH_EXCEPTIONS_SQL),
    (click_windows.new_visitor_counts, click_windows.NEW_VISITOR_COUNTS_SQL),
    (store.city_traffic, store.CITY_TRAFFIC_SQL),
    (visits.page_flow, visits.PAGE_FLOW_SQL),
    (visits.visitor_retention, visits.VISITOR_RETENTION_SQL),
    (visits.peak_sessions, visits.PEAK_SESSIONS_SQL),
    (click_order.url_views_late_aware, click_order.URL_VIEWS_LATE_AWARE_SQL),
    (sensors.sensor_silences, sensors.SENSOR_SILENCES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(("query", "sql"), CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, query, sql, folder):
    folder = os.path.join(data_root(), folder)
    assert_same(query(spark, folder), folder, sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_accounts_for_every_row(spark, folder):
    folder = os.path.join(data_root(), folder)
    found = broker.feed_delivery_audit(spark, folder).collect()
    feed = read_table(spark, folder, "feed_messages")
    assert len(found) == feed.select("topic", "msg_partition").distinct().count()
    assert sum(r.records + r.copies for r in found) == feed.count()
    assert all(r.records + r.missing == r.last_offset - r.first_offset + 1 for r in found)
    clean = broker.clean_click_topic(spark, folder)
    good = {(r.topic, r.msg_partition): r["count"] for r in clean.groupBy("topic", "msg_partition").count().collect()}
    assert all(good.get((r.topic, r.msg_partition), 0) == r.records - r.rejected for r in found if r.topic.startswith("web."))


def test_clean_records(spark):
    rows = broker.clean_click_topic(spark, os.path.join(data_root(), "sf0.001"))
    assert rows.select(F.count_distinct("record_id")).first()[0] == rows.count()
    for r in rows.limit(50).collect():
        click = json.loads(bytes(r.msg_value))
        assert list(click) == sorted(click) and click.get("user") == (bytes(r.msg_key).decode() if r.msg_key is not None else None)
