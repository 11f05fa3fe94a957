"""Physical plans: no cross joins or nested loops anywhere, pruned scans, pushed filters."""

import contextlib
import inspect
import io
import os
import re

import pytest

from eventide.operators.windows import sessionize
from eventide.plans import broker, click_order, click_windows, custom, exports, orders, routing, sensors, store, text, visits
from tests.conftest import data_root

MODULES = [broker, click_order, click_windows, custom, exports, orders, routing, sensors, store, text, visits]


def _queries():
    found = []
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ != m.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found.append((f"{m.__name__.rsplit('.', 1)[1]}.{name}", fn))
    return found


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name,query", _queries(), ids=[n for n, _ in _queries()])
def test_no_cross_products(spark, name, query):
    plan = plan_text(query(spark, os.path.join(data_root(), "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans a {bad}"


def test_scans_read_only_needed_columns(spark):
    d = os.path.join(data_root(), "sf0.001")
    plan = plan_text(click_windows.sliding_url_views(spark, d))
    assert "ReadSchema: struct<url:string,ts:bigint>" in plan
    assert "IsNotNull(url)" in plan


def test_user_filter_reaches_the_scan(spark):
    plan = plan_text(routing.filter_users(spark, os.path.join(data_root(), "sf0.001")))
    assert "PushedFilters: [In(user" in plan


def test_global_scan_partitions_rows_by_range(spark):
    plan = plan_text(click_order.lateness_audit(spark, os.path.join(data_root(), "sf0.001")))
    assert "hashpartitioning(_range_no" in plan


def test_sessions_exchange_the_rows_once(spark):
    clicks = spark.read.parquet(os.path.join(data_root(), "sf0.001", "click_log.parquet")).select("user", "url", "ts")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(sessionize(clicks, ["user"], "ts", 5000, n_buckets=4))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanged = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]", plan)
    assert len([columns for columns in exchanged if "url" in columns]) == 1
