"""Order-dependent queries with many arrival ranges: values must carry across range borders."""

import os

import pytest

from eventide.plans import click_order as c
from eventide.plans import click_windows as w
from eventide.plans import sensors as s
from eventide.plans import store as st
from eventide.plans import text as t
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (c.url_history, c.URL_HISTORY_SQL),
    (c.click_followup_timers, c.CLICK_FOLLOWUP_TIMERS_SQL),
    (c.config_tagged_clicks, c.CONFIG_TAGGED_CLICKS_SQL),
    (c.late_click_windows, c.LATE_CLICK_WINDOWS_SQL),
    (c.running_min_ts, c.RUNNING_MIN_TS_SQL),
    (w.user_session_summary, w.USER_SESSION_SUMMARY_SQL),
    (s.sensor_top_levels, s.SENSOR_TOP_LEVELS_SQL),
    (s.sensor_distinct_levels, s.SENSOR_DISTINCT_LEVELS_SQL),
    (s.sliding_count_window_sums, s.SLIDING_COUNT_WINDOW_SUMS_SQL),
    (st.leaderboard, st.LEADERBOARD_SQL),
    (t.running_token_total, t.RUNNING_TOKEN_TOTAL_SQL),
]


@pytest.fixture
def many_ranges(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "97")
    yield spark
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_with_many_ranges(many_ranges, query, sql):
    d = os.path.join(data_root(), "odd")
    assert_same(query(many_ranges, d), d, sql)
