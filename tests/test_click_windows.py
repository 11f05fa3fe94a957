import os

import pytest

from eventide.plans import click_windows as q
from tests.conftest import data_root
from tests.oracle import assert_same, rows_of_sql

CASES = [
    (q.sliding_url_views, q.SLIDING_URL_VIEWS_SQL),
    (q.user_tumbling_counts, q.USER_TUMBLING_COUNTS_SQL),
    (q.window_report, q.WINDOW_REPORT_SQL),
    (q.page_views, q.PAGE_VIEWS_SQL),
    (q.visitor_ratio, q.VISITOR_RATIO_SQL),
    (q.unique_visitors, q.UNIQUE_VISITORS_SQL),
    (q.session_counts, q.SESSION_COUNTS_SQL),
    (q.user_session_summary, q.USER_SESSION_SUMMARY_SQL),
    (q.all_time_user_totals, q.ALL_TIME_USER_TOTALS_SQL),
    (q.click_dedupe_window_counts, q.CLICK_DEDUPE_WINDOW_COUNTS_SQL),
    (q.top_urls_per_window, q.TOP_URLS_PER_WINDOW_SQL),
    (q.processing_time_count, q.PROCESSING_TIME_COUNT_SQL),
    (q.processing_time_user_counts, q.PROCESSING_TIME_USER_COUNTS_SQL),
    (q.processing_time_sliding, q.PROCESSING_TIME_SLIDING_SQL),
    (q.processing_time_sessions, q.PROCESSING_TIME_SESSIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(query(spark, data_dir), data_dir, sql)


def test_approx_visitors_within_bound(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    est = {r["window_start"]: r["uv_est"] for r in q.unique_visitors_approx(spark, data_dir).collect()}
    _, exact = rows_of_sql(data_dir, q.UNIQUE_VISITORS_SQL)
    assert len(est) == len(exact)
    for start, _end, uv in exact:
        assert abs(est[start] - uv) <= 0.05 * uv


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_session_checkout_rate(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(q.session_checkout_rate(spark, data_dir), data_dir, q.SESSION_CHECKOUT_RATE_SQL)
