import os

import pytest

from eventide.plans import click_order as c
from eventide.plans import sensors as s
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (c.count_window_all_max, c.COUNT_WINDOW_ALL_MAX_SQL),
    (c.lateness_audit, c.LATENESS_AUDIT_SQL),
    (c.drop_late_windows, c.DROP_LATE_WINDOWS_SQL),
    (c.late_click_windows, c.LATE_CLICK_WINDOWS_SQL),
    (c.late_click_side_output, c.LATE_CLICK_SIDE_OUTPUT_SQL),
    (c.click_followup_timers, c.CLICK_FOLLOWUP_TIMERS_SQL),
    (c.processing_time_followups, c.PROCESSING_TIME_FOLLOWUPS_SQL),
    (c.config_tagged_clicks, c.CONFIG_TAGGED_CLICKS_SQL),
    (c.url_running_counts, c.URL_RUNNING_COUNTS_SQL),
    (c.running_min_ts, c.RUNNING_MIN_TS_SQL),
    (c.url_history, c.URL_HISTORY_SQL),
    (s.sensor_jump_alerts, s.SENSOR_JUMP_ALERTS_SQL),
    (s.sensor_alert_rollup, s.SENSOR_ALERT_ROLLUP_SQL),
    (s.count_window_sums, s.COUNT_WINDOW_SUMS_SQL),
    (s.sliding_count_window_sums, s.SLIDING_COUNT_WINDOW_SUMS_SQL),
    (s.sensor_top_levels, s.SENSOR_TOP_LEVELS_SQL),
    (s.sensor_distinct_levels, s.SENSOR_DISTINCT_LEVELS_SQL),
    (s.sensor_level_summary, s.SENSOR_LEVEL_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, query, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_watermark_delay_report(spark, folder):
    from tests.oracle import rows_of_spark, rows_of_sql

    d = os.path.join(data_root(), folder)
    got = {r[0]: r for r in rows_of_spark(c.watermark_delay_report(spark, d))}
    _, exp = rows_of_sql(d, c.WATERMARK_DELAY_REPORT_SQL)
    assert len(got) == len(exp)
    for e in exp:
        g = got[e[0]]
        assert g[:5] == e[:5]
        # Approximate quantiles: within the exact distribution's range.
        assert all(0 <= g[i] <= e[4] for i in (5, 6, 7))
