import os

import pytest

from eventide.plans import orders as o
from eventide.plans import text as t
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (o.order_interval_join, o.ORDER_INTERVAL_JOIN_SQL),
    (o.order_interval_join_exclusive, o.ORDER_INTERVAL_JOIN_EXCLUSIVE_SQL),
    (o.order_window_join, o.ORDER_WINDOW_JOIN_SQL),
    (o.order_match_rate, o.ORDER_MATCH_RATE_SQL),
    (t.tokenize_lines, t.TOKENIZE_LINES_SQL),
    (t.batch_word_count, t.BATCH_WORD_COUNT_SQL),
    (t.token_filter_union, t.TOKEN_FILTER_UNION_SQL),
    (t.running_token_total, t.RUNNING_TOKEN_TOTAL_SQL),
    (t.streaming_word_count, t.STREAMING_WORD_COUNT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, query, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_detail_offset_report(spark, folder):
    from tests.oracle import rows_of_spark, rows_of_sql

    d = os.path.join(data_root(), folder)
    got = {r[0]: r for r in rows_of_spark(o.detail_offset_report(spark, d))}
    _, exp = rows_of_sql(d, o.DETAIL_OFFSET_REPORT_SQL)
    assert len(got) == len(exp)
    for e in exp:
        g = got[e[0]]
        assert g[:6] == e[:6]
        assert all(e[4] <= g[i] <= e[5] for i in (6, 7, 8)) and g[6] <= g[7] <= g[8]
