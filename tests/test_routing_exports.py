import os

import pytest
from pyspark.sql import functions as F

from eventide.plans import exports as e
from eventide.plans import routing as r
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (r.filter_users, r.FILTER_USERS_SQL),
    (r.split_user_routes, r.SPLIT_USER_ROUTES_SQL),
    (r.partition_by_user_rule, r.PARTITION_BY_USER_RULE_SQL),
    (r.replicate_rows, r.REPLICATE_ROWS_SQL),
    (r.connect_streams, r.CONNECT_STREAMS_SQL),
    (e.encode_click_json, e.ENCODE_CLICK_JSON_SQL),
    (e.click_topic_publish, e.CLICK_TOPIC_PUBLISH_SQL),
    (e.click_keyed_publish, e.CLICK_KEYED_PUBLISH_SQL),
    (e.bucketed_click_export, e.BUCKETED_CLICK_EXPORT_SQL),
    (e.click_jdbc_append, e.CLICK_JDBC_APPEND_SQL),
    (e.click_jdbc_upsert, e.CLICK_JDBC_UPSERT_SQL),
    (e.click_jdbc_replace, e.CLICK_JDBC_REPLACE_SQL),
    (e.guarded_line_sink, e.GUARDED_LINE_SINK_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, query, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(query(spark, data_dir), data_dir, sql)


def test_partitions_hold_only_their_rows(spark):
    d = os.path.join(data_root(), "sf0.001")
    df = r.partition_by_user_rule(spark, d)
    held = df.groupBy(F.spark_partition_id().alias("place")).agg(F.min("partition_id").alias("low"), F.max("partition_id").alias("high"))
    held = held.collect()
    assert all(row["low"] == row["high"] for row in held)
    # Most rows belong to group 2, which fills several partitions.
    assert sum(row["low"] == 2 for row in held) > 1


def test_redistribute_keeps_every_row(spark):
    d = os.path.join(data_root(), "sf0.001")
    for mode, parts in [("round_robin", 8), ("random", 8), ("single", 1)]:
        df = r.redistribute_rows(spark, d, mode)
        assert df.count() == spark.read.parquet(os.path.join(d, "click_log.parquet")).count()
        assert df.select("partition_id").distinct().count() <= parts
