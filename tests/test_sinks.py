"""Writers and strict modes, checked by reading back what they wrote."""

import os

import pytest
from pyspark.sql import functions as F

from eventide.operators.parsing import LONG, TEXT, fail_on_error, parse_delimited, split_quarantine
from eventide.plans import exports
from eventide.sinks.files import write_bucketed_lines
from eventide.sinks.jdbc import append_statements, column_quoter, upsert_statements
from eventide.sinks.kafka import drop_redelivered, records
from eventide.sinks.routes import write_routes
from tests.conftest import data_root
from tests.oracle import rows_of_spark
from tests.streamkit import scratch


def test_bucketed_files_hold_every_line_once(spark):
    d = os.path.join(data_root(), "odd")
    rows = exports.bucketed_click_export(spark, d)
    out = f"{scratch()}/export"
    write_bucketed_lines(rows, out, max_records_per_file=500)
    back = spark.read.text(out).select("bucket", "value")
    assert sorted(rows_of_spark(back)) == sorted(rows_of_spark(rows.select("bucket", "line")))
    folders = {p.split("=", 1)[1] for p in os.listdir(out) if p.startswith("bucket=")}
    assert folders == {r[0] for r in rows.select("bucket").distinct().collect()}


def test_record_ids_let_readers_drop_copies(spark):
    d = os.path.join(data_root(), "sf0.001")
    pub = exports.click_topic_publish(spark, d)
    recs = records(pub, F.col("value"), record_id=F.col("seq"))
    doubled = recs.unionByName(recs).withColumn("timestamp", F.current_timestamp())
    kept = drop_redelivered(doubled)
    assert kept.count() == pub.count()


def test_strict_parsing_fails_on_first_bad_line(spark):
    # Made-up broker lines for the test.
    df = spark.createDataFrame([(0, "a,/x,1"), (1, "a,/x,oops")], "msg_offset long, msg_value string")
    parsed = parse_delimited(df, "msg_value", [("user", TEXT), ("url", TEXT), ("ts", LONG)])
    good, bad = split_quarantine(parsed, ["user", "url", "ts"], ["msg_offset"])
    assert [r[0] for r in good.select("msg_offset").collect()] == [0]
    assert [r[0] for r in bad.select("msg_offset").collect()] == [1]
    with pytest.raises(Exception) as failure:
        fail_on_error(parsed, ident=["msg_offset"]).collect()
    assert "msg_offset=1" in str(failure.value)


def test_routes_written_once_each(spark):
    d = os.path.join(data_root(), "sf0.001")
    from eventide.plans.routing import split_user_routes

    routed = split_user_routes(spark, d)
    root = scratch()
    writers = {name: (lambda df, n=name: df.write.parquet(f"{root}/{n}")) for name in ["main", "side_a", "side_b"]}
    write_routes(routed, writers)
    total = sum(spark.read.parquet(f"{root}/{n}").count() for n in writers)
    assert total == routed.count()


def test_database_statements_quote_names(spark):
    mysql, postgres = (column_quoter(spark, f"jdbc:{name}://host/shop") for name in ("mysql", "postgresql"))
    assert upsert_statements(["user", "url"], ["user"], ["url"], "clicks", "staged", mysql, mysql=True) == [
        "INSERT INTO clicks (`user`, `url`) SELECT s.`user`, s.`url` FROM staged s ON DUPLICATE KEY UPDATE `url` = s.`url`",
        "DROP TABLE staged",
    ]
    assert upsert_statements(["user", "url"], ["user"], ["url"], "clicks", "staged", postgres, mysql=False) == [
        'MERGE INTO clicks t USING staged s ON t."user" = s."user" WHEN MATCHED THEN UPDATE SET "url" = s."url" '
        'WHEN NOT MATCHED THEN INSERT ("user", "url") VALUES (s."user", s."url")',
        "DROP TABLE staged",
    ]
    for quote, name in [(mysql, "`user`"), (postgres, '"user"')]:
        create, rows, marker, _ = append_statements(["user"], "clicks", "staged", "daily", 7, "batches", quote)
        new = "NOT EXISTS (SELECT 1 FROM batches WHERE job = 'daily' AND batch_id = 7)"
        assert create.startswith("CREATE TABLE IF NOT EXISTS batches (job ")
        assert rows == f"INSERT INTO clicks ({name}) SELECT {name} FROM staged WHERE {new}"
        assert marker == f"INSERT INTO batches (job, batch_id) SELECT DISTINCT 'daily', 7 FROM staged WHERE {new}"
