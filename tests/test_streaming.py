"""Stream forms against their batch forms: parity, restarts, timers and late data."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.operators.lateness import classify_lateness, revised_totals
from eventide.operators.parsing import parse_delimited
from eventide.plans import  text
from eventide.schemas import TABLES
from eventide.sinks.guard import GateFailure, guarded_stream
from eventide.sinks.kafka import drop_redelivered
from eventide.sources.broker import first_deliveries
from tests.conftest import data_root
from tests.oracle import rows_of_spark
from tests.streamkit import chunks, drop_files, run_available_now, scratch


def _stream(spark, folder, name, per_trigger=1):
    return spark.readStream.schema(TABLES[name]).option("maxFilesPerTrigger", per_trigger).parquet(folder)


def _clicks_table(rows):
    # Made-up clicks for the test, one per arrival.
    return pa.table(
        {
            "seq": pa.array([r[0] for r in rows], pa.int64()),
            "user": pa.array([r[1] for r in rows], pa.string()),
            "url": pa.array([r[2] for r in rows], pa.string()),
            "ts": pa.array([r[3] for r in rows], pa.int64()),
            "ingest_ts": pa.array([0 for _ in rows], pa.timestamp("us", tz="UTC")),
        }
    )


def test_dedupe_stream_keeps_each_record_once(spark):
    d = os.path.join(data_root(), "odd")
    feed = pq.read_table(os.path.join(d, "feed_messages.parquet"))
    root = scratch()
    drop_files(f"{root}/in", chunks(feed, "msg_time", 3))
    stream = spark.readStream.schema(TABLES["feed_messages"]).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
    run_available_now(first_deliveries(stream), f"{root}/out", f"{root}/ck")
    got = spark.read.parquet(f"{root}/out")
    ident = ["topic", "msg_partition", "msg_offset"]
    assert got.count() == got.select(*ident).distinct().count() == spark.read.parquet(
        os.path.join(d, "feed_messages.parquet")).select(*ident).distinct().count()


def test_guarded_sink_stops_and_resumes(spark):
    # Made-up lines for the test; the second file holds a forbidden one.
    files = [
        pa.table({"line_id": pa.array([0, 1], pa.int64()), "value": ["good", "fine"]}),
        pa.table({"line_id": pa.array([2, 3], pa.int64()), "value": ["bad x", "ok"]}),
        pa.table({"line_id": pa.array([4], pa.int64()), "value": ["last"]}),
    ]
    root = scratch()
    drop_files(f"{root}/in", files)
    sink = f"{root}/out"

    def write(batch):
        batch.write.mode("append").parquet(sink)

    def run(forbidden):
        stream = _stream(spark, f"{root}/in", "text_lines")
        return guarded_stream(stream, F.col("value").contains(forbidden), "line_id", write, f"{root}/ck")

    with pytest.raises(Exception) as failure:
        run("x").awaitTermination()
    assert "line_id=2" in str(failure.value) or GateFailure.__name__ in str(failure.value)
    assert sorted(r[0] for r in spark.read.parquet(sink).collect()) == [0, 1]
    run("forbidden-text-not-present").awaitTermination()
    assert sorted(r[0] for r in spark.read.parquet(sink).collect()) == [0, 1, 2, 3, 4]


def test_bucketed_export_stream_survives_restart(spark):
    from eventide.plans import exports
    from eventide.functions.json import click_json
    from eventide.sinks.files import minute_bucket, write_bucketed_lines

    d = os.path.join(data_root(), "sf0.001")
    pieces = chunks(pq.read_table(os.path.join(d, "click_log.parquet")), "seq", 4)
    root = scratch()

    def run():
        stream = _stream(spark, f"{root}/in", "click_log")
        lines = stream.select(minute_bucket("ingest_ts").alias("bucket"), click_json().alias("line"))
        write_bucketed_lines(lines, f"{root}/out", checkpoint=f"{root}/ck", available_now=True).awaitTermination()

    drop_files(f"{root}/in", pieces[:2])
    run()
    drop_files(f"{root}/in", pieces[2:], start=2)
    run()
    back = spark.read.text(f"{root}/out").select("bucket", "value")
    want = exports.bucketed_click_export(spark, d).select("bucket", "line")
    assert sorted(rows_of_spark(back)) == sorted(rows_of_spark(want))


STATE_CASES = [
    ("sensor_readings", "top_levels", "sensor_top_levels"),
    ("sensor_readings", "distinct_levels", "sensor_distinct_levels"),
    ("sensor_readings", "count_windows", "count_window_sums"),
    ("sensor_readings", "sliding_count_windows", "sliding_count_window_sums"),
    ("click_log", "running_min", "running_min_ts"),
    ("click_log", "url_running_counts", "url_running_counts"),
]


def _feed_table(rows):
    # Made-up broker records for the test: (offset, payload line).
    return pa.table(
        {
            "topic": pa.array(["web.clicks.csv"] * len(rows), pa.string()),
            "msg_partition": pa.array([0] * len(rows), pa.int32()),
            "msg_offset": pa.array([r[0] for r in rows], pa.int64()),
            "msg_key": pa.array([None] * len(rows), pa.binary()),
            "msg_value": pa.array([r[1].encode() for r in rows], pa.binary()),
            "msg_time": pa.array([r[0] * 1_000_000 for r in rows], pa.timestamp("us", tz="UTC")),
        }
    )


def test_old_records_are_kept_and_their_copies_dropped(spark):
    # Made-up broker records for the test: (offset, hours, record id); offsets 1 and 3 are redelivered, 0 comes late.
    waves = [[(3, 9, "d"), (1, 5, "b"), (3, 9, "d")], [(0, 0, "a"), (1, 5, "b")], [(2, 7, "c"), (3, 9, "d"), (0, 0, "a")]]
    root = scratch()
    files = []
    for wave in waves:
        table = _feed_table([(offset, "line") for offset, _, _ in wave])
        times = pa.array([hours * 3_600_000_000 for _, hours, _ in wave], pa.timestamp("us", tz="UTC"))
        ids = pa.array([[{"key": "id", "value": name.encode()}] for _, _, name in wave],
                       pa.list_(pa.struct([("key", pa.string()), ("value", pa.binary())])))
        files.append(table.set_column(table.schema.get_field_index("msg_time"), "msg_time", times).append_column("headers", ids))
    schema = TABLES["feed_messages"]
    text_schema = schema if isinstance(schema, str) else ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)

    def stream(folder):
        reader = spark.readStream.schema(text_schema + ", headers array<struct<key: string, value: binary>>")
        return reader.option("maxFilesPerTrigger", 1).parquet(folder)

    for name, once in [("offsets", first_deliveries), ("ids", drop_redelivered)]:
        for last in (2, 3):
            drop_files(f"{root}/{name}-in", files[:last])
            run_available_now(once(stream(f"{root}/{name}-in")), f"{root}/{name}", f"{root}/{name}-ck")
        got = spark.read.parquet(f"{root}/{name}")
        assert sorted(r[0] for r in got.select("msg_offset").collect()) == [0, 1, 2, 3]
        assert {bytes(r[0]) for r in got.selectExpr("headers[0].value").collect()} == {b"a", b"b", b"c", b"d"}
