"""The user's own functions give the same results on streams as on tables."""

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.operators.udfs import keyed_fold, window_rows_apply
from eventide.operators.windows import assign_tumbling
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.custom import accumulators, fold_stream, window_rows_stream
from tests.conftest import data_root
from tests.streamkit import chunks, drop_files, run_available_now, scratch


def begin():
    return ()


def keep_last_two(acc, row):
    return (*acc, (row.seq, row.url))[-2:]


@pytest.mark.parametrize("by_table", [0, 2])
def test_fold(spark, small_dir, by_table):
    root = scratch()
    pieces = chunks(pq.read_table(os.path.join(data_root(), "sf0.001", "click_log.parquet")).select(["seq", "user", "url", "ts", "ingest_ts"]), "seq", 4)
    start = None
    if by_table:
        drop_files(f"{root}/done", pieces[:by_table])
        start = accumulators(spark.read.parquet(f"{root}/done").where("user is not null"), "user", "seq", begin, keep_last_two)
    for at in range(by_table, 4):  # one run per piece: every piece but the first needs the state of a stopped job
        drop_files(f"{root}/in", pieces[at : at + 1], start=at)
        stream = stream_table(spark, f"{root}/in", "click_log").where("user is not null")
        found = fold_stream(stream, "user", "seq", begin, keep_last_two, start=start).withColumn("at", F.lit(at))

        def sink(df, _):
            df.write.mode("append").parquet(f"{root}/out")

        writer = found.writeStream.foreachBatch(sink).outputMode("update").option("checkpointLocation", f"{root}/ck")
        writer.trigger(availableNow=True).start().awaitTermination()
    latest = {row["key"]: row["result"] for row in spark.read.parquet(f"{root}/out").orderBy("at").collect()}
    clicks = read_table(spark, small_dir, "click_log").where("user is not null")
    want = {row["key"]: row["result"] for row in keyed_fold(clicks, "user", "seq", begin, keep_last_two).collect()}
    assert latest == {key: want[key] for key in latest}
    assert by_table or len(latest) == len(want)


def describe(rows: pd.DataFrame) -> pd.DataFrame:
    pages = ",".join(rows.sort_values("seq")["url"].fillna("-"))
    return pd.DataFrame({"user": [rows["user"].iloc[0]], "window_start": [rows["window_start"].iloc[0]], "pages": [pages]})


def test_windows(spark, small_dir):
    root, schema = scratch(), "user string, window_start long, pages string"
    table = pq.read_table(os.path.join(data_root(), "sf0.001", "click_log.parquet"))
    end = pa.table({"seq": [10**12], "user": ["end"], "url": ["/"], "ts": [4 * 10**12], "ingest_ts": [table["ingest_ts"][0].as_py()]}, schema=table.schema)
    pieces = [*chunks(table, "seq", 3), end]
    for at in (0, 2):
        drop_files(f"{root}/in", pieces[at : at + 2], start=at)
        stream = stream_table(spark, f"{root}/in", "click_log", 1).where("user is not null")
        run_available_now(window_rows_stream(stream, ["user"], describe, schema, 10_000, delay_ms=86_400_000), f"{root}/out", f"{root}/ck")
    clicks = assign_tumbling(read_table(spark, small_dir, "click_log").where("user is not null"), "ts", 10_000)
    want = window_rows_apply(clicks, ["user"], describe, schema)
    assert sorted(map(tuple, spark.read.parquet(f"{root}/out").collect())) == sorted(map(tuple, want.collect()))


def test_rows_of_closed_windows_are_dropped(spark):
    root, schema = scratch(), "user string, window_start long, pages string"
    # Made-up clicks: the first window closes with the third file, and the fourth brings one more for it.
    files = [[(1, "a", "/1", 5)], [(2, "a", "/2", 25)], [(3, "a", "/3", 6), (4, "a", "/4", 21)], [(5, "a", "/5", 7), (6, "a", "/6", 95)]]
    fields = {"seq": pa.int64(), "user": pa.string(), "url": pa.string(), "ts": pa.int64()}
    drop_files(f"{root}/in", [pa.table(dict(zip(fields, map(list, zip(*rows)))), schema=pa.schema(fields)) for rows in files])
    stream = stream_table(spark, f"{root}/in", "click_log", 1)
    run_available_now(window_rows_stream(stream, ["user"], describe, schema, 10), f"{root}/out", f"{root}/ck")
    assert sorted(map(tuple, spark.read.parquet(f"{root}/out").collect())) == [("a", 0, "/1,/3"), ("a", 20, "/2,/4")]
