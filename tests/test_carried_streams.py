"""Whole-stream jobs against their batch queries, for several cuts into batches and with restarts."""

import json
import os

import pyarrow.parquet as pq
import pytest

from eventide.plans import broker, click_order
from eventide.sources.tables import read_table
from eventide.streaming import feed_order, offsets
from tests.conftest import data_root
from tests.oracle import assert_same
from tests.streamkit import chunks, drop_files, scratch


def rows(df, columns):
    return sorted((tuple(row) for row in df.select(*columns).collect()), key=repr)


def run_in_pieces(spark, pieces, job, runs=2):
    """The rows that ``job(state, sink)`` gives when a stream of ``pieces``, a file each, stops and restarts."""
    root = scratch()

    def sink(df, batch_id):
        df.write.mode("append").parquet(f"{root}/out")

    per_run = -(-len(pieces) // runs)
    for start in range(0, len(pieces), per_run):
        drop_files(f"{root}/in", pieces[start : start + per_run], start=start)
        schema = spark.read.parquet(f"{root}/in").schema
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
        writer = stream.writeStream.foreachBatch(job(f"{root}/state", sink)).option("checkpointLocation", f"{root}/ck")
        writer.trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(f"{root}/out")


@pytest.fixture(scope="module")
def clicks():
    return pq.read_table(os.path.join(data_root(), "sf0.001", "click_log.parquet"))


@pytest.mark.parametrize("n", [2, 5])
def test_lateness_audit(spark, small_dir, clicks, n):
    found = run_in_pieces(spark, chunks(clicks, "seq", n), feed_order.audit_lateness)
    want = click_order.lateness_audit(spark, small_dir)
    assert rows(found, want.columns) == rows(want, want.columns)


@pytest.mark.parametrize("sizes", [[3, 1, 1, 4, 2, 7], [5, 5, 12]])
def test_group_maxima(spark, clicks, sizes):
    table, at, pieces = clicks.sort_by("seq"), 0, []
    for size in sizes:
        pieces.append(table.slice(at, size))
        at += size
    folder = scratch()
    pq.write_table(table.slice(0, at), f"{folder}/click_log.parquet")
    found = run_in_pieces(spark, pieces, feed_order.group_maxima)
    want = click_order.count_window_all_max(spark, folder)
    assert rows(found, want.columns) == rows(want, want.columns)


def test_a_batch_reads_only_new_control_messages(spark):
    root, read = scratch(), []
    control = spark.createDataFrame([(1, "1"), (3, "2"), (5, None), (9, "x")], "seq long, flag string")
    job = feed_order.follow_control(lambda: control, root, lambda df, _: read.append(rows(df, ["seq", "flag"])))
    batches = [[(2, "a", "/")], [(4, "a", "/"), (6, "b", "/")], [], [(7, "a", "/")], [(10, "a", "/")]]
    for number, batch in enumerate(batches):
        job(spark.createDataFrame(batch, "seq long, user string, url string"), number)
    assert read == [[(2, "1")], [(4, "2"), (6, None)], [], [(7, None)], [(10, "x")]]
    carried = [spark.read.parquet(f"{root}/{number}").first()["seq"] for number in range(5)]
    assert carried == [1, 5, 5, 5, 9]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_topic_handover(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(broker.topic_handover(spark, data_dir), data_dir, broker.TOPIC_HANDOVER_SQL)


def test_starting_offsets_name_every_partition(spark):
    commits = f"{scratch()}/commits"
    offsets.create_commits(spark, commits)
    assert json.loads(offsets.starting_offsets(offsets.committed_offsets(spark, commits), {"a": 1})) == {"a": {"0": -2}}
    job = offsets.committing(lambda batch, batch_id: None, commits)
    records = "topic string, msg_partition int, msg_offset long"
    job(spark.createDataFrame([("a", 0, 4), ("a", 0, 6), ("b", 1, 0)], records), 0)
    job(spark.createDataFrame([("a", 0, 7), ("c", 0, 7), ("a", 5, 1)], records), 1)
    job(spark.createDataFrame([("a", 0, 4), ("a", 0, 6), ("b", 1, 0)], records), 0)
    committed = offsets.committed_offsets(spark, commits)
    found = json.loads(offsets.starting_offsets(committed, {"a": 2, "b": 2}))
    assert found == {"a": {"0": 8, "1": -2}, "b": {"0": -2, "1": 1}}
    rest = offsets.after_commits(spark.createDataFrame([("a", 0, 7), ("a", 0, 8), ("a", 1, 0)], records), committed)
    assert rows(rest, ["msg_partition", "msg_offset"]) == [(0, 8), (1, 0)]


def test_a_failed_batch_commits_nothing(spark):
    commits = f"{scratch()}/commits"
    offsets.create_commits(spark, commits)

    def fail(batch, batch_id):
        raise RuntimeError("sink is down")

    with pytest.raises(RuntimeError):
        offsets.committing(fail, commits)(spark.createDataFrame([("a", 0, 4)], "topic string, msg_partition int, msg_offset long"), 0)
    assert offsets.committed_offsets(spark, commits).count() == 0
