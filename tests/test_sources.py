"""Sources and small surfaces: generators, text files, console lines, table functions."""

import os

from pyspark.sql import functions as F

from eventide.functions.udf import url_depth, vectorised
from eventide.sinks.console import labelled_lines
from eventide.sources.generators import N_CHOICES, generate_clicks, generate_sequence
from eventide.sources.text import read_lines
from tests.streamkit import scratch


def test_generated_clicks_are_repeatable_and_uniform(spark):
    a = generate_clicks(spark, 5000, seed=3)
    b = generate_clicks(spark, 5000, seed=3)
    assert a.exceptAll(b).count() == 0
    users = {r[0]: r[1] for r in a.groupBy("user").count().collect()}
    assert set(users) == {f"user-{i}" for i in range(N_CHOICES)} and min(users.values()) > 800
    assert {r[0] for r in a.select("url").distinct().collect()} == {f"/page/{i}" for i in range(N_CHOICES)}
    assert a.agg(F.max("ts")).first()[0] == 4999 * 1000


def test_generated_sequence(spark):
    rows = [r[0] for r in generate_sequence(spark, 1000).collect()]
    assert len(set(rows)) == 1000 and all(r.endswith(f"--{i}") for i, r in enumerate(sorted(rows, key=lambda v: int(v.split("--")[1]))))


def test_read_lines_keeps_inner_cr(spark):
    path = os.path.join(scratch(), "lines.txt")
    # Made-up text for the test: a lone CR inside a line, a CRLF ending, an empty line.
    with open(path, "wb") as f:
        f.write(b"a\rb\nc\r\n\nlast")
    assert sorted(r[0] for r in read_lines(spark, path).collect()) == ["", "a\rb", "c", "last"]


def test_console_lines_and_vectorised_function(spark):
    df = spark.createDataFrame([("u", "/a/b?q=1", 5), ("v", None, 6)], "user string, url string, ts long")
    lines = [r["line"] for r in labelled_lines(df, "clicks").collect()]
    assert lines[0] == 'clicks> {"user":"u","url":"/a/b?q=1","ts":5}'
    depth = vectorised("long")(url_depth)
    assert [r[0] for r in df.select(depth("url")).collect()] == [2, None]
