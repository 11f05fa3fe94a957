"""Property tests of the range-split scan against a plain Python running computation."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators.scan import BUCKET, CUT, Measure, row_numbers, running, with_key_range
from eventide.operators.windows import sessionize

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(-50, 50) | st.none()),
    min_size=1,
    max_size=60,
)


def python_running(rows):
    seen = {}
    out = {}
    for seq, (key, v) in enumerate(rows):
        prev = seen.get(key, [])
        vals = [x for x in prev if x is not None]
        incl = vals + ([v] if v is not None else [])
        out[seq] = (
            len(prev) + 1,
            sum(incl) if incl else None,
            max(incl) if incl else None,
            min(vals) if vals else None,
            prev[-1] if prev else None,
        )
        seen[key] = prev + [v]
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, buckets=st.integers(1, 9))
def test_running_matches_python(spark, rows, buckets):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "seq long, key string, v int")
    measures = [
        Measure("n", "count"),
        Measure("s", "sum", "v"),
        Measure("hi", "max", "v"),
        Measure("lo_before", "min", "v", inclusive=False),
        Measure("prev", "prev", "v"),
    ]
    got = {r["seq"]: (r["n"], r["s"], r["hi"], r["lo_before"], r["prev"])
           for r in running(df, ["key"], ["seq"], measures, n_buckets=buckets).collect()}
    assert got == python_running(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(times=st.lists(st.tuples(st.sampled_from(["u", "v"]), st.integers(0, 200)), min_size=1, max_size=50),
       gap=st.integers(0, 20), buckets=st.integers(1, 7))
def test_sessions_match_python(spark, times, gap, buckets):
    df = spark.createDataFrame(times, "user string, ts long")
    got = sorted((r["user"], r["ts"], r["session_start"])
                 for r in sessionize(df, ["user"], "ts", gap, n_buckets=buckets).collect())
    want = []
    for user in {u for u, _ in times}:
        start, prev = None, None
        for ts in sorted(t for u, t in times if u == user):
            if prev is None or ts - prev > gap:
                start = ts
            want.append((user, ts, start))
            prev = ts
    assert got == sorted(want)


def test_small_keys_stay_whole(spark):
    """Only a key with more rows than a range is cut, so the summary does not grow with the number of keys."""
    rows = spark.range(40_000).select(F.col("id").alias("seq"), F.when(F.col("id") % 4 == 0, -1).otherwise(F.col("id") % 9973).alias("key"))
    ranged = with_key_range(rows, ["key"], "seq", n_buckets=8)
    assert ranged.where(CUT).select("key").distinct().collect() == [(-1,)]
    assert ranged.select("key", BUCKET).distinct().count() == rows.select("key").distinct().count() + 7
    numbered = row_numbers(rows, ["key"], ["seq"], n_buckets=8)
    plain = F.row_number().over(Window.partitionBy("key").orderBy("seq"))
    assert numbered.where(F.col("key") == -1).agg(F.max("row_no"), F.count_distinct("row_no")).first() == (10_000, 10_000)
    assert numbered.withColumn("plain", plain).where("plain != row_no").count() == 0
