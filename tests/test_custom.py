import os

import pandas as pd
import pytest

from eventide.plans import custom as c
from eventide.plans import sensors as s
from eventide.plans import text as t
from eventide.streaming.processors import JUMP_ALERT_SCHEMA, JumpAlerts
from tests.conftest import data_root
from tests.oracle import assert_same, rows_of_spark

FOLD_SQL = """
SELECT url, 'clicks=' || count(*) || ' first_ts=' || min(ts) || ' last_ts=' || max(ts) AS result
FROM click_log WHERE url IS NOT NULL GROUP BY url
"""

WINDOW_SQL = """
SELECT "user", ts - ((ts % 10000) + 10000) % 10000 AS window_start,
       ts - ((ts % 10000) + 10000) % 10000 + 10000 AS window_end,
       count(*) AS clicks, count(DISTINCT url) AS pages,
       "user" || ' made ' || count(*) || ' clicks on ' || count(DISTINCT url) || ' pages in ['
         || (ts - ((ts % 10000) + 10000) % 10000) || ', ' || (ts - ((ts % 10000) + 10000) % 10000 + 10000) || ')' AS report
FROM click_log WHERE "user" IS NOT NULL GROUP BY 1, 2, 3
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fold_matches_aggregate(spark, folder):
    d = os.path.join(data_root(), folder)
    assert_same(c.keyed_custom_fold(spark, d), d, FOLD_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_window_function(spark, folder):
    d = os.path.join(data_root(), folder)
    assert_same(c.window_custom_function(spark, d), d, WINDOW_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_keyed_state_matches_batch_alerts(spark, folder):
    d = os.path.join(data_root(), folder)
    assert_same(c.keyed_custom_state(spark, d), d, s.SENSOR_JUMP_ALERTS_SQL)


class GroupSizes(JumpAlerts):
    """One row per state group, with its number of readings as ``vc``."""

    def handleInputRows(self, key, rows, timerValues):
        n = sum(len(chunk) for chunk in rows)
        yield pd.DataFrame([(0, key[0], None, n)], columns=JUMP_ALERT_SCHEMA.names)


def test_keyed_state_cuts_only_large_sensors(spark, tmp_path, monkeypatch):
    """A small sensor is one state group; a large one is cut, and its level is carried over the cuts."""
    ids = ["large" if i % 2 else f"small-{i // 2 % 20}" for i in range(2000)]
    readings = pd.DataFrame({"seq": range(2000), "id": ids, "vc": [i * 37 % 101 for i in range(2000)], "ts": range(2000)})
    readings = readings.astype({"vc": "int32"})
    readings.to_parquet(tmp_path / "sensor_readings.parquet", index=False)
    last, alerts = {}, []
    for seq, sensor, vc in zip(readings["seq"], readings["id"], readings["vc"]):
        if sensor in last and abs(vc - last[sensor]) > 10:
            alerts.append((seq, sensor, last[sensor], vc))
        last[sensor] = vc
    assert sorted(rows_of_spark(c.keyed_custom_state(spark, str(tmp_path), rows_per_range=200))) == alerts

    monkeypatch.setattr(c, "JumpAlerts", GroupSizes)
    sizes = {}
    for _seq, sensor, _prev, n in rows_of_spark(c.keyed_custom_state(spark, str(tmp_path), rows_per_range=200)):
        sizes.setdefault(sensor, []).append(n)
    large = sizes.pop("large")
    assert sum(large) == 1000 and len(large) > 5 and max(large) <= 200
    assert sizes == {f"small-{i}": [50] for i in range(20)}


def test_setup_map_counts_tokens(spark):
    d = os.path.join(data_root(), "odd")
    got = {r[0]: r[1] for r in rows_of_spark(c.partition_setup_map(spark, d))}
    exp = {}
    for line_id, _pos, _tok in rows_of_spark(t.tokenize_lines(spark, d)):
        exp[line_id] = exp.get(line_id, 0) + 1
    assert all(got[k] == exp.get(k, 0) for k in got)
    assert set(exp) <= set(got)
