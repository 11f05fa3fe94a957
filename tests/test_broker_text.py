"""Broker records whose text goes on after a JSON value, made up for the test."""

from eventide.operators.parsing import decode_json_clicks

GOOD = ['{"user":"a","url":"/x","ts":1}', ' {"ts":1}\n', '{"user":"}{","ts":1}', '{"a":[1,{"b":2}],"ts":1}']
BAD = ['{"user":"a","ts":1}{"user":"b"}', '{"user":"a","ts":1}]', '{"ts":1}}', '{"ts":1},1', '{"ts":1},"x":1', '{"ts":1} x', '[{"ts":1}]', "", "1"]


def test_only_one_whole_object_is_accepted(spark):
    rows = [(bytearray(t.encode()),) for t in GOOD + BAD]
    found = decode_json_clicks(spark.createDataFrame(rows, "msg_value binary"), "msg_value").collect()
    accepted = {bytes(r.msg_value).decode() for r in found if r.error is None}
    assert accepted == set(GOOD)
    assert all(r.ts is None and r.user is None for r in found if r.error)
