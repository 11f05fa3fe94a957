"""Record schemas of the event feeds.

Event time is always a ``BIGINT`` of epoch milliseconds (``ts``); receive
time, where a feed has it, is a UTC ``TIMESTAMP``.  ``seq`` is the arrival
order and is unique within a feed.
"""

from pyspark.sql import types as T

CLICK = T.StructType(
    [
        T.StructField("user", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)

SENSOR = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("vc", T.IntegerType()),
        T.StructField("ts", T.LongType()),
    ]
)

ORDER = T.StructType(
    [T.StructField("order_id", T.StringType()), T.StructField("ts", T.LongType())]
)

DETAIL = T.StructType(
    [
        T.StructField("detail_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)

# Stored tables, as read from parquet.
TABLES = {
    "click_log": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("user", T.StringType()),
            T.StructField("url", T.StringType()),
            T.StructField("ts", T.LongType()),
            T.StructField("ingest_ts", T.TimestampType()),
        ]
    ),
    "control_flags": T.StructType(
        [T.StructField("seq", T.LongType()), T.StructField("flag", T.StringType())]
    ),
    "feed_messages": T.StructType(
        [
            T.StructField("topic", T.StringType()),
            T.StructField("msg_partition", T.IntegerType()),
            T.StructField("msg_offset", T.LongType()),
            T.StructField("msg_key", T.BinaryType()),
            T.StructField("msg_value", T.BinaryType()),
            T.StructField("msg_time", T.TimestampType()),
        ]
    ),
    "sensor_readings": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("id", T.StringType()),
            T.StructField("vc", T.IntegerType()),
            T.StructField("ts", T.LongType()),
        ]
    ),
    "order_events": T.StructType(
        [
            T.StructField("order_id", T.StringType()),
            T.StructField("ts", T.LongType()),
            T.StructField("seq", T.LongType()),
        ]
    ),
    "order_details": T.StructType(
        [
            T.StructField("detail_id", T.StringType()),
            T.StructField("order_id", T.StringType()),
            T.StructField("ts", T.LongType()),
            T.StructField("seq", T.LongType()),
        ]
    ),
    "text_lines": T.StructType(
        [T.StructField("line_id", T.LongType()), T.StructField("value", T.StringType())]
    ),
    "store_commands": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("key", T.StringType()),
            T.StructField("op", T.StringType()),
            T.StructField("member", T.StringType()),
            T.StructField("value", T.StringType()),
            T.StructField("num", T.LongType()),
            T.StructField("score", T.DoubleType()),
        ]
    ),
}
