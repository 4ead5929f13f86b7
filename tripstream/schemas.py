"""Declared schemas of the input feeds.

Feeds are always read with these schemas (never inferred), so a changed or
corrupt file fails at read time instead of silently changing types.
"""

from pyspark.sql import types as T

RIDE_EVENTS = T.StructType(
    [
        T.StructField("ride_id", T.LongType()),
        T.StructField("is_start", T.BooleanType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("start_lon", T.FloatType()),
        T.StructField("start_lat", T.FloatType()),
        T.StructField("end_lon", T.FloatType()),
        T.StructField("end_lat", T.FloatType()),
        T.StructField("passenger_cnt", T.ShortType()),
        T.StructField("taxi_id", T.LongType()),
        T.StructField("driver_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

FARE_EVENTS = T.StructType(
    [
        T.StructField("ride_id", T.LongType()),
        T.StructField("taxi_id", T.LongType()),
        T.StructField("driver_id", T.LongType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("tip", T.FloatType()),
        T.StructField("tolls", T.FloatType()),
        T.StructField("total_fare", T.FloatType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

KEYED_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

WORD_EVENTS = T.StructType(
    [
        T.StructField("word_id", T.LongType()),
        T.StructField("word", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

BLOCK_WORDS = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("blocked_at", T.TimestampType()),
    ]
)

TEXT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

RIDE_COLUMNS = [f.name for f in RIDE_EVENTS.fields]
FARE_COLUMNS = [f.name for f in FARE_EVENTS.fields]

FEEDS = {
    "ride_events": RIDE_EVENTS,
    "fare_events": FARE_EVENTS,
    "keyed_events": KEYED_EVENTS,
    "word_events": WORD_EVENTS,
    "block_words": BLOCK_WORDS,
    "text_lines": TEXT_LINES,
}
