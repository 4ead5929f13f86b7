"""Streaming forms of the keyed-event operators: tumbling windows and gap sessions.

Both run on Spark's native state store in ``append`` mode: a window or
session is emitted once, after the event-time watermark (greatest event
time seen minus ``delay``) passes its end; rows behind the watermark are
dropped.  With a delay larger than the input's disorder they equal the
batch operators in :mod:`tripstream.operators.windows` and
:mod:`tripstream.operators.sessions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstream.operators.windows import tumbling_by_key


def tumbling_by_key_stream(events: DataFrame, key: str, ts: str, duration: str, value: str,
                           delay: str) -> DataFrame:
    """Per key and tumbling window: count and sum, emitted when the window closes."""
    return tumbling_by_key(events.withWatermark(ts, delay), key, ts, duration, value)


def sessions_stream(events: DataFrame, key: str, ts: str, gap: str, delay: str) -> DataFrame:
    """Per key and gap session (events at most ``gap`` apart): start, end and count.

    Spark's session windows end ``gap`` after their last event, so the last
    event time is taken with ``max`` rather than from the window.
    """
    return (
        events.withWatermark(ts, delay)
        .groupBy(key, F.session_window(ts, gap).alias("s"))
        .agg(F.min(ts).alias("session_start"), F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("n"))
        .select(key, "session_start", "session_end", "n")
    )
