"""Event-time helpers: epoch-aligned windows, UTC days and millisecond math.

Windows are computed from the instant itself (``window`` aligns to the
epoch), never from the session time zone, so hourly and daily buckets are
UTC buckets whatever zone the session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MS = 1_000
MICROS_PER_SECOND = 1_000_000


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def window_start(ts, duration: str = "1 hour") -> Column:
    return F.window(_c(ts), duration).start


def window_end(ts, duration: str = "1 hour") -> Column:
    return F.window(_c(ts), duration).end


def utc_day(ts) -> Column:
    """Calendar day (DATE) of an instant, in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int"))


def micros(ts) -> Column:
    return F.unix_micros(_c(ts))


def from_micros(us) -> Column:
    return F.timestamp_micros(_c(us))


def millis_between(start, end) -> Column:
    """``end - start`` in whole milliseconds, rounded toward negative infinity."""
    return F.floor((micros(end) - micros(start)) / MICROS_PER_MS).cast("long")


def bucket_of(ts, width_seconds: float) -> Column:
    """Index of the epoch-aligned time bucket of width ``width_seconds`` holding ``ts``."""
    return F.floor(micros(ts) / int(width_seconds * MICROS_PER_SECOND)).cast("long")
