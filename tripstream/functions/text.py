"""Text conversions: print-sink lines, strict integer parsing, comma tokens.

Lines follow the print format of the ride and fare records: fields joined by
',' with no spaces, ``START``/``END`` for the event kind, ISO-8601 UTC
instants, shortest round-trip decimals for 32-bit floats and the word
``null`` for a missing field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "null"

# A whole line that is an optional sign followed by ASCII digits (\z: no trailing newline).
STRICT_INT_PATTERN = r"\A[+-]?[0-9]+\z"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def iso_utc(ts) -> Column:
    """ISO-8601 UTC text of an instant: ``2026-03-02T08:15:30Z``.

    A fraction is added only when non-zero, with 3 digits for whole
    milliseconds and 6 otherwise.  Computed from epoch microseconds, so the
    session time zone does not matter.
    """
    us = F.unix_micros(_c(ts))
    day_us = F.lit(86_400_000_000)
    days = F.floor(us / day_us)
    of_day = us - days * day_us
    date_txt = F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy-MM-dd")

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    hh = F.floor(of_day / 3_600_000_000)
    mm = F.pmod(F.floor(of_day / 60_000_000), F.lit(60))
    ss = F.pmod(F.floor(of_day / 1_000_000), F.lit(60))
    frac = F.pmod(of_day, F.lit(1_000_000))
    frac_txt = (
        F.when(frac == 0, F.lit(""))
        .when(F.pmod(frac, F.lit(1000)) == 0, F.concat(F.lit("."), F.lpad((frac / 1000).cast("long").cast("string"), 3, "0")))
        .otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0")))
    )
    txt = F.concat(date_txt, F.lit("T"), two(hh), F.lit(":"), two(mm), F.lit(":"), two(ss), frac_txt, F.lit("Z"))
    return F.when(_c(ts).isNotNull(), txt)


def field_text(col, kind: str = "plain") -> Column:
    """Print text of one field; ``null`` for a missing value.

    ``kind`` is ``plain`` (integers, floats, strings: Spark's cast gives the
    shortest round-trip decimal for floats), ``time`` or ``event_kind``.
    """
    c = _c(col)
    if kind == "time":
        txt = iso_utc(c)
    elif kind == "event_kind":
        txt = F.when(c, F.lit("START")).when(~c, F.lit("END"))
    else:
        txt = c.cast("string")
    return F.coalesce(txt, F.lit(NULL_TEXT))


def _join(parts: list[Column]) -> Column:
    return F.concat_ws(",", *parts)


def ride_line(prefix: str = "") -> Column:
    """Print line of a ride event (columns optionally prefixed, e.g. ``start.``)."""
    p = prefix
    return _join(
        [
            field_text(f"{p}ride_id"),
            field_text(f"{p}is_start", "event_kind"),
            field_text(f"{p}event_time", "time"),
            field_text(f"{p}start_lon"),
            field_text(f"{p}start_lat"),
            field_text(f"{p}end_lon"),
            field_text(f"{p}end_lat"),
            field_text(f"{p}passenger_cnt"),
            field_text(f"{p}taxi_id"),
            field_text(f"{p}driver_id"),
        ]
    )


def fare_line(prefix: str = "") -> Column:
    """Print line of a fare (columns optionally prefixed, e.g. ``fare.``)."""
    p = prefix
    return _join(
        [
            field_text(f"{p}ride_id"),
            field_text(f"{p}taxi_id"),
            field_text(f"{p}driver_id"),
            field_text(f"{p}start_time", "time"),
            field_text(f"{p}payment_type"),
            field_text(f"{p}tip"),
            field_text(f"{p}tolls"),
            field_text(f"{p}total_fare"),
        ]
    )


def strict_int(col) -> Column:
    """32-bit integer of text that is exactly ``[+-]?[0-9]+`` and in range, else null."""
    c = _c(col)
    return F.when(c.rlike(STRICT_INT_PATTERN), c.try_cast("int"))


def comma_tokens(col) -> Column:
    """Split on ',' keeping leading and inner empty tokens but dropping trailing ones.

    The empty string gives one empty token and a line of only commas gives
    none, matching the usual ``String.split`` rule for text feeds.
    """
    c = _c(col)
    trimmed = F.regexp_replace(c, r",+\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, ",", -1))
    )
