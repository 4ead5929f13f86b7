"""Arrival-order watermarks and late data, evaluated exactly per row.

A stream processed in arrival order carries a watermark: the greatest event
time seen so far minus an allowed disorder.  For a row ``r`` it is
``W(r) = max(event time of rows that arrived strictly before r) - delay``;
rows that arrive together do not see each other.  These operators compute
``W`` for every row with :func:`tripstream.operators.prefix.prior_max`, so a
replayed feed gets the same late/on-time decisions a record-at-a-time
stream would make, independent of how the input is split into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstream.functions.time import millis_between
from tripstream.operators.prefix import prior_max
from tripstream.operators.windows import hourly_tips


def with_watermark(
    df: DataFrame,
    event_time: str,
    arrival: str = "arrived_at",
    delay_seconds: float = 0.0,
    out: str = "watermark",
    seed: Column | None = None,
    bucket_seconds: float = 10.0,
) -> DataFrame:
    """Add ``out`` = W(r): prior greatest ``event_time`` in arrival order minus the delay.

    Null when nothing arrived earlier.  ``seed`` carries the greatest event
    time of input processed before ``df`` (for batch-by-batch use).
    """
    d = prior_max(df, event_time, arrival, "_prior", bucket_seconds=bucket_seconds, seed=seed)
    delay = F.expr(f"INTERVAL {int(round(delay_seconds * 1_000_000))} MICROSECONDS")
    return d.withColumn(out, F.col("_prior") - delay).drop("_prior")


def stamped_keyed_events(events: DataFrame, delay_seconds: float = 20.0) -> DataFrame:
    """Every keyed event with the bounded-disorder watermark in force when it arrived."""
    d = with_watermark(events, "ts", delay_seconds=delay_seconds)
    late = F.coalesce(F.col("ts") <= F.col("watermark"), F.lit(False))
    return d.select("event_id", "key", "ts", "watermark", late.alias("is_late"))


def tag_late_fares(fares: DataFrame, seed: Column | None = None) -> DataFrame:
    """Fares with an in-order watermark and an ``is_late`` flag.

    A fare is late when its start_time is strictly before the greatest
    start_time of fares that arrived earlier.  Fares with a null start_time
    are never late.
    """
    d = with_watermark(fares, "start_time", delay_seconds=0.0, out="_wm", seed=seed)
    late = F.coalesce(F.col("start_time") < F.col("_wm"), F.lit(False))
    return d.withColumn("is_late", late)


def late_fares(fares: DataFrame) -> DataFrame:
    """Fares that arrive behind the in-order watermark, unchanged."""
    tagged = tag_late_fares(fares)
    return tagged.where(F.col("is_late") & F.col("start_time").isNotNull()).select(*fares.columns)


def on_time_fares(fares: DataFrame) -> DataFrame:
    tagged = tag_late_fares(fares)
    return tagged.where(~F.col("is_late") & F.col("start_time").isNotNull()).select(*fares.columns)


def hourly_tips_on_time(fares: DataFrame) -> DataFrame:
    """Hourly tip totals per driver over on-time fares, labelled ``hour end - 1 ms``."""
    totals = hourly_tips(on_time_fares(fares))
    return totals.select(
        (F.col("window_end") - F.expr("INTERVAL 1 MILLISECOND")).alias("window_end"), "driver_id", "tips"
    )


def hour_closed(event_time: str, watermark: str) -> Column:
    """The row's hour had already closed: the watermark is at or past the hour's end."""
    return F.coalesce(F.col(watermark) >= F.window(event_time, "1 hour").end, F.lit(False))


def windowed_tips_in_order(fares: DataFrame) -> DataFrame:
    """Hourly tips per driver from a stream with an in-order watermark.

    A fare is dropped when an earlier arrival's start_time is at or after
    the end of the fare's hour.  Adds ``fares``, the count of kept rows.
    """
    timed = fares.where(F.col("start_time").isNotNull())
    d = with_watermark(timed, "start_time", delay_seconds=0.0)
    kept = d.where(~hour_closed("start_time", "watermark"))
    return (
        kept.groupBy(F.window("start_time", "1 hour").alias("w"), "driver_id")
        .agg(
            F.coalesce(F.sum(F.col("tip").cast("double")), F.lit(0.0)).alias("tips"),
            F.count(F.lit(1)).alias("fares"),
        )
        .select(F.col("w.end").alias("window_end"), "driver_id", "tips", "fares")
    )


def windowed_ride_counts_bounded(rides: DataFrame, delay_seconds: float = 60.0) -> DataFrame:
    """Hourly ride-event counts under a bounded-disorder watermark, dropping closed-hour events."""
    timed = rides.where(F.col("event_time").isNotNull())
    d = with_watermark(timed, "event_time", delay_seconds=delay_seconds)
    kept = d.where(~hour_closed("event_time", "watermark"))
    return (
        kept.groupBy(F.window("event_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("is_start"), 1)).alias("starts"))
        .select(F.col("w.end").alias("window_end"), "events", "starts")
    )


def late_ride_events(rides: DataFrame, delay_seconds: float = 60.0) -> DataFrame:
    """Ride events at or behind the bounded-disorder watermark, with how far behind (ms)."""
    timed = rides.where(F.col("event_time").isNotNull())
    d = with_watermark(timed, "event_time", delay_seconds=delay_seconds)
    late = d.where(F.col("event_time") <= F.col("watermark"))
    return late.select(
        "ride_id", "is_start", "event_time", "arrived_at",
        millis_between("event_time", "watermark").alias("lag_ms"),
    )
