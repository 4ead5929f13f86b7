"""Ride-level operators built on each ride's START and END (see ``ride_pairs``).

All of them start from one aggregation of the ride feed by ride_id, so the
feed is shuffled once and every ride-level question (alerts, durations,
status, distances) is a projection or filter of that result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstream.functions import geo
from tripstream.functions.time import bucket_of, micros, millis_between
from tripstream.operators.dedup import earliest_rows, ride_pairs, ride_starts
from tripstream.operators.prefix import numbered

TWO_HOURS_US = 2 * 3600 * 1_000_000
COORDS = ("start_lon", "start_lat", "end_lon", "end_lat")


def _over_limit(start_col: str, end_col: str, limit_us: int):
    return (micros(end_col) - micros(start_col)) > F.lit(limit_us)


def long_ride_alerts(rides: DataFrame, limit_seconds: int = 7200) -> DataFrame:
    """Rides with a START and either no END or an END more than ``limit`` after it.

    Exactly the limit is no alert; a lone END never alerts; an END before
    its START gives no alert.  End of input closes every ride, so an open
    ride alerts however recent its START.  Column: ride_id.
    """
    pairs = ride_pairs(rides, ["event_time"])
    limit_us = limit_seconds * 1_000_000
    alert = F.col("start").isNotNull() & (
        F.col("end").isNull() | _over_limit("start.event_time", "end.event_time", limit_us)
    )
    return pairs.where(alert).select("ride_id")


def alerted_pairs(rides: DataFrame, limit_seconds: int = 7200, fields=COORDS) -> DataFrame:
    """Like :func:`long_ride_alerts` but keeping the START and END structs (with ``fields``)."""
    pairs = ride_pairs(rides, fields)
    limit_us = limit_seconds * 1_000_000
    alert = F.col("start").isNotNull() & (
        F.col("end").isNull() | _over_limit("start.event_time", "end.event_time", limit_us)
    )
    return pairs.where(alert)


def completed_rides(rides: DataFrame) -> DataFrame:
    """One row per ride with both START and END: times, duration and endpoints."""
    pairs = ride_pairs(rides).where(F.col("start").isNotNull() & F.col("end").isNotNull())
    return pairs.select(
        "ride_id",
        F.col("start.driver_id").alias("driver_id"),
        F.col("start.taxi_id").alias("taxi_id"),
        F.col("start.event_time").alias("start_time"),
        F.col("end.event_time").alias("end_time"),
        millis_between("start.event_time", "end.event_time").alias("duration_ms"),
        F.col("start.start_lon").alias("start_lon"),
        F.col("start.start_lat").alias("start_lat"),
        F.col("start.end_lon").alias("end_lon"),
        F.col("start.end_lat").alias("end_lat"),
    )


def open_ride_events(rides: DataFrame) -> DataFrame:
    """Rides with exactly one of START and END: which one is missing and the other's time and driver."""
    pairs = ride_pairs(rides, ["driver_id"])
    only_start = F.col("start").isNotNull() & F.col("end").isNull()
    only_end = F.col("start").isNull() & F.col("end").isNotNull()
    present = F.when(only_start, F.col("start")).otherwise(F.col("end"))
    return pairs.where(only_start | only_end).select(
        "ride_id",
        F.when(only_start, F.lit("END")).otherwise(F.lit("START")).alias("missing"),
        present.event_time.alias("event_time"),
        present.driver_id.alias("driver_id"),
    )


def ride_status(pairs: DataFrame, limit_seconds: int = 7200) -> DataFrame:
    """Status of each ride from its START/END structs: open, orphan_end, long or done."""
    limit_us = limit_seconds * 1_000_000
    has_s, has_e = F.col("start").isNotNull(), F.col("end").isNotNull()
    status = (
        F.when(has_s & ~has_e, F.lit("open"))
        .when(~has_s & has_e, F.lit("orphan_end"))
        .when(_over_limit("start.event_time", "end.event_time", limit_us), F.lit("long"))
        .otherwise(F.lit("done"))
    )
    return pairs.where(has_s | has_e).select(
        "ride_id",
        F.coalesce(F.col("start.driver_id"), F.col("end.driver_id")).alias("driver_id"),
        F.col("start.event_time").alias("start_time"),
        F.col("end.event_time").alias("end_time"),
        status.alias("status"),
    )


def first_ride_per_driver(rides: DataFrame) -> DataFrame:
    """Each driver's earliest START (ties: lowest ride_id)."""
    starts = rides.where(F.col("is_start") & F.col("event_time").isNotNull()).select(
        "driver_id", "event_time", "ride_id"
    )
    return earliest_rows(starts, ["driver_id"], ["event_time", "ride_id"]).select(
        "driver_id", "ride_id", "event_time"
    )


def hourly_ride_counts(rides: DataFrame) -> DataFrame:
    """Rides started and passengers carried per UTC hour (from each ride's START)."""
    starts = ride_starts(rides, ["passenger_cnt"])
    return (
        starts.groupBy(F.window("start.event_time", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.coalesce(F.sum(F.col("start.passenger_cnt").cast("long")), F.lit(0)).cast("long").alias("passengers"),
        )
        .select(F.col("w.end").alias("window_end"), "rides", "passengers")
    )


def _start_coords(prefix: str = "start."):
    return (f"{prefix}start_lon", f"{prefix}start_lat", f"{prefix}end_lon", f"{prefix}end_lat")


def trip_distance(rides: DataFrame, corrected: bool = False) -> DataFrame:
    """Planar length of each ride (from its START row), in km."""
    pairs = ride_starts(rides, COORDS)
    return pairs.select("ride_id", geo.planar_distance_km(*_start_coords(), corrected=corrected).alias("distance_km"))


def trip_heading(rides: DataFrame, corrected: bool = False) -> DataFrame:
    """Whole-degree heading of each ride from start to end point."""
    pairs = ride_starts(rides, COORDS)
    return pairs.select("ride_id", geo.heading(*_start_coords(), corrected=corrected).alias("heading"))


def rides_near_point(rides: DataFrame, lon: float, lat: float, radius_km: float) -> DataFrame:
    """Ride events whose own position (start for START, end for END) is within ``radius_km``."""
    own_lon = F.when(F.col("is_start"), F.col("start_lon")).otherwise(F.col("end_lon"))
    own_lat = F.when(F.col("is_start"), F.col("start_lat")).otherwise(F.col("end_lat"))
    dist = geo.planar_distance_km(F.lit(lon).cast("float"), F.lit(lat).cast("float"), own_lon, own_lat)
    return (
        rides.select("ride_id", "is_start", "arrived_at", dist.alias("distance_km"))
        .where(~F.isnan("distance_km") & (F.col("distance_km") <= radius_km))
    )


def finished_in_box(rides: DataFrame, strictly_after: bool) -> DataFrame:
    """Rides whose START lies in the city box and whose END is after (or at) the START."""
    pairs = ride_pairs(rides, COORDS).where(F.col("start").isNotNull() & F.col("end").isNotNull())
    later = (
        F.col("end.event_time") > F.col("start.event_time")
        if strictly_after
        else F.col("end.event_time") >= F.col("start.event_time")
    )
    return pairs.where(geo.ride_in_box(prefix="start.") & later)


def ride_speed(rides: DataFrame) -> DataFrame:
    """Average speed of finished rides in the box: minutes, corrected distance and km/h."""
    done = finished_in_box(rides, strictly_after=True)
    minutes = (micros("end.event_time") - micros("start.event_time")) / 60_000_000.0
    dist = geo.planar_distance_km(*_start_coords(), corrected=True)
    return done.select(
        "ride_id", minutes.alias("minutes"), dist.alias("distance_km")
    ).withColumn("kmh", F.col("distance_km") / (F.col("minutes") / 60.0))


def running_event_count(rides: DataFrame, bucket_seconds: float = 3600.0) -> DataFrame:
    """For every ride event, its driver's event count so far in arrival order.

    Exact ties in arrival are ordered by the row's other fields.  Positions
    are computed per (driver, arrival bucket), so one busy driver is spread
    over many tasks.
    """
    order = [F.col(c) for c in ["arrived_at", "event_time", "ride_id", "is_start"]]
    return numbered(rides, ["driver_id"], bucket_of("arrived_at", bucket_seconds), order, "n").select("driver_id", "n")
