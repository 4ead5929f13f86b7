"""Batch reports over the ride and fare feeds.

Fare reports work on each ride's last-arrived fare; ride reports on each
ride's last-arrived START/END (see :mod:`tripstream.operators.dedup`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstream.operators import cells, dedup, joins, ordering, rides as ride_ops, sessions, watermarks, windows
from tripstream.session import run_dir
from tripstream.sources import read_fares, read_rides, write_table

# Reference point and radius (km) of the nearby-rides report.
NEAR_POINT_LON = -73.98
NEAR_POINT_LAT = 40.75
NEAR_RADIUS_KM = 1.5


TIP_FIELDS = ["driver_id", "start_time", "tip"]


def _fares(spark: SparkSession, data_dir: str, columns=TIP_FIELDS) -> DataFrame:
    """Each ride's last-arrived fare, narrowed to ``columns``."""
    return dedup.latest_fares(read_fares(spark, data_dir), columns)


# ---- fares -----------------------------------------------------------------

def hourly_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.hourly_tips(_fares(spark, data_dir))


def hourly_top_driver_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.top_ties_per_window(windows.hourly_tips(_fares(spark, data_dir)))


def running_top_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.running_best(windows.hourly_tips(_fares(spark, data_dir)))


def daily_top_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade hourly totals into daily totals, then take each day's top driver."""
    hourly = windows.hourly_tips(_fares(spark, data_dir))
    return windows.top_per_window(windows.cascade(hourly, "1 day"))


def daily_driver_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.daily_driver_earnings(_fares(spark, data_dir, TIP_FIELDS + ["tolls"]))


def hourly_tips_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.hourly_tips_by_payment_type(_fares(spark, data_dir, TIP_FIELDS + ["payment_type"]))


def unmatched_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.unmatched_fares(read_rides(spark, data_dir), read_fares(spark, data_dir))


def ride_fare_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.ride_fare_mismatch(read_rides(spark, data_dir), read_fares(spark, data_dir))


def rides_with_fares_consuming(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.consuming_pairs(read_rides(spark, data_dir), read_fares(spark, data_dir))


def rides_with_fares_consuming_leftover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and fares still waiting for their partner at the end of the feeds."""
    return joins.waiting_rows(read_rides(spark, data_dir), read_fares(spark, data_dir))


# ---- late data ---------------------------------------------------------------

def late_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return watermarks.late_fares(read_fares(spark, data_dir))


def hourly_tips_on_time(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """On-time hourly totals to the output table; late fares unchanged to a side table."""
    out = output or run_dir(spark, "hourly_tips_on_time")
    fares = read_fares(spark, data_dir)
    tagged = watermarks.tag_late_fares(fares).where(F.col("start_time").isNotNull())
    tagged = write_table(tagged, f"{out}/tagged")
    write_table(tagged.where("is_late").select(*fares.columns), f"{out}/late_fares")
    on_time = tagged.where(~F.col("is_late")).select(*fares.columns)
    totals = windows.hourly_tips(on_time).select(
        (F.col("window_end") - F.expr("INTERVAL 1 MILLISECOND")).alias("window_end"), "driver_id", "tips"
    )
    return write_table(totals, f"{out}/hourly")


def watermark_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return watermarks.windowed_tips_in_order(read_fares(spark, data_dir))


def watermark_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    return watermarks.windowed_ride_counts_bounded(read_rides(spark, data_dir), 60.0)


def late_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return watermarks.late_ride_events(read_rides(spark, data_dir), 60.0)


# ---- rides -------------------------------------------------------------------

def ride_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_rides(spark, data_dir).where(F.col("is_start"))


def rides_with_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.with_cells(read_rides(spark, data_dir))


def completed_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return ride_ops.completed_rides(read_rides(spark, data_dir))


def open_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ride_ops.open_ride_events(read_rides(spark, data_dir))


def first_ride_per_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    return ride_ops.first_ride_per_driver(read_rides(spark, data_dir))


def hourly_ride_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ride_ops.hourly_ride_counts(read_rides(spark, data_dir))


def trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ride_ops.trip_distance(read_rides(spark, data_dir), corrected=False)


def trip_distance_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return ride_ops.trip_distance(read_rides(spark, data_dir), corrected=True)


def trip_heading(spark: SparkSession, data_dir: str) -> DataFrame:
    return ride_ops.trip_heading(read_rides(spark, data_dir), corrected=False)


def trip_heading_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return ride_ops.trip_heading(read_rides(spark, data_dir), corrected=True)


def rides_near_point(spark: SparkSession, data_dir: str) -> DataFrame:
    return ride_ops.rides_near_point(read_rides(spark, data_dir), NEAR_POINT_LON, NEAR_POINT_LAT, NEAR_RADIUS_KM)


def ride_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ride_ops.ride_speed(read_rides(spark, data_dir))


def minutes_by_start_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.minutes_by_start_cell(read_rides(spark, data_dir))


def cell_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.cell_flows(read_rides(spark, data_dir))


def pickup_cell_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.pickup_cell_centers(read_rides(spark, data_dir))


def hourly_top_pickup_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.hourly_top_pickup_cell(read_rides(spark, data_dir))


def route_cell_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.route_cell_traffic(read_rides(spark, data_dir))


def long_rides_by_start_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.long_rides_by_start_cell(read_rides(spark, data_dir))


def trip_minutes_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.trip_minutes_quantiles(read_rides(spark, data_dir))


def driver_idle_sessions(spark: SparkSession, data_dir: str, gap_minutes: float = 30.0) -> DataFrame:
    """Per driver, runs of ride events with no idle gap over ``gap_minutes``."""
    events = read_rides(spark, data_dir).where(F.col("event_time").isNotNull()).dropDuplicates()
    return sessions.session_summary(
        events, ["driver_id"], "event_time", gap_minutes * 60.0, "events", bucket_seconds=3600.0
    ).select("driver_id", "session_start", "session_end", "events")


def rides_in_event_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return ordering.rides_in_event_order(read_rides(spark, data_dir))


def hourly_active_drivers_approx(spark: SparkSession, data_dir: str, lg_config_k: int = 12) -> DataFrame:
    """Distinct drivers starting rides per hour, from a mergeable HLL sketch per hour."""
    starts = read_rides(spark, data_dir).where(F.col("is_start") & F.col("event_time").isNotNull())
    return (
        starts.groupBy(F.window("event_time", "1 hour").alias("w"))
        .agg(F.hll_sketch_agg("driver_id", lg_config_k).alias("_sk"))
        .select(F.col("w.end").alias("window_end"), F.hll_sketch_estimate("_sk").alias("drivers"))
    )
