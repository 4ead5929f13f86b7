"""The four taxi labs and the ride-count example as batch jobs.

* ride cleansing: keep ride events inside the city box;
* rides and fares: enrich each ride's START with its fare;
* hourly tips: the top-tipped driver of every hour (the flagship);
* long-ride alerts: rides over two hours or never ended;
* ride count: a running event count per driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstream.operators import cells, dedup, joins, rides as ride_ops, windows
from tripstream.session import run_dir
from tripstream.sources import read_fares, read_rides, write_table


def ride_cleansing_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Ride events whose start and end both lie in the city box, written as a table."""
    kept = cells.in_city(read_rides(spark, data_dir))
    return write_table(kept, output or run_dir(spark, "ride_cleansing"))


def rides_and_fares_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Each ride's START enriched with its fare (latest arrival of each), written as a table."""
    pairs = joins.rides_with_fares(read_rides(spark, data_dir), read_fares(spark, data_dir))
    return write_table(pairs, output or run_dir(spark, "rides_and_fares"))


def hourly_top_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of fares, the driver with the largest tip total (ties: lowest id)."""
    fares = dedup.latest_fares(read_fares(spark, data_dir), ["driver_id", "start_time", "tip"])
    return windows.top_per_window(windows.hourly_tips(fares))


def hourly_tips_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The flagship: hourly winners written to the output table."""
    return write_table(hourly_top_driver(spark, data_dir), output or run_dir(spark, "hourly_tips"))


def long_ride_alerts_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Ids of rides lasting over two hours or with no END, written as a table."""
    alerts = ride_ops.long_ride_alerts(read_rides(spark, data_dir))
    return write_table(alerts, output or run_dir(spark, "long_ride_alerts"))


def ride_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (driver_id, n) row per ride event: the driver's running event count."""
    return ride_ops.running_event_count(read_rides(spark, data_dir))
