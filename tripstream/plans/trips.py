"""Jobs on whole trips: the trip table, empty runs, fleet load and travel times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstream.functions.time import from_micros, micros
from tripstream.operators import travel_time, trips
from tripstream.operators.dedup import ride_pairs, ride_starts
from tripstream.operators.rides import COORDS
from tripstream.session import run_dir
from tripstream.sources import read_fares, read_rides, write_table

DAY_US = 86_400_000_000


def trip_table_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """START, END and fare of every ride in one table, incomplete rides included."""
    table = trips.trip_table(read_rides(spark, data_dir), read_fares(spark, data_dir))
    return write_table(table, output or run_dir(spark, "trips"))


def taxi_empty_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long and how far each taxi goes empty between two rides."""
    return trips.empty_runs(read_rides(spark, data_dir))


def fleet_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most rides under way at once, and minutes driven with passengers, per hour."""
    return trips.fleet_load(read_rides(spark, data_dir))


def travel_time_job(spark: SparkSession, data_dir: str, days: int = 3, model_output: str | None = None) -> DataFrame:
    """Predicted and actual minutes of the rides since midnight ``days`` before the last day.

    The model is learnt from what had arrived until then, and is stored for reuse.
    """
    rides = read_rides(spark, data_dir)
    latest = ride_starts(rides, ["event_time"]).agg(F.max(micros("start.event_time"))).first()[0] or 0
    cut = from_micros(F.lit((latest // DAY_US - days) * DAY_US))
    model = write_table(travel_time.learn(rides.where(F.col("arrived_at") < cut)),
                        model_output or run_dir(spark, "travel_time_model"))
    later = ride_pairs(rides, COORDS).where(F.col("start.event_time") >= cut)
    return travel_time.predict(later, model).select(
        "ride_id", F.col("start.event_time").alias("start_time"), "predicted_minutes",
        travel_time.minutes_taken().alias("actual_minutes"))
