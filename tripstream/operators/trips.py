"""Trips: rides with all their events, a taxi's way from ride to ride, and the load of the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstream.functions import geo
from tripstream.functions.time import bucket_of, from_micros, micros, millis_between
from tripstream.operators.dedup import latest_fares, ride_pairs
from tripstream.operators.rides import completed_rides

MINUTE_US = 60 * 1_000_000
HOUR_US = 60 * MINUTE_US
FARE_COLUMNS = ["taxi_id", "driver_id", "payment_type", "tip", "tolls", "total_fare"]


def trip_table(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """One row per ride that has a START, an END or a fare; columns of what is missing are null.

    Taxi and driver come from the START, else from the END, else from the fare.
    """
    timed = rides.where(F.col("event_time").isNotNull())
    events = ride_pairs(timed, ["passenger_cnt", "taxi_id", "driver_id"])
    fare = latest_fares(fares, FARE_COLUMNS).select("ride_id", F.struct(*FARE_COLUMNS).alias("fare"))

    def known(name: str):
        return F.coalesce(f"start.{name}", f"end.{name}", f"fare.{name}").alias(name)

    return events.join(fare, "ride_id", "full").select(
        "ride_id",
        known("taxi_id"),
        known("driver_id"),
        F.col("start.event_time").alias("start_time"),
        F.col("end.event_time").alias("end_time"),
        F.col("start.passenger_cnt").alias("passenger_cnt"),
        *[F.col(f"fare.{c}").alias(c) for c in FARE_COLUMNS[2:]],
    )


def empty_runs(rides: DataFrame, bucket_seconds: float = 86_400.0) -> DataFrame:
    """From each finished ride to the taxi's next one: idle time and empty distance.

    A taxi's rides are ordered by START time and ride_id.  They are looked at
    in time buckets, so one busy taxi is spread over many tasks; only the last
    ride of each bucket needs the first one of the next bucket.
    """
    done = completed_rides(rides).withColumn("bucket", bucket_of("start_time", bucket_seconds))
    order = Window.partitionBy("taxi_id", "bucket").orderBy("start_time", "ride_id")
    ride = F.struct("ride_id", "start_time", "start_lon", "start_lat")
    linked = done.withColumns({
        "next": F.lead(ride).over(order),
        "head": F.first(ride).over(order.rowsBetween(Window.unboundedPreceding, 0)),
    })
    inside = linked.where(F.col("next").isNotNull())
    across = linked.where(F.col("next").isNull()).withColumn(
        "next", F.lead("head").over(Window.partitionBy("taxi_id").orderBy("bucket"))
    )
    return inside.unionByName(across.where(F.col("next").isNotNull())).select(
        "ride_id",
        "taxi_id",
        F.col("next.ride_id").alias("next_ride_id"),
        millis_between("end_time", "next.start_time").alias("idle_ms"),
        geo.planar_distance_km("end_lon", "end_lat", "next.start_lon", "next.start_lat").alias("empty_km"),
    )


def fleet_load(rides: DataFrame) -> DataFrame:
    """Per UTC hour, the most rides under way at one moment and the minutes driven with passengers.

    A ride is under way from its START up to, but not including, its END.  It
    is cut at full hours, so each hour is counted by itself.  Within an hour,
    each minute gives its change and its peak, and the minutes are then added up.
    """
    pairs = ride_pairs(rides, ["event_time"]).select(
        micros("start.event_time").alias("start"), micros("end.event_time").alias("end")
    ).where(F.col("end") > F.col("start"))
    hours = F.sequence(F.floor(F.col("start") / HOUR_US), F.floor((F.col("end") - 1) / HOUR_US))
    pieces = pairs.withColumn("hour", F.explode(hours)).select(
        "hour",
        F.greatest("start", F.col("hour") * HOUR_US).alias("start"),
        F.least("end", (F.col("hour") + 1) * HOUR_US).alias("end"),
    )
    begun = F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), (F.col("end") - F.col("start")).alias("used"))
    ended = F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("used"))
    changes = pieces.select("hour", F.inline(F.array(begun, ended)))
    changes = changes.where(F.col("at") < (F.col("hour") + 1) * HOUR_US)
    changes = changes.withColumn("minute", F.floor(F.col("at") / MINUTE_US))

    # Changes at one instant count together: the frame ends with the last row of equal time.
    until_now = Window.partitionBy("hour", "minute").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    minutes = changes.withColumn("level", F.sum("change").over(until_now)).groupBy("hour", "minute").agg(
        F.max("level").alias("peak"), F.sum("change").alias("change"), F.sum("used").alias("used")
    )
    earlier = Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    level = F.coalesce(F.sum("change").over(earlier), F.lit(0)) + F.col("peak")
    return minutes.withColumn("level", level).groupBy("hour").agg(
        F.max("level").alias("peak_rides"), (F.sum("used") / MINUTE_US).alias("ride_minutes")
    ).select(from_micros((F.col("hour") + 1) * HOUR_US).alias("window_end"), "peak_rides", "ride_minutes")
