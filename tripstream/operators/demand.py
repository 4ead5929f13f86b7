"""Pickups of each city zone and hour, and a forecast of them.

The forecast is a zone's share of all pickups times what the whole city expects in that
hour of the week.  The model has a row for each zone and hour of the week, some
30,000 at most, however many rides it was learnt from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstream.functions import geo
from tripstream.functions.time import from_micros, micros
from tripstream.operators.dedup import ride_starts

HOUR_US = 3_600_000_000
WEEK = 7 * 24
#: A zone is a block of 25 x 25 grid cells.
CELLS_PER_ZONE, ZONES_PER_ROW = 25, 10
#: Pickups that an hour of the week must show before it counts as much as the same hour of all days.
ENOUGH = 50.0


def zone(lon, lat) -> Column:
    column, row = (F.floor(cell / CELLS_PER_ZONE) for cell in (geo.grid_x(lon), geo.grid_y(lat)))
    return (column + ZONES_PER_ROW * row).cast("int")


def pickups(rides: DataFrame) -> DataFrame:
    """``pickups`` for each ``zone`` of the city and ``hour`` (hours since 1970) that has any."""
    point = ("start.start_lon", "start.start_lat")
    starts = ride_starts(rides, ["start_lon", "start_lat"]).where(geo.in_box(*point))
    hour = F.floor(micros("start.event_time") / HOUR_US)
    return starts.groupBy(zone(*point).alias("zone"), hour.alias("hour")).agg(F.count("*").alias("pickups"))


def learn(counts: DataFrame, until: int) -> DataFrame:
    """The model, from pickups before the hour ``until``, which starts a day: ``zone``, ``slot``, ``expected``.

    An hour of the week with few pickups is drawn towards the same hour of all days.
    """
    counts = counts.where(F.col("hour") < until)
    first_day = F.floor(F.min("hour") / 24) * 24
    hours = counts.agg(first_day.alias("first")).select(F.explode(F.sequence("first", F.lit(until - 1).cast("long"))).alias("hour"))
    city = hours.join(counts.groupBy("hour").agg(F.sum("pickups").alias("n")), "hour", "left").na.fill(0, ["n"])
    daily = city.groupBy((F.col("hour") % 24).alias("day_hour")).agg(F.avg("n").alias("usual"))
    weekly = city.groupBy((F.col("hour") % WEEK).alias("slot")).agg(F.sum("n").alias("seen"), F.count("*").alias("weeks"))
    slots = daily.select("usual", F.explode(F.sequence("day_hour", F.lit(WEEK - 1).cast("long"), F.lit(24).cast("long"))).alias("slot"))
    slots = slots.join(weekly, "slot", "left").na.fill(0, ["seen", "weeks"]).select(
        "slot", (F.col("usual") * (F.col("seen") + ENOUGH) / (F.col("weeks") * F.col("usual") + ENOUGH)).alias("city"))
    zones = counts.groupBy("zone").agg(F.sum("pickups").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy(F.lit(0)))
    zones = zones.withColumn("share", share).withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(WEEK - 1))))
    return zones.join(slots, "slot").select("zone", "slot", (F.col("share") * F.col("city")).alias("expected"))


def forecast(counts: DataFrame, model: DataFrame, start: int, end: int) -> DataFrame:
    """Actual and predicted pickups of every zone in ``counts``, for the hours from ``start`` to before ``end``.

    A zone that the model doesn't know is expected to have none.
    """
    hours = F.explode(F.sequence(F.lit(start).cast("long"), F.lit(end - 1).cast("long")))
    grid = counts.select("zone").distinct().select("zone", hours.alias("hour")).withColumn("slot", F.col("hour") % WEEK)
    return grid.join(counts, ["zone", "hour"], "left").join(model, ["zone", "slot"], "left").select(
        "zone", from_micros(F.col("hour") * HOUR_US).alias("hour"),
        F.coalesce("pickups", F.lit(0)).alias("pickups"), F.coalesce("expected", F.lit(0.0)).alias("predicted"))
