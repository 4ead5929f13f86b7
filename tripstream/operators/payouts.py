"""What each driver is owed a day, when fares arrive late and get corrected.

A ride's standing fare is the one that arrived last.  On the day it arrives it is
credited to its driver, and the fare that stood before is taken back from its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType

from tripstream.functions.time import from_micros, utc_day

DAY_US = 86_400_000_000
PAYOUTS = StructType([
    StructField("driver_id", LongType()),
    StructField("day", DateType()),
    StructField("payout", DoubleType()),
    StructField("adjustment", DoubleType()),
    StructField("balance", DoubleType()),
])


def end_of(day: dt.date) -> Column:
    return from_micros(F.lit(((day - dt.date(1970, 1, 1)).days + 1) * DAY_US))


def settle(fares: DataFrame, settled: DataFrame, after: dt.date | None, through: dt.date) -> DataFrame:
    """Payouts of the days after ``after`` (None: all) up to ``through``, by day of arrival.

    ``settled`` holds the payouts up to ``after`` and gives the opening balances.
    Of earlier fares, only those of rides that got a new one are looked at.
    """
    fares = fares.select("ride_id", "driver_id", "total_fare", "arrived_at").where(F.col("arrived_at") < end_of(through))
    if after:
        fresh = fares.where(F.col("arrived_at") >= end_of(after))
        earlier = fares.where(F.col("arrived_at") < end_of(after))
        fares = fresh.unionByName(earlier.join(fresh.select("ride_id"), "ride_id", "left_semi"))
    last = F.max(F.struct("arrived_at", "total_fare", "driver_id"))
    standing = fares.groupBy("ride_id", utc_day("arrived_at").alias("day")).agg(last.alias("fare"))
    steps = standing.withColumn("before", F.lag("fare").over(Window.partitionBy("ride_id").orderBy("day")))
    if after:
        steps = steps.where(F.col("day") > F.lit(after))

    def entry(fare: str, sign: int) -> Column:
        return F.struct(F.col(f"{fare}.driver_id").alias("driver_id"),
                        (sign * F.col(f"{fare}.total_fare").cast("double")).alias("amount"),
                        F.col("before").isNotNull().alias("corrects"))

    entries = steps.select("day", F.inline(F.array(entry("fare", 1), entry("before", -1)))).where("amount is not null")
    days = entries.groupBy("driver_id", "day").agg(
        F.sum("amount").alias("payout"), F.sum(F.when(F.col("corrects"), F.col("amount")).otherwise(0.0)).alias("adjustment"))
    opening = settled.groupBy("driver_id").agg(F.sum("payout").alias("opening"))
    so_far = F.sum("payout").over(Window.partitionBy("driver_id").orderBy("day"))
    return days.join(opening, "driver_id", "left").select(
        "driver_id", "day", "payout", "adjustment", (F.coalesce("opening", F.lit(0.0)) + so_far).alias("balance"))
