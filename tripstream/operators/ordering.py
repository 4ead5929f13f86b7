"""Total event-time order of the ride feed with 1-based positions.

A global ``row_number`` would run in one task.  Instead the events are dealt into
ranges over all columns of the order, so that even events of one instant are
spread.  Each range is sorted and numbered by itself, and then offset by the
number of rows in the ranges before it (one small row per range).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstream.session import run_dir
from tripstream.sources.sinks import write_table

#: ``monotonically_increasing_id`` counts a partition's rows in so many bits.
ROW_BITS = 33


def positions(df: DataFrame, order: list[Column], out: str) -> DataFrame:
    """Add ``out`` = 1-based position of each row along ``order``, over all rows.

    The sorted rows are stored once, so that counts and positions come from the same ranges.
    """
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    stored = write_table(dealt, run_dir(df.sparkSession, "ordered")).withColumn("_range", F.shiftright("_at", ROW_BITS))
    counts = stored.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_at").bitwiseAND((1 << ROW_BITS) - 1) + 1
    return stored.join(offsets, "_range").withColumn(out, place).drop("_range", "_at", "_before")


def rides_in_event_order(rides: DataFrame) -> DataFrame:
    """Ride events ordered by event_time, START before END, ride_id, arrived_at, with ``seq``."""
    timed = rides.where(F.col("event_time").isNotNull()).select(
        "ride_id", "is_start", "event_time", "arrived_at"
    )
    order = [F.col("event_time"), F.col("is_start").desc(), F.col("ride_id"), F.col("arrived_at")]
    return positions(timed, order, "seq").select("seq", "ride_id", "is_start", "event_time", "arrived_at")
