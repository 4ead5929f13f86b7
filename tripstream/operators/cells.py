"""Grid-cell operators: enrichment, pickups, flows, routes and durations.

Rides are first reduced to their START rows inside the city box; cell
numbers are plain column arithmetic.  Route expansion uses ``sequence``,
``transform`` and ``explode`` so it stays in generated JVM code, and every
per-cell count is partial-aggregated before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstream.functions import geo
from tripstream.functions.time import micros
from tripstream.operators.dedup import ride_starts
from tripstream.operators.rides import alerted_pairs, finished_in_box
from tripstream.operators.windows import top_per_window


def with_cells(rides: DataFrame, prefix: str = "") -> DataFrame:
    """Add start_cell and end_cell of each row (no bounds check)."""
    p = prefix
    return rides.withColumns(
        {
            "start_cell": geo.grid_cell(f"{p}start_lon", f"{p}start_lat"),
            "end_cell": geo.grid_cell(f"{p}end_lon", f"{p}end_lat"),
        }
    )


def in_city(rides: DataFrame, box: geo.Box = geo.CITY_BOX) -> DataFrame:
    """Ride events whose start and end both lie in the box; all columns unchanged."""
    return rides.where(geo.ride_in_range(box))


def enrich_in_city(rides: DataFrame) -> DataFrame:
    """Events inside the box with their start and end cells."""
    return with_cells(in_city(rides))


def city_starts(rides: DataFrame) -> DataFrame:
    """Each ride's START (last arrival) kept when both endpoints lie in the box, with cells.

    Columns: ride_id, event_time, driver_id, start_cell, end_cell, the four
    coordinates.
    """
    pairs = ride_starts(rides, ["start_lon", "start_lat", "end_lon", "end_lat", "driver_id"]).where(
        F.col("start").isNotNull() & geo.ride_in_box(prefix="start.")
    )
    return pairs.select(
        "ride_id",
        F.col("start.event_time").alias("event_time"),
        F.col("start.driver_id").alias("driver_id"),
        F.col("start.start_lon").alias("start_lon"),
        F.col("start.start_lat").alias("start_lat"),
        F.col("start.end_lon").alias("end_lon"),
        F.col("start.end_lat").alias("end_lat"),
    ).transform(with_cells)


def pickup_cell_centers(rides: DataFrame) -> DataFrame:
    """Pickups per start cell with the cell's centre coordinates."""
    return (
        city_starts(rides)
        .groupBy("start_cell")
        .agg(F.count(F.lit(1)).alias("pickups"))
        .select(
            "start_cell",
            "pickups",
            geo.cell_center_lon("start_cell").alias("center_lon"),
            geo.cell_center_lat("start_cell").alias("center_lat"),
        )
    )


def cell_flows(rides: DataFrame) -> DataFrame:
    """Rides between each (start_cell, end_cell) pair inside the box."""
    return city_starts(rides).groupBy("start_cell", "end_cell").agg(F.count(F.lit(1)).alias("rides"))


def hourly_top_pickup_cell(rides: DataFrame) -> DataFrame:
    """Per UTC hour, the start cell with most pickups (ties: lowest cell)."""
    per_cell = (
        city_starts(rides)
        .groupBy(F.window("event_time", "1 hour").alias("w"), "start_cell")
        .agg(F.count(F.lit(1)).alias("pickups"))
        .select(F.col("w.end").alias("window_end"), "start_cell", "pickups")
    )
    return top_per_window(per_cell, key="start_cell", score="pickups").select("window_end", "start_cell", "pickups")


def route_cells(routes: DataFrame, keep: str = "ride_id") -> DataFrame:
    """Expand (``keep``, x1, y1, x2, y2) grid ends into one row per cell on the straight route.

    The route walks west to east.  For column ``i`` of ``0..dx`` it covers
    row offsets ``lo..hi`` (signed like ``dy``), with
    ``m = |dy| / (dx + 1e-8)``, ``a(i) = (i + 0.5) * m - 0.5``, ``lo = 0``
    for the first column else ``floor(a(i-1) + 0.05) + 1``, and ``hi = |dy|``
    for the last column else ``max(lo, floor(a(i) - 0.05) + 1)``.  Both
    directions of a diagonal are walked the same way.  Two ``explode`` steps
    (columns, then rows) keep the arithmetic in generated code.
    """
    swap = F.col("x1") > F.col("x2")
    ends = routes.select(
        keep,
        F.when(swap, F.col("x2")).otherwise(F.col("x1")).alias("ax"),
        F.when(swap, F.col("y2")).otherwise(F.col("y1")).alias("ay"),
        F.when(swap, F.col("x1")).otherwise(F.col("x2")).alias("bx"),
        F.when(swap, F.col("y1")).otherwise(F.col("y2")).alias("by"),
    ).select(
        keep,
        "ax",
        "ay",
        (F.col("bx") - F.col("ax")).alias("dx"),
        (F.col("by") - F.col("ay")).alias("dy"),
    ).withColumn("m", F.abs("dy").cast("double") / (F.col("dx").cast("double") + F.lit(1e-8)))

    def a(k):
        return (k + F.lit(0.5)) * F.col("m") - F.lit(0.5)

    i = F.col("i")
    columns = ends.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("dx"))).alias("i"))
    lo = F.when(i == 0, F.lit(0).cast("long")).otherwise(F.floor(a(i - 1) + F.lit(0.05)) + 1)
    spans = columns.withColumn("lo", lo).withColumn(
        "hi",
        F.when(i == F.col("dx"), F.abs("dy")).otherwise(F.greatest(F.col("lo"), F.floor(a(i) - F.lit(0.05)) + 1)),
    )
    rows = spans.select(keep, "ax", "ay", "dy", "i", F.explode(F.sequence("lo", "hi")).alias("j"))
    cell = F.col("ax") + F.col("i") + F.lit(geo.CELLS_PER_ROW) * (F.col("ay") + F.signum("dy").cast("long") * F.col("j"))
    return rows.select(keep, cell.cast("int").alias("cell"))


def route_cell_traffic(rides: DataFrame) -> DataFrame:
    """For every grid cell, the number of distinct rides whose route passes through it.

    A route visits each cell once and depends only on its two ends.  So rides
    are first counted by pair of ends, and each pair is expanded once, with its count.
    """
    ends = city_starts(rides).select(
        geo.grid_x("start_lon").alias("x1"),
        geo.grid_y("start_lat").alias("y1"),
        geo.grid_x("end_lon").alias("x2"),
        geo.grid_y("end_lat").alias("y2"),
    )
    pairs = ends.groupBy("x1", "y1", "x2", "y2").agg(F.count(F.lit(1)).alias("rides"))
    return route_cells(pairs, keep="rides").groupBy("cell").agg(F.sum("rides").alias("rides"))


def minutes_by_start_cell(rides: DataFrame) -> DataFrame:
    """Finished rides in the box: start cell and whole minutes from START to END."""
    done = finished_in_box(rides, strictly_after=False)
    whole_minutes = F.floor((micros("end.event_time") - micros("start.event_time")) / 60_000_000).cast("long")
    return done.select(
        "ride_id",
        geo.grid_cell("start.start_lon", "start.start_lat").alias("start_cell"),
        whole_minutes.alias("minutes"),
    )


def trip_minutes_quantiles(rides: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per start cell: exact ride count and approximate median and 90th percentile minutes.

    ``percentile_approx`` keeps a mergeable sketch per cell (rank error about
    1/accuracy of the count), so a busy cell costs a bounded sketch per task.
    """
    done = finished_in_box(rides, strictly_after=False)
    minutes = (micros("end.event_time") - micros("start.event_time")) / 60_000_000.0
    return (
        done.select(geo.grid_cell("start.start_lon", "start.start_lat").alias("start_cell"), minutes.alias("m"))
        .groupBy("start_cell")
        .agg(F.count(F.lit(1)).alias("rides"), F.percentile_approx("m", [0.5, 0.9], accuracy).alias("_q"))
        .select("start_cell", "rides", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def long_rides_by_start_cell(rides: DataFrame) -> DataFrame:
    """Long-ride alerts per start cell, counting alerted rides whose START lies in the box."""
    alerts = alerted_pairs(rides).where(geo.ride_in_box(prefix="start."))
    return (
        alerts.select(geo.grid_cell("start.start_lon", "start.start_lat").alias("start_cell"))
        .groupBy("start_cell")
        .agg(F.count(F.lit(1)).alias("alerts"))
    )
