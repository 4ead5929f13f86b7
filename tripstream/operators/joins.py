"""Joins: rides with fares, the consuming (slot) pairing, validation and blocklists.

The enrichment join pairs each ride's START with its fare.  Both sides are
first reduced to one row per ride_id by aggregations keyed on ride_id, so
the join reuses that hash partitioning and adds no shuffle of its own.
Neither side is broadcast: both grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstream.operators.dedup import latest_fares, ride_starts

START_COLUMNS = [
    "event_time",
    "start_lon",
    "start_lat",
    "end_lon",
    "end_lat",
    "passenger_cnt",
    "taxi_id",
    "driver_id",
]
FARE_PAIR_COLUMNS = ["taxi_id", "driver_id", "start_time", "payment_type", "tip", "tolls", "total_fare"]


def _pair_select(start_prefix: str, fare_prefix: str):
    return [F.col("ride_id")] + [F.col(f"{start_prefix}{c}").alias(c) for c in START_COLUMNS] + [
        F.col(f"{fare_prefix}{c}").alias(f"fare_{c}") for c in FARE_PAIR_COLUMNS
    ]


def starts_and_fares(rides: DataFrame, fares: DataFrame, how: str = "inner") -> DataFrame:
    """Each ride's START struct joined to its latest fare struct on ride_id."""
    starts = ride_starts(rides)
    latest = latest_fares(fares)
    fare_struct = latest.select("ride_id", F.struct(*[c for c in latest.columns if c != "ride_id"]).alias("fare"))
    return starts.join(fare_struct, "ride_id", how)


def rides_with_fares(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """One row per ride with both a START and a fare: START columns plus fare_ columns.

    The result does not depend on which side arrived first nor on exact
    repeats: each side is its last-arrived row per ride.
    """
    return starts_and_fares(rides, fares).select(*_pair_select("start.", "fare."))


def unmatched_fares(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """STARTs with no fare (side 'ride') and fares with no START (side 'fare')."""
    joined = starts_and_fares(rides, fares, "full_outer")
    only_ride = F.col("fare").isNull()
    return joined.where(F.col("start").isNull() | F.col("fare").isNull()).select(
        "ride_id",
        F.when(only_ride, F.lit("ride")).otherwise(F.lit("fare")).alias("side"),
        F.when(only_ride, F.col("start.driver_id")).otherwise(F.col("fare.driver_id")).alias("driver_id"),
        F.when(only_ride, F.col("start.event_time")).otherwise(F.col("fare.start_time")).alias("time"),
    )


def ride_fare_mismatch(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Paired rides whose fare names another driver, taxi or start time than the START."""
    joined = starts_and_fares(rides, fares)
    driver = ~F.col("fare.driver_id").eqNullSafe(F.col("start.driver_id"))
    taxi = ~F.col("fare.taxi_id").eqNullSafe(F.col("start.taxi_id"))
    time = F.col("fare.start_time").isNull() | (F.col("fare.start_time") != F.col("start.event_time"))
    return joined.select(
        "ride_id",
        driver.alias("driver_mismatch"),
        taxi.alias("taxi_mismatch"),
        time.alias("time_mismatch"),
    ).where(F.col("driver_mismatch") | F.col("taxi_mismatch") | F.col("time_mismatch"))


START_STRUCT = (
    "struct<event_time:timestamp,start_lon:float,start_lat:float,end_lon:float,end_lat:float,"
    "passenger_cnt:smallint,taxi_id:bigint,driver_id:bigint>"
)
FARE_STRUCT = (
    "struct<taxi_id:bigint,driver_id:bigint,start_time:timestamp,payment_type:string,"
    "tip:float,tolls:float,total_fare:float>"
)


def slot_events(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """START rows and fare rows as one tagged event table (side 0 = START, 1 = fare)."""
    starts = rides.where(F.col("is_start")).select(
        "ride_id",
        "arrived_at",
        F.lit(0).alias("side"),
        F.struct(*START_COLUMNS).alias("start"),
        F.lit(None).cast(FARE_STRUCT).alias("fare"),
    )
    fare_events = fares.select(
        "ride_id",
        "arrived_at",
        F.lit(1).alias("side"),
        F.lit(None).cast(START_STRUCT).alias("start"),
        F.struct(*FARE_PAIR_COLUMNS).alias("fare"),
    )
    return starts.unionByName(fare_events)


def slot_results(events: DataFrame) -> DataFrame:
    """What becomes of :func:`slot_events` when each ride has one slot a side.

    Per ride_id, STARTs and fares are taken in arrival order (START before
    fare on equal times).  A row that finds the other side's slot filled
    emits a pair and empties that slot; otherwise it fills its own slot,
    replacing what was there.  So only one slot is ever filled, and a row
    matches exactly when the previous row is of the other kind and did not
    match itself: along a run of alternating kinds the 2nd, 4th, ... rows
    match their predecessor, and two same-kind rows in a row restart the run.
    This is computed with window functions per ride_id (no Python state).

    One row for each pair, and one for each ride whose slot is still filled
    (``matched_at`` null).  ``side`` (0 START, 1 fare) and ``arrived_at`` are those of the
    row that waited.
    """
    order = Window.partitionBy("ride_id").orderBy(
        "arrived_at", "side", F.col("start").asc_nulls_last(), F.col("fare").asc_nulls_last()
    )
    ev = events.withColumn("_prev_side", F.lag("side").over(order))
    restart = F.col("_prev_side").isNull() | (F.col("_prev_side") == F.col("side"))
    ev = ev.withColumn("_run", F.sum(restart.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    run_order = Window.partitionBy("ride_id", "_run").orderBy(
        "arrived_at", "side", F.col("start").asc_nulls_last(), F.col("fare").asc_nulls_last()
    )
    ev = (
        ev.withColumn("_pos", F.row_number().over(run_order))
        .withColumn("_prev", F.lag(F.struct("arrived_at", "start", "fare")).over(order))
        .withColumn("_last", F.lead("side").over(order).isNull())
    )
    matched = F.col("_pos") % 2 == 0
    return ev.where(matched | F.col("_last")).select(
        "ride_id",
        F.when(matched, F.col("_prev_side")).otherwise(F.col("side")).alias("side"),
        F.when(matched, F.col("_prev.arrived_at")).otherwise(F.col("arrived_at")).alias("arrived_at"),
        F.when(matched, F.col("arrived_at")).alias("matched_at"),
        F.when(matched, F.coalesce("start", "_prev.start")).otherwise(F.col("start")).alias("start"),
        F.when(matched, F.coalesce("fare", "_prev.fare")).otherwise(F.col("fare")).alias("fare"),
    )


def pairs_of(results: DataFrame) -> DataFrame:
    """The pairs among :func:`slot_results`: START columns plus fare_ columns."""
    return results.where(F.col("matched_at").isNotNull()).select(*_pair_select("start.", "fare."))


def consuming_pairs(rides: DataFrame, fares: DataFrame, with_leftover: bool = False):
    """Pair STARTs with fares the way a two-slot stateful enrichment does, see :func:`slot_results`.

    Returns the pairs, or ``(pairs, leftover)`` where leftover is the row
    still stored per ride at the end of input.
    """
    results = slot_results(slot_events(rides, fares))
    if not with_leftover:
        return pairs_of(results)
    leftover = results.where(F.col("matched_at").isNull()).select(
        "ride_id", F.when(F.col("side") == 0, "ride").otherwise("fare").alias("slot"), "start", "fare"
    )
    return pairs_of(results), leftover


def waiting_rows(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """The START or fare of each ride that still waits for its partner after :func:`consuming_pairs`.

    ``side`` says which of the two it is; the columns of the other one are null.
    """
    _, leftover = consuming_pairs(rides, fares, with_leftover=True)
    ride_id, *columns = _pair_select("start.", "fare.")
    return leftover.select(ride_id, F.col("slot").alias("side"), *columns)


def earliest_blocks(blocks: DataFrame, word: str = "word", blocked_at: str = "blocked_at") -> DataFrame:
    """One row per blocked word with the time of its first block; null, from the start, comes first."""
    from_start = F.count(F.lit(1)) > F.count(blocked_at)
    return blocks.groupBy(word).agg(F.when(from_start, F.lit(None)).otherwise(F.min(blocked_at)).alias(blocked_at))


def blocklist_filter(words: DataFrame, blocks: DataFrame, word: str = "word", ts: str = "ts",
                     blocked_at: str = "blocked_at") -> DataFrame:
    """Drop a word row when its exact word was blocked at or before the row's time.

    A block with a null time applies from the start; blocks are permanent
    and never retroactive.  The control table is first reduced to one row
    per word (its earliest block), and the anti-join lets Spark choose a
    broadcast only when the measured size of that table allows it.
    """
    earliest = earliest_blocks(blocks, word, blocked_at).select(F.col(word).alias("_w"), F.col(blocked_at).alias("_since"))
    cond = (F.col(word) == F.col("_w")) & (F.col("_since").isNull() | (F.col("_since") <= F.col(ts)))
    return words.join(earliest, cond, "left_anti")
