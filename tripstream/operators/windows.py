"""Event-time window aggregates over fares and keyed events.

Tumbling windows are epoch-aligned and half-open, ``[t, t + d)``: a row
exactly on a boundary opens the next window.  Totals are partial-aggregated
before the shuffle, so a driver or key holding a large share of the rows
does not load one task.  Top-1 per window packs (total, -id) in a struct and
takes its maximum: the largest total wins and ties go to the lowest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstream.functions.time import utc_day


def _tips_sum():
    # Sum in double; 0 when every tip is null.
    return F.coalesce(F.sum(F.col("tip").cast("double")), F.lit(0.0))


def hourly_tips(fares: DataFrame, duration: str = "1 hour") -> DataFrame:
    """Tips per driver per tumbling window, labelled with the window's end.

    Fares with a null start_time are left out.  Columns: window_end,
    driver_id, tips (double).
    """
    timed = fares.where(F.col("start_time").isNotNull())
    win = F.window("start_time", duration)
    return (
        timed.groupBy(win.alias("w"), "driver_id")
        .agg(_tips_sum().alias("tips"))
        .select(F.col("w.end").alias("window_end"), "driver_id", "tips")
    )


def top_per_window(totals: DataFrame, key: str = "driver_id", score: str = "tips",
                   window_col: str = "window_end") -> DataFrame:
    """One row per window: the ``key`` with the largest ``score``; ties go to the lowest key."""
    best = F.max(F.struct(F.col(score).alias("s"), (-F.col(key)).alias("k")))
    return totals.groupBy(window_col).agg(best.alias("_b")).select(
        window_col, (-F.col("_b.k")).alias(key), F.col("_b.s").alias(score)
    )


def cascade(totals: DataFrame, duration: str, score: str = "tips", key: str = "driver_id",
            window_col: str = "window_end") -> DataFrame:
    """Re-aggregate windowed totals into longer windows (a multiple of the first).

    Each total is placed by its window's last instant, so an hourly total
    ending at midnight belongs to the day before.
    """
    last_instant = F.col(window_col) - F.expr("INTERVAL 1 MICROSECOND")
    return (
        totals.groupBy(F.window(last_instant, duration).alias("w"), key)
        .agg(F.sum(score).alias(score))
        .select(F.col("w.end").alias(window_col), key, score)
    )


def top_ties_per_window(totals: DataFrame, key: str = "driver_id", score: str = "tips",
                        window_col: str = "window_end") -> DataFrame:
    """Every ``key`` whose ``score`` equals its window's largest score."""
    best = F.max(score).over(Window.partitionBy(window_col))
    return totals.withColumn("_best", best).where(F.col(score) == F.col("_best")).select(window_col, key, score)


def running_best(totals: DataFrame, key: str = "driver_id", score: str = "tips",
                 window_col: str = "window_end", width: int = 10_000) -> DataFrame:
    """Per window, the best (score, key) among this and all lower keys.

    Keys are whole numbers, taken in ascending order; on equal scores the earlier
    (lower) key is kept.  A task handles ranges of ``width`` keys; the best of
    all lower ranges of a window comes from a summary with one row for each range.
    """
    ranged = totals.withColumn("_range", F.expr(f"`{key}` div {width}")).withColumn(
        "_own", F.struct(F.col(score).alias("s"), (-F.col(key)).alias("k")))
    tops = ranged.groupBy(window_col, "_range").agg(F.max("_own").alias("_top"))
    lower = Window.partitionBy(window_col).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = tops.select(window_col, "_range", F.max("_top").over(lower).alias("_before"))
    upto = Window.partitionBy(window_col, "_range").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    best = ranged.withColumn("_own", F.max("_own").over(upto)).join(before, [window_col, "_range"])
    return best.withColumn("_b", F.greatest("_before", "_own")).select(
        window_col,
        key,
        (-F.col("_b.k")).alias(f"best_{key}"),
        F.col("_b.s").alias(f"best_{score}"),
    )


def daily_driver_earnings(fares: DataFrame) -> DataFrame:
    """Per driver and UTC day: fare count and sums of tips, tolls and totals (double)."""
    timed = fares.where(F.col("start_time").isNotNull())

    def total(c: str):
        return F.coalesce(F.sum(F.col(c).cast("double")), F.lit(0.0))

    return (
        timed.groupBy("driver_id", utc_day("start_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("fares"),
            total("tip").alias("tips"),
            total("tolls").alias("tolls"),
            total("total_fare").alias("total"),
        )
    )


def normalized_payment_type():
    """Payment type compared without case or surrounding spaces (null stays null)."""
    return F.upper(F.trim(F.col("payment_type")))


def hourly_tips_by_payment_type(fares: DataFrame) -> DataFrame:
    timed = fares.where(F.col("start_time").isNotNull())
    return (
        timed.groupBy(F.window("start_time", "1 hour").alias("w"), normalized_payment_type().alias("payment_type"))
        .agg(F.count(F.lit(1)).alias("fares"), _tips_sum().alias("tips"))
        .select(F.col("w.end").alias("window_end"), "payment_type", "fares", "tips")
    )


def tumbling_by_key(events: DataFrame, key: str, ts: str, duration: str, value: str) -> DataFrame:
    """Per key and tumbling window: row count and sum of ``value`` (null if all null)."""
    return (
        events.groupBy(key, F.window(ts, duration).alias("w"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"))
        .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n", "total")
    )


def tumbling_global(events: DataFrame, key: str, ts: str, duration: str, value: str) -> DataFrame:
    """Per tumbling window over all keys: rows, distinct non-null keys and sum of ``value``."""
    return (
        events.groupBy(F.window(ts, duration).alias("w"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(key).alias("keys"), F.sum(value).alias("total"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n", "keys", "total")
    )
