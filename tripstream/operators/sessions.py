"""Gap-based sessions per key, split over time buckets.

A session is a maximal run of a key's events in which each event follows
the previous one by at most ``gap`` (equal times share a session).  A window
over all of a key's events would put a hot key in one task.  So each time
bucket of a key first finds its own sessions, and then only the first and last
one of each bucket are compared with those of other buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstream.functions.time import MICROS_PER_SECOND, bucket_of, from_micros, micros


def _joined(runs: DataFrame, within: Sequence[str], gap_us: int) -> DataFrame:
    """Join runs (``first``, ``last``, ``n``) that follow each other by at most the gap.

    Runs meet only where they agree on the columns ``within``.
    """
    order = Window.partitionBy(*within).orderBy("first", "last")
    runs = runs.withColumn("before", F.lag("last").over(order))
    opens = F.col("before").isNull() | (F.col("first") - F.col("before") > gap_us)
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    runs = runs.withColumn("opened", F.max(F.when(opens, F.col("first"))).over(upto))
    return runs.groupBy(*within, "opened").agg(F.max("last").alias("last"), F.sum("n").alias("n")).withColumnRenamed(
        "opened", "first")


def session_summary(
    events: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap_seconds: float,
    count_name: str = "n",
    bucket_seconds: float = 600.0,
) -> DataFrame:
    """One row per key and session: session_start, session_end and event count.

    Events without a time are left out.
    """
    gap_us = int(round(gap_seconds * MICROS_PER_SECOND))
    names = [f"key_{i}" for i in range(len(keys))]
    at = micros(ts)
    points = events.where(F.col(ts).isNotNull()).select(
        *(F.col(key).alias(name) for key, name in zip(keys, names)),
        bucket_of(ts, bucket_seconds).alias("bucket"), at.alias("first"), at.alias("last"), F.lit(1).alias("n"))
    parts = _joined(points, [*names, "bucket"], gap_us)

    # Sessions inside a bucket stay there; those at its edges meet in the group without a bucket.
    order = Window.partitionBy(*names, "bucket").orderBy("first")
    edge = F.lag("first").over(order).isNull() | F.lead("first").over(order).isNull()
    parts = parts.withColumn("edge", edge).withColumn("bucket", F.when(~F.col("edge"), F.col("bucket")))
    whole = _joined(parts, [*names, "bucket"], gap_us)
    return whole.select(
        *(F.col(name).alias(key) for key, name in zip(keys, names)),
        from_micros("first").alias("session_start"), from_micros("last").alias("session_end"), F.col("n").alias(count_name))
