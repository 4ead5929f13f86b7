"""Latest-arrival and first-arrival selection per key.

Feeds carry exact repeats and corrected re-sends.  The operators here keep
one row per key: the one that arrived last (a correction replaces what it
corrects) or first.  They are single ``groupBy`` aggregations of a packed
struct, so each runs as a partial aggregation before the shuffle and a hot
key costs one row per map task, not one task for all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _packed(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> tuple[Column, list[str]]:
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields = list(order) + rest
    return F.struct(*[F.col(c) for c in fields]), fields


def latest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the greatest by ``order`` (nulls lowest).

    Rows that tie on ``order`` are broken by the remaining columns, so the
    choice is deterministic; rows tied on every column are identical.
    """
    packed, fields = _packed(df, keys, order)
    agg = df.groupBy(*keys).agg(F.max(packed).alias("_row"))
    return agg.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in fields]).select(*df.columns)


def earliest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the smallest by ``order``; ties broken by the other columns."""
    packed, fields = _packed(df, keys, order)
    agg = df.groupBy(*keys).agg(F.min(packed).alias("_row"))
    return agg.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in fields]).select(*df.columns)


def latest_fares(fares: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """A ride's fare: the fare row that arrived last (tie: greatest total_fare).

    ``columns`` narrows the result (and the shuffled rows) to the fields a
    job needs besides ride_id; by default all fare columns are kept.
    """
    if columns is not None:
        keep = ["ride_id", "arrived_at", "total_fare"] + [c for c in columns if c not in ("ride_id", "arrived_at", "total_fare")]
        fares = fares.select(*keep)
    return latest_rows(fares, ["ride_id"], ["arrived_at", "total_fare"])


def latest_ride_events(rides: DataFrame) -> DataFrame:
    """One row per (ride_id, is_start): the last arrival (tie: greatest event_time)."""
    return latest_rows(rides, ["ride_id", "is_start"], ["arrived_at", "event_time"])


RIDE_FIELDS = [
    "event_time",
    "start_lon",
    "start_lat",
    "end_lon",
    "end_lat",
    "passenger_cnt",
    "taxi_id",
    "driver_id",
    "arrived_at",
]


def ride_pairs(rides: DataFrame, fields: Sequence[str] = tuple(RIDE_FIELDS)) -> DataFrame:
    """Per ride_id, its START and END as structs (null when absent).

    A ride's START is its START row with a non-null event_time that arrived
    last (tie: greatest event_time); its END likewise.  Both come from one
    aggregation, i.e. one shuffle of the feed by ride_id.  ``fields`` picks
    the ride columns carried in the structs (event_time is always kept), so
    a job shuffles only what it uses.
    """
    wanted = [c for c in RIDE_FIELDS if c == "event_time" or c in fields]
    row = F.struct(F.col("arrived_at").alias("_arr"), *[F.col(c) for c in wanted])
    timed = F.col("event_time").isNotNull()
    agg = rides.groupBy("ride_id").agg(
        F.max(F.when(F.col("is_start") & timed, row)).alias("start"),
        F.max(F.when(~F.col("is_start") & timed, row)).alias("end"),
    )
    return agg.select("ride_id", "start", "end")


def ride_starts(rides: DataFrame, fields: Sequence[str] = tuple(RIDE_FIELDS)) -> DataFrame:
    """Like :func:`ride_pairs` for jobs that use only STARTs: other rows are left out before the shuffle."""
    return ride_pairs(rides.where(F.col("is_start") & F.col("event_time").isNotNull()), fields).select("ride_id", "start")


def distinct_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Drop redeliveries: rows sharing ``id_col`` are copies, keep one."""
    return df.dropDuplicates([id_col])
