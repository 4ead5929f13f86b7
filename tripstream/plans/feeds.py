"""Feed jobs: typed scans with quarantine, clean tables, exports and the status table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstream.functions.text import fare_line, ride_line
from tripstream.operators import cells, dedup, joins
from tripstream.operators.rides import ride_status
from tripstream.session import run_dir
from tripstream.sources import read_fares, read_rides, replace_table, split_valid, write_lines, write_table
from tripstream.sources.current import CurrentTable
from tripstream.streaming.replay import Feed, arrival_bounds, in_slice


def scan_rides(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed ride table: rows with an event_time; the rest go to ``quarantine``."""
    out = output or run_dir(spark, "scan_rides")
    valid, bad = split_valid(read_rides(spark, data_dir), F.col("event_time").isNotNull())
    write_table(bad, f"{out}/quarantine")
    return write_table(valid, f"{out}/rides")


def scan_fares(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed fare table: rows with a start_time; the rest go to ``quarantine``."""
    out = output or run_dir(spark, "scan_fares")
    valid, bad = split_valid(read_fares(spark, data_dir), F.col("start_time").isNotNull())
    write_table(bad, f"{out}/quarantine")
    return write_table(valid, f"{out}/fares")


def fares_before(fares: DataFrame, origin_us: int, duration_seconds: int) -> DataFrame:
    """Fares whose start_time is strictly before ``origin + duration`` (a bounded source).

    ``origin_us`` counts microseconds since 1970, which no time zone changes.
    """
    return fares.where(F.col("start_time") < F.timestamp_micros(F.lit(origin_us + duration_seconds * 1_000_000)))


def scan_fares_bounded(spark: SparkSession, data_dir: str, duration_seconds: int = 72 * 3600) -> DataFrame:
    """Fares starting within ``duration`` of the earliest start time in the feed."""
    fares = read_fares(spark, data_dir)
    origin = fares.agg(F.min(F.unix_micros("start_time"))).first()[0]
    if origin is None:
        return fares.limit(0)
    return fares_before(fares, origin, duration_seconds)


def sink_roundtrip(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The fare feed written to a folder, whose earlier content it replaces, and read back unchanged."""
    return replace_table(read_fares(spark, data_dir), output or run_dir(spark, "sink_roundtrip"))


def export_ride_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    lines = read_rides(spark, data_dir).select(ride_line().alias("line"))
    return write_lines(lines, output or run_dir(spark, "ride_lines"))


def export_fare_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    lines = read_fares(spark, data_dir).select(fare_line().alias("line"))
    return write_lines(lines, output or run_dir(spark, "fare_lines"))


def export_ride_fare_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One ``<ride line / fare line>`` text line per enriched pair."""
    pairs = joins.starts_and_fares(read_rides(spark, data_dir), read_fares(spark, data_dir))
    pairs = pairs.select(
        F.struct("ride_id", F.lit(True).alias("is_start"), "start.*").alias("r"),
        F.struct("ride_id", "fare.*").alias("f"),
    )
    lines = pairs.select(F.concat(F.lit("<"), ride_line("r."), F.lit(" / "), fare_line("f."), F.lit(">")).alias("line"))
    return write_lines(lines, output or run_dir(spark, "ride_fare_lines"))


def export_enriched_ride_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Ride events inside the box as text with ``,startCell=..., endCell=...}``."""
    enriched = cells.enrich_in_city(read_rides(spark, data_dir))
    lines = enriched.select(
        F.concat(
            ride_line(),
            F.lit(",startCell="),
            F.col("start_cell").cast("string"),
            F.lit(", endCell="),
            F.col("end_cell").cast("string"),
            F.lit("}"),
        ).alias("line")
    )
    return write_lines(lines, output or run_dir(spark, "enriched_ride_lines"))


def dedup_ride_events(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Clean ride table: the last-arrived row per (ride_id, is_start)."""
    clean = dedup.latest_ride_events(read_rides(spark, data_dir))
    return write_table(clean, output or run_dir(spark, "clean_rides"))


def dedup_fares(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Clean fare table: the last-arrived row per ride_id."""
    clean = dedup.latest_fares(read_fares(spark, data_dir))
    return write_table(clean, output or run_dir(spark, "clean_fares"))


def merged_ride_pairs(rows: DataFrame) -> DataFrame:
    """One row per ride from stored and incoming START and END structs.

    Each side keeps its last arrival, so merging is associative and
    idempotent: re-merging a batch leaves the table unchanged.
    """
    return rows.groupBy("ride_id").agg(F.max("start").alias("start"), F.max("end").alias("end"))


def ride_status_upsert(spark: SparkSession, data_dir: str, batches: int = 4, output: str | None = None) -> DataFrame:
    """Keep a ride status table current by merging the feed in arrival batches.

    The feed is cut into ``batches`` equal arrival-time ranges.  Each merge
    rewrites the stored rides next to its own, and the status is derived from
    the last version.
    """
    rides = read_rides(spark, data_dir).where(F.col("event_time").isNotNull())
    table = CurrentTable(spark, output or run_dir(spark, "ride_status"), dedup.ride_pairs(rides, ["driver_id"]).schema, "ride_id",
                         merge=merged_ride_pairs)
    bounds = arrival_bounds([Feed(rides, "")], batches)
    for i in range(len(bounds) + 1):
        table.merge(dedup.ride_pairs(rides.where(in_slice("arrived_at", bounds, i)), ["driver_id"]), i)
    return ride_status(table.read())
