"""Feed jobs (quarantine, export format, round trip) and the approximate reports."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripstream.functions.text import fare_line, ride_line
from tripstream.plans import feeds, reports
from tripstream.schemas import FARE_EVENTS, RIDE_EVENTS
from tripstream.sources import read_fares, read_rides


def test_ride_and_fare_lines_print_format(spark):
    t = dt.datetime(2026, 3, 2, 8, 15, 30)
    rides = spark.createDataFrame(
        [
            (7, True, t, -73.98, 40.75, -73.97, 40.76, 1, 9, 2, t),
            (8, False, t + dt.timedelta(microseconds=250_000), float("nan"), None, 0.0, 40.0, None, 9, 2, t),
            (9, False, t + dt.timedelta(microseconds=5), -73.96962, 40.0, 0.0, 40.0, 3, 9, 2, t),
        ],
        RIDE_EVENTS,
    )
    lines = sorted(r.line for r in rides.select(ride_line().alias("line")).collect())
    assert lines == [
        "7,START,2026-03-02T08:15:30Z,-73.98,40.75,-73.97,40.76,1,9,2",
        "8,END,2026-03-02T08:15:30.250Z,NaN,null,0.0,40.0,null,9,2",
        "9,END,2026-03-02T08:15:30.000005Z,-73.96962,40.0,0.0,40.0,3,9,2",
    ]
    fares = spark.createDataFrame([(7, 9, 2, t, "CARD", 3.0, 0.0, 13.66, t)], FARE_EVENTS)
    assert fares.select(fare_line().alias("l")).first().l == "7,9,2,2026-03-02T08:15:30Z,CARD,3.0,0.0,13.66"


def test_scan_quarantine_partitions_the_input(spark):
    path = data_dir("odd")
    valid = feeds.scan_rides(spark, path)
    total = read_rides(spark, path)
    quarantined = total.where(F.col("event_time").isNull())
    assert valid.count() + quarantined.count() == total.count()
    assert valid.exceptAll(total).count() == 0


def test_sink_roundtrip_keeps_rows_and_types(spark, tmp_path):
    fares = read_fares(spark, data_dir("odd"))
    back = feeds.sink_roundtrip(spark, data_dir("odd"), output=str(tmp_path / "out"))
    assert back.schema == fares.schema
    assert back.exceptAll(fares).count() == 0 and fares.exceptAll(back).count() == 0
    again = feeds.sink_roundtrip(spark, data_dir("odd"), output=str(tmp_path / "out"))
    assert again.count() == fares.count()


def test_export_lines_written_as_text(spark, tmp_path):
    out = str(tmp_path / "lines")
    lines = feeds.export_fare_lines(spark, data_dir("sf0.001"), output=out)
    assert lines.count() == read_fares(spark, data_dir("sf0.001")).count()
    assert any(name.startswith("part-") for name in os.listdir(out))


def test_active_drivers_estimate_within_tolerance(spark):
    path = data_dir("sf0.01")
    est = {r.window_end: r.drivers for r in reports.hourly_active_drivers_approx(spark, path).collect()}
    starts = read_rides(spark, path).where(F.col("is_start") & F.col("event_time").isNotNull())
    exact = {
        r.w: r.n
        for r in starts.groupBy(F.window("event_time", "1 hour").end.alias("w"))
        .agg(F.count_distinct("driver_id").alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    for hour, n in exact.items():
        if n < 100:
            assert est[hour] == n
        else:
            assert abs(est[hour] - n) <= 0.05 * n


def test_duration_quantiles_within_rank_tolerance(spark):
    path = data_dir("sf0.01")
    got = {r.start_cell: r for r in reports.trip_minutes_quantiles_approx(spark, path).collect()}
    from tripstream.operators.rides import finished_in_box
    from tripstream.functions import geo

    done = finished_in_box(read_rides(spark, path), strictly_after=False).select(
        geo.grid_cell("start.start_lon", "start.start_lat").alias("cell"),
        ((F.unix_micros("end.event_time") - F.unix_micros("start.event_time")) / 60_000_000.0).alias("m"),
    ).toPandas()
    for cell, group in done.groupby("cell"):
        values = sorted(group["m"])
        n = len(values)
        row = got[int(cell)]
        assert row.rides == n
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            tolerance = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - q * n) for r in ranks) <= tolerance + 1
