"""Trip table, empty runs, fleet load, waiting rows and travel times on hand-made rides."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import IN, fare, fares_df, minutes, ride, rides_df
from tripstream.operators import joins, travel_time, trips
from tripstream.plans import trips as jobs
from tripstream.session import run_dir
from tripstream.sources import write_table


def taken(ride_id, start, end, **kw):
    return [ride(ride_id, True, minutes(start), **kw), ride(ride_id, False, minutes(end), **kw)]


def test_trip_table_keeps_incomplete_rides(spark):
    rides = rides_df(spark, [*taken(1, 0, 5), ride(2, False, minutes(9), driver=7), ride(3, True, None)])
    fares = fares_df(spark, [fare(1, 9, minutes(0), 2), fare(1, 9, minutes(0), 4, arrived=minutes(50)), fare(4, 8, minutes(1), 3)])
    rows = {r.ride_id: r for r in trips.trip_table(rides, fares).collect()}
    assert sorted(rows) == [1, 2, 4]  # ride 3 has no usable event
    assert (rows[1].driver_id, rows[1].start_time, rows[1].end_time, rows[1].tip) == (1, minutes(0), minutes(5), 4.0)
    assert (rows[2].driver_id, rows[2].start_time, rows[2].end_time, rows[2].tip) == (7, None, minutes(9), None)
    assert (rows[4].driver_id, rows[4].start_time, rows[4].tip) == (8, None, 3.0)


def test_empty_runs_follow_a_taxi_over_buckets(spark):
    rng = random.Random(3)
    times = {i: (start := rng.randint(0, 300), start + rng.randint(-5, 40), rng.randint(1, 3)) for i in range(60)}
    rides = rides_df(spark, [row for i, (start, end, taxi) in times.items() for row in taken(i, start, end, driver=taxi)])
    want = set()
    for taxi in (1, 2, 3):
        own = sorted((start, i, end) for i, (start, end, driver) in times.items() if driver == taxi)
        want |= {(a[1], b[1], (b[0] - a[2]) * 60_000) for a, b in zip(own, own[1:])}
    for width in (600, 86_400):
        got = trips.empty_runs(rides, bucket_seconds=width).collect()
        assert {(r.ride_id, r.next_ride_id, r.idle_ms) for r in got} == want
        assert len(got) == len(want) and all(r.empty_km == 0 for r in got)


def test_fleet_load_counts_rides_at_one_instant(spark):
    # One ride ends when the next starts; the third goes on into the next hour, the fourth takes no time.
    rows = [*taken(1, 0, 10), *taken(2, 10, 20), *taken(3, 15, 75), *taken(4, 5, 5), ride(5, True, minutes(1))]
    got = sorted(tuple(r) for r in trips.fleet_load(rides_df(spark, rows)).collect())
    assert got == [(minutes(60), 2, 65.0), (minutes(120), 1, 15.0)]


def test_waiting_rows_match_sequential_slots(spark):
    rng, starts, fares, want = random.Random(5), [], [], {}
    for ride_id in range(40):
        slot = None
        for at in range(rng.randint(1, 6)):
            side = rng.choice(["ride", "fare"])
            if side == "ride":
                starts.append(ride(ride_id, True, minutes(at)))
            else:
                fares.append(fare(ride_id, 1, minutes(at), 1))
            slot = None if slot and slot[0] != side else (side, minutes(at))
        if slot:
            want[ride_id] = slot
    got = joins.waiting_rows(rides_df(spark, starts), fares_df(spark, fares)).collect()
    assert {r.ride_id: (r.side, r.event_time or r.fare_start_time) for r in got} == want
    assert len(got) == len(want)


def test_travel_time_beats_the_median(spark):
    rows = jobs.travel_time_job(spark, data_dir("sf0.01")).toPandas()
    finished = rows[rows["actual_minutes"] > 0]
    assert len(finished) and rows["predicted_minutes"].gt(0).all() and rows["ride_id"].is_unique
    usual = finished["actual_minutes"].median()
    error = (finished["predicted_minutes"] - finished["actual_minutes"]).abs().mean()
    assert error <= 0.7 * (finished["actual_minutes"] - usual).abs().mean()


def test_travel_time_without_coordinates_or_history(spark):
    nan = float("nan")
    odd = rides_df(spark, [ride(1, True, minutes(0), start=(None, 40.7)), ride(2, True, minutes(0), end=(nan, nan)),
                           ride(3, True, minutes(0), end=(IN[0] + 0.1, IN[1]))])
    pairs = travel_time.ride_pairs(odd)
    nothing = travel_time.predict(pairs, travel_time.learn(odd)).select("predicted_minutes").collect()
    assert [r[0] for r in nothing] == [travel_time.DEFAULT_MINUTES] * 3
    known = travel_time.learn(rides_df(spark, taken(9, 0, 8)))
    assert [r[0] for r in travel_time.predict(pairs, known).select("predicted_minutes").collect()] == [8.0] * 3


def test_tables_are_never_replaced(spark):
    path = run_dir(spark, "kept")
    write_table(spark.range(3), path)
    with pytest.raises(AnalysisException):
        write_table(spark.range(1), path)
    assert spark.read.parquet(path).agg(F.count("*")).first()[0] == 3
