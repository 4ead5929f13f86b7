"""One small made-up input for each rule that a larger comparison could miss: exact limits, nulls and ties."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tests.helpers import IN, OUT, fare, fares_df, keyed_df, minutes, ride, rides_df
from tripstream.operators import cells, rides as ride_operators, text_ops, windows
from tripstream.plans import feeds, reports

NEAR = (-73.98, 40.76)
CELL = 39 + 250 * 199  # column and row of IN, counted from the north-west corner


@pytest.fixture
def folder(spark, tmp_path):
    def store(name, frame):
        frame.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return store


def after(milliseconds):
    return dt.datetime(2020, 1, 1) + dt.timedelta(milliseconds=milliseconds)


def test_fares_without_start_time_are_set_aside(spark, folder):
    rows = [fare(1, 1, minutes(0), 1), fare(2, 1, None, 1, arrived=minutes(1)), fare(3, 1, minutes(72 * 60), 1),
            fare(4, 1, minutes(72 * 60) - dt.timedelta(microseconds=1), 1)]
    path = folder("fare_events", fares_df(spark, rows))
    assert sorted(row["ride_id"] for row in feeds.scan_fares(spark, path).collect()) == [1, 3, 4]
    assert sorted(row["ride_id"] for row in feeds.scan_fares_bounded(spark, path).collect()) == [1, 4]


def test_starts_keep_rows_without_time(spark, folder):
    path = folder("ride_events", rides_df(spark, [ride(1, True, minutes(0)), ride(1, False, minutes(1)), ride(2, True, None, arrived=minutes(2))]))
    assert sorted(row["ride_id"] for row in reports.ride_starts(spark, path).collect()) == [1, 2]


def test_prefix_is_compared_exactly(spark):
    lines = spark.createDataFrame([("Drop",), ("drop",), (" Drop",), ("D",), ("",), (None,)], "line string")
    assert [row["line"] for row in text_ops.filter_by_prefix(lines, "D").collect()] == ["Drop", "D"]


def test_pickups_are_counted_at_the_cell_centre(spark):
    rows = [ride(i, True, minutes(0)) for i in (1, 2, 2)] + [ride(3, False, minutes(0)), ride(4, True, minutes(0), end=OUT)]
    (found,) = cells.pickup_cell_centers(rides_df(spark, rows)).collect()
    assert (found["start_cell"], found["pickups"]) == (CELL, 2)
    assert math.isclose(found["center_lon"], -73.9947, abs_tol=1e-5) and math.isclose(found["center_lat"], 40.750625, abs_tol=1e-5)


@pytest.mark.parametrize("corrected", [False, True])
def test_distance_formula(spark, corrected):
    frame = rides_df(spark, [ride(1, True, minutes(0), end=NEAR), ride(2, True, minutes(0))])
    found = {row["ride_id"]: row["distance_km"] for row in ride_operators.trip_distance(frame, corrected).collect()}
    angle = math.radians(NEAR[1]) if corrected else NEAR[1]
    expected = 110.25 * math.hypot(NEAR[1] - IN[1], (NEAR[0] - IN[0]) * math.cos(angle))
    assert math.isclose(found[1], expected, rel_tol=1e-3) and found[2] == 0


def test_an_event_is_where_its_kind_happened(spark):
    rows = [ride(1, True, minutes(0), end=OUT), ride(2, False, minutes(0), end=OUT), ride(3, False, minutes(0), start=OUT)]
    found = ride_operators.rides_near_point(rides_df(spark, rows), *IN, radius_km=0.01).collect()
    assert sorted(row["ride_id"] for row in found) == [1, 3]


def test_minutes_are_whole_and_from_finished_rides(spark):
    rows = [row for i, seconds in enumerate([119.999, 120, 0, -1]) for row in (ride(i, True, minutes(0)), ride(i, False, minutes(seconds / 60)))]
    found = cells.minutes_by_start_cell(rides_df(spark, [*rows, ride(9, True, minutes(0))])).collect()
    assert {(row["ride_id"], row["start_cell"], row["minutes"]) for row in found} == {(0, CELL, 1), (1, CELL, 2), (2, CELL, 0)}


def test_a_window_starts_with_its_first_instant(spark):
    events = keyed_df(spark, [(1, "a", after(4_999), 1, after(0)), (2, "a", after(5_000), None, after(0)), (3, "A", after(5_001), 5, after(0)),
                              (4, None, after(9_999), 7, after(0))])
    by_key = {(row["key"], row["window_start"], row["n"], row["total"]) for row in windows.tumbling_by_key(events, "key", "ts", "5 seconds", "value").collect()}
    assert by_key == {("a", after(0), 1, 1), ("a", after(5000), 1, None), ("A", after(5000), 1, 5), (None, after(5000), 1, 7)}
    whole = {(row["window_end"], row["n"], row["keys"], row["total"]) for row in windows.tumbling_global(events, "key", "ts", "5 seconds", "value").collect()}
    assert whole == {(after(5000), 1, 1, 1), (after(10_000), 3, 2, 12)}


def test_running_best_over_ranges_of_drivers(spark):
    totals = spark.createDataFrame([(after(0), driver, float(tips)) for driver, tips in [(1, 3), (2, 5), (11, 5), (12, 4), (25, 9)]],
                                   "window_end timestamp, driver_id long, tips double")
    found = {row["driver_id"]: (row["best_driver_id"], row["best_tips"]) for row in windows.running_best(totals, width=10).collect()}
    assert found == {1: (1, 3), 2: (2, 5), 11: (2, 5), 12: (2, 5), 25: (25, 9)}
