"""The labs' own scenarios: geofence, enrichment join, hourly tips and long-ride alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import IN, OUT, T0, fare, fares_df, minutes, ride, rides_df
from tripstream.operators import cells, joins, rides as ride_ops, windows
from tripstream.operators.dedup import latest_fares


def _ids(df, col="ride_id"):
    return sorted(r[0] for r in df.select(col).collect())


def test_geofence_truth_table(spark):
    rows = [
        ride(1, True, T0, IN, IN),
        ride(2, True, T0, OUT, IN),
        ride(3, True, T0, IN, OUT),
        ride(4, True, T0, OUT, OUT),
    ]
    assert _ids(cells.in_city(rides_df(spark, rows))) == [1]


def test_geofence_edges_nan_and_null(spark):
    rows = [
        ride(1, True, T0, (-73.7, 40.75), IN),
        ride(2, True, T0, (-74.05, 40.75), IN),
        ride(3, True, T0, (float("nan"), 40.75), IN),
        ride(4, True, T0, (None, 40.75), IN),
        ride(5, True, T0, (-73.9, 40.5), IN),
        ride(6, True, T0, (-73.9, 41.0), IN),
    ]
    assert _ids(cells.in_city(rides_df(spark, rows))) == [5, 6]


def test_grid_cell_example(spark):
    df = cells.with_cells(rides_df(spark, [ride(1, True, T0, IN, IN)]))
    row = df.first()
    assert (row.start_cell, row.end_cell) == (49789, 49789)


def test_join_either_arrival_order(spark):
    for ride_first in (True, False):
        r = rides_df(spark, [ride(1, True, T0, arrived=T0 + dt.timedelta(seconds=0 if ride_first else 5))])
        f = fares_df(spark, [fare(1, 1, T0, 3, arrived=T0 + dt.timedelta(seconds=5 if ride_first else 0))])
        assert _ids(joins.rides_with_fares(r, f)) == [1]


def test_join_four_shuffled_pairs(spark):
    r = rides_df(spark, [ride(i, True, T0, driver=i) for i in (1, 4, 3, 2)])
    f = fares_df(spark, [fare(i, i, T0, 0) for i in (2, 4, 1, 3)])
    out = joins.rides_with_fares(r, f)
    assert _ids(out) == [1, 2, 3, 4]
    assert all(row.driver_id == row.fare_driver_id for row in out.collect())


def _top(spark, rows):
    f = fares_df(spark, [fare(i, d, minutes(m), tip) for i, (d, m, tip) in enumerate(rows)])
    top = windows.top_per_window(windows.hourly_tips(latest_fares(f)))
    return sorted(((r.window_end - T0).total_seconds() / 60, r.driver_id, r.tips) for r in top.collect())


def test_hourly_top_one_fare(spark):
    assert _top(spark, [(1, 0, 1)]) == [(60, 1, 1.0)]


def test_hourly_top_two_hours(spark):
    assert _top(spark, [(1, 0, 1), (1, 15, 5), (1, 90, 10)]) == [(60, 1, 6.0), (120, 1, 10.0)]


def test_hourly_top_many_drivers(spark):
    rows = [(1, 0, 1), (1, 15, 5), (1, 90, 10), (2, 90, 20), (3, 70, 0), (4, 70, 0), (4, 80, 1), (5, 100, 10)]
    assert _top(spark, rows) == [(60, 1, 6.0), (120, 2, 20.0)]


def test_hourly_fare_on_the_hour_and_ties(spark):
    # A fare exactly at 13:00 belongs to the 13:00-14:00 hour; drivers 2 and 3 tie there.
    assert _top(spark, [(2, 60, 5), (3, 75, 5)]) == [(120, 2, 5.0)]


def _alerts(spark, rows):
    return _ids(ride_ops.long_ride_alerts(rides_df(spark, rows)))


def test_long_rides_short_ride_either_order(spark):
    assert _alerts(spark, [ride(1, True, minutes(0)), ride(1, False, minutes(1))]) == []
    assert _alerts(spark, [ride(1, False, minutes(1), arrived=minutes(0)), ride(1, True, minutes(0), arrived=minutes(2))]) == []


def test_long_rides_long_ride_either_order(spark):
    assert _alerts(spark, [ride(1, True, minutes(0)), ride(1, False, minutes(180))]) == [1]
    assert _alerts(spark, [ride(1, False, minutes(180), arrived=minutes(0)), ride(1, True, minutes(0), arrived=minutes(1))]) == [1]


def test_long_rides_open_ride_alerts_at_end_of_input(spark):
    assert _alerts(spark, [ride(1, True, minutes(0)), ride(2, True, minutes(180))]) == [1, 2]


def test_long_rides_mixed(spark):
    rows = [
        ride(1, True, minutes(0)),
        ride(2, True, minutes(0)),
        ride(3, True, minutes(1)),
        ride(4, True, minutes(60)),
        ride(4, False, minutes(120)),
        ride(2, False, minutes(0)),
        ride(3, False, minutes(180)),
    ]
    assert _alerts(spark, rows) == [1, 3]


def test_long_rides_boundaries(spark):
    two_hours = dt.timedelta(hours=2)
    rows = [
        ride(1, True, T0), ride(1, False, T0 + two_hours),
        ride(2, True, T0), ride(2, False, T0 + two_hours + dt.timedelta(milliseconds=1)),
        ride(3, False, T0),
    ]
    assert _alerts(spark, rows) == [2]


def test_latest_correction_wins(spark):
    # A corrected START re-sent later replaces the first one.
    rows = [
        ride(1, True, minutes(0), arrived=minutes(0)),
        ride(1, True, minutes(30), arrived=minutes(5)),
        ride(1, False, minutes(140), arrived=minutes(140)),
    ]
    assert _alerts(spark, rows) == []
    done = ride_ops.completed_rides(rides_df(spark, rows)).first()
    assert done.start_time == minutes(30)
    assert done.duration_ms == 110 * 60 * 1000


def test_payment_type_normalised(spark):
    f = fares_df(spark, [fare(1, 1, T0, 1, payment=" card"), fare(2, 1, T0, 2, payment="CARD "), fare(3, 1, T0, 3, payment=None)])
    out = windows.hourly_tips_by_payment_type(f).orderBy(F.col("payment_type").asc_nulls_first()).collect()
    assert [(r.payment_type, r.fares, r.tips) for r in out] == [(None, 1, 3.0), ("CARD", 2, 3.0)]
