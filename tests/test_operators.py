"""Operators against brute-force versions and hand-worked edge cases."""

from __future__ import annotations

import datetime as dt
import random
from pyspark.sql import types as T

from tests.helpers import IN, T0, fare, fares_df, keyed_df, minutes, ride, rides_df
from tripstream.functions import geo
from tripstream.operators import cells, joins, sessions, text_ops, watermarks

EPOCH = dt.datetime(2026, 3, 2)


def _at(ms: int) -> dt.datetime:
    return EPOCH + dt.timedelta(milliseconds=ms)


def test_route_cells_examples(spark):
    cases = {
        ((0, 0), (2, 1)): [0, 1, 251, 252],
        ((0, 0), (1, 1)): [0, 251],
        ((0, 1), (1, 0)): [1, 250],
        ((0, 0), (0, 2)): [0, 250, 500],
        ((0, 0), (2, 0)): [0, 1, 2],
        ((3, 0), (3, 0)): [3],
    }
    rows = [(i, a[0], a[1], b[0], b[1]) for i, (a, b) in enumerate(cases)]
    df = spark.createDataFrame(rows, "ride_id long, x1 long, y1 long, x2 long, y2 long")
    got = {}
    for r in cells.route_cells(df).collect():
        got.setdefault(r.ride_id, []).append(r.cell)
    for i, want in enumerate(cases.values()):
        assert sorted(got[i]) == want


def test_heading_of_a_ride_that_does_not_move(spark):
    df = rides_df(spark, [ride(1, True, T0, IN, IN)])
    legacy = df.select(geo.heading("start_lon", "start_lat", "end_lon", "end_lat").alias("h")).first().h
    compass = df.select(geo.heading("start_lon", "start_lat", "end_lon", "end_lat", corrected=True).alias("h")).first().h
    assert (legacy, compass) == (359, 359)


def test_compass_heading_points(spark):
    # East, south, west and north of a start point inside the city; the
    # formula's offset of 179 puts east at 359, i.e. one degree below 360.
    start = (-73.9, 40.7)
    ends = {360: (-73.8, 40.7), 90: (-73.9, 40.6), 180: (-74.0, 40.7), 270: (-73.9, 40.8)}
    rows = [ride(i, True, T0, start, end) for i, end in enumerate(ends.values())]
    df = rides_df(spark, rows).select(
        "ride_id", geo.heading("start_lon", "start_lat", "end_lon", "end_lat", corrected=True).alias("h")
    )
    got = {r.ride_id: r.h for r in df.collect()}
    for i, want in enumerate(ends):
        assert abs(got[i] - want) <= 1


def test_parse_ints_strict(spark):
    lines = spark.createDataFrame(
        [(1, "+7"), (2, " 12 "), (3, "1.5"), (4, "DROP"), (5, "2147483648"), (6, "0042"), (7, "-2147483648"), (8, None), (9, "12\n")],
        "line_id long, line string",
    )
    got = {r.line_id: r.value for r in text_ops.parse_ints(lines).collect()}
    assert got == {1: 7, 2: None, 3: None, 4: None, 5: None, 6: 42, 7: -2147483648, 8: None, 9: None}


def test_split_tokens_drops_trailing_empties(spark):
    lines = spark.createDataFrame([(1, "a,,b,,"), (2, ",,,"), (3, ""), (4, ",x"), (5, None)], "line_id long, line string")
    got = [(r.line_id, r.pos, r.token) for r in text_ops.split_tokens(lines).orderBy("line_id", "pos").collect()]
    assert got == [(1, 1, "a"), (1, 2, ""), (1, 3, "b"), (3, 1, ""), (4, 1, ""), (4, 2, "x")]


def test_length_counts_code_points(spark):
    # An emoji is one code point; a three-letter word is not longer than three.
    lines = spark.createDataFrame([(1, "ab\U0001F600"), (2, "abc\U0001F600"), (3, "abc")], "line_id long, line string")
    assert [r.line_id for r in text_ops.filter_by_length(lines).collect()] == [2]


def _slot_pairs_brute(events):
    """Sequential two-slot pairing: events are (ride_id, arrived, side, payload) in arrival order."""
    slots, out = {}, []
    for ride_id, _, side, payload in events:
        stored = slots.get(ride_id)
        if stored is not None and stored[0] != side:
            out.append((ride_id, payload if side == 0 else stored[1], stored[1] if side == 0 else payload))
            slots[ride_id] = None
        else:
            slots[ride_id] = (side, payload)
    return sorted(out)


def test_consuming_pairs_match_sequential_slots(spark):
    rng = random.Random(7)
    events = []
    for ride_id in range(40):
        for k in range(rng.randint(1, 6)):
            events.append((ride_id, rng.randint(0, 20), rng.randint(0, 1), ride_id * 100 + k))
    events.sort(key=lambda e: (e[0], e[1], e[2], e[3]))
    rides = rides_df(spark, [ride(e[0], True, _at(e[3]), arrived=_at(e[1] * 1000)) for e in events if e[2] == 0])
    fares = fares_df(spark, [fare(e[0], 1, _at(e[3]), 0, arrived=_at(e[1] * 1000)) for e in events if e[2] == 1])
    got = sorted(
        (r.ride_id, int((r.event_time - EPOCH).total_seconds() * 1000), int((r.fare_start_time - EPOCH).total_seconds() * 1000))
        for r in joins.consuming_pairs(rides, fares).collect()
    )
    # Ties in arrival put STARTs first, then by payload: the same order as the sort above.
    assert got == _slot_pairs_brute(events)


def test_consuming_pairs_example(spark):
    rides = rides_df(spark, [ride(1, True, _at(1), arrived=_at(10)), ride(1, True, _at(2), arrived=_at(20))])
    fares = fares_df(spark, [fare(1, 1, _at(3), 1, arrived=_at(30)), fare(1, 1, _at(4), 2, arrived=_at(40))])
    pairs, leftover = joins.consuming_pairs(rides, fares, with_leftover=True)
    got = [(r.event_time, r.fare_start_time) for r in pairs.collect()]
    assert got == [(_at(2), _at(3))]
    assert [(r.slot, r.fare.start_time) for r in leftover.collect()] == [("fare", _at(4))]


def test_sessions_gap_is_inclusive(spark):
    events = keyed_df(spark, [(1, "a", _at(0), 1, _at(0)), (2, "a", _at(100), 1, _at(100)), (3, "a", _at(201), 1, _at(201))])
    got = sorted((r.session_start, r.n) for r in sessions.session_summary(events, ["key"], "ts", 0.1).collect())
    assert got == [(_at(0), 2), (_at(201), 1)]


def test_sessions_across_buckets_match_brute_force(spark):
    rng = random.Random(11)
    rows = [(i, rng.choice(["a", "b", "c"]), _at(rng.randint(0, 5_000) * 7), 0, _at(0)) for i in range(400)]
    events = keyed_df(spark, rows)
    got = sorted((r.key, r.session_start, r.session_end, r.n) for r in
                 sessions.session_summary(events, ["key"], "ts", 0.1, bucket_seconds=0.5).collect())
    want = []
    for key in "abc":
        times = sorted(t for _, k, t, _, _ in rows if k == key)
        start = prev = times[0]
        n = 0
        for t in times:
            if (t - prev) > dt.timedelta(milliseconds=100):
                want.append((key, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        want.append((key, start, prev, n))
    assert got == sorted(want)


def test_blocklist_is_permanent_and_not_retroactive(spark):
    words = spark.createDataFrame(
        [(1, "DROP", _at(1), _at(1)), (2, "DROP", _at(3), _at(3)), (3, "drop", _at(3), _at(3)), (4, None, _at(3), _at(3)),
         (5, "IGNORE", _at(0), _at(0))],
        "word_id long, word string, ts timestamp, arrived_at timestamp",
    )
    blocks = spark.createDataFrame([("DROP", _at(2)), ("IGNORE", None)], "word string, blocked_at timestamp")
    assert sorted(r.word_id for r in joins.blocklist_filter(words, blocks).collect()) == [1, 3, 4]


def test_late_fare_goes_to_side_output_only(spark):
    # The fare at minute 10 arrives after one at minute 20: it is late although its hour is open.
    f = fares_df(spark, [
        fare(1, 1, minutes(20), 1, arrived=minutes(21)),
        fare(2, 1, minutes(10), 2, arrived=minutes(22)),
        fare(3, 2, minutes(30), 4, arrived=minutes(31)),
    ])
    assert [r.ride_id for r in watermarks.late_fares(f).collect()] == [2]
    on_time = {(r.driver_id, r.tips) for r in watermarks.hourly_tips_on_time(f).collect()}
    assert on_time == {(1, 1.0), (2, 4.0)}
    in_order = {(r.driver_id, r.tips, r.fares) for r in watermarks.windowed_tips_in_order(f).collect()}
    assert in_order == {(1, 3.0, 2), (2, 4.0, 1)}


def test_watermark_stamps_rows_arriving_together(spark):
    events = keyed_df(spark, [
        (1, "a", _at(50_000), 1, _at(0)),
        (2, "a", _at(10_000), 1, _at(0)),
        (3, "a", _at(30_000), 1, _at(1)),
        (4, "a", _at(29_000), 1, _at(2)),
    ])
    got = {r.event_id: (r.watermark, r.is_late) for r in watermarks.stamped_keyed_events(events, 20.0).collect()}
    assert got[1] == (None, False) and got[2] == (None, False)
    assert got[3] == (_at(30_000), True)
    assert got[4] == (_at(30_000), True)


def test_schema_types_are_declared(spark):
    assert isinstance(rides_df(spark, [ride(1, True, T0)]).schema["passenger_cnt"].dataType, T.ShortType)
