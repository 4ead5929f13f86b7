"""Streaming jobs that keep state, against row-by-row calculations on made-up feeds cut into few and many slices."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from tests.helpers import fare, fares_df, minutes, ride, rides_df
from tripstream.operators.watermarks import late_fares
from tripstream.schemas import BLOCK_WORDS, WORD_EVENTS
from tripstream.session import names_in, shared_dir
from tripstream.streaming import jobs

DAY = 24 * 60


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    """Rides and fares in arrival order, with repeats, missing and early ENDs, null times and many equal arrivals."""
    rng, folder = random.Random(8), str(tmp_path_factory.mktemp("feeds"))
    rides, fares = [], []
    for i in range(150):
        start = rng.randint(0, 3 * DAY)
        rides.append(ride(i, True, minutes(start), arrived=minutes(start + rng.choice([0, 0, 1, 200]))))
        if rng.random() < 0.8:
            end = start + rng.choice([-1, 5, 50, 120, 121, 400])
            rides.append(ride(i, False, minutes(end), arrived=minutes(end + rng.choice([0, 0, 1, 150]))))
        if rng.random() < 0.2:
            rides.append(ride(i, True, minutes(start), arrived=minutes(start + rng.randint(300, 2000))))
        if rng.random() < 0.1:
            rides.append(ride(i, True, None, arrived=minutes(start)))
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            fares.append(fare(i, 1, minutes(start), rng.randint(0, 9), arrived=minutes(start + rng.choice([0, 1, 30, 1000]))))
    words = [(i, rng.choice(["a", "A", "a ", "b", "", None]), minutes(0), minutes(rng.randint(0, 40))) for i in range(300)]
    blocks = [("a", minutes(20)), ("a", minutes(10)), ("", None), ("", minutes(30)), ("b", minutes(40)), ("a ", minutes(41))]
    rides_df(spark, rides).write.parquet(f"{folder}/ride_events.parquet")
    fares_df(spark, fares).write.parquet(f"{folder}/fare_events.parquet")
    spark.createDataFrame(words, WORD_EVENTS).write.parquet(f"{folder}/word_events.parquet")
    spark.createDataFrame(blocks, BLOCK_WORDS).write.parquet(f"{folder}/block_words.parquet")
    return folder, rides, fares, words, blocks


def expected_alerts(rides):
    """Each ride's first START and END, and the watermark when the END came."""
    timed = [(row[-1], row[2], row[0], row[1]) for row in rides if row[2] is not None]
    limit, found = dt.timedelta(hours=2), {}
    for ride_id in {row[2] for row in timed}:
        starts = [row[:2] for row in timed if row[2] == ride_id and row[3]]
        ends = [row[:2] for row in timed if row[2] == ride_id and not row[3]]
        if not starts:
            continue
        came, start = min(starts)
        if not ends:
            found[ride_id] = (start + limit, "timer")
            continue
        arrived, end = min(ends)
        before = [row[1] for row in timed if row[0] < arrived]
        if arrived > came and before and max(before) - dt.timedelta(minutes=1) >= start + limit:
            found[ride_id] = (start + limit, "timer")
        elif end - start > limit:
            found[ride_id] = (end, "long")
    return found


@pytest.mark.parametrize("slices", [1, 4, 12])
def test_alerts_equal_a_row_by_row_calculation(spark, feeds, slices):
    folder, rides, *_ = feeds
    rows = jobs.long_ride_alerts_eager(spark, folder, slices).collect()
    assert {row["ride_id"]: (row["alerted_at"], row["reason"]) for row in rows} == expected_alerts(rides)
    assert len(rows) == len({row["ride_id"] for row in rows}) and {row["reason"] for row in rows} == {"long", "timer"}


def test_end_of_input_is_judged_with_the_last_slice(spark, feeds):
    runs = f"{shared_dir(spark)}/tripstream/long_ride_alerts_eager"
    before = set(names_in(spark, runs))
    jobs.long_ride_alerts_eager(spark, feeds[0], 2)
    (run,) = set(names_in(spark, runs)) - before
    assert len(names_in(spark, f"{runs}/{run}/job/alerts")) == 2
    assert set(spark.read.parquet(f"{runs}/{run}/landing").columns) == {"ride_id", "is_start", "event_time", "arrived_at"}


def run_slots(rides, fares, stop=None):
    """Pairs of a run with one slot a side, and what is in the slots at ``stop``."""
    events = [(row[-1], 0, row[0], row[2]) for row in rides if row[1]] + [(row[-1], 1, row[0], row[5]) for row in fares]
    slots, pairs, waiting, matched = defaultdict(dict), [], None, {}
    for arrived, side, ride_id, value in sorted(events, key=lambda e: (e[0], e[1], e[2], e[3] is not None, e[3] or 0)):
        if waiting is None and stop and arrived >= stop:
            waiting = {(key, at, own[at][0]) for key, own in slots.items() for at in own}
        own = slots[ride_id]
        if 1 - side in own:
            before, other = own.pop(1 - side)
            pairs.append((ride_id, value, other) if side == 0 else (ride_id, other, value))
            matched[ride_id, 1 - side, before] = arrived
        else:
            own[side] = (arrived, value)
    return pairs, waiting, matched


@pytest.mark.parametrize("slices", [1, 5])
def test_live_pairs_equal_an_unbroken_run(spark, feeds, slices):
    folder, rides, fares, *_ = feeds
    found = jobs.rides_with_fares_consuming_stream(spark, folder, slices).select("ride_id", "event_time", "fare_tip").collect()
    assert sorted(map(tuple, found), key=str) == sorted(run_slots(rides, fares)[0], key=str)


def test_waiting_rows_are_listed_and_followed(spark, feeds):
    folder, rides, fares, *_ = feeds
    last = max(row[-1] for row in fares)
    stop = dt.datetime(last.year, last.month, last.day, 18) - dt.timedelta(days=1)
    _, waiting, matched = run_slots(rides, fares, stop)
    found = {tuple(row) for row in jobs.enrichment_state_job(spark, folder).collect()}
    assert found == {(ride_id, ["ride", "fare"][side], since, matched.get((ride_id, side, since))) for ride_id, side, since in waiting}
    assert any(row[3] for row in found) and any(row[3] is None for row in found)


@pytest.mark.parametrize("slices", [1, 6])
def test_live_blocks_hold_for_later_words_only(spark, feeds, slices):
    folder, _, _, words, blocks = feeds
    passing = [row for row in words if not any(word == row[1] and (at is None or at <= row[3]) for word, at in blocks)]
    assert sorted(map(tuple, jobs.live_blocklist_job(spark, folder, slices).collect())) == sorted(passing)


def test_saved_state_names_rides_without_fare(spark, tmp_path):
    base = str(tmp_path)
    rides_df(spark, [ride(i, True, minutes(i)) for i in range(4)]).write.parquet(f"{base}/rides")
    fares_df(spark, [fare(i, 1, minutes(i), 1, arrived=minutes(9)) for i in (0, 2, 7)]).write.parquet(f"{base}/fares")
    query = jobs.start_enrichment(spark, base)
    query.processAllAvailable()
    query.stop()
    assert {tuple(row) for row in jobs.waiting_in_checkpoint(spark, base).collect()} == {
        (1, "ride", minutes(1)), (3, "ride", minutes(3)), (7, "fare", minutes(9))}


def test_late_fares_with_one_arrival_time_for_all(spark):
    rows = [fare(i, 1, minutes(i), 1, arrived=minutes(100)) for i in range(50)]
    assert late_fares(fares_df(spark, rows)).count() == 0
    assert late_fares(fares_df(spark, [*rows, fare(99, 1, minutes(3), 1, arrived=minutes(101))])).select("ride_id").first()[0] == 99
