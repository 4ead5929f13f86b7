"""Drivers' pay, demand forecast and ride pooling, on hand-made and stored feeds."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.helpers import OUT, T0, fare, fares_df, minutes, ride, rides_df
from tripstream.operators import demand, payouts
from tripstream.session import run_dir
from tripstream.sources.ledger import Ledger

DAY = 24 * 60
FIRST = T0.date()


def settled(spark, fares, *days):
    """Settle ``fares`` in one run for each of ``days`` (days after the first)."""
    book = Ledger(spark, run_dir(spark, "payouts"), payouts.PAYOUTS)
    for day in days:
        through = FIRST + dt.timedelta(days=day)
        book.close(payouts.settle(fares, book.read(), book.last_day(), through), through)
    return sorted(((r.driver_id, (r.day - FIRST).days, r.payout, r.adjustment, r.balance) for r in book.read().collect()))


def test_corrections_are_settled_on_the_day_they_arrive(spark):
    rows = [
        fare(1, 7, minutes(0), 1, total=10), fare(1, 7, minutes(0), 1, total=10),  # a repeat
        fare(1, 7, minutes(0), 1, total=12, arrived=minutes(DAY)),  # two dearer a day later
        fare(1, 8, minutes(0), 1, total=12, arrived=minutes(3 * DAY)),  # it was another driver's ride
        fare(2, 7, minutes(0), 1, total=-4, arrived=minutes(3 * DAY)),  # a refund
        fare(3, 9, None, 1, total=5, arrived=minutes(1)),
    ]
    want = [(7, 0, 10.0, 0.0, 10.0), (7, 1, 2.0, 2.0, 12.0), (7, 3, -16.0, -12.0, -4.0),
            (8, 3, 12.0, 12.0, 12.0), (9, 0, 5.0, 0.0, 5.0)]
    fares = fares_df(spark, rows)
    assert settled(spark, fares, 3) == want
    assert settled(spark, fares, 0, 1, 2, 3) == want


def test_forecast_of_a_steady_hour(spark):
    # Two pickups at noon on each of ten days; a zone that nobody knew yet appears on the last one.
    known = [ride(10 * day + i, True, minutes(day * DAY)) for day in range(10) for i in (0, 1)]
    fresh = ride(999, True, minutes(9 * DAY), start=(-73.8, 40.6))
    counts = demand.pickups(rides_df(spark, [*known, fresh, ride(998, True, minutes(0), start=OUT), ride(997, True, None)]))
    last = counts.agg(F.max("hour")).first()[0] // 24
    until = last * 24
    rows = demand.forecast(counts, demand.learn(counts, until), until, until + 24).collect()
    assert len(rows) == 48 and sum(r.pickups for r in rows) == 3
    assert [round(r.predicted, 6) for r in rows if r.predicted] == [2.0]
    nothing = demand.forecast(counts, demand.learn(counts, 0), until, until + 24).collect()
    assert len(nothing) == 48 and not any(r.predicted for r in nothing)


def greedy_partners(rides):
    """Every pair, in order, by plain loops."""
    def km(lon1, lat1, lon2, lat2):
        lon1, lat1, lon2, lat2 = map(np.float32, (lon1, lat1, lon2, lat2))
        a, b = float(lat1 - lat2), float(lon1 - lon2) * math.cos(float(lat2))
        return 110.25 * math.sqrt(a * a + b * b)

    pairs = []
    for one in rides:
        for two in rides:
            if (one[2], one[0]) < (two[2], two[0]) and two[2] - one[2] <= dt.timedelta(minutes=10):
                if km(*one[3:5], *two[3:5]) <= 1 and km(*one[5:7], *two[5:7]) <= 1:
                    pairs.append((two[2] - one[2], *sorted((one[0], two[0]))))
    partner = {}
    for _, low, high in sorted(pairs):
        if low not in partner and high not in partner:
            partner |= {low: high, high: low}
    return {row[0]: partner.get(row[0]) for row in rides}
