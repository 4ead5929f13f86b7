"""Builders for small hand-made ride, fare and keyed-event tables."""

from __future__ import annotations

import datetime as dt

from tripstream.schemas import FARE_EVENTS, KEYED_EVENTS, RIDE_EVENTS

T0 = dt.datetime(2020, 1, 1, 12, 0, 0)
IN = (-73.9947, 40.750626)
OUT = (0.0, 90.0)


def minutes(m: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=m)


def ride(ride_id, is_start, t, start=IN, end=IN, driver=1, arrived=None, passengers=1):
    return (ride_id, is_start, t, start[0], start[1], end[0], end[1], passengers, driver, driver,
            arrived if arrived is not None else t)


def rides_df(spark, rows):
    return spark.createDataFrame(rows, RIDE_EVENTS)


def fare(ride_id, driver, t, tip, arrived=None, total=None, payment="CARD"):
    return (ride_id, driver, driver, t, payment, float(tip), 0.0, float(total if total is not None else tip),
            arrived if arrived is not None else t)


def fares_df(spark, rows):
    return spark.createDataFrame(rows, FARE_EVENTS)


def keyed_df(spark, rows):
    return spark.createDataFrame(rows, KEYED_EVENTS)
