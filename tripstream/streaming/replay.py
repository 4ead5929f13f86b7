"""Replay a stored feed into a landing folder in arrival order.

The feed is cut into ``slices`` equal ranges of arrival time (rows with the
same arrival instant always land together).  After each slice is written,
every streaming query is driven until it has consumed all available input,
so each slice becomes (at least) one micro-batch and batches follow arrival
order.  A live deployment points the same queries at a landing folder that
an ingest process fills; nothing in the queries depends on the replay.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripstream.functions.time import micros


@dataclass
class Feed:
    """A stored feed to replay into ``landing`` by its ``arrival`` column."""

    df: DataFrame
    landing: str
    arrival: str = "arrived_at"


def arrival_bounds(feeds: Sequence[Feed], slices: int) -> list[int]:
    """Common slice boundaries over the arrival range of all feeds, as microseconds since 1970.

    Whole numbers stay the same instants in every time zone.
    """
    lows, highs = [], []
    for feed in feeds:
        lo, hi = feed.df.agg(F.min(micros(feed.arrival)), F.max(micros(feed.arrival))).first()
        if lo is not None:
            lows.append(lo)
            highs.append(hi)
    if not lows:
        return []
    lo, hi = min(lows), max(highs)
    return [lo + (hi - lo) * i // slices for i in range(1, slices)]


def in_slice(arrival: str, bounds: list[int], index: int) -> Column:
    """The row arrived within slice ``index``, which ends before its upper bound."""
    cond = F.lit(True)
    if index > 0:
        cond = cond & (F.col(arrival) >= F.timestamp_micros(F.lit(bounds[index - 1])))
    if index < len(bounds):
        cond = cond & (F.col(arrival) < F.timestamp_micros(F.lit(bounds[index])))
    return cond


def write_slice(feed: Feed, bounds: list[int], index: int) -> None:
    """Append slice ``index`` of ``feed`` (by arrival time) to its landing folder."""
    feed.df.where(in_slice(feed.arrival, bounds, index)).write.mode("append").parquet(feed.landing)


def drive(queries: Sequence[StreamingQuery | Callable[[], StreamingQuery]]) -> None:
    """Let queries consume what has landed.

    A function starts a query that ends with the available input.  Such a query
    isn't running while a slice is written, so it sees each slice as a whole,
    however many files that has.
    """
    for q in queries:
        if callable(q):
            q().awaitTermination()
        else:
            q.processAllAvailable()


def replay(feeds: Sequence[Feed], stages: Sequence[Sequence[StreamingQuery | Callable[[], StreamingQuery]]], slices: int = 4,
           before_each=None, before_last=None) -> None:
    """Write the feeds slice by slice and run the query stages after each slice.

    ``stages`` are run in order after every slice (a later stage reads what
    an earlier one wrote).  ``before_each`` is called with the slice index,
    ``before_last`` once before the last slice.
    """
    bounds = arrival_bounds(feeds, slices)
    count = len(bounds) + 1
    for i in range(count):
        if before_each:
            before_each(i)
        if before_last and i == count - 1:
            before_last()
        for feed in feeds:
            write_slice(feed, bounds, i)
        for stage in stages:
            drive(stage)
