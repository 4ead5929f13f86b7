"""Streaming long-ride alerts with exact watermarks and a timer for each open ride.

A ride alerts when its first END shows more than ``limit`` after its first
START, when that END arrived after the START but only once the watermark
had passed ``START + limit`` (the timer fired first), or when the timer fires
with no END.  The watermark of a row is the greatest event time of earlier
arrivals minus 60 seconds; the rows come with it.

Spark's state store keeps the first START and END of every ride, so a repeat
never alerts again, however late it comes.  Each micro-batch then has only the
rides that it has rows of:

1. rides that are now complete are decided;
2. rides that are open are put into an index by the time at which their timer
   is due, and so are those that no longer wait;
3. only the times that the watermark has just passed are read from that index,
   and the rides that still wait there alert.

Output folders are keyed by batch id and a finished batch is skipped on
replay, which makes the job exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstream.functions.time import micros
from tripstream.session import OwnFolders, ensure_dir, get_note, names_in, path_exists, put_note
from tripstream.streaming.tagging import BATCH_FOLDER

ALERT = "ride_id long, alerted_at timestamp, reason string"


def first_events(tagged: DataFrame) -> DataFrame:
    """Per ride the first START ``s`` and END ``e`` to arrive, and its latest event and arrival times.

    Times are microseconds.  As a stream, a ride comes out of each batch that has a row of it.
    """
    start = F.struct(micros("arrived_at").alias("arrived"), micros("event_time").alias("at"))
    end = F.struct(micros("arrived_at").alias("arrived"), micros("event_time").alias("at"), micros("watermark").alias("watermark"))
    return tagged.where(F.col("event_time").isNotNull()).groupBy("ride_id").agg(
        F.min(F.when(F.col("is_start"), start)).alias("s"), F.min(F.when(~F.col("is_start"), end)).alias("e"),
        F.max(micros("event_time")).alias("latest"), F.max(micros("arrived_at")).alias("arrived"))


class DueRides:
    """``foreachBatch`` function that turns :func:`first_events` into alerts under ``base``/alerts."""

    def __init__(self, spark: SparkSession, base: str, limit_seconds: int = 7200, delay_seconds: float = 60.0):
        self.spark, self.base = spark, base.rstrip("/")
        self.limit, self.delay = int(limit_seconds * 1_000_000), int(delay_seconds * 1_000_000)
        self.own = OwnFolders(spark)
        self.clocks: dict[str, list[int]] = {}
        ensure_dir(spark, f"{self.base}/clock")

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self.base}/{kind}/{BATCH_FOLDER.format(batch_id)}"

    def _clock(self, name: str) -> list[int]:
        """Of a batch: latest event time and latest arrival so far, and the earliest and latest due time of its own rides."""
        if name not in self.clocks:
            self.clocks[name] = get_note(self.spark, f"{self.base}/clock/{name}")
        return self.clocks[name]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if path_exists(self.spark, f"{self._folder('alerts', batch_id)}/_SUCCESS"):
            return
        rides = self.own.new(self._folder("rides", batch_id))
        batch.write.mode("overwrite").parquet(rides)  # computed once, read several times
        batch = self.spark.read.schema(batch.schema).parquet(rides)
        before, seen = self._clock(BATCH_FOLDER.format(batch_id - 1))[:2] if batch_id else (-(1 << 62), -(1 << 62))
        latest, arrived, first, last = batch.agg(F.max("latest"), F.max("arrived"), F.min("s.at"), F.max("s.at")).first()
        latest, arrived = max(before, latest or before), max(seen, arrived or seen)
        if not path_exists(self.spark, self._folder("clock", batch_id)):
            put_note(self.spark, self._folder("clock", batch_id), [latest, arrived, (first or 0) + self.limit, (last or 0) + self.limit])
        fired, now = before - self.delay, latest - self.delay  # watermarks before and after this batch

        due = F.col("s.at") + self.limit
        complete = F.col("s").isNotNull() & F.col("e").isNotNull()
        new_start, new_end = F.col("s.arrived") > seen, F.col("e.arrived") > seen
        alerted = ~new_start & (due <= fired)  # its timer fired in an earlier batch
        timer = (F.col("e.arrived") > F.col("s.arrived")) & F.coalesce(F.col("e.watermark") >= due, F.lit(False))
        alone = F.col("s").isNotNull() & F.col("e").isNull() & new_start
        ended = complete & (new_start | new_end) & ~alerted
        reason = F.when(alone & (due <= now), "timer").when(ended & timer, "timer").when(ended & (F.col("e.at") > due), "long")
        waits = F.when(alone & (due > now), True).when(ended & ~new_start, False)
        judged = batch.select("ride_id", due.alias("due"), F.col("e.at").alias("ended_at"), reason.alias("reason"), waits.alias("waits"))

        index = self.own.new(self._folder("due", batch_id))
        judged.where("waits is not null").select("ride_id", "due", "waits").sortWithinPartitions("due").write.mode("overwrite").parquet(index)
        at_end = judged.where("reason is not null").select(
            "ride_id", F.when(F.col("reason") == "long", F.col("ended_at")).otherwise(F.col("due")).alias("at"), "reason")
        alerts = at_end.unionByName(self._timers(fired, now))
        alerts.select("ride_id", F.timestamp_micros("at").alias("alerted_at"), "reason").write.mode(
            "overwrite").parquet(self._folder("alerts", batch_id))  # last: it ends the batch
        self.own.remove(rides)

    def _timers(self, fired: int, now: int) -> DataFrame:
        """Rides whose timer lies between the two watermarks and that still wait."""
        folders = []
        for name in names_in(self.spark, f"{self.base}/due"):
            first, last = self._clock(name)[2:]
            if last <= fired:
                self.own.remove(f"{self.base}/due/{name}")
            elif first <= now:
                folders.append(f"{self.base}/due/{name}")
        if not folders:
            return self.spark.createDataFrame([], "ride_id long, at long, reason string")
        index = self.spark.read.schema("ride_id long, due long, waits boolean").parquet(*folders)
        waiting = index.where((F.col("due") > fired) & (F.col("due") <= now)).groupBy("ride_id").agg(F.max("due").alias("at"), F.min("waits").alias("waits"))
        return waiting.where("waits").select("ride_id", "at", F.lit("timer").alias("reason"))
