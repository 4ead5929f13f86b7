"""Streaming jobs over the ride and fare feeds.

Each job starts Structured Streaming queries on landing folders, replays
the stored feeds into them in arrival order (see :mod:`replay`) and returns
the table its sink wrote.  End of input is marked the way a bounded source
ends a stream: one control row far in the future moves the watermark past
every open window and timer; it is never part of any output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripstream.operators.joins import FARE_PAIR_COLUMNS, START_COLUMNS, pairs_of, slot_events
from tripstream.operators.watermarks import hour_closed
from tripstream.schemas import BLOCK_WORDS, FARE_EVENTS, RIDE_EVENTS, WORD_EVENTS
from tripstream.session import ensure_dir, run_dir
from tripstream.sources import read_block_words, read_fares, read_rides, read_word_events
from tripstream.sources.current import CurrentTable
from tripstream.streaming.alerts import ALERT, DueRides, first_events
from tripstream.streaming.replay import Feed, drive, replay, write_slice
from tripstream.streaming.shared_state import BlockedWords, SlotBatches, words_and_blocks
from tripstream.streaming.tagging import END_FOLDER, tag_stream, tagged_rows_path

# Event time of the end-of-input control row: far beyond any real event, inside pandas range.
END_OF_INPUT = dt.datetime(2200, 1, 1)


def _with_watermark_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("watermark", T.TimestampType())])


def _landing(spark: SparkSession, name: str, *inputs: str) -> str:
    """A fresh run folder with empty landing sub-folders ``inputs``."""
    base = run_dir(spark, name)
    for sub in inputs or ("landing",):
        ensure_dir(spark, f"{base}/{sub}")
    return base


# ---- running count -------------------------------------------------------------

def running_ride_count_stream(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    """Per driver, the number of ride events so far, updated as events arrive.

    The aggregation runs in ``update`` mode; each micro-batch's changed
    counts are merged into the output table, which holds one row per driver.
    """
    base = _landing(spark, "running_ride_count_stream")
    counts = (
        spark.readStream.schema(RIDE_EVENTS).parquet(f"{base}/landing")
        .groupBy("driver_id").agg(F.count(F.lit(1)).alias("n"))
    )
    table = CurrentTable(spark, f"{base}/counts", counts.schema, "driver_id")
    q = (
        counts.writeStream.outputMode("update").foreachBatch(table.merge)
        .option("checkpointLocation", f"{base}/checkpoint").queryName("running_ride_count").start()
    )
    try:
        replay([Feed(read_rides(spark, data_dir), f"{base}/landing")], [[q]], slices)
    finally:
        q.stop()
    return table.read()


# ---- stream-stream join --------------------------------------------------------------

def rides_with_fares_stream(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    """Inner join of START events and fares on ride_id as both streams arrive.

    Every (START, fare) pair with equal ride_id is emitted once, whichever
    side comes first; results are appended to a Parquet sink whose commit
    log makes the output exactly-once.  Nothing is dropped as late, so
    both sides stay in the join state for the life of the query.
    """
    base = _landing(spark, "rides_with_fares_stream", "rides", "fares")
    starts = spark.readStream.schema(RIDE_EVENTS).parquet(f"{base}/rides").where(F.col("is_start"))
    fares = spark.readStream.schema(FARE_EVENTS).parquet(f"{base}/fares")
    s = starts.select("ride_id", *[F.col(c).alias(f"s_{c}") for c in START_COLUMNS])
    f = fares.select(F.col("ride_id").alias("f_ride_id"), *[F.col(c).alias(f"fare_{c}") for c in FARE_PAIR_COLUMNS])
    pairs = s.join(f, F.col("ride_id") == F.col("f_ride_id")).select(
        "ride_id", *[F.col(f"s_{c}").alias(c) for c in START_COLUMNS], *[f"fare_{c}" for c in FARE_PAIR_COLUMNS]
    )
    q = (
        pairs.writeStream.format("parquet").option("path", f"{base}/out")
        .option("checkpointLocation", f"{base}/checkpoint").queryName("rides_with_fares").start()
    )
    try:
        replay(
            [Feed(read_rides(spark, data_dir), f"{base}/rides"), Feed(read_fares(spark, data_dir), f"{base}/fares")],
            [[q]],
            slices,
        )
    finally:
        q.stop()
    return spark.read.parquet(f"{base}/out").select(*pairs.columns)


# ---- flagship, streaming -------------------------------------------------------------

def _end_marker(spark: SparkSession, schema: T.StructType, values: dict) -> DataFrame:
    row = {f.name: values.get(f.name) for f in schema.fields}
    return spark.createDataFrame([row], schema)


def hourly_top_driver_stream(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    """Hourly top-tipped driver from the fare stream, each hour emitted once when it closes.

    Stage 1 tags every fare with its exact in-order watermark.  Stage 2
    drops fares whose hour had closed when they arrived, sums tips per
    (hour, driver) under Spark's event-time watermark and feeds the closed
    hourly totals to a second windowed aggregation that keeps the best
    (tips, lowest driver) per hour; both run in ``append`` mode, so an
    hour is written exactly once, after it closes.
    """
    base = _landing(spark, "hourly_top_driver_stream")
    ensure_dir(spark, tagged_rows_path(f"{base}/tagged"))

    def tag():
        return tag_stream(
            spark.readStream.schema(FARE_EVENTS).parquet(f"{base}/landing"),
            f"{base}/tagged", f"{base}/ck_tag", "start_time", 0.0, "fare_watermarks",
        )

    tagged = spark.readStream.schema(_with_watermark_schema(FARE_EVENTS)).parquet(f"{tagged_rows_path(f'{base}/tagged')}/*")
    kept = tagged.where(F.col("start_time").isNotNull() & ~hour_closed("start_time", "watermark"))
    totals = (
        kept.withWatermark("start_time", "0 seconds")
        .groupBy(F.window("start_time", "1 hour").alias("hour"), "driver_id")
        .agg(F.coalesce(F.sum(F.col("tip").cast("double")), F.lit(0.0)).alias("tips"))
    )
    best = (
        totals.groupBy(F.window(F.window_time("hour"), "1 hour").alias("w"))
        .agg(F.max(F.struct(F.col("tips").alias("s"), (-F.col("driver_id")).alias("k"))).alias("b"))
        .select(F.col("w.end").alias("window_end"), (-F.col("b.k")).alias("driver_id"), F.col("b.s").alias("tips"))
    )

    def top():
        return (
            best.writeStream.outputMode("append").format("parquet").option("path", f"{base}/out")
            .option("checkpointLocation", f"{base}/ck_top").queryName("hourly_top_driver")
            .trigger(availableNow=True).start()
        )

    replay([Feed(read_fares(spark, data_dir), f"{base}/landing")], [[tag], [top]], slices)
    end = _end_marker(spark, _with_watermark_schema(FARE_EVENTS), {
        "ride_id": -1, "driver_id": -1, "taxi_id": -1, "start_time": END_OF_INPUT, "tip": 0.0,
        "tolls": 0.0, "total_fare": 0.0, "arrived_at": END_OF_INPUT,
    })
    end.write.mode("overwrite").parquet(f"{tagged_rows_path(f'{base}/tagged')}/{END_FOLDER}")
    drive([top])
    return spark.read.parquet(f"{base}/out").select("window_end", "driver_id", "tips")


# ---- long-ride alerts, streaming ---------------------------------------------------------------

def _alert_stream(spark: SparkSession, data_dir: str, name: str, slices: int) -> DataFrame:
    base = _landing(spark, name)
    rows = ensure_dir(spark, tagged_rows_path(f"{base}/tagged"))
    handler = DueRides(spark, f"{base}/job")
    rides = T.StructType([RIDE_EVENTS[c] for c in ("ride_id", "is_start", "event_time", "arrived_at")])

    def tag():
        landed = spark.readStream.schema(rides).parquet(f"{base}/landing")
        return tag_stream(landed, f"{base}/tagged", f"{base}/ck_tag", "event_time", 60.0, f"{name}_watermarks")

    def judge():
        tagged = spark.readStream.schema(_with_watermark_schema(rides)).parquet(f"{rows}/*")
        return (
            first_events(tagged).writeStream.outputMode("update").foreachBatch(handler)
            .option("checkpointLocation", f"{base}/ck_judge").queryName(name).trigger(availableNow=True).start()
        )

    def end():
        # Judged together with the last slice, so that the state of all rides isn't loaded once more for it.
        marker = _end_marker(spark, _with_watermark_schema(rides), {
            "ride_id": -1, "is_start": False, "event_time": END_OF_INPUT, "arrived_at": END_OF_INPUT,
        })
        marker.write.mode("overwrite").parquet(f"{rows}/{END_FOLDER}")

    feed = Feed(read_rides(spark, data_dir).select(*rides.names), f"{base}/landing")
    replay([feed], [[tag], [judge]], slices, before_last=end)
    return spark.read.schema(ALERT).option("recursiveFileLookup", "true").parquet(f"{base}/job/alerts")


def long_ride_alerts_stream(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    """Alerted ride ids from the streaming alert job (60 s disorder, two-hour timer)."""
    return _alert_stream(spark, data_dir, "long_ride_alerts_stream", slices).select("ride_id")


def long_ride_alerts_eager(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    """Alerts with the moment they are raised: the END's time for a long ride, else the timer's."""
    return _alert_stream(spark, data_dir, "long_ride_alerts_eager", slices).select("ride_id", "alerted_at", "reason")


# ---- restartable enrichment -------------------------------------------------------------

def _latest_pairs_stream(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Streaming aggregation keeping each ride's last-arrived START and fare."""
    start_row = F.struct(F.col("arrived_at").alias("_arr"), F.col("event_time").alias("_t"),
                         *[F.col(c).alias(c) for c in START_COLUMNS])
    fare_row = F.struct(F.col("arrived_at").alias("_arr"), F.col("total_fare").alias("_tot"),
                        *[F.col(c).alias(c) for c in FARE_PAIR_COLUMNS])
    null_fare = F.lit(None).cast(
        "struct<_arr:timestamp,_tot:float,taxi_id:bigint,driver_id:bigint,start_time:timestamp,"
        "payment_type:string,tip:float,tolls:float,total_fare:float>"
    )
    null_start = F.lit(None).cast(
        "struct<_arr:timestamp,_t:timestamp,event_time:timestamp,start_lon:float,start_lat:float,end_lon:float,"
        "end_lat:float,passenger_cnt:smallint,taxi_id:bigint,driver_id:bigint>"
    )
    s = rides.where(F.col("is_start") & F.col("event_time").isNotNull()).select(
        "ride_id", start_row.alias("s"), null_fare.alias("f"))
    f = fares.select("ride_id", null_start.alias("s"), fare_row.alias("f"))
    return s.unionByName(f).groupBy("ride_id").agg(F.max("s").alias("s"), F.max("f").alias("f"))


def enrichment_table(spark: SparkSession, base: str) -> CurrentTable:
    """The output of :func:`start_enrichment`: one row per ride with a START and a fare."""
    columns = [T.StructField("ride_id", T.LongType())]
    columns += [T.StructField(c, RIDE_EVENTS[c].dataType) for c in START_COLUMNS]
    columns += [T.StructField(f"fare_{c}", FARE_EVENTS[c].dataType) for c in FARE_PAIR_COLUMNS]
    return CurrentTable(spark, f"{base}/pairs", T.StructType(columns), "ride_id")


def start_enrichment(spark: SparkSession, base: str) -> StreamingQuery:
    """Start the enrichment of what lands in ``base``/rides and ``base``/fares, or go on from its checkpoint.

    Each micro-batch merges the pairs it changed into :func:`enrichment_table`,
    so a later correction replaces the ride's row, and a batch that is done
    again changes nothing.
    """
    rides = spark.readStream.schema(RIDE_EVENTS).parquet(f"{base}/rides")
    fares = spark.readStream.schema(FARE_EVENTS).parquet(f"{base}/fares")
    table = enrichment_table(spark, base)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        pairs = batch.where(F.col("s").isNotNull() & F.col("f").isNotNull())
        table.merge(pairs.select(
            "ride_id",
            *[F.col(f"s.{c}").alias(c) for c in START_COLUMNS],
            *[F.col(f"f.{c}").alias(f"fare_{c}") for c in FARE_PAIR_COLUMNS],
        ), batch_id)

    return (
        _latest_pairs_stream(rides, fares).writeStream.outputMode("update").foreachBatch(upsert)
        .option("checkpointLocation", f"{base}/checkpoint").queryName("rides_and_fares").start()
    )


def rides_and_fares_restart(spark: SparkSession, data_dir: str, slices: int = 4, stop_after: int | None = None) -> DataFrame:
    """The ride/fare enrichment as a named, checkpointed stream that is stopped and restarted.

    The query is stopped after ``stop_after`` slices and restarted: the state
    store and the offset and commit logs make it resume where it stopped.
    """
    base = _landing(spark, "rides_and_fares_restart", "rides", "fares")
    stop_after = slices // 2 if stop_after is None else stop_after
    running = {"q": start_enrichment(spark, base)}

    def maybe_restart(index: int) -> None:
        if index == stop_after:
            running["q"].stop()
            running["q"] = start_enrichment(spark, base)

    class _Current:
        def processAllAvailable(self):
            running["q"].processAllAvailable()

    try:
        replay(
            [Feed(read_rides(spark, data_dir), f"{base}/rides"), Feed(read_fares(spark, data_dir), f"{base}/fares")],
            [[_Current()]],
            slices,
            before_each=maybe_restart,
        )
    finally:
        running["q"].stop()
    return enrichment_table(spark, base).read()


def waiting_in_checkpoint(spark: SparkSession, base: str) -> DataFrame:
    """Rides that the stopped :func:`start_enrichment` has only one side of, read from its saved state.

    ``side`` is what is there, 'ride' or 'fare'; ``waiting_since`` is when it arrived.
    """
    state = spark.read.format("statestore").load(f"{base}/checkpoint")
    start, fare = state.schema["value"].dataType.fields  # the aggregates, which Spark names alike
    named = T.StructType([T.StructField("start", start.dataType), T.StructField("fare", fare.dataType)])
    state = state.select("key.ride_id", F.col("value").cast(named).alias("value"))
    start, fare = F.col("value.start"), F.col("value.fare")
    return state.where(start.isNull() | fare.isNull()).select(
        "ride_id", F.when(fare.isNull(), "ride").otherwise("fare").alias("side"),
        F.coalesce(start["_arr"], fare["_arr"]).alias("waiting_since"))


# ---- consuming enrichment and live blocklist ----------------------------------------------

def start_pairing(spark: SparkSession, base: str) -> StreamingQuery:
    """Pair what lands in ``base``/rides and ``base``/fares, each match using up both rows, until all is read."""
    rides = spark.readStream.schema(RIDE_EVENTS).parquet(f"{base}/rides")
    fares = spark.readStream.schema(FARE_EVENTS).parquet(f"{base}/fares")
    return (
        slot_events(rides, fares).writeStream.foreachBatch(SlotBatches(f"{base}/results"))
        .option("checkpointLocation", f"{base}/checkpoint").queryName("ride_fare_slots").trigger(availableNow=True).start()
    )


def rides_with_fares_consuming_stream(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    """The consuming enrichment on live streams: the pairs of an unbroken run, however the streams are cut."""
    base = _landing(spark, "consuming_stream", "rides", "fares")
    feeds = [Feed(read_rides(spark, data_dir), f"{base}/rides"), Feed(read_fares(spark, data_dir), f"{base}/fares")]
    replay(feeds, [[lambda: start_pairing(spark, base)]], slices)
    return pairs_of(SlotBatches(f"{base}/results").results(spark))


def enrichment_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that wait for their partner when the live enrichment stops, and when each partner came after its restart.

    The job stops at 18:00 UTC on the day before the last fare arrives, having
    taken what had arrived by then.  ``matched_at`` is null if a newer row took
    the waiting one's place or no partner came.  All pairs are stored as well.
    """
    base = _landing(spark, "enrichment_state", "rides", "fares")
    rides, fares = read_rides(spark, data_dir), read_fares(spark, data_dir)
    last = fares.agg(F.max(F.unix_micros("arrived_at"))).first()[0] or 0
    day = 24 * 3600 * 1_000_000
    stop = (last // day - 1) * day + 18 * 3600 * 1_000_000
    batches = SlotBatches(f"{base}/results")
    for part in range(2):
        for feed in (Feed(rides, f"{base}/rides"), Feed(fares, f"{base}/fares")):
            write_slice(feed, [stop], part)
        drive([lambda: start_pairing(spark, base)])
        if part == 0:
            waiting = batches.waiting(spark).select("ride_id", "side", F.col("arrived_at").alias("waiting_since"))
    # A pair of a waiting row has its arrival time; rows that come after the stop have later ones.
    came = batches.results(spark).where("matched_at is not null").select("ride_id", "side", F.col("arrived_at").alias("waiting_since"), "matched_at")
    came = came.where(F.col("matched_at") >= F.timestamp_micros(F.lit(stop)))
    return waiting.join(came, ["ride_id", "side", "waiting_since"], "left").select(
        "ride_id", F.when(F.col("side") == 0, "ride").otherwise("fare").alias("side"), "waiting_since", "matched_at")


def live_blocklist_job(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    """Words that no block had reached when they arrived; the query starts anew for each slice and knows all earlier blocks."""
    base = _landing(spark, "live_blocklist", "words", "blocks")
    blocks = read_block_words(spark, data_dir)
    blocks.where("blocked_at is null").write.mode("append").parquet(f"{base}/blocks")  # these come before everything else

    def screen():
        words = spark.readStream.schema(WORD_EVENTS).parquet(f"{base}/words")
        control = spark.readStream.schema(BLOCK_WORDS).parquet(f"{base}/blocks")
        return (
            words_and_blocks(words, control).writeStream.foreachBatch(BlockedWords(f"{base}/passed", f"{base}/blocked"))
            .option("checkpointLocation", f"{base}/checkpoint").queryName("live_blocklist").trigger(availableNow=True).start()
        )

    timed = Feed(blocks.where("blocked_at is not null"), f"{base}/blocks", "blocked_at")
    replay([timed, Feed(read_word_events(spark, data_dir), f"{base}/words")], [[screen]], slices)
    return spark.read.schema(WORD_EVENTS).option("recursiveFileLookup", "true").parquet(f"{base}/passed")
