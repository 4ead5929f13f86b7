"""Streaming keyed operators equal their batch forms when nothing is late."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import keyed_df
from tripstream.compare import diff_tables
from tripstream.operators import sessions, windows
from tripstream.operators.watermarks import hour_closed, with_watermark
from tripstream.schemas import KEYED_EVENTS
from tripstream.session import ensure_dir, run_dir
from tripstream.sources import read_fares
from tripstream.streaming import jobs, keyed

BASE = dt.datetime(2026, 3, 2)
# Control row far in the future: moves the watermark past every window.
END = dt.datetime(2200, 1, 1)


def _events(spark):
    rows = []
    for i in range(120):
        key = ["a", "b", "c"][i % 3]
        t = BASE + dt.timedelta(milliseconds=(i * 37) % 9000 + (i // 40) * 400)
        rows.append((i, key, t, i % 7, t))
    return keyed_df(spark, rows)


def _run(spark, events, build):
    base = run_dir(spark, "keyed_stream_test")
    ensure_dir(spark, f"{base}/in")
    stream = spark.readStream.schema(KEYED_EVENTS).parquet(f"{base}/in")
    q = (build(stream).writeStream.outputMode("append").format("parquet").option("path", f"{base}/out")
         .option("checkpointLocation", f"{base}/ck").start())
    try:
        ordered = events.orderBy("ts").collect()
        half = len(ordered) // 2
        for part in (ordered[:half], ordered[half:], [(-1, "zz-end", END, 0, END)]):
            spark.createDataFrame(part, KEYED_EVENTS).write.mode("append").parquet(f"{base}/in")
            q.processAllAvailable()
    finally:
        q.stop()
    return spark.read.parquet(f"{base}/out").where(F.col("key") != "zz-end")


def test_tumbling_stream_equals_batch(spark):
    events = _events(spark)
    got = _run(spark, events, lambda s: keyed.tumbling_by_key_stream(s, "key", "ts", "5 seconds", "value", "1 hour"))
    want = windows.tumbling_by_key(events, "key", "ts", "5 seconds", "value")
    assert diff_tables(got.select(*want.columns).toPandas(), want.toPandas()) is None


def test_session_stream_equals_batch(spark):
    events = _events(spark)
    got = _run(spark, events, lambda s: keyed.sessions_stream(s, "key", "ts", "200 milliseconds", "1 hour"))
    want = sessions.session_summary(events, ["key"], "ts", 0.2).select("key", "session_start", "session_end", "n")
    assert diff_tables(got.select(*want.columns).toPandas(), want.toPandas()) is None


@pytest.mark.parametrize("rows_per_file", [0, 40])
def test_event_time_streams_do_not_depend_on_files(spark, rows_per_file):
    """Slices of one and of many files give the rows of an exact batch calculation."""
    spark.conf.set("spark.sql.files.maxRecordsPerFile", str(rows_per_file))
    try:
        folder = data_dir("sf0.001")
        found = {(r["window_end"], r["driver_id"], r["tips"]) for r in jobs.hourly_top_driver_stream(spark, folder, 3).collect()}
        fares = with_watermark(read_fares(spark, folder).where("start_time is not null"), "start_time", delay_seconds=0.0)
        on_time = fares.where(~hour_closed("start_time", "watermark"))
        best = on_time.groupBy(F.window("start_time", "1 hour").end.alias("window_end"), "driver_id").agg(
            F.coalesce(F.sum(F.col("tip").cast("double")), F.lit(0.0)).alias("tips"))
        best = best.groupBy("window_end").agg(F.max(F.struct("tips", -F.col("driver_id"))).alias("b")).collect()
        assert found == {(r["window_end"], -r["b"][1], r["b"][0]) for r in best}
        alerts = [{tuple(r) for r in jobs.long_ride_alerts_eager(spark, folder, slices).collect()} for slices in (1, 4)]
        assert alerts[0] == alerts[1] and alerts[0]
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
