"""Stored tables: merging batches by key, replaceable folders, and times that no zone shifts."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
import time

import pytest
from pyspark.sql import functions as F

from tests.helpers import fare, fares_df, minutes, ride, rides_df
from tripstream.operators.dedup import ride_pairs
from tripstream.plans.feeds import fares_before, merged_ride_pairs, sink_roundtrip
from tripstream.session import get_note
from tripstream.sources import read_fares, replace_table
from tripstream.sources.current import CurrentTable
from tripstream.streaming.jobs import enrichment_table, start_enrichment
from tripstream.streaming.replay import Feed, arrival_bounds, in_slice


def files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    frame = spark.createDataFrame([(key, "old", 1) for key in range(40)], "id long, state string, n int")
    table = CurrentTable(spark, str(tmp_path), frame.schema, "id", width=10)
    table.merge(frame, 0)
    before = table.buckets()
    kept = {at: files(tmp_path / folder) for at, folder in before.items()}
    table.merge(spark.createDataFrame([(5, "new", 2), (5, "new", 3), (41, "new", 1)], frame.schema), 1)
    assert {row["id"]: (row["state"], row["n"]) for row in table.read().collect()} == {
        **{key: ("old", 1) for key in range(40)}, 5: ("new", 3), 41: ("new", 1)}
    assert table.read().count() == 41
    after = table.buckets()
    assert {at for at in after if after[at] != before.get(at)} == {0, 4}
    assert all(files(tmp_path / after[at]) == kept[at] for at in (1, 2, 3))


def test_merging_a_batch_again_changes_nothing(spark, tmp_path):
    rows = [ride(1, True, minutes(0)), ride(1, False, minutes(9)), ride(2, True, minutes(1)), ride(1, True, minutes(2), arrived=minutes(20))]
    pairs = ride_pairs(rides_df(spark, rows), ["driver_id"])
    table = CurrentTable(spark, str(tmp_path), pairs.schema, "ride_id", width=1, merge=merged_ride_pairs)
    table.merge(pairs, 0)
    first, stored = sorted(table.read().collect()), table.buckets()
    table.merge(pairs, 0)  # the same version: not even read
    assert table.buckets() == stored
    table.merge(pairs, 1)  # the same rows as another version
    assert sorted(table.read().collect()) == first
    assert CurrentTable(spark, str(tmp_path), pairs.schema, "ride_id", width=1).read().count() == 2


def test_old_versions_of_a_bucket_go(spark, tmp_path):
    rows = spark.createDataFrame([(1, 0)], "id long, n int")
    table = CurrentTable(spark, str(tmp_path), rows.schema, "id")
    for version in range(5):
        table.merge(rows.withColumn("n", F.lit(version)), version)
    assert [row["n"] for row in table.read().collect()] == [4]
    assert len(files(tmp_path)) == 2  # the last version and the one before, which a reader may still use


def test_a_folder_holds_exactly_the_last_run(spark, tmp_path):
    path = str(tmp_path / "out")
    first = spark.range(10)
    replace_table(first, path)
    replace_table(spark.read.parquet(path).where("id > 6"), path)  # reads what it replaces
    assert sorted(row["id"] for row in spark.read.parquet(path).collect()) == [7, 8, 9]
    (tmp_path / "foreign").mkdir()
    (tmp_path / "foreign" / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        replace_table(first, str(tmp_path / "foreign"))
    assert [entry.name for entry in (tmp_path / "foreign").iterdir()] == ["notes.txt"]
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for _ in range(2):
        sink_roundtrip(spark, data, output=path + "-fares")
    assert spark.read.parquet(path + "-fares").exceptAll(read_fares(spark, data)).count() == 0
    assert spark.read.parquet(path + "-fares").count() == read_fares(spark, data).count()


def test_a_restart_goes_on_from_the_checkpoint(spark, tmp_path):
    base = str(tmp_path)
    rows = [ride(i, True, minutes(i)) for i in range(6)]
    fares = [fare(i, 1, minutes(i), i) for i in range(6)] + [fare(0, 1, minutes(0), 50, arrived=minutes(90))]

    def land(part, prices):
        rides_df(spark, part).write.mode("append").parquet(f"{base}/rides")
        fares_df(spark, prices).write.mode("append").parquet(f"{base}/fares")

    land(rows[:4], fares[:3])
    read = []
    for part, prices in (([], []), (rows[4:], fares[3:])):
        if part:
            land(part, prices)
        query = start_enrichment(spark, base)
        query.processAllAvailable()
        read.append(sum(progress["numInputRows"] for progress in query.recentProgress))
        query.stop()
    assert read == [7, 6]
    assert {row["ride_id"]: row["fare_tip"] for row in enrichment_table(spark, base).read().collect()} == {0: 50, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5}


def test_times_do_not_shift_where_clocks_change(spark, tmp_path, monkeypatch):
    """In the made-up hour the driver's clock, in Berlin, shows each time twice."""
    seconds = [int(dt.datetime(2026, 10, 25, 0, minute, tzinfo=dt.timezone.utc).timestamp()) for minute in (0, 20, 40)]
    rows = spark.createDataFrame([(i, at) for i, at in enumerate(seconds)], "ride_id long, at long").select(
        "ride_id", F.timestamp_seconds("at").alias("start_time"), F.timestamp_seconds("at").alias("arrived_at"))
    monkeypatch.setenv("TZ", "Europe/Berlin")
    time.tzset()
    try:
        assert fares_before(rows, seconds[0] * 1_000_000, 1200).count() == 1
        bounds = arrival_bounds([Feed(rows, "")], 2)
        assert [rows.where(in_slice("arrived_at", bounds, i)).count() for i in range(2)] == [1, 2]
    finally:
        monkeypatch.undo()
        time.tzset()


def test_a_missing_note_is_none(spark, tmp_path):
    assert get_note(spark, str(tmp_path / "none")) is None
