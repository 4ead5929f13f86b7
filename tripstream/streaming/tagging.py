"""Exact per-row watermarks for a stream, one micro-batch at a time.

Spark's own watermark advances once per micro-batch, so two rows in one
batch never see each other's event times.  A record-at-a-time stream
instead gives every row ``W(r) = max(event time of earlier arrivals) - delay``.
This stage reproduces that inside ``foreachBatch``: each batch's rows get
``W`` from :func:`tripstream.operators.prefix.prior_max`, seeded with the
greatest event time of all earlier batches, which is kept as a one-row
table per batch next to the output.  Output folders are keyed by batch id
and a committed batch is never rewritten, so a replayed batch (after a
failure) does not duplicate rows downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstream.operators.watermarks import with_watermark
from tripstream.session import ensure_dir, path_exists

BATCH_FOLDER = "b{:012d}"
END_FOLDER = "b999999999999"


def greatest_before(spark: SparkSession, state: str, batch_id: int):
    """Greatest event time of all batches before ``batch_id``, as the last of them stored it, or None.

    It passes through the driver as microseconds, so no time zone can shift it.
    """
    if batch_id == 0:
        return None
    stored = spark.read.schema("max_time timestamp").parquet(f"{state}/{BATCH_FOLDER.format(batch_id - 1)}")
    found = stored.select(F.unix_micros("max_time")).first()[0]
    return None if found is None else F.timestamp_micros(F.lit(found))


class WatermarkTagger:
    """``foreachBatch`` function adding the exact watermark column ``watermark``.

    Tagged rows are written to ``output/b<batch id>``; the running greatest
    event time to ``state/b<batch id>``.
    """

    def __init__(self, output: str, state: str, event_time: str, delay_seconds: float,
                 arrival: str = "arrived_at"):
        self.output = output.rstrip("/")
        self.state = state.rstrip("/")
        self.event_time = event_time
        self.delay_seconds = delay_seconds
        self.arrival = arrival

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{self.output}/{BATCH_FOLDER.format(batch_id)}"
        if path_exists(spark, f"{target}/_SUCCESS"):
            return
        prior = greatest_before(spark, self.state, batch_id)
        tagged = with_watermark(batch, self.event_time, self.arrival, self.delay_seconds, "watermark", seed=prior)
        top = batch.agg(F.max(self.event_time).alias("max_time"))
        if prior is not None:
            top = top.select(F.greatest("max_time", prior).alias("max_time"))
        top.write.mode("overwrite").parquet(f"{self.state}/{BATCH_FOLDER.format(batch_id)}")
        tagged.write.mode("overwrite").parquet(target)  # last: a finished folder ends the batch


def tag_stream(stream: DataFrame, output: str, checkpoint: str, event_time: str, delay_seconds: float,
               name: str | None = None):
    """Start the tagging stage for what ``stream`` has available; returns the running query."""
    spark = stream.sparkSession
    ensure_dir(spark, f"{output}/rows")
    tagger = WatermarkTagger(f"{output}/rows", f"{output}/state", event_time, delay_seconds)
    writer = stream.writeStream.foreachBatch(tagger).trigger(availableNow=True).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def tagged_rows_path(output: str) -> str:
    return f"{output.rstrip('/')}/rows"
