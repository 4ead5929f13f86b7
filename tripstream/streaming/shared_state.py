"""Two streams that act on each other through state kept between batches.

Each class is a ``foreachBatch`` function over both streams in one.  What later
batches need is stored with each batch's output, under its id: a restarted query
reads the state of the last finished batch and goes on, and a batch that is done
again writes the same folder.  All steps are joins and windows of Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstream.operators.joins import blocklist_filter, earliest_blocks, slot_results
from tripstream.session import names_in, path_exists
from tripstream.streaming.tagging import BATCH_FOLDER


class SlotBatches:
    """Pairs of rides and fares where each match uses up both rows, stored under ``output``.

    A row that still waits for its partner takes part in the next batch, with its own
    arrival time.  Batches must follow arrival order, with equal times together.
    """

    def __init__(self, output: str):
        self.output = output.rstrip("/")

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        spark, target = events.sparkSession, f"{self.output}/{BATCH_FOLDER.format(batch_id)}"
        if path_exists(spark, f"{target}/_SUCCESS"):
            return
        if batch_id:
            before = spark.read.parquet(f"{self.output}/{BATCH_FOLDER.format(batch_id - 1)}")
            events = events.unionByName(before.where("matched_at is null").select(*events.columns))
        slot_results(events).write.mode("overwrite").parquet(target)

    def results(self, spark: SparkSession) -> DataFrame:
        """The rows of all batches, in which a row that waited for long comes up again and again."""
        return spark.read.parquet(*(f"{self.output}/{name}" for name in names_in(spark, self.output)))

    def waiting(self, spark: SparkSession) -> DataFrame:
        """The rows that wait for their partner after the last batch, from the saved state."""
        return spark.read.parquet(f"{self.output}/{names_in(spark, self.output)[-1]}").where("matched_at is null")


def words_and_blocks(words: DataFrame, blocks: DataFrame) -> DataFrame:
    """Both streams as one; ``is_block`` tells them apart."""
    control = blocks.select("word", F.col("blocked_at").alias("arrived_at"), F.lit(True).alias("is_block"))
    return words.withColumn("is_block", F.lit(False)).unionByName(control, allowMissingColumns=True)


class BlockedWords:
    """Words that pass go to ``output``; the first block of each word is kept under ``state`` for ever.

    A word is dropped if a block of it had arrived by the time it arrived itself.
    Both streams must be cut at the same times.
    """

    def __init__(self, output: str, state: str):
        self.output, self.state = output.rstrip("/"), state.rstrip("/")

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        spark, name = rows.sparkSession, BATCH_FOLDER.format(batch_id)
        if path_exists(spark, f"{self.output}/{name}/_SUCCESS"):
            return
        blocks = rows.where("is_block").select("word", F.col("arrived_at").alias("blocked_at"))
        if batch_id:
            blocks = blocks.unionByName(spark.read.schema(blocks.schema).parquet(f"{self.state}/{BATCH_FOLDER.format(batch_id - 1)}"))
        earliest_blocks(blocks).write.mode("overwrite").parquet(f"{self.state}/{name}")
        known = spark.read.schema(blocks.schema).parquet(f"{self.state}/{name}")
        passed = blocklist_filter(rows.where("not is_block").drop("is_block"), known, ts="arrived_at")
        passed.write.mode("overwrite").parquet(f"{self.output}/{name}")  # last: it ends the batch
