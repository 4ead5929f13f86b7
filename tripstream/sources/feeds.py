"""Readers for the ride, fare and demo feeds.

Every reader applies the declared schema from :mod:`tripstream.schemas`; the
Parquet scan then prunes columns and receives pushed-down filters, so a job
that needs two columns of a wide feed reads only those two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tripstream.schemas import FEEDS


def feed_path(base_dir: str, name: str) -> str:
    """Location of feed ``name`` inside a data folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one feed from ``base_dir`` with its declared schema."""
    return spark.read.schema(FEEDS[name]).parquet(feed_path(base_dir, name))


def read_rides(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_feed(spark, base_dir, "ride_events")


def read_fares(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_feed(spark, base_dir, "fare_events")


def read_keyed_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_feed(spark, base_dir, "keyed_events")


def read_word_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_feed(spark, base_dir, "word_events")


def read_block_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_feed(spark, base_dir, "block_words")


def read_text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_feed(spark, base_dir, "text_lines")


def split_valid(df: DataFrame, valid: Column) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows where ``valid`` holds and the quarantined rest.

    A null condition counts as invalid, so the two parts always add up to the
    input as a multiset.
    """
    ok = valid.eqNullSafe(True)
    return df.where(ok), df.where(~ok)
