"""Prepare a corpus for training: from raw documents to packed token sequences.

``run(spark, data_dir)`` applies the stages in order to the table
``documents``.  Each stage's result is written before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstream.llm import decontamination, language, packing, pseudonyms, queries, simhash
from tripstream.llm.storage import saved


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Hand whole texts to Python workers in small groups, so that long ones fit into memory."""
    spark.conf.set(BATCH_ROWS, "250")


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a language that is known for certain enough."""
    small_batches(spark)
    return language.in_known_language(docs, language.letter_model(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    small_batches(spark)
    return simhash.without_near_duplicates(docs, shingle=4, distance=4)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of benchmark items out, and drop documents that are mostly such passages."""
    small_batches(spark)
    benchmark = queries.table(spark, data_dir, "benchmark")
    return decontamination.without_benchmark_passages(docs, benchmark, window=10, max_share=0.5)


def pseudonymise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal values in the text by pseudonyms of the same format."""
    small_batches(spark)
    return pseudonyms.in_place(docs, queries.pseudonym_key())


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, cut and placed into sequences of 2048 tokens."""
    small_batches(spark)
    return packing.pack(docs, queries.tokenizer("word_bpe_49k.json"), end_id=1, capacity=2048,
                        table_words=200_000)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("pseudonyms", pseudonymise),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed sequences; the session's settings stay as they were."""
    docs, before = queries.table(spark, data_dir, "documents"), spark.conf.get(BATCH_ROWS)
    try:
        for name, stage in STAGES:
            docs = saved(stage(spark, docs, data_dir), name)
    finally:
        spark.conf.set(BATCH_ROWS, before)
    return docs
