"""The operators applied to stored tables: ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds each table as ``<name>.parquet``.  Tokenizer files are found
in the folder that the environment variable TOKENIZER_DIR names, the secret key
of pseudonyms in PSEUDONYM_KEY (without it, each run draws a new one).
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstream.llm import (
    cross_entropy, decontamination, filter_audit, host_rules, language, neighbours, packing, pseudonyms, simhash, token_counts,
    toxicity,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key() -> bytes:
    return os.environ.get("PSEUDONYM_KEY", "").encode() or secrets.token_bytes(32)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal numbers, dates and secrets replaced, and how many there were."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.with_pseudonyms(docs, pseudonym_key()).select("doc_id", "private.text", "private.n_replaced")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much closer each document is to those labelled good than to all documents; lower is better."""
    good = table(spark, data_dir, "labels").where("quality = 1")
    return cross_entropy.cross_entropy_difference(table(spark, data_dir, "documents"), good, tokenizer("word_bpe_49k.json"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page, learnt from the labelled documents, and its probability."""
    model = language.letter_model(table(spark, data_dir, "documents"))
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    found = language.page_languages(pages, model, keep=["page_id"])
    return found.select("row.page_id", "language", "confidence")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of them is held out from training by the checksum of their ids."""
    docs, held_out = table(spark, data_dir, "documents").select("doc_id", "text"), F.expr("crc32(cast(doc_id as string)) % 4 = 2")
    tagger = toxicity.train(docs, table(spark, data_dir, "labels").where(~held_out))
    scored = toxicity.with_toxicity(docs, tagger)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "toxicity.score",
                         (F.col("toxicity.score") >= 0.3).cast("int").alias("predicted"), "toxicity.spans")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack(table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"), end_id=1, capacity=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, whether it exceeds 4096 tokens and how many characters would fit."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts.with_token_counts(docs, tokenizer("piece_bpe_32k.model"), budget=4096)
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "tokens.n_tokens",
        (F.col("tokens.n_tokens") > 4096).alias("over_limit"),
        "tokens.fits_chars",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, from shingles of four words, at four bits."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=4, distance=4)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of ten words of a benchmark item."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.with_benchmark_hits(docs, table(spark, data_dir, "benchmark"), window=10)
    return found.select(
        "doc_id", "hits.n_words", decontamination.hit_words("hits").alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (F.size("hits.spans") > 0).alias("contaminated"),
    )


def quality_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters, A to E, remove from the documents of each language in each of their 120 orders."""
    found = filter_audit.audited_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    letters = F.create_map(*(F.lit(x) for pair in zip(["short", "repetitive", "shouting", "symbols", "copy"], "ABCDE") for x in pair))
    order = F.array_join(F.transform("filter_order", lambda name: letters[name]), "")
    return found.withColumn("filter_order", order).drop("filter")


def documents_by_host_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, and whether its own text and its source are good enough to keep it."""
    found = host_rules.judged_documents(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
