"""Score documents by how much better a model of good text predicts them than one of all text.

Both are bigram models over the token ids of one tokenizer.  Each pair of
neighbouring tokens is counted exactly, in a table that grows with the corpus.
Documents are scored in blocks, each joined to the counts of its own pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstream.llm.packing import word_ids
from tripstream.llm.storage import saved

#: Tokens of the documents that are scored together, and of those that are counted or looked up at a time.
BLOCK, PART = 8_000_000, 1_000_000
TOKENS = 1 << 17
PRIOR = 20.0
#: Bits of the sieve of chosen ids, 16 MB.
SIEVE = 1 << 27


def pairs_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Number of tokens of each text, and all pairs: the token before plus 1 (0 at the start) in the high half."""
    sizes = np.array([len(ids) // 2 for ids in texts], np.int64)
    tokens = np.frombuffer(b"".join(texts), "<u2").astype(np.int64)
    before = np.roll(tokens, 1) + 1
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = 0
    return sizes, before << 32 | tokens


def parts_of(texts: list[bytes]) -> Iterator[slice]:
    """Runs of texts with about PART tokens each."""
    start = held = 0
    for at, ids in enumerate(texts, 1):
        held += len(ids) // 2
        if held >= PART or at == len(texts):
            yield slice(start, at)
            start, held = at, 0


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair occurs in a block; a block that comes in several runs gives several rows for a pair."""
    def merged() -> pa.RecordBatch:
        found, at = np.unique(np.concatenate([pairs for pairs, _ in held]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([n for _, n in held])).astype(np.int64)
        return pa.RecordBatch.from_pydict({"block": np.full(len(found), block), "pair": found, "n": counts})

    block, held = None, []
    for batch in batches:
        blocks, texts = batch["block"].to_numpy(), batch["ids"].to_pylist()
        for start, end in zip(edges := [0, *np.flatnonzero(np.diff(blocks)) + 1, len(blocks)], edges[1:]):
            if start < end and blocks[start] != block:
                if held:
                    yield merged()
                block, held = blocks[start], []
            for part in parts_of(texts[start:end]):
                held.append(np.unique(pairs_of(texts[start:end][part])[1], return_counts=True))
            if len(held) > 8:
                rows = merged()
                held = [(rows["pair"].to_numpy(), rows["n"].to_numpy())]
    if held:
        yield merged()


def sieve(ids: DataFrame) -> np.ndarray:
    """One bit for each value of an id's hash: unset if no such id is among ``ids``."""
    place = F.expr(f"pmod(xxhash64(doc_id), {SIEVE})")
    rows = ids.groupBy(F.bitmap_bucket_number(place).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toArrow()
    bits = np.zeros((SIEVE // 32768 + 2, 4096), np.uint8)
    for at, found in zip(rows["at"].to_pylist(), rows["bits"].to_pylist()):
        bits[at] = np.frombuffer(found, np.uint8)
    return bits


def shares(totals: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """For both models the smoothed share of each token, and how often each first half of a pair occurs."""
    def summed(half: str) -> dict[str, np.ndarray]:
        rows = totals.groupBy(F.expr(half).alias("at")).agg(F.sum("all_docs").alias("all_docs"), F.sum("target").alias("target")).toPandas()
        out = {}
        for name in ("target", "all_docs"):
            out[name] = np.zeros(max(TOKENS, int(rows["at"].max()) if len(rows) else 0) + 1)
            out[name][rows["at"].to_numpy(np.int64)] = rows[name]
        return out

    single, before = summed("pair & 4294967295"), summed("shiftright(pair, 32)")  # a row for each token of the vocabulary
    return {name: ((n + 0.5) / (n.sum() + 0.5 * len(n)), before[name]) for name, n in single.items()}


def cross_entropy_difference(docs: DataFrame, chosen: DataFrame, tokenizer_file: str,
                             doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document with the loss a token under both models and their ``difference``.

    The background model counts all documents.  The target model counts all
    those whose id is in ``chosen``.  A low difference means close to the target.  A text
    without tokens scores 0; repeated rows and null ids are scored like others.
    The tokenizer may know up to 65,536 tokens.
    """
    picked = chosen.select(F.col(doc_id).cast(docs.schema[doc_id].dataType).alias("doc_id")).where("doc_id is not null").distinct()
    likely = docs.sparkSession.sparkContext.broadcast(sieve(picked))
    place = F.expr(f"pmod(xxhash64(doc_id), {SIEVE})")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).withColumns(
        {"bucket": F.bitmap_bucket_number(place), "bit": F.bitmap_bit_position(place)})
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, block, held = word_ids(tokenizer_file), TaskContext.get().partitionId() << 36, 0
        for batch in batches:
            found, blocks = [], []
            for ids in table.encode([value or "" for value in batch["text"].to_pylist()], 0):
                if held >= BLOCK:
                    block, held = block + 1, 0
                found.append(np.frombuffer(ids, "<u4")[:-1].astype("<u2").tobytes())
                blocks.append(block)
                held += len(ids) // 4
            bit = batch["bit"].to_numpy()
            maybe = likely.value[batch["bucket"].to_numpy(), bit >> 3] >> (bit & 7) & 1 == 1
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.binary()), pa.array(blocks, pa.int64()), pa.array(maybe)],
                                             ["doc_id", "ids", "block", "maybe"])

    tokens = saved(rows.mapInArrow(encoded, f"doc_id {id_type}, ids binary, block long, maybe boolean"), "tokens")
    pairs = saved(tokens.select("block", "ids").mapInArrow(counted, "block long, pair long, n long"), "pairs")
    # The sieve keeps most other documents out of this join, which then decides.
    target = tokens.where("maybe").join(picked, "doc_id").select(F.lit(0).cast("long").alias("block"), "ids").mapInArrow(counted, "block long, pair long, n long")
    totals = pairs.select("pair", F.col("n").alias("all_docs"), F.lit(0).cast("long").alias("target")).unionByName(
        target.select("pair", F.lit(0).cast("long").alias("all_docs"), F.col("n").alias("target")))
    totals = saved(totals.groupBy("pair").agg(F.sum("all_docs").alias("all_docs"), F.sum("target").alias("target")), "totals")
    shared = docs.sparkSession.sparkContext.broadcast(shares(totals))

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        ids, sizes, names = texts["ids"].to_pylist(), [], known["pair"].to_numpy()
        order = np.argsort(names)
        losses: dict[str, list[np.ndarray]] = {"target_loss": [], "background_loss": []}
        for part in parts_of(ids):
            size, pairs = pairs_of(ids[part])
            sizes.append(size)
            at = order[np.searchsorted(names, pairs, sorter=order)] if len(pairs) else pairs
            row = np.repeat(np.arange(len(size)), size)
            for name, column in (("target", "target_loss"), ("all_docs", "background_loss")):
                share, before = shared.value[name]
                chance = (known[name].to_numpy()[at] + PRIOR * share[pairs & 0xFFFFFFFF]) / (before[pairs >> 32] + PRIOR)
                losses[column].append(np.bincount(row, -np.log(chance), len(size)) / np.maximum(size, 1))
        return pa.table({"doc_id": texts["doc_id"], "n_tokens": np.concatenate(sizes), **{name: np.concatenate(loss) for name, loss in losses.items()}})

    known = pairs.select("block", "pair").join(totals, "pair")
    scored = tokens.select("block", "doc_id", "ids").groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        score, f"doc_id {id_type}, n_tokens long, target_loss double, background_loss double")
    return scored.withColumn("difference", F.col("target_loss") - F.col("background_loss"))
