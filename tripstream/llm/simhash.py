"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints of 64 bits that differ in at most ``distance`` bits agree on
two or more of ``distance + 2`` blocks of bits.  So fingerprints are grouped by
every pair of blocks, and only those that share one are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstream.llm.components import connected
from tripstream.llm.storage import saved

SEED = 42
CROWD = 4096


def fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of the word shingles; zero without words.

    A-Z count as a-z, words end at ASCII white space, and a text of fewer
    words than a shingle is one shingle.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    total = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", total)
    ones = np.zeros(64, np.int64)
    for at in range(0, total, 1 << 14):
        bits = np.unpackbits(hashes[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(text: str, shingle: int):
    """Column expression: the fingerprint of a text column."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(value, shingle) for value in texts], dtype="int64")

    return of(F.col(text))


def block_masks(distance: int) -> list[int]:
    """Signed bit masks, one for each pair of blocks."""
    edges = np.linspace(0, 64, distance + 3).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]


def apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of differing bits of signed fingerprints."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def spanning(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect what is near in one large group, one for each fingerprint at most."""
    found, left = [], prints
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            near = apart(left, one) <= distance
            if near.any():
                found += [(int(one), int(other)) for other in left[near]]
                queue += list(left[near])
                left = left[~near]
    return found


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` between distinct values of ``prints.fingerprint``, which connect all that are near.

    A group of more than CROWD fingerprints is split into slots, and each pair
    of slots is compared by itself; so no link is lost and no task holds a
    whole group.
    """
    keys = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in block_masks(distance)))
    keyed = prints.select("fingerprint", F.posexplode(keys).alias("block", "key"))
    crowded = keyed.groupBy("block", "key").count().where(F.col("count") > CROWD)
    crowded = crowded.select("block", "key", F.ceil(F.col("count") / CROWD).alias("slots"))
    dealt = keyed.join(crowded, ["block", "key"], "left").withColumn("slots", F.coalesce("slots", F.lit(1)))
    dealt = dealt.withColumn("slot", F.expr("pmod(xxhash64(fingerprint), slots)"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0L, slots - 1)")))
    grouped = dealt.select(
        F.xxhash64("block", "key", F.least("slot", "other"), F.greatest("slot", "other")).alias("group"), "fingerprint")

    def compare(group: np.ndarray, value: np.ndarray) -> pd.DataFrame:
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        sizes = np.diff(np.r_[starts, len(group)])
        links = [link for at, size in zip(starts[sizes > 32], sizes[sizes > 32])
                 for link in spanning(value[at:at + size], distance)]
        a, b = [np.array(links, np.int64).reshape(-1, 2)[:, i] for i in (0, 1)]
        small = np.repeat(sizes <= 32, sizes)
        group, value = group[small], value[small]
        for step in range(1, 32):
            at = np.flatnonzero(group[step:] == group[:-step])
            if not len(at):
                break
            at = at[apart(value[at], value[at + step]) <= distance]
            a, b = np.r_[a, value[at]], np.r_[b, value[at + step]]
        return pd.DataFrame({"a": a, "b": b})

    def runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group = value = np.empty(0, np.int64)
        for frame in frames:
            group, value = np.r_[group, frame["group"].to_numpy()], np.r_[value, frame["fingerprint"].to_numpy()]
            whole = int(np.searchsorted(group, group[-1])) if len(group) else 0
            if whole:
                yield compare(group[:whole], value[:whole])
                group, value = group[whole:], value[whole:]
        if len(group):
            yield compare(group, value)

    return grouped.repartition("group").sortWithinPartitions("group").mapInPandas(runs, "a long, b long")


def groups(prints: DataFrame, distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to the ``root`` fingerprint of its near-duplicate group."""
    distinct = prints.select("fingerprint").distinct()
    roots = connected(near_links(distinct, distance))
    return distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int, distance: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    Fingerprints link at ``distance`` or fewer differing bits; ``component_id``
    is the smallest id of a group (null if all its ids are null).  Texts without
    words share fingerprint zero.  Repeated rows stay repeated.
    """
    prints = saved(docs.select(F.col(doc_id).alias("doc_id"), fingerprints(text, shingle).alias("fingerprint")), "prints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    member = saved(first.join(groups(prints, distance), "fingerprint"), "members")
    named = member.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(member.join(named, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int, distance: int, doc_id: str = "doc_id",
                            text: str = "text") -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id, null ids last.

    Of rows with equal ids any one may stay.  Columns and their order do not change.
    """
    rows = saved(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at"),
                             fingerprints(text, shingle).alias("fingerprint")), "rows")
    rank = F.struct(F.col(f"row.`{doc_id}`").isNull().alias("unnamed"), F.col(f"row.`{doc_id}`").alias("id"), "at")
    first = rows.groupBy("fingerprint").agg(F.min(rank).alias("first"))
    kept = first.join(groups(rows, distance), "fingerprint").groupBy("root").agg(F.min("first").alias("first"))
    return rows.join(kept.select(F.col("first.at").alias("at")), "at", "left_semi").select("row.*")
