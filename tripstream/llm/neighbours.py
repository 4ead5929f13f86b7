"""Approximate nearest neighbours by largest inner product, over balanced posting lists.

Vectors are grouped around centroids learnt from a sample.  A vector near the
border of several groups is put into each of them.  A graph over the centroids,
held in memory, finds the lists of a query, and lists whose centroid is much
farther away than the nearest one are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstream.llm.storage import saved

SLOT = 4096
#: A query reads this many lists at least, also if it is itself a centroid and all others are far.
LEAST = 16


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


class CentroidGraph:
    """Centroids of a sample, each linked to its nearest ones.

    Vectors get one more component that makes all lengths equal, so the
    largest inner product is the smallest distance.
    """

    def __init__(self, sample: np.ndarray, lists: int, longest: float, links: int = 24):
        self.longest = longest
        points, chance = self.lifted(sample), np.random.default_rng(7)
        lists = max(1, min(lists, len(points)))
        centres = points[chance.permutation(len(points))[:lists]]
        for _ in range(12):
            nearest = np.concatenate([distances(points[at:at + 2048], centres).argmin(1) for at in range(0, len(points), 2048)])
            sizes = np.bincount(nearest, minlength=lists)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, points)
            centres = sums / np.maximum(sizes, 1)[:, None]
            low, high = np.flatnonzero(sizes < 0.2 * len(points) / lists), np.argsort(-sizes)
            for empty, full in zip(low, high):  # a nearly empty list takes over a part of a full one
                members = np.flatnonzero(nearest == full)
                centres[empty] = points[chance.choice(members)]
        self.centres = centres
        near = min(links, lists)
        order = np.concatenate([np.argsort(distances(centres[at:at + 512], centres), 1)[:, :near] for at in range(0, lists, 512)])
        self.links = np.c_[order, chance.integers(0, lists, (lists, 8))]  # far links keep the graph in one piece
        self.starts = np.arange(0, lists, max(1, lists // 32))

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        return np.c_[scaled, np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(1)))]

    def nearest(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids found for each point, and their distances, nearest first.

        All points walk the graph together: each opens the nearest centroid it
        hasn't opened yet, until it has opened all it holds.
        """
        count, lists = len(points), len(self.centres)
        width = min(width, lists)
        if width * self.links.shape[1] >= lists:  # the walk would meet nearly all of them, one step at a time
            far = distances(points, self.centres)
            order = np.argsort(far, 1, kind="stable")[:, :width]
            return order, np.sqrt(np.take_along_axis(far, order, 1))
        met, opened = np.zeros((count, lists), bool), np.zeros((count, lists), bool)
        far = np.full((count, lists), np.inf, np.float32)
        met[:, self.starts] = True
        far[:, self.starts] = distances(points, self.centres[self.starts])
        active = np.arange(count)
        while len(active):
            held = np.where(opened[active], np.inf, far[active])
            at = held.argmin(1)
            limit = np.partition(far[active], width - 1, 1)[:, width - 1]
            go = held[np.arange(len(active)), at] <= np.where(np.isinf(limit), np.finfo(np.float32).max, limit)
            active, at = active[go], at[go]
            opened[active, at] = True
            rows, to = np.repeat(active, self.links.shape[1]), self.links[at].ravel()
            new = ~met[rows, to]
            rows, to = rows[new], to[new]
            met[rows, to] = True
            far[rows, to] = ((points[rows] - self.centres[to]) ** 2).sum(1)
        order = np.argsort(far, 1, kind="stable")[:, :width]
        return order, np.sqrt(np.take_along_axis(far, order, 1))


def usable(vectors: pd.Series) -> np.ndarray:
    """True for vectors that are neither null nor zero and have finite components only."""
    return np.array([v is not None and len(v) > 0 and bool(np.isfinite(a := np.asarray(v, float)).all() and a.any())
                     for v in vectors], bool)


def least_scores(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th largest inner product of each query with these rows but itself: no row of its result can score less."""
    if len(ids) <= k:
        return np.full(len(queries), -np.inf)
    scores = queries @ vectors.T
    scores[query_ids[:, None] == ids] = -np.inf
    return np.partition(scores, -k, axis=1)[:, -k]


def best(queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` rows of largest inner product for each query, ties to smaller ids, without the query itself.

    Rows below the query's ``least`` score are left out.
    """
    out = []
    blocks = (queries[at:at + 256] @ vectors.T for at in range(0, len(queries), 256))
    for rough, query, name, low in zip(chain.from_iterable(blocks), queries, query_ids, least):
        rough[ids == name] = -np.inf
        count = min(k, int((ids != name).sum()))
        if not count:
            continue
        edge = max(low, np.partition(rough, len(rough) - count)[len(rough) - count])
        near = np.flatnonzero(rough >= edge - 1e-9 * max(1.0, abs(edge)))
        score = (vectors[near] * query).sum(1)  # the same order of sums for each row, so equal vectors tie
        order = np.lexsort((ids[near], -score))[:count]
        out.append(pd.DataFrame({"query_id": name, "vec_id": ids[near][order], "score": score[order]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype(
        {"query_id": "int64", "vec_id": "int64", "score": "float64"})


def reach(graph: CentroidGraph, sample: np.ndarray, k: int, copies: int, copy_ratio: float, recall: float) -> tuple[int, float]:
    """How many lists a query must read, and how much farther than the nearest one, to find ``recall`` of its neighbours.

    Measured on 300 vectors of the sample against all of it.  In the whole table the
    neighbours are nearer, and so easier to find.
    """
    rows = np.random.default_rng(3).permutation(len(sample))[:300]
    count = min(k, len(sample) - 1)
    if not count:
        return 1, 1.0
    lists, far = graph.nearest(graph.lifted(sample), max(copies, 16))
    held = (far <= far[:, :1] * copy_ratio + 1e-9) & (np.arange(lists.shape[1]) < copies)
    queries = sample[rows]
    scores = queries @ sample.T
    scores[np.arange(len(rows)), rows] = -np.inf
    near = np.argpartition(-scores, count - 1, axis=1)[:, :count]
    away = np.sqrt(distances(np.c_[queries / np.sqrt((queries * queries).sum(1))[:, None], np.zeros(len(rows))], graph.centres))
    place, row = away.argsort(1).argsort(1), np.arange(len(rows))[:, None, None]
    first = np.where(held[near], place[row, lists[near]], len(graph.centres)).min(2)
    ratio = np.where(held[near], away[row, lists[near]], np.inf).min(2) / np.maximum(away.min(1), 1e-9)[:, None]
    share = (1 + recall) / 2  # either limit may lose half of what may be lost
    return int(np.quantile(first, share)) + 1, float(np.quantile(ratio, share))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, list_size: int = 250, sample: int = 20_000,
            copies: int = 4, copy_ratio: float = 1.1, recall: float = 0.95) -> DataFrame:
    """For each query its ``k`` best rows: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Both tables have ``vec_id`` (long) and ``embedding``.  At most ``sample``
    vectors fit the centroids; all are indexed.  A vector goes to at most
    ``copies`` lists within ``copy_ratio`` of its nearest centroid's distance,
    a query reads as many lists, up to such a ratio, as finding the share ``recall``
    of the neighbours takes (see ``reach``): few where vectors form groups, a large share
    of all where they have no common directions.  Lists and
    their queries are split into slots of about SLOT rows.  Rows with a null id
    or an unusable vector take no part, and equal rows count once.  Shorter vectors are continued with zeros.
    """
    spark = vectors.sparkSession

    def valid(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame[usable(frame["embedding"])]
            yield frame.assign(length=[float(np.square(np.asarray(v, float)).sum()) for v in frame["embedding"]])

    shape = "vec_id long, embedding array<double>, length double"
    chosen = [f.where("vec_id is not null").selectExpr("vec_id", "cast(embedding as array<double>) embedding") for f in (vectors, queries)]
    stored, asked = (saved(frame.mapInPandas(valid, shape), "vectors") for frame in chosen)
    width = F.size("embedding")
    total, longest, least, most = stored.agg(F.count("*"), F.max("length"), F.min(width), F.max(width)).first()
    shortest, widest = asked.agg(F.min(width), F.max(width)).first()
    empty = "query_id long, rank int, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], empty)
    if len({least, most, shortest or most, widest or most}) > 1:
        full = F.expr(f"concat(embedding, array_repeat(0d, {max(most, widest or 0)} - size(embedding)))")
        stored, asked = stored.withColumn("embedding", full), asked.withColumn("embedding", full)
    rows = stored.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vec_id", "embedding").toPandas()
    lists = min(-(-total // list_size), max(1, len(rows) // 8))
    points = np.stack(rows["embedding"])
    centroids = CentroidGraph(points, lists, float(np.sqrt(longest)))
    probes, probe_ratio = reach(centroids, points, k, copies, copy_ratio, recall)
    graph, known = spark.sparkContext.broadcast(centroids), spark.sparkContext.broadcast((points, rows["vec_id"].to_numpy()))

    def placed(width: int, ratio: float, query: bool):
        def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for at in range(0, len(frame), 1024):
                    part = frame.iloc[at:at + 1024]
                    points, least = np.stack(part["embedding"]), np.zeros(len(part))
                    if query:
                        least = least_scores(points, part["vec_id"].to_numpy(), *known.value, k)
                        # only the direction of a query matters
                        points = np.c_[points / np.sqrt((points * points).sum(1))[:, None], np.zeros(len(points))]
                    else:
                        points = graph.value.lifted(points)
                    found, far = graph.value.nearest(points, max(width, 16))
                    column = np.arange(found.shape[1])
                    keep = ((far <= far[:, :1] * ratio + 1e-9) | query & (column < LEAST)) & (column < width)
                    row, column = np.nonzero(keep)
                    yield pd.DataFrame({"list": found[row, column], "vec_id": part["vec_id"].to_numpy()[row],
                                        "embedding": part["embedding"].to_numpy()[row], "least": least[row]})
        return place

    shape = "list long, vec_id long, embedding array<double>, least double"
    postings = saved(stored.mapInPandas(placed(copies, copy_ratio, False), shape), "postings")
    probed = saved(asked.mapInPandas(placed(probes, probe_ratio, True), shape), "probes")

    def slots(frame: DataFrame, name: str) -> DataFrame:
        return frame.groupBy("list").agg(F.ceil(F.count("*") / SLOT).alias(name))

    sizes = F.broadcast(slots(postings, "parts").join(slots(probed, "blocks"), "list"))  # a row for each centroid
    part, block = F.expr("pmod(xxhash64(vec_id), parts)"), F.expr("pmod(xxhash64(vec_id), blocks)")
    left = postings.join(sizes, "list").select("list", part.alias("part"), F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"), "vec_id", "embedding")
    right = probed.join(sizes, "list").select("list", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"), block.alias("block"), "vec_id", "embedding", "least")

    def search(stored_rows: pd.DataFrame, asked_rows: pd.DataFrame) -> pd.DataFrame:
        if not len(stored_rows) or not len(asked_rows):
            return best(np.empty((0, 1)), np.empty(0), np.empty(0), np.empty((0, 1)), np.empty(0), k)
        return best(np.stack(asked_rows["embedding"]), asked_rows["vec_id"].to_numpy(), asked_rows["least"].to_numpy(),
                    np.stack(stored_rows["embedding"]), stored_rows["vec_id"].to_numpy(), k)

    def sampled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The best rows of the sample, which are the least that a query gets."""
        for frame in frames:
            if len(frame):
                yield best(np.stack(frame["embedding"]), frame["vec_id"].to_numpy(), np.full(len(frame), -np.inf), *known.value, k)

    by = ["list", "part", "block"]
    shape = "query_id long, vec_id long, score double"
    found = left.groupBy(*by).cogroup(right.groupBy(*by)).applyInPandas(search, shape).union(asked.mapInPandas(sampled, shape))
    order = "row_number() over (partition by query_id order by score desc, vec_id)"
    ranked = found.distinct().withColumn("rank", F.expr(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
