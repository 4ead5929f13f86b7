"""Hard negatives: rows of another label that an anchor scores nearly as high as its positives.

Scores are inner products of whole numbers, so they are exact.  Anchors are taken in
blocks of bounded size; each block is multiplied with all rows, tile by tile,
by Strassen's method.  The best rows so far are kept in small heaps that can be
merged: within a task from tile to tile, and then between the tasks by Spark.  The
first pass finds the positives, the second one the negatives within the
score window of each positive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstream.llm.storage import saved
from tripstream.session import run_dir

TILE = 1024
#: Tiles whose shorter side is at most this are multiplied directly.
LEAF = 32
LOWEST = np.iinfo(np.int64).min
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def plain_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of whole numbers, in floating point where no sum can leave its exact range."""
    if a.size and b.size and int(np.abs(a).max()) * int(np.abs(b).max()) * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for int64, with seven products of half the size instead of eight; odd sides are padded with zeros.

    Additions are exact, also where they wrap around: the result is right whenever it fits 64 bits.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return plain_product(a, b)
    if rows % 2 or inner % 2 or columns % 2:
        a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
        b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
        return strassen(a, b)[:rows, :columns]
    r, i, c = rows // 2, inner // 2, columns // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    out = np.empty((rows, columns), np.int64)
    diagonal = strassen(a11 + a22, b11 + b22)
    left, right = strassen(a21 + a22, b11), strassen(a11 + a12, b22)
    upper, lower = strassen(a11, b12 - b22), strassen(a22, b21 - b11)
    out[:r, :c] = diagonal + lower - right + strassen(a12 - a22, b21 + b22)
    out[:r, c:] = upper + right
    out[r:, :c] = left + lower
    out[r:, c:] = diagonal - left + upper + strassen(a21 - a11, b11 + b12)
    return out


class Heaps:
    """The ``size`` best rows of each of many slots: highest score first, then smallest id.

    ``least`` is the score that a row of each slot needs at least to get in.
    """

    def __init__(self, least: np.ndarray, size: int):
        self.least, self.size = least.copy(), size
        self.slots = self.scores = self.ids = np.empty(0, np.int64)

    def merge(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        slots, scores, ids = (np.concatenate(pair) for pair in ((self.slots, slots), (self.scores, scores), (self.ids, ids)))
        order = np.lexsort((ids, ~scores, slots))
        slots, scores, ids = slots[order], scores[order], ids[order]
        place = np.arange(len(slots)) - np.searchsorted(slots, slots)
        last = place == self.size - 1
        self.least[slots[last]] = scores[last]
        self.slots, self.scores, self.ids = (values[place < self.size] for values in (slots, scores, ids))

    def offer(self, slots: np.ndarray, scores: np.ndarray, fits: np.ndarray, ids: np.ndarray) -> None:
        """Take what is good enough of a tile: a row for each slot, a column for each id, where ``fits`` holds."""
        fits = fits & (scores >= self.least[slots][:, None])
        rows = np.flatnonzero(fits.any(1))
        if not len(rows):
            return
        fits, scores = fits[rows], scores[rows]
        if scores.shape[1] > self.size:  # a tile adds no more than its own best
            best = np.partition(np.where(fits, scores, LOWEST), -self.size, axis=1)[:, -self.size]
            fits &= scores >= best[:, None]
        row, column = np.nonzero(fits)
        self.merge(slots[rows[row]], scores[row, column], ids[column])


def whole_vectors(rows: DataFrame, scale: int, vec_id: str, label: str, embedding: str) -> DataFrame:
    """Rows that can take part, as ``vec_id, label, vector`` with each component x as floor(scale * x).

    Null ids, labels, vectors and components, NaN and infinity rule a row out, and so does
    a vector whose squared length does not fit 64 bits: all other products then do.
    """
    usable = rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"),
                         F.col(embedding).cast("array<double>").alias("vector")).dropna()
    usable = usable.where("forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    usable = usable.where(f"aggregate(vector, 0d, (sum, x) -> sum + pow(floor({scale}d * x), 2)) < 9.2e18")
    return usable.withColumn("vector", F.expr(f"transform(vector, x -> floor({scale}d * x))"))


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of one int64 matrix of at least ``width`` columns; shorter ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def percent(scores: np.ndarray, share: int) -> np.ndarray:
    """That share of the scores, rounded down, without leaving 64 bits on the way."""
    return scores // 100 * share + scores % 100 * share // 100


class Anchors:
    """A block of anchors, ordered by label so that few tiles hold both an anchor and a row of its label."""

    def __init__(self, rows: pa.Table):
        self.known: dict[object, int] = {}
        labels = np.array([self.known.setdefault(label, len(self.known)) for label in rows["label"].to_pylist()], np.int64)
        order = np.argsort(labels, kind="stable")
        self.ids, self.labels = rows["vec_id"].to_numpy()[order], labels[order]
        self.vectors = matrix(rows["vector"].combine_chunks(), 0)[order]

    def tiles(self, batches: Iterator[pa.RecordBatch], same: bool) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Scores of anchors with all rows: the anchors, the rows' ids, the scores, and which pairs count.

        These are the pairs of equal labels if ``same``, without the anchor itself, else all others.
        """
        for batch in batches:
            labels = np.array([self.known.get(label, -1) for label in batch["label"].to_pylist()], np.int64)
            order = np.argsort(labels, kind="stable")
            ids, labels, vectors = batch["vec_id"].to_numpy()[order], labels[order], matrix(batch["vector"], self.vectors.shape[1])[order]
            mine = np.pad(self.vectors, ((0, 0), (0, vectors.shape[1] - self.vectors.shape[1])))
            for a in (slice(at, at + TILE) for at in range(0, len(mine), TILE)):
                for b in (slice(at, at + TILE) for at in range(0, len(ids), TILE)):
                    equal = self.labels[a][:, None] == labels[b]
                    pairs = equal & (self.ids[a][:, None] != ids[b]) if same else ~equal
                    if pairs.any():
                        yield a, ids[b], strassen(mine[a], vectors[b].T), pairs


def best_of_all(found: DataFrame, size: int) -> DataFrame:
    """Merge the heaps of all tasks; ``rank`` starts at 1."""
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   scale: int = 256, block: int = 50_000, vec_id: str = "vec_id", label: str = "label",
                   embedding: str = "embedding") -> DataFrame:
    """For each anchor and each of its best ``positives``, up to ``negatives`` rows of another label.

    A negative scores between ``low`` and ``high`` percent of the positive.  Higher
    scores come first, then smaller ids; ``rank`` counts from 1.  An anchor with
    fewer positives or negatives has fewer rows.  Which rows take part is said in
    ``whole_vectors``; among vectors of different lengths, the shorter ones are continued
    with zeros.  A row with the anchor's own id is never its positive; otherwise repeated
    rows count each.  Up to ``block`` anchors are in memory at a time.
    """
    spark = rows.sparkSession
    stored = saved(whole_vectors(rows, scale, vec_id, label, embedding), "vectors")
    chosen = saved(whole_vectors(anchors, scale, vec_id, label, embedding).withColumn("number", F.monotonically_increasing_id()), "anchors")
    blocks, out = -(-chosen.count() // block), run_dir(spark, "hard-negatives")

    for at in range(blocks):
        own = spark.sparkContext.broadcast(Anchors(chosen.where(F.col("number") % blocks == at).drop("number").toArrow()))
        best = best_of_all(stored.mapInArrow(positives_of(own, positives), "slot long, score long, vec_id long"), positives).toArrow()
        windows = spark.sparkContext.broadcast(tuple(best[name].to_numpy() for name in ("slot", "score", "vec_id")))
        found = stored.mapInArrow(negatives_of(own, windows, negatives, low, high),
                                  "slot long, score long, vec_id long, anchor_id long, positive_id long, positive_score long")
        best_of_all(found, negatives).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.parquet(f"{out}/{at}")
        own.unpersist()
        windows.unpersist()
    return spark.read.schema(RESULT).parquet(*(f"{out}/{at}" for at in range(blocks))) if blocks else spark.createDataFrame([], RESULT)


def positives_of(anchors, size: int):
    """A task that finds the best rows of each anchor's own label; the slot is the anchor's place in its block."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = anchors.value
        slots, heaps = np.arange(len(own.ids)), Heaps(np.full(len(own.ids), LOWEST), size)
        for at, ids, scores, pairs in own.tiles(batches, same=True):
            heaps.offer(slots[at], scores, pairs, ids)
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (heaps.slots, heaps.scores, heaps.ids)], ["slot", "score", "vec_id"])
    return task


def negatives_of(anchors, windows, size: int, low: int, high: int):
    """A task that finds the best rows of other labels in each score window; the slot is the window's place."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, (anchor, positive_scores, positive_ids) = anchors.value, windows.value
        order = np.argsort(anchor, kind="stable")
        anchor, positive_scores, positive_ids = anchor[order], positive_scores[order], positive_ids[order]
        lowest, highest = -percent(-positive_scores, low), percent(positive_scores, high)
        heaps = Heaps(lowest, size)
        for at, ids, scores, pairs in own.tiles(batches, same=False):
            slots = np.arange(*np.searchsorted(anchor, [at.start, at.stop]))
            if len(slots):
                row = anchor[slots] - at.start
                near = scores[row]
                heaps.offer(slots, near, pairs[row] & (near <= highest[slots][:, None]), ids)
        slots = heaps.slots
        yield pa.RecordBatch.from_arrays(
            [pa.array(v) for v in (slots, heaps.scores, heaps.ids, own.ids[anchor[slots]], positive_ids[slots], positive_scores[slots])],
            ["slot", "score", "vec_id", "anchor_id", "positive_id", "positive_score"])
    return task
