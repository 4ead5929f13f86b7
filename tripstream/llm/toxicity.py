"""Tag toxic words with a linear-chain conditional random field, and score documents from the tags.

Each word is in one of two states, toxic or not.  Word forms and their
beginnings and ends give the odds of a word alone, and the chain adds what the
neighbours say.  Forward and backward passes give each word's probability.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
CELLS = 1 << 21


def features(word: str) -> list[int]:
    """Table cells of a word, its beginnings and its ends."""
    parts = [word, *(f"{word[:n]}-" for n in range(3, min(len(word), 10))), *(f"-{word[-n:]}" for n in range(3, min(len(word), 6)))]
    return [crc32(part.encode()) % CELLS for part in parts]


def chain(odds: np.ndarray, lengths: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log odds of each word, for texts whose words stand one after the other in ``odds``.

    ``links`` holds the potentials of neighbouring states.  All texts advance
    together, so a pass has as many steps as the longest text has words.
    """
    (t00, t01), (t10, t11) = np.exp(links)
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    longest = int(lengths.max(initial=0))
    alive = np.searchsorted(-lengths[order], -np.arange(longest), side="left")
    forward, backward = np.empty_like(odds), np.zeros_like(odds)
    state = np.zeros(len(lengths))
    for step, count in enumerate(alive):
        at = starts[:count] + step
        if step:
            before = np.exp(state[:count])
            state[:count] = np.clip(odds[at] + np.log((t01 + t11 * before) / (t00 + t10 * before)), -30, 30)
        else:
            state[:count] = np.clip(odds[at], -30, 30)
        forward[at] = state[:count]
    for step in range(longest - 2, -1, -1):
        at = starts[:alive[step + 1]] + step
        after = np.exp(np.clip(odds[at + 1] + backward[at + 1], -30, 30))
        backward[at] = np.log((t10 + t11 * after) / (t00 + t01 * after))
    return forward, backward


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton's method, with a small ridge."""
    theta = np.zeros(rows.shape[1])
    for _ in range(30):
        p = sigmoid(rows @ theta)
        slope = rows.T @ (weights * (labels - p)) - 0.01 * theta
        theta += np.linalg.solve((rows * (weights * p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(len(theta)), slope)
    return theta


class ToxicTagger:
    """The trained field.  Learns from texts with document labels.

    A word of a toxic text is labelled toxic if it, or its beginning or end,
    turns up in a share of at least LEAST of the toxic texts, and in a far
    smaller one of the others.  Training reads the words in stretches of up to
    ``stretch``, scoring reads whole texts.
    """

    RATIO, LEAST, REST = 25.0, 0.02, 6.0

    def __init__(self, texts: list[str], toxic: list[int], toxic_share: float, rounds: int = 60, stretch: int = 64):
        labels = np.array(toxic, float)
        words = [WORD.findall(text.lower()) for text in texts]
        known = {word: i for i, word in enumerate(dict.fromkeys(w for doc in words for w in doc))}
        sizes: list[int] = []

        def cells():
            for word in known:
                found = features(word)
                sizes.append(len(found))
                yield from found

        flat = np.fromiter(cells(), np.int32)
        owner = np.repeat(np.arange(len(known), dtype=np.int32), sizes)
        ids = [np.fromiter(map(known.__getitem__, doc), np.int32, len(doc)) for doc in words]
        train = np.arange(len(texts)) % 3 != 2  # the rest fits the scale of document scores
        self.weights = np.zeros(CELLS)
        self.links = np.zeros((2, 2))
        self.memo: dict[str, float] = {}

        copies: set[tuple[str, ...]] = set()  # of near copies, known by their longest words, one counts
        seen = np.zeros((2, CELLS))
        first = np.r_[0, np.cumsum(sizes, dtype=np.int64)]
        for at in np.flatnonzero(train):
            longest = tuple(sorted(set(words[at]), key=lambda word: (-len(word), word))[:2])
            if longest in copies:
                continue
            copies.add(longest)
            found = [flat[first[w]:first[w + 1]] for w in np.unique(ids[at])]
            if found:
                seen[int(labels[at]), np.unique(np.concatenate(found))] += 1
        counts = np.maximum(1, [np.sum(train & (labels == 0)), np.sum(train & (labels == 1))])
        ratio = (seen[1] + 0.1) / counts[1] / ((seen[0] + 0.5) / counts[0])
        telling = (ratio >= self.RATIO) & (seen[1] >= max(3, self.LEAST * counts[1]))
        marked = np.bincount(owner, telling[flat], minlength=len(known)) > 0

        chosen = [ids[i] for i in np.flatnonzero(train)]
        tokens = np.concatenate([np.empty(0, np.int32), *chosen])
        target = np.concatenate([np.empty(0), *(marked[ids[i]] * labels[i] for i in np.flatnonzero(train))])
        lengths = np.array([min(stretch, len(doc) - at) for doc in chosen for at in range(0, len(doc), stretch)], np.int64)
        self.bias = -self.REST
        if len(tokens):
            self.learn(tokens, target, lengths, owner, flat, len(known), rounds)
        held = ~train if (~train).any() else train
        rows = np.array([self.summary(p) for p in self.probabilities([t for t, h in zip(texts, held) if h])])
        share = max(labels[held].mean(), 1e-3)
        weights = np.where(labels[held] == 1, toxic_share / share, (1 - toxic_share) / max(1 - share, 1e-3))
        self.scale = fit_logistic(rows, labels[held], weights)

    def learn(self, tokens: np.ndarray, target: np.ndarray, lengths: np.ndarray, owner: np.ndarray, flat: np.ndarray,
              n_words: int, rounds: int) -> None:
        """Maximise the likelihood of the word labels, with a ridge, by steps of adapted size."""
        theta = np.r_[self.weights, self.links.ravel(), self.bias]
        mean, square = np.zeros_like(theta), np.zeros_like(theta)
        last = np.zeros(len(tokens), bool)
        last[np.cumsum(lengths) - 1] = True
        pairs = np.flatnonzero(~last)
        true_pairs = np.bincount((2 * target[pairs] + target[pairs + 1]).astype(int), minlength=4)
        for turn in range(1, rounds + 1):
            links = theta[CELLS:CELLS + 4].reshape(2, 2)
            odds = (np.bincount(owner, theta[flat], minlength=n_words) + theta[-1])[tokens]
            forward, backward = chain(odds, lengths, links)
            p = sigmoid(forward + backward)
            after = odds[pairs + 1] + backward[pairs + 1]
            joint = np.exp(np.stack([np.full(len(pairs), links[0, 0]), links[0, 1] + after, links[1, 0] + forward[pairs],
                                     links[1, 1] + forward[pairs] + after]).clip(-60, 60))
            joint /= joint.sum(axis=0)
            miss = target - p
            by_word = np.bincount(tokens, miss, minlength=n_words)
            slope = np.r_[np.bincount(flat, by_word[owner], minlength=CELLS), true_pairs - joint.sum(axis=1), miss.sum()]
            slope[:CELLS] -= 0.05 * theta[:CELLS]
            mean = 0.8 * mean + 0.2 * slope
            square = 0.95 * square + 0.05 * slope ** 2
            theta += 0.2 * (mean / (1 - 0.8 ** turn)) / (np.sqrt(square / (1 - 0.95 ** turn)) + 1e-3)
        self.weights, self.links, self.bias = theta[:CELLS].astype(np.float32), theta[CELLS:CELLS + 4].reshape(2, 2), theta[-1]

    def odds(self, words: list[str]) -> np.ndarray:
        memo = self.memo
        if len(memo) > 600_000:
            memo.clear()
        for word in words:
            if word not in memo:
                memo[word] = float(self.weights[features(word)].sum()) + self.bias
        return np.fromiter(map(memo.__getitem__, words), float, len(words))

    def probabilities(self, texts: list[str]) -> list[np.ndarray]:
        """For each text, the probability of each of its words to be toxic."""
        parts = [self.odds(WORD.findall(text.lower())) for text in texts]
        lengths = np.array([len(part) for part in parts], np.int64)
        if not lengths.sum():
            return parts
        forward, backward = chain(np.concatenate(parts), lengths, self.links)
        return np.split(sigmoid(forward + backward), np.cumsum(lengths)[:-1])

    @staticmethod
    def summary(p: np.ndarray) -> list[float]:
        """What a document's score depends on: the expected number of toxic words, and the surest one."""
        total = float(p.sum())
        return [1.0, np.log(total + 0.01), float(p.max(initial=0)), total / (len(p) + 10)]

    def score(self, texts: list[str]) -> list[tuple[float, list[int]]]:
        """Score from 0 to 1, and begin and end of each word that is more likely toxic than not."""
        out = []
        for text, p in zip(texts, self.probabilities(texts)):
            value = float(sigmoid(np.array(self.summary(p)) @ self.scale))
            bad, places = set(np.flatnonzero(p >= 0.5).tolist()), []
            if bad:
                places = [edge for i, m in enumerate(WORD.finditer(text.lower())) if i in bad for edge in m.span()]
            out.append((value, places))
        return out


class SameScore:
    """Stands in for a tagger where the labels don't differ: every text gets the same score and no spans."""

    def __init__(self, value: float):
        self.value = value

    def score(self, texts: list[str]) -> list[tuple[float, list[int]]]:
        return [(self.value, []) for _ in texts]


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
          sample: int = 1500) -> ToxicTagger | SameScore:
    """Fit on at most ``sample`` labelled documents of each class, picked by the hash of their id.

    If all labels say toxic, every text will score 1; without labels of a toxic text, 0.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("toxic"))
    known = known.where("doc_id is not null and toxic in (0, 1)").distinct()
    counts = dict(known.groupBy("toxic").count().collect())
    if len(counts) < 2:
        return SameScore(float(1 in counts))
    order = [F.xxhash64("doc_id"), "doc_id"]
    picked = known.where("toxic = 1").orderBy(*order).limit(sample).union(known.where("toxic = 0").orderBy(*order).limit(sample))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(picked), "doc_id")
    rows = sorted(rows.dropDuplicates(["doc_id"]).collect(), key=lambda row: crc32(str(row["doc_id"]).encode()))
    return ToxicTagger([row["text"] or "" for row in rows], [row["toxic"] for row in rows],
                       counts[1] / (counts[0] + counts[1]))


def with_toxicity(docs: DataFrame, tagger: ToxicTagger | SameScore, text: str = "text", result: str = "toxicity") -> DataFrame:
    """Add a struct column ``result`` with the ``score`` of the whole text and ``spans`` of toxic words.

    ``spans`` lists begin and end of each, in characters.  Null and empty texts
    get the score of a text without toxic words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf("score double, spans array<int>")
    def score(texts: pd.Series) -> pd.DataFrame:
        values = texts.fillna("").tolist()
        found = [row for at in range(0, len(values), 2000) for row in shared.value.score(values[at:at + 2000])]
        return pd.DataFrame(found, columns=["score", "spans"])

    return docs.withColumn(result, score(F.col(text)))
