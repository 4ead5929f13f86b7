"""Find and remove passages of benchmark items in training documents.

All items form one suffix automaton over words.  A document runs through it
word by word, which gives at each word the longest passage ending there that
some item holds.
"""

from __future__ import annotations

import re
from itertools import chain

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstream.llm.storage import saved

#: A-Z to a-z; every other ASCII character but digits and a-z to a space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = "n_words long, spans array<long>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


class ItemAutomaton:
    """Suffix automaton of the items, and the items that hold each window of ``window`` words.

    An item of fewer words is a window as a whole.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.window = window
        self.step: list[dict] = [{}]
        self.link, self.length = [-1], [0]
        texts = [(name, words) for name, text in items if (words := words_of(text))]
        last = 0
        for number, (_, words) in enumerate(texts):
            for word in chain([number], words):  # the number keeps passages from reaching into the next item
                last = self.extend(last, word)
        self.held: dict[int, set] = {}
        self.short: dict[int, dict[int, set]] = {}
        for name, words in texts:
            if len(words) < window:
                state, _ = list(self.matches(words))[-1]
                self.short.setdefault(self.class_of(state, len(words)), {}).setdefault(len(words), set()).add(name)
            for state, size in self.matches(words):
                if size >= window:
                    self.held.setdefault(self.class_of(state, window), set()).add(name)

    def extend(self, last: int, word: object) -> int:
        step, link, length = self.step, self.link, self.length
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        while last >= 0 and word not in step[last]:
            step[last][word] = new
            last = link[last]
        if last >= 0:
            to = step[last][word]
            if length[to] > length[last] + 1:
                copy = len(step)
                step.append(dict(step[to]))
                link.append(link[to])
                length.append(length[last] + 1)
                while last >= 0 and step[last].get(word) == to:
                    step[last][word] = copy
                    last = link[last]
                link[to] = link[new] = copy
            else:
                link[new] = to
        return new

    def class_of(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a match that ends in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def matches(self, words: list[bytes]):
        """For each word, the state and length of the longest passage that ends there."""
        step, link, length = self.step, self.link, self.length
        state = size = 0
        for word in words:
            to = step[state].get(word)
            while to is None and state:
                state = link[state]
                size = length[state]
                to = step[state].get(word)
            if to is not None:
                state = to
                size += 1
            yield state, size

    def scan(self, words: list[bytes]) -> tuple[list[list[int]], set]:
        """Spans of hit words as ``[first, end]``, in order and apart, and the items that have windows there."""
        spans: list[list[int]] = []
        states, names = set(), set()
        for at, (state, size) in enumerate(self.matches(words), 1):
            covered = 0
            if size >= self.window:
                states.add(state)
                covered = size
            if self.short:
                above = state
                while above > 0:
                    for length, items in self.short.get(above, {}).items():
                        if length <= size:
                            names |= items
                            covered = max(covered, length)
                    above = self.link[above]
            if covered:
                start = at - covered
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, at])
        for state in states:
            names |= self.held[self.class_of(state, self.window)]
        return spans, names


def merged(spans: list[list[int]]) -> list[list[int]]:
    """Union of spans that may overlap."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int, text: str = "text", result: str = "hits",
                        item_id: str = "item_id", item_text: str = "text", shard_chars: int = 2_000_000,
                        with_rest: bool = False) -> DataFrame:
    """Add a struct column ``result``: ``n_words``, ``spans`` of hit words and the ``items`` found.

    ``spans`` lists first word and end, alternately.  A null text has no words,
    and items without words or id never show up in ``items``.  Items of more
    than ``shard_chars`` characters in all are matched in several passes, each
    with an automaton of about that size, which takes some 136 bytes a character;
    between the passes the documents are stored, so a worker holds one automaton at a time.  ``with_rest`` adds ``rest``, the text
    without its spans, to the struct; it is null where nothing was hit.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("name"), F.col(item_text).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = 1 + chars // shard_chars

    for shard in range(shards):
        part = items.where(F.expr(f"pmod(xxhash64(name, text), {shards})") == shard)
        automaton = ItemAutomaton([(row["name"], row["text"]) for row in part.toLocalIterator()], window)
        scan = scanner(spark.sparkContext.broadcast(automaton), with_rest and shard == shards - 1)
        spans, names = (f"{result}.spans", f"{result}.items") if shard else (
            F.lit(None).cast("array<long>"), F.lit(None).cast("array<string>"))
        docs = docs.withColumn(result, scan(text, spans, names))
        if shard < shards - 1:
            docs = saved(docs, "hits")
    return docs


def scanner(shared: Broadcast, with_rest: bool):
    """The function that matches texts with a shared automaton and adds what earlier passes found.

    It is marked as not deterministic, or a filter on its result would match all texts twice.
    """
    def scan(texts: pd.Series, spans: pd.Series, names: pd.Series) -> pd.DataFrame:
        rows = []
        for text, before, known in zip(texts, spans, names):
            words = words_of(text)
            hit, found = shared.value.scan(words)
            if before is not None and len(before):
                hit = merged(hit + [list(pair) for pair in zip(before[::2], before[1::2])])
                found = found | set(known)
            flat = list(chain.from_iterable(hit))
            rest = [cut(text, flat) if flat else None] if with_rest else []
            rows.append((len(words), flat, sorted(found - {None}), *rest))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items", "rest"][:3 + with_rest])

    return F.pandas_udf(scan, FOUND + ", rest string" * with_rest).asNondeterministic()


def hit_words(hits: str) -> Column:
    """Number of hit words in a struct column made by ``with_benchmark_hits``."""
    spans = F.col(f"{hits}.spans")
    return F.aggregate(F.transform(spans, lambda at, i: F.when(i % 2 == 0, -at).otherwise(at)), F.lit(0).cast("long"),
                       lambda total, at: total + at)


def cut(text: str, spans: list[int]) -> str:
    """The text without the words of the spans and what stands between them."""
    places, kept, at = [m.span() for m in WORD.finditer(text)], [], 0
    for first, end in zip(spans[::2], spans[1::2]):
        kept.append(text[at:places[first][0]])
        at = places[end - 1][1]
    return "".join([*kept, text[at:]])


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int, max_share: float,
                               text: str = "text") -> DataFrame:
    """Remove every passage that shares a window with an item; drop documents that are mostly such passages.

    A document goes when over ``max_share`` of its words are hit.  All others
    stay, with their columns in order; those without hits are unchanged.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("body"))
    found = with_benchmark_hits(rows, benchmark, window, text="body", with_rest=True)
    kept = found.where(hit_words("hits") <= F.col("hits.n_words") * max_share)
    body = F.coalesce("hits.rest", "body")
    return kept.select(*(body.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns))
