"""Exact token counts at every prefix of a text, for BPE models of sentencepiece.

A BPE encoding is fixed by its neighbouring pairs: a sequence of pieces is the
encoding of its text exactly when each adjacent pair is the encoding of its own
text.  So the last piece of every prefix follows from the shorter prefixes, and
one pass over a text gives the count at each character.  No piece reaches from
one word into the next, hence words are solved once and their tables joined.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
HEAD = 7
TABLE = "n_tokens long, fits_chars long, prefix_steps binary"


class PrefixCounter(dict):
    """Maps a word to one signed byte a character: how much the count changes there.

    The first byte belongs to the space before the word.  At most ``limit``
    words stay in memory.
    """

    def __init__(self, model_file: str, limit: int = 1_000_000):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.scores):
            raise ValueError("pieces of this model reach over word boundaries")
        self.reach: dict[str, int] = {}  # by its last two characters, the longest piece
        for piece in self.scores:
            self.reach[piece[-2:]] = max(len(piece), self.reach.get(piece[-2:], 0))
        self.pairs: dict[tuple[str, str], bool] = {}
        self.heads: dict[str, tuple[list[int], list[str]]] = {}  # solved beginnings that many words share
        self.limit = limit

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, by merging the best pair until none is left."""
        parts = list(text)
        while True:
            found = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not found:
                return parts
            i = min(found)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def follows(self, before: str, piece: str) -> bool:
        known = self.pairs.get((before, piece))
        if known is None:
            if len(self.pairs) >= self.limit:
                self.pairs.clear()
            known = self.merged(before + piece) == ([before, piece] if before else [piece])
            self.pairs[before, piece] = known
        return known

    def __missing__(self, word: str) -> bytes:
        text, scores, reach, pairs = SPACE + word, self.scores, self.reach, self.pairs
        counts, last = self.heads.get(text[:HEAD], ([0], [""]))
        counts, last = counts.copy(), last.copy()
        for end in range(len(counts), len(text) + 1):
            for start in range(max(0, end - reach.get(text[max(0, end - 2):end], 1)), end - 1):
                piece = text[start:end]
                if piece in scores and (pairs.get((last[start], piece)) or self.follows(last[start], piece)):
                    break
            else:
                start, piece = end - 1, text[end - 1]
            counts.append(counts[start] + (1 if piece in scores else len(piece.encode())))
            last.append(piece)
            if end == HEAD:
                if len(self.heads) >= self.limit // 4:
                    self.heads.clear()
                self.heads[text[:HEAD]] = counts.copy(), last.copy()
        steps = bytes([after - before & 255 for before, after in zip(counts, counts[1:])])
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[word] = steps
        return steps

    def steps(self, text: str) -> bytes:
        """Changes of the count, for the space put before the text and each of its characters."""
        if not text:
            return b"\0"
        text = text.replace(SPACE, " ")
        if text[0] == " " or "  " in text:  # runs of spaces belong to the word after them
            words = [run[1:] for run in re.findall(" +[^ ]*", " " + text)]
            return b"".join(self[word.replace(" ", SPACE)] for word in words)
        return b"".join(map(self.__getitem__, text.split(" ")))


def prefix_counts(steps: bytes) -> np.ndarray:
    """Token counts of the prefixes of 0, 1, 2 ... characters."""
    counts = np.frombuffer(steps, np.int8).cumsum(dtype=np.int64)
    counts[0] = 0
    return counts


def longest_fit(steps: bytes, budget: int) -> int:
    """Characters of the longest prefix that has at most ``budget`` tokens."""
    return int(np.flatnonzero(prefix_counts(steps) <= budget)[-1])


@lru_cache(maxsize=2)
def counter(model_file: str) -> PrefixCounter:
    """The counter of this worker process, which keeps its words from task to task."""
    return PrefixCounter(model_file)


def with_token_counts(docs: DataFrame, model_file: str, budget: int, text: str = "text",
                      result: str = "tokens", keep_steps: bool = False) -> DataFrame:
    """Add a struct column ``result`` to each row, from its whole text.

    ``n_tokens`` is the count without begin or end tokens, ``fits_chars`` the
    length of the longest prefix within ``budget`` tokens.  ``prefix_steps``
    (null unless ``keep_steps``) answers later questions through
    ``prefix_counts`` and ``longest_fit`` without encoding again.  A null or
    empty text has no tokens.  A column named ``result`` is replaced.
    """

    @F.pandas_udf(TABLE)
    def count(texts: pd.Series) -> pd.DataFrame:
        table = counter(model_file)
        rows = []
        for value in texts:
            value = value or ""
            steps = table.steps(value)
            total = int(np.frombuffer(steps, np.int8).sum(dtype=np.int64))
            fits = len(value) if total <= budget else longest_fit(steps, budget)
            rows.append((total, fits, steps if keep_steps else None))
        return pd.DataFrame(rows, columns=["n_tokens", "fits_chars", "prefix_steps"])

    return docs.withColumn(result, count(F.col(text)))
