"""Pack tokenised documents into training sequences of equal length and similar cost.

The cost of a sequence is estimated as the tokens in it plus, for each piece of
a document, its length squared over the capacity (attention stays within a
document).  Documents go, longest first, to the cheapest sequence that has room
left, and are cut where the room ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = ("doc_id {id_type}, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long, sequence_tokens long")


#: Characters that lower-casing and composing treat alike everywhere: ASCII, and the letters of Latin-1.
USUAL = re.compile(r"[\t-\r -~À-ÖØ-öø-ÿ]*")
#: How the tokenizer divides lower-case text of these characters: endings after an apostrophe, letters, single digits, other signs.
PART = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[!-/:-@\[-`{-~]+")


class WordIds(dict):
    """Maps the parts of words to their token ids, packed as little-endian 32-bit numbers.

    Holds for tokenizers that ignore case, drop white space, divide words as PART
    does and mark the last token of each part.  Words with other characters or
    special tokens are encoded whole.  At most ``limit`` parts stay in memory; when
    they are full, the longer ones go, which come up again least.
    """

    def __init__(self, tokenizer_file: str, limit: int = 500_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[at for token, at in vocabulary.items() if token.endswith("</w>")]] = True
        self.limit = limit

    def usual(self, text: str) -> bool:
        return USUAL.fullmatch(text) is not None and not any(token in text for token in self.special)

    def parts(self, text: str) -> list[str]:
        if self.usual(text):
            return PART.findall(text.lower())
        return [part for word in text.replace("\n", " ").split(" ") for part in (PART.findall(word.lower()) if self.usual(word) else [word])]

    def learn(self, parts: set[str]) -> None:
        """Encode the new parts in one call."""
        new = [part for part in parts if part not in self]
        if len(self) + len(new) > self.limit:
            short = {part: ids for part, ids in self.items() if len(part) < 8}
            self.clear()
            self.update(short if len(short) < self.limit // 2 else {})
            new = [part for part in parts if part not in self]
        whole = [part for part in new if not PART.fullmatch(part)]
        for word, found in zip(whole, self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)):
            self[word] = np.array(found.ids, "<u4").tobytes()
        if whole:
            new = [part for part in new if part not in self]
        if new:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(new)], add_special_tokens=False)[0].ids, "<u4")
            ends = ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()
            packed = ids.tobytes()
            self.update(zip(new, (packed[a:b] for a, b in zip([0, *ends], ends)), strict=True))

    def encode(self, texts: list[str], end_id: int) -> Iterator[bytes]:
        """The ids of each text, followed by ``end_id``."""
        end = np.array([end_id], "<u4").tobytes()
        for at in range(0, len(texts), 48):  # few at a time: an encoding takes much more room than its ids
            split = [self.parts(text) for text in texts[at:at + 48]]
            self.learn(set().union(*split))
            for parts in split:
                yield b"".join(map(self.__getitem__, parts)) + end


@lru_cache(maxsize=2)
def word_ids(tokenizer_file: str, limit: int = 500_000) -> WordIds:
    """The table of this worker process, which it keeps from task to task."""
    return WordIds(tokenizer_file, limit)


def assign(lengths: list[int], capacity: int) -> tuple[list[tuple[int, int, int, int, int]], list[int]]:
    """Place documents of these lengths; return (document, start, length, sequence, offset) and each sequence's size.

    All sequences but the last few are full.  What is left over fills
    sequences whose sizes are powers of two, so nothing needs padding.
    """
    total = sum(lengths)
    sizes = [capacity] * (total // capacity)
    left = total % capacity
    later = [1 << bit for bit in reversed(range(left.bit_length())) if left >> bit & 1]
    room, pieces = sizes + later, []
    heap = [(0.0, i) for i in range(len(sizes))]
    spare = [(0.0, i) for i in range(len(sizes), len(room))]
    sizes = list(room)
    for doc in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        start = 0
        while start < lengths[doc]:
            if not heap:
                heap, spare = spare, []
                heapify(heap)
            cost, at = heappop(heap)
            length = min(room[at], lengths[doc] - start)
            pieces.append((doc, start, length, at, sizes[at] - room[at]))
            room[at] -= length
            start += length
            if room[at]:
                heappush(heap, (cost + length + length * length / capacity, at))
    return pieces, sizes


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048,
         block_tokens: int = 3_000_000, table_words: int = 500_000, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each piece of a document, with its ids and its place in a sequence.

    Each partition is packed in blocks of about ``block_tokens``, and a worker
    remembers the ids of up to ``table_words`` parts of words, so memory stays bounded;
    no text is shuffled.  Every row is a document of its own,
    also where ids are null or repeated; a null or empty text is just the end
    token.  Columns other than ``doc_id`` and ``text`` are not read.
    """

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, sequence = word_ids(tokenizer_file, table_words), TaskContext.get().partitionId() << 36
        names, held, tokens = [], [], 0

        def placed() -> Iterator[pd.DataFrame]:
            nonlocal sequence
            pieces, sizes = assign([len(ids) // 4 for ids in held], capacity)
            for at in range(0, len(pieces), 20_000):
                yield pd.DataFrame(
                    [(names[doc], start, length, held[doc][4 * start:4 * (start + length)], len(held[doc]) // 4,
                      sequence + to, offset, sizes[to]) for doc, start, length, to, offset in pieces[at:at + 20_000]],
                    columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset",
                             "sequence_tokens"])
            sequence += len(sizes)

        for frame in frames:
            for name, ids in zip(frame["doc_id"].astype(object), table.encode(frame["text"].fillna("").tolist(), end_id)):
                names.append(name)
                held.append(ids)
                tokens += len(ids) // 4
                if tokens >= block_tokens:
                    yield from placed()
                    names, held, tokens = [], [], 0
        if held:
            yield from placed()

    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInPandas(blocks, PIECES.format(id_type=chosen.schema["doc_id"].dataType.simpleString()))
