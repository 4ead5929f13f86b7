"""Rebuild conversations from messages that quote each other.

The lines of a message are sorted by quote level.  What a reply quotes is
looked up, by hash, among what others wrote, which gives the message it
answers.  The result holds each message without quotes, in reply order.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstream.llm.storage import saved

QUOTE = re.compile(r"^(?:[ \t]?>)+ ?")
#: A line that only introduces a quote, such as "On Monday Ann wrote:".
INTRODUCTION = re.compile(r"^\s*(?:on|am|le|el)\b.{0,200}\b(?:wrote|schrieb|écrit|escribió)\s*:\s*$", re.IGNORECASE)


def levels(text: str | None) -> list[str]:
    """The text at each quote level, from the author's own words on; quotes cut by answers are joined."""
    found: list[list[str]] = [[]]
    for line in (text or "").splitlines():
        mark = QUOTE.match(line)
        depth = mark[0].count(">") if mark else 0
        while len(found) <= depth:
            found.append([])
        rest = line[mark.end():] if mark else line
        if not INTRODUCTION.match(rest):
            found[depth].append(rest)
    return ["\n".join(lines).strip() for lines in found]


def digest(passage: Column) -> Column:
    """Hash of a passage, without regard to case and white space; null for an empty one."""
    plain = F.trim(F.regexp_replace(F.lower(passage), r"\s+", " "))
    return F.when(plain != "", F.xxhash64(plain, F.length(plain)))


def latest_before(passages: DataFrame) -> DataFrame:
    """``message_id``, ``key`` and ``original``, the latest earlier message that wrote what this one quotes.

    Looks within the message's own range of ids first, then at the last writer
    of each earlier range.  So a frequent passage is split over many tasks.
    """
    author = F.when(F.col("written"), F.col("message_id"))
    within = Window.partitionBy("key", "range").orderBy("message_id", "written").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    near = passages.withColumn("near", F.max(author).over(within)).where(~F.col("written"))
    far = passages.groupBy("key", "range").agg(F.max(author).alias("last")).select("key", "range", F.max("last").over(earlier).alias("far"))
    found = near.join(far, ["key", "range"]).withColumn("original", F.coalesce("near", "far"))
    return found.where("original is not null").select("message_id", "key", "original")


def linked(messages: DataFrame, message_id: str = "message_id", text: str = "text") -> DataFrame:
    """``message_id``, ``text`` without quotes, and ``parent_id``, the earlier message that it answers.

    The best match has the quoted text and the quote within it, the next best
    the whole quoted text, then any paragraph.  Among equal messages the latest
    before the reply counts as the original, so conversations that open with
    the same text stay apart.  Ids grow with time; rows with a null id are left
    out, and a repeated id keeps one row.
    """
    @F.pandas_udf("array<string>")
    def split(texts: pd.Series) -> pd.Series:
        return pd.Series([levels(value) for value in texts], dtype=object)

    rows = messages.select(F.col(message_id).alias("message_id"), split(F.col(text)).alias("levels"))
    rows = saved(rows.where("message_id is not null").groupBy("message_id").agg(F.min("levels").alias("levels")), "messages")
    # Ranges of at most 8192 messages in order of their ids: the number of a sorted row has its partition in the high bits.
    rows = saved(rows.orderBy("message_id").withColumn("range", F.shiftright(F.monotonically_increasing_id(), 13)), "ranges")

    def keys(at: int) -> Column:
        """Ranked hashes of what stands at a level: with the next level, alone, and by paragraph."""
        own, below = F.get("levels", F.lit(at)), F.get("levels", F.lit(at + 1))
        paragraphs = F.transform(F.split(F.coalesce(own, F.lit("")), r"\n\s*\n"), lambda p: F.struct(F.lit(2).alias("rank"), digest(p).alias("hash")))
        whole = F.array(F.struct(F.lit(0).alias("rank"), F.when(digest(own).isNotNull(), F.xxhash64(digest(own), digest(below))).alias("hash")),
                        F.struct(F.lit(1).alias("rank"), digest(own).alias("hash")))
        return F.explode(F.concat(whole, paragraphs)).alias("key")

    written = rows.select("range", "message_id", keys(0), F.lit(True).alias("written"))
    quoted = rows.where(F.size("levels") > 1).select("range", "message_id", keys(1), F.lit(False).alias("written"))
    passages = saved(written.union(quoted).where("key.hash is not null"), "passages")  # hashed once, used twice
    parents = latest_before(passages).groupBy("message_id").agg(
        F.min(F.struct("key.rank", (-F.col("original")).alias("latest"))).alias("match"))
    return rows.join(parents, "message_id", "left").select(
        "message_id", (-F.col("match.latest")).alias("parent_id"), F.get("levels", F.lit(0)).alias("text"))


def conversations(messages: DataFrame, message_id: str = "message_id", text: str = "text") -> DataFrame:
    """Add to ``linked`` messages their ``conversation_id``, the first message, and ``turn``, the steps from it.

    Ordered by ``turn`` and ``message_id``, each message follows the one it answers.
    """
    found = saved(linked(messages, message_id, text), "linked")
    ways = found.select("message_id", F.coalesce("parent_id", "message_id").alias("top"),
                        F.when(F.col("parent_id").isNull(), 0).otherwise(1).cast("long").alias("turn"))
    before, total = -1, 0
    while total != before:  # each round doubles the steps that a message looks back
        ways = saved(ways, "ways")
        before, total = total, ways.agg(F.sum("turn")).first()[0] or 0
        up = ways.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("turn").alias("more"))
        ways = ways.join(up, "top").select("message_id", F.col("next").alias("top"), (F.col("turn") + F.col("more")).alias("turn"))
    return found.join(ways, "message_id").select(F.col("top").alias("conversation_id"), "turn", "message_id", "parent_id", "text")
