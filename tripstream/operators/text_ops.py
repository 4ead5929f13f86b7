"""Text operators: token split, length and prefix filters, strict integer parsing
and the pass-through-plus-side-copy split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstream.functions.text import comma_tokens, strict_int


def split_tokens(lines: DataFrame, id_col: str = "line_id", text: str = "line") -> DataFrame:
    """One row per comma-separated token: id, 1-based position, token."""
    return lines.where(F.col(text).isNotNull()).select(
        id_col, F.posexplode(comma_tokens(text)).alias("pos", "token")
    ).select(id_col, (F.col("pos") + 1).cast("int").alias("pos"), "token")


def filter_by_length(lines: DataFrame, min_exclusive: int = 3, text: str = "line") -> DataFrame:
    """Rows whose text is longer than ``min_exclusive`` code points."""
    return lines.where(F.char_length(text) > min_exclusive)


def filter_by_prefix(lines: DataFrame, prefix: str = "D", text: str = "line") -> DataFrame:
    """Rows whose text starts with ``prefix`` exactly (case-sensitive, no trimming)."""
    return lines.where(F.col(text).startswith(prefix))


def parse_ints(lines: DataFrame, text: str = "line", out: str = "value") -> DataFrame:
    """Add the 32-bit integer value of strictly numeric text, null otherwise."""
    return lines.withColumn(out, strict_int(text))


def with_side_copy(rows: DataFrame, id_col: str, value: str, prefix: str = "sideout-") -> DataFrame:
    """Each row twice: tagged ``main`` (text null) and ``side`` with ``prefix + value``.

    Consumers split the two outputs by ``tag`` (see ``write_split``); one
    pass over the input feeds both.
    """
    side_text = F.concat(F.lit(prefix), F.col(value).cast("string"))
    tagged = F.array(
        F.struct(F.lit("main").alias("tag"), F.lit(None).cast("string").alias("text")),
        F.struct(F.lit("side").alias("tag"), side_text.alias("text")),
    )
    return rows.select(id_col, value, F.explode(tagged).alias("_o")).select(
        F.col("_o.tag").alias("tag"), id_col, value, F.col("_o.text").alias("text")
    )
