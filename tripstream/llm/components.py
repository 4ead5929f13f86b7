"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstream.llm.storage import saved


def connected(links: DataFrame) -> DataFrame:
    """From links ``(a, b)`` return ``(node, root)``: the smallest node that each other node reaches.

    A root itself has no row.  Links are moved to smaller nodes until every
    component is a star.  Each step keeps only the smallest neighbour of a
    node, so a node with very many links needs no task of its own.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    before = None
    while (now := signature(edges)) != before and now[0]:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to"))
        least = least.select("node", F.least("node", "to").alias("to"))
        larger = both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("to").alias("b"))
        # the smallest node of each neighbourhood had no larger one to hand on to
        stars = saved(larger.distinct(), "links")
        least = stars.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to"))
        handed = stars.join(least, F.col("a") == F.col("node"))
        edges = saved(least.union(handed.where("b <> to").select("b", "to")).distinct().toDF("a", "b"), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def signature(edges: DataFrame) -> tuple:
    """Number and checksum of the links, equal for equal sets."""
    mixed = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(edges.agg(F.count("*"), F.sum(mixed)).first())
