"""What each quality filter removes, in every order in which the filters can run.

A document that fails several filters is removed by whichever comes first, so a
filter's share of the work depends on the order.  The filters that have run so
far form a subset; the subsets are the states of a lattice, and running one more
filter is an edge of it.  What an edge removes depends on its state alone.
Counting the orders that reach and leave each state gives every edge its weight
in a filter's Shapley value, and the steps of one order are the edges on its way.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstream.llm.storage import saved

COUNTS = ("kept", "removed", "redundant", "unique_fails")


def failure_conditions(text: str = "text") -> dict[str, Column]:
    """When a text fails: too few words, few different ones, many capitals, or a symbol of markup or code."""
    value = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(value, r"[\x20\x09-\x0D]+"), "")
    capitals = F.octet_length(value) - F.octet_length(F.regexp_replace(value, "[A-Z]+", ""))
    return {
        "short": F.size(words) < 200,
        "repetitive": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "shouting": 100 * capitals > 3 * F.char_length(value),
        "symbols": value.rlike(r"[#$%&*|]"),
    }


def with_copies(rows: DataFrame, doc_id: str, content: str, out: str) -> DataFrame:
    """Add ``out``: whether a row with a smaller id has the same ``content``.

    The smallest id of each content is joined back by content and id together,
    so a text that many documents share is spread over the tasks.  Rows without
    an id are no copies.
    """
    first = rows.groupBy(content).agg(F.min(doc_id).alias(doc_id)).withColumn("_first", F.lit(True))
    joined = rows.join(first, [content, doc_id], "left")
    return joined.withColumn(out, F.col("_first").isNull() & F.col(doc_id).isNotNull()).drop("_first")


def orders_through(filters: int) -> tuple[list[int], list[int]]:
    """For each subset of filters, a bit each, how many orders lead to it and how many lead on from it."""
    full = (1 << filters) - 1
    reach, leave = [1] + [0] * full, [0] * full + [1]
    for state in range(1, full + 1):
        reach[state] = sum(reach[state ^ 1 << f] for f in range(filters) if state >> f & 1)
    for state in reversed(range(full)):
        leave[state] = sum(leave[state | 1 << f] for f in range(filters) if not state >> f & 1)
    return reach, leave


def steps(failed: np.ndarray, counts: np.ndarray) -> list[tuple]:
    """Every step of every order: the order, the step from 1, its filter, the four COUNTS, each loss, and the Shapley sum.

    ``failed`` holds sets of failed filters as bits.  The first column of
    ``counts`` has the documents with exactly that set, the others those lost with them.
    """
    filters = int(np.log2(len(counts)))
    reach, leave = orders_through(filters)
    alive = np.array([counts[(failed & state) == 0].sum(0) for state in range(len(counts))])
    fails = [counts[failed >> f & 1 == 1].sum(0)[0] for f in range(filters)]
    removed = {(state, f): alive[state] - alive[state | 1 << f]
               for state in range(len(counts)) for f in range(filters) if not state >> f & 1}
    shapley = [sum(reach[state] * leave[state | 1 << f] * int(gone[0]) for (state, by), gone in removed.items() if by == f)
               for f in range(filters)]
    out = []
    for order in permutations(range(filters)):
        state = 0
        for step, f in enumerate(order, 1):
            gone = removed[state, f]
            state |= 1 << f
            out.append((order, step, f, alive[state][0], gone[0], fails[f] - gone[0], counts[1 << f][0], *gone[1:], shapley[f]))
    return out


def audit(rows: DataFrame, filters: Sequence[str], part: str, losses: Mapping[str, Column]) -> DataFrame:
    """One row for each ``part``, order of ``filters`` and step, with what the step's filter does there.

    ``filters`` are boolean columns that tell which filters a row fails (null: it
    passes).  Columns: ``part`` (null: the empty string), ``filter_order`` (an
    array), ``step`` from 1, ``filter``, then counts of documents: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (they fail its filter but were gone),
    ``unique_fails`` (they fail no other filter), one for each of ``losses`` (removed rows for
    which its condition holds) and ``shapley``, the filter's removals added up over all
    orders.  Zeros are rows too.  A part has as many rows as there are orders
    times filters, so use up to seven filters.  No rows give no rows.
    """
    names, lost = list(filters), list(losses)
    bits = sum((F.when(F.col(name), 1 << at).otherwise(0) for at, name in enumerate(names)), F.lit(0))
    by_failures = rows.groupBy(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), bits.alias("failed")).agg(
        F.count(F.lit(1)).alias("docs"), *(F.count_if(F.coalesce(losses[name], F.lit(False))).alias(name) for name in lost))

    def lattice(found: pd.DataFrame) -> pd.DataFrame:
        """At most one row for each set of failed filters comes in."""
        counts = np.zeros((1 << len(names), 1 + len(lost)), np.int64)
        counts[found["failed"]] = found[["docs", *lost]]
        table = pd.DataFrame(steps(np.arange(len(counts)), counts), columns=["filter_order", "step", "filter", *COUNTS, *lost, "shapley"])
        table["filter_order"] = [[names[f] for f in order] for order in table["filter_order"]]
        table["filter"] = [names[f] for f in table["filter"]]
        table.insert(0, "part", found["part"].iloc[0])
        return table

    numbers = ", ".join(f"`{name}` long" for name in (*COUNTS, *lost, "shapley"))
    return by_failures.groupBy("part").applyInPandas(
        lattice, f"part string, filter_order array<string>, step int, filter string, {numbers}")


def audited_documents(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """``audit`` of the text filters and of exact copies over all documents, counting good and toxic ones lost.

    A document is ``good`` if a label row of its id has quality 1, and ``toxic`` likewise;
    one without labels is neither.  A null text counts as empty.  Other
    columns are not read.  Texts are compared by their SHA-256.
    """
    conditions = failure_conditions(text)
    content = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    rows = saved(docs.select(F.col(doc_id).alias("doc_id"), F.col(part).alias("part"), content.alias("content"),
                             *(condition.alias(name) for name, condition in conditions.items())), "failures")
    marks = labels.groupBy(F.col(doc_id).alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = with_copies(rows, "doc_id", "content", "copy").join(marks, "doc_id", "left")
    return audit(judged, [*conditions, "copy"], "part", {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
