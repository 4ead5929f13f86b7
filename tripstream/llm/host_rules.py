"""Quality rules whose failures are judged by host.

A rule that fails once says little about a document; a host most of whose
documents fail it says a lot about all of them.  Failures are counted for each
host and rule.  The rates of small hosts are drawn towards those of all hosts by a
beta prior that is estimated from the hosts themselves, and hosts whose rate
stays high are rejected with all their documents.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstream.llm.storage import saved

MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"
WINDOW = 5

#: A document that fails one of these goes, whatever its host.
BASE = {"few_words": "n_words < 10", "repeated_words": "100 * n_repeat_words > 20 * n_words"}
#: These count against a host only.
SOFT = {
    "word_length": "word_chars < 3 * n_words or word_chars > 10 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
}


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of words found at least twice, the first time included.

    Windows get exact numbers: that of a longer one comes from the number of the
    window one word shorter and that of its last word.
    """
    if len(words) <= window:
        return 0
    known: dict[bytes, int] = {}
    single = ids = np.array([known.setdefault(word, len(known)) for word in words])
    if len(known) == len(words):
        return 0
    for size in range(2, window + 1):
        pairs = ids[:-1] * len(words) + single[size - 1:]
        _, ids, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if counts.max() < 2:
            return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(counts[ids] > 1)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def measures(texts: pd.Series) -> pd.DataFrame:
    """The MEASURES of whole texts as UTF-8; words are parted by spaces, tabs and line ends, null is empty.

    ``n_lines`` are lines with a word, ``n_dup_lines`` those that equal an earlier one.
    """
    out = []
    for text in texts:
        text = text or b""
        words = text.split()  # of bytes: splits at ASCII white space only
        letters = b"".join(words)
        lines = [line for line in text.split(b"\n") if line.strip()]
        out.append((len(words), len(letters.decode("utf-8", "replace")), len(letters) - len(letters.translate(None, b"#*$%&|<>")),
                    len(lines), len(lines) - len(set(lines)), repeated_words(words)))
    return pd.DataFrame(out, columns=["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"])


def beta_prior(hosts: DataFrame, rules: list[str]) -> dict[str, tuple[float, float]]:
    """For each rule the beta distribution of the hosts' failure rates, by the method of moments.

    ``hosts`` has the documents ``n`` of each host and its failures of each rule.  The
    more the rates differ beyond chance, the weaker the prior.  Only sums go
    to the driver.
    """
    sums = hosts.agg(
        F.count(F.lit(1)).alias("hosts"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n").cast("double")).alias("squares"),
        *(F.sum(rule).alias(rule) for rule in rules), *(F.sum(F.col(rule) * F.col(rule) / F.col("n")).alias(f"{rule} squared") for rule in rules)).first()
    out = {}
    for rule in rules:
        n, mean = sums["n"] or 0, ((sums[rule] or 0) + 0.5) / ((sums["n"] or 0) + 1)
        spread = ((sums[f"{rule} squared"] or 0) - n * mean * mean) / (mean * (1 - mean)) - (sums["hosts"] - 1)
        room = n - (sums["squares"] or 0) / max(n, 1) - (sums["hosts"] - 1)
        alike = min(max(spread / room if room > 0 else 0.0, 1e-4), 0.5)  # likeness of two documents of one host
        weight = (1 - alike) / alike
        out[rule] = (mean * weight, (1 - mean) * weight)
    return out


def host_verdicts(rows: DataFrame, rules: Mapping[str, str], limit: float = 0.5) -> DataFrame:
    """For each ``host`` its number of documents ``n``, the shrunk failure rate of each rule, and ``rejected``.

    ``rules`` are conditions in SQL over the columns of ``rows``.
    A host is rejected if a rate is above ``limit``.  The empty host stands for
    documents without one; it is never rejected, as they have nothing in common.
    """
    hosts = saved(rows.groupBy("host").agg(F.count(F.lit(1)).alias("n"), *(F.count_if(F.expr(rule)).alias(name) for name, rule in rules.items())), "hosts")
    prior = beta_prior(hosts, list(rules))
    rates = [((F.col(name) + a) / (F.col("n") + a + b)).alias(name) for name, (a, b) in prior.items()]
    high = reduce(Column.__or__, (F.col(name) > limit for name in rules))
    return hosts.select("host", "n", *rates).withColumn("rejected", high & (F.col("host") != ""))


def join_by_host(rows: DataFrame, hosts: DataFrame) -> DataFrame:
    """Join rows to their host, which has its number of rows in ``n``.

    At most a thousand hosts have a thousandth of all rows each.  These are
    broadcast, so their rows stay where they are; the others are small groups.
    """
    total = hosts.agg(F.sum("n")).first()[0] or 0
    busy = F.col("n") * 1000 >= total
    large, small = F.broadcast(hosts.where(busy)), hosts.where(~busy)
    return rows.join(large, "host").unionByName(rows.join(large.select("host"), "host", "left_anti").join(small, "host"))


def judged_documents(docs: DataFrame, limit: float = 0.5, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """One row for each document: its MEASURES, ``base_failed``, its ``host_rates`` and whether it is ``kept``.

    A document is kept if it fails no BASE rule and its host isn't rejected, for
    which BASE and SOFT rules count.  Null and empty texts have no words and so fail.
    Every row counts, also where ids are null or repeated.  Other columns are
    not read.
    """
    rules = BASE | SOFT
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                       F.pandas_udf(measures, MEASURES)(F.col(text).cast("binary")).alias("found"))
    rows = saved(rows.select("doc_id", "host", "found.*"), "measures")
    hosts = host_verdicts(rows, rules, limit).select("host", "n", "rejected", F.struct(*rules).alias("host_rates"))
    return join_by_host(rows, saved(hosts, "verdicts")).withColumn("base_failed", F.expr(" or ".join(BASE.values()))).withColumn(
        "kept", ~F.col("base_failed") & ~F.col("rejected")).drop("n", "rejected")
