"""Identify the language of texts from their letters and from where they come.

The evidence is combined by Bayes' rule: likelihood of the text's letter
triples, declared language, suffix of the address, and the languages seen
elsewhere on the same host.  Texts in none of the known languages are explained
best by a model in which all triples are equally likely.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstream.llm.storage import saved

CELLS = 1 << 16
#: Triples overlap and repeat, so each counts as this share of an independent sign.
WEIGHT = 0.1
#: Chance that a declared language is the right one, and that an address ends in its language's suffix.
DECLARED, SUFFIX = 0.9, 0.6
#: Texts of other pages that a host's own languages are worth as much as.
HOST_PRIOR = 10.0
#: Log likelihood of any triple of 26 letters and the space in a text of no known language, and the chance of such a text.
EVEN, UNKNOWN = float(np.log(27.0 ** -3)), 0.01
NOT_TEXT = re.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")
OTHER = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def triples(text: str) -> np.ndarray:
    """Table cells of the letter triples of a text; one space stands for all between words."""
    letters = b" ".join(text.encode().translate(OTHER).split())
    if not letters:
        return np.empty(0, np.int64)
    codes = np.frombuffer(b" " + letters + b" ", np.uint8).astype(np.uint32)
    return (codes[:-2] * 7919 + codes[1:-1] * 257 + codes[2:]) % CELLS


class LetterModel:
    """Log likelihoods of letter triples in each language."""

    def __init__(self, texts: list[str], languages: list[str]):
        self.languages = sorted(set(languages))
        counts = np.full((CELLS, len(self.languages)), 0.1)
        for text, language in zip(texts, languages):
            at = self.languages.index(language)
            counts[:, at] += np.bincount(triples(text), minlength=CELLS)
        self.scores = np.log(counts / counts.sum(axis=0)).astype(np.float32)

    def likelihoods(self, text: str) -> list[float]:
        """Weighted log likelihood of the text in each language and in none, highest 0; empty without letters."""
        found = triples(text)
        if not len(found):
            return []
        total = WEIGHT * sum(self.scores[found[at:at + 65_536]].sum(axis=0, dtype=np.float64)
                             for at in range(0, len(found), 65_536))
        total = np.r_[total, WEIGHT * EVEN * len(found)]
        return (total - total.max()).tolist()


def letter_model(labelled: DataFrame, text: str = "text", language: str = "lang", sample: int = 4000) -> LetterModel:
    """Fit on at most ``sample`` different labelled texts, those with the smallest hashes.

    Without any labelled text the model knows no language.
    """
    known = labelled.select(F.col(text).alias("text"), F.lower(language).alias("lang"), F.xxhash64(text).alias("hash"))
    known = known.where("text is not null and lang is not null")
    last = known.select("hash").distinct().orderBy("hash").limit(sample).agg(F.max("hash")).first()[0]
    rows = [] if last is None else known.where(F.col("hash") <= F.lit(last)).dropDuplicates(["hash"]).collect()
    return LetterModel([row["text"] for row in rows], [row["lang"] for row in rows])


def visible_text(html: str) -> str:
    return unescape(NOT_TEXT.sub(" ", html))


def host_of(url: Column) -> Column:
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))


def declared_in(html: Column) -> Column:
    """Main part of the language that the opening tag of a page names."""
    return F.nullif(F.lower(F.regexp_extract(html, r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]{2,3})\b""", 1)), F.lit(""))


def identified(rows: DataFrame, model: LetterModel, text: Column, declared: Column, suffix: Column, host: Column,
               html: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Columns ``row`` (the columns to ``keep``, else all), ``language`` and ``confidence`` (its probability).

    ``language`` is null where a text has no letters, and where it is most
    likely in none of the model's languages.  Null evidence counts for
    nothing, and so do declared languages and suffixes that the model doesn't
    know.  The prior of a host comes from what the texts of all its rows look
    like, smoothed towards its domain and that towards all rows; texts in no
    known language do not count there.
    """
    languages = model.languages
    if not languages:
        return rows.select(F.struct(*(f"`{name}`" for name in keep or rows.columns)).alias("row"),
                           F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("confidence"))
    shared = rows.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def likelihoods(texts: pd.Series) -> pd.Series:
        read = visible_text if html else str
        return pd.Series([[] if value is None else shared.value.likelihoods(read(value)) for value in texts], dtype=object)

    seen = saved(rows.select(
        F.struct(*(f"`{name}`" for name in keep or rows.columns)).alias("row"), likelihoods(text).alias("letters"), declared.alias("declared"),
        suffix.alias("suffix"), host.alias("host"), F.substring_index(host, ".", -2).alias("domain")), "evidence")
    texts = seen.where(F.size("letters") > 0)

    def looks(at: int) -> Column:
        return F.sum((F.array_position("letters", F.array_max("letters")) == at + 1).cast("double"))

    def share(counts: Column, above: Column) -> Column:
        """Counts of each language as shares, with HOST_PRIOR texts that have the shares above."""
        total = F.aggregate(counts, F.lit(0.0), lambda total, one: total + one)
        return F.zip_with(counts, above, lambda one, prior: (one + HOST_PRIOR * prior) / (total + HOST_PRIOR))

    hosts = texts.groupBy("domain", "host").agg(F.array(*map(looks, range(len(languages)))).alias("seen"))
    hosts = saved(hosts, "hosts")

    def summed(name: str) -> Column:
        return F.array(*(F.sum(F.col("seen")[at]) for at in range(len(languages)))).alias(name)

    total = hosts.agg(summed("all")).first()["all"]
    number = sum(value or 0 for value in total)
    overall = F.array(*(F.lit(((value or 0) + 1) / (number + len(languages))) for value in total))
    domains = hosts.groupBy("domain").agg(summed("near"))
    priors = hosts.join(domains, "domain").select("host", share(F.col("seen"), share(F.col("near"), overall)).alias("prior"))

    def sign(given: Column, right: float) -> Column:
        """Log likelihood of a sign that names a language with chance ``right``."""
        known = F.coalesce(given.isin(languages), F.lit(False))
        wrong = (1 - right) / max(1, len(languages) - 1)
        return F.array(*(F.when(~known, 0.0).when(given == name, float(np.log(right))).otherwise(float(np.log(max(wrong, 1e-9))))
                         for name in languages), F.when(known, float(-np.log(len(languages)))).otherwise(0.0))

    def add(a: Column, b: Column) -> Column:
        return F.zip_with(a, b, lambda x, y: x + y)

    known = seen.join(priors, "host", "left")
    prior = F.concat(F.transform(F.coalesce("prior", overall), lambda share: F.log(share * (1 - UNKNOWN))), F.array(F.lit(float(np.log(UNKNOWN)))))
    known = known.select("row", "letters", add(add(F.col("letters"), prior), add(
        sign(F.col("declared"), DECLARED), sign(F.col("suffix"), SUFFIX))).alias("score"))
    best = F.array_max("score")
    chance = 1 / F.aggregate("score", F.lit(0.0), lambda total, one: total + F.exp(one - best))
    found = F.size("letters") > 0
    return known.select(
        "row", F.when(found, F.element_at(F.array(*map(F.lit, [*languages, None])), F.array_position("score", best).cast("int"))).alias("language"),
        F.when(found, chance).alias("confidence"))


def page_languages(pages: DataFrame, model: LetterModel, url: str = "url", html: str = "html",
                   keep: list[str] | None = None) -> DataFrame:
    """``identified`` for web pages: the whole visible text, the declared language, and the address."""
    host = host_of(F.col(url))
    return identified(pages, model, F.col(html), declared_in(F.col(html)), F.substring_index(host, ".", -1), host, html=True, keep=keep)


def in_known_language(docs: DataFrame, model: LetterModel, confidence: float = 0.5, text: str = "text",
                      language: str = "lang", source: str = "source") -> DataFrame:
    """Keep documents whose language is known with at least this probability; columns do not change.

    The declared ``language`` and the ``source`` count as evidence.  Texts that
    are null, have no letters or are in no known language go.
    """
    found = identified(docs, model, F.col(text), F.lower(language), F.lit(None).cast("string"), F.col(source).cast("string"))
    return found.where(F.col("language").isNotNull() & (F.col("confidence") >= confidence)).select("row.*")
