"""Filter audits, host rules and hard negatives against plain calculations on small made-up rows."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from tripstream.llm import filter_audit, hard_negatives, host_rules

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [
    None, "", "   ", "one two three", "one two three", "same " * 250, "A LOUD TEXT", "a # b", "line\nline\n \nline x\n",
    " ".join(f"w{i}" for i in range(220)), " ".join(f"w{i}" for i in range(220)), " ".join(f"w{i}" for i in range(199)) + "\x1f|",
    "日本語 🎉 " * 120, "\t\vone\x85two\fthree\r\n" * 90, "x" * 3000 + " $ Y", "a b c d e f a b c d e " * 3, "a b c d e a b c d e",
]


def documents(spark):
    """Made-up documents with repeated rows, repeated and null ids, null parts, and columns named like the results."""
    rows = [(i, text, ["en", None, "de", ""][i % 4], f"h{i % 3}" if i % 5 else None, "clash") for i, text in enumerate(TEXTS)]
    rows += [rows[4], (4, "other", "en", "h1", "x"), (40, "same " * 250, "de", "h1", "x"), (None, "one two three", "en", None, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string"), rows


def test_audit_equals_running_each_order(spark):
    docs, rows = documents(spark)
    labels = [(0, 1, 0), (4, 1, 1), (4, 0, 0), (5, None, 1), (9, 1, 0), (10, 1, 0), (99, 1, 1)]
    first = {}
    for doc, text, *_ in rows:
        if doc is not None:
            first[text or ""] = min(doc, first.get(text or "", doc))

    def failed(doc, text):
        text = text or ""
        words = WORDS.findall(text)
        return {"short": len(words) < 200, "repetitive": 100 * len(set(words)) < 50 * len(words),
                "shouting": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "symbols": bool(re.search("[#$%&*|]", text)),
                "copy": doc is not None and doc > first[text]}

    judged = [(lang or "", doc, failed(doc, text)) for doc, text, lang, *_ in rows]
    good, toxic = {d for d, q, _ in labels if q == 1}, {d for d, _, t in labels if t == 1}
    names, expected, total = list(judged[0][2]), {}, Counter()
    for part in {part for part, *_ in judged}:
        for order in permutations(names):
            left = [(doc, fails) for own, doc, fails in judged if own == part]
            everyone = left
            for step, name in enumerate(order, 1):
                gone = [doc for doc, fails in left if fails[name]]
                left = [(doc, fails) for doc, fails in left if not fails[name]]
                total[part, name] += len(gone)
                expected[part, order, step] = [
                    name, len(left), len(gone), sum(fails[name] for _, fails in everyone) - len(gone),
                    sum(fails[name] and sum(fails.values()) == 1 for _, fails in everyone),
                    sum(doc in good for doc in gone), sum(doc in toxic for doc in gone)]
    found = filter_audit.audited_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(found) == len(expected) == 3 * 120 * 5
    for row in found:
        assert list(row)[3:-1] == expected[row["part"], tuple(row["filter_order"]), row["step"]]
        assert row["shapley"] == total[row["part"], row["filter"]]


def test_audit_of_nothing_has_no_rows(spark):
    docs, _ = documents(spark)
    assert filter_audit.audited_documents(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_orders_through_each_subset():
    reach, leave = filter_audit.orders_through(4)
    for state in range(16):
        size = state.bit_count()
        assert (reach[state], leave[state]) == (math.factorial(size), math.factorial(4 - size))


def test_measures_of_documents(spark):
    docs, rows = documents(spark)
    found = Counter(tuple(row)[:8] for row in host_rules.judged_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed").collect())
    expected = Counter()
    for doc, text, *_ in rows:
        text = text or ""
        words = WORDS.findall(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + j for i, window in enumerate(windows) if often[window] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        expected[doc, len(words), len("".join(words)), len(re.findall("[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)),
                 len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words)] += 1
    assert found == expected


def test_bad_hosts_go_with_all_their_documents(spark):
    """Hosts differ: one is mostly junk, a small one failed once, the rest is clean; junk without a host condemns nobody."""
    clean, junk = " ".join(f"word{i}" for i in range(40)), "buy now"
    rows = [(f"good{i % 30}", clean) for i in range(600)] + [("bad", junk)] * 90 + [("bad", clean)] * 10
    rows += [("small", junk), ("small", clean), (None, clean)] + [(None, junk)] * 50 + [("great", clean)] * 500
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, source string, text string")
    kept = defaultdict(set)
    for row in host_rules.judged_documents(docs).collect():
        kept[rows[row["doc_id"]]].add(row["kept"])
    assert {key for key, values in kept.items() if values == {True}} == {
        *((f"good{i}", clean) for i in range(30)), ("great", clean), ("small", clean), (None, clean)}
    assert all(len(values) == 1 for values in kept.values())
    assert host_rules.judged_documents(docs.limit(0)).count() == 0


def test_few_rows_a_host_are_joined_once(spark):
    rows = spark.range(5000).selectExpr("id", "if(id % 3 = 0, 'hot', concat('h', id)) as host")
    hosts = rows.groupBy("host").count().withColumnRenamed("count", "n")
    joined = host_rules.join_by_host(rows, hosts)
    assert joined.count() == joined.select("id").distinct().count() == 5000


@pytest.mark.parametrize("shape", [(1, 1, 1), (65, 70, 133), (200, 64, 97), (40, 0, 40)])
def test_strassen_is_exact(shape):
    rng = np.random.default_rng(3)
    for size in (300, 1 << 29):
        a, b = rng.integers(-size, size, shape[:2]), rng.integers(-size, size, shape[1:])
        assert (hard_negatives.strassen(a, b) == a @ b).all()


def brute_negatives(rows, anchors):
    """Every anchor against every row, with Python's whole numbers."""
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
             if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    for anchor, own, v in whole:
        if anchor in anchors:
            scored = sorted((-sum(x * y for x, y in zip(v, w)), i, label) for i, label, w in whole)
            for score, positive, _ in [row for row in scored if row[2] == own and row[1] != anchor][:5]:
                near = [row for row in scored if row[2] != own and 50 * -score <= 100 * -row[0] <= 95 * -score]
                for rank, (other, negative, _) in enumerate(near[:3], 1):
                    yield anchor, positive, rank, negative, -score, -other


@pytest.mark.parametrize("block", [50_000, 7])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "TILE", 50)
    rng = np.random.default_rng(11)
    rows = [(i, i % 4, v) for i, v in enumerate(rng.normal(size=(300, 6)).astype(np.float32).tolist())]
    rows += [(300 + i, i % 2, [0.5] * 6) for i in range(60)]  # ties
    rows += [(400, None, [1.0] * 6), (401, 1, None), (402, 1, [1.0, None]), (403, 1, [float("nan")]), (405, 1, [float("inf")] * 6),
             (410, 9, [1.0] * 6), (415, 2, [0.25, 1.0]), (420, 2, []), (None, 1, [1.0] * 6), (5, 1, rows[5][2])]
    frame = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, label int, embedding array<float>, rank string")
    found = hard_negatives.hard_negatives(frame.repartition(3), frame.where("vec_id % 5 = 0"), block=block)
    anchors = {i for i, *_ in rows if i is not None and i % 5 == 0}
    assert Counter(map(tuple, found.collect())) == Counter(brute_negatives(rows, anchors))
    assert hard_negatives.hard_negatives(frame.limit(0), frame.limit(0)).count() == 0


def test_vectors_too_long_for_exact_scores_take_no_part(spark):
    rows = spark.createDataFrame([(1, 1, [1e30]), (2, 1, [1.0, 2.0])], "vec_id long, label int, embedding array<double>")
    assert [tuple(row) for row in hard_negatives.whole_vectors(rows, 256, "vec_id", "label", "embedding").collect()] == [(2, 1, [256, 512])]
