"""Components, nearest neighbours and mail threads on small made-up rows."""

from __future__ import annotations

import numpy as np

from tripstream.llm import components, neighbours, threads


def test_components_of_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(1, 30)]
    star = [(100, i) for i in range(101, 150)] + [(140, 90), (7, 7)]
    found = components.connected(spark.createDataFrame(path + star, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == {**{i: 1 for i in range(2, 31)}, **{i: 90 for i in range(100, 150)}}
    assert components.connected(spark.createDataFrame([], "a long, b long")).count() == 0


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [v.tolist() for v in rng.normal(size=(300, 8))] + [[1.0] * 8] * 60
    odd = [None, [], [0.0] * 8, [float("nan")] * 8]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")
    found = neighbours.nearest(rows, rows.where("vec_id % 20 = 0"), k=10, list_size=40).toPandas()
    stored = np.array(vectors, np.float32).astype(float)
    hits = 0
    for query in range(0, 360, 20):
        score = (stored * stored[query]).sum(1)
        score[query] = -np.inf
        own = found[found.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11))
        assert np.allclose(own.score, score[own.vec_id])
        hits += len(set(own.vec_id) & set(np.lexsort((np.arange(360), -score))[:10]))
    assert hits >= 0.9 * 180 and found[found.query_id == 320].vec_id.tolist() == list(range(300, 310))
    assert neighbours.nearest(rows.limit(0), rows).count() == 0


def test_neighbours_are_found_among_many_lists(spark):
    vectors = np.random.default_rng(2).normal(size=(8000, 64))
    vectors /= np.sqrt((vectors * vectors).sum(1))[:, None]
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = neighbours.nearest(rows, rows.where("vec_id % 80 = 0"), k=20, list_size=8).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        score = vectors @ vectors[query]
        score[query] = -np.inf
        hits += len(set(own.vec_id) & set(np.argsort(-score)[:20]))
    assert hits >= 0.9 * 100 * 20


def test_threads_follow_quotes(spark):
    first, answer = "Shall we meet?\n\nBring the map.", "Yes, at noon."
    mail = [
        (1, first), (2, f"{answer}\n\nOn Monday Ann wrote:\n> Shall we meet?\n>\n> Bring the map."),
        (3, f"Fine.\n> {answer}\n>> Shall we  MEET?\n>>\n>> Bring the map."), (4, "Which one?\n> Bring the map."),
        (5, first), (6, "Lost.\n> never sent"), (7, None), (8, ""), (None, "x"), (1, first)]
    found = threads.conversations(spark.createDataFrame(mail, "message_id long, text string"))
    rows = {r["message_id"]: (r["conversation_id"], r["turn"], r["parent_id"], r["text"]) for r in found.collect()}
    assert rows == {1: (1, 0, None, first), 2: (1, 1, 1, answer), 3: (1, 2, 2, "Fine."), 4: (1, 1, 1, "Which one?"),
                    5: (5, 0, None, first), 6: (6, 0, None, "Lost."), 7: (7, 0, None, ""), 8: (8, 0, None, "")}


def test_copied_conversations_stay_apart(spark):
    mail = [(100 * i + turn, text) for i in range(1, 4) for turn, text in enumerate(["Any news?", "None.\n> Any news?", "Pity.\n> None.\n>> Any news?"])]
    mail += [(10_000 + i, f"Note {i}") for i in range(9000)] + [(50_000, "Late.\n> Any news?"), (50_001, "Any news?\n> Any news?")]
    found = threads.linked(spark.createDataFrame(mail, "message_id long, text string")).where("parent_id is not null")
    assert {r["message_id"]: r["parent_id"] for r in found.collect()} == {
        101: 100, 102: 101, 201: 200, 202: 201, 301: 300, 302: 301, 50_000: 300, 50_001: 300}


def test_shorter_vectors_count_as_continued_with_zeros(spark):
    rows = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0]), (2, [1.0, 1.0, 5.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest(rows, rows.where("vec_id = 0"), k=5).collect()
    assert [(row["vec_id"], row["score"]) for row in found] == [(1, 3.0), (2, 3.0)]
