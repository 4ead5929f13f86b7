"""Text operators against plain calculations on small rows, all of them made up for these tests."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripstream.llm import cross_entropy, decontamination, language, packing, pseudonyms, simhash, token_counts, toxicity

KEY = b"made up for tests"
ODD = [None, "", "   ", "a", "a  b ", "▁x", "日本語 🎉🎉", "<s> <|endoftext|>x", "x" * 300, "one two\tthree\r\n" * 40]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def docs_of(spark, texts):
    rows = [(i, text, "en", "s", "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row string")


def test_counts_hold_at_every_prefix():
    from sentencepiece import SentencePieceProcessor

    file = tokenizer("piece_bpe_32k.model")
    model, table = SentencePieceProcessor(model_file=file), token_counts.PrefixCounter(file)
    for text in [*ODD[1:], "The 12 quick-brown  foxes.\nJump! " * 3]:
        steps = table.steps(text)
        expected = [len(model.encode(text[:i])) for i in range(len(text) + 1)]
        assert token_counts.prefix_counts(steps).tolist() == expected
        assert expected[token_counts.longest_fit(steps, 3)] <= 3


def test_token_counts_of_rows(spark):
    found = token_counts.with_token_counts(docs_of(spark, ODD), tokenizer("piece_bpe_32k.model"), budget=3)
    rows = {r["doc_id"]: r["tokens"] for r in found.collect()}
    assert rows[0]["n_tokens"] == rows[1]["n_tokens"] == 0
    assert rows[3]["n_tokens"] == 1 and rows[3]["fits_chars"] == 1


def test_packing_places_each_token_once(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    texts = [*ODD, *ODD, "it's 3 words, " * 200]
    pieces = packing.pack(docs_of(spark, texts).coalesce(1), tokenizer("word_bpe_49k.json"), end_id=1, capacity=64).toPandas()
    for doc, text in enumerate(texts):
        own = pieces[pieces.doc_id == doc].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [1]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        size = int(own.length.sum())
        assert size <= 64 and size & (size - 1) == 0


def test_near_duplicates_match_all_pairs(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[k:k + 200]) for k in range(0, 200, 9)]
    texts += [" ".join(words[:i] + ["changed"] + words[i:]) for i in range(0, 400, 7)] + [" ".join(words)] * 40 + ODD
    found = simhash.near_duplicates(docs_of(spark, texts), shingle=4, distance=4).toPandas().sort_values("doc_id")
    prints = found.fingerprint.to_numpy()
    near = np.bitwise_count((prints[:, None] ^ prints[None, :]).view(np.uint64)) <= 4
    label = np.arange(len(prints))
    while (new := np.where(near, label, len(prints)).min(1)).tolist() != label.tolist():
        label = new
    assert found.component_id.tolist() == label.tolist()
    kept = simhash.without_near_duplicates(docs_of(spark, texts), shingle=4, distance=4)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(label.tolist()))
    assert kept.columns == ["doc_id", "text", "lang", "source", "row"]


def test_crowded_groups_are_compared_in_slots(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWD", 8)
    values = [(1 << a) | (1 << b) for a in range(12) for b in range(a)]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 4).collect()
    reached, edges = {values[0]}, [(r["a"], r["b"]) for r in links]
    for _ in values:
        reached |= {x for edge in edges if reached & set(edge) for x in edge}
    assert reached == set(values)


def brute_hits(text, items, window):
    words, hit, names = decontamination.words_of(text), set(), set()
    for name, item in items:
        own = decontamination.words_of(item)
        size = min(window, len(own))
        for part in ({tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else ()):
            for at in range(len(words) - size + 1):
                if tuple(words[at:at + size]) == part:
                    hit |= set(range(at, at + size))
                    names.add(str(name))
    return len(words), len(hit), sorted(names)


@pytest.mark.parametrize("shard_chars", [20_000_000, 40])
def test_benchmark_hits_match_all_windows(spark, shard_chars):
    rng = np.random.default_rng(3)
    items = [(i, " ".join(rng.choice(list("abc"), rng.integers(0, 9)))) for i in range(12)] + [(50, None), (51, "a b")]
    texts = [" ".join(rng.choice(list("abcd"), 30)) for _ in range(40)] + ODD
    found = decontamination.with_benchmark_hits(
        docs_of(spark, texts), spark.createDataFrame(items, "item_id long, text string"), window=4, shard_chars=shard_chars)
    rows = found.select("text", "hits", decontamination.hit_words("hits").alias("n")).collect()
    for row in rows:
        assert (row["hits"]["n_words"], row["n"], row["hits"]["items"]) == brute_hits(row["text"], items, 4)


def test_passages_are_cut_and_clean_texts_stay(spark):
    item = "q1 q2 q3 q4 q5"
    docs = docs_of(spark, [f"Before {item.upper()}, after it and more words.", "nothing here", item, None])
    out = decontamination.without_benchmark_passages(docs, spark.createDataFrame([(1, item)], "item_id long, text string"), 4, 0.5)
    assert {r["doc_id"]: r["text"] for r in out.collect()} == {0: "Before , after it and more words.", 1: "nothing here", 3: None}
    assert out.columns == docs.columns


def test_permutation_is_one_to_one():
    for size in (2, 26, 1000):
        assert sorted(pseudonyms.permuted(i, size, KEY, "x") for i in range(size)) == list(range(size))


def test_pseudonyms_keep_format_and_links(spark):
    text = "card 4111 1111 1111 1111, ann.b7@mail.example.com on 2024-02-29, +1 (555) 010-9999, 10.0.0.1 password=hunter22x"
    out = pseudonyms.in_place(docs_of(spark, [text, "again 4111111111111111!", "no card 4111111111111112", None, ""]), KEY)
    new = {r["doc_id"]: r["text"] for r in out.collect()}
    assert re.sub(r"\d", "9", new[0].split(",")[0]) == "card 9999 9999 9999 9999"
    for value in ("4111", "ann.b7", "2024-02-29", "010-9999", "10.0.0.1", "hunter22x"):
        assert value not in new[0]
    digits = re.sub(r"\D", "", new[0].split(",")[0])
    assert new[1] == f"again {digits}!" and pseudonyms.luhn_digit(digits[:-1]) == digits[-1]
    assert (new[2], new[3], new[4]) == ("no card 4111111111111112", None, "")


def test_language_needs_letters_and_uses_evidence(spark):
    english, german = "the house and the river are old ", "das haus und der fluss sind alt "
    labelled = spark.createDataFrame([(english * 5, "en"), (german * 5, "de")], "text string, lang string")
    model = language.letter_model(labelled)
    html = "<html lang='{}'><script>der die das</script><p>{}</p>"
    pages = spark.createDataFrame(
        [(1, "http://a.example.com/x", html.format("en", english)), (2, "http://b.example.de/", html.format("de", german * 3)),
         (3, "http://b.example.de/y", "<p>12</p>"), (4, None, None), (5, "http://b.example.de/z", html.format("de", "ok"))],
        "page_id int, url string, html string")
    found = {r["row"]["page_id"]: r["language"] for r in language.page_languages(pages, model).collect()}
    assert found == {1: "en", 2: "de", 3: None, 4: None, 5: "de"}
    kept = language.in_known_language(docs_of(spark, [english, "1234", None, german]), model)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3] and kept.columns[-1] == "row"


def test_good_texts_score_lower(spark):
    good = ["the cat sat on the mat and slept"] * 30
    bad = ["mat the the slept cat on and sat"] * 30
    docs = docs_of(spark, good + bad + [None])
    scored = cross_entropy.cross_entropy_difference(docs, docs.where("doc_id < 20"), tokenizer("word_bpe_49k.json")).toPandas()
    score = dict(zip(scored["doc_id"], scored["difference"]))
    assert max(score[i] for i in range(30)) < min(score[i] for i in range(30, 60)) and score[60] == 0


def test_texts_in_no_known_language_go(spark):
    english, german = "the house and the river are old ", "das haus und der fluss sind alt "
    model = language.letter_model(spark.createDataFrame([(english * 200, "en"), (german * 200, "de")], "text string, lang string"))
    greek, junk = "Καλημέρα κόσμε, τι κάνεις σήμερα; " * 5, "9f3ac1 b07de4 5cfa02 e8bd6f " * 12  # junk made up for this test
    docs = docs_of(spark, [greek, junk, "the old house", "der fluss", english * 9])
    assert sorted(r["doc_id"] for r in language.in_known_language(docs, model).collect()) == [2, 3, 4]
    pages = docs.selectExpr("doc_id page_id", "'http://a.example.com/' url", "text html")
    found = {r["row"]["page_id"]: r["language"] for r in language.page_languages(pages, model).collect()}
    assert found == {0: None, 1: None, 2: "en", 3: "de", 4: "en"}


def test_losses_come_from_exact_pair_counts(spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(cross_entropy, "BLOCK", 9000)
    monkeypatch.setattr(cross_entropy, "PART", 700)
    rng, plain = np.random.default_rng(4), Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    texts = [" ".join(f"{a}{b}" for a, b in rng.choice(list("abcdefghijklmnopqrstuvwxyz"), (800, 2))) for _ in range(60)] + ["", None]
    docs = docs_of(spark, texts)
    found = cross_entropy.cross_entropy_difference(docs, docs.where("doc_id < 20"), tokenizer("word_bpe_49k.json")).toPandas().set_index("doc_id")
    ids = [plain.encode(text or "", add_special_tokens=False).ids for text in texts]
    for column, part in (("target_loss", ids[:20]), ("background_loss", ids)):
        pairs = Counter(pair for own in part for pair in zip([None, *own], own))
        before, single = Counter(), Counter()
        for (a, b), n in pairs.items():
            before[a] += n
            single[b] += n
        total, size = sum(single.values()), cross_entropy.TOKENS + 1
        for doc, own in enumerate(ids):
            chances = [(pairs[a, b] + 20 * (single[b] + 0.5) / (total + 0.5 * size)) / (before[a] + 20) for a, b in zip([None, *own], own)]
            assert np.isclose(found[column][doc], -np.log(chances).mean() if own else 0)


def test_all_chosen_texts_count(spark):
    docs = spark.range(20_500).selectExpr("id doc_id", "concat('word ', id % 7, ' and ', id) text")
    scored = cross_entropy.cross_entropy_difference(docs, docs, tokenizer("word_bpe_49k.json"))
    assert scored.where("difference = 0").count() == 20_500


def test_chain_marginals_match_all_taggings():
    odds, links = np.array([0.3, -1.0, 2.0, 0.5, -0.2]), np.array([[0.4, -0.3], [-0.6, 0.9]])
    forward, backward = toxicity.chain(odds, np.array([3, 0, 2]), links)
    for start, size in ((0, 3), (3, 2)):
        total = np.zeros(size)
        weight = 0.0
        for tags in np.ndindex(*(2,) * size):
            value = np.exp(np.dot(tags, odds[start:start + size]) + sum(links[a, b] for a, b in zip(tags, tags[1:])))
            total += value * np.array(tags)
            weight += value
        assert np.allclose(toxicity.sigmoid((forward + backward)[start:start + size]), total / weight)


def test_toxicity_finds_held_out_texts(spark):
    rng = np.random.default_rng(1)
    words = [f"{a}{b}{c}" for a in ("ka", "mo", "ri") for b in ("ta", "lu", "ne") for c in ("s", "n", "ro")]
    texts = [" ".join(["", "dreckig"][i % 4 == 0] if j == 5 else rng.choice(words) for j in range(20)) for i in range(200)]
    docs = docs_of(spark, texts + [None, ""])
    labels = docs.where("doc_id < 120").select("doc_id", F.expr("int(doc_id % 4 = 0)").alias("toxic"))
    rows = toxicity.with_toxicity(docs, toxicity.train(docs, labels)).orderBy("doc_id").collect()
    scores = [r["toxicity"]["score"] for r in rows]
    assert min(scores[120:200:4]) > 0.5 > 0.2 > max(s for i, s in enumerate(scores[:200]) if i % 4) and max(scores[200:]) < 0.2
    assert texts[120][slice(*rows[120]["toxicity"]["spans"])] == "dreckig"


def test_tables_without_rows_or_labels(spark):
    docs = docs_of(spark, ["some words", None])
    none, labels = docs.limit(0), "doc_id long, toxic int"
    assert language.in_known_language(none, language.letter_model(none)).count() == 0
    assert language.in_known_language(docs, language.letter_model(none)).count() == 0
    for given, score in (([], 0.0), ([(0, 1)], 1.0), ([(0, 0), (1, 0)], 0.0)):
        scored = toxicity.with_toxicity(docs, toxicity.train(docs, spark.createDataFrame(given, labels)))
        assert [row["toxicity"]["score"] for row in scored.collect()] == [score, score]


def test_phone_numbers_are_linked_however_they_are_grouped():
    """The numbers are made up for this test."""
    forms = ["+1 555 010 9999", "+15550109999", "+1-555-010-9999"]
    found = [pseudonyms.phone(text, KEY) for text in forms]
    assert len({"".join(c for c in text if c.isdigit()) for text in found}) == 1
    assert all(text.startswith("+1") for text in found) and found[0] != forms[0]
    assert pseudonyms.phone("+4930123456", KEY).startswith("+49")


def test_a_large_benchmark_is_matched_in_parts(spark):
    items = [(f"item {i}", " ".join(f"w{i}x{j}" for j in range(30))) for i in range(12)]
    docs = docs_of(spark, [f"before {items[i][1]} after {items[i - 1][1][:60]}" for i in range(12)])
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    whole, parts = (sorted((row["doc_id"], row["hits"]["spans"], row["hits"]["items"]) for row in decontamination.with_benchmark_hits(
        docs, benchmark, window=10, shard_chars=chars).collect()) for chars in (1_000_000, 500))
    assert whole == parts and all(row[1] for row in whole)
