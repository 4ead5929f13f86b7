"""The whole corpus pipeline on a few made-up documents."""

from __future__ import annotations

import os

import numpy as np

import corpus_pipeline

ENGLISH = "the house river old garden where people walk through morning light and think about their winter journey with friends".split()
GERMAN = "das haus fluss alter garten wo menschen durch morgenlicht gehen und über ihre winterreise mit freunden nachdenken schön".split()


def test_pipeline_keeps_clean_documents_and_mends_the_others(spark, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setenv("PSEUDONYM_KEY", "made up for this test")
    rng = np.random.default_rng(6)
    texts = {i: " ".join(rng.choice(ENGLISH if i < 20 else GERMAN, 150)) for i in range(40)}
    passage = " ".join(f"{a}{b}" for a, b in zip(rng.choice(ENGLISH, 30), rng.choice(ENGLISH, 30)))
    texts |= {40: texts[0], 41: "Καλημέρα κόσμε, τι κάνεις σήμερα; " * 9, 42: passage, 44: None}
    texts[43] = " ".join([*rng.choice(ENGLISH, 150), passage])
    texts[45] = " ".join([*rng.choice(ENGLISH, 150), "+1 555 010 9999"])
    language = {i: "de" if 20 <= i < 40 else "en" for i in texts} | {41: None}
    rows = [(i, text, language[i], "s", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("one", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    before = spark.conf.get(corpus_pipeline.BATCH_ROWS)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert spark.conf.get(corpus_pipeline.BATCH_ROWS) == before
    assert set(pieces.doc_id) | {0, 40} == {*range(41), 43, 45} and len(set(pieces.doc_id) & {0, 40}) == 1

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {doc: np.frombuffer(b"".join(own.sort_values("start").ids), "<u4").tolist() for doc, own in pieces.groupby("doc_id")}
    for doc in [*range(1, 40), 43]:
        text = texts[doc].replace(passage, "")
        assert ids[doc] == [*plain.encode(text, add_special_tokens=False).ids, 1]
    private = plain.encode(texts[45], add_special_tokens=False).ids
    assert ids[45][:150] == private[:150] and ids[45][:-1] != private and len(ids[45]) == len(private) + 1
    assert pieces.length.sum() == sum(map(len, ids.values()))
