"""Toxicity scores on held-out rows of invented texts."""

from __future__ import annotations

import random

from fraylake.llm import toxicity
from fraylake.session import Intermediates
from samples import documents, odd_texts, prose


def _texts(rng, n):
    """Made-up texts; every fourth insults its reader with listed or unlisted words, some disguised."""
    texts, labels = [], []
    for i in range(n):
        words = prose(rng, rng.choice([10, 80])).split(" ")
        if i % 4 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["you idiot", "STUPID!!", "1d1ot", "grobnik", "you are trash"]))
        texts.append(" ".join(words))
        labels.append(int(i % 4 == 0))
    return texts, labels


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(8)
    texts, toxic = _texts(rng, 1200)
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, 1, t) for i, t in enumerate(toxic)] + [(5, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    with Intermediates(spark) as tmp:
        model = toxicity.fit(docs.where("doc_id < 900"), labels, tmp)
    assert "grobnik" in model.learned
    scores = {r.doc_id: r.score for r in model.score(docs).select("row.doc_id", "score").collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 1200
    wrong = sum((scores[i] >= 0.5) != toxic[i] for i in range(900, 1200))
    assert wrong <= 6
    odd = model.score(documents(spark, odd_texts(rng)))
    assert all(r.score < 0.5 for r in odd.collect())
    kept = toxicity.clean_documents(docs, labels)
    assert kept.columns == docs.columns and 880 <= kept.count() <= 920


def test_without_two_kinds_of_labels_the_share_is_the_score(spark):
    docs = documents(spark, ["a", None])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    with Intermediates(spark) as tmp:
        assert [r.score for r in toxicity.fit(docs, none, tmp).score(docs).collect()] == [0.0, 0.0]
        assert toxicity.fit(docs, none, tmp).score(docs.limit(0)).count() == 0
