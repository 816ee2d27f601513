"""Leaked benchmark passages against a word-by-word search, on invented texts."""

from __future__ import annotations

import hashlib
import random
import re

from fraylake.llm.decontaminate import clean_documents, contamination
from samples import documents, odd_texts, prose


def _words(text):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def _expected(text, items):
    words, hit, found = _words(text), set(), set()
    places = {}
    for i, w in enumerate(words):
        places.setdefault(w, []).append(i)
    for item_id, item in items:
        w = _words(item)
        size = min(10, len(w))
        for i in range(len(w) - size + 1) if w else ():
            for p in places.get(w[i], ()):
                if words[p : p + size] == w[i : i + size]:
                    hit.update(range(p, p + size))
                    found.add(item_id)
    listed = ",".join(sorted(str(i) for i in found if i is not None)).encode()
    return len(words), len(hit), len(found - {None}), hashlib.sha256(listed).hexdigest(), bool(hit)


def _check(spark, tmp, texts, items):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in contamination(documents(spark, texts), benchmark, tmp).collect()}
    want = {i: _expected(t, items) for i, t in enumerate(texts)}
    assert got == want
    kept = clean_documents(documents(spark, texts), benchmark, tmp)
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, w in want.items() if not w[4]]
    return want


def _texts(rng, items):
    texts = odd_texts(rng)
    for _ in range(60):
        text = prose(rng, rng.choice([5, 60, 300])).split(" ")
        for _ in range(rng.randrange(3)):
            words = re.split(r"\s+", rng.choice(items)[1] or "")
            start = rng.randrange(max(1, len(words) - 5))
            at = rng.randrange(len(text))
            text[at:at] = words[start : start + rng.choice([8, 9, 10, 11, 25, 60])]
        texts.append(" ".join(text))
    return texts + texts[-3:]


def test_long_items(spark, tmp):
    rng = random.Random(3)
    items = [(i, prose(rng, rng.randrange(10, 60), 90)) for i in range(20)]
    items += [(3, items[0][1]), (21, items[0][1]), (None, items[1][1]), (22, "same " * 30), (23, None), (24, "...")]
    want = _check(spark, tmp, _texts(rng, items) + ["same " * 12, "same " * 9], items)
    assert 10 < sum(w[4] for w in want.values()) < len(want)


def test_short_items_match_as_a_whole(spark, tmp):
    rng = random.Random(4)
    items = [(i, prose(rng, 3 + i, 90)) for i in range(10)] + [(10, "w1"), (11, "É x")]
    want = _check(spark, tmp, _texts(rng, items) + ["w1", "w2 w3", "é É x"], items)
    assert any(w[4] for w in want.values())


def test_empty_tables(spark, tmp):
    docs, benchmark = documents(spark, ["a b"]), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert contamination(docs.limit(0), benchmark, tmp).count() == 0
    assert [r.contaminated for r in contamination(docs, benchmark.limit(0), tmp).collect()] == [False]
