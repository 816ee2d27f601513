"""Small invented texts for the tests of the text operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, row int, key int, fp long, size int, slice int, score double"


def prose(rng: random.Random, n: int, vocabulary: int = 300) -> str:
    """Made-up prose: words w0 to w<vocabulary> with capitals and full stops."""
    words = [f"w{rng.randrange(vocabulary)}" for _ in range(n)]
    return " ".join(w.capitalize() + "." if rng.random() < 0.1 else w for w in words)


def documents(spark, texts, ids=None, sources=None):
    """Documents with further columns whose names are likely to clash."""
    ids = range(len(texts)) if ids is None else ids
    sources = ["a"] * len(texts) if sources is None else sources
    rows = [(i, t, "en", s, len(t or ""), "x", 1, 2, 3, 4, 5, 0.5) for i, t, s in zip(ids, texts, sources)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(rng: random.Random) -> list[str | None]:
    """Null, empty, blank, non-ASCII, very long and repeated texts."""
    long = prose(rng, 60_000)
    return [None, "", " \t\n", "é", "Ünïcode ÄÖ 漢字 𝒳 text", "a" * 300_000, long, long, "one", "ONE", "one two", None]
