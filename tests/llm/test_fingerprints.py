"""Fingerprints equal a count of votes in Python, and the search finds every near one."""

from __future__ import annotations

import random
import re

import xxhash

from fraylake.llm import fingerprints
from llm.samples import documents, odd_texts, prose


def expected(text):
    """The majority of weighted votes for each bit."""
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", lower) if w]
    votes = [0] * 128
    for w in words:
        weight = max(1, min(len(w), 16) ** 2 // 8)
        first = xxhash.xxh64_intdigest(w.encode(), 42)
        # Spark hashes the next value, the number 1, with the first hash as seed.
        second = xxhash.xxh64_intdigest((1).to_bytes(4, "little"), first)
        for half, h in enumerate((first, second)):
            for i in range(64):
                votes[64 * half + i] += weight if h >> i & 1 else -weight
    bits = [v > 0 for v in votes]
    return tuple(sum(b << i for i, b in enumerate(bits[k : k + 64])) for k in (0, 64))


def prints_of(docs):
    return fingerprints.fingerprint_texts(docs, ["doc_id"])


def test_fingerprints_equal_counted_votes(spark):
    rng = random.Random(2)
    texts = [t for t in odd_texts(rng) if len(t or "") < 200_000] + [prose(rng, n) for n in (1, 5, 300)]
    got = {r.doc_id: (r.high % 2**64, r.low % 2**64) for r in prints_of(documents(spark, texts)).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def test_likeness_tells_edits_from_other_texts(spark):
    rng = random.Random(4)
    texts = [prose(rng, 200, 5000) for _ in range(40)]
    edited = [t[: len(t) * 2 // 3] + o[: len(t) // 3] for t, o in zip(texts, texts[1:] + texts[:1])]
    a = prints_of(documents(spark, texts))
    b = prints_of(documents(spark, edited)).toDF("doc_id", "h", "l")
    like = fingerprints.likeness(fingerprints.distance(("high", "low"), ("h", "l"))).alias("like")
    rows = a.join(b, "doc_id").select("doc_id", like).collect()
    other = a.join(b.selectExpr("(doc_id + 5) % 40 doc_id", "h", "l"), "doc_id").select(like).collect()
    assert min(r.like for r in rows) > max(r.like for r in other)


def test_search_finds_every_fingerprint_within_the_radius(spark):
    rng = random.Random(6)
    values = [rng.getrandbits(128) for _ in range(20)]
    for v in values[:10]:
        for n in (0, 1, 2, 3, 3, 4, 5):
            near = v
            for i in rng.sample(range(128), n):
                near ^= 1 << i
            values.append(near)
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    halves = lambda v: (signed(v >> 64), signed(v & (1 << 64) - 1))
    rows = spark.createDataFrame([halves(v) for v in values * 2], "high long, low long")
    queries = values[:30]
    found = fingerprints.within_radius(spark.createDataFrame(map(halves, queries), "high long, low long"), rows, 3).collect()
    want = {(*halves(a), *halves(b)) for a in queries for b in values if (a ^ b).bit_count() <= 3}
    assert sorted(map(tuple, found)) == sorted(want)
