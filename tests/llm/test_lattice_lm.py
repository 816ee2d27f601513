"""The subword lattice against listing every segmentation, on invented words."""

from __future__ import annotations

import base64
import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraylake.llm import lattice_lm
from samples import documents, odd_texts, prose


@pytest.fixture(scope="module")
def vocabulary(tmp_path_factory):
    """All bytes and a few longer pieces, ranked."""
    pieces = [bytes([i]) for i in range(256)] + [b" w", b" w1", b"12", b"23", b"0.", b" on", b"one", b"  ", b"a b"]
    path = tmp_path_factory.mktemp("pieces") / "ranks"
    path.write_bytes(b"".join(base64.b64encode(p) + b" %d\n" % i for i, p in enumerate(pieces)))
    return str(path)


def _segmentations(word, pieces):
    if not word:
        yield 0.0, []
    for n in range(1, len(word) + 1):
        if word[:n] in pieces:
            for score, rest in _segmentations(word[n:], pieces):
                yield pieces[word[:n]] + score, [word[:n], *rest]


def test_forward_sums_all_segmentations_and_expects_their_pieces(vocabulary):
    pieces = lattice_lm.read_pieces(vocabulary)
    assert b"  " not in pieces and b"a b" not in pieces and math.isclose(sum(map(math.exp, pieces.values())), 1)
    words, times = [b" w123", b" one", b" w10.", b" \xc3\xa9", b" one"], [1, 2, 3, 4, 5]
    lattice = lattice_lm.Lattice(words, lattice_lm.PieceTree(pieces), np.array(list(pieces.values())))
    want = Counter()
    for word, n, got in zip(words, times, lattice.log_probability()):
        ways = [(math.exp(s), p) for s, p in _segmentations(word, pieces)]
        total = sum(p for p, _ in ways)
        assert math.isclose(math.exp(got), total)
        for p, used in ways:
            for piece in used:
                want[piece] += n * p / total
    got = dict(zip(pieces, lattice.expected(np.array(times), len(pieces))))
    assert all(math.isclose(got[p], want[p], abs_tol=1e-12) for p in pieces)


def test_words_longer_than_a_stretch(vocabulary, monkeypatch):
    pieces = lattice_lm.read_pieces(vocabulary)
    tree, scores = lattice_lm.PieceTree(pieces), np.array(list(pieces.values()))
    rng = random.Random(5)
    words = [b" " + bytes(rng.choices(b"w0123.one", k=n)) for n in (3, 700, 1, 0, 64, 2000, 12)]
    times = np.arange(1, len(words) + 1)
    follow = lambda lattice: (lattice.log_probability(), lattice.expected(times, len(pieces)))
    likelihood, uses = follow(lattice_lm.Lattice(words, tree, scores))
    for stretch in (1, 5, 64, 333):
        monkeypatch.setattr(lattice_lm, "STRETCH", stretch)
        got = follow(lattice_lm.Lattice(words, tree, scores))
        assert np.allclose(got[0], likelihood) and np.allclose(got[1], uses)


def test_memory_of_a_long_word(vocabulary, monkeypatch):
    monkeypatch.setattr(lattice_lm, "STRETCH", 4096)
    pieces = lattice_lm.read_pieces(vocabulary)
    tree, scores = lattice_lm.PieceTree(pieces), np.array(list(pieces.values()))

    def peak(size):
        word = b" " + b"w123one0." * (size // 9)
        tracemalloc.start()
        try:
            lattice_lm.Lattice([word], tree, scores).expected(np.array([1]), len(pieces))
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    # A longer word adds its text and two sums for each byte, but no pieces.
    assert peak(90_000) - peak(45_000) < 45_000 * 24


def test_missing_vocabulary_is_named(spark, tmp, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        lattice_lm.score_documents(documents(spark, ["a"]), F.lit(False), tmp)


def test_scores_and_counts(spark, tmp, vocabulary, monkeypatch):
    monkeypatch.setattr(lattice_lm, "FREQUENT", 20)
    monkeypatch.setattr(lattice_lm, "TEXTS", 7)
    rng = random.Random(11)
    texts = odd_texts(rng) + [prose(rng, 50) for _ in range(80)] + ["unseen w1 w1"]
    tokens = ["".join(c.lower() if c.isascii() else c for c in t or "").encode().split() + [None] for t in texts]
    held = [i % 3 == 0 or i == len(texts) - 1 for i in range(len(texts))]
    counts = Counter(w for t, h in zip(tokens, held) if not h for w in t)
    total = sum(counts.values())
    held_out = (F.col("doc_id") % 3 == 0) | (F.col("doc_id") == len(texts) - 1)
    rows = lattice_lm.score_documents(documents(spark, texts), held_out, tmp, vocabulary).collect()
    assert len(rows) == len(texts)
    for r in rows:
        t = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(t), sum(w in counts for w in t), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t))
        assert -math.inf < r.score < 0
    # Real words are likelier than the same letters in another order.
    pair = documents(spark, ["w12 w13 w14", "21w 31w 41w"] + texts)
    scores = {r.doc_id: r.score for r in lattice_lm.score_documents(pair, F.col("doc_id") < 2, tmp, vocabulary).collect()}
    assert scores[0] > scores[1] + 3


def test_nothing_to_learn_from(spark, tmp, vocabulary):
    rows = lattice_lm.score_documents(documents(spark, ["a b", None]), F.lit(True), tmp, vocabulary).collect()
    assert all(r.train_tokens == 0 and math.isfinite(r.score) and r.n_known == 0 for r in rows)
    assert lattice_lm.score_documents(documents(spark, ["a"]).limit(0), F.lit(False), tmp, vocabulary).count() == 0
