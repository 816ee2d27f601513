"""Document likelihood over all segmentations into subword pieces.

The vocabulary of an existing byte-level tokenizer gives the pieces and, by rank,
their first scores. The scores are then fitted to the corpus: every training word
adds the expected number of times that its segmentations use each piece. A word's
probability is the sum over all of its segmentations, found by a forward recursion
in log space. A word seen in training is also one piece as a whole: it keeps its
share of the training tokens less a discount, and the mass so freed goes to the
segmentations of all words. Words start with a space, so a document's probability is
the product over its words and one end token.

Python works on distinct words only. Frequent words, at most ``FREQUENT``, are
broadcast with their scores; all others are joined, so neither the shuffle nor any
task depends on how often a common word occurs.
"""

from __future__ import annotations

import base64
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraylake.session import Intermediates

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Passes over the training words that fit the piece scores.
ROUNDS = 2
#: Words handled by broadcast; the rest are joined.
FREQUENT = 50_000
#: Expected uses given to every piece beforehand, so that none becomes impossible.
PRIOR = 0.1
#: Taken from the count of every training word for words not seen.
DISCOUNT = 0.75
#: Bytes of words that are followed together.
BLOCK = 1 << 18
#: Bytes whose pieces are held at once. This bounds the memory also within a word,
#: as text without white space can be one word of many megabytes.
STRETCH = 2 * BLOCK
#: Texts whose words are counted at once, far fewer than Spark passes in a batch.
TEXTS = 256


def read_pieces(path: str) -> dict[bytes, float]:
    """Pieces that can occur within a word, or its leading space, with first scores by rank."""
    with open(path, "rb") as lines:
        ranked = [(base64.b64decode(piece), int(rank)) for piece, rank in map(bytes.split, lines)]
    weight = {piece: 1 / (rank + 10) for piece, rank in ranked if len(piece) == 1 or len(piece[1:].split()) == 1 and not piece[1:2].isspace() and not piece[-1:].isspace()}
    total = math.log(sum(weight.values()))
    return {piece: math.log(w) - total for piece, w in weight.items()}


class PieceTree:
    """The pieces as a prefix tree in flat arrays, followed for many words at once."""

    #: Ends each word; no piece contains it.
    END = 256

    def __init__(self, pieces: Iterable[bytes]):
        pieces = list(pieces)
        nodes = {b"": 0}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        edges = sorted((self._edge(nodes[p[:-1]], p[-1]), node) for p, node in nodes.items() if p)
        self.edges, self.below = np.array(edges, dtype=np.int64).T.copy()
        self.piece = np.full(len(nodes), -1)
        self.piece[[nodes[p] for p in pieces]] = np.arange(len(pieces))

    def _edge(self, node, byte):
        return node * (self.END + 1) + byte

    def matches(self, text: np.ndarray, lo: int, hi: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and number of every piece in ``text`` that starts from ``lo`` up to ``hi``."""
        start = np.arange(lo, min(hi, len(text)))
        node = np.zeros(len(start), dtype=np.int64)
        found, length = [], 0
        while len(start):
            edge = self._edge(node, text[start + length])
            at = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
            on = self.edges[at] == edge
            start, node, length = start[on], self.below[at[on]], length + 1
            whole = self.piece[node] >= 0
            found.append((start[whole], start[whole] + length, self.piece[node[whole]]))
        return tuple(map(np.concatenate, zip(*found)))


class Lattice:
    """All segmentations of some words into pieces with the given scores.

    The places of all words lie in one array, which is followed stretch by stretch.
    Each step of a recursion handles the pieces of a stretch that start at the same
    place of their words, for all words together.
    """

    def __init__(self, words: Sequence[bytes], tree: PieceTree, scores: np.ndarray):
        self.tree, self.scores = tree, scores
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.last = np.cumsum(sizes + 1) - 1
        self.first = self.last - sizes
        self.text = np.frombuffer(b"".join(w + b"\0" for w in words), np.uint8).astype(np.int16)
        self.text[self.last] = tree.END
        self.upto = np.full(len(self.text), -np.inf)
        self.upto[self.first] = 0
        for lo in range(0, len(self.text), STRETCH):
            # The last stretch is kept, since going back begins with it.
            self.pieces = self._pieces(lo)
            start, end, _, score, steps = self.pieces
            for step in steps:
                to = end[step]
                self.upto[to] = np.logaddexp(self.upto[to], self.upto[start[step]] + score[step])

    def _pieces(self, lo: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[slice]]:
        """Start, end, number and score of the pieces that start in one stretch, and the steps over them."""
        start, end, piece = self.tree.matches(self.text, lo, lo + STRETCH)
        place = start - self.first[np.searchsorted(self.first, start, side="right") - 1]
        order = np.argsort(place, kind="stable")
        start, end, piece = start[order], end[order], piece[order]
        cuts = [0, *(np.flatnonzero(np.diff(place[order])) + 1).tolist(), len(order)]
        return start, end, piece, self.scores[piece], [slice(*cut) for cut in pairwise(cuts)]

    def log_probability(self) -> np.ndarray:
        """Of each word, summed over its segmentations."""
        return self.upto[self.last]

    def expected(self, times: np.ndarray, n_pieces: int) -> np.ndarray:
        """Expected uses of each piece when the words occur so many times."""
        # Shares flow back from the end of a word over the pieces that lead there.
        share, total = np.zeros(len(self.upto)), np.zeros(n_pieces)
        share[self.last] = times
        pieces = self.pieces
        for lo in reversed(range(0, len(self.text), STRETCH)):
            start, end, piece, score, steps = pieces or self._pieces(lo)
            pieces = None
            uses = np.exp(self.upto[start] + score - self.upto[end])
            for step in reversed(steps):
                uses[step] *= share[end[step]]
                np.add.at(share, start[step], uses[step])
            total += np.bincount(piece, uses, n_pieces)
        return total


def _word(text: str) -> bytes:
    return b" " + text.encode("utf-8", "surrogatepass")


def _lattices(texts: Iterable[str], numbers: np.ndarray, tree: PieceTree, scores: np.ndarray) -> Iterator[tuple[Lattice, np.ndarray]]:
    """Lattices of consecutive words, about BLOCK bytes each, with the words' numbers."""
    words = list(map(_word, texts))
    block = np.cumsum([len(w) for w in words]) // BLOCK
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(words)]
    for lo, hi in pairwise(cuts):
        if lo < hi:
            yield Lattice(words[lo:hi], tree, scores), numbers[lo:hi]


def _counted(docs: DataFrame, held_out: Column) -> DataFrame:
    """Each document's distinct words with their counts, under a row number of its own."""

    @F.pandas_udf("words array<string>, times array<int>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for i in range(0, len(texts), TEXTS):
                found = [Counter((t or "").encode("utf-8", "surrogatepass").lower().split()) for t in texts.iloc[i : i + TEXTS]]
                yield pd.DataFrame({"words": [[w.decode("utf-8", "replace") for w in c] for c in found], "times": [list(c.values()) for c in found]})

    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", held_out.alias("held_out"), count("text").alias("c")).select(
        "row", "doc_id", "held_out", "c.words", "c.times"
    )


def _fit_pieces(words: DataFrame, tree: Broadcast, scores: np.ndarray, rounds: int) -> np.ndarray:
    """Piece scores fitted to the training words (word, n)."""
    for _ in range(rounds):
        known = words.sparkSession.sparkContext.broadcast(scores)

        def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            uses = np.zeros(len(known.value))
            for batch in batches:
                for lattice, times in _lattices(batch.word, batch.n.to_numpy(), tree.value, known.value):
                    uses += lattice.expected(times, len(uses))
            used = np.flatnonzero(uses)
            yield pd.DataFrame({"piece": used, "uses": uses[used]})

        # One row per piece of the vocabulary at most.
        found = words.mapInPandas(expect, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).collect()
        uses = np.full(len(scores), PRIOR)
        for r in found:
            uses[r.piece] += r.uses
        scores = np.log(uses / uses.sum())
    return scores


def score_documents(docs: DataFrame, held_out: Column, tmp: Intermediates, vocabulary: str | None = None, rounds: int = ROUNDS) -> DataFrame:
    """Score every document with a model of those that are not held out.

    ``vocabulary`` is a file of ranked pieces in base64; by default VOCABULARY in
    the folder that TOKENIZER_DIR names. Returns one row per input row: doc_id,
    held_out, n_tokens (words and one end), n_known (tokens that occur in
    training), train_tokens, base_score (log10 probability by smoothed word
    counts) and score (log10 probability by the lattice). Null and empty texts
    are an end token. Repeated rows are scored, and learned from, each for itself.
    ``tmp`` holds tables that the result reads.
    """
    if not vocabulary and not os.environ.get("TOKENIZER_DIR"):
        raise ValueError(f"no vocabulary: pass the path of one, or set TOKENIZER_DIR to the folder that holds {VOCABULARY}")
    pieces = read_pieces(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    counted = tmp.store(_counted(docs, held_out), "document-words")
    each = counted.select("row", "held_out", F.inline(F.arrays_zip("words", "times"))).withColumnRenamed("words", "word")
    trained = F.when(~F.coalesce("held_out", F.lit(False)), F.col("times")).otherwise(0)
    words = each.groupBy("word").agg(F.sum(trained).alias("n"))
    # Python takes far longer over these rows than their size suggests.
    words = tmp.store(words.repartition(4 * docs.sparkSession.sparkContext.defaultParallelism), "words")

    n_documents = counted.where(~F.coalesce("held_out", F.lit(False))).count()
    n_words, distinct = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total = n_words + n_documents
    kinds = distinct + (n_documents > 0)
    tree = docs.sparkSession.sparkContext.broadcast(PieceTree(pieces))
    fitted = _fit_pieces(words.where("n > 0"), tree, np.array(list(pieces.values())), rounds)
    scores = docs.sparkSession.sparkContext.broadcast(fitted)

    # One more end and one more unseen word than in training keep every probability above 0.
    free = math.log((DISCOUNT * distinct + 1) / (total + 2))
    end = math.log10((n_documents + 1) / (total + 2))

    @F.pandas_udf("double")
    def lattice(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, times in batches:
            n = times.to_numpy()
            whole = np.log((n - DISCOUNT) / (total + 2), where=n > 0, out=np.full(len(n), -np.inf))
            sums = [np.logaddexp(w, free + lattice.log_probability()) for lattice, w in _lattices(texts, whole, tree.value, scores.value)]
            yield pd.Series(np.concatenate([np.empty(0), *sums]) / math.log(10))

    base = lambda n: F.log10((n + 1) / F.lit(float(total + kinds + 1)))
    scored = tmp.store(words.select("word", (F.col("n") > 0).alias("known"), base(F.col("n")).alias("base"), lattice("word", "n").alias("lattice"), "n"), "word-scores")
    frequent = F.broadcast(tmp.store(scored.orderBy(F.desc("n"), "word").limit(FREQUENT), "frequent-words"))
    common = each.join(frequent, "word")
    rare = each.join(frequent.select("word"), "word", "left_anti").join(scored, "word")
    sums = [F.sum(F.col("times") * F.col(c).cast(t)).alias(c) for c, t in (("known", "long"), ("base", "double"), ("lattice", "double"))]
    per_row = lambda df: df.groupBy("row").agg(F.sum("times").alias("n_words"), *sums)
    parts = per_row(common).union(per_row(rare))
    sums = parts.groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n_words", "known", "base", "lattice")])
    value = lambda c: F.coalesce(c, F.lit(0))
    return counted.select("row", "doc_id", "held_out").join(sums, "row", "left").select(
        "doc_id",
        "held_out",
        (value("n_words") + 1).alias("n_tokens"),
        (value("known") + int(n_documents > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (value("base") + base(F.lit(n_documents))).alias("base_score"),
        (value("lattice") + F.lit(end)).alias("score"),
    )
