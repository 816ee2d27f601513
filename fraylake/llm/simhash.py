"""Near-duplicate detection with SimHash fingerprints.

A fingerprint is the bitwise majority of the hashes of a text's word shingles.
Two fingerprints of 8 bytes that differ in at most d bits agree in at least
8 - d of their byte positions. The inverted index therefore posts every
distinct fingerprint under each choice of 8 - d positions with the bytes found
there: two fingerprints meet exactly when they share that guaranteed minimum
of positional bytes, and each pair is counted at one posting only. The pairs
that meet are verified by their bit distance.

Copies share a fingerprint and are one entry of the index, and a posting can
never hold more than 256**d distinct fingerprints, whatever the corpus.

Spark takes the size of a join's side from the files below it. The index has
28 rows for each of theirs, and repetitive columns compress to almost nothing,
so sides that grow with the corpus ask for a merge join: broadcast, they would
have to fit into the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraylake.llm.components import connected_components
from fraylake.llm.text import with_row
from fraylake.session import Intermediates

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

#: Hashes whose bits are counted at once, which bounds the memory for a long text.
_BLOCK = 1 << 16


def _fingerprint(text: str | None, shingle_words: int) -> int:
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, n)
    ones = sum(np.unpackbits(hashes[i : i + _BLOCK].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64) for i in range(0, n, _BLOCK))
    return int(np.packbits(2 * ones > n).view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit fingerprint of a text, as a signed long.

    A text with fewer words than a shingle is one shingle; a text without
    words, or null, has fingerprint 0.
    """

    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return prints(text)


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of distinct fingerprints within ``max_bits`` bits, each once."""
    byte = [0xFF << 8 * i for i in range(8)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    masks = [signed(sum(c)) for c in combinations(byte, 8 - max_bits)]
    posting = F.explode(F.array(*[F.struct(F.lit(i).alias("positions"), F.col("fp").bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(masks)]))
    index = prints.select("fp", posting.alias("at")).select("fp", "at.*")
    pairs = index.alias("a").join(index.alias("b").hint("merge"), ["positions", "bytes"]).where("a.fp < b.fp")
    differ = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    first_shared = F.coalesce(*[F.when(differ.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(masks)])
    return pairs.where((F.col("positions") == first_shared) & (F.bit_count(differ) <= max_bits)).select(
        F.col("a.fp").alias("a"), F.col("b.fp").alias("b")
    )


def _groups(prints: DataFrame, max_bits: int, tmp: Intermediates) -> DataFrame:
    """(fp, component, component_id) from stored rows with doc_id and fp."""
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("least_id"))
    labels = connected_components(_links(distinct, max_bits), tmp)
    labelled = distinct.join(labels.withColumnRenamed("node", "fp").hint("merge"), "fp", "left").select(
        "fp", "least_id", F.coalesce("component", "fp").alias("component")
    )
    ids = labelled.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return labelled.join(ids.hint("merge"), "component").select("fp", "component", "component_id")


def near_duplicates(docs: DataFrame, tmp: Intermediates, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked.

    Returns one row per input row: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id reachable over any number of links. Texts
    without words have equal fingerprints and form one group. Repeated rows get
    equal results. Rows without an id take part; a group in which no row has an
    id has a null component_id. ``tmp`` holds tables that the result reads.
    """
    prints = tmp.store(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    # Every fingerprint has a group. As a left join, only the groups may be broadcast, if they are few.
    return prints.join(_groups(prints, max_bits, tmp), "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, tmp: Intermediates, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each group of near-duplicates, all columns unchanged.

    The row with the smallest doc_id stays, once, even if it repeats. Groups whose
    smallest ids are equal keep a row each. Rows without an id all stay: none of
    them can be told from its group.
    """
    text_hash = F.xxhash64("text")
    prints = docs.select("doc_id", text_hash.alias("text_hash"), fingerprint(F.col("text"), shingle_words).alias("fp"))
    prints = tmp.store(prints, "fingerprints")
    first = prints.join(_groups(prints, max_bits, tmp).withColumnRenamed("component_id", "doc_id").hint("merge"), ["fp", "doc_id"])
    stays = first.groupBy("component", F.col("doc_id").alias("key")).agg(F.min("text_hash").alias("text_hash")).drop("component")
    rows = with_row(docs, key=F.col("doc_id"), text_hash=text_hash)
    named = rows.join(stays, ["key", "text_hash"], "left_semi").dropDuplicates(["key", "text_hash"])
    return named.union(rows.where("key is null").select(named.columns)).select("row.*")
