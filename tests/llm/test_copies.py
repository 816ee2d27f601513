"""Exact and near duplicates against brute force, on invented texts."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from fraylake.llm import simhash
from fraylake.llm.components import connected_components
from fraylake.llm.digest_index import DigestIndex
from fraylake.llm.simhash import near_duplicates, one_per_group
from samples import documents, odd_texts, prose


def near_texts(rng):
    texts = odd_texts(rng)
    for _ in range(25):
        base = prose(rng, rng.choice([3, 40, 400])).split(" ")
        for _ in range(rng.randrange(1, 6)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = f"new{rng.randrange(9)}"
            texts.append(" ".join(copy))
        texts.append(" ".join(base).upper())
    return texts


def test_marks_agree_with_grouping_in_memory(spark, tmp):
    texts = odd_texts(random.Random(1)) + ["b", "a", "a", "a "]
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    got = {r.doc_id: r for r in DigestIndex(spark, tmp.folder("index")).mark(documents(spark, texts), "first").collect()}
    assert len(got) == len(texts)
    for t, ids in groups.items():
        for i in ids:
            want = (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
            assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].text_sha256) == want


def test_rows_of_a_common_text_are_spread_over_tasks(spark, tmp):
    docs = spark.range(200_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 0, "same").otherwise(F.col("id").cast("string")).alias("text"))
    index = DigestIndex(spark, tmp.folder("index"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40KB",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        marked = index.mark(docs, "first")
        index.forget()
        same = marked.where("group_size > 1").groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("doc_id").alias("n")).collect()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert sum(r.n for r in same) == 180_000
    assert len(same) > 1 and max(r.n for r in same) < 120_000


def test_index_remembers_earlier_batches_and_repeats_a_batch_safely(spark, tmp):
    folder = tmp.folder("index")
    index = DigestIndex(spark, folder, buckets=3)
    first, second = documents(spark, ["a", "b", "b"]), documents(spark, ["b", "c", None], ids=[10, 11, 12])
    for _ in range(2):  # a job that was lost after its append runs again
        assert sorted(r.doc_id for r in index.new_documents(first, "monday").collect()) == [0, 2]
        assert sorted(r.doc_id for r in index.new_documents(second, "tuesday").collect()) == [11, 12]
    assert index.rows().count() == 4
    spark.sql(f"DROP TABLE {index.table}")  # a new session does not know the table, only its folder
    assert DigestIndex(spark, folder, buckets=3).rows().count() == 4


def test_new_documents_keep_columns_and_one_row_of_repeated_rows(spark, tmp):
    docs = documents(spark, ["a", "a", "b", None, "", "c"], ids=[7, 7, None, None, 3, None])
    got = DigestIndex(spark, tmp.folder("index")).new_documents(docs, "x")
    assert got.columns == docs.columns
    assert sorted(map(str, [(r.doc_id, r.text) for r in got.collect()])) == sorted(map(str, [(7, "a"), (None, "b"), (3, ""), (None, "c")]))


def _fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def _components(links, nodes):
    at = {n: n for n in nodes}

    def root(n):
        while at[n] != n:
            n = at[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        at[b] = a
    return {n: root(n) for n in nodes}


@pytest.mark.parametrize("bits", [2, 3])
def test_near_duplicates_agree_with_comparing_all_pairs(spark, tmp, bits):
    texts = near_texts(random.Random(bits))
    prints = [_fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= bits]
    want = _components(links, range(len(texts)))
    assert len(set(want.values())) < len(set(prints))  # some links join different fingerprints
    got = near_duplicates(documents(spark, texts), tmp, max_bits=bits).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", want[i]) for i in want}


def test_one_document_of_each_group_stays(spark, tmp):
    texts = ["a b c d", "A b c d", "x y z", "x y z", None, "", "solo text here"]
    docs = documents(spark, texts, ids=[5, 4, 9, 9, 1, 2, None])
    got = one_per_group(docs, tmp)
    assert got.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in got.collect()) == [0, 1, 4, 9]


def test_groups_with_the_same_least_id_keep_a_row_each(spark, tmp):
    docs = documents(spark, ["a b c d", "x y z", "X y z", "x y z", "A b c d"], ids=[3, 3, 3, 8, 9])
    assert sorted((r.doc_id, r.text.lower()) for r in one_per_group(docs, tmp).collect()) == [(3, "a b c d"), (3, "x y z")]


def test_components_of_a_long_chain_a_star_and_loops(spark, tmp):
    chain = [(i, i + 1) for i in range(100, 400)]
    random.Random(0).shuffle(chain)
    links = chain + [(1000, 1000 + i) for i in range(1, 300)] + [(5, 5), (7, 6), (6, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), tmp).collect()}
    want = _components(links, {n for link in links for n in link})
    assert got == {n: c for n, c in want.items() if n != 5}


def test_empty_tables(spark, tmp):
    none = documents(spark, ["x"]).where(F.lit(False))
    assert near_duplicates(none, tmp).count() == 0
    assert one_per_group(none, tmp).count() == 0
    index = DigestIndex(spark, tmp.folder("index"))
    assert index.mark(none, "a").count() == 0 and index.new_documents(none, "b").count() == 0


def test_the_fingerprint_index_is_not_broadcast(spark):
    prints = spark.range(1000).select(F.xxhash64("id").alias("fp"))
    plan = simhash._links(prints, 2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
