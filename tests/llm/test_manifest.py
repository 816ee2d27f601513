"""The manifest equals one computed node by node, and its proofs notice changes."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from fraylake.llm import manifest
from llm.samples import documents, odd_texts


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(digests):
    """Root, and for each leaf the siblings on its way up, left to right."""
    nodes, paths, members = digests, [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for leaf in members[k]:
                    paths[leaf] += [nodes[j] for j in run if j != k]
        members = [sum((members[k] for k in run), []) for run in runs]
        nodes = [H(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], paths


def expected(rows):
    sources = {}
    for r in rows:
        leaf = H(*(field(r[c]) for c in manifest.FIELDS))
        sources.setdefault(r["source"], []).append(((r["doc_id"] is not None, r["doc_id"]), leaf))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf for _, leaf in sorted(sources[s])]) for s in order]
    root, above = tree([t[0] for t in trees])
    found = []
    for s, (subroot, paths), rest in zip(order, trees, above):
        for (doc_id, leaf), path in zip(sorted(sources[s]), paths):
            found.append((doc_id[1], leaf, subroot, root, "".join(path + rest)))
    return sorted(found, key=str)


def check(docs, tmp):
    rows = manifest.build_manifest(docs, tmp, n_chars_twice=F.col("n_chars") * 2)
    siblings = F.replace(F.array_join("proof", ""), F.lit(manifest.OWN), F.lit(""))
    got = rows.select("doc_id", "leaf", "subroot", "root", siblings).collect()
    assert sorted(map(tuple, got), key=str) == expected([r.asDict() for r in docs.collect()])
    assert rows.where(manifest.fold(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    assert rows.where(manifest.fold(F.sha2(F.col("leaf"), 256), F.col("proof")) == F.col("root")).count() == 0


def test_equals_a_tree_built_node_by_node(spark, tmp):
    rng = random.Random(3)
    n = 3 * manifest.ARITY**manifest.BLOCK_LEVELS + 5
    sources = ["hot"] * n + [rng.choice(["a", "é", "", None, "z"]) for _ in range(30)] + ["lone"]
    check(documents(spark, [f"text {i}\n" for i in range(n + 31)], rng.sample(range(10**6), n + 31), sources).repartition(4), tmp)


def test_odd_rows(spark, tmp):
    texts = odd_texts(random.Random(1))
    docs = documents(spark, [*texts, "one", "one"], [*range(10), None, None, 8, 8], [None] * 5 + ["a"] * 9)
    check(docs, tmp)


def test_one_row_and_none(spark, tmp):
    one = documents(spark, ["alone"])
    (row,) = manifest.build_manifest(one, tmp).collect()
    assert row.leaf == row.subroot == row.root and row.proof == []
    assert manifest.build_manifest(one.limit(0), tmp).count() == 0
