"""Merkle manifest of a dataset: a digest for every row, and a proof that it belongs.

Rows are the leaves of a tree per source, and the sources' roots the leaves of
a last tree. A tree is worked through by time-forward processing. Its nodes are
labelled by level and place; a node's digest is a message to its parent. The
shuffle sorts the messages by label, spills what memory does not hold, and hands
each task a block of neighbouring nodes with ``BLOCK_LEVELS`` levels above them.
There a priority queue delivers digests to parents in the order of the labels.
The blocks' top nodes are the messages of the next, far smaller pass. When one
node is left, the passes run in reverse: each block gets the proof of its top
node and delivers it, longer by a step per level, down to its members.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from fraylake.operators.order import number_rows
from fraylake.session import Intermediates

ARITY = 3
#: A block has at most ARITY ** BLOCK_LEVELS members.
BLOCK_LEVELS = 7
#: Stands for a node's own digest among its siblings in a step of a proof.
OWN = "*"

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(**changed: Column) -> Column:
    """Digest of a document's fields, each with its length, so that no two rows
    read alike. ``changed`` gives fields another value than their column's."""
    parts = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _forward(places: list[int], digests: list[str], levels: int) -> list[tuple[tuple[int, int], list]]:
    """Deliver digests upward through ``levels`` levels. Returns every parent's
    label with its (label, digest) children, in the order of labels, and last the top node."""
    queue = [((0, p), d) for p, d in sorted(zip(places, digests))]
    parents = []
    while queue[0][0][0] < levels:
        level, place = queue[0][0]
        parent = (level + 1, place // ARITY)
        children = []
        while queue and (queue[0][0][0] + 1, queue[0][0][1] // ARITY) == parent:
            children.append(heappop(queue))
        heappush(queue, (parent, sha256("".join(d for _, d in children).encode()).hexdigest()))
        parents.append((parent, children))
    return [*parents, (None, queue)]


def _backward(nodes: list[tuple[tuple[int, int], list]], proof: list[str]) -> dict[int, list[str]]:
    """Deliver the top node's proof downward: each member's place and proof."""
    (_, [(top, _)]) = nodes[-1]
    proofs = {top: proof}
    for parent, children in reversed(nodes[:-1]):
        above = proofs.pop(parent)
        for i, (label, _) in enumerate(children):
            step = [OWN if j == i else d for j, (_, d) in enumerate(children)]
            proofs[label] = ["".join(step), *above]
    return {place: steps for (_, place), steps in proofs.items()}


def _levels(n: int) -> int:
    """Levels above ``n`` nodes until one is left."""
    levels = 0
    while n > 1:
        n, levels = -(-n // ARITY), levels + 1
    return levels


def _nodes(block: pa.Table) -> list[tuple[tuple[int, int], list]]:
    levels = min(BLOCK_LEVELS, _levels(block["n"][0].as_py()))
    return _forward(block["place"].to_pylist(), block["digest"].to_pylist(), levels)


def _top(block: pa.Table) -> pa.Table:
    (_, [(_, digest)]) = _nodes(block)[-1]
    n = -(-block["n"][0].as_py() // ARITY**BLOCK_LEVELS)
    return pa.table({"tree": block["tree"][:1], "place": block["block"][:1], "n": [n], "digest": [digest]})


def _members(block: pa.Table, top: pa.Table) -> pa.Table:
    proofs = _backward(_nodes(block), top["proof"][0].as_py())
    steps = pa.array([proofs[p] for p in block["place"].to_pylist()], pa.list_(pa.string()))
    return block.drop_columns(["block"]).append_column("proof", steps)


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / ARITY**BLOCK_LEVELS))


def ascend(nodes: DataFrame, tmp: Intermediates) -> list[DataFrame]:
    """Build the trees over ``nodes``: tree (text), place (from 0), n (nodes of the
    tree), digest and any other columns. Returns the messages of each pass; the last are the roots."""
    passes = [nodes]
    while (passes[-1].agg(F.max("n")).first()[0] or 0) > 1:
        tops = _in_blocks(passes[-1]).groupBy("tree", "block").applyInArrow(_top, "tree string, place long, n long, digest string")
        passes.append(tmp.store(tops, "tree-tops"))
    return passes


def descend(passes: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Add to the first pass's rows their ``proof``, given those of the trees' ``roots``
    (tree, proof). Its steps lead upward, the lowest first."""
    above = roots.select("tree", F.lit(0).cast("long").alias("block"), "proof")
    for nodes in reversed(passes):
        blocks = _in_blocks(nodes)
        schema = StructType([*nodes.schema, StructField("proof", ArrayType(StringType()))])
        proved = blocks.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(_members, schema)
        above = proved.select("tree", F.col("place").alias("block"), "proof")
    return proved


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.replace(step, F.lit(OWN), digest).cast("binary"), 256))


def build_manifest(docs: DataFrame, tmp: Intermediates, **extra: Column) -> DataFrame:
    """A leaf, its source's root, the dataset's root and a proof for every row.

    Returns doc_id, the ``extra`` columns (computed from the row), leaf, subroot,
    root and proof. Documents lie in the order of source and doc_id, nulls first;
    repeated ids in the order of their leaves. Null fields have a digest of their
    own. No documents give no rows. ``tmp`` holds tables that the result reads.
    """
    # A tree's name is never null and sorts like its source.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = tmp.store(docs.select("doc_id", tree.alias("tree"), leaf_digest().alias("digest"), *[c.alias(k) for k, c in extra.items()]), "leaves")
    placed = number_rows(leaves, ["doc_id", "digest"], tmp, "tree")
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("n"))
    passes = ascend(tmp.store(placed.join(sizes, "tree"), "placed-leaves"), tmp)

    subroots = tmp.store(number_rows(passes[-1].select(F.col("tree").alias("source"), "digest"), ["source"], tmp), "subroots")
    last_tree = ascend(subroots.select(F.lit("").alias("tree"), "place", F.lit(subroots.count()).alias("n"), "digest", "source"), tmp)
    root = last_tree[-1].select("tree", F.array().cast("array<string>").alias("proof"))
    proved = descend(last_tree, root)
    sources = tmp.store(
        proved.select(F.col("source").alias("tree"), "proof", F.col("digest").alias("subroot"), fold(F.col("digest"), F.col("proof")).alias("root")),
        "proved-subroots",
    )
    return descend(passes, sources).join(sources.drop("proof"), "tree").select(
        "doc_id", *extra, F.col("digest").alias("leaf"), "subroot", "root", "proof"
    )
