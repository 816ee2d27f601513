"""Render logged conversations as training text, one per real conversation.

A chat service logs a snapshot after every turn, so most logged conversations are
the beginning of a longer one. Each turn has a rolling hash of the conversation up
to it; a conversation whose last hash is found inside another one is a prefix and
is dropped. What is left is rendered with a role header per turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraylake.operators.order import number_rows
from fraylake.session import Intermediates

#: Turns in one stretch. Rolling hashes run within a stretch and from stretch to
#: stretch, so that no conversation is gathered in one place. Results do not depend on it.
STRETCH = 1024

#: Turns and bytes of text in a rendered part, at most. A single longer turn is a part of its own.
PART_TURNS, PART_BYTES = 1024, 64 << 20

#: Hashes are summed as decimals: 2**63 times the number of turns needs 38 digits at most.
_SUM = "decimal(38,0)"


def maximal_conversations(turns: DataFrame, tmp: Intermediates) -> DataFrame:
    """Ids (``conv``) of the conversations that are not a prefix of another one.

    Of equal conversations, the one with the smallest id stays.
    """
    first = turns.groupBy("conv").agg(F.min("turn").alias("first"))
    placed = turns.join(first, "conv").withColumn("place", F.coalesce(F.col("turn") - F.col("first"), F.lit(-1).cast("long")))
    content = [F.xxhash64(F.lit(seed), "place", "role", "text").cast(_SUM) for seed in (1, 2)]
    per_place = placed.groupBy("conv", "place").agg(F.sum(content[0]).alias("a"), F.sum(content[1]).alias("b"))
    per_place = tmp.store(per_place.withColumn("stretch", F.floor(F.col("place") / STRETCH)), "turn-hashes")

    by_stretch = per_place.groupBy("conv", "stretch").agg(F.sum("a").alias("a"), F.sum("b").alias("b"), F.max("place").alias("last"))
    earlier = Window.partitionBy("conv").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_stretch.select("conv", "stretch", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in "ab"])
    within = Window.partitionBy("conv", "stretch").orderBy("place")
    rolling = per_place.select("conv", "stretch", "place", *[F.sum(c).over(within).alias(c) for c in "ab"]).join(offsets, ["conv", "stretch"])
    rolling = rolling.select("conv", "place", *[(F.col(c) + F.col(f"before_{c}")).cast(_SUM).alias(c) for c in "ab"])

    whole = by_stretch.groupBy("conv").agg(F.max("last").alias("place"), F.sum("a").cast(_SUM).alias("a"), F.sum("b").cast(_SUM).alias("b"))
    kept = whole.groupBy("place", "a", "b").agg(F.min("conv").alias("conv"))
    inner = rolling.join(whole.select("conv", F.col("place").alias("end")), "conv").where("place < end").select("place", "a", "b").distinct()
    return kept.join(inner, ["place", "a", "b"], "left_anti").select("conv")


def _plain(text: Column) -> Column:
    """Text in which nothing can be taken for a marker: a space parts ``<`` and ``|``."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def render_conversations(conversations: DataFrame, tmp: Intermediates, part_turns: int = PART_TURNS, part_bytes: int = PART_BYTES) -> DataFrame:
    """Render every maximal conversation.

    Returns conv_id, part, piece, n_turns and text: for each turn in order, a line
    ``<|role|>``, the turn's text and a line ``<|end|>``. What a user or a role's
    name holds of such markers is broken up, so nobody can forge a turn. After
    ``part_turns`` turns a conversation continues in the next part, and after about
    ``part_bytes`` in the next piece of the part. Turns are ordered by number, then
    role and text, those without a number first; repeated rows count once. A null
    role reads ``unknown``, a null text is empty. Rows without a conv_id form one
    conversation. ``tmp`` holds tables that the result reads.
    """
    turns = conversations.select(
        F.struct("conv_id").alias("conv"),  # as a struct, a null id equals a null id
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).distinct()
    turns = tmp.store(turns, "turns")
    kept = tmp.store(maximal_conversations(turns, tmp), "maximal-conversations")
    key = F.coalesce(F.col("conv.conv_id").cast("string"), F.lit("none"))
    chosen = number_rows(turns.join(kept, "conv", "left_semi").withColumn("key", key), ["turn", "role", "text"], tmp, "key")
    so_far = Window.partitionBy("key", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    parts = chosen.withColumn("part", F.floor(F.col("place") / part_turns).cast("int"))
    before = F.coalesce(F.sum(F.octet_length("text")).over(so_far), F.lit(0))
    pieces = parts.withColumn("piece", F.floor(before / part_bytes).cast("int"))
    ordered = F.sort_array(F.collect_list(F.struct("place", "role", "text")))
    role = lambda t: F.translate(t["role"], "<|>\n", "")
    line = lambda t: F.concat(F.lit("<|"), role(t), F.lit("|>\n"), _plain(t["text"]), F.lit("\n<|end|>"))
    return pieces.groupBy("conv", "part", "piece").agg(F.count("*").alias("n_turns"), ordered.alias("turns")).select(
        "conv.conv_id", "part", "piece", "n_turns", F.array_join(F.transform("turns", line), "\n").alias("text")
    )
