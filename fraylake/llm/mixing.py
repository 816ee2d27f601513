"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents, served in proportion to its
target. A document's virtual finish time is the number of words its source has
delivered by its end, divided by the source's target. Sorting all documents by
that time interleaves the sources evenly, and cutting the order at time 1 spends
the total budget with every source at its target. The document that a source is
delivering at that moment counts with the words delivered so far. A source whose
target is above its size starts over; no document is taken more than ``repeats``
times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraylake.llm.text import SPACE, split_words, whole_text, with_row

#: Slices of a source's shuffled order. Running totals are kept per slice and
#: then within each, so a source with most of the rows is still spread out.
SLICES = 4096


def _targets(sources: DataFrame, weights: Sequence[float], budget_share: float, repeats: int) -> DataFrame:
    """Target words per source, from one row (source, source_size) for each.

    Sources in code point order, null last, take the weights in turn. The budget
    is shared by weight; a source gets at most ``repeats`` times its size, and
    what it cannot use is shared again by weight among the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_ratio", F.col("source").asc_nulls_last())
    from_here = by_limit.rowsBetween(0, Window.unboundedFollowing)
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    limit = repeats * F.col("source_size")
    rate = (budget_share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(from_here)
    return (
        sources.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("limit_ratio", limit / F.col("weight"))
        .withColumn("rate", rate)
        # The sources that reach their limit come first; from the first one that does not, the rate holds.
        .withColumn("rate", F.max(F.when(F.col("rate") <= F.col("limit_ratio"), F.col("rate"))).over(everything))
        .select("source", "source_size", F.least(limit.cast("double"), F.coalesce(F.col("rate") * F.col("weight"), limit.cast("double"))).alias("target"))
    )


def fair_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), budget_share: float = 1.5, repeats: int = 2, seed: int = 0) -> DataFrame:
    """Schedule every document of every source.

    Returns one row per input row: ``row`` (all input columns), size in words,
    source_size, target, taken (words the mix takes, repeats counted, 0 to
    ``repeats`` times the size), finish_time (of the first pass) and passes (taken
    and finish_time of each pass over the source). Documents without words have
    size 0 and take nothing. A null source is a source of its
    own. The order depends on the ids and texts only, so reruns agree; equal
    rows may swap places, which changes no total.
    """
    size = F.size(split_words(whole_text(), SPACE)).cast("long")
    order = F.xxhash64(F.lit(seed), "row.doc_id", F.xxhash64(F.col("row.text")))
    sized = with_row(docs, size=size, source=F.col("source")).withColumn("place", order)
    sized = sized.withColumn("slice", F.pmod(F.shiftrightunsigned("place", 32), F.lit(SLICES)).cast("int"))

    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    in_source = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = slices.withColumn("slice_start", F.sum("slice_size").over(in_source) - F.col("slice_size"))
    targets = _targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, budget_share, repeats)
    key = lambda df: df.withColumn("queue", F.struct("source")).drop("source")  # a null source equals itself
    slices = key(slices).join(key(targets), "queue").drop("slice_size")

    in_slice = Window.partitionBy("queue", "slice").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    served = key(sized).withColumn("in_slice", F.sum("size").over(in_slice)).join(slices, ["queue", "slice"])
    end = F.col("slice_start") + F.col("in_slice")
    finish = lambda k: end + k * F.col("source_size")
    taken = lambda k: F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - (finish(k) - F.col("size")))).cast("long")
    time = lambda k: F.when(F.col("target") > 0, finish(k) / F.col("target"))
    return served.select(
        "row",
        "size",
        "source_size",
        "target",
        sum((taken(k) for k in range(1, repeats)), taken(0)).alias("taken"),
        time(0).alias("finish_time"),
        F.array(*[F.struct(taken(k).alias("taken"), time(k).alias("finish_time")) for k in range(repeats)]).alias("passes"),
    )


def in_order(schedule: DataFrame) -> DataFrame:
    """What training reads, in its order: a row for each pass that takes words of
    a document, with the words taken and the finish time of that pass."""
    passes = schedule.select("row", "size", "source_size", "target", F.explode(F.filter("passes", lambda p: p["taken"] > 0)).alias("pass"))
    return passes.select("row", "size", "source_size", "target", "pass.*").orderBy("finish_time", "row.doc_id")
