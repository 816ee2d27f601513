"""Connected components of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraylake.session import Intermediates


def _toward_least(sides: DataFrame) -> DataFrame:
    """Link each ``u`` and its neighbours ``v``, all smaller, to the least of them."""
    least = sides.groupBy("u").agg(F.min("v").alias("least"))
    moved = sides.join(least.hint("merge"), "u")
    return (
        moved.select(F.explode(F.array("u", "v")).alias("node"), "least")
        .where("node != least")
        .select(F.col("node").alias("hi"), F.col("least").alias("lo"))
    )


def connected_components(links: DataFrame, tmp: Intermediates) -> DataFrame:
    """Label every linked node with the least node it can reach.

    ``links`` has two columns of the same ordered type. Returns (node,
    component) for nodes with a link to another node. Links are re-hung to the
    least neighbour, first of the larger neighbours and then of the smaller
    ones, until nothing changes; the number of passes grows with the logarithm
    of the longest chain. A pass aggregates and joins, so a node with any
    number of neighbours is never held in one place, and no link reaches the
    driver: the joins are merge joins, never broadcast. Each pass is stored,
    which cuts the lineage.
    """
    a, b = links.columns
    state = tmp.store(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(), "links"
    )
    before = None
    while True:
        now = state.agg(F.count("*"), F.expr("bit_xor(xxhash64(hi, lo))")).first()
        if now == before or not now[0]:
            return state.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                state.select("lo", "lo").distinct()
            )
        before = now
        both = state.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(state.select("lo", "hi"))
        # Larger neighbours move to the least neighbour, u itself stays where it is.
        least = both.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("least"))
        large = both.where("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        state = tmp.store(_toward_least(large).distinct(), "links")
