"""Document fingerprints: weighted words vote on the signed bits of a SimHash.

Every word of a text votes with the bits of its hash, for a one or against it,
and with a weight that grows with the square of its length: long words are rare
and tell texts apart, short ones stand in every text. The weights need no
statistics, so a text keeps its fingerprint whatever corpus it is in.

``within_radius`` finds fingerprints in few different bits: if the bits are cut
into one block more than the radius, two such fingerprints agree in a block.
There is a table for each block, permuted to begin with it; fingerprints that
meet in a table are compared in full.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraylake.llm.text import SPACE, lower_ascii, split_words, whole_text

BITS = 128
#: Longer words weigh no more than words of this length.
FULL_LENGTH = 16

_HALF = (1 << 32) - 1
_PAIR = (1 << 32) + 1


def _weight(word: Column) -> Column:
    """1 to 32, and nothing for no word. A string holds at most 2**31 bytes, so its weights add up to less than 2**32."""
    length = F.least(F.length(word), F.lit(FULL_LENGTH))
    return F.when(word.isNull(), 0).otherwise(F.greatest(F.shiftright(length * length, 3), F.lit(1))).cast("long")


def fingerprint_texts(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """The fingerprint of each text: ``keys``, then ``high`` and ``low``, 64 bits each.

    ``keys`` must tell the rows apart. Words are what white space parts, with A-Z
    in lower case. A text without words, or null, has all bits 0. Two sums of
    votes share a long, 32 bits for each.
    """
    words = split_words(lower_ascii(whole_text(text)), SPACE)
    votes = texts.select(*keys, F.explode_outer(words).alias("word")).select(
        *keys, _weight(F.col("word")).alias("w"), F.xxhash64("word").alias("h0"), F.xxhash64("word", F.lit(1)).alias("h1")
    )
    ones = lambda h, i: F.sum(F.shiftrightunsigned(h, i).bitwiseAND(F.lit(_PAIR)) * F.col("w")).alias(f"{h}_{i}")
    sums = votes.groupBy(*keys).agg(F.sum("w").alias("all"), *[ones(h, i) for h in ("h0", "h1") for i in range(32)])

    def bits(h: str) -> Column:
        won = lambda votes, i: F.when(votes * 2 > F.col("all"), F.lit(1 << i if i < 63 else -(1 << 63))).otherwise(F.lit(0))
        low = [won(F.col(f"{h}_{i}").bitwiseAND(F.lit(_HALF)), i) for i in range(32)]
        high = [won(F.shiftrightunsigned(f"{h}_{i}", 32), i + 32) for i in range(32)]
        return reduce(Column.bitwiseOR, low + high)

    return sums.select(*keys, bits("h0").alias("high"), bits("h1").alias("low"))


def as_text(high: str = "high", low: str = "low") -> Column:
    """A fingerprint as 32 lower-case hex digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(c), 16, "0") for c in (high, low)]))


def distance(a: tuple[str, str], b: tuple[str, str]) -> Column:
    """Bits in which two fingerprints, each given by its two columns, differ."""
    return F.bit_count(F.col(a[0]).bitwiseXOR(F.col(b[0]))) + F.bit_count(F.col(a[1]).bitwiseXOR(F.col(b[1])))


def likeness(different_bits: Column) -> Column:
    """The cosine between two texts' weighted words, estimated from their bits: 0 to 1."""
    return F.greatest(F.cos(different_bits * F.lit(3.141592653589793 / BITS)), F.lit(0.0))


def _block(fp: tuple[str, str], first: int, end: int) -> Column:
    """Bits ``first`` to ``end`` of the 128, the rest of both longs cleared."""
    mask = ((1 << end) - (1 << first)) & ((1 << BITS) - 1)
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return F.struct(
        F.col(fp[0]).bitwiseAND(F.lit(signed(mask >> 64)).cast("long")).alias("h"),
        F.col(fp[1]).bitwiseAND(F.lit(signed(mask & ((1 << 64) - 1))).cast("long")).alias("l"),
    )


def within_radius(queries: DataFrame, prints: DataFrame, radius: int) -> DataFrame:
    """Every pair of a query's fingerprint and one of ``prints`` in at most ``radius`` different bits.

    Both tables have columns ``high`` and ``low``. Returns each pair of different
    fingerprints once (also those that are equal): high, low, near_high, near_low.
    Copies share an entry of the tables, so their number costs nothing.
    """
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]
    blocks = list(zip(edges, edges[1:]))

    def tables(df: DataFrame, names: tuple[str, str]) -> DataFrame:
        own = df.select(F.col("high").alias(names[0]), F.col("low").alias(names[1])).distinct()
        keys = [F.struct(F.lit(i).alias("table"), _block(names, *b).alias("bits")) for i, b in enumerate(blocks)]
        return own.select(*names, F.explode(F.array(*keys)).alias("at")).select(*names, "at.*")

    a, b = ("high", "low"), ("near_high", "near_low")
    met = tables(queries, a).join(tables(prints, b), ["table", "bits"]).where(distance(a, b) <= radius)
    first_shared = F.coalesce(*[F.when(_block(a, *x) == _block(b, *x), F.lit(i)) for i, x in enumerate(blocks)])
    return met.where(F.col("table") == first_shared).select(*a, *b)
