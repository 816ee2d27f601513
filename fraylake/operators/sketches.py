"""Approximate distinct counts with mergeable HyperLogLog sketches.

``hll_sketch_agg`` builds an Apache DataSketches HLL sketch per group. Small
groups stay in the sketch's exact list mode (hash collisions among 2^26 slots
are negligible below a few thousand values), and large ones have a relative
standard error of about ``1.04 / sqrt(2^lg_k)`` (0.8% at the default 14).
Sketches are computed per (date, ...) and merged with ``hll_union_agg``, so a
daily job could store them and merge without rereading history. Where small
groups must be exact, they are recounted exactly over their own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraylake.functions.timecols import hour_of_day
from fraylake.session import materialize

DEFAULT_LG_K = 14


def device_sketches(silver: DataFrame, keys: list, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """One HLL sketch of deviceId per group of ``keys``, column ``sketch``."""
    return silver.groupBy(*keys).agg(F.hll_sketch_agg("deviceId", lg_k).alias("sketch"))


def approx_activity_per_hour(silver: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Approximate distinct devices per UTC hour of day over all dates: daily
    sketches per hour, merged across dates."""
    daily = device_sketches(silver, ["date", hour_of_day("event_time").alias("hour")], lg_k)
    return (
        daily.groupBy("hour")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("active_devices"))
        .orderBy("hour")
    )


# Groups whose sketch estimate is at most this many devices are counted
# exactly. A group of 100 devices or fewer always estimates below it: the
# relative error at lg_k 14 is under 1%, and hash collisions only lower it.
EXACT_BELOW = 128


def approx_daily_active_devices(silver: DataFrame, lg_k: int = DEFAULT_LG_K, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Approximate distinct devices per event date and faction (null is a
    group), exact for small groups.

    Every group gets an HLL estimate. Groups estimated at ``exact_below``
    devices or fewer are then counted exactly over their own rows only (a
    semi-join on the small-group keys), so the distinct-pair shuffle stays
    bounded by ``exact_below`` pairs per small group while large groups never
    pay for it. The three columns needed are stored first, since they are read
    twice and ``silver`` may still have to be curated.
    """
    keys = ["date", "faction"]
    devices = materialize(silver.select(*keys, "deviceId"), "active-devices")
    estimated = devices.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg("deviceId", lg_k)).alias("estimate"))
    estimated = materialize(estimated, "device-estimates")
    small = estimated.where(F.col("estimate") <= F.lit(int(exact_below))).select(
        F.col("date").alias("_date"), F.col("faction").alias("_faction")
    )
    same_group = F.col("date").eqNullSafe(F.col("_date")) & F.col("faction").eqNullSafe(F.col("_faction"))
    exact = (
        devices.join(small, same_group, "left_semi")
        .groupBy(*keys)
        .agg(F.count_distinct("deviceId").alias("exact"))
        .select(F.col("date").alias("_date"), F.col("faction").alias("_faction"), "exact")
    )
    joined = estimated.join(exact, F.col("date").eqNullSafe(F.col("_date")) & F.col("faction").eqNullSafe(F.col("_faction")), "left")
    return joined.select(*keys, F.coalesce(F.col("exact"), F.col("estimate")).cast("long").alias("active_devices"))
