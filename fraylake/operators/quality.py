"""Rules of the game that records of the lake must keep.

Each rule is a condition that holds for a good row. An unknown answer (a null in
a compared column) counts as broken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraylake.operators.proximity import DEFAULT_THRESHOLD_M


def has_fix(latitude="latitude", longitude="longitude") -> Column:
    """Whether a position is a place on Earth and not the 0/0 of a bracelet without a GPS fix."""
    lat, lon = F.col(latitude), F.col(longitude)
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0)), F.lit(False))


def clock_is_plausible(ts="ts", arrived="kafka_ts") -> Column:
    """Whether a bracelet's time is not later than the arrival of its record."""
    return F.col(ts) <= F.unix_millis(arrived)


def _is_first() -> Column:
    """Whether curation keeps this row of an alert or combat that was stored repeatedly."""
    return F.row_number().over(Window.partitionBy("ts", "device_a", "device_b").orderBy(F.col("id").asc_nulls_last())) == 1


def position_rules() -> dict[str, Column]:
    return {
        "position_faction": F.col("faction") != "",
        "position_fix": has_fix(),
        "position_clock": clock_is_plausible(),
    }


def alert_rules() -> dict[str, Column]:
    return {
        "alert_sides": (F.col("device_a") < F.col("device_b")) & (F.col("faction_a") != F.col("faction_b")),
        "alert_distance": (F.col("distance_m") >= 0) & (F.col("distance_m") < DEFAULT_THRESHOLD_M),
        "alert_repeat": _is_first(),
    }


def combat_rules() -> dict[str, Column]:
    return {"combat_sides": F.col("winner_faction") != F.col("loser_faction"), "combat_repeat": _is_first()}


def with_broken_rules(rows: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add ``broken``, the names of the rules that each row breaks."""
    names = [F.when(~F.coalesce(holds, F.lit(False)), F.lit(name)) for name, holds in rules.items()]
    return rows.withColumn("broken", F.array_compact(F.array(*names)))
