"""Gold marts and report answers: small aggregates over curated data.

Every aggregate is a ``groupBy`` with partial (map-side) aggregation, so the
shuffle carries at most one row per group per task. Orderings break ties by
the group key, nulls last, so results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraylake.functions.timecols import hour_of_day, is_weekend

def positions_per_faction_day(silver: DataFrame) -> DataFrame:
    """Curated positions per event date and faction; null faction is a group."""
    return silver.groupBy("date", "faction").agg(F.count(F.lit(1)).alias("nb_positions"))


def activity_per_hour(silver: DataFrame) -> DataFrame:
    """Exact distinct devices per UTC hour of day, pooled over all dates.

    Spark plans the distinct count in two levels: (hour, deviceId) pairs are
    deduplicated map-side, shuffled on the pair, then counted per hour.
    """
    return (
        silver.groupBy(hour_of_day("event_time").alias("hour"))
        .agg(F.count_distinct("deviceId").alias("active_devices"))
        .orderBy("hour")
    )


def volume_by_day_type(silver: DataFrame) -> DataFrame:
    """Curated positions on weekdays and on weekends (raw totals), false first."""
    return (
        silver.groupBy(is_weekend("event_time").alias("is_weekend"))
        .agg(F.count(F.lit(1)).alias("nb_positions"))
        .orderBy("is_weekend")
    )


def faction_ranking(combats: DataFrame) -> DataFrame:
    """Wins per winner faction, most wins first, ties by faction name."""
    return (
        combats.groupBy("winner_faction")
        .agg(F.count(F.lit(1)).alias("nb_wins"))
        .orderBy(F.col("nb_wins").desc(), F.col("winner_faction").asc_nulls_last())
    )


def combat_history(combats: DataFrame) -> DataFrame:
    """Combats per event date, dates ascending."""
    return combats.groupBy("date").agg(F.count(F.lit(1)).alias("nb_combats")).orderBy("date")


def faction_totals(per_faction_day: DataFrame) -> DataFrame:
    """Total positions per faction over all days, most active first, ties by
    faction ascending with null last. Not capped."""
    return (
        per_faction_day.groupBy("faction")
        .agg(F.sum("nb_positions").cast("long").alias("total_positions"))
        .orderBy(F.col("total_positions").desc(), F.col("faction").asc_nulls_last())
    )


def alerts_by_day_type(silver_alerts: DataFrame) -> DataFrame:
    """Curated alerts on weekdays and weekends, false first."""
    return (
        silver_alerts.groupBy(is_weekend("event_time").alias("is_weekend"))
        .agg(F.count(F.lit(1)).alias("nb_alerts"))
        .orderBy("is_weekend")
    )


def busiest_alert_hours(silver_alerts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` hours of day with most alerts, ties by hour ascending. The
    sort and limit plan as one ``TakeOrderedAndProject`` over 24 groups."""
    return (
        silver_alerts.groupBy(hour_of_day("event_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("nb_alerts"))
        .orderBy(F.col("nb_alerts").desc(), F.col("hour").asc())
        .limit(k)
    )


def top_winning_factions(ranking: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` rows of a stored ranking, re-sorted after reading."""
    return ranking.orderBy(F.col("nb_wins").desc(), F.col("winner_faction").asc_nulls_last()).limit(k)


def _sorted_array(df: DataFrame, fields: list[str], order: list[tuple[str, bool]]) -> F.Column:
    """One array of structs holding all rows of a small table, sorted by
    ``order`` (field, descending); nulls sort last. Used only on marts whose
    size is bounded by their group keys."""
    def cmp(l, r):
        expr = F.lit(0)
        for name, desc in reversed(order):
            lv, rv = l[name], r[name]
            before = F.when(lv.isNull() & rv.isNull(), F.lit(0)).when(lv.isNull(), F.lit(1)).when(rv.isNull(), F.lit(-1))
            if desc:
                step = before.when(lv > rv, F.lit(-1)).when(lv < rv, F.lit(1)).otherwise(F.lit(0))
            else:
                step = before.when(lv < rv, F.lit(-1)).when(lv > rv, F.lit(1)).otherwise(F.lit(0))
            expr = F.when(step != 0, step).otherwise(expr)
        return expr

    return F.array_sort(F.collect_list(F.struct(*[F.col(f) for f in fields])), cmp)


def serving_document(
    totals: DataFrame, activity: DataFrame, volume: DataFrame, ranking: DataFrame
) -> DataFrame:
    """The dashboard document: one row, column ``document``, a JSON object with
    the arrays positions_per_faction, activity_per_hour, volume_by_day_type and
    faction_ranking (``[]`` when there are no combats). Strings are escaped and
    nulls written as null by ``to_json``.
    """
    parts = [
        ("positions_per_faction", totals, ["faction", "total_positions"], [("total_positions", True), ("faction", False)]),
        ("activity_per_hour", activity, ["hour", "active_devices"], [("hour", False)]),
        ("volume_by_day_type", volume, ["is_weekend", "nb_positions"], [("is_weekend", False)]),
        ("faction_ranking", ranking, ["winner_faction", "nb_wins"], [("nb_wins", True), ("winner_faction", False)]),
    ]
    spark = totals.sparkSession
    # Each part is a global aggregate (one row, even when empty) used as a
    # scalar subquery, so the document needs no join.
    cols = [
        df.select(_sorted_array(df, fields, order)).scalar().alias(name)
        for name, df, fields, order in parts
    ]
    one = spark.range(1).select(*cols)
    return one.select(F.to_json(F.struct(*[F.col(name) for name, *_ in parts]), {"ignoreNullFields": "false"}).alias("document"))


def faction_head_to_head(combats: DataFrame) -> DataFrame:
    """Wins per (winner_faction, loser_faction): which faction beats which.
    Most wins first, ties by winner then loser."""
    return (
        combats.groupBy("winner_faction", "loser_faction")
        .agg(F.count(F.lit(1)).alias("nb_wins"))
        .orderBy(F.col("nb_wins").desc(), F.col("winner_faction").asc_nulls_last(), F.col("loser_faction").asc_nulls_last())
    )


# Side of the square cells, in degrees, used to locate crowded play areas.
ZONE_DEGREES = 0.01


def hot_zones_by_day(silver_alerts: DataFrame, cell_deg: float = ZONE_DEGREES) -> DataFrame:
    """Alerts per event date and square cell of ``cell_deg`` degrees (by the
    alert's midpoint): where fights cluster, most alerts first. A cell is
    named by its south-west corner index (``floor(latitude / cell_deg)``,
    ``floor(longitude / cell_deg)``)."""
    return (
        silver_alerts.groupBy(
            "date",
            F.floor(F.col("latitude") / F.lit(cell_deg)).cast("long").alias("cell_lat"),
            F.floor(F.col("longitude") / F.lit(cell_deg)).cast("long").alias("cell_lon"),
        )
        .agg(F.count(F.lit(1)).alias("nb_alerts"), F.countDistinct("device_a", "device_b").alias("nb_pairs"))
        .orderBy(F.col("nb_alerts").desc(), "date", "cell_lat", "cell_lon")
    )


def faction_presence_by_zone(silver: DataFrame, cell_deg: float = ZONE_DEGREES) -> DataFrame:
    """Distinct devices and positions per event date, ``cell_deg`` cell and
    faction (null is a group), over curated positions with both coordinates:
    which faction holds which play area. Cells are named as in
    ``hot_zones_by_day``."""
    located = silver.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return located.groupBy(
        "date",
        F.floor(F.col("latitude") / F.lit(cell_deg)).cast("long").alias("cell_lat"),
        F.floor(F.col("longitude") / F.lit(cell_deg)).cast("long").alias("cell_lon"),
        "faction",
    ).agg(F.count_distinct("deviceId").alias("nb_devices"), F.count(F.lit(1)).alias("nb_positions"))
