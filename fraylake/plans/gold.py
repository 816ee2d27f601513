"""Gold job: rebuild the five marts and the dashboard document from silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fraylake import schemas
from fraylake.operators import marts
from fraylake.session import checkpoint_root, in_utc, materialize, observed, run_concurrently
from fraylake.sources import lake
from fraylake.sources.lake import LakePaths

# Count column of each gold table, summed in the job's report.
COUNT_COLUMN = {
    "positions_per_faction_day": "nb_positions",
    "activity_per_hour": "active_devices",
    "volume_by_day_type": "nb_positions",
    "faction_ranking": "nb_wins",
    "combat_history": "nb_combats",
}


def position_rollup(silver_positions: DataFrame) -> DataFrame:
    """Positions counted per (date, hour, faction, deviceId): one scan of
    silver feeds all three position marts. Much smaller than silver (a device
    reports every 15 s, so up to 240 positions fold into one row per hour)."""
    return silver_positions.groupBy(
        "date", F.hour("event_time").cast("int").alias("hour"), "faction", "deviceId"
    ).agg(F.count(F.lit(1)).alias("n"))


def position_marts(silver_positions: DataFrame) -> dict[str, DataFrame]:
    """The three position marts from one rollup of silver, materialised once
    as a Parquet table under the shared checkpoint folder (it survives the
    loss of executors)."""
    rollup = materialize(position_rollup(silver_positions), "position-rollup")
    weekend = F.dayofweek("date").isin(1, 7)
    return {
        "positions_per_faction_day": rollup.groupBy("date", "faction").agg(F.sum("n").cast("long").alias("nb_positions")),
        "activity_per_hour": rollup.groupBy("hour").agg(F.count_distinct("deviceId").alias("active_devices")).orderBy("hour"),
        "volume_by_day_type": rollup.groupBy(weekend.alias("is_weekend")).agg(F.sum("n").cast("long").alias("nb_positions")).orderBy("is_weekend"),
    }


def gold_marts(silver_positions: DataFrame, silver_combats: DataFrame) -> dict[str, DataFrame]:
    """The five marts as lazy DataFrames (position marts via one rollup)."""
    return {
        **position_marts(silver_positions),
        "faction_ranking": marts.faction_ranking(silver_combats),
        "combat_history": marts.combat_history(silver_combats),
    }


def read_gold(spark: SparkSession, paths: LakePaths, name: str) -> DataFrame:
    return lake.optional_scan(spark, paths.gold(name), schemas.GOLD_TABLES[name])


@in_utc
def gold_refresh(spark: SparkSession, paths: LakePaths) -> DataFrame:
    """Overwrite each gold table and the serving document. Silver positions
    are required; without silver combats both combat marts are empty.

    Returns one row per gold table: its row count and the sum of its count
    column, both observed while writing.
    """
    checkpoint_root(spark)
    silver = lake.read_silver_positions(spark, paths)
    combats = lake.read_silver_events(spark, paths, "combats")

    def write(name: str, df: DataFrame):
        def run():
            obs = Observation(f"gold_{name}")
            col = COUNT_COLUMN[name]
            watched = df.observe(obs, F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum(col), F.lit(0)).cast("long").alias("total"))
            # Marts are small (bounded by their group keys): one sorted file each.
            lake.parquet_overwrite(watched.repartition(1), paths.gold(name))
            m = observed(obs, n_rows=0, total=0)
            return (name, int(m["n_rows"]), int(m["total"]))

        return run

    # The five writes are independent jobs; they run side by side.
    done = run_concurrently({name: write(name, df) for name, df in gold_marts(silver, combats).items()})
    report = [done[name] for name in COUNT_COLUMN]
    write_serving_document(spark, paths)
    return spark.createDataFrame(report, "gold_table string, n_rows bigint, total bigint")


def serving_document_from_gold(spark: SparkSession, paths: LakePaths) -> DataFrame:
    """The dashboard document built from the stored marts."""
    per_day = read_gold(spark, paths, "positions_per_faction_day")
    return marts.serving_document(
        marts.faction_totals(per_day),
        read_gold(spark, paths, "activity_per_hour"),
        read_gold(spark, paths, "volume_by_day_type"),
        read_gold(spark, paths, "faction_ranking"),
    )


def write_serving_document(spark: SparkSession, paths: LakePaths) -> None:
    lake.write_text_document(serving_document_from_gold(spark, paths), paths.serving_document)


def read_serving_document(spark: SparkSession, paths: LakePaths) -> DataFrame:
    return spark.read.text(paths.serving_document).withColumnRenamed("value", "document")
