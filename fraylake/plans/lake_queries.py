"""Named queries that run the lake jobs over a folder of exported tables.

Each builds a fresh lake under the session's checkpoint root, runs the job
and returns what the job wrote, read back with the declared schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraylake.operators import curate, marts
from fraylake.plans import catalog, gold, reports, silver, upkeep
from fraylake.session import Intermediates, run_concurrently, scratch_folder, use_utc
from fraylake.sources import lake, stream
from fraylake.sources.lake import LakePaths
from fraylake.sources.tables import read_table


def new_lake(spark: SparkSession) -> LakePaths:
    """A fresh lake root under the session's checkpoint folder."""
    return LakePaths(scratch_folder(use_utc(spark), "lake"))


def build_silver(spark: SparkSession, tables_dir: str, paths: LakePaths, events: tuple[str, ...] = ("alerts", "combats")) -> dict[str, int]:
    """Curate the exported tables into the silver zone of ``paths``."""
    envelopes = read_table(spark, tables_dir, "position_envelopes")
    tasks = {"silver_positions": lambda: silver.write_silver_positions(curate.bronze_envelope(envelopes), paths)}
    for name in events:
        bronze = read_table(spark, tables_dir, f"bronze_{name}")
        tasks[f"silver_{name}"] = (lambda b, n: lambda: silver.write_silver_events(b, paths, n))(bronze, name)
    return run_concurrently(tasks)


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows produced by each stage of a lake build, counted while writing:
    records read, valid records and curated positions in the silver
    positions job, archived and curated rows in the alert and combat jobs,
    and the rows of the live operational tables."""
    paths = new_lake(spark)
    envelopes = read_table(spark, tables_dir, "position_envelopes")
    tasks = {"positions": lambda: silver.stage_counts(curate.bronze_envelope(envelopes), paths)}
    for name in ("alerts", "combats"):
        bronze = read_table(spark, tables_dir, f"bronze_{name}")
        tasks[name] = (lambda b, n: lambda: silver.event_stage_counts(b, paths, n))(bronze, name)
    counts = {}
    for part in run_concurrently(tasks).values():
        counts.update(part)
    counts["alerts"] = read_table(spark, tables_dir, "alerts").count()
    counts["combat_results"] = read_table(spark, tables_dir, "combat_results").count()
    order = ["envelopes", "valid_positions", "silver_positions", "bronze_alerts", "silver_alerts",
             "bronze_combats", "silver_combats", "alerts", "combat_results"]
    return spark.createDataFrame([(k, int(counts[k])) for k in order], "dataset string, n_rows bigint")


def silver_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver positions written by the curation job, read back."""
    paths = new_lake(spark)
    build_silver(spark, tables_dir, paths, events=())
    return lake.read_silver_positions(spark, paths)


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver positions written partitioned by date and faction, read back
    with the declared silver schema."""
    return silver_positions(spark, tables_dir)


def silver_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver alerts written by the curation job, read back."""
    paths = new_lake(spark)
    build_silver(spark, tables_dir, paths, events=("alerts",))
    return lake.read_silver_events(spark, paths, "alerts")


def silver_combats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver combats written by the curation job, read back."""
    paths = new_lake(spark)
    build_silver(spark, tables_dir, paths, events=("combats",))
    return lake.read_silver_events(spark, paths, "combats")


def gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and total of each gold table written by the gold job."""
    paths = new_lake(spark)
    build_silver(spark, tables_dir, paths, events=("combats",))
    return gold.gold_refresh(spark, paths)


def lake_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four report answers over a freshly built lake."""
    paths = new_lake(spark)
    build_silver(spark, tables_dir, paths)
    gold.gold_refresh(spark, paths)
    return reports.lake_reports(spark, paths)


def serving_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard document, written as one text file and read back."""
    paths = new_lake(spark)
    lake.write_text_document(catalog.serving_json(spark, tables_dir), paths.serving_document)
    return gold.read_serving_document(spark, paths)


def top_winning_factions(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The first ``k`` rows of the win ranking, stored as a gold table and sorted
    again after reading."""
    paths = new_lake(spark)
    lake.parquet_overwrite(catalog.faction_ranking(spark, tables_dir), paths.gold("faction_ranking"))
    return marts.top_winning_factions(gold.read_gold(spark, paths, "faction_ranking"), k)


def encode_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated positions published as keyed JSON messages to files, read back."""
    path = f"{new_lake(spark).root}/messages"
    stream.publish_positions(catalog.encode_positions(spark, tables_dir), "parquet", path)
    return spark.read.schema("key string, value string").parquet(path)


def serving_json_from_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving document written by the gold job, read back."""
    paths = new_lake(spark)
    build_silver(spark, tables_dir, paths, events=("combats",))
    gold.gold_refresh(spark, paths)
    return gold.read_serving_document(spark, paths)


def rejected_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table written by the curation job, read back."""
    paths = new_lake(spark)
    envelopes = read_table(spark, tables_dir, "position_envelopes")
    silver.write_quarantine(curate.bronze_envelope(envelopes), paths)
    return silver.read_quarantine(spark, paths)


def lake_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many records break each rule of the game; they are set aside for inspection."""
    paths = new_lake(spark)
    envelopes, alerts, combats = (read_table(spark, tables_dir, t) for t in ("position_envelopes", "bronze_alerts", "bronze_combats"))
    return upkeep.check_lake(curate.bronze_envelope(envelopes), alerts, combats, paths)


def recover_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The positions added to a fresh silver table from records that curation rejects."""
    paths = new_lake(spark)
    build_silver(spark, tables_dir, paths, events=())
    bronze = curate.bronze_envelope(read_table(spark, tables_dir, "position_envelopes"))
    return upkeep.recover_positions(bronze, paths, Intermediates(spark).keep_until_exit())


def unify_factions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings, positions, alerts, wins and losses of each faction after a fresh lake got one name for each."""
    paths = new_lake(spark)
    build_silver(spark, tables_dir, paths)
    return upkeep.unify_factions(spark, paths, Intermediates(spark).keep_until_exit())
