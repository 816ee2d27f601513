"""Silver jobs: curate bronze into deduplicated, dated Parquet tables.

A full rebuild replaces each silver table; a merge applies one increment and
rewrites only the date partitions it touches, with the same result as a
rebuild. Both write to versioned tables, so either may fail or be repeated, and
they may follow each other in any order. Row counts are observed while writing,
never recomputed.

Silver positions keep the broker coordinates of the winning record
(``src_partition``, ``src_offset``), so that a later increment can
decide which copy of a (deviceId, ts) wins; readers project the declared
silver columns.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fraylake import schemas
from fraylake.operators import curate
from fraylake.sources import lake
from fraylake.session import Intermediates, in_utc, observed, run_concurrently
from fraylake.sources.lake import LakePaths
from fraylake.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_PROVENANCE = ["src_partition", "src_offset"]


def silver_with_provenance(valid: DataFrame) -> DataFrame:
    deduped = curate.dedup_positions(valid)
    faction = F.when(F.col("faction") == "", F.lit(None).cast("string")).otherwise(F.col("faction"))
    return curate.with_event_time(deduped.withColumn("faction", faction)).select(
        *curate.SILVER_COLUMNS,
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
    )


def stored_and_counted(rows: DataFrame, tmp: Intermediates, name: str, **counts: F.Column) -> tuple[DataFrame, dict[str, int]]:
    """Store rows once and count them while they are written. No shuffle follows
    in that job, so a task that runs again after the loss of an executor counts once."""
    obs = Observation(f"stored_{name}")
    stored = tmp.store(rows.observe(obs, *[c.alias(k) for k, c in counts.items()]), name)
    return stored, {k: int(v) for k, v in observed(obs).items()}


@in_utc
def stage_counts(bronze_rows: DataFrame, paths: LakePaths) -> dict[str, int]:
    """Full rebuild of silver positions that also reports the rows of each stage:
    records read, valid records, curated rows. The parsed records are stored on
    the way, where the first two are counted."""
    spark = bronze_rows.sparkSession
    with Intermediates(spark) as tmp:
        is_valid = F.col("deviceId").isNotNull() & F.col("ts").isNotNull()
        parsed, counts = stored_and_counted(
            curate.parse_positions(bronze_rows), tmp, "parsed-positions", envelopes=F.count(F.lit(1)), valid_positions=F.count_if(is_valid)
        )
        silver = silver_with_provenance(curate.valid_positions(parsed))
        counts["silver_positions"] = lake.silver_table(spark, paths, "positions").replace(silver)
    log.info("silver positions: %(silver_positions)d curated from %(valid_positions)d valid of %(envelopes)d records", counts)
    return counts


@in_utc
def write_silver_positions(bronze_rows: DataFrame, paths: LakePaths) -> int:
    """Full rebuild of silver positions from bronze rows (text values):
    parse, validate, deduplicate, date; replace the table, partitioned by date and
    faction. Returns the curated row count."""
    valid = curate.valid_positions(curate.parse_positions(bronze_rows))
    n = lake.silver_table(bronze_rows.sparkSession, paths, "positions").replace(silver_with_provenance(valid))
    log.info("silver positions: %d curated", n)
    return n


@in_utc
def event_stage_counts(bronze: DataFrame, paths: LakePaths, name: str) -> dict[str, int]:
    """Full rebuild of silver alerts or combats, reporting the archived rows
    read and the curated rows written."""
    with Intermediates(bronze.sparkSession) as tmp:
        rows, counts = stored_and_counted(bronze, tmp, f"bronze-{name}", n=F.count(F.lit(1)))
        curated = write_silver_events(rows, paths, name)
    return {f"bronze_{name}": counts["n"], f"silver_{name}": curated}


@in_utc
def write_silver_events(bronze: DataFrame, paths: LakePaths, name: str) -> int:
    """Full rebuild of silver alerts or combats from their bronze archive."""
    n = lake.silver_table(bronze.sparkSession, paths, name).replace(curate.curate_events(bronze))
    log.info("silver %s: %d curated", name, n)
    return n


def read_bronze_positions(spark: SparkSession, paths: LakePaths) -> DataFrame:
    return lake.avro_scan(spark, paths.bronze("positions"), schemas.BRONZE_POSITION)


def read_bronze_events(spark: SparkSession, paths: LakePaths, name: str) -> DataFrame | None:
    """The bronze archive of alerts or combats, or None when it is absent."""
    path = paths.bronze(name)
    if not lake.exists(spark, path):
        return None
    schema = schemas.BRONZE_ALERT if name == "alerts" else schemas.BRONZE_COMBAT
    return lake.avro_scan(spark, path, schema)


@in_utc
def silver_refresh(spark: SparkSession, paths: LakePaths) -> dict[str, int]:
    """Rebuild the three silver tables from bronze. Positions are required;
    alerts and combats are skipped when their archive is absent.

    Returns the rows observed at each stage: bronze records read, valid
    positions, curated rows (``silver_*``) and archived rows read
    (``bronze_alerts``, ``bronze_combats``), so that no archive is scanned
    again just to be counted."""
    tasks = {"positions": lambda: stage_counts(read_bronze_positions(spark, paths), paths)}
    for name in ("alerts", "combats"):
        bronze = read_bronze_events(spark, paths, name)
        if bronze is not None:
            tasks[name] = (lambda b, n: lambda: event_stage_counts(b, paths, n))(bronze, name)
    # The three rebuilds are independent jobs; they run side by side.
    counts = {}
    for part in run_concurrently(tasks).values():
        counts.update(part)
    return counts


def merge_rows(table: VersionedTable, fresh: DataFrame, keep_first, tmp: Intermediates) -> list:
    """Put new rows and the stored rows of their dates through ``keep_first`` and
    replace those dates. Returns the dates: at most one per calendar day."""
    fresh = tmp.store(fresh, "merge-increment")
    dates = [r[0] for r in fresh.select("date").distinct().collect()]
    if dates and not table.is_plain():
        table.replace(keep_first(fresh.unionByName(table.read(dates))), dates)
    elif dates:
        table.replace(keep_first(fresh.unionByName(table.read())))
    return dates


@in_utc
def merge_silver_positions(spark: SparkSession, increment_rows: DataFrame, paths: LakePaths) -> list:
    """Merge one increment of bronze rows into silver positions.

    The increment is parsed and validated; for every event date it touches,
    the stored rows of that date and the new rows are deduplicated together
    (lowest broker (partition, offset) wins) and only those dates are replaced, in
    one job. Returns the dates. A merge that fails changes nothing; merging the
    same increment again changes nothing either.
    """
    with Intermediates(spark) as tmp:
        valid = curate.valid_positions(curate.parse_positions(increment_rows))
        keep_first = lambda rows: curate.keep_first(rows, ["deviceId", "ts"], _PROVENANCE)
        return merge_rows(lake.silver_table(spark, paths, "positions"), silver_with_provenance(valid), keep_first, tmp)


@in_utc
def merge_silver_events(spark: SparkSession, snapshot: DataFrame, paths: LakePaths, name: str) -> list:
    """Upsert an archived alert or combat snapshot into silver on (ts,
    device_a, device_b), the lowest id winning; only touched dates are
    replaced. Upserting the same snapshot twice changes nothing."""
    table = lake.silver_table(spark, paths, name)
    with Intermediates(spark) as tmp:
        return merge_rows(table, curate.with_event_time(snapshot).select(*table.schema.names), curate.dedup_events, tmp)


@in_utc
def write_quarantine(bronze_rows: DataFrame, paths: LakePaths) -> int:
    """Write the records that curation drops (no device id or timestamp) with
    the reason, partitioned by broker date; returns the rows written."""
    return store_quarantine(curate.rejected_from_bronze(bronze_rows), paths)


def store_quarantine(rejected: DataFrame, paths: LakePaths) -> int:
    """Replace the quarantine of position records; returns the rows written."""
    rejected = rejected.withColumn("ingest_date", F.to_date("kafka_ts"))
    obs = Observation("quarantine_positions")
    watched = rejected.hint("rebalance", "ingest_date").observe(obs, F.count(F.lit(1)).alias("n_rows"))
    lake.parquet_overwrite(watched, paths.quarantine("positions"), ["ingest_date"], rebalance=False)
    n = int(observed(obs)["n_rows"])
    log.info("quarantine: %d position records rejected", n)
    return n


def read_quarantine(spark: SparkSession, paths: LakePaths) -> DataFrame:
    from pyspark.sql import types as T

    schema = T.StructType(
        [
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("key", T.StringType()),
            T.StructField("value", T.StringType()),
            T.StructField("kafka_ts", T.TimestampType()),
            T.StructField("reason", T.StringType()),
            T.StructField("ingest_date", T.DateType()),
        ]
    )
    return lake.optional_scan(spark, paths.quarantine("positions"), schema).drop("ingest_date")
