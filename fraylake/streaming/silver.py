"""Continuous curation: merge each micro-batch of records into silver.

The merge is keyed on (deviceId, ts) with the lowest broker (partition,
offset) winning over everything seen so far, so replaying a batch after a
failure changes nothing, and records days late update their old event date.
Optionally the positions-per-(date, faction) counts are recomputed for the
dates a batch touched and stored partitioned by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fraylake.operators.curate import bronze_envelope
from fraylake.operators.marts import positions_per_faction_day
from fraylake.plans import silver
from fraylake.schemas import POSITIONS_PER_FACTION_DAY
from fraylake.sources import lake
from fraylake.sources.lake import LakePaths
from fraylake.sources.versioned import VersionedTable

LIVE_COUNTS = "positions_per_faction_day_live"


def _live_counts(spark, paths: LakePaths) -> VersionedTable:
    return VersionedTable(spark, paths.gold(LIVE_COUNTS), POSITIONS_PER_FACTION_DAY, ["date"])


def refresh_counts(spark, paths: LakePaths, dates: list) -> None:
    """Recount silver positions for ``dates`` and replace those partitions."""
    if dates:
        stored = lake.silver_table(spark, paths, "positions").read(dates)
        _live_counts(spark, paths).replace(positions_per_faction_day(stored), dates)


def read_live_counts(spark, paths: LakePaths) -> DataFrame:
    return _live_counts(spark, paths).read()


def start_silver_stream(
    envelopes: DataFrame,
    paths: LakePaths,
    checkpoint: str,
    with_counts: bool = False,
    trigger: dict | None = None,
) -> StreamingQuery:
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dates = silver.merge_silver_positions(spark, batch, paths)
        if with_counts:
            refresh_counts(spark, paths, dates)

    writer = bronze_envelope(envelopes).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
