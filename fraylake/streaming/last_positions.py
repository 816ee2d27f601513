"""Every player's latest known position, kept current from the stream.

The table has one row per device and is partitioned by the date of that row. A
micro-batch replaces only the dates on which its devices were last seen and are
seen now, so players who left the game cost nothing. The latest position is the
same in whatever order records arrive, so a batch that is repeated after a
failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fraylake.functions.timecols import event_date
from fraylake.operators import curate, quality
from fraylake.schemas import POSITION_MESSAGE
from fraylake.session import Intermediates, in_utc
from fraylake.sources.versioned import VersionedTable

COLUMNS = ["deviceId", "ts", "latitude", "longitude", "faction", "status"]
STORED = T.StructType(
    [
        *[POSITION_MESSAGE[c] for c in COLUMNS],
        T.StructField("src_partition", T.IntegerType()),
        T.StructField("src_offset", T.LongType()),
        T.StructField("date", T.DateType()),
    ]
)


def _table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, STORED, ["date"])


def latest(positions: DataFrame) -> DataFrame:
    """The row with the largest ``ts`` of each device; of equal ones the lowest broker (partition, offset)."""
    newest = Window.partitionBy("deviceId").orderBy(F.desc("ts"), "src_partition", "src_offset")
    return positions.withColumn("n", F.row_number().over(newest)).where("n = 1").drop("n")


@in_utc
def update_last_positions(records: DataFrame, path: str) -> None:
    """Bring the table at ``path`` up to date with some broker records. Positions
    without a GPS fix, or from a clock that runs ahead, do not count."""
    table = _table(records.sparkSession, path)
    parsed = curate.parse_positions(records, keep=("partition", "offset", "timestamp"))
    counted = curate.valid_positions(parsed).where(quality.has_fix() & quality.clock_is_plausible(arrived="timestamp"))
    dated = counted.select(*COLUMNS, F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), event_date("ts").alias("date"))
    with Intermediates(records.sparkSession) as tmp:
        new = tmp.store(latest(dated), "latest-of-batch")
        before = table.read().join(new.select("deviceId"), "deviceId", "left_semi")
        # At most one row per calendar day.
        dates = [r.date for r in new.select("date").union(before.select("date")).distinct().collect()]
        if dates:
            table.replace(latest(table.read(dates).unionByName(new)), dates)


def read_last_positions(spark: SparkSession, path: str) -> DataFrame:
    return _table(spark, path).read().select(*COLUMNS)


def start_last_positions(envelopes: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the table at ``path`` up to date with the position stream."""
    writer = envelopes.writeStream.foreachBatch(lambda batch, _: update_last_positions(batch, path)).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()
