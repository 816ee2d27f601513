"""Named tables stored as ``<folder>/<name>.parquet``.

The operational and raw inputs (position_envelopes, alerts, combat_results,
bronze_alerts, bronze_combats) can be exported this way; jobs read them with
column pruning and predicate pushdown handled by the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))
