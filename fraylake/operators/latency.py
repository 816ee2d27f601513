"""Operational health: alert delivery latency and late position records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraylake.functions.timecols import event_date
from fraylake.schemas import ALERT_ROW, columns

# The alert latency requirement, in seconds.
LATENCY_LIMIT_S = 15


def alert_latency_by_day(live_alerts: DataFrame, archived_alerts: DataFrame) -> DataFrame:
    """Per UTC event date: alerts (live and archived, once per id), how many
    took more than 15 s from event to insertion, the largest and the mean
    latency in seconds. An alert whose ts is too large for microseconds has no
    latency; it counts in the number of alerts only."""
    cols = columns(ALERT_ROW)
    alerts = live_alerts.select(*cols).unionByName(archived_alerts.select(*cols)).dropDuplicates(["id"])
    latency = F.try_subtract(F.unix_micros("created_at"), F.try_multiply("ts", F.lit(1000))) / F.lit(1_000_000.0)
    return (
        alerts.select(event_date("ts").alias("date"), latency.alias("latency_s"))
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("n_alerts"),
            F.count(F.when(F.col("latency_s") > LATENCY_LIMIT_S, 1)).alias("n_over_15s"),
            F.max("latency_s").alias("max_latency_s"),
            F.avg("latency_s").alias("mean_latency_s"),
        )
    )


def late_positions_by_date(valid_with_broker_time: DataFrame) -> DataFrame:
    """Per broker date: valid records, and how many carry an event date before
    (late) or after (early) the day they arrived. Needs ``ts`` and ``kafka_ts``."""
    df = valid_with_broker_time.select(
        F.to_date("kafka_ts").alias("ingest_date"), event_date("ts").alias("date")
    )
    return df.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("date") < F.col("ingest_date"), 1)).alias("n_late"),
        F.count(F.when(F.col("date") > F.col("ingest_date"), 1)).alias("n_early"),
    )
