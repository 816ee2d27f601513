"""Per-device movement: the great-circle step from each position to the
device's previous one.

A plain ``lag`` over ``partitionBy(deviceId)`` would put every row of a device
in one task, and a factory-default id shared by many bracelets can carry a
large share of all records. The rows are instead windowed per (device, ten-minute
bucket); the first row of a bucket takes its predecessor from the last row of
the device's previous non-empty bucket, found on a small per-bucket summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraylake.functions.geo import haversine_m, is_finite
from fraylake.operators.proximity import floor_div

# Curated positions have one row per device and millisecond, so no bucket of any
# device holds more than 600,000 rows.
DEFAULT_BUCKET_MS = 600_000


def with_previous(silver: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Every curated position with the device's previous one: deviceId, ts,
    prev_ts (the largest earlier ts, null for a device's first position) and
    step_m, the haversine distance in metres from the previous point. step_m is
    null when a coordinate is null or not finite."""
    rows = silver.select(
        "deviceId", "ts", "latitude", "longitude",
        floor_div(F.col("ts"), bucket_ms).alias("bucket"),
    )
    # Last row of every (device, bucket) and the next non-empty bucket of the device.
    last = rows.groupBy("deviceId", "bucket").agg(
        F.max_by(F.struct("ts", "latitude", "longitude"), F.col("ts")).alias("last")
    )
    per_device = Window.partitionBy("deviceId").orderBy("bucket")
    carry = last.select(
        "deviceId",
        F.lead("bucket").over(per_device).alias("bucket"),
        F.col("last.ts").alias("ts"),
        F.col("last.latitude").alias("latitude"),
        F.col("last.longitude").alias("longitude"),
        F.lit(True).alias("_carry"),
    ).where(F.col("bucket").isNotNull())
    merged = rows.withColumn("_carry", F.lit(False)).unionByName(carry)
    w = Window.partitionBy("deviceId", "bucket").orderBy("ts", F.col("_carry").desc())
    prev = F.lag(F.struct("ts", "latitude", "longitude")).over(w)
    stepped = merged.select("*", prev.alias("_prev")).where(~F.col("_carry"))
    ok = is_finite("latitude") & is_finite("longitude") & is_finite("_prev.latitude") & is_finite("_prev.longitude")
    return stepped.select(
        "deviceId",
        "ts",
        F.col("_prev.ts").alias("prev_ts"),
        F.when(ok, haversine_m("_prev.latitude", "_prev.longitude", "latitude", "longitude")).alias("step_m"),
    )


def device_steps(silver: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """``with_previous`` for the positions that have an earlier one."""
    return with_previous(silver, bucket_ms).where(F.col("prev_ts").isNotNull())


def device_daily_distance(silver: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Distance travelled per device and event date: the number of steps and
    the sum of their great-circle lengths (steps with an unknown length count
    as steps but add no distance). A step belongs to the date of its later
    position."""
    from fraylake.functions.timecols import event_date

    return (
        device_steps(silver, bucket_ms)
        .groupBy("deviceId", event_date("ts").alias("date"))
        .agg(F.count(F.lit(1)).alias("n_steps"), F.coalesce(F.sum("step_m"), F.lit(0.0)).alias("distance_m"))
    )


# A gap longer than this between two positions of a device starts a new session.
DEFAULT_SESSION_GAP_MS = 5 * 60 * 1000


def device_sessions(silver: DataFrame, gap_ms: int = DEFAULT_SESSION_GAP_MS, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Play sessions per device: a device's first position, or one more than
    ``gap_ms`` after its previous position, starts a session. One row per
    session: deviceId, session_start and session_end (epoch ms of its first
    and last positions), n_positions and distance_m (the summed steps inside
    the session; steps of unknown length add nothing).

    Like ``device_steps``, the work is split per (device, time bucket): each
    row finds its session start within its bucket, and rows before the
    bucket's first start take the last start of the device's earlier buckets
    from a small per-bucket summary, so a hot device id never lands in one
    task.
    """
    rows = with_previous(silver, bucket_ms)
    # Without a previous position, or if the gap exceeds a long, there is no difference.
    starts = F.coalesce(F.try_subtract("ts", "prev_ts") > F.lit(int(gap_ms)), F.lit(True))
    rows = rows.select(
        "deviceId", "ts", "step_m",
        starts.alias("_starts"),
        floor_div(F.col("ts"), bucket_ms).alias("bucket"),
    ).withColumn("_start_ts", F.when(F.col("_starts"), F.col("ts")))
    upto_here = Window.partitionBy("deviceId", "bucket").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_local_start", F.last("_start_ts", ignorenulls=True).over(upto_here))
    before = Window.partitionBy("deviceId").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        rows.groupBy("deviceId", "bucket")
        .agg(F.max("_start_ts").alias("_bucket_start"))
        .select("deviceId", "bucket", F.last("_bucket_start", ignorenulls=True).over(before).alias("_carry_start"))
    )
    located = rows.join(carry, ["deviceId", "bucket"]).withColumn(
        "session_start", F.coalesce(F.col("_local_start"), F.col("_carry_start"))
    )
    return located.groupBy("deviceId", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("n_positions"),
        F.coalesce(F.sum(F.when(~F.col("_starts"), F.col("step_m"))), F.lit(0.0)).alias("distance_m"),
    )
