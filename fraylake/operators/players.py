"""What the game's makers ask about players: who plays, who stays, who met whom, and who cheats.

A player is a device id. Where bracelet clocks cannot be trusted, a record is
dated by the time at which it reached the broker (``timestamp``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraylake.functions.timecols import event_date
from fraylake.operators.proximity import DEFAULT_BATCH_MS, DEFAULT_THRESHOLD_M, floor_div, proximity_pairs
from fraylake.operators.steps import with_previous

# Two reporting intervals: alerts of a pair that are farther apart belong to different encounters.
ENCOUNTER_GAP_MS = 30_000

# A jump is longer than this start plus this speed allows.
JUMP_START_M = 100.0
JUMP_SPEED_MS = 300.0
# How long after its event time a trusted record reaches the broker at most.
TRUSTED_DELAY_S = 60
_HOUR_MS = 3_600_000


def first_side_wins(ts: str = "ts") -> Column:
    """``device_a`` wins a fight when its timestamp is even."""
    return F.col(ts) % 2 == 0


def fighters(combats: DataFrame) -> DataFrame:
    """Two rows per combat, one for each player: the combat's key, ``device_id`` and ``won``."""
    sides = F.array(
        F.struct(F.col("device_a").alias("device_id"), first_side_wins().alias("won")),
        F.struct(F.col("device_b").alias("device_id"), (~first_side_wins()).alias("won")),
    )
    return combats.select("ts", "device_a", "device_b", F.inline(sides))


def profiles(valid: DataFrame, combats: DataFrame) -> DataFrame:
    """One row per device seen in a valid position or a curated combat.

    faction is the one of the latest record (by broker time, partition, offset)
    that has one. Records are first reduced to one row per device and day, so a
    device id that many bracelets share is never counted in one task.
    """
    arrival = F.struct("timestamp", "partition", "offset")
    has_faction = F.col("faction") != ""
    days = valid.groupBy("deviceId", F.to_date("timestamp").alias("day")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
        F.max(F.when(has_faction, F.struct(arrival.alias("at"), "faction"))).alias("latest"),
    )
    seen = days.groupBy(F.col("deviceId").alias("device_id")).agg(
        F.max("latest")["faction"].alias("faction"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
        F.count("*").alias("active_days"),
    )
    fought = fighters(combats).groupBy("device_id").agg(F.count("*").alias("n_fights"), F.count_if("won").alias("n_wins"))
    none = F.lit(0).cast("long")
    return seen.join(fought, "device_id", "full").select(
        "device_id", "faction", "first_seen", "last_seen",
        *[F.coalesce(c, none).alias(c) for c in ("active_days", "n_fights", "n_wins")],
    )


def retention_by_week(valid: DataFrame) -> DataFrame:
    """Active players per week in which they first played and whole weeks since
    then. Weeks begin on Monday; weeks without any player are absent."""
    weeks = valid.select("deviceId", F.to_date(F.date_trunc("week", "timestamp")).alias("week")).distinct()
    joined = weeks.groupBy("deviceId").agg(F.min("week").alias("cohort_week"))
    later = F.floor(F.datediff("week", "cohort_week") / 7).cast("int")
    return weeks.join(joined, "deviceId").groupBy("cohort_week", later.alias("weeks_later")).agg(F.count("*").alias("n_players"))


def encounters(alerts: DataFrame, gap_ms: int = ENCOUNTER_GAP_MS) -> DataFrame:
    """Join curated alerts of a pair into encounters: an alert more than ``gap_ms``
    after the pair's previous one opens a new encounter. The first alert decides the winner."""
    in_order = Window.partitionBy("device_a", "device_b").orderBy("ts")
    goes_on = F.coalesce(F.try_subtract("ts", F.lag("ts").over(in_order)) <= gap_ms, F.lit(False))
    opened = alerts.withColumn("opens", F.when(~goes_on, F.col("ts")))
    placed = opened.withColumn("start_ts", F.last("opens", ignorenulls=True).over(in_order))
    winner = F.when(first_side_wins(), F.col("faction_a")).otherwise(F.col("faction_b"))
    return placed.groupBy("device_a", "device_b", "start_ts").agg(
        F.max("ts").alias("end_ts"), F.count("*").alias("n_alerts"), F.min("distance_m").alias("min_distance_m"),
        F.min_by(winner, "ts").alias("winner_faction"),
    )


def missed_encounters(silver: DataFrame, threshold_m: float = DEFAULT_THRESHOLD_M, batch_ms: int = DEFAULT_BATCH_MS) -> DataFrame:
    """Pairs of opposing players who met on a date, but never within one batch.

    Players meet when they are under ``threshold_m`` apart at times that differ by
    at most ``batch_ms``: in one batch or in two neighbouring ones. Every position
    is therefore looked up in its own batch and the next, and a pair counts in the
    batch of its later row.
    """
    batch = floor_div(F.col("ts"), batch_ms)
    windows = silver.select("ts", "deviceId", "faction", "latitude", "longitude", F.col("ts").alias("at"), F.explode(F.array(batch, batch + 1)).alias("batch_id"))
    pairs = proximity_pairs(windows, threshold_m, keep=("at",)).where(F.col("batch_id") == batch)
    apart = F.coalesce(F.try_subtract("ts", F.least("at_a", "at_b")) <= batch_ms, F.lit(False))
    alerted = floor_div(F.col("at_a"), batch_ms) == floor_div(F.col("at_b"), batch_ms)
    met = pairs.where(apart).groupBy(event_date("ts").alias("date"), "device_a", "device_b").agg(
        F.count("*").alias("n_meetings"), F.bool_or(alerted).alias("alerted")
    )
    return met.where("NOT alerted").drop("alerted")


def jumps(deduplicated: DataFrame) -> DataFrame:
    """Consecutive trusted positions of a device too far apart to travel: device_id,
    jump_start, jump_end, jump_m. Positions without a fix, off the globe or with a
    delay that shows a wrong clock are not trusted."""
    delay = F.try_subtract(F.unix_micros("timestamp"), F.try_multiply("ts", F.lit(1000)))
    no_fix = (F.col("latitude") == 0) & (F.col("longitude") == 0)
    trusted = deduplicated.where(
        delay.between(0, TRUSTED_DELAY_S * 1_000_000) & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180) & ~no_fix
    )
    steps = with_previous(trusted).where("prev_ts IS NOT NULL")
    allowed = F.lit(JUMP_START_M) + JUMP_SPEED_MS * (F.col("ts") - F.col("prev_ts")) / 1000
    return steps.where(F.col("step_m") > allowed).select(
        F.col("deviceId").alias("device_id"), F.col("prev_ts").alias("jump_start"), F.col("ts").alias("jump_end"), F.col("step_m").alias("jump_m")
    )


def suspect_fights(deduplicated: DataFrame, combats: DataFrame) -> DataFrame:
    """Fights during a jump of one of their players, one row per such player.

    No two places are farther apart than half the globe, so a jump lasts less than
    19 hours. It is looked up in each hour that it touches, which makes the search
    an equi-join that also spreads a device id shared by many bracelets.
    """
    hour = lambda c: floor_div(F.col(c), _HOUR_MS)
    by_hour = jumps(deduplicated).withColumn("hour", F.explode(F.sequence(hour("jump_start"), hour("jump_end"))))
    found = fighters(combats).withColumn("hour", hour("ts")).join(by_hour, ["device_id", "hour"])
    return found.where("jump_start <= ts AND ts < jump_end").select(
        "ts", "device_a", "device_b", "device_id", "won", "jump_start", "jump_end", "jump_m"
    )
