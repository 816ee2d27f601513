"""Named queries over a folder of exported tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns a lazy DataFrame. They run over the
whole tables; the curated (silver) inputs are derived here with the same
operators the lake jobs use, so a query's answer equals what the lake would
serve after a refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraylake import schemas
from fraylake.functions.messages import encode_message
from fraylake.operators import combat, curate, latency, marts, players, proximity, sketches, steps
from fraylake.session import use_utc
from fraylake.sources.tables import read_table

ENVELOPES = "position_envelopes"


def _envelopes(spark: SparkSession, d: str) -> DataFrame:
    return read_table(use_utc(spark), d, ENVELOPES)


def _alerts(spark: SparkSession, d: str) -> DataFrame:
    return read_table(use_utc(spark), d, "alerts").select(*schemas.columns(schemas.ALERT_ROW))


def _combat_rows(spark: SparkSession, d: str) -> DataFrame:
    return read_table(use_utc(spark), d, "combat_results").select(*schemas.columns(schemas.COMBAT_ROW))


def _bronze(spark: SparkSession, d: str, name: str) -> DataFrame:
    schema = schemas.BRONZE_ALERT if name == "bronze_alerts" else schemas.BRONZE_COMBAT
    return read_table(use_utc(spark), d, name).select(*schemas.columns(schema))


def silver_positions(spark: SparkSession, d: str) -> DataFrame:
    """Curated positions: parsed, validated, deduplicated, dated."""
    return curate.silver_positions_from_envelopes(_envelopes(spark, d))


def silver_alerts(spark: SparkSession, d: str) -> DataFrame:
    """Curated alerts from the bronze archive."""
    return curate.curate_events(_bronze(spark, d, "bronze_alerts"))


def silver_combats(spark: SparkSession, d: str) -> DataFrame:
    """Curated combats from the bronze archive."""
    return curate.curate_events(_bronze(spark, d, "bronze_combats"))


# -- curation steps ---------------------------------------------------------

def bronze_envelope(spark: SparkSession, d: str) -> DataFrame:
    """Broker records as bronze rows: text key and value, broker time and its date."""
    return curate.bronze_envelope(_envelopes(spark, d))


def parse_positions(spark: SparkSession, d: str) -> DataFrame:
    """Every broker record with its six parsed position fields (nulls where nothing parses)."""
    return curate.parse_positions(_envelopes(spark, d))


def valid_positions(spark: SparkSession, d: str) -> DataFrame:
    """Parsed records that carry a device id and a timestamp; repeats kept."""
    return curate.positions_from_envelopes(_envelopes(spark, d))


def rejected_positions(spark: SparkSession, d: str) -> DataFrame:
    """Records curation drops, with the reason: unparsed, no_device or no_ts."""
    return curate.rejected_positions(_envelopes(spark, d))


def dedup_positions(spark: SparkSession, d: str) -> DataFrame:
    """Valid positions, one per (deviceId, ts), the earliest broker record winning."""
    return curate.dedup_positions(valid_positions(spark, d))


def dedup_alerts(spark: SparkSession, d: str) -> DataFrame:
    """Live alerts, one per (ts, device_a, device_b), the lowest id winning."""
    return curate.dedup_events(_alerts(spark, d))


def dedup_combats(spark: SparkSession, d: str) -> DataFrame:
    """Live combats, one per (ts, device_a, device_b), the lowest id winning."""
    return curate.dedup_events(_combat_rows(spark, d))


def event_time(spark: SparkSession, d: str) -> DataFrame:
    """Live alerts with their event timestamp and UTC event date."""
    return curate.with_event_time(_alerts(spark, d))


def calendar_features(spark: SparkSession, d: str) -> DataFrame:
    """Curated positions with hour of day, day of week and weekend flag."""
    return curate.with_calendar(silver_positions(spark, d))


# -- marts and reports ------------------------------------------------------

def positions_per_faction_day(spark: SparkSession, d: str) -> DataFrame:
    """Curated positions per event date and faction."""
    return marts.positions_per_faction_day(silver_positions(spark, d))


def activity_per_hour(spark: SparkSession, d: str) -> DataFrame:
    """Exact distinct devices per hour of day, over all dates."""
    return marts.activity_per_hour(silver_positions(spark, d))


def volume_by_day_type(spark: SparkSession, d: str) -> DataFrame:
    """Curated positions on weekdays and on weekends."""
    return marts.volume_by_day_type(silver_positions(spark, d))


def faction_ranking(spark: SparkSession, d: str) -> DataFrame:
    """Wins per faction over curated combats, most wins first."""
    return marts.faction_ranking(silver_combats(spark, d))


def combat_history(spark: SparkSession, d: str) -> DataFrame:
    """Curated combats per event date."""
    return marts.combat_history(silver_combats(spark, d))


def faction_totals(spark: SparkSession, d: str) -> DataFrame:
    """Total positions per faction, most active first."""
    return marts.faction_totals(positions_per_faction_day(spark, d))


def alerts_by_day_type(spark: SparkSession, d: str) -> DataFrame:
    """Curated alerts on weekdays and on weekends."""
    return marts.alerts_by_day_type(silver_alerts(spark, d))


def busiest_alert_hours(spark: SparkSession, d: str, k: int = 5) -> DataFrame:
    """The ``k`` hours of day with most curated alerts."""
    return marts.busiest_alert_hours(silver_alerts(spark, d), k)


def top_winning_factions(spark: SparkSession, d: str, k: int = 20) -> DataFrame:
    """The first ``k`` rows of the win ranking."""
    return marts.top_winning_factions(faction_ranking(spark, d), k)


def serving_json(spark: SparkSession, d: str) -> DataFrame:
    """The dashboard document. The three position arrays derive from the same
    curated positions; their deduplication shuffle is computed once and
    reused by all three (exchange reuse)."""
    silver = silver_positions(spark, d)
    return marts.serving_document(
        marts.faction_totals(marts.positions_per_faction_day(silver)),
        marts.activity_per_hour(silver),
        marts.volume_by_day_type(silver),
        faction_ranking(spark, d),
    )


def approx_activity_per_hour(spark: SparkSession, d: str) -> DataFrame:
    """Approximate distinct devices per hour of day (mergeable sketches)."""
    return sketches.approx_activity_per_hour(silver_positions(spark, d))


def approx_daily_active_devices(spark: SparkSession, d: str) -> DataFrame:
    """Approximate distinct devices per date and faction, small groups exact."""
    return sketches.approx_daily_active_devices(silver_positions(spark, d))


# -- detection and combats --------------------------------------------------

def proximity_alerts(spark: SparkSession, d: str) -> DataFrame:
    """Opposing-faction pairs under 50 m within 15-second batches of event time."""
    return proximity.proximity_alerts(silver_positions(spark, d))


def faction_wins_from_positions(spark: SparkSession, d: str) -> DataFrame:
    """Which faction wins the most fights, straight from raw position records:
    curate, detect (50 m, 15 s batches), resolve, count each fight once."""
    alerts = proximity.proximity_alerts(silver_positions(spark, d))
    return combat.wins_by_faction(combat.resolve_combats(alerts))


def resolve_combats(spark: SparkSession, d: str) -> DataFrame:
    """Each live alert resolved into a combat by the parity of its timestamp."""
    return combat.resolve_combats(_alerts(spark, d))


def unresolved_alerts(spark: SparkSession, d: str) -> DataFrame:
    """Live alerts that no live combat resolves yet."""
    return combat.unresolved_alerts(_alerts(spark, d), _combat_rows(spark, d))


def incremental_scan(spark: SparkSession, d: str, last_id: int = 0) -> DataFrame:
    """Live alerts above a cursor, with the next cursor on each row."""
    return combat.incremental_scan(_alerts(spark, d), last_id)


def haversine_distance(spark: SparkSession, d: str) -> DataFrame:
    """Each curated position's great-circle step from the device's previous one."""
    return steps.device_steps(silver_positions(spark, d))


def encode_positions(spark: SparkSession, d: str) -> DataFrame:
    """Curated positions as keyed JSON messages (key = deviceId)."""
    return silver_positions(spark, d).select(F.col("deviceId").alias("key"), encode_message().alias("value"))


# -- operational health -----------------------------------------------------

def late_positions_by_date(spark: SparkSession, d: str) -> DataFrame:
    """Per broker date, valid records and how many arrived late or early."""
    bronze = curate.bronze_envelope(_envelopes(spark, d))
    parsed = curate.parse_positions(bronze, keep=("partition", "offset", "kafka_ts"))
    return latency.late_positions_by_date(curate.valid_positions(parsed))


def alert_latency_by_day(spark: SparkSession, d: str) -> DataFrame:
    """Per event date, alert delivery latency against the 15 s requirement."""
    return latency.alert_latency_by_day(_alerts(spark, d), _bronze(spark, d, "bronze_alerts"))


# -- further analyses -------------------------------------------------------

def faction_head_to_head(spark: SparkSession, d: str) -> DataFrame:
    """Which faction beats which: wins per (winner, loser) over curated combats."""
    return marts.faction_head_to_head(silver_combats(spark, d))


def device_daily_distance(spark: SparkSession, d: str) -> DataFrame:
    """Steps and metres travelled per device and event date."""
    return steps.device_daily_distance(silver_positions(spark, d))


def hot_zones_by_day(spark: SparkSession, d: str) -> DataFrame:
    """Alerts and distinct device pairs per event date and 0.01-degree cell."""
    return marts.hot_zones_by_day(silver_alerts(spark, d))


def faction_presence_by_zone(spark: SparkSession, d: str) -> DataFrame:
    """Devices and positions per event date, 0.01-degree cell and faction."""
    return marts.faction_presence_by_zone(silver_positions(spark, d))


def device_sessions(spark: SparkSession, d: str) -> DataFrame:
    """Play sessions per device (a gap over five minutes starts a new one)."""
    return steps.device_sessions(silver_positions(spark, d))


# -- players ----------------------------------------------------------------

def _dated_positions(spark: SparkSession, d: str) -> DataFrame:
    """Valid positions with the time at which their record reached the broker."""
    return curate.valid_positions(curate.parse_positions(_envelopes(spark, d), keep=("partition", "offset", "timestamp")))


def _all_combats(spark: SparkSession, d: str) -> DataFrame:
    """Curated combats, archived and live."""
    columns = schemas.columns(schemas.COMBAT_ROW)
    return curate.dedup_events(_bronze(spark, d, "bronze_combats").select(*columns).union(_combat_rows(spark, d)))


def player_profiles(spark: SparkSession, d: str) -> DataFrame:
    """Faction, time in the game, fights and wins of every device."""
    return players.profiles(_dated_positions(spark, d), _all_combats(spark, d))


def player_retention_by_week(spark: SparkSession, d: str) -> DataFrame:
    """How many of the players who joined in a week play in each later week."""
    return players.retention_by_week(_dated_positions(spark, d))


def player_encounters(spark: SparkSession, d: str) -> DataFrame:
    """The alerts of two players who stay close, joined into encounters."""
    alerts = _bronze(spark, d, "bronze_alerts").select(*schemas.columns(schemas.ALERT_ROW)).union(_alerts(spark, d))
    return players.encounters(curate.dedup_events(alerts))


def missed_encounters(spark: SparkSession, d: str) -> DataFrame:
    """Opposing players who met, but never within one batch of the detector."""
    return players.missed_encounters(silver_positions(spark, d))


def suspect_fights(spark: SparkSession, d: str) -> DataFrame:
    """Fights during which a player's bracelet jumped farther than anyone can travel."""
    return players.suspect_fights(curate.dedup_positions(_dated_positions(spark, d)), _all_combats(spark, d))
