"""Reference SQL (DuckDB dialect) stating what the catalog queries return.

Each constant is a standalone query over views named after the input tables
(position_envelopes, alerts, combat_results, bronze_alerts, bronze_combats).
The tests run them with DuckDB on the same Parquet files and compare results
with the Spark queries. Event times are UTC; epoch milliseconds are converted
through microseconds so that no rounding can flip a timestamp's parity.
"""

# Parsing, validation, deduplication and dating of position records.
_CURATED_POSITIONS_CTE = """
env AS (
  SELECT partition, "offset", key, value, "timestamp" AS kafka_ts,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS v
  FROM position_envelopes
),
js AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v::JSON) = 'OBJECT' THEN v::JSON END AS j FROM env
),
parsed AS (
  SELECT partition, "offset", key, v AS value, kafka_ts,
    CASE WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.ts') AS BIGINT) END AS ts,
    CASE json_type(j, '$.deviceId') WHEN 'VARCHAR' THEN json_extract_string(j, '$.deviceId')
         WHEN 'BIGINT' THEN json_extract(j, '$.deviceId')::VARCHAR WHEN 'UBIGINT' THEN json_extract(j, '$.deviceId')::VARCHAR
         WHEN 'DOUBLE' THEN json_extract(j, '$.deviceId')::DOUBLE::VARCHAR END AS deviceId,
    CASE WHEN json_type(j, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, '$.latitude')::DOUBLE END AS latitude,
    CASE WHEN json_type(j, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, '$.longitude')::DOUBLE END AS longitude,
    CASE json_type(j, '$.faction') WHEN 'VARCHAR' THEN json_extract_string(j, '$.faction')
         WHEN 'BIGINT' THEN json_extract(j, '$.faction')::VARCHAR WHEN 'UBIGINT' THEN json_extract(j, '$.faction')::VARCHAR
         WHEN 'DOUBLE' THEN json_extract(j, '$.faction')::DOUBLE::VARCHAR END AS faction,
    CASE json_type(j, '$.status') WHEN 'VARCHAR' THEN json_extract_string(j, '$.status')
         WHEN 'BIGINT' THEN json_extract(j, '$.status')::VARCHAR WHEN 'UBIGINT' THEN json_extract(j, '$.status')::VARCHAR
         WHEN 'DOUBLE' THEN json_extract(j, '$.status')::DOUBLE::VARCHAR END AS status
  FROM js
),
valid AS (SELECT * FROM parsed WHERE deviceId IS NOT NULL AND ts IS NOT NULL),
deduped AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY deviceId, ts ORDER BY partition, "offset") = 1
),
silver AS (
  SELECT ts, make_timestamp(ts * 1000) AS event_time, CAST(make_timestamp(ts * 1000) AS DATE) AS date,
         deviceId, NULLIF(faction, '') AS faction, status, latitude, longitude
  FROM deduped
)"""

_SILVER_ALERTS_CTE = """
silver_alerts AS (
  SELECT *, make_timestamp(ts * 1000) AS event_time, CAST(make_timestamp(ts * 1000) AS DATE) AS date
  FROM bronze_alerts
  QUALIFY row_number() OVER (PARTITION BY ts, device_a, device_b ORDER BY id) = 1
)"""

_SILVER_COMBATS_CTE = """
silver_combats AS (
  SELECT *, make_timestamp(ts * 1000) AS event_time, CAST(make_timestamp(ts * 1000) AS DATE) AS date
  FROM bronze_combats
  QUALIFY row_number() OVER (PARTITION BY ts, device_a, device_b ORDER BY id) = 1
)"""

PARSED_POSITIONS_SQL = f"""WITH {_CURATED_POSITIONS_CTE}
SELECT partition, "offset", ts, deviceId, latitude, longitude, faction, status FROM parsed"""

VALID_POSITIONS_SQL = f"""WITH {_CURATED_POSITIONS_CTE}
SELECT partition, "offset", ts, deviceId, latitude, longitude, faction, status FROM valid"""

DEDUPLICATED_POSITIONS_SQL = f"""WITH {_CURATED_POSITIONS_CTE}
SELECT partition, "offset", ts, deviceId, latitude, longitude, faction, status FROM deduped"""

CURATED_POSITIONS_SQL = f"""WITH {_CURATED_POSITIONS_CTE}
SELECT * FROM silver"""

REJECTED_POSITIONS_SQL = f"""WITH {_CURATED_POSITIONS_CTE}
SELECT partition, "offset", decode(key) AS key, value, kafka_ts,
       CASE WHEN ts IS NULL AND deviceId IS NULL AND latitude IS NULL AND longitude IS NULL
                 AND faction IS NULL AND status IS NULL THEN 'unparsed'
            WHEN deviceId IS NULL THEN 'no_device' ELSE 'no_ts' END AS reason
FROM parsed WHERE deviceId IS NULL OR ts IS NULL"""

BRONZE_ENVELOPES_SQL = """
SELECT decode(key) AS key, decode(value) AS value, topic, partition, "offset",
       "timestamp" AS kafka_ts, CAST(timezone('UTC', "timestamp") AS DATE) AS ingest_date
FROM position_envelopes"""

POSITIONS_PER_FACTION_DAY_SQL = f"""WITH {_CURATED_POSITIONS_CTE}
SELECT date, faction, count(*) AS nb_positions FROM silver GROUP BY ALL"""

ACTIVITY_PER_HOUR_SQL = f"""WITH {_CURATED_POSITIONS_CTE}
SELECT CAST(hour(event_time) AS INTEGER) AS hour, count(DISTINCT deviceId) AS active_devices
FROM silver GROUP BY 1 ORDER BY 1"""

VOLUME_BY_DAY_TYPE_SQL = f"""WITH {_CURATED_POSITIONS_CTE}
SELECT dayofweek(event_time) IN (0, 6) AS is_weekend, count(*) AS nb_positions
FROM silver GROUP BY 1 ORDER BY 1"""

FACTION_TOTALS_SQL = f"""WITH {_CURATED_POSITIONS_CTE}
SELECT faction, count(*) AS total_positions FROM silver GROUP BY 1
ORDER BY total_positions DESC, faction ASC NULLS LAST"""

CALENDAR_FEATURES_SQL = f"""WITH {_CURATED_POSITIONS_CTE}
SELECT *, CAST(hour(event_time) AS INTEGER) AS hour, CAST(dayofweek(event_time) + 1 AS INTEGER) AS dow,
       dayofweek(event_time) IN (0, 6) AS is_weekend
FROM silver"""

LATE_POSITIONS_BY_DATE_SQL = f"""WITH {_CURATED_POSITIONS_CTE}
SELECT CAST(timezone('UTC', kafka_ts) AS DATE) AS ingest_date, count(*) AS n_rows,
       count(*) FILTER (WHERE CAST(make_timestamp(ts * 1000) AS DATE) < CAST(timezone('UTC', kafka_ts) AS DATE)) AS n_late,
       count(*) FILTER (WHERE CAST(make_timestamp(ts * 1000) AS DATE) > CAST(timezone('UTC', kafka_ts) AS DATE)) AS n_early
FROM valid GROUP BY 1"""

ENCODED_POSITIONS_KEYS_SQL = f"""WITH {_CURATED_POSITIONS_CTE}
SELECT deviceId AS key FROM silver"""

# Great-circle steps between consecutive positions of a device.
DEVICE_STEPS_SQL = f"""WITH {_CURATED_POSITIONS_CTE},
steps AS (
  SELECT deviceId, ts, latitude, longitude,
         lag(ts) OVER w AS prev_ts, lag(latitude) OVER w AS prev_lat, lag(longitude) OVER w AS prev_lon
  FROM silver WINDOW w AS (PARTITION BY deviceId ORDER BY ts)
)
SELECT deviceId, ts, prev_ts,
  2 * 6371000.0 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)) AS step_m
FROM (
  SELECT *, pow(sin(radians(latitude - prev_lat) / 2), 2)
            + cos(radians(prev_lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - prev_lon) / 2), 2) AS h
  FROM steps WHERE prev_ts IS NOT NULL
)"""

# All opposing-faction pairs under 50 m within 15-second batches of event time.
PROXIMITY_ALERTS_SQL = f"""WITH {_CURATED_POSITIONS_CTE},
p AS (
  SELECT ts // 15000 AS batch_id, * FROM silver
  WHERE faction IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
),
pairs AS (
  SELECT a.batch_id, greatest(a.ts, b.ts) AS ts, a.deviceId AS device_a, b.deviceId AS device_b,
         a.faction AS faction_a, b.faction AS faction_b,
         (a.latitude + b.latitude) / 2 AS latitude, (a.longitude + b.longitude) / 2 AS longitude,
         2 * 6371000.0 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)) AS distance_m
  FROM p a JOIN p b ON a.batch_id = b.batch_id AND a.deviceId < b.deviceId AND a.faction <> b.faction,
  LATERAL (SELECT pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2) AS h)
)
SELECT * FROM pairs WHERE distance_m < 50"""

FACTION_WINS_FROM_POSITIONS_SQL = PROXIMITY_ALERTS_SQL.replace(
    "SELECT * FROM pairs WHERE distance_m < 50",
    """, fights AS (
  SELECT ts, device_a, device_b, min(CASE WHEN ts % 2 = 0 THEN faction_a ELSE faction_b END) AS winner_faction
  FROM pairs WHERE distance_m < 50 GROUP BY ALL
)
SELECT winner_faction, count(*) AS nb_wins FROM fights GROUP BY 1 ORDER BY nb_wins DESC, winner_faction""",
)

DEDUPLICATED_ALERTS_SQL = """
SELECT * FROM alerts QUALIFY row_number() OVER (PARTITION BY ts, device_a, device_b ORDER BY id) = 1"""

DEDUPLICATED_COMBATS_SQL = """
SELECT * FROM combat_results QUALIFY row_number() OVER (PARTITION BY ts, device_a, device_b ORDER BY id) = 1"""

ALERTS_WITH_EVENT_TIME_SQL = """
SELECT *, make_timestamp(ts * 1000) AS event_time, CAST(make_timestamp(ts * 1000) AS DATE) AS date FROM alerts"""

RESOLVED_COMBATS_SQL = """
SELECT ts, device_a, device_b,
       CASE WHEN ts % 2 = 0 THEN faction_a ELSE faction_b END AS winner_faction,
       CASE WHEN ts % 2 = 0 THEN faction_b ELSE faction_a END AS loser_faction,
       latitude, longitude
FROM alerts"""

UNRESOLVED_ALERTS_SQL = """
SELECT * FROM alerts a WHERE NOT EXISTS (
  SELECT 1 FROM combat_results c WHERE c.ts = a.ts AND c.device_a = a.device_a AND c.device_b = a.device_b)"""

ALERTS_AFTER_CURSOR_ZERO_SQL = """
SELECT *, max(id) OVER () AS next_id FROM alerts WHERE id > 0"""

FACTION_RANKING_SQL = f"""WITH {_SILVER_COMBATS_CTE}
SELECT winner_faction, count(*) AS nb_wins FROM silver_combats GROUP BY 1 ORDER BY nb_wins DESC, winner_faction"""

TOP_WINNING_FACTIONS_SQL = FACTION_RANKING_SQL + "\nLIMIT 20"

COMBAT_HISTORY_SQL = f"""WITH {_SILVER_COMBATS_CTE}
SELECT date, count(*) AS nb_combats FROM silver_combats GROUP BY 1 ORDER BY 1"""

ALERTS_BY_DAY_TYPE_SQL = f"""WITH {_SILVER_ALERTS_CTE}
SELECT dayofweek(event_time) IN (0, 6) AS is_weekend, count(*) AS nb_alerts FROM silver_alerts GROUP BY 1 ORDER BY 1"""

BUSIEST_ALERT_HOURS_SQL = f"""WITH {_SILVER_ALERTS_CTE}
SELECT CAST(hour(event_time) AS INTEGER) AS hour, count(*) AS nb_alerts FROM silver_alerts
GROUP BY 1 ORDER BY nb_alerts DESC, hour LIMIT 5"""

ALERT_LATENCY_BY_DAY_SQL = """
WITH a AS (
  SELECT DISTINCT ON (id) id, ts, created_at FROM (
    SELECT id, ts, created_at FROM alerts UNION ALL SELECT id, ts, created_at FROM bronze_alerts)
),
l AS (
  SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS date,
         (epoch_us(created_at) - ts * 1000) / 1e6 AS latency_s FROM a
)
SELECT date, count(*) AS n_alerts, count(*) FILTER (WHERE latency_s > 15) AS n_over_15s,
       max(latency_s) AS max_latency_s, avg(latency_s) AS mean_latency_s
FROM l GROUP BY 1"""

STAGE_ROW_COUNTS_SQL = f"""WITH {_CURATED_POSITIONS_CTE}, {_SILVER_ALERTS_CTE}, {_SILVER_COMBATS_CTE}
SELECT 'envelopes' AS dataset, count(*) AS n_rows FROM position_envelopes
UNION ALL SELECT 'valid_positions', count(*) FROM valid
UNION ALL SELECT 'silver_positions', count(*) FROM silver
UNION ALL SELECT 'bronze_alerts', count(*) FROM bronze_alerts
UNION ALL SELECT 'silver_alerts', count(*) FROM silver_alerts
UNION ALL SELECT 'bronze_combats', count(*) FROM bronze_combats
UNION ALL SELECT 'silver_combats', count(*) FROM silver_combats
UNION ALL SELECT 'alerts', count(*) FROM alerts
UNION ALL SELECT 'combat_results', count(*) FROM combat_results"""

SILVER_ALERTS_SQL = f"WITH {_SILVER_ALERTS_CTE}\nSELECT * FROM silver_alerts"
SILVER_COMBATS_SQL = f"WITH {_SILVER_COMBATS_CTE}\nSELECT * FROM silver_combats"

# Query name -> the SQL stating its result.
BY_QUERY = {
    "parse_positions": PARSED_POSITIONS_SQL,
    "valid_positions": VALID_POSITIONS_SQL,
    "dedup_positions": DEDUPLICATED_POSITIONS_SQL,
    "rejected_positions": REJECTED_POSITIONS_SQL,
    "bronze_envelope": BRONZE_ENVELOPES_SQL,
    "positions_per_faction_day": POSITIONS_PER_FACTION_DAY_SQL,
    "activity_per_hour": ACTIVITY_PER_HOUR_SQL,
    "volume_by_day_type": VOLUME_BY_DAY_TYPE_SQL,
    "faction_totals": FACTION_TOTALS_SQL,
    "calendar_features": CALENDAR_FEATURES_SQL,
    "late_positions_by_date": LATE_POSITIONS_BY_DATE_SQL,
    "haversine_distance": DEVICE_STEPS_SQL,
    "proximity_alerts": PROXIMITY_ALERTS_SQL,
    "faction_wins_from_positions": FACTION_WINS_FROM_POSITIONS_SQL,
    "dedup_alerts": DEDUPLICATED_ALERTS_SQL,
    "dedup_combats": DEDUPLICATED_COMBATS_SQL,
    "event_time": ALERTS_WITH_EVENT_TIME_SQL,
    "resolve_combats": RESOLVED_COMBATS_SQL,
    "unresolved_alerts": UNRESOLVED_ALERTS_SQL,
    "incremental_scan": ALERTS_AFTER_CURSOR_ZERO_SQL,
    "faction_ranking": FACTION_RANKING_SQL,
    "top_winning_factions": TOP_WINNING_FACTIONS_SQL,
    "combat_history": COMBAT_HISTORY_SQL,
    "alerts_by_day_type": ALERTS_BY_DAY_TYPE_SQL,
    "busiest_alert_hours": BUSIEST_ALERT_HOURS_SQL,
    "alert_latency_by_day": ALERT_LATENCY_BY_DAY_SQL,
    "stage_row_counts": STAGE_ROW_COUNTS_SQL,
}

# -- lake, stream and database queries --------------------------------------

BRONZE_ALERTS_SQL = "SELECT * FROM bronze_alerts"

BRONZE_ALERTS_AFTER_APPEND_SQL = """
SELECT * FROM bronze_alerts
UNION ALL
SELECT *, CAST(make_timestamp(ts * 1000) AS DATE) AS ingest_date FROM alerts"""

ALERTS_TABLE_SQL = "SELECT * FROM alerts"

ENVELOPES_SQL = "SELECT * FROM position_envelopes"

_SILVER_ALERTS_AFTER_UPSERT_CTE = """
silver_alerts AS (
  SELECT *, make_timestamp(ts * 1000) AS event_time, CAST(make_timestamp(ts * 1000) AS DATE) AS date
  FROM (SELECT * FROM bronze_alerts
        UNION ALL SELECT *, CAST(make_timestamp(ts * 1000) AS DATE) AS ingest_date FROM alerts)
  QUALIFY row_number() OVER (PARTITION BY ts, device_a, device_b ORDER BY id) = 1
)"""

_SILVER_COMBATS_AFTER_UPSERT_CTE = """
silver_combats AS (
  SELECT *, make_timestamp(ts * 1000) AS event_time, CAST(make_timestamp(ts * 1000) AS DATE) AS date
  FROM (SELECT * FROM bronze_combats
        UNION ALL SELECT *, CAST(make_timestamp(ts * 1000) AS DATE) AS ingest_date FROM combat_results)
  QUALIFY row_number() OVER (PARTITION BY ts, device_a, device_b ORDER BY id) = 1
)"""

SILVER_ALERTS_AFTER_UPSERT_SQL = f"WITH {_SILVER_ALERTS_AFTER_UPSERT_CTE}\nSELECT * FROM silver_alerts"
SILVER_COMBATS_AFTER_UPSERT_SQL = f"WITH {_SILVER_COMBATS_AFTER_UPSERT_CTE}\nSELECT * FROM silver_combats"

ARCHIVED_SNAPSHOTS_SQL = """
SELECT 'alerts' AS dataset, count(*) AS n_rows, max(id) AS max_id FROM alerts
UNION ALL SELECT 'combats', count(*), max(id) FROM combat_results"""

PURGED_TABLES_SQL = """
SELECT 'alerts' AS table_name, count(*) AS rows_before, 0::BIGINT AS rows_after, 10 AS n_columns FROM alerts
UNION ALL SELECT 'combat_results', count(*), 0::BIGINT, 9 FROM combat_results"""

GOLD_TABLE_TOTALS_SQL = f"""WITH {_CURATED_POSITIONS_CTE}, {_SILVER_COMBATS_CTE},
hours AS (SELECT hour(event_time) AS hour, count(DISTINCT deviceId) AS n FROM silver GROUP BY 1)
SELECT 'positions_per_faction_day' AS gold_table,
       (SELECT count(*) FROM (SELECT DISTINCT date, faction FROM silver)) AS n_rows, (SELECT count(*) FROM silver) AS total
UNION ALL SELECT 'activity_per_hour', (SELECT count(*) FROM hours), (SELECT coalesce(sum(n), 0)::BIGINT FROM hours)
UNION ALL SELECT 'volume_by_day_type', (SELECT count(DISTINCT dayofweek(event_time) IN (0, 6)) FROM silver), (SELECT count(*) FROM silver)
UNION ALL SELECT 'faction_ranking', (SELECT count(DISTINCT winner_faction) FROM silver_combats), (SELECT count(*) FROM silver_combats)
UNION ALL SELECT 'combat_history', (SELECT count(DISTINCT date) FROM silver_combats), (SELECT count(*) FROM silver_combats)"""

LAKE_REFRESH_COUNTS_SQL = f"""WITH {_CURATED_POSITIONS_CTE}, {_SILVER_ALERTS_AFTER_UPSERT_CTE}, {_SILVER_COMBATS_AFTER_UPSERT_CTE}
SELECT 'bronze_alerts' AS dataset, (SELECT count(*) FROM bronze_alerts) + (SELECT count(*) FROM alerts) AS n_rows
UNION ALL SELECT 'bronze_combats', (SELECT count(*) FROM bronze_combats) + (SELECT count(*) FROM combat_results)
UNION ALL SELECT 'silver_positions', count(*) FROM silver
UNION ALL SELECT 'silver_alerts', count(*) FROM silver_alerts
UNION ALL SELECT 'silver_combats', count(*) FROM silver_combats
UNION ALL SELECT 'positions_per_faction_day', count(*) FROM (SELECT DISTINCT date, faction FROM silver)
UNION ALL SELECT 'activity_per_hour', count(DISTINCT hour(event_time)) FROM silver
UNION ALL SELECT 'volume_by_day_type', count(DISTINCT dayofweek(event_time) IN (0, 6)) FROM silver
UNION ALL SELECT 'faction_ranking', count(DISTINCT winner_faction) FROM silver_combats
UNION ALL SELECT 'combat_history', count(DISTINCT date) FROM silver_combats
UNION ALL SELECT 'alerts', 0
UNION ALL SELECT 'combat_results', 0"""

LAKE_REPORT_ANSWERS_SQL = f"""WITH {_CURATED_POSITIONS_CTE}, {_SILVER_ALERTS_CTE}, {_SILVER_COMBATS_CTE},
q1 AS (SELECT CASE WHEN dayofweek(event_time) IN (0, 6) THEN 'true' ELSE 'false' END AS label, count(*) AS n FROM silver_alerts GROUP BY 1),
q2 AS (SELECT faction AS label, count(*) AS n FROM silver GROUP BY 1),
q3 AS (SELECT hour(event_time) AS hour, count(*) AS n FROM silver_alerts GROUP BY 1 ORDER BY n DESC, hour LIMIT 5),
q4 AS (SELECT winner_faction AS label, count(*) AS n FROM silver_combats GROUP BY 1 ORDER BY n DESC, label LIMIT 20)
SELECT 'Q1' AS question, CAST(row_number() OVER (ORDER BY label) AS INTEGER) AS position, label, n FROM q1
UNION ALL SELECT 'Q2', CAST(row_number() OVER (ORDER BY n DESC, label ASC NULLS LAST) AS INTEGER), label, n FROM q2
UNION ALL SELECT 'Q3', CAST(row_number() OVER (ORDER BY n DESC, CAST(hour AS VARCHAR)) AS INTEGER), CAST(hour AS VARCHAR), n FROM q3
UNION ALL SELECT 'Q4', CAST(row_number() OVER (ORDER BY n DESC, label ASC NULLS LAST) AS INTEGER), label, n FROM q4"""

# Alerts on the live stream: parsed records (not validated), paired within
# the 15-second interval of their broker time.
STREAM_PROXIMITY_ALERTS_SQL = f"""WITH {_CURATED_POSITIONS_CTE},
p AS (
  SELECT (epoch_us(kafka_ts) // 1000) // 15000 AS batch_id, * FROM parsed
  WHERE deviceId IS NOT NULL AND faction IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
),
pairs AS (
  SELECT make_timestamp(a.batch_id * 15000 * 1000) AS batch_start, greatest(a.ts, b.ts) AS ts,
         a.deviceId AS device_a, b.deviceId AS device_b, a.faction AS faction_a, b.faction AS faction_b,
         (a.latitude + b.latitude) / 2 AS latitude, (a.longitude + b.longitude) / 2 AS longitude,
         2 * 6371000.0 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)) AS distance_m
  FROM p a JOIN p b ON a.batch_id = b.batch_id AND a.deviceId < b.deviceId AND a.faction <> b.faction,
  LATERAL (SELECT pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2) AS h)
)
SELECT * FROM pairs WHERE distance_m < 50 AND ts IS NOT NULL"""

BY_QUERY.update(
    {
        "silver_positions": CURATED_POSITIONS_SQL,
        "parquet_scan": CURATED_POSITIONS_SQL,
        "silver_positions_merge": CURATED_POSITIONS_SQL,
        "silver_alerts": SILVER_ALERTS_SQL,
        "parquet_partitioned_overwrite": SILVER_ALERTS_SQL,
        "silver_combats": SILVER_COMBATS_SQL,
        "optional_scan": SILVER_COMBATS_SQL,
        "silver_alerts_merge": SILVER_ALERTS_AFTER_UPSERT_SQL,
        "silver_combats_merge": SILVER_COMBATS_AFTER_UPSERT_SQL,
        "avro_scan": BRONZE_ALERTS_SQL,
        "parquet_overwrite": FACTION_RANKING_SQL,
        "gold_refresh": GOLD_TABLE_TOTALS_SQL,
        "lake_reports": LAKE_REPORT_ANSWERS_SQL,
    }
)

FACTION_HEAD_TO_HEAD_SQL = f"""WITH {_SILVER_COMBATS_CTE}
SELECT winner_faction, loser_faction, count(*) AS nb_wins FROM silver_combats GROUP BY 1, 2
ORDER BY nb_wins DESC, winner_faction, loser_faction"""

# Steps and metres travelled per device and event date.
DEVICE_DAILY_DISTANCE_SQL = f"""WITH {_CURATED_POSITIONS_CTE},
steps AS (
  SELECT deviceId, ts, latitude, longitude,
         lag(ts) OVER w AS prev_ts, lag(latitude) OVER w AS prev_lat, lag(longitude) OVER w AS prev_lon
  FROM silver WINDOW w AS (PARTITION BY deviceId ORDER BY ts)
),
lengths AS (
  SELECT deviceId, ts, 2 * 6371000.0 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)) AS step_m
  FROM (
    SELECT *, pow(sin(radians(latitude - prev_lat) / 2), 2)
              + cos(radians(prev_lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - prev_lon) / 2), 2) AS h
    FROM steps WHERE prev_ts IS NOT NULL
  )
)
SELECT deviceId, CAST(make_timestamp(ts * 1000) AS DATE) AS date, count(*) AS n_steps,
       coalesce(sum(step_m), 0.0) AS distance_m
FROM lengths GROUP BY 1, 2"""

BY_QUERY.update({"faction_head_to_head": FACTION_HEAD_TO_HEAD_SQL, "device_daily_distance": DEVICE_DAILY_DISTANCE_SQL})

HOT_ZONES_BY_DAY_SQL = f"""WITH {_SILVER_ALERTS_CTE}
SELECT date, CAST(floor(latitude / 0.01) AS BIGINT) AS cell_lat, CAST(floor(longitude / 0.01) AS BIGINT) AS cell_lon,
       count(*) AS nb_alerts, count(DISTINCT (device_a, device_b)) AS nb_pairs
FROM silver_alerts GROUP BY 1, 2, 3"""

BY_QUERY["hot_zones_by_day"] = HOT_ZONES_BY_DAY_SQL

FACTION_PRESENCE_BY_ZONE_SQL = f"""WITH {_CURATED_POSITIONS_CTE}
SELECT date, CAST(floor(latitude / 0.01) AS BIGINT) AS cell_lat, CAST(floor(longitude / 0.01) AS BIGINT) AS cell_lon,
       faction, count(DISTINCT deviceId) AS nb_devices, count(*) AS nb_positions
FROM silver WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2, 3, 4"""

BY_QUERY["faction_presence_by_zone"] = FACTION_PRESENCE_BY_ZONE_SQL

# Play sessions: a gap of more than five minutes starts a new session.
DEVICE_SESSIONS_SQL = f"""WITH {_CURATED_POSITIONS_CTE},
steps AS (
  SELECT deviceId, ts, latitude, longitude,
         lag(ts) OVER w AS prev_ts, lag(latitude) OVER w AS prev_lat, lag(longitude) OVER w AS prev_lon
  FROM silver WINDOW w AS (PARTITION BY deviceId ORDER BY ts)
),
flagged AS (
  SELECT deviceId, ts, prev_ts IS NULL OR ts - prev_ts > 300000 AS starts,
         2 * 6371000.0 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)) AS step_m
  FROM (
    SELECT *, pow(sin(radians(latitude - prev_lat) / 2), 2)
              + cos(radians(prev_lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - prev_lon) / 2), 2) AS h
    FROM steps
  )
),
located AS (
  SELECT *, max(CASE WHEN starts THEN ts END) OVER (PARTITION BY deviceId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session_start
  FROM flagged
)
SELECT deviceId, session_start, max(ts) AS session_end, count(*) AS n_positions,
       coalesce(sum(CASE WHEN NOT starts THEN step_m END), 0.0) AS distance_m
FROM located GROUP BY 1, 2"""

BY_QUERY["device_sessions"] = DEVICE_SESSIONS_SQL
