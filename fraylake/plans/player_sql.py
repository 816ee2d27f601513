"""Reference SQL (DuckDB dialect) of the queries about players."""

from fraylake.plans.reference_sql import _CURATED_POSITIONS_CTE

_ALL_COMBATS_CTE = """
combats AS (
  SELECT * FROM (
    SELECT id, ts, device_a, device_b FROM bronze_combats UNION ALL SELECT id, ts, device_a, device_b FROM combat_results
  ) QUALIFY row_number() OVER (PARTITION BY ts, device_a, device_b ORDER BY id) = 1
),
fighters AS (
  SELECT ts, device_a, device_b, device_a AS device_id, ts % 2 = 0 AS won FROM combats
  UNION ALL SELECT ts, device_a, device_b, device_b, ts % 2 <> 0 FROM combats
)"""

PLAYER_PROFILES_SQL = f"""WITH {_CURATED_POSITIONS_CTE}, {_ALL_COMBATS_CTE},
seen AS (
  SELECT deviceId AS device_id, min(kafka_ts) AS first_seen, max(kafka_ts) AS last_seen,
         count(DISTINCT CAST(timezone('UTC', kafka_ts) AS DATE)) AS active_days
  FROM valid GROUP BY 1
),
latest AS (
  SELECT deviceId AS device_id, faction FROM valid WHERE faction <> ''
  QUALIFY row_number() OVER (PARTITION BY deviceId ORDER BY kafka_ts DESC, partition DESC, "offset" DESC) = 1
),
fought AS (SELECT device_id, count(*) AS n_fights, count(*) FILTER (WHERE won) AS n_wins FROM fighters GROUP BY 1)
SELECT device_id, faction, first_seen, last_seen, coalesce(active_days, 0) AS active_days,
       coalesce(n_fights, 0) AS n_fights, coalesce(n_wins, 0) AS n_wins
FROM seen FULL JOIN fought USING (device_id) LEFT JOIN latest USING (device_id)"""

PLAYER_RETENTION_BY_WEEK_SQL = f"""WITH {_CURATED_POSITIONS_CTE},
weeks AS (SELECT DISTINCT deviceId, CAST(date_trunc('week', timezone('UTC', kafka_ts)) AS DATE) AS week FROM valid),
cohorts AS (SELECT *, min(week) OVER (PARTITION BY deviceId) AS cohort_week FROM weeks)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS n_players FROM cohorts GROUP BY 1, 2"""

PLAYER_ENCOUNTERS_SQL = """WITH curated AS (
  SELECT * FROM (SELECT * EXCLUDE (ingest_date) FROM bronze_alerts UNION ALL BY NAME SELECT * FROM alerts)
  QUALIFY row_number() OVER (PARTITION BY ts, device_a, device_b ORDER BY id) = 1
),
marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY device_a, device_b ORDER BY ts) > 30000, true) AS opens FROM curated
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY device_a, device_b ORDER BY ts) AS n FROM marked)
SELECT device_a, device_b, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_alerts, min(distance_m) AS min_distance_m,
       arg_min(CASE WHEN ts % 2 = 0 THEN faction_a ELSE faction_b END, ts) AS winner_faction
FROM numbered GROUP BY device_a, device_b, n"""

MISSED_ENCOUNTERS_SQL = f"""WITH {_CURATED_POSITIONS_CTE},
pairs AS (
  SELECT a.deviceId AS device_a, b.deviceId AS device_b, a.ts AS ts_a, b.ts AS ts_b,
         pow(sin(radians(b.latitude - a.latitude) / 2), 2)
         + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2) AS h
  FROM silver a JOIN silver b ON a.deviceId < b.deviceId AND a.faction <> b.faction AND b.ts BETWEEN a.ts - 15000 AND a.ts + 15000
  WHERE isfinite(a.latitude) AND isfinite(b.latitude) AND isfinite(a.longitude) AND isfinite(b.longitude)
)
SELECT CAST(make_timestamp(greatest(ts_a, ts_b) * 1000) AS DATE) AS date, device_a, device_b, count(*) AS n_meetings
FROM pairs WHERE 2 * 6371000.0 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)) < 50
GROUP BY 1, 2, 3 HAVING NOT bool_or(floor(ts_a / 15000) = floor(ts_b / 15000))"""

SUSPECT_FIGHTS_SQL = f"""WITH {_CURATED_POSITIONS_CTE}, {_ALL_COMBATS_CTE},
steps AS (
  SELECT deviceId AS device_id, ts AS jump_end, latitude, longitude,
         lag(ts) OVER w AS jump_start, lag(latitude) OVER w AS prev_lat, lag(longitude) OVER w AS prev_lon
  FROM deduped
  WHERE epoch_us(kafka_ts) - ts * 1000 BETWEEN 0 AND 60000000 AND latitude BETWEEN -90 AND 90
        AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
  WINDOW w AS (PARTITION BY deviceId ORDER BY ts)
),
lengths AS (
  SELECT *, 2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin(radians(latitude - prev_lat) / 2), 2)
            + cos(radians(prev_lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - prev_lon) / 2), 2)))) AS jump_m
  FROM steps WHERE jump_start IS NOT NULL
)
SELECT f.ts, device_a, device_b, f.device_id, won, jump_start, jump_end, jump_m
FROM fighters f JOIN lengths j ON f.device_id = j.device_id AND jump_start <= f.ts AND f.ts < jump_end
WHERE jump_m > 100 + 300 * (jump_end - jump_start) / 1000"""

BY_QUERY = {
    "player_profiles": PLAYER_PROFILES_SQL,
    "player_retention_by_week": PLAYER_RETENTION_BY_WEEK_SQL,
    "player_encounters": PLAYER_ENCOUNTERS_SQL,
    "missed_encounters": MISSED_ENCOUNTERS_SQL,
    "suspect_fights": SUSPECT_FIGHTS_SQL,
}
