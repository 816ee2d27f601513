"""Hand-built positions for the detection, resolution and aggregate rules."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from fraylake.operators import curate, latency, steps
from fraylake.schemas import POSITION_MESSAGE

T = 1704497400000  # Friday 2024-01-05 23:30 UTC

POSITIONS = [
    # batch, ts, deviceId, latitude, longitude, faction, status
    (0, T + 0, "dev-a", 0.0, 0.0, "RED", "ACTIVE"),
    (0, T + 1, "dev-b", 0.0, 0.0004, "BLUE", "ACTIVE"),
    (0, T + 2, "dev-c", 0.0, 0.0005, "RED", "LOW_BATTERY"),
    (0, T + 4, "dev-d", 0.0, -0.0005, "BLUE", "ACTIVE"),
    (0, T + 6, "dev-e", 0.0, 179.9999, "RED", "ACTIVE"),
    (0, T + 4, "dev-f", 0.0, -179.9999, "BLUE", "ACTIVE"),
    (0, T + 8, "dev-g", 0.0, 0.0, None, "ACTIVE"),
    (0, T + 9, "dev-i", 0.0, -0.0006, "BLUE", "ACTIVE"),
    (1, T + 3600000, "dev-h", 0.0, 0.0001, "BLUE", "ACTIVE"),
]


@pytest.fixture(scope="module")
def positions(spark):
    schema = "batch_id long, ts long, deviceId string, latitude double, longitude double, faction string, status string"
    return spark.createDataFrame(POSITIONS, schema)


@pytest.fixture(scope="module")
def silver(positions):
    return curate.with_event_time(positions.drop("batch_id"))


def test_time_zone_is_utc(spark, silver):
    assert silver.where(F.col("ts") == T).first().event_time == datetime.datetime(2024, 1, 5, 23, 30)


# Raw message texts, made up for the test (junk, truncated and mistyped messages included).
MESSAGES = [
    ('{"ts":1,"deviceId":"a"}', (1, "a", None, None, None, None)),
    ("not json", (None,) * 6),
    ("", (None,) * 6),
    (None, (None,) * 6),
    ('{"ts":"x","deviceId":"a","latitude":1.0}', (None, "a", 1.0, None, None, None)),
    ('{"ts":1,"deviceId":"a","latitude":"x","faction":"f"}', (1, "a", None, None, "f", None)),
    ('{"ts":1,"deviceid":"a"}', (1, None, None, None, None, None)),
    ('{"ts":1,"deviceId":7,"extra":1}', (1, "7", None, None, None, None)),
    ('{"ts":1,"deviceId":""}', (1, "", None, None, None, None)),
    ('{"ts":1,"deviceId":"a","lat', (None,) * 6),
    ('[{"ts":1}]', (None,) * 6),
    ('{"ts":1,"deviceId":"a","latitude":"NaN"}', (1, "a", None, None, None, None)),
    ('{"ts":1,"deviceId":"a","faction":"ÉCLAT ","status":"ACTIVE"}', (1, "a", None, None, "ÉCLAT ", "ACTIVE")),
    ('{"ts":1,"deviceId":true,"faction":{"x":1},"status":[1]}', (1, None, None, None, None, None)),
    ('{"ts":1,"deviceId":"true","faction":"{x","status":"[y"}', (1, "true", None, None, "{x", "[y")),
    ('{"ts":1,"deviceId":"a"} trailing', (None,) * 6),
    ('{"ts":1,"deviceId":"a"}{"ts":2}', (None,) * 6),
    ('{"ts":1,"deviceId":"a"},{"ts":2}', (None,) * 6),
    ('{"ts":1,"deviceId":"a"},', (None,) * 6),
    ("{'ts':1,'deviceId':'a'}", (None,) * 6),
    ("7", (None,) * 6),
    ('{"ts":1,"deviceId":"a"}] trailing', (None,) * 6),
    ('{"ts":1,"deviceId":"a"}]', (None,) * 6),
    ('{"ts":1},{"deviceId":"b"}]', (None,) * 6),
    ("null", (None,) * 6),
    ('{"ts":1,"deviceId":1e3,"faction":-7.50,"status":"1000.0"}', (1, "1e3", None, None, "-7.50", "1000.0")),
    (' {"ts":-9223372036854775808,"deviceId":"a]"}\n', (-(2**63), "a]", None, None, None, None)),
]


def test_parsing(spark):
    df = spark.createDataFrame([(i, 0, v) for i, (v, _) in enumerate(MESSAGES)], "offset long, partition int, value string")
    got = {r.offset: tuple(r[f.name] for f in POSITION_MESSAGE.fields) for r in curate.parse_positions(df).collect()}
    assert got == {i: want for i, (_, want) in enumerate(MESSAGES)}
    valid = {r.offset for r in curate.valid_positions(curate.parse_positions(df)).collect()}
    assert valid == {0, 5, 7, 8, 11, 12, 14, 25, 26}


def test_rejection_reasons(spark):
    # Made-up broker records: a good one, a tombstone, one without device, one without timestamp.
    rows = [(b"k", b'{"ts":1,"deviceId":"a"}', "positions", 0, 1, datetime.datetime(2026, 3, 2), 0),
            (None, None, "positions", 0, 2, datetime.datetime(2026, 3, 2), 0),
            (b"k", b'{"ts":1}', "positions", 0, 3, datetime.datetime(2026, 3, 2), 0),
            (b"k", b'{"deviceId":"a"}', "positions", 0, 4, datetime.datetime(2026, 3, 2), 0)]
    env = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    got = {r.offset: r.reason for r in curate.rejected_positions(env).collect()}
    assert got == {2: "unparsed", 3: "no_device", 4: "no_ts"}


def test_dedup_keeps_lowest_offset_and_is_idempotent(spark):
    rows = [(0, 7, 1, "a", 1.0, 1.0, "RED", "ACTIVE"), (0, 3, 1, "a", 2.0, 2.0, "RED", "LOW_BATTERY"), (1, 1, 1, "a", 3.0, 3.0, "RED", "ACTIVE")]
    df = spark.createDataFrame(rows, "partition int, offset long, ts long, deviceId string, latitude double, longitude double, faction string, status string")
    once = curate.dedup_positions(df)
    assert [(r.partition, r.offset) for r in once.collect()] == [(0, 3)]
    assert once.collect() == curate.dedup_positions(once).collect()


def test_empty_faction_becomes_null(spark):
    rows = [(0, 1, 1, "a", 1.0, 1.0, "", "ACTIVE")]
    df = spark.createDataFrame(rows, "partition int, offset long, ts long, deviceId string, latitude double, longitude double, faction string, status string")
    assert curate.curate_positions(df).first().faction is None


def test_sessions_end_after_more_than_five_minutes(spark):
    gap = 5 * 60_000
    at = [0, gap, 2 * gap + 1, 2 * gap + 2, 3_600_000 + 2 * gap]
    rows = [("dev-a", T + t, 0.0, 0.0004 * i) for i, t in enumerate(at)] + [("dev-b", T, None, 0.0)]
    df = spark.createDataFrame(rows, "deviceId string, ts long, latitude double, longitude double")
    got = sorted((r.deviceId, r.session_start - T, r.session_end - T, r.n_positions, round(r.distance_m, 3)) for r in steps.device_sessions(df).collect())
    assert got == [
        ("dev-a", 0, gap, 2, 44.478),
        ("dev-a", 2 * gap + 1, 2 * gap + 2, 2, 44.478),
        ("dev-a", 3_600_000 + 2 * gap, 3_600_000 + 2 * gap, 1, 0.0),
        ("dev-b", 0, 0, 1, 0.0),
    ]


LONGS = [-(2**63), -1, 0, 2**63 - 1]


def event_rows(spark, kind, *rows):
    """Made-up alerts or combats: (id, ts, device_a, device_b, faction, other faction, seconds until stored)."""
    from fraylake import schemas

    made = []
    for i, ts, a, b, one, other, late in rows:
        stored = datetime.datetime.fromtimestamp(max(min(ts, T), 0) // 1000 + late, datetime.timezone.utc)
        made.append((i, ts, a, b, one, other, 10.004, 20.006, *([5.0] if kind == "alerts" else []), stored))
    return spark.createDataFrame(made, schemas.ALERT_ROW if kind == "alerts" else schemas.COMBAT_ROW)


def test_alert_latency(spark):
    live = event_rows(spark, "alerts", (1, T, "a", "b", "X", "Y", 5), (2, T, "a", "c", "X", "Y", 25), (9, 10**16, "a", "d", "X", "Y", 0))
    archived = event_rows(spark, "alerts", (2, T, "a", "c", "X", "Y", 25), (3, T, "b", "c", "X", "Y", 15))
    got = {r.date: tuple(r)[1:] for r in latency.alert_latency_by_day(live, archived).collect()}
    assert got == {datetime.date(2024, 1, 5): (3, 1, 25.0, 15.0), None: (1, 0, None, None)}


def test_late_and_early_positions(spark):
    day = 86_400_000
    rows = [(T, "2024-01-05"), (T - day, "2024-01-05"), (T - 3 * day, "2024-01-05"), (T + day, "2024-01-05"), (T, "2024-01-06")]
    df = spark.createDataFrame(rows, "ts long, day string").select("ts", F.to_timestamp("day").alias("kafka_ts"))
    got = sorted((str(r.ingest_date), r.n_rows, r.n_late, r.n_early) for r in latency.late_positions_by_date(df).collect())
    assert got == [("2024-01-05", 4, 2, 1), ("2024-01-06", 1, 1, 0)]
