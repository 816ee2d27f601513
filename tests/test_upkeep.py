"""Checks, recovery, faction names and last positions on records made up for the test."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from fraylake import schemas
from fraylake.operators import curate
from fraylake.plans import silver
from fraylake.session import scratch_folder, use_utc
from fraylake.sources.lake import LakePaths, read_silver_events, read_silver_positions, silver_table
from fraylake.sources.tables import read_table
from fraylake.sources.versioned import VersionedTable
from fraylake.streaming import last_positions
from helpers import bag

ARRIVED = 1_772_500_000_000


@pytest.fixture
def paths(spark):
    return LakePaths(scratch_folder(use_utc(spark), "upkeep-lake"))


def envelopes(spark, *messages, first=0):
    """Broker records (key, value), all of one partition and time."""
    rows = [(k, v if isinstance(v, str) or v is None else json.dumps(v), first + i) for i, (k, v) in enumerate(messages)]
    return spark.createDataFrame(rows, "key string, value string, offset long").select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), F.lit("positions").alias("topic"),
        F.lit(0).alias("partition"), "offset", F.timestamp_millis(F.lit(ARRIVED)).alias("timestamp"), F.lit(0).alias("timestampType"),
    )


def events(spark, schema, *rows):
    names = ["id", "ts", "device_a", "device_b", *[c for c in ("faction_a", "faction_b", "winner_faction", "loser_faction", "distance_m") if c in schema.names]]
    made = spark.createDataFrame(rows, ", ".join(f"{n} {schema[n].dataType.simpleString()}" for n in names))
    return made.select(*[F.col(f.name) if f.name in names else F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


def position(**fields):
    return {"ts": 1000, "deviceId": "a", "latitude": 1.5, "longitude": 2.5, "faction": "EMBER", **fields}


def test_last_positions_do_not_depend_on_order_or_repeats(spark, odd_dir, monkeypatch):
    made_up = envelopes(
        spark, ("p", position(deviceId="p", ts=9, status="late")), ("p", position(deviceId="p", ts=9)), ("p", position(deviceId="p", ts=ARRIVED + 1)),
        ("p", position(deviceId="p", ts=10, latitude=0, longitude=0)), ("p", position(deviceId="p", ts=8)), first=10**9,
    )
    records = read_table(use_utc(spark), odd_dir, "position_envelopes").select(*schemas.columns(schemas.ENVELOPE)).union(made_up)
    parts = [records.where(F.col("offset") % 3 == i) for i in range(3)]
    want = {}
    for r in curate.valid_positions(curate.parse_positions(records, keep=("partition", "offset", "timestamp"))).withColumn("arrived", F.unix_millis("timestamp")).collect():
        if None not in (r.latitude, r.longitude) and abs(r.latitude) <= 90 and abs(r.longitude) <= 180 and (r.latitude or r.longitude) and r.ts <= r.arrived:
            rank = (-r.ts, r.partition, r.offset)
            if r.deviceId not in want or rank < want[r.deviceId][0]:
                want[r.deviceId] = rank, tuple(r[c] for c in last_positions.COLUMNS)
    want = bag(row for _, row in want.values())
    assert any(r[0] == "p" and r[1] == 9 and r[5] == "late" for r in want)
    for order in ([0, 1, 2], [2, 0, 1, 0, 2]):
        path = f"{scratch_folder(spark, 'last')}/positions"
        with monkeypatch.context() as m:
            m.setattr(VersionedTable, "_point", lambda *_: (_ for _ in ()).throw(OSError("made-up failure")))
            with pytest.raises(OSError, match="made-up"):
                last_positions.update_last_positions(parts[order[0]], path)
        for i in order:
            last_positions.update_last_positions(parts[i], path)
        assert bag(last_positions.read_last_positions(spark, path).collect()) == want
