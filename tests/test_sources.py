"""Lake, database and stream sources on small rows built by the tests."""

from __future__ import annotations

import datetime
import os
import uuid

import pytest

from fraylake import schemas
from fraylake.operators import curate
from fraylake.plans import silver
from fraylake.session import scratch_folder
from fraylake.sources import lake
from fraylake.sources.lake import LakePaths

T0 = datetime.datetime(2026, 3, 2, 20, 0, 0)


def alert_rows(spark, ids, day_offsets=None):
    """Made-up alert rows with the given ids (days after 2026-03-02)."""
    rows = []
    for i, n in enumerate(ids):
        ts = 1772481600000 + (day_offsets[i] if day_offsets else 0) * 86_400_000 + n
        rows.append((n, ts, f"dev-{n % 7}", f"dev-{n % 7 + 10}", "TIDE", "EMBER ", 1.0, 2.0, 12.5, T0))
    return spark.createDataFrame(rows, schemas.ALERT_ROW)


@pytest.fixture()
def paths(spark):
    return LakePaths(scratch_folder(spark, "test-lake"))


def test_partitioned_overwrite_drops_old_dates(spark, paths):
    for rows in (alert_rows(spark, [1, 2], [0, 5]), alert_rows(spark, [3], [1])):
        lake.parquet_overwrite(curate.curate_events(lake.with_ingest_date(rows)), paths.silver("alerts"), ["date"])
    back = lake.read_silver_events(spark, paths, "alerts")
    assert [r.id for r in back.collect()] == [3]
    assert [f for f in os.listdir(paths.silver("alerts")) if f.startswith("date=")] == ["date=2026-03-03"]


def test_optional_scan_gives_typed_empty_table(spark, paths):
    df = lake.optional_scan(spark, paths.silver("nothing"), schemas.SILVER_COMBAT)
    assert df.count() == 0 and df.schema == schemas.SILVER_COMBAT


def test_faction_text_survives_partitioning(spark, paths):
    # Made-up factions with spaces, case, accents and quotes.
    factions = ["NORTH WIND", "tide", "TIDE ", "ÉCLAT", 'IRON "OAK"', ""]
    records = spark.createDataFrame(
        [(f"k{i}", f'{{"ts":{1772481600000 + i},"deviceId":"d{i}","faction":{jsonstr(f)},"latitude":1.0,"longitude":2.0}}', "positions", 0, i, T0, datetime.date(2026, 3, 2))
         for i, f in enumerate(factions)],
        schemas.BRONZE_POSITION,
    )
    silver.write_silver_positions(records, paths)
    back = {r.faction for r in lake.read_silver_positions(spark, paths).collect()}
    assert back == set(factions[:-1]) | {None}


def jsonstr(s: str) -> str:
    import json

    return json.dumps(s)


def envelope_rows(spark, n, start=0):
    """Made-up broker records: five devices of two factions a few metres
    apart, one record a second, every ninth value a tombstone."""
    rows = []
    for i in range(start, start + n):
        value = f'{{"ts":{1772481600000 + 1000 * i},"deviceId":"d{i % 5}","latitude":0.0,"longitude":{0.0001 * (i % 5)},"faction":"{"AB"[i % 2]}","status":"ACTIVE"}}'
        rows.append((f"d{i % 5}".encode(), value.encode() if i % 9 else None, "positions", i % 3, i, T0 + datetime.timedelta(seconds=i), 0))
    return spark.createDataFrame(rows, schemas.ENVELOPE)
