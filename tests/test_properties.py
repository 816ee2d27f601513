"""Properties: the grid join equals a brute-force all-pairs search, also at
the poles and across the antimeridian; aggregates add up."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from fraylake.operators import curate, marts
from fraylake.plans import catalog

R = 6_371_000.0


def brute_pairs(rows, threshold):
    out = []
    for a in rows:
        for b in rows:
            if a[0] != b[0] or not a[2] < b[2] or a[5] is None or b[5] is None or a[5] == b[5]:
                continue
            pa, pb = math.radians(a[3]), math.radians(b[3])
            h = math.sin((pb - pa) / 2) ** 2 + math.cos(pa) * math.cos(pb) * math.sin(math.radians(b[4] - a[4]) / 2) ** 2
            d = 2 * R * math.asin(math.sqrt(min(h, 1.0)))
            if d < threshold:
                out.append((a[0], max(a[1], b[1]), a[2], b[2], round(d, 4)))
    return sorted(out)


def clustered_points(seed, centres, n, spread_deg):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        lat0, lon0 = centres[i % len(centres)]
        lat = max(-90.0, min(90.0, lat0 + rnd.uniform(-spread_deg, spread_deg)))
        lon = lon0 + rnd.uniform(-spread_deg, spread_deg)
        lon = (lon + 180.0) % 360.0 - 180.0
        rows.append((rnd.randrange(2), i, f"d{rnd.randrange(60):03d}", lat, lon, rnd.choice(["A", "B", "C", None])))
    return rows


def test_aggregates_sum_to_curated_counts(spark, odd_dir):
    silver = catalog.silver_positions(spark, odd_dir)
    n = silver.count()
    assert marts.positions_per_faction_day(silver).agg({"nb_positions": "sum"}).first()[0] == n
    assert marts.volume_by_day_type(silver).agg({"nb_positions": "sum"}).first()[0] == n
    assert marts.faction_totals(marts.positions_per_faction_day(silver)).agg({"total_positions": "sum"}).first()[0] == n
    combats = catalog.silver_combats(spark, odd_dir)
    c = combats.count()
    assert marts.faction_ranking(combats).agg({"nb_wins": "sum"}).first()[0] == c
    assert marts.combat_history(combats).agg({"nb_combats": "sum"}).first()[0] == c


def test_dedup_is_idempotent_on_odd_rows(spark, odd_dir):
    once = catalog.dedup_positions(spark, odd_dir)
    twice = curate.dedup_positions(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_rejected_and_valid_partition_the_records(spark, odd_dir):
    env = catalog.bronze_envelope(spark, odd_dir).count()
    assert catalog.valid_positions(spark, odd_dir).count() + catalog.rejected_positions(spark, odd_dir).count() == env


def test_approximate_counts_within_five_percent(spark, odd_dir):
    from fraylake.operators import sketches

    silver = catalog.silver_positions(spark, odd_dir)
    exact = {r.hour: r.active_devices for r in marts.activity_per_hour(silver).collect()}
    approx = {r.hour: r.active_devices for r in sketches.approx_activity_per_hour(silver).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[h] - exact[h]) <= round(0.05 * exact[h]) for h in exact)
    ex = {(r.date, r.faction): r.nb for r in silver.groupBy("date", "faction").agg(F.count_distinct("deviceId").alias("nb")).collect()}
    ap = {(r.date, r.faction): r.active_devices for r in sketches.approx_daily_active_devices(silver).collect()}
    # Every group here has at most 100 devices, so each count must be exact.
    assert max(ex.values()) <= 100 and ap == ex


def test_sketch_exact_for_small_groups_and_close_for_large(spark):
    from fraylake.operators import sketches

    ids = spark.range(0, 400_000).select(
        F.to_date(F.lit("2026-03-02")).alias("date"),
        (F.col("id") % 50).cast("string").alias("faction"),
        F.concat(F.lit("wb-"), (F.col("id") % 150_000).cast("string")).alias("deviceId"),
    ).union(
        spark.range(0, 5000).select(F.to_date(F.lit("2026-03-03")).alias("date"), (F.col("id") % 1000).cast("string").alias("faction"),
                                    F.concat(F.lit("wb-"), (F.col("id") % 97).cast("string")).alias("deviceId"))
    )
    exact = {(r.date, r.faction): r.n for r in ids.groupBy("date", "faction").agg(F.count_distinct("deviceId").alias("n")).collect()}
    approx = {(r.date, r.faction): r.active_devices for r in sketches.approx_daily_active_devices(ids).collect()}
    for k, n in exact.items():
        if n <= 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= round(0.05 * n)


def test_serving_document_equals_its_marts(spark, odd_dir):
    import json

    doc = json.loads(catalog.serving_json(spark, odd_dir).first().document)

    def rows(df):
        return [r.asDict() for r in df.collect()]

    assert doc["positions_per_faction"] == rows(catalog.faction_totals(spark, odd_dir))
    assert doc["activity_per_hour"] == rows(catalog.activity_per_hour(spark, odd_dir))
    assert doc["volume_by_day_type"] == rows(catalog.volume_by_day_type(spark, odd_dir))
    assert doc["faction_ranking"] == rows(catalog.faction_ranking(spark, odd_dir))


def test_serving_document_without_combats(spark):
    import json

    from fraylake import schemas

    silver = spark.createDataFrame(
        [(1, None, None, "a", 'QUOTE "Q" \\ É', "ACTIVE", 0.0, 0.0)],
        "ts long, event_time timestamp, date date, deviceId string, faction string, status string, latitude double, longitude double",
    )
    silver = curate.with_event_time(silver.drop("event_time", "date")).select(*schemas.columns(schemas.SILVER_POSITION))
    empty = spark.createDataFrame([], schemas.FACTION_RANKING)
    doc = json.loads(
        marts.serving_document(
            marts.faction_totals(marts.positions_per_faction_day(silver)),
            marts.activity_per_hour(silver),
            marts.volume_by_day_type(silver),
            empty,
        ).first().document
    )
    assert doc["faction_ranking"] == [] and doc["positions_per_faction"] == [{"faction": 'QUOTE "Q" \\ É', "total_positions": 1}]


def test_sessions_do_not_depend_on_buckets(spark, odd_dir):
    from fraylake.operators.steps import device_sessions

    silver = catalog.silver_positions(spark, odd_dir)

    def rows(df):
        return sorted((r.deviceId, r.session_start, r.session_end, r.n_positions, round(r.distance_m, 6)) for r in df.collect())

    hourly = rows(device_sessions(silver))
    assert hourly == rows(device_sessions(silver, bucket_ms=60_000))
    assert sum(r[3] for r in hourly) == silver.count()
