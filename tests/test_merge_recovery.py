"""Rebuilds and merges of silver may fail, be repeated and follow each other in any order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fraylake.operators import curate
from fraylake.plans import silver
from fraylake.session import scratch_folder, use_utc
from fraylake.sources.lake import LakePaths, parquet_overwrite, read_silver_events, read_silver_positions, silver_table
from fraylake.sources.tables import read_table
from fraylake.sources.versioned import ConcurrentWrite, VersionedTable
from helpers import bag


@pytest.fixture
def paths(spark):
    return LakePaths(scratch_folder(spark, "merge-lake"))


@pytest.fixture(scope="module")
def bronze(spark, odd_dir):
    rows = curate.bronze_envelope(read_table(use_utc(spark), odd_dir, "position_envelopes")).cache()
    yield [rows.where(F.col("offset") % 3 == i) for i in range(3)]
    rows.unpersist()


def curated(*parts):
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.union(p)
    return bag(curate.silver_positions_from_envelopes(rows).collect())


def stored(spark, paths):
    return bag(read_silver_positions(spark, paths).collect())


def fail(monkeypatch, job):
    """Run a job that stops after its rows are written and before they count."""
    with monkeypatch.context() as m:
        m.setattr(VersionedTable, "_point", lambda *_: (_ for _ in ()).throw(OSError("made-up failure")))
        with pytest.raises(OSError, match="made-up"):
            job()


def test_a_failed_merge_then_a_rebuild_then_a_merge(spark, paths, bronze, monkeypatch):
    silver.merge_silver_positions(spark, bronze[0], paths)
    fail(monkeypatch, lambda: silver.merge_silver_positions(spark, bronze[1], paths))
    assert stored(spark, paths) == curated(bronze[0])
    silver.write_silver_positions(bronze[0].union(bronze[1]), paths)
    silver.merge_silver_positions(spark, bronze[2], paths)
    assert stored(spark, paths) == curated(*bronze)


def test_a_failed_rebuild_then_merges(spark, paths, bronze, monkeypatch):
    silver.write_silver_positions(bronze[0], paths)
    fail(monkeypatch, lambda: silver.write_silver_positions(bronze[2], paths))
    fail(monkeypatch, lambda: silver.write_silver_positions(bronze[2].limit(0), paths))
    for part in (bronze[1], bronze[1], bronze[2]):
        silver.merge_silver_positions(spark, part, paths)
    assert stored(spark, paths) == curated(*bronze)
    silver.write_silver_positions(bronze[1], paths)
    assert stored(spark, paths) == curated(bronze[1])


def test_a_half_written_pointer_is_ignored(spark, paths, bronze):
    silver.write_silver_positions(bronze[0], paths)
    table = silver_table(spark, paths, "positions")
    with open(table._pointer_path(2), "w") as f:
        f.write('{"version": 2, "dates": {"date=2026-03-02": ["slot=1/')
    assert stored(spark, paths) == curated(bronze[0])
    silver.merge_silver_positions(spark, bronze[1], paths)
    assert stored(spark, paths) == curated(*bronze[:2])


def test_a_second_writer_is_noticed(spark, paths, bronze):
    table = silver_table(spark, paths, "positions")
    base = table._pointer()
    silver.write_silver_positions(bronze[0], paths)
    with pytest.raises(ConcurrentWrite):
        table._point(base, {})
    assert stored(spark, paths) == curated(bronze[0])


def test_only_touched_dates_are_written(spark, paths, odd_dir):
    combats = read_table(use_utc(spark), odd_dir, "bronze_combats")
    silver.write_silver_events(combats, paths, "combats")
    before = silver_table(spark, paths, "combats")._pointer()["dates"]
    one_date = combats.where(F.col("ingest_date") == combats.agg(F.max("ingest_date")).first()[0])
    (date,) = silver.merge_silver_events(spark, one_date, paths, "combats")
    after = silver_table(spark, paths, "combats")._pointer()["dates"]
    assert {d for d in after if after[d] != before[d]} == {f"date={date}"}
    assert bag(read_silver_events(spark, paths, "combats").collect()) == bag(curate.curate_events(combats).collect())


def test_a_plain_table_is_taken_over(spark, paths, odd_dir):
    combats = read_table(use_utc(spark), odd_dir, "bronze_combats")
    old, new = combats.where("id % 2 = 0"), combats.where("id % 2 = 1")
    parquet_overwrite(curate.curate_events(old), paths.silver("combats"), ["date"])
    silver.merge_silver_events(spark, new, paths, "combats")
    assert bag(read_silver_events(spark, paths, "combats").collect()) == bag(curate.curate_events(combats).collect())
