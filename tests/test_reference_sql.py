"""Every catalog query equals its reference SQL (DuckDB) on the small tables
and on the odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from helpers import bag, duck_for
from fraylake.plans import catalog, lake_queries, player_sql, reference_sql

CATALOG_QUERIES = [n for n in reference_sql.BY_QUERY if hasattr(catalog, n)]
LAKE_QUERIES = ["silver_positions", "parquet_scan", "silver_alerts", "silver_combats", "gold_refresh", "lake_reports", "stage_row_counts", "rejected_positions", "top_winning_factions"]


def _compare(spark, folder, fn, sql, digits=4):
    got = fn(spark, folder)
    rel = duck_for(folder).sql(sql)
    assert list(got.columns) == list(rel.columns)
    assert bag(got.collect(), digits) == bag(rel.fetchall(), digits)


@pytest.mark.parametrize("name", CATALOG_QUERIES)
def test_catalog_query_matches_sql(spark, small_dir, name):
    _compare(spark, small_dir, getattr(catalog, name), reference_sql.BY_QUERY[name])


@pytest.mark.parametrize("name", CATALOG_QUERIES)
def test_catalog_query_matches_sql_on_odd_rows(spark, odd_dir, name):
    _compare(spark, odd_dir, getattr(catalog, name), reference_sql.BY_QUERY[name])


@pytest.mark.parametrize("name", LAKE_QUERIES)
def test_lake_query_matches_sql(spark, odd_dir, name):
    _compare(spark, odd_dir, getattr(lake_queries, name), reference_sql.BY_QUERY[name])


@pytest.mark.parametrize("name", player_sql.BY_QUERY)
def test_player_query_matches_sql(spark, small_dir, odd_dir, name):
    for folder in (small_dir, odd_dir):
        _compare(spark, folder, getattr(catalog, name), player_sql.BY_QUERY[name], 3)
