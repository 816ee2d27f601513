"""Physical plans: no nested-loop or Cartesian join in proximity detection,
no Python UDF anywhere, pushdown and pruning reach the scans."""

from __future__ import annotations

import pytest

from fraylake.plans import catalog


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_proximity_join_is_an_equi_join(spark, small_dir):
    plan = plan_of(catalog.proximity_alerts(spark, small_dir))
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


@pytest.mark.parametrize("name", ["faction_wins_from_positions", "activity_per_hour", "approx_activity_per_hour", "haversine_distance", "serving_json", "rejected_positions"])
def test_no_python_in_plans(spark, small_dir, name):
    plan = plan_of(getattr(catalog, name)(spark, small_dir))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_messages_parsed_once(spark, small_dir):
    plan = plan_of(catalog.valid_positions(spark, small_dir))
    assert plan.count("from_json") == 1


def test_cursor_filter_reaches_the_scan(spark, small_dir):
    plan = plan_of(catalog.incremental_scan(spark, small_dir, 100))
    assert "PushedFilters: [IsNotNull(id), GreaterThan(id,100)]" in plan


def test_column_pruning(spark, small_dir):
    plan = plan_of(catalog.faction_ranking(spark, small_dir))
    assert "ReadSchema: struct<id:bigint,ts:bigint,device_a:string,device_b:string,winner_faction:string>" in plan
