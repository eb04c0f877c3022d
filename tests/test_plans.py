"""Physical plans: no cartesian products, no row-at-a-time Python, top-k and pruned scans."""

from __future__ import annotations

import pytest

from gridpulse.plans import batch

from fleet_checks import tables_dir

BATCH_QUERIES = [
    name for name, value in vars(batch).items()
    if not name.startswith("_") and callable(value) and getattr(value, "__module__", None) == batch.__name__
    and name not in {"metrics", "listed_current", "asset_profile_clusters", "failure_risk_model",
                     "efficiency_forecast", "learned_reading_anomalies"}
]
# The cost forecast runs in pandas over one row for each month and asset type.
PANDAS_BACKED = {"sigma_clipped_efficiency", "approx_top_anomaly_assets", "maintenance_cost_forecast"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH_QUERIES))
def test_no_cartesian_or_python_rows(spark, name):
    plan = plan_of(getattr(batch, name)(spark, tables_dir("sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name not in PANDAS_BACKED:
        assert "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan and "MapInPandas" not in plan


@pytest.mark.parametrize("name", ["sensor_anomalies", "top_maintenance_events", "top_anomalous_assets"])
def test_top_k_without_global_sort(spark, name):
    plan = plan_of(getattr(batch, name)(spark, tables_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_metrics_scan_reads_only_needed_columns(spark):
    plan = plan_of(batch.fleet_summary(spark, tables_dir("sf0.001")))
    readings_scan = [line for line in plan.split("\n") if "sensor_readings.parquet" in line][0]
    for unused in ("temperature_c", "vibration_mm", "month"):
        assert unused not in readings_scan.split("ReadSchema")[-1]


def test_filters_reach_the_scan(spark):
    plan = plan_of(batch.silent_assets(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(reported_at), LessThan(reported_at" in plan
