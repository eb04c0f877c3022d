"""Each batch report equals its DuckDB reference query on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest

from gridpulse.operators import anomalies as an
from gridpulse.operators import feed as fd
from gridpulse.operators import quality as qa
from gridpulse.operators import maintenance as mt
from gridpulse.operators import reports as rp
from gridpulse.operators import seasonality as se
from gridpulse.operators.rollups import (
    EFFICIENCY_METRICS_SQL,
    MONTHLY_MAINTENANCE_ROLLUP_SQL,
    MONTHLY_SENSOR_ROLLUP_SQL,
)
from gridpulse.plans import batch

from fleet_checks import assert_same_rows, data_root, duckdb_over

CASES = {
    "efficiency_metrics": (batch.efficiency_metrics, EFFICIENCY_METRICS_SQL),
    "monthly_sensor_rollup": (batch.monthly_sensor_rollup, MONTHLY_SENSOR_ROLLUP_SQL),
    "monthly_maintenance_rollup": (batch.monthly_maintenance_rollup, MONTHLY_MAINTENANCE_ROLLUP_SQL),
    "fleet_summary": (batch.fleet_summary, rp.FLEET_SUMMARY_SQL),
    "monthly_fleet_trend": (batch.monthly_fleet_trend, rp.MONTHLY_FLEET_TREND_SQL),
    "asset_performance_ranking": (batch.asset_performance_ranking, rp.ASSET_PERFORMANCE_RANKING_SQL),
    "flag_underperformers": (batch.flag_underperformers, rp.FLAG_UNDERPERFORMERS_SQL),
    "regional_comparison": (batch.regional_comparison, rp.REGIONAL_COMPARISON_SQL),
    "regional_efficiency": (batch.regional_efficiency, rp.REGIONAL_EFFICIENCY_SQL),
    "fleet_monthly_view": (batch.fleet_monthly_view, rp.FLEET_MONTHLY_VIEW_SQL),
    "asset_efficiency_rank": (batch.asset_efficiency_rank, rp.ASSET_EFFICIENCY_RANK_SQL),
    "low_efficiency_months": (batch.low_efficiency_months, rp.LOW_EFFICIENCY_MONTHS_SQL),
    "asset_monthly_trend": (batch.asset_monthly_trend, rp.ASSET_MONTHLY_TREND_SQL),
    "cost_per_mwh": (batch.cost_per_mwh, rp.COST_PER_MWH_SQL),
    "regional_monthly_trend": (batch.regional_monthly_trend, rp.REGIONAL_MONTHLY_TREND_SQL),
    "fleet_trend_cube": (batch.fleet_trend_cube, rp.FLEET_TREND_CUBE_SQL),
    "install_cohort_efficiency": (batch.install_cohort_efficiency, rp.INSTALL_COHORT_EFFICIENCY_SQL),
    "asset_month_efficiency_pivot": (batch.asset_month_efficiency_pivot, rp.ASSET_MONTH_EFFICIENCY_PIVOT_SQL),
    "consecutive_low_months": (batch.consecutive_low_months, rp.CONSECUTIVE_LOW_MONTHS_SQL),
    "maintenance_breakdown": (batch.maintenance_breakdown, mt.MAINTENANCE_BREAKDOWN_SQL),
    "maintenance_by_type": (batch.maintenance_by_type, mt.MAINTENANCE_BY_TYPE_SQL),
    "maintenance_cost_by_event_type": (batch.maintenance_cost_by_event_type, mt.MAINTENANCE_COST_BY_EVENT_TYPE_SQL),
    "top_maintenance_events": (batch.top_maintenance_events, mt.TOP_MAINTENANCE_EVENTS_SQL),
    "technician_workload": (batch.technician_workload, mt.TECHNICIAN_WORKLOAD_SQL),
    "open_maintenance_backlog": (batch.open_maintenance_backlog, mt.OPEN_MAINTENANCE_BACKLOG_SQL),
    "maintenance_monthly_trend": (batch.maintenance_monthly_trend, mt.MAINTENANCE_MONTHLY_TREND_SQL),
    "days_between_failures": (batch.days_between_failures, mt.DAYS_BETWEEN_FAILURES_SQL),
    "maintenance_without_readings": (batch.maintenance_without_readings, mt.MAINTENANCE_WITHOUT_READINGS_SQL),
    "repair_effectiveness": (batch.repair_effectiveness, mt.REPAIR_EFFECTIVENESS_SQL),
    "maintenance_effect_on_efficiency": (batch.maintenance_effect_on_efficiency, mt.MAINTENANCE_EFFECT_ON_EFFICIENCY_SQL),
    "sensor_anomalies": (batch.sensor_anomalies, an.SENSOR_ANOMALIES_SQL),
    "sensor_anomalies_all": (batch.sensor_anomalies_all, an.SENSOR_ANOMALIES_ALL_SQL),
    "anomaly_summary": (batch.anomaly_summary, an.ANOMALY_SUMMARY_SQL),
    "anomaly_counts_by_asset_month": (batch.anomaly_counts_by_asset_month, an.ANOMALY_COUNTS_BY_ASSET_MONTH_SQL),
    "top_anomalous_assets": (batch.top_anomalous_assets, an.TOP_ANOMALOUS_ASSETS_SQL),
    "fault_day_runs": (batch.fault_day_runs, an.FAULT_DAY_RUNS_SQL),
    "monthly_anomaly_trend": (batch.monthly_anomaly_trend, an.MONTHLY_ANOMALY_TREND_SQL),
    "anomaly_rate_by_manufacturer": (batch.anomaly_rate_by_manufacturer, an.ANOMALY_RATE_BY_MANUFACTURER_SQL),
    "audit_unique_keys": (batch.audit_unique_keys, qa.AUDIT_UNIQUE_KEYS_SQL),
    "audit_not_null": (batch.audit_not_null, qa.AUDIT_NOT_NULL_SQL),
    "audit_foreign_keys": (batch.audit_foreign_keys, qa.AUDIT_FOREIGN_KEYS_SQL),
    "audit_value_domains": (batch.audit_value_domains, qa.AUDIT_VALUE_DOMAINS_SQL),
    "exact_repeat_counts": (batch.exact_repeat_counts, qa.EXACT_REPEAT_COUNTS_SQL),
    "asset_day_calendar": (batch.asset_day_calendar, fd.ASSET_DAY_CALENDAR_SQL),
    "missing_reading_days": (batch.missing_reading_days, fd.MISSING_READING_DAYS_SQL),
    "reading_completeness": (batch.reading_completeness, fd.READING_COMPLETENESS_SQL),
    "late_readings": (batch.late_readings, fd.LATE_READINGS_SQL),
    "reading_versions": (batch.reading_versions, fd.READING_VERSIONS_SQL),
    "asset_reporting_span": (batch.asset_reporting_span, fd.ASSET_REPORTING_SPAN_SQL),
    "silent_assets": (batch.silent_assets, fd.SILENT_ASSETS_SQL),
    "fleet_composition": (batch.fleet_composition, fd.FLEET_COMPOSITION_SQL),
    "profile_sensor_readings": (batch.profile_sensor_readings, fd.PROFILE_SENSOR_READINGS_SQL),
    "daily_fleet_output": (batch.daily_fleet_output, fd.DAILY_FLEET_OUTPUT_SQL),
    "rolling_7day_efficiency": (batch.rolling_7day_efficiency, fd.ROLLING_7DAY_EFFICIENCY_SQL),
    "seasonal_efficiency": (batch.seasonal_efficiency, se.SEASONAL_EFFICIENCY_SQL),
    "efficiency_vs_expected": (batch.efficiency_vs_expected, se.EFFICIENCY_VS_EXPECTED_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    directory = os.path.join(data_root(), request.param)
    if not os.path.isdir(directory):
        pytest.skip(f"no {request.param} tables")
    return directory, duckdb_over(directory)


ONLY = os.environ.get("GRIDPULSE_ONLY")


@pytest.mark.parametrize("name", sorted(n for n in CASES if not ONLY or n in ONLY.split(",")))
def test_matches_reference(spark, tables, name):
    directory, con = tables
    job, sql = CASES[name]
    assert_same_rows(job(spark, directory), con, sql)
