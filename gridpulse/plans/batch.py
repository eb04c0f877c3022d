"""Batch jobs over the raw fleet tables, one function per report.

Each function takes a session and the folder holding ``assets``,
``sensor_readings`` and ``maintenance_logs`` (as ``<name>.parquet``) and
returns a lazy DataFrame over the whole tables. Parameters are keyword
arguments with the fleet defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.operators import anomalies as an
from gridpulse.operators import approximate as ax
from gridpulse.operators import costs as co
from gridpulse.operators import failures as fr
from gridpulse.operators import feed as fd
from gridpulse.operators import maintenance as mt
from gridpulse.operators import models as ml
from gridpulse.operators import notes as nt
from gridpulse.operators import quality as qa
from gridpulse.operators import reports as rp
from gridpulse.operators import seasonality as se
from gridpulse.operators.cleaning import current_readings, listed, listed_jobs, unique_jobs
from gridpulse.operators.rollups import efficiency_metrics as build_metrics
from gridpulse.operators.rollups import monthly_maintenance_rollup as build_maintenance_rollup
from gridpulse.operators.rollups import monthly_sensor_rollup as build_sensor_rollup
from gridpulse.sources.tables import read_fleet, read_table


def metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The asset-month metrics, computed lazily from the raw tables."""
    assets, readings, logs = read_fleet(spark, tables_dir)
    return build_metrics(readings, logs, assets)


def listed_current(spark: SparkSession, tables_dir: str, columns, asset_columns=()) -> DataFrame:
    """Current readings of listed assets with the requested register columns."""
    assets = read_table(spark, tables_dir, "assets")
    readings = read_table(spark, tables_dir, "sensor_readings")
    return listed(current_readings(readings, columns), assets, asset_columns)


def _anomaly_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listed_current(
        spark, tables_dir, ["asset_id", "date", "temperature_c", "vibration_mm", "efficiency"], ["asset_type", "region"]
    )


# -- reports over the asset-month metrics ------------------------------------

def efficiency_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics(spark, tables_dir)


def monthly_sensor_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current readings of every reporting asset id rolled up to asset-months."""
    readings = read_table(spark, tables_dir, "sensor_readings")
    return build_sensor_rollup(current_readings(readings, ["asset_id", "date", "output_kw", "efficiency", "uptime_hours"]))


def monthly_maintenance_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unique jobs with an asset id rolled up to asset-months."""
    logs = read_table(spark, tables_dir, "maintenance_logs")
    jobs = unique_jobs(logs, ["log_id", "asset_id", "date", "cost_cad", "duration_hours"])
    return build_maintenance_rollup(jobs.where(F.col("asset_id").isNotNull()))


def fleet_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.fleet_summary(metrics(spark, tables_dir))


def monthly_fleet_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.monthly_fleet_trend(metrics(spark, tables_dir))


def asset_performance_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.asset_performance_ranking(metrics(spark, tables_dir))


def flag_underperformers(spark: SparkSession, tables_dir: str, threshold: float = 0.78) -> DataFrame:
    return rp.flag_underperformers(rp.asset_performance_ranking(metrics(spark, tables_dir)), threshold)


def regional_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.regional_comparison(metrics(spark, tables_dir))


def regional_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.regional_efficiency(metrics(spark, tables_dir))


def fleet_monthly_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.fleet_monthly_view(metrics(spark, tables_dir))


def asset_efficiency_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.asset_efficiency_rank(metrics(spark, tables_dir))


def low_efficiency_months(spark: SparkSession, tables_dir: str, limit: float = 0.75) -> DataFrame:
    return rp.low_efficiency_months(metrics(spark, tables_dir), limit)


def asset_monthly_trend(spark: SparkSession, tables_dir: str, asset_id: str = "WTG-001") -> DataFrame:
    return rp.asset_monthly_trend(metrics(spark, tables_dir), asset_id)


def cost_per_mwh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.cost_per_mwh(metrics(spark, tables_dir))


def regional_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.regional_monthly_trend(metrics(spark, tables_dir))


def fleet_trend_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.fleet_trend_cube(metrics(spark, tables_dir))


def regional_capacity_factor_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.regional_capacity_factor_trend(metrics(spark, tables_dir))


def install_cohort_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.install_cohort_efficiency(metrics(spark, tables_dir), read_table(spark, tables_dir, "assets"))


def asset_month_efficiency_pivot(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    return rp.asset_month_efficiency_pivot(metrics(spark, tables_dir), year)


def peer_efficiency_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.peer_efficiency_zscores(metrics(spark, tables_dir))


def consecutive_low_months(spark: SparkSession, tables_dir: str, limit: float = 0.75, min_months: int = 3) -> DataFrame:
    return rp.consecutive_low_months(metrics(spark, tables_dir), limit, min_months)


def sampled_fleet_summary(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    return rp.sampled_fleet_summary(metrics(spark, tables_dir), fraction, seed)


# -- maintenance reports -----------------------------------------------------

def maintenance_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.maintenance_breakdown(read_table(spark, tables_dir, "maintenance_logs"), read_table(spark, tables_dir, "assets"))


def maintenance_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.maintenance_by_type(read_table(spark, tables_dir, "maintenance_logs"), read_table(spark, tables_dir, "assets"))


def maintenance_cost_by_event_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.maintenance_cost_by_event_type(read_table(spark, tables_dir, "maintenance_logs"))


def top_maintenance_events(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return mt.top_maintenance_events(read_table(spark, tables_dir, "maintenance_logs"), k)


def technician_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.technician_workload(read_table(spark, tables_dir, "maintenance_logs"))


def open_maintenance_backlog(spark: SparkSession, tables_dir: str, as_of: str = "2023-12-31") -> DataFrame:
    return mt.open_maintenance_backlog(
        read_table(spark, tables_dir, "maintenance_logs"), read_table(spark, tables_dir, "assets"), as_of
    )


def plan_open_repairs(spark: SparkSession, tables_dir: str, as_of: str = "2023-12-31", crew_hours: float = 24.0) -> DataFrame:
    return mt.plan_open_repairs(
        read_table(spark, tables_dir, "maintenance_logs"), read_table(spark, tables_dir, "assets"), as_of, crew_hours
    )


def maintenance_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.maintenance_monthly_trend(read_table(spark, tables_dir, "maintenance_logs"), read_table(spark, tables_dir, "assets"))


def days_between_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.days_between_failures(read_table(spark, tables_dir, "maintenance_logs"), read_table(spark, tables_dir, "assets"))


def repair_effectiveness(spark: SparkSession, tables_dir: str, within_days: int = 30) -> DataFrame:
    return mt.repair_effectiveness(
        read_table(spark, tables_dir, "maintenance_logs"), read_table(spark, tables_dir, "assets"), within_days
    )


def maintenance_without_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    assets, readings, logs = read_fleet(spark, tables_dir)
    return mt.maintenance_without_readings(logs, readings, assets)


def maintenance_effect_on_efficiency(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    assets, readings, logs = read_fleet(spark, tables_dir)
    current = current_readings(readings, ["asset_id", "date", "efficiency"])
    return mt.maintenance_effect_on_efficiency(logs, current, assets, days)


# -- anomaly reports ---------------------------------------------------------

def sensor_anomalies(spark: SparkSession, tables_dir: str, limit: int = 500) -> DataFrame:
    return an.sensor_anomalies(_anomaly_input(spark, tables_dir), limit)


def sensor_anomalies_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.sensor_anomalies_all(_anomaly_input(spark, tables_dir))


def anomaly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.anomaly_summary(an.sensor_anomalies(_anomaly_input(spark, tables_dir)))


def anomaly_counts_by_asset_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.anomaly_counts_by_asset_month(an.sensor_anomalies_all(_anomaly_input(spark, tables_dir)))


def top_anomalous_assets(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return an.top_anomalous_assets(an.sensor_anomalies_all(_anomaly_input(spark, tables_dir)), k)


def fault_day_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.fault_day_runs(an.sensor_anomalies_all(_anomaly_input(spark, tables_dir)))


def monthly_anomaly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    assets, readings, _ = read_fleet(spark, tables_dir)
    return an.monthly_anomaly_trend(
        current_readings(readings, ["asset_id", "date", "temperature_c", "vibration_mm"]), assets
    )


def anomaly_rate_by_manufacturer(spark: SparkSession, tables_dir: str) -> DataFrame:
    assets, readings, _ = read_fleet(spark, tables_dir)
    return an.anomaly_rate_by_manufacturer(
        current_readings(readings, ["asset_id", "date", "temperature_c", "vibration_mm"]), assets
    )


# -- data quality audits -----------------------------------------------------

def _raw_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    assets, readings, logs = read_fleet(spark, tables_dir)
    return {"assets": assets, "sensor_readings": readings, "maintenance_logs": logs}


def audit_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.audit_unique_keys(_raw_tables(spark, tables_dir))


def audit_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.audit_not_null(_raw_tables(spark, tables_dir))


def audit_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.audit_foreign_keys(_raw_tables(spark, tables_dir))


def audit_value_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.audit_value_domains(_raw_tables(spark, tables_dir))


def exact_repeat_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.exact_repeat_counts(_raw_tables(spark, tables_dir))


# -- feed health -------------------------------------------------------------

def asset_day_calendar(spark: SparkSession, tables_dir: str, start: str = "2023-01-01", end: str = "2023-12-31") -> DataFrame:
    return fd.asset_day_calendar(read_table(spark, tables_dir, "assets"), start, end)


def missing_reading_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.missing_reading_days(read_table(spark, tables_dir, "sensor_readings"), read_table(spark, tables_dir, "assets"))


def reading_completeness(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    return fd.reading_completeness(
        read_table(spark, tables_dir, "sensor_readings"), read_table(spark, tables_dir, "assets"), year
    )


def late_readings(spark: SparkSession, tables_dir: str, late_after_hours: float = 48) -> DataFrame:
    return fd.late_readings(read_table(spark, tables_dir, "sensor_readings"), late_after_hours)


def reading_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.reading_versions(read_table(spark, tables_dir, "sensor_readings"))


def asset_reporting_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.asset_reporting_span(read_table(spark, tables_dir, "sensor_readings"), read_table(spark, tables_dir, "assets"))


def silent_assets(spark: SparkSession, tables_dir: str, as_of=None, quiet_days: int = 3) -> DataFrame:
    return fd.silent_assets(
        read_table(spark, tables_dir, "sensor_readings"), read_table(spark, tables_dir, "assets"), as_of, quiet_days
    )


def fleet_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.fleet_composition(read_table(spark, tables_dir, "assets"), read_table(spark, tables_dir, "sensor_readings"))


def profile_sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.profile_sensor_readings(read_table(spark, tables_dir, "sensor_readings"))


def daily_fleet_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.daily_fleet_output(
        listed_current(spark, tables_dir, ["asset_id", "date", "output_kw", "efficiency"], ["asset_type"])
    )


def rolling_7day_efficiency(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    return fd.rolling_efficiency(listed_current(spark, tables_dir, ["asset_id", "date", "efficiency"]), days)


# -- seasonality ---------------------------------------------------------------

def seasonal_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.seasonal_efficiency(listed_current(spark, tables_dir, ["asset_id", "date", "efficiency"], ["asset_type"]))


def efficiency_vs_expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.efficiency_vs_expected(seasonal_efficiency(spark, tables_dir))


def efficiency_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.efficiency_change_drivers(efficiency_vs_expected(spark, tables_dir), read_table(spark, tables_dir, "assets"))


# -- approximate and robust statistics -------------------------------------------

def approx_efficiency_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    return ax.approx_efficiency_quantiles(
        listed_current(spark, tables_dir, ["asset_id", "date", "efficiency"], ["asset_type"]), accuracy
    )


def approx_distinct_reporting_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ax.approx_distinct_reporting_assets(read_table(spark, tables_dir, "sensor_readings"))


def approx_top_anomaly_assets(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return ax.approx_top_anomaly_assets(an.sensor_anomalies_all(_anomaly_input(spark, tables_dir)), k)


def sigma_clipped_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ax.sigma_clipped_efficiency(listed_current(spark, tables_dir, ["asset_id", "date", "efficiency"]))


# -- learned views -------------------------------------------------------------

def asset_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    return ml.asset_profile_clusters(metrics(spark, tables_dir), k)


def failure_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    assets, readings, logs = read_fleet(spark, tables_dir)
    current = listed(
        current_readings(readings, ["asset_id", "date", "efficiency", "temperature_c", "vibration_mm", "uptime_hours"]),
        assets,
        ["asset_type", "capacity_kw"],
    )
    jobs = unique_jobs(logs, ["log_id", "asset_id", "date", "maintenance_type"])
    return ml.failure_risk_model(ml.failure_examples(current, jobs))


def efficiency_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.efficiency_forecast(metrics(spark, tables_dir))


def learned_reading_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.learned_reading_anomalies(
        listed_current(
            spark,
            tables_dir,
            ["asset_id", "date", "output_kw", "efficiency", "temperature_c", "vibration_mm", "uptime_hours"],
            ["asset_type", "capacity_kw"],
        )
    )


# -- faults, repairs and their causes ------------------------------------------------

def _last_log_date(logs: DataFrame) -> DataFrame:
    return logs.select(F.max("date"))


def fault_response_times(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Which fault episodes were followed by a failure repair, and how soon."""
    assets, _, logs = read_fleet(spark, tables_dir)
    jobs = listed_jobs(logs, assets, ["log_id", "asset_id", "date", "maintenance_type"])
    return fr.fault_response_times(fault_day_runs(spark, tables_dir), jobs, _last_log_date(logs), days)


def output_lost_to_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What fault days cost each asset in output."""
    return fr.output_lost_to_faults(listed_current(spark, tables_dir, ["asset_id", "date", "output_kw", "temperature_c", "vibration_mm"]))


def failure_free_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long assets run after each kind of job before they fail again."""
    assets, _, logs = read_fleet(spark, tables_dir)
    jobs = listed_jobs(logs, assets, ["log_id", "asset_id", "date", "maintenance_type"], ["asset_type"])
    return fr.failure_free_time(jobs, _last_log_date(logs))


def alert_limit_backtest(spark: SparkSession, tables_dir: str, vibration_limits=fr.VIBRATION_LIMITS,
                         temperature_limits=fr.TEMPERATURE_LIMITS, days: int = 7) -> DataFrame:
    """How well each pair of alert limits would have warned of the repairs of the log."""
    assets, _, logs = read_fleet(spark, tables_dir)
    readings = listed_current(spark, tables_dir, ["asset_id", "date", "temperature_c", "vibration_mm"])
    jobs = listed_jobs(logs, assets, ["log_id", "asset_id", "date", "maintenance_type"])
    return fr.alert_limit_backtest(readings, jobs, _last_log_date(logs), vibration_limits, temperature_limits, days)


def asset_health_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One score per asset and month from efficiency gap, anomaly rate and open repairs."""
    assets, _, logs = read_fleet(spark, tables_dir)
    readings = listed_current(
        spark, tables_dir, ["asset_id", "date", "efficiency", "temperature_c", "vibration_mm"], ["asset_type"]
    )
    jobs = listed_jobs(logs, assets, ["log_id", "asset_id", "date", "maintenance_type", "resolved"])
    return fr.asset_health_score(readings, se.efficiency_vs_expected(se.seasonal_efficiency(readings)), jobs)


def technician_resolution_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.technician_resolution_rate(read_table(spark, tables_dir, "maintenance_logs"), read_table(spark, tables_dir, "assets"))


def maintenance_cost_forecast(spark: SparkSession, tables_dir: str, next_month: str = "2024-01") -> DataFrame:
    """Each month's maintenance cost per asset type as the months before would have forecast it."""
    assets, _, logs = read_fleet(spark, tables_dir)
    jobs = listed_jobs(logs, assets, ["log_id", "asset_id", "date", "cost_cad"], ["asset_type"])
    return co.maintenance_cost_forecast(co.monthly_costs(jobs, assets, next_month), next_month=next_month)


def failure_causes_from_notes(spark: SparkSession, tables_dir: str, causes: int = 16) -> DataFrame:
    """Failure repairs grouped by what their notes say was found."""
    assets, _, logs = read_fleet(spark, tables_dir)
    jobs = listed_jobs(logs, assets, ["log_id", "asset_id", "date", "maintenance_type", "notes"], ["asset_type"])
    return nt.failure_causes(jobs, causes)
