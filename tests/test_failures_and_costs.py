"""Faults and repairs, health scores, technicians, cost forecasts and causes."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from gridpulse.operators import costs, failures, maintenance, reports, seasonality
from gridpulse.plans import batch

from fleet_checks import assert_close_rows, duckdb_over, tables_dir

CASES = {
    "fault_response_times": (batch.fault_response_times, failures.FAULT_RESPONSE_TIMES_SQL),
    "alert_limit_backtest": (batch.alert_limit_backtest, failures.ALERT_LIMIT_BACKTEST_SQL),
    "technician_resolution_rate": (batch.technician_resolution_rate, maintenance.TECHNICIAN_RESOLUTION_RATE_SQL),
    "output_lost_to_faults": (batch.output_lost_to_faults, failures.OUTPUT_LOST_TO_FAULTS_SQL),
    "failure_free_time": (batch.failure_free_time, failures.FAILURE_FREE_TIME_SQL),
    "plan_open_repairs": (batch.plan_open_repairs, maintenance.PLAN_OPEN_REPAIRS_SQL),
    "efficiency_change_drivers": (batch.efficiency_change_drivers, seasonality.EFFICIENCY_CHANGE_DRIVERS_SQL),
    "regional_capacity_factor_trend": (batch.regional_capacity_factor_trend, reports.REGIONAL_CAPACITY_FACTOR_TREND_SQL),
    "health values": (lambda spark, tables: batch.asset_health_score(spark, tables).drop("health_score"), failures.HEALTH_VALUES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference(spark, name, scale):
    job, sql = CASES[name]
    assert_close_rows(job(spark, tables_dir(scale)), duckdb_over(tables_dir(scale)), sql)


def test_days_before_repairs_are_never_broadcast(spark):
    plan = batch.alert_limit_backtest(spark, tables_dir("sf0.01"))._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "date" in line]
    assert len(joins) == 2 and all("SortMergeJoin" in line for line in joins)


def test_long_episodes_find_each_repair_once(spark):
    day = lambda n: dt.date(2023, 1, 1) + dt.timedelta(n)
    episodes = spark.createDataFrame([("A", day(0), day(200), 3), ("A", day(300), day(300), 0), ("B", day(5), day(6), 1)], "asset_id string, start_date date, end_date date, high_risk_days long")
    repairs = [("A", day(d), " corrective") for d in (0, 27, 28, 28, 207, 208, 299)] + [("A", day(100), "Inspection"), ("B", day(4), "Emergency")]
    jobs = spark.createDataFrame(repairs, "asset_id string, date date, maintenance_type string")
    last = spark.createDataFrame([(day(208),)], "last date")
    rows = failures.fault_response_times(episodes, jobs, last).orderBy("asset_id", "start_date").collect()
    assert [(r.repairs, r.first_repair_date, r.days_to_repair, r.window_complete) for r in rows] == [(5, day(0), 0, True), (0, None, None, False), (0, None, None, True)]


def test_health_score_respects_dominance(spark):
    rng = np.random.default_rng(2)
    rows = [(float(g), float(r), int(n)) for g, r, n in zip(rng.normal(0, 0.3, 60), rng.random(60), rng.integers(0, 400, 60))]
    worse = [(g - 0.0011, r, n) for g, r, n in rows] + [(g, r + 0.0011, n) for g, r, n in rows] + [(g, r, n + 1) for g, r, n in rows]
    score = lambda values: [r[0] for r in spark.createDataFrame(values, "efficiency_gap double, anomaly_rate double, open_repairs long").select(failures.health_score()).collect()]
    best = score(rows)
    assert all(0 <= b <= 100 for b in best)
    assert all(w < b for w, b in zip(score(worse), best * 3))
    assert score([(None, 0.0, 0)]) == score([(0.0, 0.0, 0)])


def test_forecasts_use_earlier_months_only():
    rng = np.random.default_rng(3)
    known = rng.gamma(3.0, 100.0, 24)
    forecasts = costs.walk_forward(known)
    for months in range(1, 24):
        assert np.allclose(costs.walk_forward(known[:months]), forecasts[:months])
    assert costs.smoothed(np.array([4.0, 8.0, 3.0]), 0.0).tolist() == [4.0, 6.0, 5.0]


def test_cost_forecast_beats_last_month(spark):
    rows = batch.maintenance_cost_forecast(spark, tables_dir("sf0.01")).toPandas()
    assert len(rows) == 30 and rows.predicted_cost_cad.notna().all() and rows.naive_cost_cad.notna().all()
    assert set(rows.month[rows.actual_cost_cad.isna()]) == {"2024-01"}
    known = rows.dropna()
    errors = lambda forecast: (known[forecast] - known.actual_cost_cad).abs().mean()
    assert errors("predicted_cost_cad") < errors("naive_cost_cad")


def test_cost_forecast_without_jobs(spark):
    assets = spark.createDataFrame([("A", "Substation")], "asset_id string, asset_type string")
    jobs = spark.createDataFrame([], "asset_type string, date date, cost_cad double")
    rows = costs.maintenance_cost_forecast(costs.monthly_costs(jobs, assets, "2024-01")).collect()
    assert [(r.month, r.predicted_cost_cad, r.actual_cost_cad) for r in rows] == [("2024-01", 0.0, None)]


def test_sampled_summary_stays_close_for_every_seed(spark, scratch_dir):
    batch.metrics(spark, tables_dir("sf0.1")).write.parquet(f"{scratch_dir}/metrics")
    m = spark.read.parquet(f"{scratch_dir}/metrics")
    whole = np.array(reports.sampled_fleet_summary(m, 1.0).first())
    assert whole[0] == m.count() >= 10_000
    samples = np.array([reports.sampled_fleet_summary(m, 0.1, seed).first() for seed in range(40)])
    assert (abs(samples[:, 0] - whole[0] / 10) <= 8).all() and len(set(samples[:, 1])) > 5
    errors = abs(samples[:, 1:] / whole[1:] - 1).max(axis=0)
    assert (errors < 0.05).all(), errors


def test_effects_add_up_to_the_change(spark):
    rows = batch.efficiency_change_drivers(spark, tables_dir("sf0.01")).where("continuing_assets > 0").toPandas()
    effects = rows[["joined_effect", "left_effect", "season_effect", "own_effect"]].sum(axis=1)
    assert len(rows) > 20 and abs(effects - rows.change).max() < 1e-7
