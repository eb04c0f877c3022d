"""Hand-computed cases for the fleet semantics, on small tables built in the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridpulse.functions.measures import exact_mean, exact_sum, half_even, half_up
from gridpulse.operators import anomalies as an
from gridpulse.operators import feed as fd
from gridpulse.operators import maintenance as mt
from gridpulse.operators import reports as rp
from gridpulse.operators import seasonality as se
from gridpulse.operators.cleaning import current_readings
from gridpulse.operators.rollups import efficiency_metrics
from gridpulse.plans.exports import load_csv_exports
from gridpulse.schemas import ASSETS, MAINTENANCE_LOGS, SENSOR_READINGS

D = dt.date
UTC = dt.timezone.utc


def ts(day, hour=1):
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=UTC)


def reading(asset, day, eff, out, up, temp=40.0, vib=0.5, reported=None, month="unused"):
    rid = f"{asset}-{day:%Y%m%d}"
    return (rid, asset, day, out, eff, temp, vib, up, reported or ts(day + dt.timedelta(days=1)), month)


def job(log_id, asset, day, cost, hours, resolved, kind="Preventive"):
    return (log_id, asset, day, kind, hours, cost, "Tech_01", resolved, "note — é", day.strftime("%Y-%m"))


@pytest.fixture
def one_asset(spark):
    # Made-up register, readings and jobs for the test (the hand-computed case).
    assets = spark.createDataFrame(
        [("WTG-001", "Wind Turbine", "Northern Grid", 2000.0, 2010, "Maker", 12.0)], ASSETS
    )
    readings = spark.createDataFrame(
        [
            reading("WTG-001", D(2023, 1, 1), 0.8, 720.0, 24.0),
            reading("WTG-001", D(2023, 1, 2), 0.6, 1440.0, 18.0),
            reading("WTG-001", D(2023, 2, 1), 1.0, 720.0, 12.0),
            # An older version of 1 January delivered later: never current.
            reading("WTG-001", D(2023, 1, 1), 0.1, 1.0, 1.0, reported=ts(D(2023, 1, 1), 5)),
            # An exact repeat of a delivery.
            reading("WTG-001", D(2023, 2, 1), 1.0, 720.0, 12.0),
            # A reading of an asset the register lacks.
            reading("XYZ-999", D(2023, 1, 1), 0.5, 10.0, 10.0),
        ],
        SENSOR_READINGS,
    )
    logs = spark.createDataFrame(
        [
            job("MNT-0001", "WTG-001", D(2023, 1, 5), 100.50, 2.0, True),
            job("MNT-0002", "WTG-001", D(2023, 1, 20), 200.25, 3.5, False),
            job("MNT-0002", "WTG-001", D(2023, 1, 20), 200.25, 3.5, False),
            job("MNT-0003", "WTG-001", D(2023, 3, 1), 999.00, 8.0, None),
        ],
        MAINTENANCE_LOGS,
    )
    return assets, readings, logs


def test_monthly_metrics_hand_computed(spark, one_asset):
    assets, readings, logs = one_asset
    rows = {r.month: r for r in efficiency_metrics(readings, logs, assets).collect()}
    assert set(rows) == {"2023-01", "2023-02"}  # March has jobs but no readings
    jan, feb = rows["2023-01"], rows["2023-02"]
    assert (jan.avg_efficiency, jan.total_output_kwh, jan.avg_uptime, jan.peak_output_kw) == (0.7, 2160.0, 21.0, 1440.0)
    assert (jan.maintenance_events, jan.total_maintenance_cost, jan.maintenance_hours) == (2, 300.75, 5.5)
    assert (jan.availability_pct, jan.capacity_factor_pct) == (87.5, 0.15)
    assert (feb.avg_efficiency, feb.maintenance_events, feb.total_maintenance_cost) == (1.0, 0, 0.0)
    assert (feb.availability_pct, feb.capacity_factor_pct) == (50.0, 0.05)


def test_ranking_and_breakdown_hand_computed(spark, one_asset):
    assets, readings, logs = one_asset
    m = efficiency_metrics(readings, logs, assets)
    r = rp.asset_performance_ranking(m).first()
    assert (r.ytd_efficiency_pct, r.ytd_output_mwh, r.ytd_maintenance_events, r.ytd_cost_cad, r.ytd_availability_pct) == (
        85.0, 2.88, 2, 300.75, 68.75
    )
    b = mt.maintenance_breakdown(logs, assets).first()
    assert (b.event_count, b.avg_duration_hrs, b.total_cost_cad, b.resolution_rate_pct) == (3, 4.5, 1299.75, 33.3)


def test_flag_threshold_compares_rounded_value(spark):
    rows = [(f"A{i}", "Wind Turbine", "Northern Grid", pct, 1.0, 1, 1.0, 1.0)
            for i, pct in enumerate([78.0, 78.0, 77.99, 70.0, 69.99])]
    ranking = spark.createDataFrame(
        rows,
        "asset_id string, asset_type string, region string, ytd_efficiency_pct double, ytd_output_mwh double, "
        "ytd_maintenance_events long, ytd_cost_cad double, ytd_availability_pct double",
    )
    flags = {r.asset_id: r.flag_reason for r in rp.flag_underperformers(ranking).collect()}
    assert flags == {"A2": "Below threshold", "A3": "Below threshold", "A4": "Critical (<70%)"}
    assert {r.asset_id for r in rp.flag_underperformers(ranking, 0.55).collect()} == set()


def test_rank_ties_leave_gaps(spark):
    m = spark.createDataFrame(
        [("A", "2023-01", 0.8), ("B", "2023-01", 0.8), ("C", "2023-01", 0.80001)],
        "asset_id string, month string, avg_efficiency double",
    ).select(
        "asset_id", "month", "avg_efficiency", F.lit(1.0).alias("total_output_kwh"), F.lit(0).cast("long").alias("maintenance_events"),
        F.lit(0.0).alias("total_maintenance_cost"), F.lit(90.0).alias("availability_pct"),
        F.lit("Wind Turbine").alias("asset_type"), F.lit("Northern Grid").alias("region"),
    )
    ranks = {r.asset_id: (r.efficiency_rank_asc, r.ytd_avg_efficiency_pct) for r in rp.asset_efficiency_rank(m).collect()}
    assert ranks == {"A": (1, 80.0), "B": (1, 80.0), "C": (3, 80.0)}


def _anomaly_rows(spark, pairs):
    rows = [("WTG-001", D(2023, 1, 1) + dt.timedelta(days=i), t, v, 0.5, "Wind Turbine", "Northern Grid")
            for i, (v, t) in enumerate(pairs)]
    return spark.createDataFrame(
        rows, "asset_id string, date date, temperature_c double, vibration_mm double, efficiency double, "
              "asset_type string, region string"
    )


def test_anomaly_limits_are_strict_and_null_safe(spark):
    df = _anomaly_rows(spark, [(2.5, 70.0), (2.501, 70.0), (2.5, 70.1), (2.501, 70.1), (3.0, None), (None, None)])
    got = [(r.vibration_mm, r.temperature_c, r.risk_level) for r in an.sensor_anomalies_all(df).orderBy("date").collect()]
    assert got == [(2.501, 70.0, "Medium Risk"), (2.5, 70.1, "Medium Risk"), (2.501, 70.1, "High Risk"),
                   (3.0, None, "Medium Risk")]


def test_anomaly_cap_counts_after_limit(spark):
    df = _anomaly_rows(spark, [(3.0 + i / 1000, 80.0) for i in range(600)])
    top = an.sensor_anomalies(df)
    assert top.count() == 500
    summary = an.anomaly_summary(top).first()
    assert (summary.total_anomalous_readings, summary.high_risk_readings) == (500, 500)
    assert "TakeOrderedAndProject" in top._jdf.queryExecution().executedPlan().toString()


def test_rounding_conventions(spark):
    row = spark.range(1).select(
        half_up(F.lit(0.125), 2).alias("a"), half_up(F.lit(1.005), 2).alias("b"),
        half_even(F.lit(0.125), 2).alias("c"), half_even(F.lit(1.005), 2).alias("d"),
    ).first()
    assert (row.a, row.b, row.c, row.d) == (0.13, 1.01, 0.12, 1.0)


def test_sums_keep_every_digit_in_any_order(spark):
    values = [0.123456789012, 1e11, 0.1, 0.2, None, -1e11]
    for order in (values, values[::-1]):
        row = spark.createDataFrame([(v,) for v in order], "x double").agg(exact_sum("x").alias("s"), exact_mean("x").alias("m")).first()
        assert (row.s, row.m) == (0.423456789012, 0.423456789012 / 5)


def test_null_output_month_and_zero_capacity(spark):
    assets = spark.createDataFrame([("SPV-001", "Solar Array", "Eastern Grid", 0.0, None, None, None)], ASSETS)
    readings = spark.createDataFrame([reading("SPV-001", D(2023, 5, 1), 0.5, None, 20.0)], SENSOR_READINGS)
    logs = spark.createDataFrame([], MAINTENANCE_LOGS)
    r = efficiency_metrics(readings, logs, assets).first()
    assert (r.total_output_kwh, r.peak_output_kw, r.capacity_factor_pct) == (0.0, None, None)


def test_empty_metrics_summary(spark):
    assets = spark.createDataFrame([], ASSETS)
    m = efficiency_metrics(spark.createDataFrame([], SENSOR_READINGS), spark.createDataFrame([], MAINTENANCE_LOGS), assets)
    s = rp.fleet_summary(m).first()
    assert (s.total_output_mwh, s.avg_fleet_efficiency, s.avg_availability_pct, s.total_maintenance_cost, s.total_assets) == (
        0.0, None, None, 0.0, 0
    )
    assert rp.monthly_fleet_trend(m).count() == 0


def test_calendar_leap_days_and_empty_range(spark):
    assets = spark.createDataFrame(
        [("A-1", "Substation", "Eastern Grid", 1.0, None, None, None), ("B-2", "Substation", "Eastern Grid", 1.0, None, None, None)],
        ASSETS,
    )
    grid = fd.asset_day_calendar(assets, "2024-02-28", "2024-03-01").collect()
    assert len(grid) == 6
    assert {r.reading_id for r in grid if r.asset_id == "A-1"} == {"A-1-20240228", "A-1-20240229", "A-1-20240301"}
    assert fd.asset_day_calendar(assets, "2024-03-01", "2024-02-28").count() == 0


def test_seasonal_curve_examples(spark):
    rows = [("r1", "W", D(2023, 1, 30), 0.9, "Wind Turbine"), ("r2", "S", D(2023, 3, 21), 0.9, "Solar Array"),
            ("r3", "X", D(2023, 7, 1), 0.9, "Substation")]
    df = spark.createDataFrame(rows, "reading_id string, asset_id string, date date, efficiency double, asset_type string")
    got = {r.asset_id: (r.seasonal_factor, r.base_efficiency, r.expected_efficiency) for r in se.seasonal_efficiency(df).collect()}
    assert got["W"][0] == pytest.approx(1.15) and got["W"][2] == 1.0
    assert got["S"][0] == pytest.approx(1.0) and got["S"][2] == pytest.approx(0.9)
    assert got["X"] == (1.0, 0.9, 0.9)


def test_current_version_survives_late_older_delivery(spark, one_asset):
    _, readings, _ = one_asset
    cur = {r.reading_id: r for r in current_readings(readings).collect()}
    assert cur["WTG-001-20230101"].efficiency == 0.8
    assert cur["WTG-001-20230101"].month == "2023-01"
    assert len(cur) == 4


def test_csv_export_parses_declared_schema(spark, tmp_path):
    path = tmp_path / "logs.csv"
    # A made-up export: True/False booleans, an empty double, an em dash, quoted text and a trailing month.
    path.write_text(
        "log_id,asset_id,date,maintenance_type,duration_hours,cost_cad,technician,resolved,notes,month\n"
        'MNT-0001,WTG-001,2023-01-05,Preventive,2.0,,Tech_01,True,"Blade check — ok, ""fine""",2023-01\n'
        "MNT-0002,WTG-001,2023-02-06, Corrective ,3.5,120.5,tech_02 ,False,,\n",
        encoding="utf-8",
    )
    rows = load_csv_exports(spark, str(path)).orderBy("log_id").collect()
    assert rows[0].cost_cad is None and rows[0].resolved is True and rows[0].notes == 'Blade check — ok, "fine"'
    assert rows[1].maintenance_type == " Corrective " and rows[1].resolved is False and rows[1].month == "2023-02"
    bad = tmp_path / "bad.csv"
    bad.write_text(
        "log_id,asset_id,date,maintenance_type,duration_hours,cost_cad,technician,resolved,notes,month\n"
        "MNT-0003,WTG-001,not-a-date,Preventive,x,1.0,Tech_01,True,n,2023-01\n",
        encoding="utf-8",
    )
    with pytest.raises(Exception, match="MNT-0003"):
        load_csv_exports(spark, str(bad)).collect()
