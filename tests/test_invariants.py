"""Invariants between reports, and results that do not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridpulse.operators import quality
from gridpulse.operators import reports as rp
from gridpulse.operators.rollups import efficiency_metrics
from gridpulse.sources.tables import read_fleet

from fleet_checks import rows_of, tables_dir


@pytest.fixture(scope="module")
def fleet(spark):
    return read_fleet(spark, tables_dir("odd"))


def test_metrics_unique_per_asset_month(fleet):
    assets, readings, logs = fleet
    m = efficiency_metrics(readings, logs, assets)
    assert m.count() == m.select("asset_id", "month").distinct().count()


def test_results_do_not_depend_on_partitioning(fleet):
    assets, readings, logs = fleet
    base = rows_of(rp.fleet_summary(efficiency_metrics(readings, logs, assets)).collect())
    shuffled = efficiency_metrics(readings.repartition(7, F.rand(5)), logs.repartition(3), assets)
    assert rows_of(rp.fleet_summary(shuffled).collect()) == base
    a = rows_of(efficiency_metrics(readings, logs, assets).collect())
    b = rows_of(efficiency_metrics(readings.orderBy(F.rand(9)).repartition(11), logs, assets).collect())
    assert a == b


def test_report_consistency(fleet):
    assets, readings, logs = fleet
    m = efficiency_metrics(readings, logs, assets)
    ranking = rp.asset_performance_ranking(m)
    flags = rp.flag_underperformers(ranking)
    assert flags.select("asset_id").subtract(ranking.select("asset_id")).count() == 0
    regional = rows_of(rp.regional_comparison(m).collect())
    renamed = rows_of(rp.regional_efficiency(m).collect())
    assert regional == renamed
    assert rp.regional_efficiency(m).columns[2] == "asset_count"
    trend_events = rp.monthly_fleet_trend(m).agg(F.sum("maintenance_events")).first()[0]
    ranking_events = ranking.agg(F.sum("ytd_maintenance_events")).first()[0]
    assert trend_events == ranking_events
    ordered = [r.ytd_efficiency_pct for r in ranking.collect()]
    assert ordered == sorted(ordered, key=lambda v: (v is not None, v))


def test_rows_are_dealt_out_before_repeats_are_counted(spark):
    table = spark.createDataFrame([("A", 1), ("A", 1), (None, 1), (None, 1), ("B", 2)], "name string, size int")
    counts = quality.exact_repeat_counts({name: table for name in ("assets", "sensor_readings", "maintenance_logs")})
    assert [tuple(r)[1:] for r in counts.collect()] == [(5, 3, 2)] * 3
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression") == 3
