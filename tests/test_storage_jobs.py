"""Stored-table jobs write, replace and read back the rows their reports promise."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from pyspark.sql.types import StructType

from gridpulse.operators.cleaning import counted_readings, current_readings
from gridpulse.plans import catalog, incremental, storage
from gridpulse.sources.tables import read_csv
from gridpulse.schemas import ASSETS, EFFICIENCY_METRICS, SENSOR_READINGS

from fleet_checks import assert_same_rows, duckdb_over, rows_of, tables_dir


@pytest.fixture(scope="module")
def small():
    directory = tables_dir("sf0.01")
    return directory, duckdb_over(directory)


def test_build_efficiency_metrics_stores_table_and_csv(spark, small, scratch_dir):
    directory, con = small
    stored = storage.build_efficiency_metrics_job(spark, directory, scratch_dir)
    assert_same_rows(stored, con, storage.BUILD_EFFICIENCY_METRICS_SQL)
    csv_back = read_csv(spark, f"{scratch_dir}/csv/efficiency_metrics", EFFICIENCY_METRICS)
    assert rows_of(csv_back.collect()) == rows_of(stored.collect())
    assert spark.catalog.tableExists("efficiency_metrics")
    # A second run replaces the content instead of appending to it.
    first_count = stored.count()
    again = storage.build_efficiency_metrics_job(spark, directory, scratch_dir)
    assert again.count() == first_count


def test_run_fleet_reports_summary_and_exports(spark, small, scratch_dir):
    directory, con = small
    summary = storage.run_fleet_reports_job(spark, directory, scratch_dir)
    assert_same_rows(summary, con, storage.RUN_FLEET_REPORTS_SQL)
    for name in storage.REPORT_EXPORTS:
        parts = sorted(glob.glob(f"{scratch_dir}/csv/{name}/part-*.csv"))
        assert parts, name
        if name in ("report_monthly_trend", "report_maintenance", "report_regional"):
            assert len(parts) == 1, name
        with open(parts[0], encoding="utf-8") as handle:
            assert handle.readline().strip(), name
    current = spark.read.parquet(f"{scratch_dir}/tables/current_readings")
    readings = con.execute("SELECT count(DISTINCT reading_id) FROM sensor_readings").fetchone()[0]
    assert current.count() == readings == current.select("reading_id").distinct().count()
    ranking = spark.read.option("header", True).option("inferSchema", True).csv(f"{scratch_dir}/csv/report_asset_ranking")
    values = [r.ytd_efficiency_pct for r in ranking.collect()]
    assert values == sorted(values, key=lambda v: (v is not None, v))


def test_ingest_sensor_readings(spark, small, scratch_dir):
    directory, con = small
    clean = storage.ingest_sensor_readings_job(spark, directory, scratch_dir)
    assert_same_rows(clean, con, storage.INGEST_SENSOR_READINGS_SQL)
    report = spark.read.parquet(f"{scratch_dir}/tables/sensor_readings_ingest_report").first()
    rows, versions = con.execute(
        "SELECT count(*), count(DISTINCT (reading_id, reported_at)) FROM sensor_readings"
    ).fetchone()
    assert report.rows_read == rows
    assert report.exact_repeats_dropped == rows - versions
    assert report.readings_kept == clean.count()
    quarantine = spark.read.parquet(f"{scratch_dir}/tables/sensor_readings_quarantine")
    assert quarantine.count() == report.readings_quarantined
    assert {r.reason for r in quarantine.select("reason").distinct().collect()} <= {"unknown_asset"}


def test_ingest_maintenance_logs(spark, small, scratch_dir):
    directory, con = small
    clean = storage.ingest_maintenance_logs_job(spark, directory, scratch_dir)
    assert_same_rows(clean, con, storage.INGEST_MAINTENANCE_LOGS_SQL)
    quarantine = spark.read.parquet(f"{scratch_dir}/tables/maintenance_logs_quarantine")
    expected = con.execute(
        "SELECT count(DISTINCT log_id) FROM maintenance_logs WHERE asset_id IS NULL "
        "OR asset_id NOT IN (SELECT asset_id FROM assets)"
    ).fetchone()[0]
    assert quarantine.count() == expected


def test_store_fleet_tables_round_trip(spark, small, scratch_dir):
    directory, con = small
    counts = storage.store_fleet_tables_job(spark, directory, scratch_dir)
    assert_same_rows(counts, con, storage.STORE_FLEET_TABLES_SQL)
    stored = spark.read.parquet(f"{scratch_dir}/tables/sensor_readings")
    assert dict(stored.dtypes)["date"] == "date"
    assert dict(stored.dtypes)["reported_at"] == "timestamp"


def test_readings_are_stored_once(spark, small, scratch_dir):
    directory, con = small
    storage.store_fleet_tables_job(spark, directory, scratch_dir)
    folders = {os.path.dirname(f) for f in glob.glob(f"{scratch_dir}/**/*.parquet", recursive=True)}
    held = {os.path.relpath(f, scratch_dir) for f in folders if "readings" in f and not f.endswith("report")}
    assert held == {"tables/sensor_readings", "tables/sensor_readings_quarantine"}
    readings = con.execute("SELECT count(DISTINCT reading_id) FROM sensor_readings").fetchone()[0]
    assert spark.table("sensor_readings_current").count() == readings


@pytest.mark.parametrize("cutoff", [dt.datetime(2023, 12, 1, tzinfo=dt.timezone.utc),
                                    dt.datetime(2023, 6, 15, 12, tzinfo=dt.timezone.utc)])
def test_incremental_refresh_equals_full_build(spark, small, scratch_dir, cutoff):
    directory, con = small
    merged = incremental.incremental_efficiency_metrics_job(spark, directory, scratch_dir, cutoff)
    assert_same_rows(merged, con, storage.BUILD_EFFICIENCY_METRICS_SQL)


def test_views_and_parameterised_sql(spark, small, scratch_dir):
    directory, con = small
    assert_same_rows(catalog.register_views_job(spark, directory, scratch_dir), con, catalog.REGISTER_VIEWS_SQL)
    assert_same_rows(catalog.sql_query(spark, directory, out_dir=scratch_dir), con, catalog.SQL_QUERY_SQL)
    ranked = spark.sql("SELECT count(*) AS n FROM v_asset_efficiency_rank WHERE efficiency_rank_asc = ?", args=[1])
    assert ranked.first().n >= 3


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    # A made-up export: other column order, one column missing, one unknown.
    (tmp_path / "log.csv").write_text('note,day,id,extra,done\n"",2024-01-02,1,x,True\n,,2,,False\n"two\nlines",2024-01-03,3,"",\n')
    rows = read_csv(spark, str(tmp_path), StructType.fromDDL("id long, day date, done boolean, note string, month string")).collect()
    assert [(r.id, str(r.day), r.done, r.note, r.month) for r in rows] == [
        (1, "2024-01-02", True, "", None), (2, "None", False, None, None), (3, "2024-01-03", None, "two\nlines", None),
    ]


def made_up_feed(spark, rows):
    """Made-up deliveries: reading number, asset, hour reported, output."""
    day = dt.date(2023, 5, 1)
    full = [(f"r{n}", asset, day, kw, 0.9, 20.0, 1.0, 24.0, dt.datetime(2023, 5, 2, hour), None) for n, asset, hour, kw in rows]
    return spark.createDataFrame(full, SENSOR_READINGS)


def test_versions_are_picked_and_counted_in_one_shuffle(spark):
    feed = made_up_feed(spark, [(1, "A", 1, 1.0), (1, "A", 3, 3.0), (1, "A", 3, 3.0), (1, "A", 2, 2.0), (2, "A", 1, 5.0), (3, "B", 1, None)])
    picked = counted_readings(feed)
    assert picked._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {r.reading_id: (r.output_kw, r.versions) for r in picked.collect()} == {"r1": (3.0, 3), "r2": (5.0, 1), "r3": (None, 1)}
    assert picked.drop("versions").exceptAll(current_readings(feed)).isEmpty()


@pytest.mark.parametrize("rows, report", [
    ([(1, "A", 1, 1.0), (1, "A", 3, 3.0), (1, "A", 3, 3.0), (2, "gone", 1, 5.0), (2, "gone", 2, 5.0)], (5, 2, 1, 1, 1)),
    ([(1, "A", 1, 1.0), (1, "A", 1, 1.0)], (2, 0, 1, 1, 0)),
    ([], (0, 0, 0, 0, 0)),
])
def test_ingestion_report_counts(spark, scratch_dir, rows, report):
    made_up_feed(spark, rows).write.parquet(f"{scratch_dir}/in/sensor_readings.parquet")
    spark.createDataFrame([("A", "Wind Turbine", "Northern Grid", 1.0, 2000, "x", None)], ASSETS).write.parquet(f"{scratch_dir}/in/assets.parquet")
    storage.ingest_sensor_readings_job(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    assert tuple(spark.table("sensor_readings_ingest_report").first()) == report
