"""Streaming jobs end with the batch answer under any file split, order, restarts and replays."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from gridpulse.operators.feed import DAILY_FLEET_OUTPUT_SQL
from gridpulse.operators.maintenance import MAINTENANCE_COST_BY_EVENT_TYPE_SQL
from gridpulse.plans import streams
from gridpulse.plans.storage import BUILD_EFFICIENCY_METRICS_SQL, INGEST_SENSOR_READINGS_SQL
from gridpulse.sources.tables import read_table
from gridpulse.streaming import jobs

from fleet_checks import assert_same_rows, duckdb_over, rows_of, tables_dir

PIECES = 5


def _split(spark, directory, name, out):
    """Write one table as several files in shuffled row order."""
    df = read_table(spark, directory, name)
    df.orderBy(F.rand(7)).repartition(PIECES).write.parquet(out)
    return sorted(glob.glob(f"{out}/part-*.parquet"))


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    directory = tables_dir("sf0.001")
    root = str(tmp_path_factory.mktemp("feed"))
    return {
        "dir": directory,
        "con": duckdb_over(directory),
        "readings": _split(spark, directory, "sensor_readings", f"{root}/readings"),
        "jobs": _split(spark, directory, "maintenance_logs", f"{root}/jobs"),
    }


def _land(files, landing, replay=False):
    """Land files one stage at a time; with replay, one file also arrives again under a new name."""
    os.makedirs(landing, exist_ok=True)
    yield
    for i, path in enumerate(files):
        shutil.copy(path, f"{landing}/{i:03d}.parquet")
        if i % 2 == 1:
            yield
    if replay:
        shutil.copy(files[0], f"{landing}/replayed.parquet")
    yield


def _run_in_stages(run, files, landing, replay=False):
    result = None
    for _ in _land(files, landing, replay):
        if glob.glob(f"{landing}/*.parquet"):
            result = run()
    return result


@pytest.mark.parametrize("replay", [False, True])
def test_stream_ingest_matches_batch(spark, feed, scratch_dir, replay):
    assets = read_table(spark, feed["dir"], "assets")
    landing = f"{scratch_dir}/landing"
    run = lambda: jobs.stream_ingest_sensor_readings(spark, landing, assets, f"{scratch_dir}/out", max_files_per_trigger=1)
    assert_same_rows(_run_in_stages(run, feed["readings"], landing, replay), feed["con"], INGEST_SENSOR_READINGS_SQL)


def test_stream_metrics_and_daily_output_match_batch(spark, feed, scratch_dir):
    assets = read_table(spark, feed["dir"], "assets")
    logs = read_table(spark, feed["dir"], "maintenance_logs")
    landing = f"{scratch_dir}/landing"
    run = lambda: jobs.stream_efficiency_metrics(spark, landing, logs, assets, f"{scratch_dir}/m", max_files_per_trigger=2)
    assert_same_rows(_run_in_stages(run, feed["readings"], landing, True), feed["con"], BUILD_EFFICIENCY_METRICS_SQL)
    landing2 = f"{scratch_dir}/landing2"
    run2 = lambda: jobs.stream_daily_fleet_output(spark, landing2, assets, f"{scratch_dir}/d")
    assert_same_rows(_run_in_stages(run2, feed["readings"], landing2, True), feed["con"], DAILY_FLEET_OUTPUT_SQL)


def test_stream_alerts_and_quarantine(spark, feed, scratch_dir):
    assets = read_table(spark, feed["dir"], "assets")
    landing = f"{scratch_dir}/landing"
    run = lambda: jobs.stream_sensor_anomaly_alerts(spark, landing, assets, f"{scratch_dir}/a", max_files_per_trigger=1)
    alerts = _run_in_stages(run, feed["readings"], landing, True)
    assert_same_rows(alerts, feed["con"], jobs.STREAM_SENSOR_ANOMALY_ALERTS_SQL)
    run2 = lambda: jobs.stream_reading_quarantine(spark, landing, assets, f"{scratch_dir}/q")
    assert_same_rows(run2(), feed["con"], jobs.STREAM_READING_QUARANTINE_SQL)
    passed = spark.read.parquet(f"{scratch_dir}/q/passed").count()
    quarantined = spark.read.parquet(f"{scratch_dir}/q/quarantine").count()
    versions = feed["con"].execute("SELECT count(DISTINCT (reading_id, reported_at)) FROM sensor_readings").fetchone()[0]
    assert passed + quarantined == versions


def test_stream_cost_totals(spark, feed, scratch_dir):
    landing = f"{scratch_dir}/landing"
    run = lambda: jobs.stream_maintenance_cost_totals(spark, landing, f"{scratch_dir}/c", max_files_per_trigger=1)
    assert_same_rows(_run_in_stages(run, feed["jobs"], landing, True), feed["con"], MAINTENANCE_COST_BY_EVENT_TYPE_SQL)


def test_stream_delivery_counters(spark, feed, scratch_dir):
    landing = f"{scratch_dir}/landing"
    run = lambda: jobs.stream_hourly_delivery_counts(spark, landing, f"{scratch_dir}/h", max_files_per_trigger=2)
    assert_same_rows(_run_in_stages(run, feed["readings"], landing), feed["con"], jobs.STREAM_HOURLY_DELIVERY_COUNTS_SQL)
    run2 = lambda: jobs.stream_asset_last_seen(spark, landing, f"{scratch_dir}/s", max_files_per_trigger=2)
    assert_same_rows(run2(), feed["con"], jobs.STREAM_ASSET_LAST_SEEN_SQL)
    # Running again with nothing new changes nothing.
    assert_same_rows(run2(), feed["con"], jobs.STREAM_ASSET_LAST_SEEN_SQL)


def test_stream_watermark_sets_late_deliveries_aside(spark, feed, scratch_dir):
    landing = f"{scratch_dir}/landing"
    run = lambda: jobs.stream_late_reading_watermark(spark, landing, f"{scratch_dir}/w", 3, max_files_per_trigger=1)
    daily = _run_in_stages(run, feed["readings"], landing)
    late = spark.read.parquet(f"{scratch_dir}/w/late_deliveries").select("reading_id")
    on_time = spark.read.parquet(f"{scratch_dir}/w/on_time").select("reading_id").distinct()
    total = feed["con"].execute("SELECT count(DISTINCT reading_id) FROM sensor_readings").fetchone()[0]
    assert daily.agg(F.sum("readings")).first()[0] == on_time.count()
    assert on_time.union(late).distinct().count() == total
    assert daily.where("final").count() > 0


def _deliveries(spark, folder, rows):
    """Made-up deliveries, one file for each list, in order of arrival."""
    columns = "reading_id string, asset_id string, date string, output_kw double, efficiency double, reported_at string"
    for number, part in enumerate(rows):
        frame = spark.createDataFrame(part, columns).selectExpr(
            "reading_id", "asset_id", "cast(date as date) as date", "output_kw", "efficiency", "20.0D as temperature_c",
            "1.0D as vibration_mm", "24.0D as uptime_hours", "cast(reported_at as timestamp) as reported_at", "cast(null as string) as month",
        )
        frame.coalesce(1).write.parquet(f"{folder}/day={number}")
    return folder


def test_clean_feeds_pass_in_several_batches(spark, scratch_dir):
    days = [f"2023-03-{d:02d}" for d in (1, 2, 3)]
    feed = _deliveries(spark, f"{scratch_dir}/feed", [[(f"A-{d}", "A", d, 5.125, 0.5, f"{d} 23:00:00")] for d in days])
    assets = spark.createDataFrame([("A", "Wind Turbine", "North", 100.0)], "asset_id string, asset_type string, region string, capacity_kw double")
    options = {"max_files_per_trigger": 1}
    assert jobs.stream_ingest_sensor_readings(spark, feed, assets, f"{scratch_dir}/a", **options).count() == 3
    assert jobs.stream_daily_fleet_output(spark, feed, assets, f"{scratch_dir}/b", **options).count() == 3
    assert jobs.stream_reading_quarantine(spark, feed, assets, f"{scratch_dir}/c", **options).count() == 0
    assert spark.read.parquet(f"{scratch_dir}/c/passed").count() == 3


def test_late_deliveries_are_set_aside(spark, scratch_dir):
    feed = _deliveries(spark, f"{scratch_dir}/feed", [
        [("A-1", "A", "2023-03-01", 5.0, 0.5, "2023-03-02 01:00:00"), ("A-1", "A", "2023-03-01", 6.0, 0.5, "2023-03-02 02:00:00")],
        [("A-9", "A", "2023-03-09", 7.0, 0.5, "2023-03-10 01:00:00")],
        [("B-1", "B", "2023-03-01", 8.0, 0.5, "2023-03-11 01:00:00"), ("B-8", "B", "2023-03-08", 9.0, 0.5, "2023-03-11 01:00:00")],
    ])
    for name, files in (("single", 1), ("all", None)):
        rows = jobs.stream_late_reading_watermark(spark, feed, f"{scratch_dir}/{name}", max_files_per_trigger=files)
        assert sorted((str(r.date)[-2:], r.readings, r.output_kw_total, r.final) for r in rows.collect()) == [
            ("01", 1, 6.0, True), ("08", 1, 9.0, False), ("09", 1, 7.0, False),
        ]
        assert [r.reading_id for r in spark.read.parquet(f"{scratch_dir}/{name}/late_deliveries").collect()] == ["B-1"]


def test_alarm_board_follows_both_feeds(spark, feed, scratch_dir):
    assets = read_table(spark, feed["dir"], "assets")
    readings, repairs = f"{scratch_dir}/readings", f"{scratch_dir}/jobs"
    landings = zip(_land(feed["readings"], readings, replay=True), _land(feed["jobs"][::-1], repairs, replay=True))
    for _ in landings:
        board = jobs.stream_unattended_faults(spark, readings, repairs, assets, f"{scratch_dir}/board", buckets=1)
    assert_same_rows(board, feed["con"], jobs.STREAM_UNATTENDED_FAULTS_SQL)


def test_alarms_are_withdrawn_and_cleared(spark, scratch_dir):
    # Made-up deliveries: asset A has two faults, asset B one that a later version corrects.
    def land(name, frame):
        frame.coalesce(1).write.parquet(f"{scratch_dir}/{name}")

    def reading(asset, day, vibration, hour):
        return (f"{asset}-{day}", asset, f"2023-05-{day}", vibration, f"2023-05-{day} {hour}:00:00")

    def readings(*rows):
        frame = spark.createDataFrame(list(rows), "reading_id string, asset_id string, date string, vibration_mm double, reported_at string")
        return frame.selectExpr("reading_id", "asset_id", "cast(date as date) date", "1D output_kw", "1D efficiency", "80D temperature_c",
                                "vibration_mm", "1D uptime_hours", "cast(reported_at as timestamp) reported_at", "'' month")

    def repair(log_id, asset, day, kind):
        return spark.sql(f"SELECT '{log_id}' log_id, '{asset}' asset_id, DATE '2023-05-{day}' date, '{kind}' maintenance_type, false resolved")

    assets = spark.createDataFrame([("A",), ("B",)], "asset_id string")

    def board():
        rows = jobs.stream_unattended_faults(spark, f"{scratch_dir}/r/*", f"{scratch_dir}/j/*", assets, f"{scratch_dir}/out", buckets=2)
        return {r.asset_id: (r.unattended_faults, r.first_fault_date.day, r.last_fault_date.day) for r in rows.collect()}

    land("r/1", readings(reading("A", "10", 3.0, "20"), reading("A", "12", 3.0, "20"), reading("B", "10", 3.0, "20")))
    land("j/1", repair("J1", "A", "12", "Inspection"))
    assert board() == {"A": (2, 10, 12), "B": (1, 10, 10)}
    land("r/2", readings(reading("B", "10", 1.0, "22")))
    land("j/2", repair("J2", "A", "10", " EMERGENCY"))
    assert board() == {"A": (1, 12, 12)}
    land("r/3", readings(reading("B", "10", 3.0, "21")))
    land("j/3", repair("J3", "A", "13", "corrective"))
    assert board() == {} == board()


STREAMED_TABLES = (
    streams.stream_ingest_sensor_readings,
    streams.stream_asset_last_seen,
    streams.stream_daily_fleet_output,
    streams.stream_efficiency_metrics,
    streams.stream_hourly_delivery_counts,
    streams.stream_late_reading_watermark,
    streams.stream_maintenance_cost_totals,
    streams.stream_sensor_anomaly_alerts,
)


def test_tables_kept_as_folders_are_streamed_whole(spark, scratch_dir):
    source = tables_dir("sf0.001")
    for name in ("assets", "sensor_readings", "maintenance_logs"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in STREAMED_TABLES:
        rows = rows_of(job(spark, scratch_dir).collect())
        assert rows and rows == rows_of(job(spark, source).collect())
