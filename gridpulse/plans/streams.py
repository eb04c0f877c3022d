"""Streaming jobs run over a folder of fleet tables.

Each function streams the files of the reading feed ``sensor_readings.parquet``
or the job log ``maintenance_logs.parquet`` in ``tables_dir`` until everything
available has been processed, keeps its state and stored tables under a fresh folder of the shared working area, and returns the
stored result. Pointing the same job at a landing folder that keeps
receiving files, with the same output folder, continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.session import run_dir
from gridpulse.sources.tables import read_table, table_path
from gridpulse.streaming import jobs

READINGS = "sensor_readings"
JOBS = "maintenance_logs"
EVERY_FILE = "*"


def _feed(tables_dir: str, name: str) -> str:
    """Where a table's files are, whether it is one file or a folder of them.

    A stream takes a plain path for a folder; one with braces is a pattern, which matches both.
    """
    return table_path(tables_dir, f"{{{name}}}")


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else run_dir(spark, name)


def stream_ingest_sensor_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return jobs.stream_ingest_sensor_readings(
        spark, _feed(tables_dir, READINGS), read_table(spark, tables_dir, "assets"), _out(spark, out_dir, "stream_ingest"), EVERY_FILE
    )


def stream_efficiency_metrics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return jobs.stream_efficiency_metrics(
        spark,
        _feed(tables_dir, READINGS),
        read_table(spark, tables_dir, "maintenance_logs"),
        read_table(spark, tables_dir, "assets"),
        _out(spark, out_dir, "stream_metrics"),
        EVERY_FILE,
    )


def stream_daily_fleet_output(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return jobs.stream_daily_fleet_output(
        spark, _feed(tables_dir, READINGS), read_table(spark, tables_dir, "assets"), _out(spark, out_dir, "stream_daily"), EVERY_FILE
    )


def stream_sensor_anomaly_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return jobs.stream_sensor_anomaly_alerts(
        spark, _feed(tables_dir, READINGS), read_table(spark, tables_dir, "assets"), _out(spark, out_dir, "stream_alerts"), EVERY_FILE
    )


def stream_reading_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return jobs.stream_reading_quarantine(
        spark, _feed(tables_dir, READINGS), read_table(spark, tables_dir, "assets"), _out(spark, out_dir, "stream_quarantine"),
        EVERY_FILE,
    )


def stream_maintenance_cost_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return jobs.stream_maintenance_cost_totals(
        spark, _feed(tables_dir, JOBS), _out(spark, out_dir, "stream_costs"), EVERY_FILE
    )


def stream_hourly_delivery_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return jobs.stream_hourly_delivery_counts(
        spark, _feed(tables_dir, READINGS), _out(spark, out_dir, "stream_hourly"), EVERY_FILE
    )


def stream_asset_last_seen(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return jobs.stream_asset_last_seen(
        spark, _feed(tables_dir, READINGS), _out(spark, out_dir, "stream_last_seen"), pattern=EVERY_FILE
    )


def stream_late_reading_watermark(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return jobs.stream_late_reading_watermark(
        spark, _feed(tables_dir, READINGS), _out(spark, out_dir, "stream_watermark"), pattern=EVERY_FILE
    )


def stream_unattended_faults(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return jobs.stream_unattended_faults(
        spark, _feed(tables_dir, READINGS), _feed(tables_dir, JOBS), read_table(spark, tables_dir, "assets"), _out(spark, out_dir, "stream_faults"),
        EVERY_FILE, EVERY_FILE,
    )
