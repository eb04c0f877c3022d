"""Incremental refresh of the asset-month metrics.

The first run builds the metrics from deliveries reported before a cutoff
and stores them partitioned by month. A later run takes the deliveries
reported at or after the cutoff, finds the asset-months they touch (any later
delivery is new or supersedes an earlier version), recomputes exactly those
asset-months from the whole feed and merges them into the stored table by
(asset_id, month). Asset-months no later delivery touches keep their
first-run rows; the table is partitioned by month and a hash bucket of the
asset id, and only partitions holding an affected asset-month are rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.functions.fleet import month_of
from gridpulse.operators.rollups import efficiency_metrics
from gridpulse.session import run_dir
from gridpulse.sources.merge import asset_bucket, read_partitioned, upsert_partitioned, write_partitioned
from gridpulse.sources.tables import read_fleet

METRIC_COLUMNS = (
    "asset_id",
    "month",
    "avg_efficiency",
    "total_output_kwh",
    "avg_uptime",
    "peak_output_kw",
    "maintenance_events",
    "total_maintenance_cost",
    "maintenance_hours",
    "asset_type",
    "region",
    "capacity_kw",
    "availability_pct",
    "capacity_factor_pct",
)

PARTITIONS = ["part_month", "bucket"]
# Hash buckets of the asset id per month partition.
BUCKETS = 16


def _partitioned(m: DataFrame) -> DataFrame:
    return m.withColumn("part_month", F.col("month")).withColumn("bucket", asset_bucket(BUCKETS))


def first_run(readings: DataFrame, logs: DataFrame, assets: DataFrame, path: str, cutoff: dt.datetime) -> None:
    """Store the metrics of deliveries reported before ``cutoff``."""
    early = readings.where(F.col("reported_at") < F.lit(cutoff))
    write_partitioned(_partitioned(efficiency_metrics(early, logs, assets)), path, PARTITIONS)


def merge_run(readings: DataFrame, logs: DataFrame, assets: DataFrame, path: str, cutoff: dt.datetime) -> None:
    """Recompute the asset-months touched by deliveries at or after ``cutoff`` and merge them."""
    late = readings.where(F.col("reported_at") >= F.lit(cutoff))
    touched = late.select("asset_id", month_of("date").alias("month")).distinct()
    affected_readings = readings.withColumn("month", month_of("date")).join(touched, ["asset_id", "month"], "left_semi")
    recomputed = efficiency_metrics(affected_readings, logs, assets)
    upsert_partitioned(_partitioned(recomputed), path, ["asset_id", "month"], PARTITIONS,
                       [*METRIC_COLUMNS, *PARTITIONS])


def incremental_efficiency_metrics_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                       cutoff: dt.datetime | None = None) -> DataFrame:
    """Run the first build and the merge, and return the stored table."""
    cutoff = cutoff or dt.datetime(2023, 12, 1, tzinfo=dt.timezone.utc)
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=dt.timezone.utc)
    path = f"{(out_dir.rstrip('/') if out_dir else run_dir(spark, 'incremental_efficiency_metrics'))}/efficiency_metrics"
    assets, readings, logs = read_fleet(spark, tables_dir)
    first_run(readings, logs, assets, path, cutoff)
    merge_run(readings, logs, assets, path, cutoff)
    return read_partitioned(spark, path).select(*METRIC_COLUMNS)
