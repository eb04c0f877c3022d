"""Stored-table jobs: the monthly metrics build, ingestion, persistence, report run.

Every job takes the folder holding the raw tables and an output folder, both
as arguments. Stored tables are Parquet, registered in the session catalog
and replaced on each run; CSV exports carry a header row and are overwritten.
Results are read back from the written files, which both proves the write
and cuts the lineage so that later steps reuse the stored data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from gridpulse.functions import reference_sql as q
from gridpulse.functions.fleet import canonical_job_type, month_of
from gridpulse.operators import anomalies as an
from gridpulse.operators import maintenance as mt
from gridpulse.operators import reports as rp
from gridpulse.operators.cleaning import counted_readings, current_readings, listed, unique_jobs, unlisted
from gridpulse.operators.rollups import (
    EFFICIENCY_METRICS_CTE,
    EFFICIENCY_METRICS_SQL,
    METRIC_INPUT_COLUMNS,
    metrics_from_current,
)
from gridpulse.session import run_dir
from gridpulse.sources.tables import read_fleet, read_table, store_table, write_csv


@dataclass
class StoredOutput:
    """Where a job wrote its tables and CSV files."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def csv(self, name: str) -> str:
        return f"{self.root}/csv/{name}"


def _output(spark: SparkSession, out_dir: str | None, job: str) -> StoredOutput:
    return StoredOutput(out_dir.rstrip("/") if out_dir else run_dir(spark, job))


def build_efficiency_metrics_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the asset-month metrics, store them as a table and as CSV.

    Returns the stored table read back.
    """
    out = _output(spark, out_dir, "build_efficiency_metrics")
    assets, readings, logs = read_fleet(spark, tables_dir)
    metrics = metrics_from_current(counted_readings(readings, METRIC_INPUT_COLUMNS), logs, assets)
    stored = store_table(metrics, "efficiency_metrics", out.table("efficiency_metrics"))
    write_csv(stored, out.csv("efficiency_metrics"))
    return stored


REPORT_EXPORTS = (
    "report_monthly_trend",
    "report_asset_ranking",
    "report_maintenance",
    "report_flags",
    "report_regional",
)


def run_fleet_reports_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          threshold: float = 0.78) -> DataFrame:
    """The report run: KPIs, flag and anomaly counts, and the five report exports.

    Current readings and the asset-month metrics are computed once and
    stored; every report reads the stored tables. Returns the one-row run
    summary.
    """
    out = _output(spark, out_dir, "run_fleet_reports")
    assets, readings, logs = read_fleet(spark, tables_dir)
    # The version pick over the feed is the largest shuffle of the run: do it
    # once, store the current readings, and derive the metrics and the
    # anomaly report from the stored copy.
    current = store_table(
        current_readings(readings, [*METRIC_INPUT_COLUMNS, "temperature_c", "vibration_mm"]),
        "current_readings",
        out.table("current_readings"),
    )
    m = store_table(metrics_from_current(current, logs, assets), "efficiency_metrics", out.table("efficiency_metrics"))
    ranking = rp.asset_performance_ranking(m)
    flags = rp.flag_underperformers(ranking, threshold)
    exports = {
        "report_monthly_trend": rp.monthly_fleet_trend(m),
        "report_asset_ranking": ranking,
        "report_maintenance": mt.maintenance_breakdown(logs, assets),
        "report_flags": flags,
        "report_regional": rp.regional_comparison(m),
    }
    # Reports keyed by month, type or region are small and go to one ordered
    # file each; the ranking and the flags have a row per asset and keep
    # their sort order across ordered part files.
    small = {"report_monthly_trend", "report_maintenance", "report_regional"}
    for name, df in exports.items():
        write_csv(df, out.csv(name), single_file=name in small)
    anomalies_input = listed(
        current.select("asset_id", "date", "temperature_c", "vibration_mm", "efficiency"), assets, ["asset_type", "region"]
    )
    summary = an.anomaly_summary(an.sensor_anomalies(anomalies_input))
    # The three counts are scalar subqueries of the one-row KPI aggregate.
    flagged = flags.select(F.count(F.lit(1))).scalar()
    anomalous = summary.select("total_anomalous_readings").scalar()
    high_risk = summary.select("high_risk_readings").scalar()
    return rp.fleet_summary(m).select(
        "total_output_mwh",
        "avg_fleet_efficiency",
        "avg_availability_pct",
        "total_maintenance_cost",
        "total_assets",
        flagged.alias("flagged_assets"),
        anomalous.alias("anomalous_readings"),
        high_risk.alias("high_risk_readings"),
    )


INGEST_REPORT = StructType(
    [
        StructField("rows_read", LongType()),
        StructField("versions_superseded", LongType()),
        StructField("exact_repeats_dropped", LongType()),
        StructField("readings_kept", LongType()),
        StructField("readings_quarantined", LongType()),
    ]
)


def ingest_sensor_readings_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw feed, keep current versions, quarantine unlisted assets, store.

    Writes ``sensor_readings`` (clean), ``sensor_readings_quarantine`` (current
    versions naming unlisted assets, with the reason) and
    ``sensor_readings_ingest_report`` (counts of rows read, versions
    superseded, exact repeats dropped, readings kept and quarantined). The view
    ``sensor_readings_current`` shows the current versions of both tables.
    Returns the clean table read back.
    """
    out = _output(spark, out_dir, "ingest_sensor_readings")
    assets = read_table(spark, tables_dir, "assets")
    raw = read_table(spark, tables_dir, "sensor_readings")
    # A reading names one asset in all its versions, so the feed is split before the
    # version pick: each row is shuffled and stored once, as clean or as quarantined,
    # and its versions are counted on the way.
    columns = raw.columns
    counts = [Observation(), Observation()]
    picked = [
        counted_readings(part).observe(seen, F.sum("versions").alias("versions")).select(*columns)
        for part, seen in zip((listed(raw, assets), unlisted(raw, assets)), counts)
    ]
    clean = store_table(picked[0], "sensor_readings", out.table("sensor_readings"))
    quarantine = store_table(
        picked[1].withColumn("reason", F.lit("unknown_asset")),
        "sensor_readings_quarantine",
        out.table("sensor_readings_quarantine"),
    )
    clean.unionByName(quarantine.select(*columns)).createOrReplaceTempView("sensor_readings_current")
    versions = sum(seen.get.get("versions") or 0 for seen in counts)
    rows = raw.count()
    kept = clean.count()
    held = quarantine.count()
    report = spark.createDataFrame(
        [(rows, versions - (kept + held), rows - versions, kept, held)], INGEST_REPORT
    )
    store_table(report, "sensor_readings_ingest_report", out.table("sensor_readings_ingest_report"))
    return clean


def ingest_maintenance_logs_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the job export, drop repeats, normalise job types, quarantine, store.

    Jobs whose ``asset_id`` is null or unlisted go to ``maintenance_logs_quarantine``
    with the reason. Returns the clean log read back.
    """
    out = _output(spark, out_dir, "ingest_maintenance_logs")
    assets = read_table(spark, tables_dir, "assets")
    raw = read_table(spark, tables_dir, "maintenance_logs")
    jobs = unique_jobs(raw).withColumn("maintenance_type", canonical_job_type()).withColumn("month", month_of("date"))
    jobs = store_table(jobs, "maintenance_logs_unique", out.table("maintenance_logs_unique"))
    clean = store_table(listed(jobs, assets), "maintenance_logs", out.table("maintenance_logs"))
    reason = F.when(F.col("asset_id").isNull(), "null_asset").otherwise("unknown_asset")
    store_table(
        unlisted(jobs, assets).withColumn("reason", reason),
        "maintenance_logs_quarantine",
        out.table("maintenance_logs_quarantine"),
    )
    return clean.select(*raw.columns)


STORED_TABLES = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


def store_fleet_tables_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Persist the register, clean readings, clean log and metrics as tables and CSV.

    Each table is replaced, exported as CSV with a header and read back; the
    result lists the rows written per table.
    """
    out = _output(spark, out_dir, "store_fleet_tables")
    assets = read_table(spark, tables_dir, "assets")
    # Ingestion stores the clean readings and jobs where this job keeps its tables.
    stored = {
        "assets": store_table(assets, "assets", out.table("assets")),
        "sensor_readings": ingest_sensor_readings_job(spark, tables_dir, out.root),
        "maintenance_logs": ingest_maintenance_logs_job(spark, tables_dir, out.root),
    }
    metrics = metrics_from_current(stored["sensor_readings"], stored["maintenance_logs"], assets)  # versions are picked once
    stored["efficiency_metrics"] = store_table(metrics, "efficiency_metrics", out.table("efficiency_metrics"))
    counts = []
    for name, df in stored.items():
        write_csv(df, out.csv(name))
        counts.append((name, df.count()))
    return spark.createDataFrame(counts, STORED_TABLES)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the rows each job stores and returns.


BUILD_EFFICIENCY_METRICS_SQL = EFFICIENCY_METRICS_SQL

INGEST_SENSOR_READINGS_SQL = f"""
WITH {q.CURRENT_READINGS_CTE.strip()}
SELECT reading_id, asset_id, date, output_kw, efficiency, temperature_c, vibration_mm, uptime_hours, reported_at, month
FROM current_readings WHERE asset_id IN (SELECT asset_id FROM assets)"""

INGEST_MAINTENANCE_LOGS_SQL = f"""
WITH {q.UNIQUE_JOBS_CTE.strip()}
SELECT log_id, asset_id, date, job_type AS maintenance_type, duration_hours, cost_cad, technician, resolved, notes, month
FROM unique_jobs WHERE asset_id IN (SELECT asset_id FROM assets)"""

STORE_FLEET_TABLES_SQL = f"""
WITH {EFFICIENCY_METRICS_CTE.strip()},
clean_readings AS ({INGEST_SENSOR_READINGS_SQL.replace("WITH " + q.CURRENT_READINGS_CTE.strip(), "")}),
{q.UNIQUE_JOBS_CTE.strip()}
SELECT 'assets' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM assets
UNION ALL SELECT 'sensor_readings', CAST(count(*) AS BIGINT) FROM clean_readings
UNION ALL SELECT 'maintenance_logs', CAST(count(*) AS BIGINT) FROM listed_jobs
UNION ALL SELECT 'efficiency_metrics', CAST(count(*) AS BIGINT) FROM efficiency_metrics"""

RUN_FLEET_REPORTS_SQL = f"""
SELECT k.total_output_mwh, k.avg_fleet_efficiency, k.avg_availability_pct, k.total_maintenance_cost, k.total_assets,
       CAST(f.flagged_assets AS BIGINT) AS flagged_assets,
       a.total_anomalous_readings AS anomalous_readings, a.high_risk_readings
FROM ({rp.FLEET_SUMMARY_SQL}) k,
     (SELECT count(*) AS flagged_assets FROM ({rp.FLAG_UNDERPERFORMERS_SQL})) f,
     ({an.ANOMALY_SUMMARY_SQL}) a"""
