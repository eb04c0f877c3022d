"""Sensor anomaly reports over current readings of listed assets.

A reading is anomalous when vibration exceeds 2.5 mm or temperature exceeds
70 °C, strictly; a null measure never exceeds. Both exceeded is high risk.
The limit filter runs after the version pick: an older version may breach
while the current one does not, so filtering the raw feed first would
resurrect superseded values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions import reference_sql as q
from gridpulse.functions.fleet import (
    anomaly_filter,
    is_anomalous,
    is_high_risk,
    month_of,
    risk_level,
)
from gridpulse.functions.measures import half_up

ANOMALY_COLUMNS = ["asset_id", "date", "temperature_c", "vibration_mm", "efficiency", "asset_type", "region", "risk_level"]


def sensor_anomalies_all(current_listed: DataFrame) -> DataFrame:
    """Every anomalous current reading with asset context and risk level; no cap."""
    return current_listed.where(anomaly_filter()).withColumn("risk_level", risk_level()).select(*ANOMALY_COLUMNS)


def sensor_anomalies(current_listed: DataFrame, limit: int | None = 500) -> DataFrame:
    """The worst anomalous readings: vibration, then temperature, descending.

    With a limit, Spark plans the sort and limit as one top-k
    (``TakeOrderedAndProject``): each task keeps its best ``limit`` rows and
    only those reach the final merge. ``limit=None`` returns every anomaly
    unsorted, with no global sort.
    """
    rows = sensor_anomalies_all(current_listed)
    if limit is None:
        return rows
    return rows.orderBy(
        F.col("vibration_mm").desc_nulls_last(),
        F.col("temperature_c").desc_nulls_last(),
        "asset_id",
        "date",
    ).limit(limit)


def anomaly_summary(anomalies: DataFrame) -> DataFrame:
    """Count of the returned anomalies and of high-risk ones among them."""
    return anomalies.agg(
        F.count(F.lit(1)).alias("total_anomalous_readings"),
        F.count_if(F.col("risk_level") == "High Risk").alias("high_risk_readings"),
    )


def anomaly_counts_by_asset_month(all_anomalies: DataFrame) -> DataFrame:
    """Anomalous and high-risk counts and peak vibration per asset and month."""
    return (
        all_anomalies.withColumn("month", month_of("date"))
        .groupBy("asset_id", "month")
        .agg(
            F.count(F.lit(1)).alias("anomalous_readings"),
            F.count_if(F.col("risk_level") == "High Risk").alias("high_risk_readings"),
            F.max("vibration_mm").alias("max_vibration_mm"),
        )
    )


def top_anomalous_assets(all_anomalies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` listed assets with the most anomalous readings, ties by id.

    Counting is a grouped aggregate (one row per asset after the map-side
    step); the ordering is a top-k over those per-asset rows.
    """
    counts = all_anomalies.groupBy("asset_id", "asset_type").agg(
        F.count(F.lit(1)).alias("anomalous_readings"),
        F.count_if(F.col("risk_level") == "High Risk").alias("high_risk_readings"),
    )
    top = counts.orderBy(F.desc("anomalous_readings"), "asset_id").limit(k)
    # The window below runs over at most k rows.
    w = Window.orderBy(F.desc("anomalous_readings"), "asset_id")
    return top.select(
        F.row_number().over(w).alias("position"),
        "asset_id",
        "asset_type",
        "anomalous_readings",
        "high_risk_readings",
    )


def monthly_anomaly_trend(current: DataFrame, assets: DataFrame) -> DataFrame:
    """Anomalous and high-risk readings per month and asset type, with the rate.

    Current readings are first counted per asset and month, so the join with
    the register sees one row per asset-month instead of one per reading.
    """
    per_asset = current.withColumn("month", month_of("date")).groupBy("asset_id", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_anomalous()).alias("a"),
        F.count_if(is_high_risk()).alias("h"),
    )
    return (
        per_asset.join(assets.select("asset_id", "asset_type"), "asset_id")
        .groupBy("month", "asset_type")
        .agg(
            F.sum("n").alias("readings"),
            F.sum("a").alias("anomalous_readings"),
            F.sum("h").alias("high_risk_readings"),
        )
        .withColumn("anomaly_rate_pct", half_up(F.col("anomalous_readings") / F.col("readings") * 100, 2))
        .orderBy("month", "asset_type")
    )


def anomaly_rate_by_manufacturer(current: DataFrame, assets: DataFrame) -> DataFrame:
    """Share of anomalous current readings per asset type and manufacturer.

    Readings are counted per asset before the join with the register, so the
    join and the final grouping see one row per reporting asset.
    """
    per_asset = current.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_anomalous()).alias("a")
    )
    return (
        per_asset.join(assets.select("asset_id", "asset_type", "manufacturer"), "asset_id")
        .groupBy("asset_type", "manufacturer")
        .agg(
            F.count(F.lit(1)).alias("assets"),
            F.sum("n").alias("readings"),
            F.sum("a").alias("anomalous_readings"),
        )
        .withColumn("anomaly_rate_pct", half_up(F.col("anomalous_readings") / F.col("readings") * 100, 2))
    )


def fault_day_runs(all_anomalies: DataFrame) -> DataFrame:
    """Runs of consecutive anomalous days per asset (gaps-and-islands).

    ``date - row_number`` is constant along a run of consecutive days. Each
    window partition is one asset's anomalous days, at most one row per day.
    """
    days = all_anomalies.select("asset_id", "date", (F.col("risk_level") == "High Risk").alias("high"))
    w = Window.partitionBy("asset_id").orderBy("date")
    keyed = days.withColumn("run_key", F.date_sub("date", F.row_number().over(w).cast("int")))
    return keyed.groupBy("asset_id", "run_key").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("days"),
        F.count_if("high").alias("high_risk_days"),
    ).drop("run_key")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_ANOMALY_ROWS = f"""
WITH {q.CURRENT_READINGS_CTE.strip()},
anomalies AS (
    SELECT asset_id, date, temperature_c, vibration_mm, efficiency, asset_type, region,
           CASE WHEN vibration_mm > 2.5 AND temperature_c > 70 THEN 'High Risk' ELSE 'Medium Risk' END AS risk_level
    FROM listed_readings WHERE vibration_mm > 2.5 OR temperature_c > 70
)"""

SENSOR_ANOMALIES_ALL_SQL = _ANOMALY_ROWS + "\nSELECT * FROM anomalies"

SENSOR_ANOMALIES_SQL = _ANOMALY_ROWS + """
SELECT * FROM anomalies
ORDER BY vibration_mm DESC NULLS LAST, temperature_c DESC NULLS LAST, asset_id, date LIMIT 500"""

ANOMALY_SUMMARY_SQL = _ANOMALY_ROWS + """,
top AS (SELECT * FROM anomalies
        ORDER BY vibration_mm DESC NULLS LAST, temperature_c DESC NULLS LAST, asset_id, date LIMIT 500)
SELECT CAST(count(*) AS BIGINT) AS total_anomalous_readings,
       CAST(count(*) FILTER (WHERE risk_level = 'High Risk') AS BIGINT) AS high_risk_readings FROM top"""

ANOMALY_COUNTS_BY_ASSET_MONTH_SQL = _ANOMALY_ROWS + """
SELECT asset_id, strftime(date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS anomalous_readings,
       CAST(count(*) FILTER (WHERE risk_level = 'High Risk') AS BIGINT) AS high_risk_readings,
       max(vibration_mm) AS max_vibration_mm
FROM anomalies GROUP BY 1, 2"""

TOP_ANOMALOUS_ASSETS_SQL = _ANOMALY_ROWS + """,
counts AS (
    SELECT asset_id, asset_type, CAST(count(*) AS BIGINT) AS anomalous_readings,
           CAST(count(*) FILTER (WHERE risk_level = 'High Risk') AS BIGINT) AS high_risk_readings
    FROM anomalies GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY anomalous_readings DESC, asset_id) AS INTEGER) AS position,
       asset_id, asset_type, anomalous_readings, high_risk_readings
FROM counts ORDER BY anomalous_readings DESC, asset_id LIMIT 10"""

MONTHLY_ANOMALY_TREND_SQL = f"""
WITH {q.CURRENT_READINGS_CTE.strip()}
SELECT month, asset_type, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE vibration_mm > 2.5 OR temperature_c > 70) AS BIGINT) AS anomalous_readings,
       CAST(count(*) FILTER (WHERE vibration_mm > 2.5 AND temperature_c > 70) AS BIGINT) AS high_risk_readings,
       {q.half_up('CAST(count(*) FILTER (WHERE vibration_mm > 2.5 OR temperature_c > 70) AS DOUBLE) / count(*) * 100', 2)} AS anomaly_rate_pct
FROM listed_readings GROUP BY 1, 2 ORDER BY 1, 2"""

ANOMALY_RATE_BY_MANUFACTURER_SQL = f"""
WITH {q.CURRENT_READINGS_CTE.strip()}
SELECT asset_type, manufacturer, CAST(count(DISTINCT asset_id) AS BIGINT) AS assets, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE vibration_mm > 2.5 OR temperature_c > 70) AS BIGINT) AS anomalous_readings,
       {q.half_up('CAST(count(*) FILTER (WHERE vibration_mm > 2.5 OR temperature_c > 70) AS DOUBLE) / count(*) * 100', 2)} AS anomaly_rate_pct
FROM listed_readings GROUP BY 1, 2"""

FAULT_DAY_RUNS_SQL = _ANOMALY_ROWS + """,
keyed AS (
    SELECT asset_id, date, risk_level,
           date - CAST(row_number() OVER (PARTITION BY asset_id ORDER BY date) AS INTEGER) AS run_key
    FROM anomalies
)
SELECT asset_id, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS BIGINT) AS days,
       CAST(count(*) FILTER (WHERE risk_level = 'High Risk') AS BIGINT) AS high_risk_days
FROM keyed GROUP BY asset_id, run_key"""
