"""Monthly rollups of the reading feed and the job log, and the asset-month metrics.

``efficiency_metrics`` is the table every fleet report reads: one row per
listed asset and month with at least one current reading.

Plan shape: current readings are aggregated to asset-months *before* any join
(joining raw facts would multiply rows), so each aggregate runs partial
aggregation map-side and shuffles only one row per asset-month and input
partition. The sensor and maintenance rollups both come out hash-partitioned
on ``(asset_id, month)``, so their left join needs no further exchange; the
register joins last, when the data is smallest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.functions import reference_sql as q
from gridpulse.functions.fleet import month_of
from gridpulse.functions.measures import exact_mean, exact_sum, half_even
from gridpulse.operators.cleaning import current_readings, unique_jobs

# Hours in the capacity-factor denominator: every month counts as 30 days.
HOURS_PER_DAY = 24
DAYS_PER_MONTH = 30


def monthly_sensor_rollup(current: DataFrame) -> DataFrame:
    """Current readings to asset-month mean efficiency, output sum, mean uptime, peak.

    Means skip nulls and are null when nothing is left; the output total is 0
    when every value is null; the peak is null then.
    """
    return (
        current.withColumn("month", month_of("date"))
        .groupBy("asset_id", "month")
        .agg(
            exact_mean("efficiency").alias("avg_efficiency"),
            F.coalesce(exact_sum("output_kw"), F.lit(0.0)).alias("total_output_kwh"),
            exact_mean("uptime_hours").alias("avg_uptime"),
            F.max("output_kw").alias("peak_output_kw"),
        )
    )


def monthly_maintenance_rollup(jobs: DataFrame) -> DataFrame:
    """Unique jobs to asset-month job count, cost and hours (unmatched sums are 0)."""
    return (
        jobs.withColumn("month", month_of("date"))
        .groupBy("asset_id", "month")
        .agg(
            F.count("log_id").alias("maintenance_events"),
            F.coalesce(exact_sum("cost_cad"), F.lit(0.0)).alias("total_maintenance_cost"),
            F.coalesce(exact_sum("duration_hours"), F.lit(0.0)).alias("maintenance_hours"),
        )
    )


METRIC_INPUT_COLUMNS = ["asset_id", "date", "output_kw", "efficiency", "uptime_hours"]


def efficiency_metrics(readings: DataFrame, logs: DataFrame, assets: DataFrame) -> DataFrame:
    """The asset-month metrics from the raw feed, the raw job log and the register.

    Readings drive the join: jobs in a month without readings drop out, and
    so do assets missing from the register. Availability and capacity factor
    are rounded to 2 decimals with ties to even; a zero capacity gives a null
    capacity factor instead of an error.
    """
    return metrics_from_current(current_readings(readings, METRIC_INPUT_COLUMNS), logs, assets)


def metrics_from_current(current: DataFrame, logs: DataFrame, assets: DataFrame) -> DataFrame:
    """The asset-month metrics from readings that are already one current row per reading.

    Jobs that reuse stored current readings call this directly and skip a
    second version pick over the feed.
    """
    sensor = monthly_sensor_rollup(current)
    jobs = unique_jobs(logs, ["log_id", "asset_id", "date", "cost_cad", "duration_hours"]).where(
        F.col("asset_id").isNotNull()
    )
    maintenance = monthly_maintenance_rollup(jobs)
    register = assets.select("asset_id", "asset_type", "region", "capacity_kw")
    joined = sensor.join(maintenance, ["asset_id", "month"], "left").join(register, "asset_id", "inner")
    capacity_hours = F.col("capacity_kw") * HOURS_PER_DAY * DAYS_PER_MONTH
    return joined.select(
        "asset_id",
        "month",
        "avg_efficiency",
        "total_output_kwh",
        "avg_uptime",
        "peak_output_kw",
        F.coalesce("maintenance_events", F.lit(0)).cast("long").alias("maintenance_events"),
        F.coalesce("total_maintenance_cost", F.lit(0.0)).alias("total_maintenance_cost"),
        F.coalesce("maintenance_hours", F.lit(0.0)).alias("maintenance_hours"),
        "asset_type",
        "region",
        "capacity_kw",
        half_even(F.col("avg_uptime") / HOURS_PER_DAY * 100, 2).alias("availability_pct"),
        half_even(F.try_divide(F.col("total_output_kwh"), capacity_hours) * 100, 2).alias("capacity_factor_pct"),
    )


# Reference SQL (DuckDB) for the asset-month metrics, usable as a CTE prefix
# by every report that reads them.
EFFICIENCY_METRICS_CTE = f"""
{q.CURRENT_READINGS_CTE.strip()},
sensor_monthly AS (
    SELECT asset_id, strftime(date, '%Y-%m') AS month,
           {q.exact_mean('efficiency')} AS avg_efficiency,
           coalesce({q.exact_sum('output_kw')}, 0.0) AS total_output_kwh,
           {q.exact_mean('uptime_hours')} AS avg_uptime,
           max(output_kw) AS peak_output_kw
    FROM current_readings GROUP BY 1, 2
),
job_rows AS (
    SELECT DISTINCT log_id, asset_id, date, cost_cad, duration_hours FROM maintenance_logs
    WHERE asset_id IS NOT NULL
),
maintenance_monthly AS (
    SELECT asset_id, strftime(date, '%Y-%m') AS month, count(log_id) AS maintenance_events,
           coalesce({q.exact_sum('cost_cad')}, 0.0) AS total_maintenance_cost,
           coalesce({q.exact_sum('duration_hours')}, 0.0) AS maintenance_hours
    FROM job_rows GROUP BY 1, 2
),
efficiency_metrics AS (
    SELECT s.asset_id, s.month, s.avg_efficiency, s.total_output_kwh, s.avg_uptime, s.peak_output_kw,
           CAST(coalesce(m.maintenance_events, 0) AS BIGINT) AS maintenance_events,
           coalesce(m.total_maintenance_cost, 0.0) AS total_maintenance_cost,
           coalesce(m.maintenance_hours, 0.0) AS maintenance_hours,
           a.asset_type, a.region, a.capacity_kw,
           {q.half_even('s.avg_uptime / 24 * 100', 2)} AS availability_pct,
           {q.half_even('s.total_output_kwh / nullif(a.capacity_kw * 24 * 30, 0) * 100', 2)} AS capacity_factor_pct
    FROM sensor_monthly s
    LEFT JOIN maintenance_monthly m ON s.asset_id = m.asset_id AND s.month = m.month
    JOIN assets a ON s.asset_id = a.asset_id
)"""

EFFICIENCY_METRICS_SQL = f"WITH {EFFICIENCY_METRICS_CTE.strip()}\nSELECT * FROM efficiency_metrics"

MONTHLY_SENSOR_ROLLUP_SQL = f"WITH {EFFICIENCY_METRICS_CTE.strip()}\nSELECT * FROM sensor_monthly"
MONTHLY_MAINTENANCE_ROLLUP_SQL = f"WITH {EFFICIENCY_METRICS_CTE.strip()}\nSELECT * FROM maintenance_monthly"
