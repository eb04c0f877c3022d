"""Health of the daily reading feed: gaps, completeness, lateness, versions, silence.

These reports look at deliveries as they arrived (any version, repeats
included) unless stated otherwise. Each one first collapses the feed to one
row per asset-day or per reading with a map-side hash aggregate, so hot assets
with many deliveries are pre-reduced in every task before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions import reference_sql as q
from gridpulse.functions.fleet import day_end, expected_reading_id, month_of
from gridpulse.functions.measures import exact_mean, exact_sum, half_up
from gridpulse.schemas import READING_MEASURES

DAY = "interval 1 day"


def asset_day_calendar(assets: DataFrame, start: str = "2023-01-01", end: str = "2023-12-31") -> DataFrame:
    """Every listed asset on every day of ``[start, end]`` with its expected reading id.

    The grid is generated per asset with ``sequence`` and ``explode``: no
    shuffle and no cross join. An end before the start gives no rows.
    """
    s, e = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    days = F.when(s <= e, F.sequence(s, e, F.expr(DAY))).otherwise(F.array().cast("array<date>"))
    grid = assets.select("asset_id", F.explode(days).alias("date"))
    return grid.select("asset_id", "date", expected_reading_id().alias("reading_id"))


def missing_reading_days(readings: DataFrame, assets: DataFrame) -> DataFrame:
    """Days inside each listed asset's reporting span with no reading at all.

    The span is per asset (at most the length of the feed's time range); the
    expected days are generated per asset and anti-joined with the distinct
    reported asset-days.
    """
    reported = readings.select("asset_id", "date").distinct()
    listed_days = reported.join(assets.select("asset_id"), "asset_id", "left_semi")
    spans = listed_days.groupBy("asset_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    expected = spans.select("asset_id", F.explode(F.sequence("first", "last", F.expr(DAY))).alias("date"))
    return expected.join(reported, ["asset_id", "date"], "left_anti").select(
        "asset_id", "date", expected_reading_id().alias("reading_id")
    )


def reading_completeness(readings: DataFrame, assets: DataFrame, year: int = 2023) -> DataFrame:
    """Share of calendar days with a reading, per listed asset and month of ``year``."""
    first = dt.date(year, 1, 1)
    months = assets.select(
        "asset_id",
        F.explode(F.sequence(F.lit(first), F.lit(dt.date(year, 12, 1)), F.expr("interval 1 month"))).alias("month_start"),
    ).select(
        "asset_id",
        month_of("month_start").alias("month"),
        F.dayofmonth(F.last_day("month_start")).alias("days_in_month"),
    )
    in_year = readings.where(F.year("date") == year).select("asset_id", "date").distinct()
    reported = in_year.groupBy("asset_id", month_of("date").alias("month")).agg(F.count(F.lit(1)).alias("days_reported"))
    out = months.join(reported, ["asset_id", "month"], "left").select(
        "asset_id",
        "month",
        "days_in_month",
        F.coalesce("days_reported", F.lit(0)).cast("long").alias("days_reported"),
    )
    return out.withColumn(
        "completeness_pct", half_up(F.col("days_reported") / F.col("days_in_month") * 100, 2)
    )


def _delay_hours(first_col: str = "first_reported_at", date_col: str = "date"):
    micros = F.unix_micros(F.col(first_col)) - F.unix_micros(day_end(date_col))
    return micros / F.lit(3_600_000_000.0)


def late_readings(readings: DataFrame, late_after_hours: float = 48) -> DataFrame:
    """Per month, readings whose first delivery came more than ``late_after_hours`` after their day."""
    first = readings.groupBy("reading_id", "date").agg(F.min("reported_at").alias("first_reported_at"))
    delayed = first.select("reading_id", month_of("date").alias("month"), _delay_hours().alias("delay_hours"))
    return (
        delayed.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("delay_hours") > F.lit(float(late_after_hours))).alias("late_readings"),
            F.max("delay_hours").alias("max_delay_hours"),
        )
        .select(
            "month",
            "readings",
            "late_readings",
            half_up(F.col("late_readings") / F.col("readings") * 100, 2).alias("late_pct"),
            "max_delay_hours",
        )
    )


def reading_versions(readings: DataFrame) -> DataFrame:
    """Readings delivered in two or more versions, with how their current values moved.

    Two aggregates: deliveries collapse to versions (reading, reported_at),
    spreading a reading's many versions across tasks; versions then collapse
    to readings with a map-side step.
    """
    versions = readings.groupBy("reading_id", "asset_id", "date", "reported_at").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("efficiency").alias("efficiency"),
        F.max("output_kw").alias("output_kw"),
    )
    per_reading = versions.groupBy("reading_id", "asset_id", "date").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("n").alias("deliveries"),
        F.min("reported_at").alias("first_reported_at"),
        F.max("reported_at").alias("last_reported_at"),
        (F.max_by("efficiency", "reported_at") - F.min_by("efficiency", "reported_at")).alias("efficiency_change"),
        (F.max_by("output_kw", "reported_at") - F.min_by("output_kw", "reported_at")).alias("output_change"),
    )
    return per_reading.where(F.col("versions") >= 2)


def asset_reporting_span(readings: DataFrame, assets: DataFrame) -> DataFrame:
    """Per listed asset: first and last reading day, days reported, deliveries, last delivery."""
    days = readings.groupBy("asset_id", "date").agg(
        F.count(F.lit(1)).alias("n"), F.max("reported_at").alias("last_reported_at")
    )
    per_asset = days.groupBy("asset_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days_reported"),
        F.sum("n").alias("deliveries"),
        F.max("last_reported_at").alias("last_reported_at"),
    )
    return assets.select("asset_id").join(per_asset, "asset_id", "left").select(
        "asset_id",
        "first_date",
        "last_date",
        F.coalesce("days_reported", F.lit(0)).cast("long").alias("days_reported"),
        F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries"),
        "last_reported_at",
    )


def silent_assets(readings: DataFrame, assets: DataFrame, as_of: dt.datetime | None = None, quiet_days: int = 3) -> DataFrame:
    """Listed assets with no delivery in the ``quiet_days`` before ``as_of`` (UTC)."""
    as_of = as_of or dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    cut = as_of - dt.timedelta(days=quiet_days)
    counted = readings.where(F.col("reported_at") < F.lit(as_of))
    last = counted.groupBy("asset_id").agg(F.max("reported_at").alias("last_reported_at"), F.max("date").alias("last_date"))
    joined = assets.select("asset_id", "asset_type").join(last, "asset_id", "left")
    return joined.where(F.col("last_reported_at").isNull() | (F.col("last_reported_at") < F.lit(cut)))


def fleet_composition(assets: DataFrame, readings: DataFrame) -> DataFrame:
    """Asset count, installed MW, reporting assets and mean install year per region and type."""
    reporting = readings.select("asset_id").distinct().withColumn("reports", F.lit(True))
    joined = assets.join(reporting, "asset_id", "left")
    return joined.groupBy("region", "asset_type").agg(
        F.count(F.lit(1)).alias("assets"),
        (exact_sum("capacity_kw") / 1000).alias("capacity_mw"),
        F.count_if(F.coalesce("reports", F.lit(False))).alias("reporting_assets"),
        (F.sum("install_year").cast("double") / F.count("install_year")).alias("mean_install_year"),
    )


def profile_sensor_readings(readings: DataFrame) -> DataFrame:
    """Rows, nulls, min, max and mean of each measure over all raw rows, in one pass."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for c in READING_MEASURES:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
            exact_mean(c).alias(f"{c}__mean"),
        ]
    wide = readings.agg(*aggs)
    stack = ", ".join(f"'{c}', {c}__nulls, {c}__min, {c}__max, {c}__mean" for c in READING_MEASURES)
    return wide.select(
        F.expr(f"stack({len(READING_MEASURES)}, {stack}) AS (column_name, null_count, min_value, max_value, mean_value)"),
        "row_count",
    ).select("column_name", "row_count", "null_count", "min_value", "max_value", "mean_value")


def daily_fleet_output(current_listed: DataFrame) -> DataFrame:
    """Per day and asset type: current readings, output total, mean efficiency."""
    return current_listed.groupBy("date", "asset_type").agg(
        F.count(F.lit(1)).alias("readings"),
        F.coalesce(exact_sum("output_kw"), F.lit(0.0)).alias("output_kw_total"),
        exact_mean("efficiency").alias("mean_efficiency"),
    )


def rolling_efficiency(current_listed: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-calendar-day mean efficiency for every current reading.

    A range window over the day number, partitioned by asset: each partition
    holds one asset's current readings, at most one per day.
    """
    w = Window.partitionBy("asset_id").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    scaled = F.rint(F.col("efficiency") * 10000).cast("long")
    total = F.sum(scaled).over(w).cast("double") / 10000
    n = F.count("efficiency").over(w)
    return current_listed.select(
        "reading_id",
        "asset_id",
        "date",
        "efficiency",
        n.alias("window_readings"),
        F.try_divide(total, n.cast("double")).alias("rolling_efficiency"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

ASSET_DAY_CALENDAR_SQL = """
SELECT a.asset_id, CAST(d.day AS DATE) AS date, a.asset_id || '-' || strftime(d.day, '%Y%m%d') AS reading_id
FROM assets a, generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-12-31', INTERVAL 1 DAY) AS d(day)"""

MISSING_READING_DAYS_SQL = """
WITH reported AS (SELECT DISTINCT asset_id, date FROM sensor_readings),
spans AS (SELECT asset_id, min(date) AS first, max(date) AS last FROM reported
          WHERE asset_id IN (SELECT asset_id FROM assets) GROUP BY asset_id),
expected AS (SELECT s.asset_id, CAST(d.day AS DATE) AS date
             FROM spans s, generate_series(CAST(s.first AS TIMESTAMP), CAST(s.last AS TIMESTAMP), INTERVAL 1 DAY) AS d(day))
SELECT e.asset_id, e.date, e.asset_id || '-' || strftime(e.date, '%Y%m%d') AS reading_id
FROM expected e ANTI JOIN reported r ON e.asset_id = r.asset_id AND e.date = r.date"""

READING_COMPLETENESS_SQL = f"""
WITH months AS (
    SELECT a.asset_id, strftime(m.start, '%Y-%m') AS month,
           CAST(day(last_day(CAST(m.start AS DATE))) AS INTEGER) AS days_in_month
    FROM assets a, generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-12-01', INTERVAL 1 MONTH) AS m(start)
),
reported AS (
    SELECT asset_id, strftime(date, '%Y-%m') AS month, count(DISTINCT date) AS days_reported
    FROM sensor_readings WHERE year(date) = 2023 GROUP BY 1, 2
)
SELECT m.asset_id, m.month, m.days_in_month, CAST(coalesce(r.days_reported, 0) AS BIGINT) AS days_reported,
       {q.half_up('CAST(coalesce(r.days_reported, 0) AS DOUBLE) / m.days_in_month * 100', 2)} AS completeness_pct
FROM months m LEFT JOIN reported r ON m.asset_id = r.asset_id AND m.month = r.month"""

LATE_READINGS_SQL = f"""
WITH first AS (
    SELECT reading_id, date, min(reported_at) AS first_reported_at FROM sensor_readings GROUP BY 1, 2
),
delayed AS (
    SELECT strftime(date, '%Y-%m') AS month,
           (epoch_us(first_reported_at) - epoch_us(CAST(date + 1 AS TIMESTAMP))) / 3600000000.0 AS delay_hours
    FROM first
)
SELECT month, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE delay_hours > 48.0) AS BIGINT) AS late_readings,
       {q.half_up('CAST(count(*) FILTER (WHERE delay_hours > 48.0) AS DOUBLE) / count(*) * 100', 2)} AS late_pct,
       max(delay_hours) AS max_delay_hours
FROM delayed GROUP BY month"""

READING_VERSIONS_SQL = """
WITH versions AS (
    SELECT reading_id, asset_id, date, reported_at, count(*) AS n, max(efficiency) AS efficiency, max(output_kw) AS output_kw
    FROM sensor_readings GROUP BY 1, 2, 3, 4
)
SELECT reading_id, asset_id, date, CAST(count(*) AS BIGINT) AS versions, CAST(sum(n) AS BIGINT) AS deliveries,
       min(reported_at) AS first_reported_at, max(reported_at) AS last_reported_at,
       arg_max_null(efficiency, reported_at) - arg_min_null(efficiency, reported_at) AS efficiency_change,
       arg_max_null(output_kw, reported_at) - arg_min_null(output_kw, reported_at) AS output_change
FROM versions GROUP BY 1, 2, 3 HAVING count(*) >= 2"""

ASSET_REPORTING_SPAN_SQL = """
WITH per_asset AS (
    SELECT asset_id, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS days_reported,
           count(*) AS deliveries, max(reported_at) AS last_reported_at
    FROM sensor_readings GROUP BY asset_id
)
SELECT a.asset_id, p.first_date, p.last_date, CAST(coalesce(p.days_reported, 0) AS BIGINT) AS days_reported,
       CAST(coalesce(p.deliveries, 0) AS BIGINT) AS deliveries, p.last_reported_at
FROM assets a LEFT JOIN per_asset p ON a.asset_id = p.asset_id"""

SILENT_ASSETS_SQL = """
WITH last AS (
    SELECT asset_id, max(reported_at) AS last_reported_at, max(date) AS last_date
    FROM sensor_readings WHERE reported_at < TIMESTAMPTZ '2024-01-01 00:00:00+00' GROUP BY asset_id
)
SELECT a.asset_id, a.asset_type, l.last_reported_at, l.last_date
FROM assets a LEFT JOIN last l ON a.asset_id = l.asset_id
WHERE l.last_reported_at IS NULL OR l.last_reported_at < TIMESTAMPTZ '2023-12-29 00:00:00+00'"""

FLEET_COMPOSITION_SQL = f"""
WITH reporting AS (SELECT DISTINCT asset_id FROM sensor_readings)
SELECT a.region, a.asset_type, CAST(count(*) AS BIGINT) AS assets,
       {q.exact_sum('a.capacity_kw')} / 1000 AS capacity_mw,
       CAST(count(r.asset_id) AS BIGINT) AS reporting_assets,
       CAST(sum(a.install_year) AS DOUBLE) / count(a.install_year) AS mean_install_year
FROM assets a LEFT JOIN reporting r ON a.asset_id = r.asset_id
GROUP BY 1, 2"""

PROFILE_SENSOR_READINGS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count({c}) AS BIGINT) AS null_count, min({c}) AS min_value, max({c}) AS max_value,
       {q.exact_mean(c)} AS mean_value FROM sensor_readings"""
    for c in READING_MEASURES
)

DAILY_FLEET_OUTPUT_SQL = f"""
WITH {q.CURRENT_READINGS_CTE.strip()}
SELECT date, asset_type, CAST(count(*) AS BIGINT) AS readings,
       coalesce({q.exact_sum('output_kw')}, 0.0) AS output_kw_total,
       {q.exact_mean('efficiency')} AS mean_efficiency
FROM listed_readings GROUP BY 1, 2"""

ROLLING_7DAY_EFFICIENCY_SQL = f"""
WITH {q.CURRENT_READINGS_CTE.strip()}
SELECT reading_id, asset_id, date, efficiency,
       CAST(count(efficiency) OVER w AS BIGINT) AS window_readings,
       (CAST(sum(CAST(round(efficiency * 10000) AS BIGINT)) OVER w AS DOUBLE) / 10000)
         / CAST(nullif(count(efficiency) OVER w, 0) AS DOUBLE) AS rolling_efficiency
FROM listed_readings
WINDOW w AS (PARTITION BY asset_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""
