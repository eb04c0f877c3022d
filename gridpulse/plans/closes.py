"""Monthly figures as published at each month's close, and what has moved them since.

A month closes some days after it ends. Its figures are then stored and never
written again, whatever arrives later. Comparing them with the current ones
shows how far late readings and corrections have restated the month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.functions import reference_sql as q
from gridpulse.functions.fleet import day_end, month_of
from gridpulse.functions.measures import exact_mean, exact_sum
from gridpulse.operators.cleaning import listed
from gridpulse.session import run_dir
from gridpulse.sources.tables import read_table

CLOSE_DAYS = 5
MEASURES = ("output_kw", "efficiency")
PUBLISHED = "month string, asset_type string, output_mwh double, efficiency_pct double"


def close_of(date_col: str = "date", close_days: int = CLOSE_DAYS) -> Column:
    """When the month of a date closes: midnight UTC, ``close_days`` after its last day ends."""
    return day_end(F.date_add(F.last_day(date_col), close_days))


def closing_versions(readings: DataFrame, close_days: int = CLOSE_DAYS) -> DataFrame:
    """One row per reading: its values at the close of its month and now.

    Both versions come from one pass over the feed, each as the values with the
    latest ``reported_at``; for the close, only deliveries before it count.
    ``at_close`` is false for readings first delivered at the close or later.
    """
    before = F.col("reported_at") < close_of(close_days=close_days)
    rows = readings.withColumn("in_time", F.when(before, F.col("reported_at")))
    now = [F.max_by(c, "reported_at").alias(c) for c in MEASURES]
    then = [F.max_by(c, "in_time").alias(f"{c}_at_close") for c in MEASURES]
    seen = F.max("in_time").isNotNull().alias("at_close")
    changed = (F.max("in_time").isNotNull() & (F.max("reported_at") > F.max("in_time"))).alias("revised")
    return rows.groupBy("reading_id", "asset_id", "date").agg(*now, *then, seen, changed).withColumn("month", month_of())


def month_figures(versions: DataFrame, output: str = "output_kw", efficiency: str = "efficiency") -> DataFrame:
    """Output and efficiency per month and asset type; every asset's mean efficiency weighs the same."""
    assets = versions.groupBy("month", "asset_type", "asset_id").agg(exact_sum(output).alias("output"), exact_mean(efficiency).alias("mean"))
    return assets.groupBy("month", "asset_type").agg(
        (F.coalesce(exact_sum("output"), F.lit(0.0)) / 1000).alias("output_mwh"), (100 * exact_mean("mean")).alias("efficiency_pct")
    )


def published_months(spark: SparkSession, path: str) -> DataFrame:
    """All figures published so far; none where nothing was."""
    return spark.read.schema(PUBLISHED).option("ignoreMissingFiles", True).parquet(path)


def publish_closed_months(versions: DataFrame, path: str, as_of: str | None = None, close_days: int = CLOSE_DAYS) -> DataFrame:
    """Publish the months that closed by ``as_of`` (default: now) and are not published yet.

    ``versions`` are the :func:`closing_versions` of listed assets with their
    ``asset_type``. Each month is a partition of the table at ``path``. Months
    that stand there already are left out before anything is computed, so no
    run changes them. Returns all that is published.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], PUBLISHED).write.mode("append").partitionBy("month").parquet(path)  # makes sure that the folder exists
    known = [row.month for row in published_months(spark, path).select("month").distinct().collect()]  # one for each month
    now = F.lit(as_of).cast("timestamp") if as_of else F.current_timestamp()
    due = versions.where("at_close").where(close_of(close_days=close_days) <= now).where(~F.col("month").isin(known))
    figures = month_figures(due, "output_kw_at_close", "efficiency_at_close")
    figures.repartition("month").write.mode("append").partitionBy("month").parquet(path)
    return published_months(spark, path)


def restatements(versions: DataFrame, published: DataFrame) -> DataFrame:
    """Published against current figures per month and asset type, with what arrived late.

    A group of which nothing was known at the close was published as no output.
    """
    moved = versions.groupBy("month", "asset_type").agg(F.count_if(~F.col("at_close")).alias("added_readings"), F.count_if("revised").alias("revised_readings"))
    rename = lambda rows, name: rows.select("month", "asset_type", *[F.col(c).alias(f"{name}_{c}") for c in ("output_mwh", "efficiency_pct")])
    keys = ["month", "asset_type"]
    rows = moved.join(rename(month_figures(versions), "current"), keys).join(rename(published, "published"), keys, "left")
    return rows.select(
        *keys,
        F.coalesce("published_output_mwh", F.lit(0.0)).alias("published_output_mwh"),
        "current_output_mwh",
        "published_efficiency_pct",
        "current_efficiency_pct",
        "added_readings",
        "revised_readings",
    )


def monthly_close_restatements(spark: SparkSession, tables_dir: str, path: str | None = None, as_of: str | None = None,
                               close_days: int = CLOSE_DAYS) -> DataFrame:
    """Publish all months that are due, then report how far each month has moved since its close.

    ``path`` is the table of published months; give the same one on every run.
    The versions of readings are picked once and stored for both steps.
    """
    base = run_dir(spark, "monthly-closes")
    versions = closing_versions(read_table(spark, tables_dir, "sensor_readings"), close_days)
    listed(versions, read_table(spark, tables_dir, "assets"), ["asset_type"]).write.parquet(f"{base}/versions")
    versions = spark.read.parquet(f"{base}/versions")
    return restatements(versions, publish_closed_months(versions, path or f"{base}/published", as_of, close_days))


# Reference SQL (DuckDB).
MONTHLY_CLOSE_RESTATEMENTS_SQL = f"""
WITH deliveries AS (
    SELECT DISTINCT r.*, a.asset_type, strftime(r.date, '%Y-%m') AS for_month,
           r.reported_at < CAST(last_day(r.date) + 1 + {CLOSE_DAYS} AS TIMESTAMP) AS in_time
    FROM sensor_readings r JOIN assets a ON r.asset_id = a.asset_id
),
current AS (SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY reported_at DESC) = 1),
at_close AS (SELECT * FROM deliveries WHERE in_time QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY reported_at DESC) = 1),
moved AS (SELECT reading_id, for_month, asset_type, bool_or(in_time) AS known, bool_or(NOT in_time) AS late FROM deliveries GROUP BY ALL),
counts AS (
    SELECT for_month, asset_type, count(*) FILTER (WHERE NOT known) AS added_readings, count(*) FILTER (WHERE known AND late) AS revised_readings
    FROM moved GROUP BY ALL
),
""" + ",\n".join(f"""{name}_assets AS (SELECT for_month, asset_type, {q.exact_sum('output_kw')} AS output, {q.exact_mean('efficiency')} AS mean FROM {rows} GROUP BY for_month, asset_type, asset_id),
{name}_figures AS (SELECT for_month, asset_type, coalesce({q.exact_sum('output')}, 0.0) / 1000 AS {name}_output_mwh, 100 * {q.exact_mean('mean')} AS {name}_efficiency_pct FROM {name}_assets GROUP BY ALL)"""
    for name, rows in (("published", "at_close"), ("current", "current"))
) + """
SELECT for_month AS month, asset_type, coalesce(published_output_mwh, 0.0) AS published_output_mwh, current_output_mwh,
       published_efficiency_pct, current_efficiency_pct, added_readings, revised_readings
FROM counts JOIN current_figures USING (for_month, asset_type) LEFT JOIN published_figures USING (for_month, asset_type)"""
