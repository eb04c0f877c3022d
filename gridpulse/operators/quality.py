"""Data-quality audits of the raw tables: keys, nulls, references, domains, repeats.

Parquet tables cannot enforce primary keys, NOT NULL or foreign keys, so the
declared constraints are checked as audits over the raw rows as stored
(repeats and versions counted). Each audit is one grouped aggregate per
table; results from the tables are combined with ``unionByName``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from gridpulse.functions.fleet import month_of
from gridpulse.schemas import ASSET_TYPES, DECLARED_KEYS, MAINTENANCE_TYPES, NOT_NULL_COLUMNS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _key_text(df: DataFrame, cols) -> "F.Column":
    parts = []
    for c in cols:
        if isinstance(df.schema[c].dataType, DateType):
            parts.append(F.date_format(F.col(c), "yyyy-MM-dd"))
        else:
            parts.append(F.col(c).cast("string"))
    return F.concat_ws("|", *parts)


def audit_unique_keys(tables: dict[str, DataFrame], keys=DECLARED_KEYS) -> DataFrame:
    """Key values held by more than one row, per declared key.

    Counting is a hash aggregate on the key with a map-side step, so a hot key
    value is pre-counted in every task before the shuffle.
    """
    frames = []
    for table, cols in keys:
        df = tables[table]
        not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        counted = df.where(not_null).groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")
        frames.append(
            counted.select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(cols)).alias("key_columns"),
                _key_text(counted, cols).alias("key_value"),
                "row_count",
            )
        )
    return _union(frames)


def audit_not_null(tables: dict[str, DataFrame], columns=NOT_NULL_COLUMNS) -> DataFrame:
    """Null count of every column declared NOT NULL, zero counts included.

    One aggregate per table counts all its columns at once; ``stack`` turns the
    counts into one row per column.
    """
    frames = []
    for table, cols in columns:
        counts = tables[table].agg(
            F.count(F.lit(1)).alias("row_count"),
            *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in cols],
        )
        stack = ", ".join(f"'{c}', n_{c}" for c in cols)
        frames.append(
            counts.select(
                F.lit(table).alias("table_name"),
                F.expr(f"stack({len(cols)}, {stack}) AS (column_name, null_count)"),
                "row_count",
            ).select("table_name", "column_name", "null_count", "row_count")
        )
    return _union(frames)


def audit_foreign_keys(tables: dict[str, DataFrame], fact_tables=("sensor_readings", "maintenance_logs")) -> DataFrame:
    """Non-null asset ids of the fact tables missing from the register, with counts.

    Facts are aggregated per asset id first (map-side), so the anti-join with
    the register sees one row per asset id.
    """
    register = tables["assets"].select("asset_id")
    frames = []
    for table in fact_tables:
        per_asset = (
            tables[table]
            .where(F.col("asset_id").isNotNull())
            .groupBy("asset_id")
            .agg(F.count(F.lit(1)).alias("row_count"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
        )
        frames.append(
            per_asset.join(register, "asset_id", "left_anti").select(
                F.lit(table).alias("table_name"), "asset_id", "row_count", "first_date", "last_date"
            )
        )
    return _union(frames)


def audit_value_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation count for each documented value domain; nulls never violate."""
    assets, readings, logs = tables["assets"], tables["sensor_readings"], tables["maintenance_logs"]

    def rule(df: DataFrame, table: str, name: str, violated) -> DataFrame:
        return df.agg(
            F.lit(name).alias("rule"),
            F.lit(table).alias("table_name"),
            F.count_if(violated).alias("violations"),
            F.count(F.lit(1)).alias("checked_rows"),
        )

    return _union(
        [
            rule(assets, "assets", "asset_type", ~F.col("asset_type").isin(*ASSET_TYPES)),
            rule(
                assets,
                "assets",
                "wind_speed_non_turbine",
                F.col("rated_wind_speed_ms").isNotNull() & (F.col("asset_type") != "Wind Turbine"),
            ),
            rule(readings, "sensor_readings", "efficiency_range", (F.col("efficiency") < 0) | (F.col("efficiency") > 1)),
            rule(logs, "maintenance_logs", "maintenance_type", ~F.col("maintenance_type").isin(*MAINTENANCE_TYPES)),
            rule(readings, "sensor_readings", "reading_month", F.col("month") != month_of("date")),
            rule(logs, "maintenance_logs", "log_month", F.col("month") != month_of("date")),
        ]
    )


def exact_repeat_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and exact repeats per raw table.

    Grouping by every column (nulls compare equal in grouping) gives one row
    per set of identical rows with its size; summing those sizes gives the row
    count in the same pass.

    Few rows repeat, so counting them before the shuffle would only fill memory:
    a task would hold all rows of its part of a file. The rows are dealt out first.
    """
    frames = []
    for table in ("assets", "sensor_readings", "maintenance_logs"):
        df = tables[table]
        groups = df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        frames.append(
            groups.agg(
                F.lit(table).alias("table_name"),
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).withColumn("repeated_rows", F.col("row_count") - F.col("distinct_rows"))
        )
    return _union(frames)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

AUDIT_UNIQUE_KEYS_SQL = """
SELECT 'assets' AS table_name, 'asset_id' AS key_columns, asset_id AS key_value, CAST(count(*) AS BIGINT) AS row_count
FROM assets WHERE asset_id IS NOT NULL GROUP BY asset_id HAVING count(*) > 1
UNION ALL
SELECT 'sensor_readings', 'reading_id', reading_id, CAST(count(*) AS BIGINT)
FROM sensor_readings WHERE reading_id IS NOT NULL GROUP BY reading_id HAVING count(*) > 1
UNION ALL
SELECT 'sensor_readings', 'asset_id,date', asset_id || '|' || strftime(date, '%Y-%m-%d'), CAST(count(*) AS BIGINT)
FROM sensor_readings WHERE asset_id IS NOT NULL AND date IS NOT NULL GROUP BY asset_id, date HAVING count(*) > 1
UNION ALL
SELECT 'maintenance_logs', 'log_id', log_id, CAST(count(*) AS BIGINT)
FROM maintenance_logs WHERE log_id IS NOT NULL GROUP BY log_id HAVING count(*) > 1"""

AUDIT_NOT_NULL_SQL = """
SELECT 'assets' AS table_name, c AS column_name, CAST(n AS BIGINT) AS null_count, CAST(t AS BIGINT) AS row_count FROM (
  SELECT count(*) AS t, count(*) - count(asset_id) AS asset_id, count(*) - count(asset_type) AS asset_type,
         count(*) - count(region) AS region, count(*) - count(capacity_kw) AS capacity_kw FROM assets
) UNPIVOT (n FOR c IN (asset_id, asset_type, region, capacity_kw))
UNION ALL
SELECT 'sensor_readings', c, CAST(n AS BIGINT), CAST(t AS BIGINT) FROM (
  SELECT count(*) AS t, count(*) - count(reading_id) AS reading_id, count(*) - count(asset_id) AS asset_id,
         count(*) - count(date) AS date FROM sensor_readings
) UNPIVOT (n FOR c IN (reading_id, asset_id, date))
UNION ALL
SELECT 'maintenance_logs', c, CAST(n AS BIGINT), CAST(t AS BIGINT) FROM (
  SELECT count(*) AS t, count(*) - count(log_id) AS log_id, count(*) - count(asset_id) AS asset_id,
         count(*) - count(date) AS date FROM maintenance_logs
) UNPIVOT (n FOR c IN (log_id, asset_id, date))"""

AUDIT_FOREIGN_KEYS_SQL = """
SELECT 'sensor_readings' AS table_name, asset_id, CAST(count(*) AS BIGINT) AS row_count,
       min(date) AS first_date, max(date) AS last_date
FROM sensor_readings WHERE asset_id IS NOT NULL AND asset_id NOT IN (SELECT asset_id FROM assets WHERE asset_id IS NOT NULL)
GROUP BY asset_id
UNION ALL
SELECT 'maintenance_logs', asset_id, CAST(count(*) AS BIGINT), min(date), max(date)
FROM maintenance_logs WHERE asset_id IS NOT NULL AND asset_id NOT IN (SELECT asset_id FROM assets WHERE asset_id IS NOT NULL)
GROUP BY asset_id"""

AUDIT_VALUE_DOMAINS_SQL = """
SELECT 'asset_type' AS rule, 'assets' AS table_name,
       CAST(count(*) FILTER (WHERE asset_type NOT IN ('Wind Turbine', 'Solar Array', 'Substation')) AS BIGINT) AS violations,
       CAST(count(*) AS BIGINT) AS checked_rows FROM assets
UNION ALL
SELECT 'wind_speed_non_turbine', 'assets',
       CAST(count(*) FILTER (WHERE rated_wind_speed_ms IS NOT NULL AND asset_type <> 'Wind Turbine') AS BIGINT),
       CAST(count(*) AS BIGINT) FROM assets
UNION ALL
SELECT 'efficiency_range', 'sensor_readings',
       CAST(count(*) FILTER (WHERE efficiency < 0 OR efficiency > 1) AS BIGINT), CAST(count(*) AS BIGINT) FROM sensor_readings
UNION ALL
SELECT 'maintenance_type', 'maintenance_logs',
       CAST(count(*) FILTER (WHERE maintenance_type NOT IN ('Preventive', 'Corrective', 'Emergency', 'Inspection')) AS BIGINT),
       CAST(count(*) AS BIGINT) FROM maintenance_logs
UNION ALL
SELECT 'reading_month', 'sensor_readings',
       CAST(count(*) FILTER (WHERE month <> strftime(date, '%Y-%m')) AS BIGINT), CAST(count(*) AS BIGINT) FROM sensor_readings
UNION ALL
SELECT 'log_month', 'maintenance_logs',
       CAST(count(*) FILTER (WHERE month <> strftime(date, '%Y-%m')) AS BIGINT), CAST(count(*) AS BIGINT) FROM maintenance_logs"""

EXACT_REPEAT_COUNTS_SQL = """
SELECT 'assets' AS table_name, CAST((SELECT count(*) FROM assets) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM assets)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM assets) - (SELECT count(*) FROM (SELECT DISTINCT * FROM assets)) AS BIGINT) AS repeated_rows
UNION ALL
SELECT 'sensor_readings', CAST((SELECT count(*) FROM sensor_readings) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM sensor_readings)) AS BIGINT),
       CAST((SELECT count(*) FROM sensor_readings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sensor_readings)) AS BIGINT)
UNION ALL
SELECT 'maintenance_logs', CAST((SELECT count(*) FROM maintenance_logs) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM maintenance_logs)) AS BIGINT),
       CAST((SELECT count(*) FROM maintenance_logs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM maintenance_logs)) AS BIGINT)"""
