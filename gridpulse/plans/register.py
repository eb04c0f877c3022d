"""Changes of the asset register, carried through to everything stored.

The stored tables are those of ``storage.store_fleet_tables_job``, with the
quarantines of both ingestion jobs, all known by name to the session catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.operators.cleaning import listed, unlisted
from gridpulse.operators.rollups import EFFICIENCY_METRICS_CTE, metrics_from_current
from gridpulse.session import run_dir


def stored_name(spark: SparkSession, name: str) -> str:
    """The full name of a stored table, which a view of the session can't hide."""
    return f"{spark.catalog.currentDatabase()}.{name}"


def replace_version(df: DataFrame, name: str) -> DataFrame:
    """Write a new version of a stored table beside the old one, then give it the table's name.

    The new rows may come from the old version. Until the last step every reader
    sees the old version whole, so a job that fails before it leaves the table as it was.
    """
    spark = df.sparkSession
    path, table = run_dir(spark, f"version-{name}"), stored_name(spark, name)
    df.write.parquet(path)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def release(spark: SparkSession, name: str, key: str, changes: DataFrame) -> None:
    """Move the quarantined rows of newly listed assets to the clean table.

    Rows that are in the clean table already, from a run that stopped halfway,
    are not added again. They leave the quarantine only once they are stored.
    """
    held, clean = (spark.table(stored_name(spark, n)) for n in (f"{name}_quarantine", name))
    arrived = listed(clean.select("asset_id", key), changes).select(key)
    released = listed(held, changes).join(arrived, key, "left_anti").select(*clean.columns)
    released.write.mode("append").format("parquet").saveAsTable(stored_name(spark, name))
    replace_version(unlisted(held, changes), f"{name}_quarantine")


def apply_register_changes(spark: SparkSession, changes: DataFrame) -> DataFrame:
    """Apply whole register rows to the stored tables; returns the stored metrics.

    Each row of ``changes`` replaces the asset with its id or adds a new one; an
    id stands in it once. Readings and jobs that were set aside because the
    register lacked their asset join the clean tables. Only the metrics of the
    assets in ``changes`` are computed again; all others keep their stored
    values. Applying the same changes again, also after a failure at any step,
    ends with the same tables.
    """
    assets = spark.table(stored_name(spark, "assets"))
    assets = replace_version(unlisted(assets, changes).unionByName(changes.select(*assets.columns)), "assets")
    release(spark, "sensor_readings", "reading_id", changes)
    release(spark, "maintenance_logs", "log_id", changes)
    readings, logs = (listed(spark.table(stored_name(spark, name)), changes) for name in ("sensor_readings", "maintenance_logs"))
    metrics = spark.table(stored_name(spark, "efficiency_metrics"))
    renewed = metrics_from_current(readings, logs, listed(assets, changes))
    return replace_version(unlisted(metrics, changes).unionByName(renewed), "efficiency_metrics")


def metrics_with_register_sql(register_sql: str) -> str:
    """Reference SQL (DuckDB): the metrics of the raw tables under another register."""
    cte = EFFICIENCY_METRICS_CTE.strip().replace("JOIN assets a", "JOIN register a")
    return f"WITH register AS ({register_sql}),\n{cte}\nSELECT * FROM efficiency_metrics"
