"""Named tables and views for SQL users, and parameterised SQL over them.

``register_views`` exposes the three raw tables, the asset-month metrics and
four named views to Spark SQL:

* ``v_fleet_monthly``          monthly performance per asset type
* ``v_asset_efficiency_rank``  per-asset totals ranked within asset type
* ``v_maintenance_by_type``    maintenance per asset type and job type
* ``v_regional_efficiency``    regional efficiency with an asset count

The metrics are stored once under the output folder so every view and query
reads the same materialised table instead of recomputing it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.functions import reference_sql as q
from gridpulse.operators import maintenance as mt
from gridpulse.operators import reports as rp
from gridpulse.operators.rollups import EFFICIENCY_METRICS_CTE, efficiency_metrics
from gridpulse.session import run_dir
from gridpulse.sources.tables import read_fleet, store_table

VIEW_NAMES = (
    "assets",
    "sensor_readings",
    "maintenance_logs",
    "efficiency_metrics",
    "v_fleet_monthly",
    "v_asset_efficiency_rank",
    "v_maintenance_by_type",
    "v_regional_efficiency",
)


def register_views(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> tuple[str, ...]:
    """Register the tables and named views; returns their names."""
    out = out_dir.rstrip("/") if out_dir else run_dir(spark, "views")
    assets, readings, logs = read_fleet(spark, tables_dir)
    assets.createOrReplaceTempView("assets")
    readings.createOrReplaceTempView("sensor_readings")
    logs.createOrReplaceTempView("maintenance_logs")
    m = store_table(efficiency_metrics(readings, logs, assets), "efficiency_metrics_store", f"{out}/efficiency_metrics")
    m.createOrReplaceTempView("efficiency_metrics")
    rp.fleet_monthly_view(m).createOrReplaceTempView("v_fleet_monthly")
    rp.asset_efficiency_rank(m).createOrReplaceTempView("v_asset_efficiency_rank")
    mt.maintenance_by_type(logs, assets).createOrReplaceTempView("v_maintenance_by_type")
    rp.regional_efficiency(m).createOrReplaceTempView("v_regional_efficiency")
    spark.conf.set(REGISTERED, tables_dir)
    return VIEW_NAMES


def register_views_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Register everything and report each name with its row count, read through SQL."""
    names = register_views(spark, tables_dir, out_dir)
    counts = [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}") for n in names]
    return reduce(DataFrame.unionByName, counts)


# Default parameterised query: low-efficiency asset-months per asset type,
# with the efficiency limit as a positional parameter.
DEFAULT_SQL = (
    "SELECT asset_type, count(*) AS low_months, count(DISTINCT asset_id) AS assets "
    "FROM efficiency_metrics WHERE avg_efficiency < ? GROUP BY asset_type"
)
DEFAULT_PARAMS = (0.75,)


#: Session setting that names the folder whose tables are registered.
REGISTERED = "gridpulse.registered.tables"


def is_registered(spark: SparkSession, tables_dir: str) -> bool:
    """Whether this session's named views are those of ``tables_dir``."""
    views = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    return spark.conf.get(REGISTERED, None) == tables_dir and views.issuperset(VIEW_NAMES)


def sql_query(spark: SparkSession, tables_dir: str, sql: str = DEFAULT_SQL, params=DEFAULT_PARAMS,
              out_dir: str | None = None, refresh: bool = False) -> DataFrame:
    """Run Spark SQL with ``?`` positional parameters over the registered names.

    The first query of a session on a folder registers its tables and stores the
    metrics. Later ones only query them, until ``refresh`` asks to build anew.
    """
    if refresh or not is_registered(spark, tables_dir):
        register_views(spark, tables_dir, out_dir)
    return spark.sql(sql, args=list(params) if params else None)


# Reference SQL (DuckDB).
SQL_QUERY_SQL = f"""
WITH {EFFICIENCY_METRICS_CTE.strip()}
SELECT asset_type, CAST(count(*) AS BIGINT) AS low_months, CAST(count(DISTINCT asset_id) AS BIGINT) AS assets
FROM efficiency_metrics WHERE avg_efficiency < 0.75 GROUP BY asset_type"""

REGISTER_VIEWS_SQL = f"""
WITH {EFFICIENCY_METRICS_CTE.strip()},
v_fleet_monthly AS (SELECT DISTINCT month, asset_type FROM efficiency_metrics),
v_asset_efficiency_rank AS (SELECT DISTINCT asset_id, asset_type, region FROM efficiency_metrics),
v_maintenance_by_type AS (
    SELECT DISTINCT a.asset_type, {q.canonical_job_type('m.maintenance_type')} AS maintenance_type
    FROM maintenance_logs m JOIN assets a ON m.asset_id = a.asset_id
),
v_regional_efficiency AS (SELECT DISTINCT region, asset_type FROM efficiency_metrics)
""" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM {n}" for n in VIEW_NAMES
)
