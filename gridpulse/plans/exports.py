"""Reading the exporter's CSV files back into typed tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gridpulse.functions.fleet import month_of
from gridpulse.schemas import ASSETS, EFFICIENCY_METRICS, MAINTENANCE_LOGS, SENSOR_READINGS
from gridpulse.session import run_dir
from gridpulse.sources.tables import read_csv, store_table, with_month

#: The stored tables that an export holds, and what they look like.
EXPORTED_TABLES = {
    "assets": ASSETS,
    "sensor_readings": SENSOR_READINGS,
    "maintenance_logs": MAINTENANCE_LOGS,
    "efficiency_metrics": EFFICIENCY_METRICS,
}


def load_csv_exports(spark: SparkSession, csv_path: str) -> DataFrame:
    """Load the job log export with its declared schema.

    Columns are matched by header name; ``True``/``False`` become booleans,
    empty fields nulls, notes stay UTF-8 text, and ``month`` is recomputed
    from ``date``. A row that does not parse fails the load and the error
    names the row. Repeated rows stay repeated.
    """
    return with_month(read_csv(spark, csv_path, MAINTENANCE_LOGS))


def restore_fleet_exports(spark: SparkSession, csv_paths: Mapping[str, str], out_dir: str | None = None) -> DataFrame:
    """Replace the four stored tables by what the exporter's CSV files hold.

    ``csv_paths`` gives the files of ``assets``, ``sensor_readings``,
    ``maintenance_logs`` and ``efficiency_metrics``. Columns may stand in any
    order. Every row is taken over with exactly its values; only where the files
    of readings or jobs have no ``month`` column, it is filled from ``date``.

    All four tables are then known to SQL under their names. The metrics are
    those of the export and are not computed again. Returns them as SQL reads them.
    """
    root = (out_dir or run_dir(spark, "restored")).rstrip("/")
    for name, schema in EXPORTED_TABLES.items():
        missing = {"month": month_of()} if "date" in schema.names else None
        store_table(read_csv(spark, csv_paths[name], schema, missing), name, f"{root}/{name}")
    return spark.sql("SELECT * FROM efficiency_metrics")
