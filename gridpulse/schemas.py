"""Declared schemas, keys and value domains of the three raw fleet tables.

Readers always apply these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ASSETS = StructType(
    [
        StructField("asset_id", StringType()),
        StructField("asset_type", StringType()),
        StructField("region", StringType()),
        StructField("capacity_kw", DoubleType()),
        StructField("install_year", IntegerType()),
        StructField("manufacturer", StringType()),
        StructField("rated_wind_speed_ms", DoubleType()),
    ]
)

SENSOR_READINGS = StructType(
    [
        StructField("reading_id", StringType()),
        StructField("asset_id", StringType()),
        StructField("date", DateType()),
        StructField("output_kw", DoubleType()),
        StructField("efficiency", DoubleType()),
        StructField("temperature_c", DoubleType()),
        StructField("vibration_mm", DoubleType()),
        StructField("uptime_hours", DoubleType()),
        StructField("reported_at", TimestampType()),
        StructField("month", StringType()),
    ]
)

MAINTENANCE_LOGS = StructType(
    [
        StructField("log_id", StringType()),
        StructField("asset_id", StringType()),
        StructField("date", DateType()),
        StructField("maintenance_type", StringType()),
        StructField("duration_hours", DoubleType()),
        StructField("cost_cad", DoubleType()),
        StructField("technician", StringType()),
        StructField("resolved", BooleanType()),
        StructField("notes", StringType()),
        StructField("month", StringType()),
    ]
)

EFFICIENCY_METRICS = StructType(
    [
        StructField("asset_id", StringType()),
        StructField("month", StringType()),
        StructField("avg_efficiency", DoubleType()),
        StructField("total_output_kwh", DoubleType()),
        StructField("avg_uptime", DoubleType()),
        StructField("peak_output_kw", DoubleType()),
        StructField("maintenance_events", LongType()),
        StructField("total_maintenance_cost", DoubleType()),
        StructField("maintenance_hours", DoubleType()),
        StructField("asset_type", StringType()),
        StructField("region", StringType()),
        StructField("capacity_kw", DoubleType()),
        StructField("availability_pct", DoubleType()),
        StructField("capacity_factor_pct", DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "assets": ASSETS,
    "sensor_readings": SENSOR_READINGS,
    "maintenance_logs": MAINTENANCE_LOGS,
}

# Declared keys: (table, key columns). The register's asset_id is its primary
# key; a reading is keyed by reading_id and also unique per (asset_id, date);
# a job is keyed by log_id.
DECLARED_KEYS = [
    ("assets", ("asset_id",)),
    ("sensor_readings", ("reading_id",)),
    ("sensor_readings", ("asset_id", "date")),
    ("maintenance_logs", ("log_id",)),
]

# Columns declared NOT NULL or part of a primary key.
NOT_NULL_COLUMNS = [
    ("assets", ("asset_id", "asset_type", "region", "capacity_kw")),
    ("sensor_readings", ("reading_id", "asset_id", "date")),
    ("maintenance_logs", ("log_id", "asset_id", "date")),
]

# Value domains documented for the register and the job log.
ASSET_TYPES = ("Wind Turbine", "Solar Array", "Substation")
MAINTENANCE_TYPES = ("Preventive", "Corrective", "Emergency", "Inspection")
REGIONS = ("Northern Grid", "Southern Grid", "Eastern Grid", "Western Grid")

# Measure columns of the reading feed.
READING_MEASURES = ("output_kw", "efficiency", "temperature_c", "vibration_mm", "uptime_hours")
