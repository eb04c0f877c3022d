"""Current readings, unique jobs and the listed-asset filter.

The reading feed delivers each asset-day reading many times: re-reports during
the day, later corrections, and exact repeats of a delivery. The current
version of a reading is its row with the latest ``reported_at``; rows equal in
``reading_id`` and ``reported_at`` are identical, so ties are harmless.

The current version is picked with one hash aggregate of ``max_by`` values.
Its partial (map-side) step keeps one row per reading and input partition
before the shuffle, so a reading with thousands of versions, or an asset with
a large share of the feed, never sends all its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.fleet import canonical_job_type, month_of

READING_COLUMNS = (
    "reading_id",
    "asset_id",
    "date",
    "output_kw",
    "efficiency",
    "temperature_c",
    "vibration_mm",
    "uptime_hours",
    "reported_at",
    "month",
)

JOB_COLUMNS = (
    "log_id",
    "asset_id",
    "date",
    "maintenance_type",
    "duration_hours",
    "cost_cad",
    "technician",
    "resolved",
    "notes",
    "month",
)


def current_readings(readings: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``reading_id``: the values of its latest-reported version.

    ``columns`` limits the values carried (``reading_id`` and ``reported_at``
    are always kept), so the scan reads only what the caller needs. The stored
    ``month`` is replaced with ``yyyy-MM`` of ``date`` when requested.

    ``asset_id`` and ``date`` are part of the reading id, so they join the
    grouping key; each measure is taken with its own ``max_by`` over
    ``reported_at``. All aggregation buffers are then fixed-width and Spark
    plans a hash aggregate with a map-side partial step.
    """
    wanted = [c for c in (columns or READING_COLUMNS) if c not in ("reading_id", "reported_at")]
    keys = ["reading_id", "asset_id", "date"]
    values = [c for c in wanted if c not in keys and c != "month"]
    latest = readings.groupBy(*keys).agg(
        *[F.max_by(c, "reported_at").alias(c) for c in values],
        F.max("reported_at").alias("reported_at"),
    )
    if "month" in wanted:
        latest = latest.withColumn("month", month_of("date"))
    return latest.select("reading_id", *wanted, "reported_at")


def counted_readings(readings: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Like :func:`current_readings`, with the number of ``versions`` of each reading.

    For jobs over the whole feed, where few readings have several versions:
    each delivery is moved once, to the others of its asset and month. Versions
    are picked and counted there, and whatever is stored from there has each
    asset-month in one file, so monthly sums over it have little left to move.
    """
    wanted = [c for c in (columns or READING_COLUMNS) if c not in ("reading_id", "reported_at")]
    keys = ["reading_id", "asset_id", "date", "month"]
    values = [c for c in wanted if c not in keys]
    feed = readings.select(*keys[:3], *values, "reported_at", month_of("date").alias("month"))
    undated = F.max(F.col("reported_at").isNull().cast("int"))
    latest = feed.repartition("asset_id", "month").groupBy(*keys).agg(
        *[F.max_by(c, "reported_at").alias(c) for c in values],
        F.max("reported_at").alias("reported_at"),
        (F.count_distinct("reported_at") + undated).alias("versions"),
    )
    return latest.select("reading_id", *wanted, "reported_at", "versions")


def listed(df: DataFrame, assets: DataFrame, asset_columns: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``asset_id`` is in the register, with register columns added.

    Without ``asset_columns`` this is a semi-join. The register is the small
    side; Spark broadcasts it when its measured size is under the broadcast
    threshold and falls back to a shuffle join (with AQE skew splitting)
    otherwise.
    """
    if not asset_columns:
        return df.join(assets.select("asset_id"), "asset_id", "left_semi").select(*df.columns)
    extra = [c for c in asset_columns if c not in df.columns]
    return df.join(assets.select("asset_id", *extra), "asset_id", "inner").select(*df.columns, *extra)


def unlisted(df: DataFrame, assets: DataFrame) -> DataFrame:
    """Rows whose ``asset_id`` is null or missing from the register."""
    return df.join(assets.select("asset_id"), "asset_id", "left_anti").select(*df.columns)


def unique_jobs(logs: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``log_id``; repeated deliveries of a job count once.

    Rows equal in ``log_id`` are equal in every column, so a distinct over the
    projected columns (which include ``log_id``) leaves exactly one row per job.
    The distinct is a hash aggregate with a map-side step.
    """
    cols = list(columns or JOB_COLUMNS)
    if "log_id" not in cols:
        cols.insert(0, "log_id")
    return logs.select(*cols).distinct()


def normalise_jobs(jobs: DataFrame) -> DataFrame:
    """Canonical job types and ``month`` recomputed from ``date``."""
    out = jobs
    if "maintenance_type" in jobs.columns:
        out = out.withColumn("maintenance_type", canonical_job_type("maintenance_type"))
    if "month" in jobs.columns:
        out = out.withColumn("month", month_of("date"))
    return out


def listed_current_readings(readings: DataFrame, assets: DataFrame, columns: Sequence[str] | None = None,
                            asset_columns: Sequence[str] = ()) -> DataFrame:
    """Current readings of assets in the register, optionally with register columns."""
    return listed(current_readings(readings, columns), assets, asset_columns)


def listed_jobs(logs: DataFrame, assets: DataFrame, columns: Sequence[str] | None = None,
                asset_columns: Sequence[str] = ()) -> DataFrame:
    """Unique jobs of assets in the register, with canonical job types."""
    return listed(normalise_jobs(unique_jobs(logs, columns)), assets, asset_columns)
