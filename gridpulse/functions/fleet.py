"""Column expressions with fleet meaning: months, ids, job types, limits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridpulse.schemas import MAINTENANCE_TYPES

# Fixed operating limits of the anomaly report: a reading is anomalous when
# vibration or temperature exceeds its limit, strictly.
VIBRATION_LIMIT_MM = 2.5
TEMPERATURE_LIMIT_C = 70.0

HIGH_RISK = "High Risk"
MEDIUM_RISK = "Medium Risk"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_of(date_col="date") -> Column:
    """``yyyy-MM`` of a date; the stored month column is never trusted."""
    return F.date_format(_col(date_col), "yyyy-MM")


def expected_reading_id(asset_col="asset_id", date_col="date") -> Column:
    """``<asset_id>-<yyyyMMdd>``, the id a reading of that asset-day carries."""
    return F.concat(_col(asset_col), F.lit("-"), F.date_format(_col(date_col), "yyyyMMdd"))


def canonical_job_type(c="maintenance_type") -> Column:
    """Trim and match a job type ignoring case to its canonical spelling.

    Values matching none of the four names keep their trimmed text; null stays
    null.
    """
    key = F.lower(F.trim(_col(c)))
    expr = None
    for name in MAINTENANCE_TYPES:
        cond = key == F.lit(name.lower())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.trim(_col(c)))


def is_failure_job(c="maintenance_type") -> Column:
    """Emergency or corrective repair, matched after trimming, ignoring case."""
    return F.lower(F.trim(_col(c))).isin("emergency", "corrective")


def technician_name(c="technician") -> Column:
    """Trimmed name, first character upper case and the rest lower case."""
    t = F.lower(F.trim(_col(c)))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.substring(t, 2, 1 << 30))


def vibration_breach(v="vibration_mm") -> Column:
    """Vibration strictly over its limit; false for null."""
    return F.coalesce(_col(v) > F.lit(VIBRATION_LIMIT_MM), F.lit(False))


def temperature_breach(t="temperature_c") -> Column:
    """Temperature strictly over its limit; false for null."""
    return F.coalesce(_col(t) > F.lit(TEMPERATURE_LIMIT_C), F.lit(False))


def anomaly_filter(v="vibration_mm", t="temperature_c") -> Column:
    """Predicate of an anomalous reading, in a form Parquet can push down."""
    return (_col(v) > F.lit(VIBRATION_LIMIT_MM)) | (_col(t) > F.lit(TEMPERATURE_LIMIT_C))


def is_anomalous(v="vibration_mm", t="temperature_c") -> Column:
    """Null-safe anomaly flag: either limit exceeded."""
    return vibration_breach(v) | temperature_breach(t)


def is_high_risk(v="vibration_mm", t="temperature_c") -> Column:
    """Both limits exceeded."""
    return vibration_breach(v) & temperature_breach(t)


def risk_level(v="vibration_mm", t="temperature_c") -> Column:
    """``High Risk`` if both limits are exceeded, else ``Medium Risk``."""
    return F.when(is_high_risk(v, t), F.lit(HIGH_RISK)).otherwise(F.lit(MEDIUM_RISK))


def is_open_job(c="resolved") -> Column:
    """A job not recorded as resolved: false or null."""
    return ~F.coalesce(_col(c), F.lit(False))


def day_end(date_col="date") -> Column:
    """The instant the day ends: 00:00 UTC of the next day, whatever the session zone."""
    return F.timestamp_seconds(F.unix_date(F.date_add(_col(date_col), 1)).cast("long") * 86400)
