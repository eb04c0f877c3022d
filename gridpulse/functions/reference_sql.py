"""SQL fragments for the DuckDB reference queries that test the Spark jobs.

Each fragment computes the same value as its Spark counterpart in
:mod:`gridpulse.functions.measures`, operation for operation, so that the two
engines agree to the last bit.
"""

from __future__ import annotations


def exact_sum(expr: str) -> str:
    return f"CAST(CAST(sum(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38, 18))) AS VARCHAR) AS DOUBLE)"


def exact_mean(expr: str) -> str:
    return f"({exact_sum(expr)} / CAST(nullif(count({expr}), 0) AS DOUBLE))"


def half_up(expr: str, digits: int) -> str:
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38, 18)), {digits}) AS DOUBLE)"


def half_even(expr: str, digits: int) -> str:
    factor = float(10**digits)
    return f"(round_even(({expr}) * {factor}, 0) / {factor})"


def month_of(expr: str = "date") -> str:
    return f"strftime({expr}, '%Y-%m')"


def canonical_job_type(expr: str = "maintenance_type") -> str:
    return (
        f"CASE lower(trim({expr})) WHEN 'preventive' THEN 'Preventive' WHEN 'corrective' THEN 'Corrective' "
        f"WHEN 'emergency' THEN 'Emergency' WHEN 'inspection' THEN 'Inspection' ELSE trim({expr}) END"
    )


CURRENT_READINGS_CTE = """
current_readings AS (
    SELECT reading_id, asset_id, date, output_kw, efficiency, temperature_c, vibration_mm,
           uptime_hours, reported_at, strftime(date, '%Y-%m') AS month
    FROM (
        SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY reported_at DESC) AS version_rank
        FROM sensor_readings
    ) WHERE version_rank = 1
),
listed_readings AS (
    SELECT r.*, a.asset_type, a.region, a.capacity_kw, a.manufacturer, a.install_year
    FROM current_readings r JOIN assets a ON r.asset_id = a.asset_id
)"""

UNIQUE_JOBS_CTE = f"""
unique_jobs AS (
    SELECT DISTINCT log_id, asset_id, date, maintenance_type, duration_hours, cost_cad, technician,
           resolved, notes, strftime(date, '%Y-%m') AS month,
           {canonical_job_type('maintenance_type')} AS job_type
    FROM maintenance_logs
),
listed_jobs AS (
    SELECT j.*, a.asset_type, a.region FROM unique_jobs j JOIN assets a ON j.asset_id = a.asset_id
)"""
