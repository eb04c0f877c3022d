"""Maintenance job reports over the unique job log.

Jobs are counted once per ``log_id`` (repeated deliveries collapse) and job
types are matched to their canonical spelling after trimming, ignoring case.
Readings play no part except in :func:`maintenance_without_readings` and
:func:`maintenance_effect_on_efficiency`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions import reference_sql as q
from gridpulse.functions.fleet import canonical_job_type, is_failure_job, is_open_job, month_of, technician_name
from gridpulse.functions.measures import EXACT, exact_mean, exact_sum, half_up
from gridpulse.operators.cleaning import listed, normalise_jobs, unique_jobs


def _listed_jobs(logs: DataFrame, assets: DataFrame, columns, asset_columns=("asset_type",)) -> DataFrame:
    return listed(normalise_jobs(unique_jobs(logs, columns)), assets, asset_columns)


def maintenance_breakdown(logs: DataFrame, assets: DataFrame) -> DataFrame:
    """Job count, mean duration, cost and resolution rate per asset type and job type.

    A null ``resolved`` counts as unresolved and stays in the denominator.
    """
    jobs = _listed_jobs(logs, assets, ["log_id", "asset_id", "maintenance_type", "duration_hours", "cost_cad", "resolved"])
    return (
        jobs.groupBy("asset_type", "maintenance_type")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            half_up(exact_mean("duration_hours"), 1).alias("avg_duration_hrs"),
            half_up(exact_sum("cost_cad"), 2).alias("total_cost_cad"),
            half_up(F.count_if(F.col("resolved")) / F.count(F.lit(1)) * 100, 1).alias("resolution_rate_pct"),
        )
        .orderBy(F.col("total_cost_cad").desc_nulls_last(), "asset_type", F.col("maintenance_type").asc_nulls_first())
    )


def maintenance_by_type(logs: DataFrame, assets: DataFrame) -> DataFrame:
    """Per asset type and job type: count, mean duration, cost, mean cost, resolved count."""
    jobs = _listed_jobs(logs, assets, ["log_id", "asset_id", "maintenance_type", "duration_hours", "cost_cad", "resolved"])
    return (
        jobs.groupBy("asset_type", "maintenance_type")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            half_up(exact_mean("duration_hours"), 1).alias("avg_duration_hrs"),
            half_up(exact_sum("cost_cad"), 2).alias("total_cost_cad"),
            half_up(exact_mean("cost_cad"), 2).alias("avg_cost_per_event_cad"),
            F.count_if(F.col("resolved")).alias("resolved_count"),
        )
        .orderBy(F.col("total_cost_cad").desc_nulls_last(), "asset_type", F.col("maintenance_type").asc_nulls_first())
    )


def maintenance_cost_by_event_type(logs: DataFrame) -> DataFrame:
    """Job count and total cost per job type over all jobs, listed assets or not."""
    jobs = normalise_jobs(unique_jobs(logs, ["log_id", "maintenance_type", "cost_cad"]))
    return jobs.groupBy("maintenance_type").agg(
        F.count(F.lit(1)).alias("event_count"),
        half_up(exact_sum("cost_cad"), 2).alias("total_cost_cad"),
    )


def top_maintenance_events(logs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most expensive jobs, ties by ``log_id``; planned as a top-k."""
    jobs = unique_jobs(logs, ["log_id", "asset_id", "date", "maintenance_type", "duration_hours", "cost_cad"])
    return (
        jobs.orderBy(F.col("cost_cad").desc_nulls_last(), "log_id")
        .limit(k)
        .select("asset_id", "date", "maintenance_type", "duration_hours", "cost_cad")
    )


def technician_workload(logs: DataFrame) -> DataFrame:
    """Jobs, hours, cost, emergencies and open jobs per technician (names normalised)."""
    jobs = unique_jobs(logs, ["log_id", "technician", "maintenance_type", "duration_hours", "cost_cad", "resolved"])
    return (
        jobs.withColumn("technician", technician_name("technician"))
        .groupBy("technician")
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.coalesce(exact_sum("duration_hours"), F.lit(0.0)).alias("hours"),
            half_up(F.coalesce(exact_sum("cost_cad"), F.lit(0.0)), 2).alias("cost_cad"),
            F.count_if(F.lower(F.trim("maintenance_type")) == "emergency").alias("emergency_jobs"),
            F.count_if(is_open_job("resolved")).alias("open_jobs"),
        )
    )


def technician_resolution_rate(logs: DataFrame, assets: DataFrame) -> DataFrame:
    """Resolved share and mean duration per technician and job type, beside what to expect.

    Technicians work on different asset types, some of which are harder. The
    expected values (indirect standardisation) give each job the mean that all
    technicians reach on jobs of its asset type and job type. Jobs are counted
    by technician, job type and asset type once; everything else follows from
    these counts, so a busy technician is never gathered in one task.
    """
    jobs = _listed_jobs(logs, assets, ["log_id", "asset_id", "technician", "maintenance_type", "duration_hours", "resolved"])
    kind = ["asset_type", "maintenance_type"]
    groups = jobs.groupBy(technician_name("technician").alias("technician"), *kind).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_if("resolved").alias("resolved"),
        F.count("duration_hours").alias("timed"),
        F.sum(F.col("duration_hours").cast(EXACT)).alias("hours"),
    )
    totals = groups.groupBy(*[F.col(c).alias(f"all_{c}") for c in kind]).agg(*[F.sum(c).alias(f"all_{c}") for c in ("jobs", "resolved", "timed", "hours")])
    same = [F.col(c).eqNullSafe(F.col(f"all_{c}")) for c in kind]
    rows = groups.join(totals, same[0] & same[1])
    share = lambda a, b: F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))
    expected = rows.withColumn("expected_resolved", F.col("jobs") * share("all_resolved", "all_jobs"))
    expected = expected.withColumn("expected_hours", F.when(F.col("timed") > 0, F.col("timed") * share("all_hours", "all_timed")))
    sums = expected.groupBy("technician", "maintenance_type").agg(
        *[F.sum(c).alias(c) for c in ("jobs", "resolved", "timed", "hours")], *[exact_sum(c).alias(c) for c in ("expected_resolved", "expected_hours")]
    )
    return sums.select(
        "technician",
        "maintenance_type",
        "jobs",
        share("resolved", "jobs").alias("resolved_share"),
        share("expected_resolved", "jobs").alias("expected_resolved_share"),
        share("hours", "timed").alias("mean_duration_hours"),
        share("expected_hours", "timed").alias("expected_duration_hours"),
    )


def open_maintenance_backlog(logs: DataFrame, assets: DataFrame, as_of: str = "2023-12-31") -> DataFrame:
    """Per asset, the jobs not recorded as resolved up to ``as_of`` and the oldest one's age."""
    jobs = _listed_jobs(logs, assets, ["log_id", "asset_id", "date", "cost_cad", "resolved"])
    as_of_date = F.to_date(F.lit(as_of))
    open_jobs = jobs.where(is_open_job("resolved") & (F.col("date") <= as_of_date))
    return open_jobs.groupBy("asset_id", "asset_type").agg(
        F.count(F.lit(1)).alias("open_jobs"),
        F.coalesce(exact_sum("cost_cad"), F.lit(0.0)).alias("open_cost_cad"),
        F.min("date").alias("oldest_open_date"),
        F.datediff(as_of_date, F.min("date")).alias("oldest_age_days"),
    )


def plan_open_repairs(logs: DataFrame, assets: DataFrame, as_of: str = "2023-12-31", crew_hours: float = 24.0) -> DataFrame:
    """The order in which each region's crew does its open jobs, and when each can start.

    Emergencies come first, then corrective jobs, then the rest; within these the
    oldest job comes first. A job without a duration is planned with the mean of
    its region. A region's queue may be long, so no task sorts it whole: sums per
    region, urgency and day tell what lies ahead of a day, and only the
    jobs of one such day are put in order by their ids.
    """
    jobs = _listed_jobs(logs, assets, ["log_id", "asset_id", "date", "maintenance_type", "duration_hours", "resolved"], ["region"])
    kind = F.col("maintenance_type")
    urgency = F.when(kind == "Emergency", 1).when(kind == "Corrective", 2).otherwise(3)
    queue = jobs.where(is_open_job() & (F.col("date") <= F.to_date(F.lit(as_of)))).withColumn("urgency", urgency)
    hours = F.col("duration_hours").cast(EXACT)
    days = queue.groupBy("region", "urgency", "date").agg(
        F.count("*").alias("jobs"), F.count("duration_hours").alias("timed"), F.coalesce(F.sum(hours), F.lit(0)).alias("hours")
    )
    region = Window.partitionBy("region")
    ahead = region.orderBy("urgency", "date").rowsBetween(Window.unboundedPreceding, -1)
    mean = F.try_divide(F.sum("hours").over(region).cast("double"), F.sum("timed").over(region).cast("double"))
    days = days.withColumn("usual", F.coalesce(mean, F.lit(0.0)))
    planned = F.col("hours").cast("double") + (F.col("jobs") - F.col("timed")) * F.col("usual")
    before = lambda c: F.coalesce(F.sum(c).over(ahead), F.lit(0))
    days = days.select("region", "urgency", "date", "usual", before("jobs").alias("jobs_before"), before(planned.cast(EXACT)).alias("hours_before"))
    rows = queue.join(days, ["region", "urgency", "date"]).withColumn("planned_hours", F.coalesce("duration_hours", "usual"))
    same_day = Window.partitionBy("region", "urgency", "date").orderBy("log_id")
    earlier = F.sum(F.col("planned_hours").cast(EXACT)).over(same_day.rowsBetween(Window.unboundedPreceding, -1))
    hours_ahead = F.col("hours_before").cast("double") + F.coalesce(earlier, F.lit(0)).cast("double")
    position = F.col("jobs_before") + F.row_number().over(same_day)
    rows = rows.select("log_id", "asset_id", "region", position.alias("position"), "planned_hours", hours_ahead.alias("hours_ahead"))
    return rows.withColumn("start_in_days", F.col("hours_ahead") / crew_hours)


def maintenance_monthly_trend(logs: DataFrame, assets: DataFrame) -> DataFrame:
    """Jobs, hours, cost and open jobs per month and job type, months without readings included."""
    jobs = _listed_jobs(logs, assets, ["log_id", "asset_id", "date", "maintenance_type", "duration_hours", "cost_cad", "resolved"], ())
    return (
        jobs.withColumn("month", month_of("date"))
        .groupBy("month", "maintenance_type")
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.coalesce(exact_sum("duration_hours"), F.lit(0.0)).alias("hours"),
            half_up(F.coalesce(exact_sum("cost_cad"), F.lit(0.0)), 2).alias("cost_cad"),
            F.count_if(is_open_job("resolved")).alias("open_jobs"),
        )
        .orderBy("month", F.col("maintenance_type").asc_nulls_last())
    )


def days_between_failures(logs: DataFrame, assets: DataFrame) -> DataFrame:
    """Mean and longest gap between failure-repair days per asset.

    Failure days are deduplicated per asset first; the gap window then runs
    over one row per asset-day.
    """
    jobs = _listed_jobs(logs, assets, ["log_id", "asset_id", "date", "maintenance_type"], ())
    days = jobs.where(is_failure_job("maintenance_type")).select("asset_id", "date").distinct()
    w = Window.partitionBy("asset_id").orderBy("date")
    gaps = days.withColumn("gap", F.datediff("date", F.lag("date").over(w)))
    return (
        gaps.groupBy("asset_id")
        .agg(
            F.count(F.lit(1)).alias("failure_days"),
            F.min("date").alias("first_failure"),
            F.max("date").alias("last_failure"),
            F.max("gap").alias("max_days_between"),
        )
        .where(F.col("failure_days") >= 2)
        .select(
            "asset_id",
            "failure_days",
            "first_failure",
            "last_failure",
            (F.datediff("last_failure", "first_failure") / (F.col("failure_days") - 1)).alias("mean_days_between"),
            F.col("max_days_between").cast("int").alias("max_days_between"),
        )
    )


def maintenance_without_readings(logs: DataFrame, readings: DataFrame, assets: DataFrame) -> DataFrame:
    """Jobs of listed assets in a month with no reading of that asset (any version).

    An anti-join against the distinct asset-months of the feed; the distinct
    runs map-side first, so the feed shrinks to one row per asset-month before
    the shuffle.
    """
    jobs = _listed_jobs(logs, assets, ["log_id", "asset_id", "date", "cost_cad"], ()).withColumn("month", month_of("date"))
    reported = readings.select("asset_id", month_of("date").alias("month")).distinct()
    return jobs.join(reported, ["asset_id", "month"], "left_anti").select("log_id", "asset_id", "month", "cost_cad")


def maintenance_effect_on_efficiency(logs: DataFrame, current: DataFrame, assets: DataFrame, days: int = 7) -> DataFrame:
    """Mean efficiency of the asset's current readings in the week before and after each job.

    The windows are a range join on the asset and a bounded date interval:
    each job meets only its asset's readings of ``2 * days`` days, so the join
    emits at most ``2 * days`` rows per job and never all pairs of an asset.
    """
    jobs = _listed_jobs(logs, assets, ["log_id", "asset_id", "date", "maintenance_type"], ())
    r = current.where(F.col("efficiency").isNotNull()).select(
        F.col("asset_id").alias("r_asset"), F.col("date").alias("r_date"), "efficiency"
    )
    # Equi-join on asset plus each offset day: expands each job into 2*days
    # keyed rows, so the join stays a hash join on (asset_id, date).
    offsets = [d for d in range(-days, days + 1) if d != 0]
    expanded = jobs.select(
        "log_id", "asset_id", "date", "maintenance_type", F.explode(F.array(*[F.lit(d) for d in offsets])).alias("offset")
    ).withColumn("r_date", F.date_add("date", F.col("offset")))
    joined = expanded.join(
        r, (expanded.asset_id == r.r_asset) & (expanded.r_date == r.r_date), "left"
    ).drop(r.r_date)
    before = F.col("offset") < 0
    after = F.col("offset") > 0
    agg = joined.groupBy("log_id", "asset_id", "date", "maintenance_type").agg(
        exact_mean(F.when(before, F.col("efficiency"))).alias("before_efficiency"),
        exact_mean(F.when(after, F.col("efficiency"))).alias("after_efficiency"),
        F.count(F.when(before, F.col("efficiency"))).alias("readings_before"),
        F.count(F.when(after, F.col("efficiency"))).alias("readings_after"),
    )
    return agg.withColumn("change", F.col("after_efficiency") - F.col("before_efficiency"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_JT = q.canonical_job_type("m.maintenance_type")

MAINTENANCE_BREAKDOWN_SQL = f"""
WITH jobs AS (SELECT DISTINCT log_id, asset_id, maintenance_type, duration_hours, cost_cad, resolved FROM maintenance_logs)
SELECT a.asset_type, {_JT} AS maintenance_type, CAST(count(*) AS BIGINT) AS event_count,
       {q.half_up(q.exact_mean('m.duration_hours'), 1)} AS avg_duration_hrs,
       {q.half_up(q.exact_sum('m.cost_cad'), 2)} AS total_cost_cad,
       {q.half_up('CAST(count(*) FILTER (WHERE m.resolved) AS DOUBLE) / count(*) * 100', 1)} AS resolution_rate_pct
FROM jobs m JOIN assets a ON m.asset_id = a.asset_id
GROUP BY 1, 2 ORDER BY total_cost_cad DESC NULLS LAST, 1, 2 NULLS FIRST"""

MAINTENANCE_BY_TYPE_SQL = f"""
WITH jobs AS (SELECT DISTINCT log_id, asset_id, maintenance_type, duration_hours, cost_cad, resolved FROM maintenance_logs)
SELECT a.asset_type, {_JT} AS maintenance_type, CAST(count(*) AS BIGINT) AS event_count,
       {q.half_up(q.exact_mean('m.duration_hours'), 1)} AS avg_duration_hrs,
       {q.half_up(q.exact_sum('m.cost_cad'), 2)} AS total_cost_cad,
       {q.half_up(q.exact_mean('m.cost_cad'), 2)} AS avg_cost_per_event_cad,
       CAST(count(*) FILTER (WHERE m.resolved) AS BIGINT) AS resolved_count
FROM jobs m JOIN assets a ON m.asset_id = a.asset_id
GROUP BY 1, 2 ORDER BY total_cost_cad DESC NULLS LAST, 1, 2 NULLS FIRST"""

MAINTENANCE_COST_BY_EVENT_TYPE_SQL = f"""
WITH jobs AS (SELECT DISTINCT log_id, maintenance_type, cost_cad FROM maintenance_logs)
SELECT {_JT} AS maintenance_type, CAST(count(*) AS BIGINT) AS event_count,
       {q.half_up(q.exact_sum('m.cost_cad'), 2)} AS total_cost_cad
FROM jobs m GROUP BY 1"""

TOP_MAINTENANCE_EVENTS_SQL = """
WITH jobs AS (SELECT DISTINCT log_id, asset_id, date, maintenance_type, duration_hours, cost_cad FROM maintenance_logs)
SELECT asset_id, date, maintenance_type, duration_hours, cost_cad FROM jobs
ORDER BY cost_cad DESC NULLS LAST, log_id LIMIT 5"""

TECHNICIAN_WORKLOAD_SQL = f"""
WITH jobs AS (SELECT DISTINCT log_id, technician, maintenance_type, duration_hours, cost_cad, resolved FROM maintenance_logs)
SELECT upper(substr(lower(trim(technician)), 1, 1)) || substr(lower(trim(technician)), 2) AS technician,
       CAST(count(*) AS BIGINT) AS jobs,
       coalesce({q.exact_sum('duration_hours')}, 0.0) AS hours,
       {q.half_up(f"coalesce({q.exact_sum('cost_cad')}, 0.0)", 2)} AS cost_cad,
       CAST(count(*) FILTER (WHERE lower(trim(maintenance_type)) = 'emergency') AS BIGINT) AS emergency_jobs,
       CAST(count(*) FILTER (WHERE NOT coalesce(resolved, false)) AS BIGINT) AS open_jobs
FROM jobs GROUP BY 1"""

TECHNICIAN_RESOLUTION_RATE_SQL = f"""
WITH {q.UNIQUE_JOBS_CTE.strip()},
jobs AS (
    SELECT upper(substr(lower(trim(technician)), 1, 1)) || substr(lower(trim(technician)), 2) AS technician, job_type AS maintenance_type,
           CAST(coalesce(resolved, false) AS INTEGER) AS done, duration_hours,
           avg(CAST(coalesce(resolved, false) AS INTEGER)) OVER kind AS usual_done, avg(duration_hours) OVER kind AS usual_hours
    FROM listed_jobs WINDOW kind AS (PARTITION BY asset_type, job_type)
)
SELECT technician, maintenance_type, count(*) AS jobs, avg(done) AS resolved_share, avg(usual_done) AS expected_resolved_share,
       avg(duration_hours) AS mean_duration_hours, avg(usual_hours) FILTER (WHERE duration_hours IS NOT NULL) AS expected_duration_hours
FROM jobs GROUP BY ALL"""

OPEN_MAINTENANCE_BACKLOG_SQL = f"""
WITH jobs AS (SELECT DISTINCT log_id, asset_id, date, cost_cad, resolved FROM maintenance_logs)
SELECT j.asset_id, a.asset_type, CAST(count(*) AS BIGINT) AS open_jobs,
       coalesce({q.exact_sum('j.cost_cad')}, 0.0) AS open_cost_cad,
       min(j.date) AS oldest_open_date,
       CAST(date_diff('day', min(j.date), DATE '2023-12-31') AS INTEGER) AS oldest_age_days
FROM jobs j JOIN assets a ON j.asset_id = a.asset_id
WHERE NOT coalesce(j.resolved, false) AND j.date <= DATE '2023-12-31'
GROUP BY 1, 2"""

MAINTENANCE_MONTHLY_TREND_SQL = f"""
WITH jobs AS (SELECT DISTINCT log_id, asset_id, date, maintenance_type, duration_hours, cost_cad, resolved FROM maintenance_logs)
SELECT strftime(m.date, '%Y-%m') AS month, {_JT} AS maintenance_type, CAST(count(*) AS BIGINT) AS jobs,
       coalesce({q.exact_sum('m.duration_hours')}, 0.0) AS hours,
       {q.half_up(f"coalesce({q.exact_sum('m.cost_cad')}, 0.0)", 2)} AS cost_cad,
       CAST(count(*) FILTER (WHERE NOT coalesce(m.resolved, false)) AS BIGINT) AS open_jobs
FROM jobs m WHERE m.asset_id IN (SELECT asset_id FROM assets)
GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST"""

DAYS_BETWEEN_FAILURES_SQL = """
WITH jobs AS (SELECT DISTINCT log_id, asset_id, date, maintenance_type FROM maintenance_logs),
days AS (
    SELECT DISTINCT asset_id, date FROM jobs
    WHERE asset_id IN (SELECT asset_id FROM assets) AND lower(trim(maintenance_type)) IN ('emergency', 'corrective')
),
gaps AS (SELECT asset_id, date, date_diff('day', lag(date) OVER (PARTITION BY asset_id ORDER BY date), date) AS gap FROM days)
SELECT asset_id, CAST(count(*) AS BIGINT) AS failure_days, min(date) AS first_failure, max(date) AS last_failure,
       CAST(date_diff('day', min(date), max(date)) AS DOUBLE) / (count(*) - 1) AS mean_days_between,
       CAST(max(gap) AS INTEGER) AS max_days_between
FROM gaps GROUP BY asset_id HAVING count(*) >= 2"""

MAINTENANCE_WITHOUT_READINGS_SQL = """
WITH jobs AS (SELECT DISTINCT log_id, asset_id, date, cost_cad FROM maintenance_logs)
SELECT j.log_id, j.asset_id, strftime(j.date, '%Y-%m') AS month, j.cost_cad
FROM jobs j
WHERE j.asset_id IN (SELECT asset_id FROM assets)
  AND NOT EXISTS (
      SELECT 1 FROM sensor_readings r
      WHERE r.asset_id = j.asset_id AND strftime(r.date, '%Y-%m') = strftime(j.date, '%Y-%m'))"""

MAINTENANCE_EFFECT_ON_EFFICIENCY_SQL = f"""
WITH {q.CURRENT_READINGS_CTE.strip()},
jobs AS (SELECT DISTINCT log_id, asset_id, date, maintenance_type FROM maintenance_logs
         WHERE asset_id IN (SELECT asset_id FROM assets)),
w AS (
    SELECT j.log_id, j.asset_id, j.date, j.maintenance_type,
           CASE WHEN r.date < j.date THEN r.efficiency END AS eff_before,
           CASE WHEN r.date > j.date THEN r.efficiency END AS eff_after
    FROM jobs j LEFT JOIN current_readings r
      ON r.asset_id = j.asset_id AND r.efficiency IS NOT NULL
     AND r.date BETWEEN j.date - 7 AND j.date + 7 AND r.date <> j.date
)
SELECT log_id, asset_id, date, {q.canonical_job_type('maintenance_type')} AS maintenance_type,
       {q.exact_mean('eff_before')} AS before_efficiency,
       {q.exact_mean('eff_after')} AS after_efficiency,
       CAST(count(eff_before) AS BIGINT) AS readings_before,
       CAST(count(eff_after) AS BIGINT) AS readings_after,
       {q.exact_mean('eff_after')} - {q.exact_mean('eff_before')} AS change
FROM w GROUP BY log_id, asset_id, date, maintenance_type"""


def repair_effectiveness(logs: DataFrame, assets: DataFrame, within_days: int = 30) -> DataFrame:
    """Per failure-repair type, how often the asset needs another failure repair soon after.

    Failure repairs are emergency and corrective jobs of listed assets (one
    per ``log_id``). A repair is followed up when the same asset has a failure
    repair on one of the next ``within_days`` days. Repairs are first counted by
    day, so the look ahead passes over few rows and enumerates no pairs of jobs.
    """
    jobs = _listed_jobs(logs, assets, ["log_id", "asset_id", "date", "maintenance_type"], ())
    failures = jobs.where(is_failure_job("maintenance_type"))
    days = failures.groupBy("asset_id", "date", "maintenance_type").agg(F.count(F.lit(1)).alias("n"))
    ahead = Window.partitionBy("asset_id").orderBy(F.unix_date("date")).rangeBetween(1, within_days)
    marked = days.withColumn("followed_up", F.min("date").over(ahead).isNotNull())
    return marked.groupBy("maintenance_type").agg(
        F.sum("n").alias("repairs"),
        F.sum(F.when(F.col("followed_up"), F.col("n")).otherwise(0)).alias("followed_within_window"),
    ).withColumn("repeat_rate_pct", half_up(F.col("followed_within_window") / F.col("repairs") * 100, 1))


REPAIR_EFFECTIVENESS_SQL = f"""
WITH jobs AS (SELECT DISTINCT log_id, asset_id, date, maintenance_type FROM maintenance_logs
              WHERE asset_id IN (SELECT asset_id FROM assets)
                AND lower(trim(maintenance_type)) IN ('emergency', 'corrective'))
SELECT {q.canonical_job_type('j.maintenance_type')} AS maintenance_type, CAST(count(*) AS BIGINT) AS repairs,
       CAST(count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM jobs k WHERE k.asset_id = j.asset_id AND k.date BETWEEN j.date + 1 AND j.date + 30))
       AS BIGINT) AS followed_within_window,
       {q.half_up('''CAST(count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM jobs k WHERE k.asset_id = j.asset_id AND k.date BETWEEN j.date + 1 AND j.date + 30))
       AS DOUBLE) / count(*) * 100''', 1)} AS repeat_rate_pct
FROM jobs j GROUP BY 1"""

PLAN_OPEN_REPAIRS_SQL = f"""
WITH {q.UNIQUE_JOBS_CTE.strip()},
queue AS (
    SELECT *, CASE job_type WHEN 'Emergency' THEN 1 WHEN 'Corrective' THEN 2 ELSE 3 END AS urgency,
           coalesce(duration_hours, avg(duration_hours) OVER (PARTITION BY region), 0) AS planned_hours
    FROM listed_jobs WHERE NOT coalesce(resolved, false) AND date <= DATE '2023-12-31'
),
placed AS (
    SELECT log_id, asset_id, region, row_number() OVER w AS position, planned_hours,
           coalesce(sum(planned_hours) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS hours_ahead
    FROM queue WINDOW w AS (PARTITION BY region ORDER BY urgency, date, log_id)
)
SELECT *, hours_ahead / 24 AS start_in_days FROM placed"""
