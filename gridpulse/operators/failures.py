"""Faults, the repairs that follow them, and what both say about an asset.

A repair here is a failure repair: an emergency or corrective job. Faults are
current readings over the vibration or temperature limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions import reference_sql as q
from gridpulse.functions.fleet import is_anomalous, is_failure_job, is_open_job, month_of
from gridpulse.functions.measures import exact_mean
from gridpulse.operators.anomalies import FAULT_DAY_RUNS_SQL
from gridpulse.operators.seasonality import EFFICIENCY_VS_EXPECTED_SQL

#: Days of one bucket in which fault episodes and repairs meet.
BUCKET_DAYS = 28


def fault_response_times(episodes: DataFrame, jobs: DataFrame, last_log_date: DataFrame, days: int = 7) -> DataFrame:
    """For each fault episode, the failure repairs from its start to ``days`` after its end.

    ``last_log_date`` is one row and column. Episodes and repairs meet
    in buckets of :data:`BUCKET_DAYS`: an episode enters each bucket that its
    window touches, a repair only its own. The join is then on equal keys,
    works for episodes of any length, and finds each repair once. Repairs are
    counted by day first, so a day with many jobs is one row.
    """
    bucket = lambda day: F.floor(F.unix_date(day) / BUCKET_DAYS)
    repairs = jobs.where(is_failure_job()).groupBy("asset_id", F.col("date").alias("repair_date")).agg(F.count("*").alias("jobs"))
    repairs = repairs.withColumn("bucket", bucket("repair_date"))
    until = F.date_add("end_date", days)
    windows = episodes.select("asset_id", "start_date", "end_date", F.explode(F.sequence(bucket("start_date"), bucket(until))).alias("bucket"))
    followed = windows.join(repairs, ["asset_id", "bucket"]).where(F.col("repair_date").between(F.col("start_date"), until))
    followed = followed.groupBy("asset_id", "start_date").agg(F.sum("jobs").alias("repairs"), F.min("repair_date").alias("first_repair_date"))
    rows = episodes.join(followed, ["asset_id", "start_date"], "left")
    return rows.select(
        "asset_id",
        "start_date",
        "end_date",
        "high_risk_days",
        F.coalesce("repairs", F.lit(0)).cast("long").alias("repairs"),
        "first_repair_date",
        F.datediff("first_repair_date", "start_date").alias("days_to_repair"),
        F.coalesce(until <= last_log_date.scalar(), F.lit(False)).alias("window_complete"),
    )


VIBRATION_LIMITS = (1.5, 2.0, 2.5, 3.0, 3.5)
TEMPERATURE_LIMITS = (60.0, 70.0, 80.0, 90.0)


def _level(value: str, limits: Sequence[float]):
    """How many of the ascending limits a value exceeds; none for null."""
    return sum(F.coalesce(F.col(value) > limit, F.lit(False)).cast("int") for limit in limits)


def alert_limit_backtest(readings: DataFrame, jobs: DataFrame, last_log_date: DataFrame, vibration_limits: Sequence[float] = VIBRATION_LIMITS,
                         temperature_limits: Sequence[float] = TEMPERATURE_LIMITS, days: int = 7) -> DataFrame:
    """Precision and recall of every pair of alert limits against the repairs that followed.

    ``readings`` and ``jobs`` are of listed assets, each reading and job once. A
    reading is reduced to how many of the vibration and of the temperature
    limits it exceeds. Counts by these two levels answer all pairs of limits at
    once: a pair's alerts are the readings above its place in either level. A
    repair day is warned of by a pair exactly when the highest levels of the
    days before it are. So the feed is read once, however many limits there are.
    """
    vibration, temperature = sorted(vibration_limits), sorted(temperature_limits)
    repair_days = jobs.where(is_failure_job()).select("asset_id", F.col("date").alias("repair_date")).distinct()
    around = repair_days.select("asset_id", "repair_date", F.explode(F.sequence(F.date_sub("repair_date", days), F.col("repair_date"))).alias("date"))
    levels = readings.select("asset_id", "date", _level("vibration_mm", vibration).alias("v"), _level("temperature_c", temperature).alias("t"))
    levels = levels.where("v > 0 or t > 0")
    # Shuffle joins, since Spark's size estimate misses the many days of each repair and would broadcast them.
    followed = around.select("asset_id", "date").distinct().withColumn("followed", F.lit(True)).hint("merge")
    judged = F.coalesce(F.date_add("date", days) <= last_log_date.scalar(), F.lit(False))
    alerts = levels.join(followed, ["asset_id", "date"], "left").withColumn("judged", judged).groupBy("v", "t").agg(
        F.count("*").alias("alerts"), F.count_if("judged").alias("judged_alerts"), F.count_if(F.col("judged") & F.col("followed")).alias("followed_alerts")
    )
    before = around.hint("merge").join(levels, ["asset_id", "date"]).groupBy("asset_id", "repair_date").agg(F.max("v").alias("v"), F.max("t").alias("t"))
    warned = before.groupBy("v", "t").agg(F.count("*").alias("warned"))

    pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(float(v)).alias("vibration_limit"), F.lit(float(t)).alias("temperature_limit")) for i, v in enumerate(vibration) for j, t in enumerate(temperature)])
    above = F.explode(F.filter(pairs, lambda p: (F.col("v") > p["i"]) | (F.col("t") > p["j"]))).alias("p")
    limits = ["vibration_limit", "temperature_limit"]
    counted = lambda rows, *columns: rows.select(above, *columns).groupBy("p.vibration_limit", "p.temperature_limit").agg(*[F.sum(c).alias(c) for c in columns])
    total = repair_days.agg(F.count("*").alias("repair_days"))  # one row, so each pair meets it once
    every = total.select("repair_days", F.explode(pairs).alias("p")).select("p.vibration_limit", "p.temperature_limit", "repair_days")
    rows = every.join(counted(alerts, "alerts", "judged_alerts", "followed_alerts"), limits, "left").join(counted(warned, "warned"), limits, "left")
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return rows.select(
        *limits,
        number("alerts").alias("alerts"),
        number("judged_alerts").alias("judged_alerts"),
        number("followed_alerts").alias("followed_alerts"),
        F.try_divide(number("followed_alerts").cast("double"), number("judged_alerts").cast("double")).alias("precision"),
        "repair_days",
        number("warned").alias("warned_repair_days"),
        F.try_divide(number("warned").cast("double"), F.col("repair_days").cast("double")).alias("recall"),
    )


def health_score(gap: str = "efficiency_gap", anomaly_rate: str = "anomaly_rate", open_repairs: str = "open_repairs"):
    """From 0 to 100: half for the efficiency gap, the rest for quiet readings and for finished repairs.

    Each part falls strictly with its own value and depends on nothing else, so
    an asset that is worse in one value and better in none always scores lower.
    An unknown gap counts as none.
    """
    steady = F.atan(10 * F.coalesce(F.col(gap), F.lit(0.0))) / F.pi() + 0.5
    return 50 * steady + 30 * (1 - F.col(anomaly_rate)) + 20 / (1 + F.col(open_repairs))


def asset_health_score(readings: DataFrame, expected: DataFrame, jobs: DataFrame) -> DataFrame:
    """One score per asset and month with readings, higher for healthier assets.

    ``expected`` holds each asset-month's ``gap`` to the seasonal expectation.
    Repairs stay open from the month of their job on, also through months
    without readings: the months of both are merged and counted up per asset,
    over one row for each month.
    """
    months = readings.groupBy("asset_id", month_of().alias("month")).agg((F.count_if(is_anomalous()) / F.count("*")).alias("anomaly_rate"))
    opened = jobs.where(is_failure_job() & is_open_job()).groupBy("asset_id", month_of().alias("month")).agg(F.count("*").alias("opened"))
    so_far = Window.partitionBy("asset_id").orderBy("month")
    rows = months.join(opened, ["asset_id", "month"], "full").withColumn("open_repairs", F.coalesce(F.sum("opened").over(so_far), F.lit(0)))
    rows = rows.where("anomaly_rate is not null").join(expected.select("asset_id", "month", F.col("gap").alias("efficiency_gap")), ["asset_id", "month"], "left")
    return rows.select("asset_id", "month", "efficiency_gap", "anomaly_rate", "open_repairs", health_score().alias("health_score"))


def output_lost_to_faults(readings: DataFrame) -> DataFrame:
    """Output that each asset lost on its fault days, against its own normal days of the month.

    ``readings`` are current readings of listed assets. Both means come from one
    aggregate. A month without normal days has nothing to compare with and
    yields null; a negative loss means that fault days yielded more.
    """
    fault, output = is_anomalous(), F.col("output_kw")
    months = readings.where(output.isNotNull()).groupBy("asset_id", month_of().alias("month")).agg(
        F.count_if(fault).alias("fault_days"),
        exact_mean(F.when(~fault, output)).alias("normal_output_kw"),
        exact_mean(F.when(fault, output)).alias("fault_output_kw"),
    )
    lost = (F.col("normal_output_kw") - F.col("fault_output_kw")) * F.col("fault_days")
    return months.where("fault_days > 0").withColumn("lost_output_kwh", lost)


def failure_free_time(jobs: DataFrame, last_log_date: DataFrame) -> DataFrame:
    """How long assets run after each kind of job until their next failure repair.

    ``jobs`` are of listed assets, with canonical job types and their
    ``asset_type``. The surviving share is the Kaplan-Meier estimate: spans that
    no failure has ended yet count as at risk for as long as they were seen.
    The first window holds an asset's days with jobs, the second the lengths
    of a group's spans in days, so neither grows with the number of jobs.
    """
    starts = jobs.groupBy("asset_id", "asset_type", "date", "maintenance_type").agg(F.lit(1).alias("spans"))
    day = F.unix_date("date")
    later = Window.partitionBy("asset_id").orderBy(day).rangeBetween(1, Window.unboundedFollowing)
    failed = F.min(F.when(is_failure_job(), F.col("date"))).over(later)
    spans = starts.withColumn("failed", failed).withColumn("days", F.datediff(F.coalesce("failed", last_log_date.scalar()), "date"))
    group = ["asset_type", "maintenance_type"]
    lengths = spans.groupBy(*group, "days").agg(F.count("*").alias("spans"), F.count("failed").alias("failures"))
    longest_first = Window.partitionBy(*group).orderBy(F.desc("days"))
    lengths = lengths.withColumn("at_risk", F.sum("spans").over(longest_first)).where("failures > 0")
    shortest_first = Window.partitionBy(*group).orderBy("days")
    surviving = F.product(1 - F.col("failures") / F.col("at_risk")).over(shortest_first)
    return lengths.select(*group, "days", "at_risk", "failures", surviving.alias("surviving_share"))


# Reference SQL (DuckDB).
_REPAIRS = """repairs AS (
    SELECT DISTINCT m.log_id, m.asset_id, m.date, m.resolved FROM maintenance_logs m JOIN assets a ON m.asset_id = a.asset_id
    WHERE lower(trim(m.maintenance_type)) IN ('emergency', 'corrective')
)"""

FAULT_RESPONSE_TIMES_SQL = f"""
WITH episodes AS ({FAULT_DAY_RUNS_SQL}),
{_REPAIRS},
followed AS (
    SELECT e.asset_id, e.start_date, e.end_date, e.high_risk_days, count(r.log_id) AS repairs, min(r.date) AS first_repair_date
    FROM episodes e LEFT JOIN repairs r ON r.asset_id = e.asset_id AND r.date BETWEEN e.start_date AND e.end_date + 7
    GROUP BY e.asset_id, e.start_date, e.end_date, e.high_risk_days
)
SELECT *, first_repair_date - start_date AS days_to_repair, end_date + 7 <= (SELECT max(date) FROM maintenance_logs) AS window_complete
FROM followed"""

ALERT_LIMIT_BACKTEST_SQL = f"""
WITH {q.CURRENT_READINGS_CTE.strip()},
{_REPAIRS},
days AS (SELECT DISTINCT asset_id, date FROM repairs),
limits AS (SELECT * FROM (VALUES (1.5), (2), (2.5), (3), (3.5)) v(vibration_limit), (VALUES (60), (70), (80), (90)) t(temperature_limit)),
alerts AS (
    SELECT vibration_limit, temperature_limit, r.asset_id, r.date, r.date + 7 <= (SELECT max(date) FROM maintenance_logs) AS judged,
           EXISTS (SELECT 1 FROM days d WHERE d.asset_id = r.asset_id AND d.date BETWEEN r.date AND r.date + 7) AS followed
    FROM listed_readings r, limits WHERE r.vibration_mm > vibration_limit OR r.temperature_c > temperature_limit
),
counts AS (
    SELECT vibration_limit, temperature_limit, count(*) AS alerts, count(*) FILTER (WHERE judged) AS judged_alerts,
           count(*) FILTER (WHERE judged AND followed) AS followed_alerts
    FROM alerts GROUP BY ALL
),
warned AS (
    SELECT a.vibration_limit, a.temperature_limit, count(DISTINCT (d.asset_id, d.date)) AS warned_repair_days
    FROM days d JOIN alerts a ON a.asset_id = d.asset_id AND a.date BETWEEN d.date - 7 AND d.date GROUP BY ALL
),
filled AS (
    SELECT CAST(vibration_limit AS DOUBLE) AS vibration_limit, CAST(temperature_limit AS DOUBLE) AS temperature_limit,
           coalesce(alerts, 0) AS alerts, coalesce(judged_alerts, 0) AS judged_alerts, coalesce(followed_alerts, 0) AS followed_alerts,
           (SELECT count(*) FROM days) AS repair_days, coalesce(warned_repair_days, 0) AS warned_repair_days
    FROM limits LEFT JOIN counts USING (vibration_limit, temperature_limit) LEFT JOIN warned USING (vibration_limit, temperature_limit)
)
SELECT vibration_limit, temperature_limit, alerts, judged_alerts, followed_alerts, followed_alerts / nullif(judged_alerts, 0) AS precision,
       repair_days, warned_repair_days, warned_repair_days / nullif(repair_days, 0) AS recall
FROM filled"""

#: All values that the health score is made of; the score itself is tested by its laws.
HEALTH_VALUES_SQL = f"""
WITH expected AS ({EFFICIENCY_VS_EXPECTED_SQL}),
{q.CURRENT_READINGS_CTE.strip()},
{_REPAIRS},
months AS (
    SELECT asset_id, month, count(*) FILTER (WHERE vibration_mm > 2.5 OR temperature_c > 70) / count(*) AS anomaly_rate
    FROM listed_readings GROUP BY ALL
)
SELECT m.asset_id, m.month, e.gap AS efficiency_gap, m.anomaly_rate,
       (SELECT count(*) FROM repairs r WHERE r.asset_id = m.asset_id AND strftime(r.date, '%Y-%m') <= m.month AND NOT coalesce(r.resolved, false)) AS open_repairs
FROM months m LEFT JOIN expected e USING (asset_id, month)"""

OUTPUT_LOST_TO_FAULTS_SQL = f"""
WITH {q.CURRENT_READINGS_CTE.strip()},
days AS (
    SELECT asset_id, month, output_kw, coalesce(vibration_mm > 2.5, false) OR coalesce(temperature_c > 70, false) AS fault
    FROM listed_readings WHERE output_kw IS NOT NULL
),
months AS (
    SELECT asset_id, month, count(*) FILTER (WHERE fault) AS fault_days,
           {q.exact_mean('CASE WHEN NOT fault THEN output_kw END')} AS normal_output_kw,
           {q.exact_mean('CASE WHEN fault THEN output_kw END')} AS fault_output_kw
    FROM days GROUP BY ALL
)
SELECT *, (normal_output_kw - fault_output_kw) * fault_days AS lost_output_kwh FROM months WHERE fault_days > 0"""

FAILURE_FREE_TIME_SQL = f"""
WITH {q.UNIQUE_JOBS_CTE.strip()},
starts AS (SELECT DISTINCT asset_id, asset_type, date, job_type AS maintenance_type FROM listed_jobs),
ends AS (
    SELECT s.*, (SELECT min(f.date) FROM starts f WHERE f.asset_id = s.asset_id AND f.date > s.date
                 AND f.maintenance_type IN ('Emergency', 'Corrective')) AS failed
    FROM starts s
),
spans AS (SELECT *, coalesce(failed, (SELECT max(date) FROM maintenance_logs)) - date AS days FROM ends),
lengths AS (
    SELECT asset_type, maintenance_type, CAST(days AS INT) AS days, count(*) AS failures FROM spans WHERE failed IS NOT NULL GROUP BY ALL
),
risks AS (
    SELECT l.asset_type, l.maintenance_type, l.days, (SELECT count(*) FROM spans s WHERE s.asset_type = l.asset_type
           AND s.maintenance_type IS NOT DISTINCT FROM l.maintenance_type AND s.days >= l.days) AS at_risk, failures
    FROM lengths l
)
SELECT *, product(1 - failures / at_risk) OVER (PARTITION BY asset_type, maintenance_type ORDER BY days) AS surviving_share FROM risks"""
