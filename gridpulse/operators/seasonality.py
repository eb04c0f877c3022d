"""Seasonal expectation of efficiency and the actual-versus-expected gap.

The fleet's efficiency follows fixed yearly curves by asset type, with d the
day of year (1 for 1 January):

* Wind Turbine: 1 + 0.15 * cos(2 * pi * (d - 30) / 365)
* Solar Array:  1 + 0.25 * sin(2 * pi * (d - 80) / 365)
* any other type: 1

The expected efficiency of a reading is the asset's yearly mean efficiency
times the factor, limited to the range 0.1 to 1.0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.functions import reference_sql as q
from gridpulse.functions.fleet import month_of
from gridpulse.functions.measures import exact_mean, half_up

# Amplitudes and phase days of the seasonal curves, and the clip range.
WIND_AMPLITUDE, WIND_PHASE_DAY = 0.15, 30
SOLAR_AMPLITUDE, SOLAR_PHASE_DAY = 0.25, 80
DAYS_PER_YEAR = 365
EXPECTED_MIN, EXPECTED_MAX = 0.1, 1.0


def seasonal_factor(asset_type="asset_type", date_col="date"):
    """The yearly seasonal factor of an asset type on a date."""
    d = F.dayofyear(date_col).cast("double")
    t = F.col(asset_type) if isinstance(asset_type, str) else asset_type
    wind_angle = F.lit(2.0) * F.pi() * (d - WIND_PHASE_DAY) / DAYS_PER_YEAR
    solar_angle = F.lit(2.0) * F.pi() * (d - SOLAR_PHASE_DAY) / DAYS_PER_YEAR
    return (
        F.when(t == "Wind Turbine", 1 + WIND_AMPLITUDE * F.cos(wind_angle))
        .when(t == "Solar Array", 1 + SOLAR_AMPLITUDE * F.sin(solar_angle))
        .otherwise(F.lit(1.0))
    )


def clip(c, low: float = EXPECTED_MIN, high: float = EXPECTED_MAX):
    """Limit to ``[low, high]`` keeping nulls null."""
    return F.when(c < low, F.lit(low)).when(c > high, F.lit(high)).otherwise(c)


def seasonal_efficiency(current_listed: DataFrame) -> DataFrame:
    """Current readings with seasonal factor, the asset's base efficiency and the expectation.

    The base is one aggregate per asset joined back, so no window has to hold
    an asset's readings in one task.
    """
    base = current_listed.groupBy("asset_id").agg(exact_mean("efficiency").alias("base_efficiency"))
    rows = current_listed.join(base, "asset_id").withColumn("seasonal_factor", seasonal_factor())
    return rows.select(
        "reading_id",
        "asset_id",
        "date",
        "efficiency",
        "seasonal_factor",
        "base_efficiency",
        clip(F.col("base_efficiency") * F.col("seasonal_factor")).alias("expected_efficiency"),
    )


def efficiency_vs_expected(seasonal: DataFrame) -> DataFrame:
    """Per asset-month: actual mean efficiency, mean expectation, and the gap."""
    return (
        seasonal.withColumn("month", month_of("date"))
        .groupBy("asset_id", "month")
        .agg(
            exact_mean("efficiency").alias("actual_efficiency"),
            exact_mean("expected_efficiency").alias("expected_efficiency"),
        )
        .withColumn("gap", F.col("actual_efficiency") - F.col("expected_efficiency"))
    )


def efficiency_change_drivers(expected: DataFrame, assets: DataFrame) -> DataFrame:
    """What changed each asset type's mean efficiency from one calendar month to the next.

    ``expected`` is the result of :func:`efficiency_vs_expected`. The change is
    split into assets that joined, assets that left, the season, and assets that
    ran better or worse than their season. The four effects add up to it; they
    are null where no asset reports in both months.

    Every asset-month stands once for its own month and once for the next, so a
    single grouping brings both months of an asset together.
    """
    known = expected.where("actual_efficiency is not null")
    following = F.date_format(F.add_months(F.to_date("month", "yyyy-MM"), 1), "yyyy-MM")
    roles = F.explode(F.array(F.struct(F.col("month"), F.lit(True).alias("own")), F.struct(following.alias("month"), F.lit(False).alias("own"))))
    seen = known.select("asset_id", "actual_efficiency", "expected_efficiency", roles.alias("role"))
    pick = lambda column, own: F.max(F.when(F.col("role.own") == own, F.col(column)))
    pairs = seen.groupBy("asset_id", F.col("role.month").alias("month")).agg(
        pick("actual_efficiency", True).alias("now"), pick("actual_efficiency", False).alias("before"),
        pick("expected_efficiency", True).alias("now_expected"), pick("expected_efficiency", False).alias("before_expected"),
    )
    stays = F.col("now").isNotNull() & F.col("before").isNotNull()
    means = pairs.join(assets.select("asset_id", "asset_type"), "asset_id").groupBy("asset_type", "month").agg(
        F.count_if(stays).alias("continuing_assets"), exact_mean("now").alias("now"), exact_mean("before").alias("before"),
        *[exact_mean(F.when(stays, F.col(c))).alias(f"stay_{c}") for c in ("now", "before", "now_expected", "before_expected")],
    )
    season = F.col("stay_now_expected") - F.col("stay_before_expected")
    return means.where("now is not null and before is not null").select(
        "asset_type", "month", "continuing_assets",
        half_up(F.col("now") - F.col("before"), 8).alias("change"),
        half_up(F.col("now") - F.col("stay_now"), 8).alias("joined_effect"),
        half_up(F.col("stay_before") - F.col("before"), 8).alias("left_effect"),
        half_up(season, 8).alias("season_effect"),
        half_up(F.col("stay_now") - F.col("stay_before") - season, 8).alias("own_effect"),
    )


# Reference SQL (DuckDB).
SEASONAL_EFFICIENCY_SQL = f"""
WITH {q.CURRENT_READINGS_CTE.strip()},
base AS (SELECT asset_id, {q.exact_mean('efficiency')} AS base_efficiency FROM listed_readings GROUP BY asset_id),
f AS (
    SELECT r.reading_id, r.asset_id, r.date, r.efficiency, b.base_efficiency,
           CASE WHEN r.asset_type = 'Wind Turbine' THEN 1 + 0.15 * cos(2.0 * pi() * (dayofyear(r.date) - 30) / 365)
                WHEN r.asset_type = 'Solar Array' THEN 1 + 0.25 * sin(2.0 * pi() * (dayofyear(r.date) - 80) / 365)
                ELSE 1.0 END AS seasonal_factor
    FROM listed_readings r JOIN base b ON r.asset_id = b.asset_id
)
SELECT reading_id, asset_id, date, efficiency, seasonal_factor, base_efficiency,
       CASE WHEN base_efficiency * seasonal_factor < 0.1 THEN 0.1
            WHEN base_efficiency * seasonal_factor > 1.0 THEN 1.0
            ELSE base_efficiency * seasonal_factor END AS expected_efficiency
FROM f"""

EFFICIENCY_VS_EXPECTED_SQL = f"""
WITH s AS ({SEASONAL_EFFICIENCY_SQL})
SELECT asset_id, strftime(date, '%Y-%m') AS month, {q.exact_mean('efficiency')} AS actual_efficiency,
       {q.exact_mean('expected_efficiency')} AS expected_efficiency,
       {q.exact_mean('efficiency')} - {q.exact_mean('expected_efficiency')} AS gap
FROM s GROUP BY 1, 2"""

EFFICIENCY_CHANGE_DRIVERS_SQL = f"""
WITH e AS (
    SELECT a.asset_type, v.asset_id, CAST(v.month || '-01' AS DATE) AS start, v.actual_efficiency AS actual, v.expected_efficiency AS expected
    FROM ({EFFICIENCY_VS_EXPECTED_SQL}) v JOIN assets a ON v.asset_id = a.asset_id WHERE v.actual_efficiency IS NOT NULL
),
every AS (SELECT asset_type, start, avg(actual) AS actual FROM e GROUP BY ALL),
stay AS (
    SELECT n.asset_type, n.start, count(*) AS assets, avg(n.actual) AS actual, avg(p.actual) AS previous, avg(n.expected) - avg(p.expected) AS season
    FROM e n JOIN e p ON n.asset_id = p.asset_id AND n.start = p.start + INTERVAL 1 MONTH GROUP BY ALL
)
SELECT n.asset_type, strftime(n.start, '%Y-%m') AS month, coalesce(s.assets, 0) AS continuing_assets, round(n.actual - p.actual, 8) AS change,
       round(n.actual - s.actual, 8) AS joined_effect, round(s.previous - p.actual, 8) AS left_effect, round(s.season, 8) AS season_effect,
       round(s.actual - s.previous - s.season, 8) AS own_effect
FROM every n JOIN every p ON n.asset_type = p.asset_type AND n.start = p.start + INTERVAL 1 MONTH
LEFT JOIN stay s ON n.asset_type = s.asset_type AND n.start = s.start"""
