"""Fleet reports over the asset-month metrics (``efficiency_metrics``).

Every function takes the metrics DataFrame ``m`` and returns a lazy result.
All of them aggregate ``m`` once: a partial hash aggregate per input
partition, one shuffle of the partial rows, a final aggregate. Each report
rounds from its own unrounded aggregates, never from another report's output.

Means are unweighted over asset-months (each month of each asset counts once,
whatever its number of days) and skip nulls.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions import reference_sql as q
from gridpulse.functions.measures import exact_mean, exact_sum, half_even, half_up
from gridpulse.operators.ranking import rank_within
from gridpulse.operators.rollups import DAYS_PER_MONTH, EFFICIENCY_METRICS_CTE, HOURS_PER_DAY


def fleet_summary(m: DataFrame) -> DataFrame:
    """Five fleet KPIs; rounding half to even. Empty input: sums 0, means null."""
    return m.agg(
        half_even(F.coalesce(exact_sum("total_output_kwh"), F.lit(0.0)) / 1000, 1).alias("total_output_mwh"),
        half_even(exact_mean("avg_efficiency") * 100, 2).alias("avg_fleet_efficiency"),
        half_even(exact_mean("availability_pct"), 2).alias("avg_availability_pct"),
        half_even(F.coalesce(exact_sum("total_maintenance_cost"), F.lit(0.0)), 2).alias("total_maintenance_cost"),
        F.count_distinct("asset_id").alias("total_assets"),
    )


def monthly_fleet_trend(m: DataFrame) -> DataFrame:
    """Performance per month and asset type, for the trend chart."""
    return (
        m.groupBy("month", "asset_type")
        .agg(
            half_up(exact_mean("avg_efficiency") * 100, 2).alias("avg_efficiency_pct"),
            half_up(exact_sum("total_output_kwh") / 1000, 2).alias("output_mwh"),
            half_up(exact_mean("availability_pct"), 2).alias("availability_pct"),
            half_up(exact_mean("capacity_factor_pct"), 2).alias("capacity_factor_pct"),
            F.sum("maintenance_events").alias("maintenance_events"),
            half_up(exact_sum("total_maintenance_cost"), 2).alias("maintenance_cost_cad"),
        )
        .orderBy("month", "asset_type")
    )


def _asset_totals(m: DataFrame) -> DataFrame:
    return m.groupBy("asset_id", "asset_type", "region").agg(
        exact_mean("avg_efficiency").alias("mean_efficiency"),
        exact_sum("total_output_kwh").alias("output_kwh"),
        F.sum("maintenance_events").alias("events"),
        exact_sum("total_maintenance_cost").alias("cost"),
        exact_mean("availability_pct").alias("availability"),
    )


def asset_performance_ranking(m: DataFrame) -> DataFrame:
    """Per-asset totals over all loaded months, least efficient first."""
    return (
        _asset_totals(m)
        .select(
            "asset_id",
            "asset_type",
            "region",
            half_up(F.col("mean_efficiency") * 100, 2).alias("ytd_efficiency_pct"),
            half_up(F.col("output_kwh") / 1000, 2).alias("ytd_output_mwh"),
            F.col("events").alias("ytd_maintenance_events"),
            half_up("cost", 2).alias("ytd_cost_cad"),
            half_up("availability", 2).alias("ytd_availability_pct"),
        )
        .orderBy(F.col("ytd_efficiency_pct").asc_nulls_first(), "asset_id")
    )


def flag_underperformers(ranking: DataFrame, threshold: float = 0.78) -> DataFrame:
    """Ranking rows whose rounded efficiency is strictly below ``threshold * 100``.

    The cut-off is computed in double precision (0.55 gives 55.00000000000001)
    and the critical label stays at 70 whatever the threshold.
    """
    cut = float(threshold) * 100
    pct = F.col("ytd_efficiency_pct")
    return (
        ranking.where(pct < F.lit(cut))
        .withColumn("flag_reason", F.when(pct < 70, "Critical (<70%)").otherwise("Below threshold"))
        .orderBy(pct.asc_nulls_first(), "asset_id")
    )


def regional_comparison(m: DataFrame, count_column: str = "assets") -> DataFrame:
    """Efficiency, output and cost per region and asset type, best first."""
    return (
        m.groupBy("region", "asset_type")
        .agg(
            F.count_distinct("asset_id").alias(count_column),
            half_up(exact_mean("avg_efficiency") * 100, 2).alias("avg_efficiency_pct"),
            half_up(exact_sum("total_output_kwh") / 1000, 1).alias("total_output_mwh"),
            half_up(exact_sum("total_maintenance_cost"), 2).alias("total_cost_cad"),
        )
        .orderBy(F.col("avg_efficiency_pct").desc_nulls_last(), "region", "asset_type")
    )


def regional_efficiency(m: DataFrame) -> DataFrame:
    """The regional comparison with its count column named ``asset_count``."""
    return regional_comparison(m, count_column="asset_count")


def fleet_monthly_view(m: DataFrame) -> DataFrame:
    """Monthly performance per asset type with asset count and output in kWh.

    The metrics hold one row per asset and month, so within a month the
    distinct asset count is the row count: no distinct aggregation is needed.
    """
    return (
        m.groupBy("month", "asset_type")
        .agg(
            F.count(F.lit(1)).alias("asset_count"),
            half_up(exact_mean("avg_efficiency") * 100, 2).alias("avg_efficiency_pct"),
            half_up(exact_sum("total_output_kwh"), 0).alias("total_output_kwh"),
            half_up(exact_mean("availability_pct"), 2).alias("avg_availability_pct"),
            half_up(exact_mean("capacity_factor_pct"), 2).alias("avg_capacity_factor_pct"),
            F.sum("maintenance_events").alias("total_maintenance_events"),
            half_up(exact_sum("total_maintenance_cost"), 2).alias("total_maintenance_cost_cad"),
        )
        .orderBy("month", "asset_type")
    )


def asset_efficiency_rank(m: DataFrame) -> DataFrame:
    """Per-asset totals with the efficiency rank within the asset type (1 is worst).

    Ranks use the unrounded mean, share a rank on ties and leave gaps; a null
    mean ranks first. The rank is computed from value counts and buckets
    (:func:`gridpulse.operators.ranking.rank_within`), so no asset type is
    sorted in a single task.
    """
    ranked = rank_within(_asset_totals(m), "asset_type", "mean_efficiency", "efficiency_rank_asc")
    return ranked.select(
        "asset_id",
        "asset_type",
        "region",
        half_up(F.col("mean_efficiency") * 100, 2).alias("ytd_avg_efficiency_pct"),
        half_up("output_kwh", 0).alias("ytd_output_kwh"),
        F.col("events").alias("ytd_maintenance_events"),
        half_up("cost", 2).alias("ytd_maintenance_cost_cad"),
        half_up("availability", 2).alias("ytd_availability_pct"),
        F.col("efficiency_rank_asc").cast("long").alias("efficiency_rank_asc"),
    )


def low_efficiency_months(m: DataFrame, limit: float = 0.75) -> DataFrame:
    """Asset-months whose unrounded mean efficiency is below ``limit``, worst first."""
    return (
        m.where(F.col("avg_efficiency") < F.lit(float(limit)))
        .orderBy("avg_efficiency", "asset_id", "month")
        .select("asset_id", "month", half_up(F.col("avg_efficiency") * 100, 2).alias("efficiency_pct"))
    )


def asset_monthly_trend(m: DataFrame, asset_id: str = "WTG-001") -> DataFrame:
    """Monthly history of one asset, matched exactly."""
    return (
        m.where(F.col("asset_id") == F.lit(asset_id))
        .select("month", "total_output_kwh", "avg_efficiency", "availability_pct")
        .orderBy("month")
    )


def cost_per_mwh(m: DataFrame) -> DataFrame:
    """Maintenance cost per MWh of output per asset, highest first; unrounded."""
    totals = m.groupBy("asset_id", "asset_type", "region").agg(
        (exact_sum("total_output_kwh") / 1000).alias("output_mwh"),
        exact_sum("total_maintenance_cost").alias("maintenance_cost_cad"),
    )
    return totals.withColumn(
        "cost_per_mwh", F.try_divide(F.col("maintenance_cost_cad"), F.col("output_mwh"))
    ).orderBy(F.col("cost_per_mwh").desc_nulls_last(), "asset_id")


def regional_monthly_trend(m: DataFrame) -> DataFrame:
    """Performance per month and region; one row per asset and month makes the asset count a row count."""
    return (
        m.groupBy("month", "region")
        .agg(
            F.count(F.lit(1)).alias("assets"),
            half_up(exact_mean("avg_efficiency") * 100, 2).alias("avg_efficiency_pct"),
            half_up(exact_sum("total_output_kwh") / 1000, 2).alias("output_mwh"),
            half_up(exact_mean("availability_pct"), 2).alias("availability_pct"),
            F.sum("maintenance_events").alias("maintenance_events"),
            half_up(exact_sum("total_maintenance_cost"), 2).alias("maintenance_cost_cad"),
        )
        .orderBy("month", "region")
    )


def regional_capacity_factor_trend(m: DataFrame) -> DataFrame:
    """Capacity factor per month and region, weighted by capacity and unweighted.

    Assets without a rated capacity have no capacity factor and count in
    neither. The unweighted mean is the one that the other reports use; large
    assets move only the weighted one by their size.
    """
    rated = lambda c: F.when(F.col("capacity_kw") != 0, F.col(c))
    hours = HOURS_PER_DAY * DAYS_PER_MONTH
    sums = m.groupBy("month", "region").agg(
        F.coalesce(exact_sum(rated("capacity_kw")), F.lit(0.0)).alias("capacity_kw"),
        exact_sum(rated("total_output_kwh")).alias("output"),
        exact_mean(rated("capacity_factor_pct")).alias("mean_capacity_factor_pct"),
    )
    weighted = F.try_divide("output", F.col("capacity_kw") * hours) * 100
    columns = ["month", "region", "capacity_kw", weighted.alias("weighted_capacity_factor_pct"), "mean_capacity_factor_pct"]
    return sums.select(*columns).orderBy("month", "region")


def fleet_trend_cube(m: DataFrame) -> DataFrame:
    """Output and efficiency over every combination of month, type and region.

    ``cube`` emits the grouping sets in one aggregate (an Expand then a hash
    aggregate); a null key means "all values".
    """
    return m.cube("month", "asset_type", "region").agg(
        F.count(F.lit(1)).alias("asset_months"),
        half_up(exact_sum("total_output_kwh") / 1000, 2).alias("output_mwh"),
        half_up(exact_mean("avg_efficiency") * 100, 2).alias("avg_efficiency_pct"),
    )


def install_cohort_efficiency(m: DataFrame, assets: DataFrame) -> DataFrame:
    """Mean asset efficiency per type and installation year, to see ageing."""
    per_asset = m.groupBy("asset_id").agg(exact_mean("avg_efficiency").alias("asset_efficiency"))
    cohort = per_asset.join(assets.select("asset_id", "asset_type", "install_year"), "asset_id")
    return cohort.groupBy("asset_type", "install_year").agg(
        F.count(F.lit(1)).alias("assets"),
        half_up(exact_mean("asset_efficiency") * 100, 2).alias("mean_efficiency_pct"),
    )


MONTH_COLUMNS = [f"m{i:02d}" for i in range(1, 13)]


def asset_month_efficiency_pivot(m: DataFrame, year: int = 2023) -> DataFrame:
    """One row per asset, one efficiency column per month of ``year``.

    The pivot values are listed up front, so Spark needs no extra pass to find
    them, and the pivot runs as one grouped aggregate.
    """
    in_year = m.where(F.col("month").startswith(f"{year:04d}-")).withColumn(
        "mm", F.concat(F.lit("m"), F.substring("month", 6, 2))
    )
    return (
        in_year.groupBy("asset_id", "asset_type")
        .pivot("mm", MONTH_COLUMNS)
        .agg(F.first(half_up(F.col("avg_efficiency") * 100, 2)))
        .select("asset_id", "asset_type", *[F.col(c).cast("double").alias(c) for c in MONTH_COLUMNS])
    )


def peer_efficiency_zscores(m: DataFrame) -> DataFrame:
    """Distance of each asset-month's efficiency from its type's peers that month.

    Peer statistics are one grouped aggregate joined back on (month,
    asset_type); no window has to hold a whole peer group in one task.
    """
    peers = m.groupBy("month", "asset_type").agg(
        F.count("avg_efficiency").alias("peers"),
        exact_mean("avg_efficiency").alias("peer_mean"),
        F.stddev_samp("avg_efficiency").alias("peer_stddev"),
    )
    out = m.select("asset_id", "month", "asset_type", "avg_efficiency").join(peers, ["month", "asset_type"])
    z = F.when(
        (F.col("peers") >= 2) & (F.col("peer_stddev") != 0) & F.col("avg_efficiency").isNotNull(),
        (F.col("avg_efficiency") - F.col("peer_mean")) / F.col("peer_stddev"),
    )
    return out.select(
        "asset_id",
        "month",
        "asset_type",
        "avg_efficiency",
        "peers",
        "peer_mean",
        F.when(F.col("peers") >= 2, F.col("peer_stddev")).alias("peer_stddev"),
        z.alias("z_score"),
    )


def consecutive_low_months(m: DataFrame, limit: float = 0.75, min_months: int = 3) -> DataFrame:
    """Runs of consecutive calendar months below ``limit`` per asset.

    Gaps-and-islands: a month index minus the row number within the asset's
    low months is constant along a run. The window partitions by asset over at
    most one row per month.
    """
    low = m.where(F.col("avg_efficiency") < F.lit(float(limit))).select(
        "asset_id",
        "month",
        "avg_efficiency",
        (F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")).alias("month_index"),
    )
    w = Window.partitionBy("asset_id").orderBy("month_index")
    runs = low.withColumn("run_key", F.col("month_index") - F.row_number().over(w))
    return (
        runs.groupBy("asset_id", "run_key")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count(F.lit(1)).alias("months"),
            exact_mean("avg_efficiency").alias("mean_efficiency"),
        )
        .where(F.col("months") >= min_months)
        .select("asset_id", "first_month", "last_month", "months", "mean_efficiency")
    )


def sampled_fleet_summary(m: DataFrame, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """Fleet KPIs estimated from an evenly spread random sample of asset-months.

    Every row enters with probability ``fraction``; sums are scaled up by
    ``1 / fraction``. Few asset-months hold most of the cost, so independent draws
    would often miss the totals by over 5%. Instead the rows are sorted by size
    of cost and output, and each part of the sorted rows is sampled at equal steps from a
    random start. Rows of every size then enter in their true share.
    """
    seed = random.getrandbits(31) if seed is None else seed
    by_size = m.orderBy(F.floor(F.log2(1 + F.abs("total_maintenance_cost"))), "total_output_kwh", "asset_id", "month")
    start = F.pmod(F.xxhash64(F.lit(seed), F.spark_partition_id()), F.lit(1 << 30)) / (1 << 30)
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)  # counts from 0 in each partition
    steps = by_size.withColumn("start", start).withColumn("place", place)
    s = steps.where(F.floor((F.col("place") + 1) * fraction + F.col("start")) > F.floor(F.col("place") * fraction + F.col("start")))
    return s.agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.coalesce(F.sum("total_output_kwh"), F.lit(0.0)) / 1000 / fraction).alias("total_output_mwh"),
        (F.avg("avg_efficiency") * 100).alias("avg_fleet_efficiency"),
        F.avg("availability_pct").alias("avg_availability_pct"),
        (F.coalesce(F.sum("total_maintenance_cost"), F.lit(0.0)) / fraction).alias("total_maintenance_cost"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the three raw tables.

def _with_metrics(body: str, extra_ctes: str = "") -> str:
    ctes = EFFICIENCY_METRICS_CTE.strip() + (f",\n{extra_ctes.strip()}" if extra_ctes else "")
    return f"WITH {ctes}\n{body}"


_EFF = q.exact_mean("avg_efficiency")

FLEET_SUMMARY_SQL = _with_metrics(f"""
SELECT {q.half_even(f"coalesce({q.exact_sum('total_output_kwh')}, 0.0) / 1000", 1)} AS total_output_mwh,
       {q.half_even(f"{_EFF} * 100", 2)} AS avg_fleet_efficiency,
       {q.half_even(q.exact_mean('availability_pct'), 2)} AS avg_availability_pct,
       {q.half_even(f"coalesce({q.exact_sum('total_maintenance_cost')}, 0.0)", 2)} AS total_maintenance_cost,
       CAST(count(DISTINCT asset_id) AS BIGINT) AS total_assets
FROM efficiency_metrics""")

MONTHLY_FLEET_TREND_SQL = _with_metrics(f"""
SELECT month, asset_type,
       {q.half_up(f"{_EFF} * 100", 2)} AS avg_efficiency_pct,
       {q.half_up(f"{q.exact_sum('total_output_kwh')} / 1000", 2)} AS output_mwh,
       {q.half_up(q.exact_mean('availability_pct'), 2)} AS availability_pct,
       {q.half_up(q.exact_mean('capacity_factor_pct'), 2)} AS capacity_factor_pct,
       CAST(sum(maintenance_events) AS BIGINT) AS maintenance_events,
       {q.half_up(q.exact_sum('total_maintenance_cost'), 2)} AS maintenance_cost_cad
FROM efficiency_metrics GROUP BY month, asset_type ORDER BY month, asset_type""")

_RANKING_BODY = f"""
SELECT asset_id, asset_type, region,
       {q.half_up(f"{_EFF} * 100", 2)} AS ytd_efficiency_pct,
       {q.half_up(f"{q.exact_sum('total_output_kwh')} / 1000", 2)} AS ytd_output_mwh,
       CAST(sum(maintenance_events) AS BIGINT) AS ytd_maintenance_events,
       {q.half_up(q.exact_sum('total_maintenance_cost'), 2)} AS ytd_cost_cad,
       {q.half_up(q.exact_mean('availability_pct'), 2)} AS ytd_availability_pct
FROM efficiency_metrics GROUP BY asset_id, asset_type, region"""

ASSET_PERFORMANCE_RANKING_SQL = _with_metrics(
    _RANKING_BODY + "\nORDER BY ytd_efficiency_pct ASC NULLS FIRST, asset_id"
)


def flag_underperformers_sql(threshold: float = 0.78) -> str:
    cut = repr(float(threshold) * 100)
    return _with_metrics(f"""
SELECT *, CASE WHEN ytd_efficiency_pct < 70 THEN 'Critical (<70%)' ELSE 'Below threshold' END AS flag_reason
FROM ({_RANKING_BODY}) ranking
WHERE ytd_efficiency_pct < {cut}
ORDER BY ytd_efficiency_pct ASC NULLS FIRST, asset_id""")


FLAG_UNDERPERFORMERS_SQL = flag_underperformers_sql()


def _regional_sql(count_column: str) -> str:
    return _with_metrics(f"""
SELECT region, asset_type, CAST(count(DISTINCT asset_id) AS BIGINT) AS {count_column},
       {q.half_up(f"{_EFF} * 100", 2)} AS avg_efficiency_pct,
       {q.half_up(f"{q.exact_sum('total_output_kwh')} / 1000", 1)} AS total_output_mwh,
       {q.half_up(q.exact_sum('total_maintenance_cost'), 2)} AS total_cost_cad
FROM efficiency_metrics GROUP BY region, asset_type
ORDER BY avg_efficiency_pct DESC NULLS LAST, region, asset_type""")


REGIONAL_COMPARISON_SQL = _regional_sql("assets")
REGIONAL_EFFICIENCY_SQL = _regional_sql("asset_count")

FLEET_MONTHLY_VIEW_SQL = _with_metrics(f"""
SELECT month, asset_type, CAST(count(DISTINCT asset_id) AS BIGINT) AS asset_count,
       {q.half_up(f"{_EFF} * 100", 2)} AS avg_efficiency_pct,
       {q.half_up(q.exact_sum('total_output_kwh'), 0)} AS total_output_kwh,
       {q.half_up(q.exact_mean('availability_pct'), 2)} AS avg_availability_pct,
       {q.half_up(q.exact_mean('capacity_factor_pct'), 2)} AS avg_capacity_factor_pct,
       CAST(sum(maintenance_events) AS BIGINT) AS total_maintenance_events,
       {q.half_up(q.exact_sum('total_maintenance_cost'), 2)} AS total_maintenance_cost_cad
FROM efficiency_metrics GROUP BY month, asset_type ORDER BY month, asset_type""")

ASSET_EFFICIENCY_RANK_SQL = _with_metrics(f"""
SELECT asset_id, asset_type, region,
       {q.half_up(f"{_EFF} * 100", 2)} AS ytd_avg_efficiency_pct,
       {q.half_up(q.exact_sum('total_output_kwh'), 0)} AS ytd_output_kwh,
       CAST(sum(maintenance_events) AS BIGINT) AS ytd_maintenance_events,
       {q.half_up(q.exact_sum('total_maintenance_cost'), 2)} AS ytd_maintenance_cost_cad,
       {q.half_up(q.exact_mean('availability_pct'), 2)} AS ytd_availability_pct,
       CAST(rank() OVER (PARTITION BY asset_type ORDER BY {_EFF} ASC NULLS FIRST) AS BIGINT) AS efficiency_rank_asc
FROM efficiency_metrics GROUP BY asset_id, asset_type, region""")

LOW_EFFICIENCY_MONTHS_SQL = _with_metrics(f"""
SELECT asset_id, month, {q.half_up('avg_efficiency * 100', 2)} AS efficiency_pct
FROM efficiency_metrics WHERE avg_efficiency < 0.75
ORDER BY avg_efficiency, asset_id, month""")

ASSET_MONTHLY_TREND_SQL = _with_metrics("""
SELECT month, total_output_kwh, avg_efficiency, availability_pct
FROM efficiency_metrics WHERE asset_id = 'WTG-001' ORDER BY month""")

COST_PER_MWH_SQL = _with_metrics(f"""
SELECT asset_id, asset_type, region,
       {q.exact_sum('total_output_kwh')} / 1000 AS output_mwh,
       {q.exact_sum('total_maintenance_cost')} AS maintenance_cost_cad,
       ({q.exact_sum('total_maintenance_cost')}) / nullif({q.exact_sum('total_output_kwh')} / 1000, 0) AS cost_per_mwh
FROM efficiency_metrics GROUP BY asset_id, asset_type, region
ORDER BY cost_per_mwh DESC NULLS LAST, asset_id""")

REGIONAL_MONTHLY_TREND_SQL = _with_metrics(f"""
SELECT month, region, CAST(count(DISTINCT asset_id) AS BIGINT) AS assets,
       {q.half_up(f"{_EFF} * 100", 2)} AS avg_efficiency_pct,
       {q.half_up(f"{q.exact_sum('total_output_kwh')} / 1000", 2)} AS output_mwh,
       {q.half_up(q.exact_mean('availability_pct'), 2)} AS availability_pct,
       CAST(sum(maintenance_events) AS BIGINT) AS maintenance_events,
       {q.half_up(q.exact_sum('total_maintenance_cost'), 2)} AS maintenance_cost_cad
FROM efficiency_metrics GROUP BY month, region ORDER BY month, region""")

FLEET_TREND_CUBE_SQL = _with_metrics(f"""
SELECT month, asset_type, region, CAST(count(*) AS BIGINT) AS asset_months,
       {q.half_up(f"{q.exact_sum('total_output_kwh')} / 1000", 2)} AS output_mwh,
       {q.half_up(f"{_EFF} * 100", 2)} AS avg_efficiency_pct
FROM efficiency_metrics GROUP BY CUBE (month, asset_type, region)""")

INSTALL_COHORT_EFFICIENCY_SQL = _with_metrics(
    f"""
SELECT a.asset_type, a.install_year, CAST(count(*) AS BIGINT) AS assets,
       {q.half_up(q.exact_mean('p.asset_efficiency') + ' * 100', 2)} AS mean_efficiency_pct
FROM per_asset p JOIN assets a ON p.asset_id = a.asset_id
GROUP BY a.asset_type, a.install_year""",
    f"per_asset AS (SELECT asset_id, {_EFF} AS asset_efficiency FROM efficiency_metrics GROUP BY asset_id)",
)

ASSET_MONTH_EFFICIENCY_PIVOT_SQL = _with_metrics(
    "SELECT asset_id, asset_type, "
    + ", ".join(
        f"max(CASE WHEN month = '2023-{i:02d}' THEN {q.half_up('avg_efficiency * 100', 2)} END) AS m{i:02d}"
        for i in range(1, 13)
    )
    + "\nFROM efficiency_metrics WHERE month LIKE '2023-%' GROUP BY asset_id, asset_type"
)

CONSECUTIVE_LOW_MONTHS_SQL = _with_metrics(
    f"""
SELECT asset_id, min(month) AS first_month, max(month) AS last_month, CAST(count(*) AS BIGINT) AS months,
       {q.exact_mean('avg_efficiency')} AS mean_efficiency
FROM runs GROUP BY asset_id, run_key HAVING count(*) >= 3""",
    """
low AS (
    SELECT asset_id, month, avg_efficiency,
           CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) AS month_index
    FROM efficiency_metrics WHERE avg_efficiency < 0.75
),
runs AS (
    SELECT *, month_index - row_number() OVER (PARTITION BY asset_id ORDER BY month_index) AS run_key FROM low
)""",
)

REGIONAL_CAPACITY_FACTOR_TREND_SQL = _with_metrics("""
SELECT g.month, g.region, coalesce(s.capacity_kw, 0) AS capacity_kw, s.output / (s.capacity_kw * 720) * 100 AS weighted_capacity_factor_pct,
       s.mean_capacity_factor_pct
FROM (SELECT DISTINCT month, region FROM efficiency_metrics) g LEFT JOIN sums s USING (month, region)""", f"""
sums AS (
    SELECT month, region, {q.exact_sum('capacity_kw')} AS capacity_kw, {q.exact_sum('total_output_kwh')} AS output,
           {q.exact_mean('capacity_factor_pct')} AS mean_capacity_factor_pct
    FROM efficiency_metrics WHERE capacity_kw <> 0 GROUP BY ALL
)""")
