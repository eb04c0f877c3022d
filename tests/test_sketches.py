"""Sketch reports stay inside their error bounds; robust and sampled statistics match brute force."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridpulse.operators import approximate as ax
from gridpulse.operators import anomalies as an
from gridpulse.operators import reports as rp
from gridpulse.plans import batch

from fleet_checks import duckdb_over, tables_dir


@pytest.fixture(scope="module")
def directory():
    return tables_dir("sf0.01")


def test_quantiles_within_rank_error(spark, directory):
    got = batch.approx_efficiency_quantiles(spark, directory).collect()
    con = duckdb_over(directory)
    values = con.execute(
        """WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY reported_at DESC) rn
                                       FROM sensor_readings) WHERE rn = 1)
           SELECT strftime(c.date, '%Y-%m'), a.asset_type, list(c.efficiency ORDER BY c.efficiency)
           FROM cur c JOIN assets a USING (asset_id) WHERE c.efficiency IS NOT NULL GROUP BY 1, 2"""
    ).fetchall()
    exact = {(m, t): v for m, t, v in values}
    assert len(got) == len(exact)
    for row in got:
        vals = exact[(row.month, row.asset_type)]
        n = len(vals)
        assert row.readings == n
        slack = max(1, math.floor(0.01 * n))
        for q, v in zip(ax.QUANTILES, (row.p05, row.p50, row.p95)):
            pos = max(1, math.ceil(q * n))
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - slack <= pos <= hi + slack, (row, q)


def test_distinct_reporting_assets_within_error(spark, directory):
    got = {r.month: r for r in batch.approx_distinct_reporting_assets(spark, directory).collect()}
    exact = duckdb_over(directory).execute(
        "SELECT strftime(date, '%Y-%m'), count(DISTINCT asset_id), count(*) FROM sensor_readings GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for month, assets, deliveries in exact:
        row = got[month]
        assert row.deliveries == deliveries
        if assets < 100:
            assert row.approx_assets == assets
        else:
            assert abs(row.approx_assets - assets) <= 0.05 * assets


def test_heavy_hitters_within_bounds(spark, directory):
    anomalies = an.sensor_anomalies_all(batch._anomaly_input(spark, directory))
    exact = {r.asset_id: r["count"] for r in anomalies.groupBy("asset_id").count().collect()}
    total = sum(exact.values())
    counts = sorted(exact.values(), reverse=True)
    c10 = counts[9] if len(counts) >= 10 else 0
    # Several partitions, so per-partition summaries are merged; a budget of
    # 250 counters bounds each estimate's error by N / 251, inside 0.5% of N.
    got = ax.approx_top_anomaly_assets(anomalies.repartition(4), k=10, capacity=250).collect()
    assert len(got) <= 10
    assert len({r.asset_id for r in got}) == len(got)
    for r in got:
        assert abs(r.estimated_count - exact[r.asset_id]) <= 0.005 * total
        assert exact[r.asset_id] >= c10 - 0.01 * total
    returned = {r.asset_id for r in got}
    for asset, count in exact.items():
        if count > c10 + 0.01 * total:
            assert asset in returned


def test_misra_gries_summary_bound():
    import pandas as pd

    rng = np.random.default_rng(1)
    items = rng.zipf(1.5, 20000).astype(str)
    batches = [pd.DataFrame({"asset_id": items[i:i + 1000]}) for i in range(0, len(items), 1000)]
    summary = next(ax._misra_gries(50)(iter(batches)))
    true = pd.Series(items).value_counts()
    assert len(summary) <= 50
    for asset, counter in zip(summary.asset_id, summary.counter):
        assert true[asset] - len(items) / 51 <= counter <= true[asset]


def brute_force_clip(values, sigmas=3.0):
    kept = list(values)
    rounds = 0
    while kept:
        mean = sum(kept) / len(kept)
        std = math.sqrt(sum((x - mean) ** 2 for x in kept) / len(kept))
        nxt = [x for x in kept if abs(x - mean) <= sigmas * std]
        if len(nxt) == len(kept):
            break
        kept, rounds = nxt, rounds + 1
    return kept, rounds


def test_sigma_clip_matches_brute_force(spark):
    # Made-up efficiency values: a tight cluster with outliers that need two rounds to go.
    rows = [("A", dt_day, v) for dt_day, v in enumerate([0.8] * 20 + [0.81, 0.79, 0.2, 0.05, 1.7])]
    rows += [("B", 1, 0.5)]
    df = spark.createDataFrame(
        [(a, f"2023-01-{d + 1:02d}", v) for a, d, v in rows], "asset_id string, d string, efficiency double"
    ).withColumn("date", F.to_date("d")).drop("d")
    got = {r.asset_id: r for r in ax.sigma_clipped_efficiency(df).collect()}
    for asset in ("A", "B"):
        values = [v for a, _, v in rows if a == asset]
        kept, rounds = brute_force_clip(values)
        row = got[asset]
        assert (row.readings, row.kept, row.rounds) == (len(values), len(kept), rounds)
        assert row.clipped_mean == pytest.approx(sum(kept) / len(kept), rel=1e-12)


def test_sampled_summary_close_to_exact(spark):
    directory = tables_dir("sf0.1")
    m = batch.metrics(spark, directory).cache()
    try:
        exact = rp.fleet_summary(m).first()
        sample = rp.sampled_fleet_summary(m, 0.1, seed=11).first()
        assert m.count() >= 10_000
        assert sample.sampled_rows > 0
        for name in ("total_output_mwh", "avg_fleet_efficiency", "avg_availability_pct", "total_maintenance_cost"):
            assert abs(sample[name] - exact[name]) <= 0.05 * abs(exact[name]), name
    finally:
        m.unpersist()


def test_peer_zscores_match_reference(spark, directory):
    got = {(r.asset_id, r.month): r for r in batch.peer_efficiency_zscores(spark, directory).collect()}
    from gridpulse.operators.rollups import EFFICIENCY_METRICS_SQL

    want = duckdb_over(directory).execute(
        f"""WITH m AS ({EFFICIENCY_METRICS_SQL}),
        p AS (SELECT month, asset_type, count(avg_efficiency) n, avg(avg_efficiency) mu, stddev_samp(avg_efficiency) sd
              FROM m GROUP BY 1, 2)
        SELECT m.asset_id, m.month, p.n, p.mu, CASE WHEN p.n >= 2 THEN p.sd END,
               CASE WHEN p.n >= 2 AND p.sd <> 0 AND m.avg_efficiency IS NOT NULL THEN (m.avg_efficiency - p.mu) / p.sd END
        FROM m JOIN p USING (month, asset_type)"""
    ).fetchall()
    assert len(got) == len(want)
    for asset, month, n, mu, sd, z in want:
        row = got[(asset, month)]
        assert row.peers == n
        assert row.peer_mean == pytest.approx(mu, rel=1e-9, abs=1e-12)
        assert (row.peer_stddev is None) == (sd is None)
        assert (row.z_score is None) == (z is None)
        if z is not None:
            assert row.z_score == pytest.approx(z, rel=1e-6, abs=1e-9)


def test_distinct_sketch_exact_for_small_counts(spark):
    # Made-up readings: month m carries exactly m * 7 distinct asset ids, each delivered twice.
    rows = spark.range(1, 15).select(
        F.format_string("2023-%02d-01", ((F.col("id") - 1) % 12 + 1).cast("int")).alias("d"),
        F.explode(F.sequence(F.lit(1), (F.col("id") * 7).cast("int"))).alias("i"),
    )
    readings = rows.select(
        F.to_date("d").alias("date"),
        F.concat(F.lit("WTG-"), F.col("i").cast("string")).alias("asset_id"),
        F.explode(F.array(F.lit(1), F.lit(2))).alias("copy"),
    ).repartition(5)
    got = {r.month: (r.approx_assets, r.deliveries) for r in ax.approx_distinct_reporting_assets(readings).collect()}
    exact = {
        r.month: (r.n, r.rows)
        for r in readings.groupBy(F.date_format("date", "yyyy-MM").alias("month"))
        .agg(F.count_distinct("asset_id").alias("n"), F.count(F.lit(1)).alias("rows"))
        .collect()
    }
    assert got == exact


def test_asset_months_are_clipped_side_by_side(spark):
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=n) for n in range(31)]
    # Made-up months: a far value that hides a nearer one, and one without outliers.
    values = {"A": [0.9] * 14 + [0.91] * 15 + [0.5, -40.0], "B": [0.8, 0.9, 0.7]}
    rows = [(asset, day, value) for asset, column in values.items() for day, value in zip(days, column)]
    clipped = ax.sigma_clipped_efficiency(spark.createDataFrame(rows, "asset_id string, date date, efficiency double"))
    got = {r["asset_id"]: (r["readings"], r["kept"], r["rounds"], round(r["clipped_mean"], 9)) for r in clipped.collect()}
    assert got == {"A": (31, 29, 2, round((0.9 * 14 + 0.91 * 15) / 29, 9)), "B": (3, 3, 0, 0.8)}
    assert "InPandas" not in clipped._jdf.queryExecution().toString()  # a call for each month took most of the time
