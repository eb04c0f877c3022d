"""Learned views meet their quality bars on held-out data."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridpulse.plans import batch

from fleet_checks import tables_dir


@pytest.fixture(scope="module")
def directory():
    return tables_dir("sf0.01")


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    ranks = scores.rank()
    pos = int(labels.sum())
    neg = len(labels) - pos
    return (ranks[labels == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_failure_risk_auc(spark, directory):
    scored = batch.failure_risk_model(spark, directory)
    pdf = scored.toPandas()
    assert pdf["date"].min() >= pd.Timestamp("2023-10-01").date()
    assert pdf["date"].max() <= pd.Timestamp("2023-12-24").date()
    assert pdf["risk_score"].between(0, 1).all()
    assert not pdf.duplicated(["asset_id", "date"]).any()
    assert pdf["label"].sum() >= 500
    assert roc_auc(pdf["risk_score"], pdf["label"]) >= 0.6


def test_forecast_beats_naive(spark, directory):
    m = batch.metrics(spark, directory)
    nov = m.where("month = '2023-11'").select("asset_id", F.col("avg_efficiency").alias("nov"))
    pdf = batch.efficiency_forecast(spark, directory).join(nov, "asset_id").toPandas()
    assert len(pdf) > 0 and pdf["nov"].notna().all()
    model = (pdf["predicted_efficiency"] - pdf["actual_efficiency"]).abs().mean()
    naive = (pdf["nov"] - pdf["actual_efficiency"]).abs().mean()
    assert model <= naive


def test_profile_clusters_cover_assets(spark, directory):
    clusters = batch.asset_profile_clusters(spark, directory, k=3).toPandas()
    assets = batch.metrics(spark, directory).select("asset_id").distinct().count()
    assert len(clusters) == assets
    assert clusters["cluster"].between(0, 2).all()
    assert (clusters["distance_to_centre"] >= 0).all()


def test_learned_anomaly_scores(spark, directory):
    scored = batch.learned_reading_anomalies(spark, directory)
    stats = scored.agg(
        F.min("anomaly_score").alias("lo"),
        F.count("anomaly_score").alias("n"),
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("is_outlier").cast("double")).alias("share"),
    ).first()
    assert stats.lo >= -1e-9
    assert stats.n == stats.rows
    assert 0 < stats.share < 0.2
