"""Bucketed within-group rank equals rank() ascending with nulls first."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from gridpulse.operators.ranking import rank_within


def test_rank_within_matches_window_rank(spark):
    rng = random.Random(3)
    # Made-up values for the test: many ties, a hot repeated value and nulls.
    rows = []
    for i in range(3000):
        group = rng.choice(["a", "b", "c"])
        value = rng.choice([None, 0.5, 0.5, 0.5]) if i % 7 == 0 else round(rng.random(), 2)
        rows.append((f"id{i}", group, value))
    df = spark.createDataFrame(rows, "id string, g string, v double")
    got = rank_within(df, "g", "v", "r", buckets=8)
    w = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_first())
    want = df.withColumn("r", F.rank().over(w))
    assert sorted(got.collect()) == sorted(want.collect())


def test_rank_within_single_row_and_all_null(spark):
    df = spark.createDataFrame([("x", "a", None), ("y", "a", None), ("z", "b", 1.0)], "id string, g string, v double")
    got = {r.id: r.r for r in rank_within(df, "g", "v", "r").collect()}
    assert got == {"x": 1, "y": 1, "z": 1}
