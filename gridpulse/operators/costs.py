"""Forecasts of monthly maintenance cost, each learned from earlier months only."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.fleet import month_of
from gridpulse.functions.measures import exact_sum

#: How fast a forecast follows new months; 0 weighs all past months alike.
WEIGHTS = (0.0, 0.1, 0.2, 0.35, 0.5)


def monthly_costs(jobs: DataFrame, assets: DataFrame, next_month: str) -> DataFrame:
    """Cost per asset type and month, from the first month with jobs to the one before ``next_month``.

    ``jobs`` are of listed assets and carry their ``asset_type``. Months without
    jobs cost nothing; without any job there is one such month.
    """
    costs = jobs.groupBy("asset_type", month_of().alias("month")).agg(F.coalesce(exact_sum("cost_cad"), F.lit(0.0)).alias("cost"))
    last = F.add_months(F.to_date(F.lit(next_month)), -1)
    first = F.least(F.trunc(jobs.select(F.min("date")).scalar(), "month"), last)  # least leaves out nulls
    grid = assets.select("asset_type").distinct().select("asset_type", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"))
    grid = grid.withColumn("month", month_of("month"))
    return grid.join(costs, ["asset_type", "month"], "left").fillna(0.0, ["cost"])


def smoothed(costs: np.ndarray, weight: float) -> np.ndarray:
    """Forecasts of every month after the first, and of the one after the last.

    Each moves the forecast before it towards the new month's cost: by the
    month's share among all so far, but at least by ``weight``.
    """
    level, found = 0.0, []
    for n, cost in enumerate(costs, 1):
        level += max(weight, 1 / n) * (cost - level)
        found.append(level)
    return np.array(found)


def walk_forward(costs: np.ndarray, weights: Sequence[float] = WEIGHTS) -> np.ndarray:
    """As :func:`smoothed`, each with the weight that forecast the months before best."""
    tried = np.array([smoothed(costs, w) for w in weights])
    errors = np.abs(tried[:, :-1] - costs[1:])
    past = np.concatenate([np.zeros((len(weights), 1)), np.cumsum(errors, axis=1)], axis=1)
    return tried[past.argmin(axis=0), np.arange(len(costs))]


def maintenance_cost_forecast(costs: DataFrame, first_month: str = "2023-04", next_month: str = "2024-01") -> DataFrame:
    """Each month's cost per asset type as forecast from the months before, beside the last month's.

    ``costs`` are :func:`monthly_costs`. Returns the months from ``first_month``
    to ``next_month``, whose own cost is still unknown.
    """

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:  # one asset type, one row for each month
        rows = rows.sort_values("month")
        known = rows["cost"].to_numpy()
        months = [*rows["month"][1:], next_month]
        return pd.DataFrame({"asset_type": rows["asset_type"].iloc[0], "month": months, "predicted_cost_cad": walk_forward(known), "naive_cost_cad": known, "actual_cost_cad": [*known[1:], None]})

    schema = "asset_type string, month string, predicted_cost_cad double, naive_cost_cad double, actual_cost_cad double"
    found = costs.groupBy("asset_type").applyInPandas(forecast, schema)
    return found.where(F.col("month") >= first_month)
