"""Sketch-based reports for previews at scale, and robust per-group statistics.

* quantiles come from Spark's Greenwald-Khanna ``percentile_approx`` with a
  rank error of ``n / accuracy``;
* distinct reporting assets come from an HLL sketch (``hll_sketch_agg``);
* heavy hitters come from Misra-Gries summaries built per partition with
  bounded memory and merged by a grouped sum;
* the sigma-clipped mean takes each asset-month as one row with a list of its
  values, at most one a day, and iterates over many such rows at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from gridpulse.functions.fleet import month_of

QUANTILES = (0.05, 0.5, 0.95)


def approx_efficiency_quantiles(current_listed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of daily efficiency per month and type.

    Each returned value is a value of the group whose rank is within
    ``n / accuracy`` of the exact position ``ceil(q * n)``.
    """
    values = current_listed.where(F.col("efficiency").isNotNull()).withColumn("month", month_of("date"))
    q = values.groupBy("month", "asset_type").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("efficiency", list(QUANTILES), accuracy).alias("q"),
    )
    return q.select(
        "month",
        "asset_type",
        "readings",
        F.col("q")[0].alias("p05"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p95"),
    )


def approx_distinct_reporting_assets(readings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct asset ids per month (HLL sketch) and exact deliveries.

    With ``lg_config_k = 14`` the relative standard error is about 0.8%; small
    cardinalities are held in the sketch's exact coupon lists.
    """
    return (
        readings.withColumn("month", month_of("date"))
        .groupBy("month")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("asset_id", lg_config_k)).alias("approx_assets"),
            F.count(F.lit(1)).alias("deliveries"),
        )
    )


SUMMARY_SCHEMA = StructType([StructField("asset_id", StringType()), StructField("counter", LongType())])


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary with at most ``capacity`` counters.

    Batches are counted with pandas and merged into the summary; whenever it
    exceeds ``capacity`` counters, the (capacity + 1)-th largest counter is
    subtracted from all and non-positive ones are dropped. Each counter then
    underestimates its item's count in the partition by at most
    ``rows / (capacity + 1)``.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["asset_id"].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"asset_id": summary.index.astype(str), "counter": summary.values.astype("int64")})

    return summarise


def approx_top_anomaly_assets(all_anomalies: DataFrame, k: int = 10, capacity: int = 1000) -> DataFrame:
    """Heavy hitters among assets with anomalous readings, with bounded memory.

    Every partition keeps at most ``capacity`` counters; the summaries (at
    most ``capacity`` rows per partition) are summed per asset, so each
    estimate is below the exact count by at most ``N / (capacity + 1)`` where
    N is the number of anomalous readings. The ``k`` largest estimates are
    returned.
    """
    summaries = all_anomalies.select("asset_id").mapInPandas(_misra_gries(capacity), SUMMARY_SCHEMA)
    estimates = summaries.groupBy("asset_id").agg(F.sum("counter").alias("estimated_count"))
    return estimates.orderBy(F.desc("estimated_count"), "asset_id").limit(k)


CLIPPED_SCHEMA = StructType(
    [
        StructField("asset_id", StringType()),
        StructField("month", StringType()),
        StructField("readings", LongType()),
        StructField("kept", LongType()),
        StructField("rounds", LongType()),
        StructField("clipped_mean", DoubleType()),
    ]
)


def _clip_groups(sigmas: float):
    """Clip the lists of values of all rows of a batch together.

    The returned function is self-contained (numpy and pyarrow only), so Python
    workers need no access to this package to run it.
    """

    def clip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, n = batch.column("values"), batch.num_rows
            readings = lists.value_lengths().to_numpy(zero_copy_only=False).astype("int64")
            kept, group = lists.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(n), readings)
            rounds = np.zeros(n, dtype="int64")
            # Repeatedly drop values farther than ``sigmas`` population standard
            # deviations from their group's mean, until a round drops nothing.
            with np.errstate(invalid="ignore", divide="ignore"):
                while True:
                    size = np.bincount(group, minlength=n)
                    mean = np.bincount(group, kept, n) / size
                    mean += np.bincount(group, kept - mean[group], n) / size  # makes up for the sum's rounding
                    distance = np.abs(kept - mean[group])
                    deviation = np.sqrt(np.bincount(group, distance**2, n) / size)
                    keep = distance <= sigmas * deviation[group]
                    if keep.all():
                        break
                    rounds[np.unique(group[~keep])] += 1
                    kept, group = kept[keep], group[keep]
            columns = [batch.column("asset_id"), batch.column("month"), pa.array(readings), pa.array(size.astype("int64"))]
            columns += [pa.array(rounds), pa.array(mean, mask=size == 0)]
            yield pa.RecordBatch.from_arrays(columns, ["asset_id", "month", "readings", "kept", "rounds", "clipped_mean"])

    return clip


def sigma_clipped_efficiency(current_listed: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Robust monthly efficiency per asset by iterative sigma clipping.

    Grouping by (asset, month) bounds every group to one current reading per
    day of the month, so a group never outgrows a task.
    """
    values = current_listed.where(F.col("efficiency").isNotNull()).select(
        "asset_id", month_of("date").alias("month"), "efficiency"
    )
    # In order, so that sums of doubles are the same in every run.
    groups = values.groupBy("asset_id", "month").agg(F.sort_array(F.collect_list("efficiency")).alias("values"))
    return groups.mapInArrow(_clip_groups(sigmas), CLIPPED_SCHEMA)
