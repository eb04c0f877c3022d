"""Exact ``rank()`` within a group without sorting any group in one task.

``Window.partitionBy(group).orderBy(value)`` sends every row of a group to one
task; with few groups (there are three asset types) that is one task per
third of the data. Here the rank is computed from counts instead:

1. rows collapse to one row per distinct (group, value) with its count, so
   ties and repeated values cost one row;
2. a quantile sketch of the values (a scalar subquery) splits the value range
   into buckets; equal values always share a bucket;
3. per (group, bucket) totals give, through a window over at most
   ``buckets`` rows per group, the number of rows in lower buckets;
4. inside each (group, bucket) a running sum over the distinct values gives
   the number of lower rows in the same bucket.

The rank of a value is one plus the number of rows of its group with a
strictly lower value; nulls rank first, with ties sharing a rank and leaving
gaps, exactly as ``rank()`` ordered ascending with nulls first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, group: str, value: str, out: str, buckets: int = 64,
                accuracy: int = 10_000) -> DataFrame:
    """Add ``out`` = rank of ``value`` ascending (nulls first) within ``group``."""
    distinct = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    fractions = [i / buckets for i in range(1, buckets)]
    # Bounds only balance the buckets (any bounds give exact ranks), so they
    # are taken over the distinct values, reusing the aggregate above.
    bounds = distinct.agg(F.percentile_approx(value, fractions, accuracy)).scalar()
    v = F.col(value)
    # Number of bounds strictly below the value: its first position in the
    # sorted bounds-plus-value array, minus one. One reference to the sketch.
    below = F.array_position(F.sort_array(F.concat(bounds, F.array(v))), v) - 1
    keyed = distinct.withColumn("_bucket", F.when(v.isNull(), F.lit(-1)).otherwise(below.cast("int")))
    totals = keyed.groupBy(group, "_bucket").agg(F.sum("_n").alias("_bucket_n"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_bucket_n").over(before), F.lit(0)))
    inside = Window.partitionBy(group, "_bucket").orderBy(v.asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        keyed.join(offsets.select(group, "_bucket", "_offset"), [group, "_bucket"])
        .withColumn("_lower", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
        .select(group, F.col(value).alias("_value"), (F.col("_offset") + F.col("_lower") + 1).alias(out))
    )
    joined = df.join(
        ranked, (df[group] == ranked[group]) & df[value].eqNullSafe(ranked["_value"]), "inner"
    ).drop(ranked[group]).drop("_value")
    return joined.select(*df.columns, out)
