"""Number the rows of a large table in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.llm.common import stored


def numbered(rows: DataFrame, *order: str | Column, name: str = "place") -> DataFrame:
    """Add each row's position, from 0 without gaps, in the given order.

    Each task sorts one range of the rows; the ranges' sizes then give the first
    number of each. Rows that agree in all of ``order`` take neighbouring
    numbers in any order.
    """
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # The running number holds the range's number in its upper bits.
    ranges = stored(ranges.withColumn("_at", F.monotonically_increasing_id()), "numbered-rows")
    ranges = ranges.withColumn("_range", F.shiftright("_at", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    first = ranges.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    within = F.col("_at") - F.shiftleft("_range", 33)
    return ranges.join(first, "_range").withColumn(name, F.col("_first") + within).drop("_at", "_range", "_first")
