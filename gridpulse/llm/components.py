"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node of ``links`` (columns ``a`` and ``b``, 64-bit).

    Returns ``node`` and ``root``; nodes share a root exactly when links connect
    them. In each turn every node joins the neighbour, or itself, whose hash of
    this turn is smallest, and links inside a joined node disappear. Hashes are
    new each turn, so long chains shrink as fast as dense groups, by a constant
    factor. No node's neighbours are ever gathered in one place.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "components-links")
    labels, turn = None, 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        rank = F.xxhash64(F.lit(turn), F.col("b"))
        own = F.xxhash64(F.lit(turn), F.col("a"))
        best = both.groupBy("a").agg(F.min(F.struct(rank.alias("rank"), "b")).alias("best"))
        joined = best.select(F.col("a").alias("node"), F.when(F.col("best.rank") < own, F.col("best.b")).otherwise(F.col("a")).alias("to"))
        joined = stored(joined, "components-joined")
        if labels is None:
            labels = joined.select("node", F.col("to").alias("root"))
        else:
            step = joined.select(F.col("node").alias("root"), "to")
            labels = stored(labels.join(step, "root", "left").select("node", F.coalesce("to", "root").alias("root")), "components-labels")
        to_a, to_b = joined.toDF("a", "a_to"), joined.toDF("b", "b_to")
        moved = links.join(to_a, "a").join(to_b, "b").where("a_to <> b_to")
        links = stored(moved.select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(), "components-links")
        turn += 1
    return labels if labels is not None else links.toDF("node", "root")
