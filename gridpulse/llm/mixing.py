"""Mixing sources to target weights by balanced sampling with the cube method."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.llm.common import read_documents, row_key, select_rows, stored, whole_text

#: Documents of a source that one task balances at a time.
BLOCK_ROWS = 20_000


def word_count() -> Column:
    """The number of words of a text: runs of characters other than blanks."""
    return F.regexp_count(whole_text(), F.lit("[^\\x20\\x09-\\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How many words to take from each source.

    ``sizes`` has ``source`` and ``source_size``, one row each. Sources in code
    point order, a missing name last, take the ``weights`` in turn and share
    ``share`` times all words. No target exceeds ``most`` times its source; the
    excess goes to the others by weight.

    The shared level is the least that uses the total up: each source gets the
    smaller of its cap and ``level * weight``. With sources ordered by cap per
    weight, the level is the largest over all splits into capped and open ones.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    sources = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most)
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    capped, used = F.coalesce(F.sum("cap").over(before), F.lit(0.0)), F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    everything = Window.partitionBy()
    total, weight_sum = F.sum("source_size").over(everything) * share, F.sum("weight").over(everything)
    level = F.max("level").over(everything)
    return (
        sources.withColumn("level", (total - capped) / (weight_sum - used))
        .withColumn("target", F.least("cap", level * F.col("weight")))
        .select("source", "source_size", "target")
    )


def move_to_corners(chances: np.ndarray, sizes: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Move inclusion chances to 0 or 1, keeping the sums of words and documents.

    Three chances at a time move along the direction that changes neither sum,
    up or down at random so that each keeps its mean, until one of them is 0 or
    1 and the next takes its place. At most two chances stay in between.
    """
    p = chances.tolist()
    open_ = []
    for i, draw in enumerate(draws.tolist()):
        if not 0 < p[i] < 1:
            continue
        open_.append(i)
        if len(open_) < 3:
            continue
        a, b, c = open_
        step = (sizes[c] - sizes[b], sizes[a] - sizes[c], sizes[b] - sizes[a])
        if not any(step):
            step = (1.0, -1.0, 0.0)
        up = min((1 - p[k]) / s if s > 0 else p[k] / -s for k, s in zip(open_, step) if s)
        down = min(p[k] / s if s > 0 else (1 - p[k]) / -s for k, s in zip(open_, step) if s)
        move = up if draw * (up + down) < down else -down
        for k, s in zip(open_, step):
            p[k] += s * move
            if p[k] < 1e-9 or p[k] > 1 - 1e-9:
                p[k] = float(round(p[k]))
        open_ = [k for k in open_ if 0 < p[k] < 1]
    return np.array(p)


def _balance(land: bool):
    def balance(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["draw", "key"]).reset_index(drop=True)
        sizes = rows["weight"].to_numpy(dtype=float)
        chances = move_to_corners(rows["chance"].to_numpy(), sizes, rows["draw"].to_numpy())
        left = np.flatnonzero((chances > 0) & (chances < 1))
        if land and len(left):
            want = (chances[left] * sizes[left]).sum(), chances[left].sum()
            ends = product((0.0, 1.0), repeat=len(left))
            chances[left] = min(ends, key=lambda e: (abs(np.dot(e, sizes[left]) - want[0]), abs(sum(e) - want[1])))
        return rows.assign(chance=chances)

    return balance


def balanced_sample(units: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Decide for each unit whether it is taken, source by source.

    ``units`` has ``source``, ``key``, ``weight`` (words) and ``chance``. Returns
    ``key`` and ``taken`` (0 or 1); the words and documents taken from a source
    come to the sums of ``chance * weight`` and ``chance``, up to the last two
    documents. A source, however large, is split into blocks by key. Each block
    leaves at most two units open, which meet in ever fewer blocks, until one
    block for each source decides the last two. Draws depend on keys alone, so
    another run takes the same units.
    """
    schema = "source string, key string, weight long, chance double, draw double"
    draw = (F.xxhash64("key", F.lit("draw")).bitwiseAND((1 << 52) - 1) / (1 << 52)).alias("draw")
    units = units.select("source", "key", "weight", "chance", draw)
    largest = units.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    decided = []
    while True:
        blocks = -(-largest // block_rows) or 1
        rows = units.groupBy("source", F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"))
        moved = stored(rows.applyInPandas(_balance(blocks == 1), schema), "mixing-balanced")
        settled = F.col("chance").isin(0.0, 1.0)
        decided.append(moved.where(settled).select("key", F.col("chance").cast("int").alias("taken")))
        if blocks == 1:
            break
        units, largest = moved.where(~settled), 2 * blocks
    result = decided[0]
    for part in decided[1:]:
        result = result.union(part)
    return result


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """How often each document is taken so that sources meet their targets.

    Each document of a source is taken ``target / source_size`` times on
    average: the whole part always, the fraction by :func:`balanced_sample`, so
    never more than ``most`` times. Returns one row per input row: ``key`` (see
    ``common.row_key``), ``doc_id``, ``size`` (words; 0 for a missing text),
    ``source_size``, ``target``, ``copies``, ``taken`` (words). Rows that agree
    in id, text and source share one decision. A source without words has
    target 0.
    """
    key = F.md5(F.concat(row_key(), F.coalesce(F.concat(F.lit("s"), F.col("source")), F.lit(""))))
    rows = stored(docs.select(row_key().alias("key"), key.alias("unit"), "doc_id", "source", word_count().alias("size")), "mixing-rows")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, share, float(most)), "mixing-targets")
    same_source = rows.source.eqNullSafe(targets.source)
    rates = rows.join(F.broadcast(targets) if targets.count() <= 10_000 else targets, same_source).select(
        "key", "unit", "doc_id", rows.source, "size", "source_size", "target", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("rate")
    )
    units = rates.groupBy("source", F.col("unit").alias("key")).agg(
        F.sum("size").alias("weight"), F.first(F.col("rate") - F.floor("rate")).alias("chance")
    )
    sampled = balanced_sample(units.where("chance > 0")).withColumnRenamed("key", "unit")
    copies = (F.floor("rate") + F.coalesce("taken", F.lit(0))).cast("int")
    return rates.join(sampled, "unit", "left").select(
        "key", "doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).cast("long").alias("taken")
    )


def take_mixture(docs: DataFrame) -> DataFrame:
    """The mixed documents with all their columns, repeated as often as taken."""
    mixed = mix_sources(docs).where("copies > 0").groupBy("key").agg(F.max("copies").alias("copies"))
    return select_rows(docs, stored(mixed, "mixing-taken"), "copies")


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from each document of the documents table."""
    return mix_sources(read_documents(spark, tables_dir)).drop("key", "copies")
