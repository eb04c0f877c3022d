"""Shards of nearly equal size by Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.llm.common import read_documents, stored, whole_text

#: Partial partitions that one task combines at a time.
BLOCK_ROWS = 10_000


def difference(loads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions into one by largest differencing.

    ``loads`` has one row for each partial partition and one column for each
    shard. The two with the largest spread are combined, the heaviest shard of
    one with the lightest of the other, until one is left. Returns its loads
    and, for each row and column, the shard that the column became.
    """
    n, shards = loads.shape
    children: list[tuple[int, int, np.ndarray, np.ndarray]] = []
    state = dict(enumerate(loads))
    heap = [(int(row.min() - row.max()), i) for i, row in state.items()]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        down, up = np.argsort(-state[a], kind="stable"), np.argsort(state[b], kind="stable")
        merged = state.pop(a)[down] + state.pop(b)[up]
        node = n + len(children)
        children.append((a, b, np.argsort(down), np.argsort(up)))  # old column -> new column
        state[node] = merged
        heapq.heappush(heap, (int(merged.min() - merged.max()), node))
    place = {heap[0][1]: np.arange(shards)}
    for k in range(len(children) - 1, -1, -1):
        a, b, from_a, from_b = children[k]
        whole = place.pop(n + k)
        place[a], place[b] = whole[from_a], whole[from_b]
    return state[heap[0][1]], np.array([place[i] for i in range(n)])


def _place_block(loads: list[int]):
    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "group"]).reset_index(drop=True)
        start = np.zeros((len(rows) + 1, len(loads)), dtype=np.int64)
        start[0], start[1:, 0] = loads, rows["size"]
        _, places = difference(start)
        shard_of = np.argsort(places[0])  # the given loads keep their shards
        return pd.DataFrame({"group": rows["group"], "shard": shard_of[places[1:, 0]].astype("int32")})

    return place


def balanced_shards(groups: DataFrame, shards: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Put indivisible groups into shards of nearly equal size.

    ``groups`` has ``group`` (string) and ``size``. Returns ``group`` and
    ``shard``. Many groups are spread over blocks of about ``block_rows``, each
    of which is divided evenly in a task of its own. Groups too large to be
    evened out within one block, a few hundredths of all at most, are placed
    first, in the same way; every block then makes up for its part of the
    differences that they leave. A group above its fair share fills one shard.
    """
    count, total = groups.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    blocks = -(-count // block_rows) or 1
    large = F.col("size") * (10 * shards * blocks) > total
    loads, placed = [0] * shards, None
    if blocks > 1 and (first := groups.where(large)).count() < count:
        placed = stored(balanced_shards(first, shards, block_rows), "sharding-large")
        for shard, size in placed.join(groups, "group").groupBy("shard").agg(F.sum("size")).collect():  # one row for each shard
            loads[shard] = size // blocks
        groups = groups.where(~large)
    rows = groups.select("group", "size", F.pmod(F.xxhash64("group"), F.lit(blocks)).alias("block"))
    small = rows.groupBy("block").applyInPandas(_place_block(loads), "group string, shard int")
    return small if placed is None else small.union(placed)


def shard_documents(docs: DataFrame, shards: int = 40, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Shard and place of each document, with shards of nearly equal bytes.

    A document's size is its UTF-8 bytes plus 16 for its record; a missing text
    has none and counts as empty. Documents with equal texts stay together.
    Returns one row per input row: ``doc_id``, ``size``, ``text_crc32``, ``law``
    (always ``bytes``), ``shard``, ``slot`` (from 0, without gaps, by ``doc_id``
    within slices of the shard) and ``grown_shard`` (always missing, as adding a
    shard would deal all groups anew).

    Slots come from counts of slices, so no shard is ever numbered in one task.
    """
    text = whole_text()
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.sha2(text, 256).alias("group"))
    rows = stored(rows, "sharding-rows")
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    placed = rows.join(balanced_shards(stored(groups, "sharding-groups"), shards, block_rows), "group")
    slices = -(-rows.count() // (shards * block_rows)) or 1
    placed = stored(placed.withColumn("slice", F.pmod(F.xxhash64("doc_id", "size"), F.lit(slices))), "sharding-placed")
    counts = placed.groupBy("shard", "slice").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("doc_id", "group")) - 1
    return placed.withColumn("within", within).join(starts, ["shard", "slice"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        (F.col("start") + F.col("within")).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def shard_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards 0 to 39 of the documents table."""
    return shard_documents(read_documents(spark, tables_dir))
