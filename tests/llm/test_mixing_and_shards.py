"""Source mixing and sharding against their definitions."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from gridpulse.llm import mixing, sharding


def slow_targets(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, free, target = 1.5 * sum(sizes.values()), set(order), {}
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 2 * sizes[s]}
        if not over:
            target |= {s: level * weight[s] for s in free}
            break
        target |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        free -= over
    return target


def made_documents(spark):
    """Made-up documents of five sources, one missing and one without words."""
    rng = random.Random(8)
    rows = [(i, "w " * rng.choice([1, 5, 30, 400]), rng.choice(["b", "b", "b", "a", "é", None])) for i in range(3000)]
    rows += [(5000, None, "b"), (5001, " ", "empty"), (5002, "w " * 9000, "a"), (None, "x y", "a")]
    return rows, spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, size int")


def test_targets_and_taken_words(spark):
    rows, docs = made_documents(spark)
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    want, source_of = slow_targets(sizes), {r[0]: r[2] for r in rows}
    got = mixing.mix_sources(docs).drop("key").collect()
    assert len(got) == len(rows)
    taken, largest = defaultdict(int), defaultdict(int)
    for r in got:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and r.target == pytest.approx(want[source])
        assert r.taken == r.copies * r.size <= 2 * r.size
        taken[source] += r.taken
        largest[source] = max(largest[source], r.size)
    for source, target in want.items():
        assert abs(taken[source] - target) <= largest[source]
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).drop("key").collect()))
    copies = Counter(r.doc_id for r in mixing.take_mixture(docs).collect())
    assert copies == {r.doc_id: r.copies for r in got if r.copies}


def test_several_blocks_keep_both_totals(spark):
    units = spark.range(4000).selectExpr("'s' as source", "cast(id as string) as key", "id % 97 as weight", "0.3D as chance")
    taken = mixing.balanced_sample(units, block_rows=300).join(units, "key").selectExpr("sum(taken)", "sum(taken * weight)", "count(*)").first()
    assert taken[2] == 4000
    assert abs(taken[0] - 1200) <= 2
    assert abs(taken[1] - 0.3 * sum(i % 97 for i in range(4000))) <= 97


def test_differencing_places_every_group_once():
    sizes = np.random.default_rng(1).integers(1, 1000, 200)
    loads = np.zeros((200, 7), dtype=np.int64)
    loads[:, 0] = sizes
    total, places = sharding.difference(loads)
    by_shard = np.bincount(places[:, 0], sizes, 7)
    assert by_shard.tolist() == total.tolist()
    assert total.max() - total.min() <= 5


@pytest.mark.parametrize("block_rows", [10_000, 150])
def test_shards_are_even_and_keep_copies_together(spark, block_rows):
    rows, docs = made_documents(spark)
    rows = [(i, f"{(i or 0) % 900} {t}" if t else t) for i, t, _ in rows] + [(9, "same")] * 3
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, shard string")
    got = sharding.shard_documents(docs, 10, block_rows).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    loads, slots, shards = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
        shards[r.text_crc32].add(r.shard)
    assert {r.text_crc32 for r in got} == {zlib.crc32((t or "").encode()) for _, t in rows}
    assert all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(loads) == 10 and max(loads.values()) - min(loads.values()) < 200


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_sources(docs).count() == 0
    assert mixing.take_mixture(docs).count() == 0
    assert sharding.shard_documents(docs).count() == 0
