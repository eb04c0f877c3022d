"""SimHash groups against fingerprints and links computed one by one."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from gridpulse.llm import simhash
from gridpulse.llm.components import connected_components


def slow_fingerprint(text: str) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(nodes: list, linked) -> dict:
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_groups_equal_brute_force(spark):
    rng = random.Random(2)
    vocabulary = [f"Wörd{i}" if i % 5 == 0 else f"Word{i}" for i in range(300)]
    texts = [None, "", " \n ", "one", "One two", "A b c\x0bd", "same words here again"]
    for _ in range(12):
        words = rng.choices(vocabulary, k=120)
        for _ in range(7):
            texts.append(" ".join(words))
            words = [*words]
            words[rng.randrange(120)] = rng.choice(vocabulary)
    texts += texts[7:9] + ["w " * 40_000]
    docs = spark.createDataFrame([(i * 3, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    prints = {i * 3: slow_fingerprint(t) for i, t in enumerate(texts)}
    want = slow_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    rows = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {d: (f"{prints[d]:016x}", want[d]) for d in prints}
    assert len(set(want.values())) < len(set(prints.values()))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(want.values())


def test_links_at_every_distance_and_part_count(spark):
    rng = random.Random(4)
    values = {rng.getrandbits(64) for _ in range(40)}
    for v in list(values):
        for distance in range(1, 6):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), distance)))
    frame = spark.createDataFrame([(simhash._signed(v),) for v in values], "fingerprint long")
    want = {tuple(sorted((simhash._signed(a), simhash._signed(b)))) for a in values for b in values if 0 < (a ^ b).bit_count() <= 3}
    for parts in (2, 3, 4):
        assert {(r.a, r.b) for r in simhash.near_links(frame, 3, parts).collect()} == want


def test_thresholds_prefer_cheap_parts():
    assert simhash.allocate_thresholds([[0, 1, 100, 900], [0, 1, 5, 20]], 2) == [0, 2]
    assert simhash.allocate_thresholds([[0, 1, 10, 90], [0, 1, 10, 90]], 2) == [1, 1]


def test_components_of_a_long_chain(spark):
    links = spark.range(60).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(100, 101), (7, 7)], "a long, b long"))
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert len({roots[i] for i in range(61)}) == 1
    assert roots[100] == roots[101] != roots[0]


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_probes_are_never_broadcast(spark):
    nodes = spark.range(2000).select(F.xxhash64("id").alias("fingerprint"))
    assert "Broadcast" not in simhash.near_links(nodes)._jdf.queryExecution().toString()
