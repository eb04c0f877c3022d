"""Near-duplicate documents by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.common import read_documents, row_key, select_rows, stored, whole_text
from gridpulse.llm.components import connected_components

BITS = 64


def fingerprint(text: str, shingle_words: int, table: np.ndarray) -> int:
    """The SimHash of a text as an unsigned 64-bit integer."""
    words = text.encode().lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    runs = [words[i:] for i in range(shingle_words)]
    shingles = map(b" ".join, zip(*runs)) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), dtype="<u8")
    # Count each byte value at each of the 8 places, then the bits of those values.
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    votes = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ table
    return int(np.packbits(votes.ravel() * 2 > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int):
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words, table) for t in batch.column("text")], dtype=np.uint64)
            columns = [batch.column("key"), batch.column("doc_id"), pa.array(values.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "fingerprint"])

    return compute


def _bits_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair of bits is set together, in one partition."""
    total = np.zeros((BITS, BITS))
    for batch in batches:
        values = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False)).view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
        total += bits.T @ bits
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(total.ravel())], ["cell", "n"])


def correlated_parts(fingerprints: DataFrame, count: int, parts: int) -> list[int]:
    """Masks that split the 64 bits into ``parts`` groups of correlated bits.

    Bits that tend to agree tell little apart. Together in one part, they leave
    the other parts more selective. Each part starts with the free bit of the
    strongest correlations and takes the bits closest to those it has.
    """
    cells = fingerprints.mapInArrow(_bits_together, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    together = np.zeros(BITS * BITS)
    for cell, n in cells.collect():  # 64 x 64 numbers, however many documents there are
        together[cell] = n / max(count, 1)
    together = together.reshape(BITS, BITS)
    share = np.diag(together)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    strength = np.abs((together - np.outer(share, share)) / np.outer(spread, spread))
    free, masks = set(range(BITS)), []
    for part in range(parts):
        width = len(free) // (parts - part)
        group = [max(sorted(free), key=lambda b: sum(strength[b, x] for x in free))]
        while len(group) < width:
            group.append(max(sorted(free - set(group)), key=lambda b: sum(strength[b, x] for x in group)))
        free -= set(group)
        masks.append(sum(1 << b for b in group))
    return masks


def allocate_thresholds(costs: list[list[float]], budget: int) -> list[int]:
    """Thresholds of the parts with the smallest total cost.

    ``costs[i][t + 1]`` is what threshold ``t`` costs in part ``i``; ``t = -1``
    leaves the part out. By the general pigeonhole principle no pair is missed
    when the thresholds add up to the distance minus the number of parts plus 1.
    """
    best = {0: (0.0, [])}
    for part in costs:
        turn = {}
        for spent, (cost, chosen) in best.items():
            for t, price in enumerate(part, -1):
                if (total := spent + t) not in turn or cost + price < turn[total][0]:
                    turn[total] = (cost + price, [*chosen, t])
        best = turn
    return best[budget][1]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_links(fingerprints: DataFrame, max_distance: int = 3, parts: int = 2) -> DataFrame:
    """All pairs of distinct fingerprints that differ in at most ``max_distance`` bits.

    The bits are split into parts; each part has a distance threshold of its
    own, chosen by :func:`allocate_thresholds` on the estimated number of
    probes and candidates. A fingerprint probes a part by all values within the
    threshold, and candidates are verified on all bits. Of two values at an odd
    distance one has an even number of set bits; only that one probes.
    """
    count = fingerprints.count()
    masks = correlated_parts(fingerprints, count, parts)
    value = F.col("fingerprint")
    costs = []
    for mask in masks:
        same = fingerprints.groupBy(value.bitwiseAND(_signed(mask))).count()
        crowd = same.agg(F.sum(F.col("count").cast("double") * F.col("count"))).first()[0] or 0.0
        width, price = mask.bit_count(), [0.0]
        for t in range(max_distance + 1):
            probes = sum(comb(width, d) for d in range(t + 1))
            price.append(probes * (count + crowd))
        costs.append(price)
    thresholds = allocate_thresholds(costs, max_distance - parts + 1)

    index, probes = [], []
    for mask, threshold in zip(masks, thresholds):
        if threshold < 0:
            continue
        places = [1 << b for b in range(BITS) if mask >> b & 1]
        flips = {d: [_signed(sum(c)) for c in combinations(places, d)] for d in range(threshold + 1)}
        part = value.bitwiseAND(_signed(mask))
        even = F.array(*[F.lit(f) for d in flips if d % 2 == 0 for f in flips[d]])
        every = F.array(*[F.lit(f) for d in flips for f in flips[d]])
        flip = F.explode(F.when(F.bit_count(part) % 2 == 0, every).otherwise(even))
        index.append(fingerprints.select(part.alias("value"), value.alias("b")))
        probes.append(fingerprints.select(part.alias("part"), value.alias("a"), flip.alias("flip")).select(F.col("part").bitwiseXOR(F.col("flip")).alias("value"), "a"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    # A shuffle join, since Spark's size estimate misses the many probes of each fingerprint and would broadcast them.
    found = _union(probes).hint("merge").join(_union(index), "value").where(near & (F.col("a") != F.col("b")))
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def _union(frames: list[DataFrame]) -> DataFrame:
    first, *rest = frames
    for frame in rest:
        first = first.union(frame)
    return first


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Groups of documents whose SimHash fingerprints link them.

    Words are runs of characters other than blanks, with A-Z in lower case. The
    fingerprint has a bit set where over half of the shingles' hashes (XXH64,
    seed 42) have it; repeated shingles count each time. A text with fewer words
    than a shingle is one shingle; without words, also when missing, its
    fingerprint is zero, linked like any other.

    Returns one row per input row: ``key`` (see ``common.row_key``), ``doc_id``,
    ``fingerprint`` (16 hex digits), ``component_id`` (smallest ``doc_id`` that
    can be reached through links). Equal fingerprints are compared once, so a
    large group of copies costs no more than one document.
    """
    rows = docs.select(row_key().alias("key"), F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    rows = stored(rows.mapInArrow(_fingerprints(shingle_words), "key string, doc_id long, fingerprint long"), "simhash-rows")
    nodes = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-nodes")
    roots = connected_components(near_links(nodes.select("fingerprint"), max_distance)).toDF("fingerprint", "root")
    linked = nodes.join(roots, "fingerprint").select("fingerprint", "root", "first_id")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(smallest, "root").select("fingerprint", "component_id")
    components = nodes.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return rows.join(components, "fingerprint").select("key", "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The document with the smallest id of each group, with all its columns."""
    groups = near_duplicates(docs, shingle_words, max_distance)
    return select_rows(docs, stored(groups.where("doc_id <=> component_id").select("key"), "simhash-kept"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(read_documents(spark, tables_dir)).drop("key")
