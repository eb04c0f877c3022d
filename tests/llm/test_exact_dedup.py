"""Exact duplicates against a brute-force grouping."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np

from gridpulse.llm import exact_dedup, quotient_filter


def test_merged_filters_count_like_one_list():
    rng = np.random.default_rng(3)
    values = rng.choice(rng.integers(0, 2**64, 500, dtype=np.uint64), 4000)
    merged = quotient_filter.merge([quotient_filter.build(part) for part in np.array_split(values, 7)])
    got = dict(zip(*(x.tolist() for x in quotient_filter.unpack(merged))))
    assert got == Counter(values.tolist())


# Made-up texts: equal up to blanks, missing, empty, repeated rows, ties.
ROWS = [
    (1, "a b c"), (2, "abc"), (3, "a  b c"), (4, "a b  c"), (5, None), (6, ""), (7, " \n"), (8, "other"),
    (9, "other"), (9, "other"), (10, "x" * 100_000), (11, "x" * 100_000), (None, "abc"), (12, "é b"), (12, "alone"), (13, "ABC"),
]


def test_groups_and_kept_rows(spark):
    docs = spark.createDataFrame([(*r, 1, "z") for r in ROWS], "doc_id long, text string, length int, digest string")
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups["".join(c for c in text or "" if c not in " \t\n\x0b\f\r")].append((doc_id, text or ""))
    want = []
    for body, members in groups.items():
        best = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0] or 0))
        for m in members:
            kept = (m[0], len(m[1])) == (best[0], len(best[1]))
            want.append((m[0], best[0], len(members), kept, hashlib.sha256(body.encode()).hexdigest()))
    got = [tuple(r) for r in exact_dedup.exact_duplicates(docs).drop("key").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)

    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [10, 12, 12, 13, 3, 7, 8]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.exact_duplicates(docs).count() == 0
    assert exact_dedup.drop_exact_duplicates(docs).count() == 0
