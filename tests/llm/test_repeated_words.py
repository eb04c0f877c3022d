"""Repeated word windows against a plain search through all windows."""

from __future__ import annotations

import random

import numpy as np

from gridpulse.llm import repeated_words
from gridpulse.llm.repeated_words import polynomial_hashes, remove_repeated_words, removal_intervals

BLANKS = " \t\n\x0b\f\r"


def slow_removal(texts: dict[int, str | None], window: int) -> dict[int, tuple[int, str]]:
    seen, left = set(), {}
    for doc_id in sorted(texts):
        words = "".join(" " if c in BLANKS else c for c in texts[doc_id] or "").split(" ")
        words = [w for w in words if w]
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        left[doc_id] = (len(words), " ".join(w for i, w in enumerate(words) if i not in gone))
    return left


def made_texts(rng: random.Random) -> dict[int, str | None]:
    """Made-up texts that share passages, repeat themselves or are copies."""
    prose = lambda n: rng.choice(BLANKS).join(rng.choice("a b c dé Dé ok \xa0 \x85 word 語".split(" ")) for _ in range(n))
    passage = prose(60)
    texts = [prose(70), None, "", " \n", "one", "ha " * 90, "x y " * 50, prose(19), prose(20), "word" * 30000]
    texts += [prose(rng.randrange(40)) + " " + passage[rng.randrange(60) :] + " " + prose(rng.randrange(40)) for _ in range(40)]
    texts += [texts[0], texts[0], passage, texts[0] + "\n" + passage]
    rng.shuffle(texts)
    return dict(zip(rng.sample(range(-50, 1000), len(texts)), texts))


def test_kept_words(spark, monkeypatch):
    for seed, slice_bytes in ((1, 4_000_000), (2, 300)):
        monkeypatch.setattr(repeated_words, "SLICE_BYTES", slice_bytes)
        texts = made_texts(random.Random(seed))
        docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, body string, version int")
        rows = remove_repeated_words(docs.repartition(5)).collect()
        assert {r.doc_id: (r.n_words, r.kept) for r in rows} == slow_removal(texts, 20)
        for r in rows:
            assert r.n_removed == sum(b - a for a, b in r.spans) == r.n_words - len(r.kept.split(" ") if r.kept else [])
            assert all(a[1] < b[0] for a, b in zip(r.spans, r.spans[1:]))


def test_repeated_rows_missing_ids_and_empty_table(spark):
    text = " ".join(map(str, range(25)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (3, "b"), (4, None)], "doc_id long, text string")
    count = lambda d: sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_words(d).collect())
    assert count(docs) == [(1, 0), (1, 0), (2, 25), (3, 0), (4, 0)]
    assert count(docs.union(spark.createDataFrame([(None, text)], docs.schema))) == [(0, 0), (1, 25), (1, 25), (2, 25), (3, 0), (4, 0)]
    assert count(docs.limit(0)) == []


def test_hashes_follow_the_words():
    words = np.random.default_rng(1).integers(0, 2**63, 60, np.uint64)
    for width in (1, 2, 7, 8, 20, 31, 60):
        hashes = polynomial_hashes(words, width)
        assert len(hashes) == 61 - width
        for i, h in enumerate(hashes.tolist()):
            value = 0
            for word in words[i : i + width].tolist():
                value = (value * repeated_words.BASE + word) % 2**64
            assert h == value


def test_intervals_merge():
    assert removal_intervals(np.array([9, 0, 1, 30]), np.array([1, 1, 2, 3]), 5) == [(0, 7), (9, 14), (30, 37)]
    assert removal_intervals(np.array([0, 5]), np.array([1, 1]), 5) == [(0, 10)]
