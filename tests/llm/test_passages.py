"""Repeated passages against a plain count of all substrings."""

from __future__ import annotations

import random
from collections import Counter

from gridpulse.llm import passages, suffixes


def slow_removal(texts: list[bytes], length: int) -> list[bytes]:
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    left = []
    for t in texts:
        gone = {i + k for i in range(len(t) - length + 1) if counts[t[i : i + length]] > 1 for k in range(length)}
        left.append(bytes(b for i, b in enumerate(t) if i not in gone))
    return left


def test_interval_expansion_finds_all_repeats():
    rng = random.Random(1)
    for length in (3, 10, 20):
        for _ in range(60):
            texts = ["".join(rng.choice("abé\0"[: rng.randrange(2, 5)]) for _ in range(rng.randrange(60))).encode() for _ in range(5)]
            texts += [t[2:] for t in texts[:2]]
            counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
            want = [[i for i in range(len(t) - length + 1) if counts[t[i : i + length]] > 1] for t in texts]
            assert [f.tolist() for f in suffixes.repeated_starts(texts, length)] == want


def made_texts():
    """Made-up texts that share passages, repeat themselves or are copies."""
    rng = random.Random(9)
    prose = lambda n: "".join(rng.choice("abcdefghié ") for _ in range(n))
    passage = prose(700)
    texts = [prose(900), None, "", "short", "a" * 1500, "xy" * 350]
    texts += [prose(rng.randrange(300)) + passage[rng.randrange(200) :] + prose(rng.randrange(300)) for _ in range(25)]
    texts += [texts[0], texts[0][:450] + "!" + texts[0][450:], passage[:399]]
    return texts


def check(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, body string")
    want = slow_removal([(t or "").encode() for t in texts], 400)
    rows = passages.remove_repeated_passages(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == dict(enumerate(want))
    for r in rows:
        assert r.n_removed == sum(b - a for a, b in r.spans) == len((texts[r.doc_id] or "").encode()) - len(r.kept)


def test_removed_bytes(spark):
    check(spark, made_texts())


def test_crowded_grams_give_the_same_result(spark, monkeypatch):
    usual = passages.repeated_ranges
    monkeypatch.setattr(passages, "repeated_ranges", lambda t, n, g, block=1000, crowd=3: usual(t, n, g, 1000, 3))
    check(spark, made_texts())
    # Made-up stretches of one character, each length once.
    check(spark, [f"before {i} {'-' * (400 + 37 * i)} after {i}" for i in range(12)] + ["one " + "." * 400 + " alone"])


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "long text " * 60), (1, "long text " * 60), (2, "b")], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in passages.remove_repeated_passages(docs).collect()) == [(1, 600), (1, 600), (2, 0)]
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0
