"""Importance resampling against a plain computation, and the numbering it ranks by."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from gridpulse.llm import resampling
from gridpulse.llm.ordering import numbered


def slow_features(text: str | None) -> tuple[int, list[int]]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def slow_resample(docs: dict[int, str | None], target: list[str | None]) -> dict[int, tuple]:
    features = {i: slow_features(t) for i, t in docs.items()}
    s, t = Counter(b for _, f in features.values() for b in f), Counter(b for text in target for b in slow_features(text)[1])
    all_s, all_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000))))
    scores = {}
    for i, (_, f) in features.items():
        chance = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        weight = sum(map(gain, f))
        scores[i] = (len(f), weight, weight + math.floor(-1000 * math.log(-math.log(chance))))
    long = sorted((i for i in docs if features[i][0] >= 20), key=lambda i: (-scores[i][2], i))
    ranks = {i: n for n, i in enumerate(long[: len(long) * 5 // 100], 1)}
    return {i: (*scores[i], ranks.get(i)) for i in docs}


def made_texts(rng: random.Random, n: int) -> list[str | None]:
    """Made-up texts of words in several scripts with odd characters between them."""
    words = ["the", "The", "ÉCOLE", "école", "x1", "語", "\x85", "wh at", "ABC"]
    marks = [" ", "  ", "\n", "-", "\0", "'", "`|~\x7f", ", "]
    return [None, "", " .", *("".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randrange(60))) for _ in range(n - 3))]


def test_scores_and_ranks(spark, monkeypatch):
    monkeypatch.setattr(resampling, "PIECE_BYTES", 50)
    rng = random.Random(3)
    texts = dict(zip(rng.sample(range(-100, 1000), 200), made_texts(rng, 200)))
    target = made_texts(rng, 9)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, key string")
    target_rows = spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int")
    rows = resampling.resample(docs, target_rows).collect()
    want = slow_resample(texts, target)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in rows} == want
    drawn = resampling.draw_like_target(docs, target_rows)
    assert drawn.columns == docs.columns
    assert {r.doc_id for r in drawn.collect()} == {i for i, w in want.items() if w[-1]}


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a " * 30), (1, "a " * 30), (None, "b " * 30), (2, None)], "doc_id long, text string")
    target = docs.select("text")
    assert sorted((r.doc_id or 0, r["rank"]) for r in resampling.resample(docs, target, percent=100).select("doc_id", F.coalesce("rank", F.lit(0)).alias("rank")).collect())[-1] == (2, 0)
    assert resampling.resample(docs.limit(0), target).count() == 0
    assert resampling.resample(docs, target.limit(0)).where("rank is not null").count() == 0


def test_long_texts_keep_their_words():
    splitter = resampling.word_splitter()
    text = ("Wörter, " * 40000 + "x" * 200000 + " end").encode()
    words, features = resampling.feature_buckets(splitter, text, 3, 10000)
    assert words == 40002 and len(features) == 3 * words - 3


def test_numbers_have_no_gaps(spark):
    rows = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 1000).alias("v"), "id")
    found = [(r.v, r.id) for r in numbered(rows, F.desc("v"), "id").orderBy("place").collect()]
    assert found == sorted(((i * 7919 % 1000, i) for i in range(5000)), key=lambda r: (-r[0], r[1]))
    places = [r.place for r in numbered(rows, F.desc("v")).collect()]
    assert sorted(places) == list(range(5000))
