"""Quality measurements against a plain count over words and lines."""

from __future__ import annotations

import random
import re
from collections import Counter

from gridpulse.llm import quality


def slow_measure(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def made_texts():
    """Made-up texts with repeats, symbols, odd blanks and missing values."""
    rng = random.Random(6)
    texts = [None, "", " \n\x0b", "a b c d e a b c d e", "x x x x x x x", "one\ntwo\none\n \n \nONE", "é|é <b> c</b> # $", "w " * 30_000]
    for _ in range(150):
        texts.append("".join(rng.choice("abab#") + rng.choice([" ", "\n", "  ", "\t"]) for _ in range(rng.randrange(60))))
    texts += [" ".join(f"word{rng.randrange(500)}" for _ in range(300)) for _ in range(5)]
    return texts


def test_measurements_bits_and_policies(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    rows = {r.doc_id: r for r in quality.quality_verdicts(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        n_words, *rest = slow_measure(text)
        r = rows[i]
        assert [r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words] == [n_words, *rest], text
        assert r.base_failed == (n_words < 10 or 100 * rest[3] > 20 * n_words)
        assert not (r.kept and r.base_failed)
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if r.kept}
    mask = quality.policy_mask(quality.POLICIES[2])
    for r in quality.ablations(quality.rule_ledger(docs)).collect():
        bit = quality.policy_mask((r.rule,))
        assert r.rejected == sum(bool(x.failed & bit) for x in rows.values())
        assert r.rejected_alone == sum(x.failed & mask == bit for x in rows.values())


def test_long_words_count_only_where_blanks_part_words(spark):
    # Made-up prose without blanks between words, and long runs of Latin letters.
    chinese = "\n".join(f"第{i}天早上我们沿着河边慢慢走到山下的小村子里去看望一位老朋友。" for i in range(12))
    latin = " ".join(f"{chr(97 + i)}" + "abcdefghijklmnopqrstuvwxyz" for i in range(12))
    docs = spark.createDataFrame([(1, chinese), (2, latin), (3, latin + " 山")], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in quality.quality_verdicts(docs).collect()} == {1: True, 2: False, 3: False}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality.quality_verdicts(docs).count() == 0
    assert quality.keep_good_documents(docs).count() == 0
