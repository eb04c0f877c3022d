"""Repaired conversations against a search through all edits, one turn after the other."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from gridpulse.llm import conversations
from gridpulse.llm.conversations import conversation_digests, repair_conversations
from gridpulse.llm.edit_grammar import LETTERS, SharedPlans, finish, frequent_pairs

NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def faults(turns: list[tuple]) -> list[str | None]:
    seen, found = set(), []
    for _, role, text in turns:
        words = text.strip(" \t\n\x0b\f\r")
        found.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def slow_repair(turns: list[tuple]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, edits and remaining turns. Keeps every plan with up to two inserts before each turn."""

    def with_inserts(plans):
        every = list(plans)
        for _ in range(2):
            plans = [(cost + 3, edits + "I", [*left, (NEXT[last], "")], NEXT[last][0]) for cost, edits, left, last in plans]
            every += plans
        return every

    plans = [(0, "", [], "")]
    for (_, role, text), fault in zip(turns, faults(turns)):
        after = []
        for cost, edits, left, last in with_inserts(plans):
            after.append((cost + 4, edits + "D", left, last))
            if fault in ("blank", "duplicate"):
                continue
            cost += 3 * (fault == "truncated")
            after.append((cost + 3, edits + "R", [*left, (NEXT[last], text)], NEXT[last][0]))
            if role[:1] == NEXT[last][0] or (not last and role[:1] == "s"):
                after.append((cost, edits + "K", [*left, (role, text)], role[0]))
        plans = [min(p for p in after if p[3] == last) for last in {p[3] for p in after}]
    return min(p for p in with_inserts(plans) if p[3] in ("", "a"))[:3]


def made_conversations(rng: random.Random) -> dict[int, list[tuple]]:
    """Made-up chat turns with wrong roles, gaps, repeats and missing values."""
    texts = ["Hello there.", "What now?", "I do not", "", " \n", "Fine!  ", "ok.\x0b", None, "a "]
    roles = ["user", "assistant", "system", "tool", "", None]
    make = lambda n: [(rng.choice([*range(n), None]), rng.choices(roles, [9, 9, 3, 1, 1, 1])[0], rng.choice(texts) and f"{rng.randrange(9)} {rng.choice(texts)}") for _ in range(n)]
    return {i: make(rng.randrange(1, 9)) for i in range(120)} | {-1: make(150), 500: [(1, "user", "")]}


def in_order(turns: list[tuple]) -> list[tuple]:
    filled = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    return sorted(filled, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))


def test_repairs(spark, monkeypatch):
    made = made_conversations(random.Random(4))
    rows = spark.createDataFrame([(c, *t, "x", 1) for c, turns in made.items() for t in turns], "conv_id long, turn int, role string, text string, line string, place int")
    for block_turns in (4096, 7):
        monkeypatch.setattr(conversations, "BLOCK_TURNS", block_turns)
        repair = repair_conversations(rows.repartition(3))
        report = {r.conv_id: r for r in repair.report.collect()}
        digests = dict(conversation_digests(repair.turns).collect())
        assert report.keys() == made.keys()
        for conv_id, turns in made.items():
            turns, r = in_order(turns), report[conv_id]
            cost, edits, left = slow_repair(turns)
            assert (r.cost, r.audit) == (cost, edits)
            want = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in left).encode()).hexdigest()
            assert digests.get(conv_id) == (want if left else None)
            assert [r.blank, r.duplicate, r.truncated] == [faults(turns).count(f) for f in ("blank", "duplicate", "truncated")]
            initials = [role[:1] for _, role, _ in turns]
            assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            known = {t for t, _, _ in turns if t is not None}
            assert r.gaps == (max(known) - min(known) + 1 - len(known) if known else 0)


def test_missing_ids_and_empty_table(spark):
    rows = spark.createDataFrame([(None, 0, "user", "Hi."), (None, 1, "assistant", "Hi."), (7, 0, "user", "Hi.")], "conv_id long, turn int, role string, text string")
    repair = repair_conversations(rows)
    assert sorted((r.conv_id or 0, r.audit) for r in repair.report.collect()) == [(0, "KK"), (7, "KI")]
    assert sorted((r.conv_id or 0, r.role, r.text) for r in repair.turns.collect()) == [(0, "assistant", "Hi."), (0, "user", "Hi."), (7, "assistant", ""), (7, "user", "Hi.")]
    repair = repair_conversations(rows.limit(0))
    assert repair.report.count() == repair.turns.count() == conversation_digests(repair.turns).count() == 0


def test_rules_spell_out_their_sequences():
    rng = random.Random(8)
    sequences = ["".join(rng.choice(list(LETTERS)[: rng.randrange(1, 5)]) for _ in range(rng.randrange(40))) for _ in range(200)]
    sequences = list(dict.fromkeys(sequences))
    codes = [[list(LETTERS).index(c) for c in s] for s in sequences]
    rules, short = frequent_pairs([np.array(c, np.int64) for c in codes], len(LETTERS), 3)
    spell = lambda s: [s] if s < len(LETTERS) else [x for part in rules[s - len(LETTERS)] for x in spell(part)]
    assert [[x for s in part.tolist() for x in spell(s)] for part in short] == codes
    assert rules and sum(map(len, short)) < sum(map(len, codes)) / 2
    # The same plans come out of single letters and of shared rules.
    shared = SharedPlans(sequences)
    for s in sequences[:50]:
        one_by_one = None
        for c in s:
            one_by_one = SharedPlans([c]).after(c, one_by_one)
        a, b = finish(shared.after(s)), finish(one_by_one or SharedPlans([""]).after(""))
        assert (a[0], a[1].read()) == (b[0], b[1].read())
