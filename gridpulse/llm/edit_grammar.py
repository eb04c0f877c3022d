"""The cheapest edits that give a sequence of turns a well-formed order of roles.

A sequence has one letter for each turn (see :func:`letter`). Well-formed are
``user, assistant`` in turns, as often as wanted, after at most one ``system``.
For each letter, and each pair of states before and after it, a matrix holds the
cheapest edits; the matrix of a sequence is the min-plus product of its letters'.
Conversations repeat each other's pieces, so frequent pairs are first replaced by
rules (Re-Pair) and each rule's matrix is computed once for all of them.
"""

from __future__ import annotations

import numpy as np

ROLES, CONDITIONS = "sua?", ("sound", "truncated", "void")
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
#: What has been written so far: nothing, or a turn of this role last.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
#: The state after the next user or assistant turn.
NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}


def letter(role: str, condition: str) -> str:
    """The letter of a turn: the initial of its role, and whether it can stay as it is."""
    return chr(ord("A") + ROLES.index(role) * len(CONDITIONS) + CONDITIONS.index(condition))


LETTERS = {letter(r, c): (r, c) for r in ROLES for c in CONDITIONS}


class Rope:
    """A text put together from two others, read only when needed."""

    __slots__ = ("parts", "text")

    def __init__(self, *parts: Rope, text: str | None = None):
        self.parts, self.text = parts, text

    def read(self) -> str:
        if self.text is None:
            found, open_ = [], [self]
            while open_:
                rope = open_.pop()
                if rope.text is None:
                    open_ += reversed(rope.parts)
                else:
                    found.append(rope.text)
            self.parts, self.text = (), "".join(found)
        return self.text


#: An edit plan: its cost and its edits, one letter each.
Plan = tuple[int, Rope]


def cheaper(a: Plan | None, b: Plan) -> Plan:
    """The plan of lower cost; of equal ones, the one whose edits come first in the alphabet."""
    if a is None or b[0] < a[0]:
        return b
    return b if a[0] == b[0] and b[1].read() < a[1].read() else a


def turn_matrix(role: str, condition: str) -> list[list[Plan | None]]:
    """The cheapest plans for one turn: some inserts, then the turn's own edit.

    As no plan ends in an insert, no plan for some turns begins another one, and
    the first in the alphabet stays first whatever follows.
    """
    matrix: list[list[Plan | None]] = [[None] * 4 for _ in STATES]
    for before in STATES:
        state, inserts = before, 0
        while inserts < 3:
            edits = [("D", DELETE, state)]
            if condition != "void":
                extra = TRUNCATED if condition == "truncated" else 0
                edits.append(("R", REROLE + extra, NEXT[state]))
                if (role == "s" and state == EMPTY) or role == " sua"[NEXT[state]]:
                    edits.append(("K", KEEP + extra, SYSTEM if role == "s" else NEXT[state]))
            for edit, cost, after in edits:
                plan = INSERT * inserts + cost, Rope(text="I" * inserts + edit)
                matrix[before][after] = cheaper(matrix[before][after], plan)
            state, inserts = NEXT[state], inserts + 1
    return matrix


def advance(plans: list[Plan | None], matrix: list[list[Plan | None]]) -> list[Plan | None]:
    """The cheapest plan for each state after some more turns."""
    found: list[Plan | None] = [None] * 4
    for state, plan in enumerate(plans):
        if plan is not None:
            for after, more in enumerate(matrix[state]):
                if more is not None and (found[after] is None or plan[0] + more[0] <= found[after][0]):
                    found[after] = cheaper(found[after], (plan[0] + more[0], Rope(plan[1], more[1])))
    return found


def start() -> list[Plan | None]:
    """The plans before the first turn."""
    return [(0, Rope(text="")), None, None, None]


def finish(plans: list[Plan | None]) -> Plan:
    """The cheapest whole plan, with the inserts that end it on an assistant turn."""
    best = None
    for state, inserts in ((EMPTY, 0), (SYSTEM, 2), (USER, 1), (ASSISTANT, 0)):
        if plans[state] is not None:
            cost, edits = plans[state]
            best = cheaper(best, (cost + INSERT * inserts, Rope(edits, Rope(text="I" * inserts))))
    return best


def frequent_pairs(sequences: list[np.ndarray], symbols: int, least: int = 8) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """Re-Pair: replace the most frequent pair of neighbours by a new symbol, again and again.

    Ends when no pair occurs ``least`` times. Returns the rules, the first of
    which defines symbol number ``symbols``, and the shortened sequences.
    """
    text = np.concatenate([part for s in sequences for part in (s, [-1])]) if sequences else np.zeros(0, np.int64)
    rules: list[tuple[int, int]] = []
    while len(text) > 1:
        size = symbols + len(rules) + 1
        codes = np.where((text[:-1] >= 0) & (text[1:] >= 0), text[:-1] * size + text[1:], -1)
        found, counts = np.unique(codes[codes >= 0], return_counts=True)
        if not len(found) or counts.max() < least:
            break
        pair = int(found[counts.argmax()])
        at = np.flatnonzero(codes == pair)
        if pair // size == pair % size:  # of overlapping pairs of one symbol, every other counts
            run = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
        text[at] = size - 1
        text = np.delete(text, at + 1)
        rules.append((pair // size, pair % size))
    return rules, [s[:-1] for s in np.split(text, np.flatnonzero(text == -1) + 1)[:-1]]


class SharedPlans:
    """The matrices of many sequences, which share those of their common pieces."""

    def __init__(self, sequences: list[str]):
        codes = {c: n for n, c in enumerate(LETTERS)}
        self.matrices = [turn_matrix(*LETTERS[c]) for c in LETTERS]
        rules, short = frequent_pairs([np.array([codes[c] for c in s], np.int64) for s in sequences], len(LETTERS))
        for left, right in rules:
            self.matrices.append([advance(row, self.matrices[right]) for row in self.matrices[left]])
        self.short = dict(zip(sequences, short))
        self.fresh: dict[str, list[Plan | None]] = {}

    def after(self, sequence: str, plans: list[Plan | None] | None = None) -> list[Plan | None]:
        """The plans after a sequence, from the beginning or from earlier ``plans``."""
        if plans is None and sequence in self.fresh:
            return self.fresh[sequence]
        found = plans or start()
        for symbol in self.short[sequence].tolist():
            found = advance(found, self.matrices[symbol])
        if plans is None:
            self.fresh[sequence] = found
        return found
