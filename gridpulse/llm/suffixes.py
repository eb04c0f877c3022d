"""Repeated substrings of a block of texts through its Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


def suffix_order(codes: np.ndarray, length: int) -> np.ndarray:
    """Suffixes sorted by at least their first ``length`` codes (1 to 255; 0 separates texts)."""
    n = len(codes)
    padded = np.concatenate([codes, np.zeros(8, np.uint8)])
    keys = np.lib.stride_tricks.sliding_window_view(padded, 8)[:n].copy().view(">u8").ravel().astype(np.uint64)
    known = 8
    while True:
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        rank = np.zeros(n, np.uint64)
        rank[order[1:]] = np.cumsum(ranked[1:] != ranked[:-1])
        if known >= length or int(rank[order[-1]]) == n - 1:
            return order
        keys = (rank + np.uint64(1)) << np.uint64(32)
        keys[: max(0, n - known)] |= rank[known:] + np.uint64(1)
        known *= 2


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Where substrings of ``length`` bytes start in each text that also start elsewhere.

    Sorted suffixes with a common prefix form an interval. Backward extension on
    the transform leads from the interval of a string to those of the strings
    one character longer. Breadth first, intervals of ``n + 1`` characters end
    exactly where neighbours share ``n`` characters, so these ends appear in
    order of the common prefix. The search stops at ``length``: where no end has
    appeared by then, neighbours share at least as much.
    """
    joined = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1) - 1
    code = np.zeros(256, np.uint8)
    used = np.unique(np.concatenate([[0], joined]))  # UTF-8 leaves some byte values unused
    code[used] = np.arange(1, len(used) + 1)
    codes = code[joined]
    codes[ends] = 0
    n = len(codes)

    order = suffix_order(codes, length + 1)
    before = codes[order - 1]
    by_char = np.argsort(before, kind="stable")
    step = np.empty(n, np.int64)
    step[by_char] = np.arange(n)  # from a suffix to the one that starts a character earlier
    same = before[by_char[1:]] == before[by_char[:-1]]
    following, previous = np.full(n, n), np.full(n, -1)
    following[by_char[:-1][same]] = by_char[1:][same]
    previous[by_char[1:][same]] = by_char[:-1][same]

    ended = np.zeros(n + 1, bool)
    ended[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        count = high - low
        places = np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)
        real = before[places] > 0
        first = np.sort(step[places[real & (previous[places] < np.repeat(low, count))]])
        last = np.sort(step[places[real & (following[places] >= np.repeat(high, count))]]) + 1
        new = ~ended[last]
        low, high = first[new], last[new]
        if not len(low):
            break
        ended[high] = True

    text_of = np.repeat(np.arange(len(texts)), sizes + 1)
    whole = (ends[text_of] - np.arange(n) >= length)[order]
    alike = ~ended[1:n] & whole[1:] & whole[:-1]
    found = np.zeros(n, bool)
    found[order[1:][alike]] = True
    found[order[:-1][alike]] = True
    starts = ends - sizes
    return [np.flatnonzero(found[a:b]) for a, b in zip(starts, ends)]
