"""Counting quotient filters over 64-bit fingerprints.

A fingerprint splits into a quotient (its high bits) and a remainder. The
filter keeps, in fingerprint order, one slot per distinct fingerprint: the
remainder in as few whole bytes as it needs. Three bit arrays describe the
slots: ``occupied`` marks the quotients that have any, ``run_ends`` the last slot
of each quotient's run, ``repeated`` the fingerprints counted more than once,
whose counts follow in order. As the slots are sorted, filters merge like sorted
lists, and nothing is lost.
"""

from __future__ import annotations

import struct

import numpy as np

HEADER = "<BQ"


def _bits(values: np.ndarray) -> bytes:
    return np.packbits(values).tobytes()


def pack(fingerprints: np.ndarray, counts: np.ndarray) -> bytes:
    """A filter of sorted, distinct fingerprints (uint64) with their counts."""
    n = len(fingerprints)
    bits = max(3, int(n).bit_length())
    quotients = fingerprints >> np.uint64(64 - bits)
    remainders = fingerprints & np.uint64((1 << (64 - bits)) - 1)
    width = -(-(64 - bits) // 8)
    occupied = np.zeros(1 << bits, dtype=bool)
    occupied[quotients] = True
    run_ends = np.ones(n, dtype=bool)
    run_ends[:-1] = quotients[1:] != quotients[:-1]
    repeated = counts > 1
    packed = remainders.astype("<u8").view(np.uint8).reshape(n, 8)[:, :width]
    return b"".join([struct.pack(HEADER, bits, n), _bits(occupied), _bits(run_ends), _bits(repeated), packed.tobytes(), counts[repeated].astype("<u8").tobytes()])


def unpack(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints of a filter and their counts."""
    bits, n = struct.unpack_from(HEADER, data)
    at, width = struct.calcsize(HEADER), -(-(64 - bits) // 8)

    def take(kind: type | str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, count, at)
        at += found.nbytes
        return found

    occupied = np.unpackbits(take(np.uint8, (1 << bits) // 8))
    run_ends, repeated = (np.unpackbits(take(np.uint8, (n + 7) // 8))[:n] for _ in range(2))
    remainders = np.zeros((n, 8), np.uint8)
    remainders[:, :width] = take(np.uint8, n * width).reshape(n, width)
    counts = np.ones(n, np.uint64)
    counts[repeated == 1] = take("<u8", int(repeated.sum()))
    # The k-th run belongs to the k-th occupied quotient.
    run = np.cumsum(run_ends) - run_ends
    quotients = np.flatnonzero(occupied).astype(np.uint64)[run]
    return (quotients << np.uint64(64 - bits)) | remainders.view("<u8").reshape(n), counts


def _merge_sorted(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two sorted lists of fingerprints as one; counts of equal ones are added."""
    size = len(a[0]) + len(b[0])
    place = np.searchsorted(a[0], b[0]) + np.arange(len(b[0]))
    of_a = np.ones(size, bool)
    of_a[place] = False
    values, counts = np.empty(size, np.uint64), np.empty(size, np.uint64)
    values[place], counts[place] = b
    values[of_a], counts[of_a] = a
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[:size])
    return values[first], np.add.reduceat(counts, first) if size else counts


def merge(filters: list[bytes]) -> bytes:
    """One filter with the summed counts of several, merged pairwise in the order of their slots."""
    parts = [unpack(f) for f in filters]
    while len(parts) > 1:
        parts = [_merge_sorted(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    return pack(*parts[0])


def build(fingerprints: np.ndarray) -> bytes:
    """A filter that counts each fingerprint of an unsorted uint64 array."""
    return pack(*np.unique(fingerprints, return_counts=True))
