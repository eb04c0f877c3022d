"""Elias-Fano coding of ascending integers with random access.

Each of ``n`` values below ``u`` is split: its low ``log2(u / n)`` bits are
stored as they are, its high bits in unary in one bit array, about
``2 + log2(u / n)`` bits a value in all. The position of every 512th set bit is
kept too, so that ``select`` finds any values by scanning a short stretch.
"""

from __future__ import annotations

import struct

import numpy as np

HEADER = "<QQBQ"
SAMPLE = 512


def encode(values: np.ndarray) -> bytes:
    """The coded form of an ascending uint64 array, repeats allowed."""
    n = len(values)
    if not n:
        return struct.pack(HEADER, 0, 0, 0, 0)
    first = int(values[0])
    rest = values - values[0]
    width = max(0, (int(rest[-1]) // n).bit_length() - 1)
    high = (rest >> np.uint64(width)).astype(np.int64) + np.arange(n)
    unary = np.zeros(int(high[-1]) + 1, dtype=bool)
    unary[high] = True
    low = np.unpackbits(rest.astype(">u8").view(np.uint8).reshape(n, 8), axis=1)[:, 64 - width :]
    samples = high[::SAMPLE].astype("<u8")
    return struct.pack(HEADER, n, first, width, len(unary)) + samples.tobytes() + np.packbits(unary).tobytes() + np.packbits(low).tobytes()


class Sequence:
    """Reads one coded sequence that starts at ``at`` in ``data``."""

    def __init__(self, data: bytes, at: int = 0):
        self.n, self.first, self.width, bits = struct.unpack_from(HEADER, data, at)
        at += struct.calcsize(HEADER)
        n_samples = -(-self.n // SAMPLE)
        self.samples = np.frombuffer(data, "<u8", n_samples, at)
        at += 8 * n_samples
        self.unary = np.frombuffer(data, np.uint8, (bits + 7) // 8, at)
        at += len(self.unary)
        self.low = np.frombuffer(data, np.uint8, (self.n * self.width + 7) // 8, at)
        self.end = at + len(self.low)

    def select(self, first: int, last: int) -> np.ndarray:
        """The values from the ``first`` up to the ``last``, end excluded, as uint64, without decoding the others."""
        if first >= last:
            return np.zeros(0, np.uint64)
        start, after = int(self.samples[first // SAMPLE]), -(-last // SAMPLE)
        end = int(self.samples[after]) if after < len(self.samples) else 8 * len(self.unary)
        ones = np.flatnonzero(np.unpackbits(self.unary[start // 8 : end // 8 + 1])[start % 8 :])[first % SAMPLE :][: last - first]
        high = ones + start - np.arange(first, last)
        bit, wide = first * self.width, np.zeros((last - first, 64), dtype=np.uint8)
        bits = np.unpackbits(self.low[bit // 8 : (last * self.width + 7) // 8])[bit % 8 :][: (last - first) * self.width]
        wide[:, 64 - self.width :] = bits.reshape(last - first, self.width)
        low = np.packbits(wide, axis=1).view(">u8").reshape(last - first).astype(np.uint64)
        return np.uint64(self.first) + (high.astype(np.uint64) << np.uint64(self.width)) + low

    def __getitem__(self, i: int) -> int:
        return int(self.select(i, i + 1)[0])
