"""Wavelet matrix: a sequence of numbers as bit planes that can be searched without unpacking them.

The first plane holds the top bit of every number. Numbers with a 0 there come
first in the next plane, those with a 1 after them, both in their old order, and so
on down to the lowest bit. A count of the ones before every 512 bits leads from a
position in one plane to its position in the next.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK = 512


class Plane(NamedTuple):
    """One bit of every number: how many are 0, the bits in 64-bit words, and the ones before each block."""

    zeros: int
    bits: bytes
    ranks: bytes


def planes_of(values: np.ndarray, width: int) -> list[Plane]:
    """The planes of ``values``, all below ``2 ** width``."""
    out = []
    now = values.astype(np.uint16 if width <= 16 else np.uint32)
    for k in range(width - 1, -1, -1):
        ones = (now >> now.dtype.type(k)) & now.dtype.type(1) != 0
        packed = np.packbits(np.pad(ones, (0, -len(ones) % BLOCK)), bitorder="little")
        counts = np.bitwise_count(packed.view(np.uint64)).reshape(-1, BLOCK // 64).sum(axis=1, dtype=np.uint32)
        low = now.compress(~ones)
        out.append(Plane(len(low), packed.tobytes(), (np.cumsum(counts, dtype=np.uint32) - counts).astype(np.uint32).tobytes()))
        now = np.concatenate([low, now.compress(ones)])
    return out


class WaveletMatrix:
    """Access, count and search in the planes of ``n`` numbers."""

    def __init__(self, n: int, planes: list[Plane]):
        self.n = n
        self.zeros = [p[0] for p in planes]
        self.bits = [np.frombuffer(p[1], np.uint64) for p in planes]
        self.ranks = [np.frombuffer(p[2], np.uint32) for p in planes]

    def _ones(self, k: int, at: np.ndarray) -> np.ndarray:
        """How many ones plane ``k`` has before each position."""
        if not self.n:
            return np.zeros(len(at), np.int64)
        block = np.minimum(at // BLOCK, len(self.ranks[k]) - 1)
        out = self.ranks[k][block].astype(np.int64)
        for word in range(BLOCK // 64):
            left = np.clip(at - block * BLOCK - 64 * word, 0, 64)
            mask = np.where(left == 64, ~np.uint64(0), (np.uint64(1) << np.minimum(left, 63).astype(np.uint64)) - np.uint64(1))
            out += np.bitwise_count(self.bits[k][block * (BLOCK // 64) + word] & mask)
        return out

    def access(self, at: np.ndarray) -> np.ndarray:
        """The numbers at the positions ``at``."""
        at, out = np.asarray(at, np.int64), np.zeros(len(at), np.int64)
        for k, zeros in enumerate(self.zeros):
            one = (self.bits[k][at // 64] >> (at % 64).astype(np.uint64)) & np.uint64(1) != 0
            before = self._ones(k, at)
            at = np.where(one, zeros + before, at - before)
            out = 2 * out + one
        return out

    def _span(self, value: int, first: int, last: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` in ``first:last`` lie below the lowest plane."""
        if value >> len(self.zeros):
            return 0, 0
        at = np.array([first, last], np.int64)
        for k, zeros in enumerate(self.zeros):
            ones = self._ones(k, at)
            at = zeros + ones if value >> (len(self.zeros) - 1 - k) & 1 else at - ones
        return int(at[0]), int(at[1])

    def count(self, value: int, first: int = 0, last: int | None = None) -> int:
        """How often ``value`` occurs in ``first:last``."""
        lo, hi = self._span(value, first, self.n if last is None else last)
        return hi - lo

    def find(self, value: int, first: int = 0, last: int | None = None) -> np.ndarray:
        """Ascending positions of ``value`` in ``first:last``."""
        at = np.arange(*self._span(value, first, self.n if last is None else last))
        for k in range(len(self.zeros) - 1, -1, -1):
            one = value >> (len(self.zeros) - 1 - k) & 1
            nth = at - self.zeros[k] if one else at
            low, high = np.zeros(len(at), np.int64), np.full(len(at), max(self.n - 1, 0))
            while np.any(low < high):  # the last position with at most ``nth`` such bits before it
                mid = (low + high + 1) // 2
                ones = self._ones(k, mid)
                fits = (ones if one else mid - ones) <= nth
                low, high = np.where(fits, mid, low), np.where(fits, high, mid - 1)
            at = low
        return at

    def all(self) -> np.ndarray:
        """Every number in order, by undoing the planes from the lowest one up."""
        kind = np.uint16 if len(self.zeros) <= 16 else np.uint32
        now = np.zeros(self.n, kind)
        for k in range(len(self.zeros) - 1, -1, -1):
            one = np.unpackbits(self.bits[k].view(np.uint8), bitorder="little", count=self.n).view(bool)
            above = np.empty(self.n, kind)
            above[np.flatnonzero(~one)] = now[: self.zeros[k]]
            above[np.flatnonzero(one)] = now[self.zeros[k]:] | kind(1 << (len(self.zeros) - 1 - k))
            now = above
        return now.astype(np.uint32)
