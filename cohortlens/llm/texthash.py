"""Vectorised word and window hashes over Arrow string columns.

The operators that compare texts work on 64-bit hashes of words, computed with
numpy straight from the UTF-8 buffers that Spark hands to Python. A word is a
maximal run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return. Work memory is bounded by ``PIECE`` bytes of text at a
time (or one word, if longer); only hashes, 8 bytes a word, are kept per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_AS_IS = np.arange(256, dtype=np.uint8)
LOWER = _AS_IS.copy()
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i < n."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, PIECE + 1), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def ranges_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, from one pass of prefix sums."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(values) + 1)[starts])


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its values; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), at


def pieces(data: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Pieces (first row, last row + 1, first byte, last byte + 1); texts beyond ``PIECE`` come in parts cut at white space."""
    row, rows = 0, len(at) - 1
    while row < rows:
        last = int(np.searchsorted(at, at[row] + PIECE, "right")) - 1
        if last > row:
            last = min(last, rows)
            yield row, last, int(at[row]), int(at[last])
            row = last
            continue
        lo, end = int(at[row]), int(at[row + 1])
        while lo < end:
            hi = min(lo + PIECE, end)
            while hi < end and not _SPACE[data[hi]]:
                hi += 1
            yield row, row + 1, lo, hi
            lo = hi
        row += 1


def word_spans(data: np.ndarray, edges: np.ndarray, apart: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that are not ``apart``; none runs over one of the ``edges``."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(apart[data], out=inside[:-1])
    first, last = inside[:-1].copy(), inside[:-1].copy()
    cut = np.zeros(len(data) + 1, bool)
    cut[edges] = True
    first[1:] &= ~inside[:-2] | cut[1:-1]
    last &= ~inside[1:] | cut[1:]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_hashes(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, last row + 1, word hashes, number of words per row) over a string column.

    ``lower`` turns A-Z into a-z first. All words of a row come in one step.
    """
    data, at = buffers(column)
    table = LOWER if lower else _AS_IS
    held: list[np.ndarray] = []
    held_row = -1
    for row, end_row, lo, hi in pieces(data, at):
        if held and row != held_row:
            words = np.concatenate(held)
            yield held_row, held_row + 1, words, np.array([len(words)])
            held = []
        part = data[lo:hi]
        edges = np.clip(at[row: end_row + 1], lo, hi) - lo
        starts, ends = word_spans(part, edges)
        hashes = ranges_hash(table[part].astype(np.uint64) + np.uint64(1), starts, ends)
        if end_row == row + 1 and at[end_row] - at[row] > PIECE:
            held, held_row = [*held, hashes], row
            continue
        yield row, end_row, hashes, np.diff(np.searchsorted(starts, edges))
    if held:
        words = np.concatenate(held)
        yield held_row, held_row + 1, words, np.array([len(words)])


def windows(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every window of ``size`` consecutive words of one row, and the position of its first word."""
    ends = np.repeat(np.cumsum(counts), counts)
    at = np.flatnonzero(ends - np.arange(len(words)) >= size)
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + words[at + k]
    return mix(out), at
