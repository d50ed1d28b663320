"""Vectorised hashes of bytes, words and runs of them.

All hashes are 64-bit polynomials over random symbol values, so equal content gives equal values
at any place, in any row and on any machine.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.Generator(np.random.PCG64(20260110)).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2)
_BYTES += np.uint64(1)
_WORD_PIECE = 1 << 21

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Word separators: space and the ASCII controls from tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """base^i and base^-i for i below ``size``, modulo 2^64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def _size(n: int) -> int:
    return 1 << max(10, int(n).bit_length())


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit over all others, for hashes that are compared by size."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def ranges(symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash of symbols[start:stop] for each pair."""
    power, back = _powers(_size(len(symbols)))
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * power[:len(symbols)], out=sums[1:])
    return (sums[stops] - sums[starts]) * back[starts]


def windows(symbols: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive symbols."""
    if len(symbols) < n:
        return np.empty(0, np.uint64)
    if n == 1:
        return symbols
    half = n // 2
    part = windows(symbols, half)
    out = part[:len(part) - half] * np.uint64(pow(_BASE, half, 1 << 64)) + part[half:]
    return out[:-1] * np.uint64(_BASE) + symbols[n - 1:] if n % 2 else out


def byte_symbols(data: np.ndarray) -> np.ndarray:
    return _BYTES[data]


def words(data: np.ndarray, ends: np.ndarray, separators: np.ndarray,
          lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of each row: their hashes, first and past-last bytes, and each row's range of words.

    ``separators`` marks the bytes between words.
    """
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = ends[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # a very long row is hashed in pieces
        to = max(at + 1, int(np.searchsorted(stops, starts[at] + _WORD_PIECE, "right")))
        piece = data[starts[at]:stops[to - 1]]
        hashes[at:to] = ranges(_BYTES[LOWER[piece] if lower else piece], starts[at:to] - starts[at],
                               stops[at:to] - starts[at])
        at = to
    return mixed(hashes), starts, stops, np.searchsorted(starts, ends)
