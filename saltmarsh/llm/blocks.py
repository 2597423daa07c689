"""Content-defined blocks: the same passage is cut alike wherever it stands.

A window of ``window`` symbols is held by the smallest seed (``seed``
consecutive symbols, compared by hash) inside it, the first one on a tie.
Neighbouring windows held by the same seed form a block. Equal windows have
equal seeds at equal places, so only blocks of one seed can share a window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
# Window starts handled at once; bounds memory for very long texts.
CHUNK = 1 << 20
_PLACE = np.uint64(24)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class Prefixes:
    """Hashes of any stretch of a sequence of 64-bit symbols, from running sums."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        power = np.full(n, _BASE, np.uint64)
        inverse = np.full(n + 1, _INVERSE, np.uint64)
        power[:1] = inverse[:1] = 1
        self.inverse = np.cumprod(inverse)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(symbols * np.cumprod(power))))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    have = 1
    while 2 * have <= width:
        x = np.minimum(x[:-have], x[have:])
        have *= 2
    rest = width - have
    return np.minimum(x[: len(x) - rest], x[rest:]) if rest else x


def blocks(symbols: np.ndarray, window: int, seed: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays ``seed hash, block hash, first, last, held`` of a sequence's blocks, in order.

    A block's windows start at ``first`` to ``last``, and its hash covers all
    their symbols; ``held`` is where its seed starts.
    """
    for at in range(0, len(symbols) - window + 1, CHUNK):
        part = symbols[at : at + CHUNK + window - 1]
        sums = Prefixes(part)
        places = np.arange(len(part) - seed + 1)
        seeds = sums.hashes(places, places + seed)
        # The place in the low bits makes the first of equal seeds the smallest.
        low = _sliding_min((seeds >> _PLACE << _PLACE) | places.astype(np.uint64), window - seed + 1)
        holder = (low & np.uint64((1 << int(_PLACE)) - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], holder[1:] != holder[:-1])))
        last = np.append(first[1:], len(holder)) - 1
        yield seeds[holder[first]], sums.hashes(first, last + window), first + at, last + at, holder[first] + at
