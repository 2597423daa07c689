"""Byte-pair merges of many words at once.

A tokenizer joins the two neighbouring symbols of a word whose merge ranks
first, the leftmost on a tie, until no neighbours can be joined. Most words of a
large corpus are rare, so remembering known words is not enough. Here the words
lie side by side in one array, and each step makes one merge in every word.
"""

from __future__ import annotations

import heapq
from functools import cached_property

import numpy as np

NONE = np.int32(2**31 - 1)
ABSENT = np.uint16(2**16 - 1)
# Symbols held in one array; longer words than the last width are merged one by one.
CELLS = 1 << 17
WIDTHS = (2, 4, 5, 6, 7, 8, 9, 10, 11, 12, 14, 16, 20, 24, 32, 48, 64)

_SPREAD = np.uint32(0x9E3779B1)


def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (np.asarray(left, np.uint32) << np.uint32(16)) | np.asarray(right, np.uint32)


class Merges:
    """Which two symbols become which symbol, and in what order; symbols are below 65,535."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray, rank: np.ndarray):
        self.triples = left, right, merged, rank
        bits = max(4, (4 * len(left)).bit_length())
        self.shift, self.last = np.uint32(32 - bits), np.uint32((1 << bits) - 1)
        # Open addressing: a pair stands in the first free slot from its own slot on.
        self.keys = np.full(1 << bits, _key(ABSENT, ABSENT))
        self.merged = np.zeros(1 << bits, np.uint16)
        self.rank = np.full(1 << bits, NONE)
        keys = _key(left, right)
        waiting, slots = np.arange(len(left)), (keys * _SPREAD) >> self.shift
        while len(waiting):
            _, first = np.unique(slots[waiting], return_index=True)
            first = first[self.rank[slots[waiting[first]]] == NONE]
            placed = waiting[first]
            at = slots[placed]
            self.keys[at], self.merged[at], self.rank[at] = keys[placed], merged[placed], rank[placed]
            waiting = np.delete(waiting, first)
            slots[waiting] = (slots[waiting] + np.uint32(1)) & self.last

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each pair, and its rank; ``NONE`` for pairs that do not merge."""
        keys = _key(left, right)
        slots = (keys * _SPREAD) >> self.shift
        ranks = self.rank[slots]
        other = self.keys[slots] != keys
        ahead = np.nonzero(other & (ranks != NONE))
        ranks[other] = NONE
        while len(ahead[0]):
            at = slots[ahead] = (slots[ahead] + np.uint32(1)) & self.last
            found, same = self.rank[at], self.keys[at] == keys[ahead]
            ranks[tuple(x[same] for x in ahead)] = found[same]
            ahead = tuple(x[~same & (found != NONE)] for x in ahead)
        return slots, ranks

    def words(self, symbols: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Per word, its symbols after all merges, as little-endian 32-bit numbers.

        ``symbols`` holds the words' symbols one after the other.
        """
        out = [b""] * len(lengths)
        symbols = np.asarray(symbols, np.uint16)
        starts = np.cumsum(lengths) - lengths
        shortest = 1
        for width in WIDTHS:
            found = np.flatnonzero((lengths >= shortest) & (lengths <= width))
            shortest = width + 1
            places = np.arange(width)[:, None]
            for i in range(0, len(found), CELLS // width):
                part = found[i : i + CELLS // width]
                inside = places < lengths[part]
                columns = np.where(inside, symbols[np.where(inside, starts[part] + places, 0)], ABSENT)
                self._merge_columns(columns)
                rows = columns.T
                left = rows != ABSENT
                ends = 4 * np.cumsum(left.sum(axis=1))
                flat, a = rows[left].astype("<u4").tobytes(), 0
                for word, b in zip(part.tolist(), ends.tolist()):
                    out[word] = flat[a:b]
                    a = b
        for word in np.flatnonzero(lengths > WIDTHS[-1]).tolist():
            out[word] = self._merge_one(symbols[starts[word] : starts[word] + lengths[word]])
        return out

    def _merge_columns(self, columns: np.ndarray) -> None:
        """Make all merges in every column, which holds a word; what is left stands at its start."""
        now, live = columns.copy(), np.arange(columns.shape[1])
        rank = self.find(now[:-1], now[1:])[1]
        places = np.arange(len(columns) - 1, dtype=np.int16)[:, None]
        while True:
            at = rank.argmin(axis=0)
            each = np.flatnonzero(rank.min(axis=0) != NONE)
            if 4 * len(each) < 3 * len(live):
                # Most of what is left to do concerns few words: put the others away.
                columns[:, live] = now
                now, live, rank, at = now[:, each], live[each], rank[:, each], at[each]
                each = np.arange(len(live))
            if not len(live):
                return
            low = at[each]
            now[low, each] = self.merged[self.find(now[low, each], now[low + 1, each])[0]]
            at = np.full(len(live), len(columns), np.int16)
            at[each] = low
            behind = places > at
            now[:-1] = np.where(behind, now[1:], now[:-1])
            now[-1, each] = ABSENT
            rank[:-1] = np.where(behind[:-1], rank[1:], rank[:-1])
            rank[-1, each] = NONE
            for place in (np.maximum(low - 1, 0), np.minimum(low, len(places) - 1)):
                rank[place, each] = self.find(now[place, each], now[place + 1, each])[1]

    @cached_property
    def _pairs(self) -> dict:
        left, right, merged, rank = (x.tolist() for x in self.triples)
        return dict(zip(zip(left, right), zip(rank, merged)))

    def _merge_one(self, symbols: np.ndarray) -> bytes:
        """All merges in one long word, through a queue of possible merges."""
        now, n = symbols.tolist(), len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = []

        def offer(i: int) -> None:
            if 0 <= i and after[i] < n:
                pair = now[i], now[after[i]]
                if pair in self._pairs:
                    rank, merged = self._pairs[pair]
                    heapq.heappush(queue, (rank, i, pair, merged))

        for i in range(n - 1):
            offer(i)
        while queue:
            _, i, pair, merged = heapq.heappop(queue)
            j = after[i]
            if j >= n or (now[i], now[j]) != pair:
                continue
            now[i], now[j], after[i] = merged, None, after[j]
            if after[i] < n:
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return np.array([x for x in now if x is not None], "<u4").tobytes()
