"""A full-text index of a sequence of symbols: find and locate phrases by backward search."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


class _Bits:
    """A bit vector with constant-time counts of the ones before a position."""

    def __init__(self, bits: np.ndarray):
        words = np.zeros(len(bits) // 64 + 1, np.uint64)
        packed = np.packbits(bits, bitorder="little")
        words.view(np.uint8)[:len(packed)] = packed
        self.words = words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


class WaveletTree:
    """Ranks of symbols in a sequence, one bit vector for each bit of a symbol."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for shift in range(max(1, int(largest).bit_length()) - 1, -1, -1):
            bits = (symbols >> shift & 1).astype(bool)
            self.levels.append((shift, _Bits(bits), len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self.starts = self._descend(np.arange(largest + 1), np.zeros(largest + 1, np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where(symbols >> shift & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        return self._descend(symbols, at) - self.starts[symbols]

    def symbol_and_rank(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each position and how often it occurs before."""
        symbols = np.zeros(len(at), np.int64)
        for shift, bits, zeros in self.levels:
            set_here, ones = bits[at], bits.ones(at)
            symbols |= set_here.astype(np.int64) << shift
            at = np.where(set_here, zeros + ones, at - ones)
        return symbols, at - self.starts[symbols]


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling.

    Each 0 is a separator smaller than every symbol and, among separators,
    ordered by position. So comparisons end at the next separator.
    """
    gaps = symbols == 0
    rank = np.where(gaps, np.cumsum(gaps), symbols + np.int64(gaps.sum()))
    width, n = 1, len(symbols)
    while True:
        key = rank * np.int64(n + int(rank.max()) + 2)
        key[:n - width] += rank[width:]
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        width *= 2
        if rank[order[-1]] == n or width >= n:
            return order


class FMIndex:
    """Index of a sequence whose phrases are separated by 0; it must end with a 0."""

    def __init__(self, symbols: np.ndarray, largest: int):
        order = suffix_order(symbols)
        self.tree = WaveletTree(symbols[order - 1], largest)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=largest + 1))])
        # Positions are sampled from the start of each phrase, so walks never cross a separator.
        places = np.arange(len(symbols))
        begins = np.maximum.accumulate(np.where(symbols == 0, places + 1, 0))
        begins = np.concatenate([[0], begins[:-1]])
        sampled = (places - begins)[order] % SAMPLE_EVERY == 0
        self.sampled, self.samples = _Bits(sampled), order[sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index rows ``[low, high)`` of the suffixes that start with each row of ``phrases``."""
        last = phrases[:, -1]
        low, high = self.first[last], self.first[last + 1]
        for column in phrases[:, -2::-1].T:
            low = self.first[column] + self.tree.rank(column, low)
            high = self.first[column] + self.tree.rank(column, high)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Sequence positions of index rows, walking back to the nearest sampled position."""
        found, left, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(left):
            done = self.sampled[rows]
            found[left[done]] = self.samples[self.sampled.ones(rows[done])] + steps
            left, rows = left[~done], rows[~done]
            symbols, rank = self.tree.symbol_and_rank(rows)
            rows, steps = self.first[symbols] + rank, steps + 1
        return found


def ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All integers of the ranges ``[low, high)``, and the range each came from."""
    sizes = np.maximum(high - low, 0)
    owner = np.repeat(np.arange(len(low)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[owner], owner
