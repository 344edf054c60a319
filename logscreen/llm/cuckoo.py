"""Cuckoo filter: a compact set of hashes that supports deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_MOVES = 500


class CuckooFilter:
    """Sixteen-bit fingerprints in buckets of four, each in one of two places.

    ``contains`` never misses an inserted hash and is wrong for about one other
    hash in 8,000. Only delete what was inserted.
    """

    def __init__(self, capacity: int):
        buckets = 1 << max(1, int(capacity / SLOTS / 0.85)).bit_length()
        self.table = np.zeros((buckets, SLOTS), np.uint16)

    @classmethod
    def of(cls, hashes: np.ndarray) -> "CuckooFilter":
        """A filter of these distinct hashes, large enough to hold them all."""
        capacity = len(hashes)
        while True:
            made = cls(capacity)
            if all(made.insert(int(h)) for h in hashes):
                return made
            capacity = 2 * capacity + SLOTS

    @classmethod
    def load(cls, data: bytes) -> "CuckooFilter":
        made = cls.__new__(cls)
        made.table = np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy()
        return made

    def dump(self) -> bytes:
        return self.table.tobytes()

    def _places(self, hashes):
        """Fingerprint and both buckets of each hash."""
        prints = (hashes >> 48 & 0xFFFF) | 1
        first = hashes & (len(self.table) - 1)
        return prints, first, self._other(first, prints)

    def _other(self, bucket, prints):
        return bucket ^ (prints * 0x5BD1E995 & (len(self.table) - 1))

    def insert(self, value: int) -> bool:
        """Add a hash. False if the filter is too full; it must then be built anew."""
        mark, *places = self._places(value & 0x7FFFFFFFFFFFFFFF)
        for bucket in places:
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        bucket = places[0]
        for move in range(MAX_MOVES):
            slot = move % SLOTS
            mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
            bucket = self._other(bucket, mark)
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        return False

    def delete(self, value: int) -> bool:
        mark, *places = self._places(value & 0x7FFFFFFFFFFFFFFF)
        for bucket in places:
            found = np.flatnonzero(self.table[bucket] == mark)
            if len(found):
                self.table[bucket, found[0]] = 0
                return True
        return False

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        prints, first, second = self._places(hashes & 0x7FFFFFFFFFFFFFFF)
        prints = prints[:, None]
        return ((self.table[first] == prints) | (self.table[second] == prints)).any(axis=1)
