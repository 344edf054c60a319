"""Suffix sorting with a difference cover, for strings that fit one array.

Suffixes at positions 1 and 2 of every three are sampled. They are named by
their first three symbols, the names are sorted by the same method, and the
remaining suffixes are merged in by one or two symbols and the rank of the sampled
suffix that follows.
"""

from __future__ import annotations

import numpy as np

#: Bits of a symbol or rank; three of them share a 64-bit key.
BITS = 21
MAX_SYMBOLS = (1 << BITS) - 8


def _below(keys: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each key, how many others are smaller."""
    order = np.argsort(keys)
    found = np.empty(len(keys), np.int64)
    found[order] = np.searchsorted(np.sort(others), keys[order])
    return found


def suffix_ranks(symbols: np.ndarray, reach: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """Ranks that put suffixes in the order of their first ``reach`` symbols.

    Suffixes that agree so far get neighbouring or equal ranks. Symbols are 1 to
    ``MAX_SYMBOLS``, and so is their number. ``wanted`` lists the positions to
    rank among each other, by default all.
    """
    n = len(symbols)
    wanted = np.arange(n) if wanted is None else wanted
    if reach <= 1:
        return symbols[wanted]
    s = np.concatenate([symbols, np.zeros(4, np.int64)]).astype(np.int64)
    first, second = np.arange(1, n + 1, 3), np.arange(2, n + 2, 3)
    sample = np.concatenate([first, second])
    _, names = np.unique((s[sample] << 2 * BITS) | (s[sample + 1] << BITS) | s[sample + 2], return_inverse=True)
    names = np.concatenate([names[:len(first)] + 1, [0], names[len(first):] + 1])
    ranks = np.zeros(n + 4, np.int64)
    ranks[sample] = np.delete(suffix_ranks(names, -(-reach // 3)), len(first)) + 1

    place = wanted % 3
    at = [wanted[place == i] for i in range(3)]
    pairs = [(s[at[i]] << BITS) | ranks[at[i] + 1] for i in (0, 1)]
    triples = {i: (s[at[i]] << 2 * BITS) | (s[at[i] + 1] << BITS) | ranks[at[i] + 2] for i in (0, 2)}
    sampled = np.concatenate([ranks[at[1]], ranks[at[2]]])
    result = np.empty(len(wanted), np.int64)
    result[place == 0] = _below(pairs[0], pairs[0]) + _below(pairs[0], pairs[1]) + _below(triples[0], triples[2])
    result[place == 1] = _below(ranks[at[1]], sampled) + _below(pairs[1], pairs[0])
    result[place == 2] = _below(ranks[at[2]], sampled) + _below(triples[2], triples[0])
    return result


def repeated_strings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings of ``length`` bytes at ``starts`` equal one at another start."""
    order = np.argsort(suffix_ranks(data.astype(np.int64) + 1, length, starts), kind="stable")
    words = np.ndarray(len(data) - 7, np.uint64, np.ascontiguousarray(data), strides=(1,))
    same = np.arange(len(order) - 1)
    for at in sorted({*range(0, length - 7, 8), length - 8}):
        left, right = starts[order[same]] + at, starts[order[same + 1]] + at
        same = same[words[left] == words[right]]
    found = np.zeros(len(starts), bool)
    found[order[same]] = found[order[same + 1]] = True
    return found
