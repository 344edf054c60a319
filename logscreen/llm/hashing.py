"""Hashes of the words of whole Arrow text columns, computed without Python strings.

A word is a longest run of word bytes. Which bytes those are is given by a
table of 256 random 64-bit numbers, zero for separators; upper-case ASCII
letters share the number of their lower-case form. A word's hash is a
polynomial over its bytes' numbers, taken from one running sum over the text,
so a word of any length costs the same few array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; longer texts are cut between words.
SEGMENT = 1 << 16

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes over all positions (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def byte_table(separators: bytes) -> np.ndarray:
    """Random numbers for the 256 byte values: zero for ``separators``, case folded for A-Z."""
    table = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=np.uint64)
    table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


#: Words between ASCII white space.
SPACED = byte_table(b" \t\n\v\f\r")
#: Words of ASCII letters, digits and every non-ASCII character.
ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, SEGMENT + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


@dataclass
class Words:
    """Words of a column: byte ``starts`` and ``ends`` in ``data``, ``hashes``, and rows.

    Row ``i`` owns the words ``rows[i]`` up to ``rows[i + 1]`` and the bytes
    ``offsets[i]`` up to ``offsets[i + 1]``. A null text has neither.
    """

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray
    data: np.ndarray


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each row begins; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _segments(data: np.ndarray, table: np.ndarray, offsets: np.ndarray):
    """Cut the bytes between words (or rows) into pieces of about ``SEGMENT``."""
    at = 0
    while at < len(data):
        end = min(at + SEGMENT, len(data))
        while end < len(data):
            gaps = np.flatnonzero(table[data[end:end + SEGMENT]] == 0)
            row = offsets[np.searchsorted(offsets, end)]
            ahead = end + (gaps[0] if len(gaps) else SEGMENT)
            end = int(min(ahead, row, len(data)))
            if len(gaps) or end == row:
                break
        yield at, end
        at = end


def hash_words(column: pa.Array | pa.ChunkedArray, table: np.ndarray) -> Words:
    """Find and hash every word of every text of a string column."""
    data, offsets = text_bytes(column)
    found = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)]
    for at, end in _segments(data, table, offsets):
        values = table[data[at:end]]
        inside = np.zeros(end - at + 2, bool)
        inside[1:-1] = values != 0
        edge = np.zeros(end - at + 1, bool)
        edge[offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end, "right")] - at] = True
        starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
        ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
        sums = np.zeros(end - at + 1, np.uint64)
        np.cumsum(values * _power(_BASE, end - at), out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * _power(_INVERSE, end - at + 1)[starts]
        found.append((starts + at, ends + at, mix(hashes)))
    starts, ends, hashes = (np.concatenate(x) for x in zip(*found))
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets), offsets, data)


def row_slices(column: pa.Array, max_bytes: int):
    """Cut a column's rows into ``(first, count)`` pieces of about ``max_bytes`` of text."""
    _, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end - first
        first = end
