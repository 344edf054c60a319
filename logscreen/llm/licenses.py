"""Find licenses in documents: short notices and whole texts, also reworded or damaged ones.

Templates are cut into passages, and winnowing keeps some of each passage's runs
of words as fingerprints. An inverted index of them picks the passages and places
to compare. There, a banded alignment of words tells which words of the passage
are present. Passages found in order make up a whole license. Where licenses
share words, the one that explains most of them counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscreen.llm.hashing import ALPHANUMERIC, Words, hash_words, mix, row_slices
from logscreen.llm.workers import releasing

_GNU = (("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
        ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"),
        ("AGPL-3.0", "Affero General", "3"))
_GNU_HEADER = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
               "Public License as published by the Free Software Foundation, either version {} of the License, or "
               "(at your option) any later version.")
_CREATIVE_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-SA", "Attribution-Share Alike"),
                     ("BY-ND", "Attribution-NoDerivatives"), ("BY-ND", "Attribution-NoDerivs"),
                     ("BY-NC", "Attribution-NonCommercial"), ("BY-NC", "Attribution-Non-Commercial"),
                     ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs"))

#: Public license notices, by SPDX identifier. ``LicenseRef-BSD`` does not tell which BSD license is meant.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
                   "file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files (the \"Software\"), to deal in the Software without "
            "restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of "
                "the GNU General Public License as published by the Free Software Foundation, either "
                "version 3 of the License, or (at your option) any later version."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                     "International License."),
    ("LicenseRef-BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("LicenseRef-BSD", "Licensed under the BSD License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies."),
    *((f"MPL-{version}", notice.format(version)) for version in ("1.1", "2.0") for notice in (
        "Licensed under the Mozilla Public License, version {}.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. {}.")),
    *((name, f"Licensed under the GNU {kind} Public License, version {version}.") for name, kind, version in _GNU),
    *((name, _GNU_HEADER.format("library" if name[0] == "L" else "program", kind, version))
      for name, kind, version in _GNU if name != "GPL-3.0"),
    *((f"CC-{short}-{version}", notice) for short, kind in _CREATIVE_COMMONS for version in ("3.0", "4.0")
      for notice in (f"Licensed under CC {short} {version}.",
                     f"This work is licensed under a Creative Commons {kind} {version} "
                     f"{'International' if version == '4.0' else 'Unported'} License.")),
)

#: Words that name a license or version. A notice or title has all those of its template, in order.
NAMES = "apache mit bsd isc mozilla gnu cc attribution"
VERSIONS = "1 2 3 4 5 6 7 8 9"
#: Pairs of words that make it another license. A notice or title has those of its template and no others.
VARIANTS = ("gnu lesser", "gnu library", "gnu affero", "by sa", "by nd", "by nc", "nc sa", "nc nd",
            *(f"{a} {b}" for a in ("attribution", "noncommercial", "commercial")
              for b in ("sharealike", "share", "noderivatives", "noderivs", "no", "noncommercial", "non")))

#: Templates of more words are whole licenses: a title of ``TITLE_WORDS``, then passages of ``PASSAGE_WORDS``.
NOTICE_WORDS = 80
TITLE_WORDS = 12
PASSAGE_WORDS = 50
#: Words in a run and neighbouring runs of which winnowing keeps one, for notices and for whole licenses.
NOTICE_RUNS = (2, 2)
PASSAGE_RUNS = (4, 4)
#: Words searched at a time.
SEARCHED_WORDS = 1 << 15
BAND = 6
MIN_COVERAGE = 0.8
#: Share of a passage that counts towards a whole license.
MIN_PASSAGE = 0.5
MATCHES = "array<struct<license: string, coverage: double, start: long, end: long>>"
_MATCHES = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()),
                               ("start", pa.int64()), ("end", pa.int64())]))


def whole_licenses() -> tuple[tuple[str, str], ...]:
    """The full texts in ``license_texts``, by SPDX identifier."""
    found = (f for f in files("logscreen.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt"))
    return tuple(sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in found))


def _runs(hashes: np.ndarray, length: int) -> np.ndarray:
    sums = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for i in range(length):
        sums = sums * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(sums) + i]
    return mix(sums)


def winnow(runs: np.ndarray, width: int) -> np.ndarray:
    """Positions of the smallest hash among each ``width`` neighbouring ones."""
    width = min(width, len(runs))
    if not width:
        return np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(runs, width)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def _hashes(text: str) -> np.ndarray:
    return hash_words(pa.array([text], pa.large_string()), ALPHANUMERIC).hashes


class TemplateIndex:
    """The passages of all templates, and their fingerprints in sorted order."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        self.sizes, self.passages, needed = [], [], []
        self.variants = np.concatenate([_runs(_hashes(pair), 2) for pair in VARIANTS])
        self.naming = _hashes(f"{NAMES} {VERSIONS}")
        found: dict[tuple[int, int], list] = {NOTICE_RUNS: [], PASSAGE_RUNS: []}
        for template, (_, text) in enumerate(templates):
            words = _hashes(text)
            self.sizes.append(len(words))
            whole = len(words) > NOTICE_WORDS
            # The last passage takes a short rest with it.
            cuts = [0, *range(TITLE_WORDS, len(words) - PASSAGE_WORDS // 2, PASSAGE_WORDS)] if whole else [0]
            for part, (first, end) in enumerate(zip(cuts, [*cuts[1:], len(words)])):
                own, (length, width) = words[first:end], PASSAGE_RUNS if whole else NOTICE_RUNS
                runs = _runs(own, length)
                # Fewer than ten words with one wrong may leave no two neighbouring runs, so all count.
                kept = winnow(runs, width if whole or len(own) >= 10 else 1)
                # Each missing word of a notice spoils two runs at most.
                needed.append(max(len(kept) // 4 if whole else
                                  len(kept) - 2 * int(len(own) * (1 - MIN_COVERAGE) + 1e-9), 1))
                found[length, width] += [(runs[at], len(self.passages), at) for at in kept]
                self.passages.append((template, part, own))
        self.needed = np.array(needed)
        self.tables = [(length, *(np.array(column, kind) for column, kind in
                                  zip(zip(*sorted(rows)), (np.uint64, np.int64, np.int64))))
                       for (length, _), rows in found.items() if rows]

    def is_whole(self, template: int) -> bool:
        return self.sizes[template] > NOTICE_WORDS

    def candidates(self, words: Words) -> dict[int, set[tuple[int, int]]]:
        """For each row, the passages that share enough fingerprints with it, and where each would begin."""
        found: dict[int, set[tuple[int, int]]] = {}
        for length, hashes, passages, places in self.tables:
            for first in range(0, len(words.hashes), SEARCHED_WORDS):
                # Neighbouring parts overlap by a passage, so none is cut everywhere.
                first = max(first - NOTICE_WORDS - BAND, 0)
                own = _runs(words.hashes[first:first + SEARCHED_WORDS + 2 * (NOTICE_WORDS + BAND)], length)
                low = np.searchsorted(hashes, own)
                counts = np.searchsorted(hashes, own, "right") - low
                at = np.repeat(np.arange(len(own)), counts)
                entry = np.arange(len(at)) + np.repeat(low - np.cumsum(counts) + counts, counts)
                key = (passages[entry] << 40) + at - places[entry] + NOTICE_WORDS
                order = np.argsort(key, kind="stable")
                key = key[order]
                shared = np.searchsorted(key, key + BAND, "right") - np.searchsorted(key, key)
                enough = shared >= self.needed[key >> 40]
                rows = np.searchsorted(words.rows, at[order][enough] + first, "right") - 1
                begins = (key[enough] & (1 << 40) - 1) - NOTICE_WORDS + first - words.rows[rows]
                for row, passage, begin in {*zip(rows.tolist(), (key[enough] >> 40).tolist(), begins.tolist())}:
                    found.setdefault(row, set()).add((passage, begin))
        return found

    def same_license(self, own: np.ndarray, words: np.ndarray) -> bool:
        """Whether matched words name the license and version of a passage, and no variant of it."""
        rest = iter(words[np.isin(words, self.naming)].tolist())
        if not all(name in rest for name in own[np.isin(own, self.naming)].tolist()):
            return False
        ours, theirs = ({*np.intersect1d(_runs(x, 2), self.variants).tolist()} for x in (own, words))
        return ours == theirs


def align(template: np.ndarray, words: np.ndarray, place: int) -> list[int]:
    """The places of a template's words near ``place``, at most ``BAND`` words off.

    A match scores 2; a skipped or different word costs 1.
    """
    if place >= 0 and np.array_equal(words[place:place + len(template)], template):
        return list(range(place, place + len(template)))
    nothing = (0, 0, None)
    base = max(place - BAND, 0)
    near = words[base:max(place + len(template) + BAND, 0)].tolist()
    best, width = nothing, 2 * BAND + 1
    # For each offset in the band: (score, matches, (earlier matches, last match)).
    above = [nothing] * width
    for i, word in enumerate(template.tolist()):
        row = []
        for shift in range(width):
            at = place + i + shift - BAND - base
            score, matches, path = above[shift]
            if 0 <= at < len(near) and near[at] == word:
                cell = (score + 2, matches + 1, (path, at + base))
            else:
                cell = (score - 1, matches, path)
            for score, matches, path in (*above[shift + 1:shift + 2], *row[-1:]):
                if (score - 1, matches) > cell[:2]:
                    cell = (score - 1, matches, path)
            row.append(cell if cell[0] > 0 else nothing)
        above = row
        # Of equal matches, the one at the given place counts.
        top = max(row, key=lambda cell: cell[:2])
        top = row[BAND] if row[BAND][:2] == top[:2] else top
        best = top if top[:2] > best[:2] else best
    found, path = [], best[2]
    while path:
        path, at = path
        found.append(at)
    return found[::-1]


def _chains(parts: list[tuple[int, list[int]]], reach: int) -> list[list[int]]:
    """Join passages of one license that follow each other: the places of each chain's words.

    ``parts`` holds ``(number of the passage, places)``. Two neighbours in a chain
    are at most ``reach`` words apart. Longer chains choose first, and no passage
    serves two.
    """
    whole, taken = [], set()
    for number, places in sorted(parts, key=lambda part: (-len(part[1]), part[1][-1] - part[1][0], part)):
        # Of overlapping forms of one passage, the fullest and closest counts.
        if taken.isdisjoint((number, place) for place in places):
            taken.update((number, place) for place in places)
            whole.append((number, places))
    parts = sorted(whole, key=lambda part: (part[1][0], part[0]))
    latest: dict[int, int] = {}
    totals, before = [], []
    for number, places in parts:
        earlier = [(totals[i], i) for other, i in latest.items()
                   if other < number and parts[i][1][-1] <= places[0] + BAND and places[0] - parts[i][1][-1] <= reach]
        total, previous = max(earlier, default=(0, None))
        last = -1 if previous is None else parts[previous][1][-1]
        totals.append(total + sum(place > last for place in places))
        before.append(previous)
        known = latest.get(number)
        gap = 0 if known is None else places[0] - parts[known][1][-1]
        # Of equal chains, the later copy of a license goes on.
        if known is None or gap > reach or (totals[-1], gap > 0) > (totals[known], False):
            latest[number] = len(totals) - 1
    used, chains = set(), []
    for at in sorted(range(len(parts)), key=lambda i: -totals[i]):
        own = []
        while at is not None and at not in used:
            used.add(at)
            own.append(at)
            at = before[at]
        if own and parts[own[-1]][0] == 0:
            chains.append(sorted({place for i in own for place in parts[i][1]}))
    return chains


def _matches(words: Words, row: int, candidates: set[tuple[int, int]], index: TemplateIndex) -> list[dict]:
    """Licenses in one text, without those whose words belong to better matches."""
    own = words.hashes[words.rows[row]:words.rows[row + 1]]
    found, parts = [], {}
    for passage, begin in sorted(candidates):
        template, number, wanted = index.passages[passage]
        whole = index.is_whole(template)
        if number and template not in parts:
            continue  # Its title was not found.
        near = own[max(begin - BAND, 0):max(begin + len(wanted) + BAND, 0)]
        least = (MIN_PASSAGE if whole else MIN_COVERAGE) * len(wanted) - 1e-9
        if np.isin(wanted, near).sum() < least:
            continue
        places = align(wanted, own, begin)
        if len(places) < least or number == 0 and not index.same_license(wanted, own[places[0]:places[-1] + 1]):
            continue
        if whole:
            parts.setdefault(template, set()).add((number, tuple(places)))
        else:
            found.append((template, places))
    for template, those in parts.items():
        found += [(template, places) for places in _chains(list(those), index.sizes[template])
                  if len(places) >= MIN_COVERAGE * index.sizes[template] - 1e-9]
    kept, taken, of_license = [], set(), {}
    for template, places in sorted(found, key=lambda m: (index.sizes[m[0]] - 2 * len(m[1]), m[1][0], m[0])):
        same = of_license.setdefault(index.names[template], set())
        if same.isdisjoint(places) and len(taken.intersection(places)) < MIN_COVERAGE * len(places):
            taken.update(places)
            same.update(places)
            kept.append((places[0], places[-1], min(len(places) / index.sizes[template], 1.0), index.names[template]))
    base, first = words.offsets[row], words.rows[row]
    text = words.data[base:words.offsets[row + 1]]
    characters = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)]) if kept else text
    return [{"license": name, "coverage": coverage,
             "start": int(characters[words.starts[first + a] - base]),
             "end": int(characters[words.ends[first + b] - base])} for a, b, coverage, name in sorted(kept)]


@lru_cache(1)
def _index(templates: tuple[tuple[str, str], ...]) -> TemplateIndex:
    return TemplateIndex(templates)


def _scanned_rows(templates):
    def run(batches):
        index = _index(templates)
        for batch in batches:
            for first, count in row_slices(batch.column("text"), 1 << 22):
                part = batch.slice(first, count)
                words = hash_words(part.column("text"), ALPHANUMERIC)
                found = index.candidates(words)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([_matches(words, r, found[r], index) if r in found else []
                                                  for r in range(count)], _MATCHES)], ["id", "licenses"])
    return run


def scan_licenses(documents: DataFrame, templates: Sequence[tuple[str, str]] | None = None,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licenses in each whole text: ``(id, licenses)``.

    ``licenses`` lists, in text order, the license, the share of its template's
    words found (0.8 at least), and the characters ``[start, end)`` from the first to
    the last of them. A notice or title must name the license and its version.
    ``templates`` are ``(license, text)`` with three words or more, by default
    ``NOTICES`` and ``whole_licenses()``. Null and empty texts have no matches.
    Repeated rows each get a row. Other columns are ignored.
    """
    templates = (*NOTICES, *whole_licenses()) if templates is None else tuple(map(tuple, templates))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return (texts.mapInArrow(releasing(_scanned_rows(templates)), f"id {kind}, licenses {MATCHES}")
            .withColumnRenamed("id", id_column))
