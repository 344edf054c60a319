"""Benchmark passages against a plain search. All texts are made up for the tests."""

import random
import re

import numpy as np

from logscreen.llm.decontamination import benchmark_passages, remove_spans
from logscreen.llm.fm_index import FMIndex, ranges

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_search(text, items):
    low = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = WORD.findall(low)
    hit, found = set(), set()
    for item, item_text in items:
        own = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), item_text or ""))
        width = min(13, len(own))
        for i in range(len(own) - width + 1 if width else 0):
            for at in range(len(words) - width + 1):
                if words[at:at + width] == own[i:i + width]:
                    hit.update(range(at, at + width))
                    found.add(item)
    return len(words), len(hit), sorted(str(x) for x in found if x is not None)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(3)
    symbols = rng.integers(0, 4, 3000)
    symbols[-1] = 0
    index = FMIndex(symbols, 3)
    for length in (1, 2, 5):
        phrases = rng.integers(1, 4, (20, length))
        rows, owner = ranges(*index.search(phrases))
        found = sorted(zip(owner.tolist(), index.locate(rows).tolist()))
        assert found == sorted((p, i) for p in range(20) for i in range(3000 - length + 1)
                               if (symbols[i:i + length] == phrases[p]).all())


def test_matches_plain_search(spark):
    rng = random.Random(5)
    vocabulary = ["one", "Two", "drei", "été", "5", "six"]
    sentence = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(1, sentence(30)), (2, sentence(13)), (3, "Six été-5 six"), (4, None), (5, "..."),
             (None, sentence(14)), (3, "six ÉTÉ"), (10, "rare")]
    texts = [None, "", " \n", "rare", sentence(12), sentence(400), "x" * 200000 + " rare"]
    for _ in range(40):
        part = rng.choice(items)[1] or ""
        texts.append(f"{sentence(rng.randrange(9))} other, {part.upper() if rng.random() < .3 else part}"
                     f" {'word ' * rng.randrange(90)}")
    texts += texts[-2:]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                      "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = benchmark_passages(documents, benchmark).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in rows] == [plain_search(t, items) for t in texts]
    assert any(r.contaminated for r in rows)
    for row in rows:
        assert row.contaminated == (row.n_hit > 0 and 20 * row.n_hit >= row.n_words)
        left = remove_spans(texts[row.doc_id] or "", row.spans)
        assert len(WORD.findall(left.lower())) == row.n_words - row.n_hit


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_passages(documents, benchmark).first().n_hit == 0
    assert benchmark_passages(documents.limit(0), benchmark).count() == 0
