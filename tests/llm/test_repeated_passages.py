"""Repeated passages against a plain search. All texts are made up for the tests."""

import random
from collections import Counter

import numpy as np

from logscreen.llm import repeated_passages as R
from logscreen.llm.repeated_passages import remove_repeated_passages
from logscreen.llm.suffixes import repeated_strings, suffix_ranks

SCHEMA = "doc_id long, text string, key string, kept int, spans string"


def plain(texts):
    """What is left of each text when every repeated 200-byte string is cut out."""
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    left = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone[i:i + 200] = True
        left.append((len(t), int(gone.sum()), np.frombuffer(t, np.uint8)[~gone].tobytes(),
                     int((np.diff(gone.astype(int), prepend=0) == 1).sum())))
    return left


def corpus():
    rng = random.Random(11)
    prose = lambda n: "".join(rng.choice("aeinost é漢") for _ in range(n))
    shared, line = prose(700), prose(130)
    texts = [None, "", "short", "a" * 900, "ab" * 150, "ab" * 150, prose(199), shared, shared]
    texts += [prose(rng.randrange(150)) + shared[rng.randrange(300):rng.randrange(300, 700)] + prose(rng.randrange(150))
              for _ in range(60)]
    texts += [prose(50) + line + prose(50) for _ in range(10)]
    one = prose(260)
    return texts + [one + prose(5) + one, prose(3000) + one[:205] + "\n" + shared]


def check(spark, texts):
    frame = spark.createDataFrame([(i, t, "x", i, None) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    found = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept), len(r.spans))
             for r in remove_repeated_passages(frame).collect()}
    assert found == dict(enumerate(plain(texts)))


def test_matches_plain_search(spark):
    check(spark, corpus())


def test_crowded_samples_and_long_texts_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(R, "MAX_STRETCHES", 3)
    check(spark, corpus())
    rng = random.Random(2)
    long = "".join(rng.choices("abcdefgh ", k=5 * R.PIECE_BYTES // 2))
    frame = spark.createDataFrame([(1, long), (2, "x" + long), (3, "clean")], "doc_id long, text string")
    left = {r.doc_id: bytes(r.kept) for r in remove_repeated_passages(frame).collect()}
    assert left == {1: b"", 2: b"x", 3: b"clean"}


def test_empty_tables_repeated_rows_and_null_ids(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    text = "".join(random.Random(3).choices("abcdefgh ", k=400))
    frame = spark.createDataFrame([(None, text), (None, text), (4, text[:199])], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeated_passages(frame).collect()) == [0, 400, 400]


def test_suffixes_are_sorted():
    rng = np.random.default_rng(0)
    for size in rng.integers(20, 300, 60):
        symbols, reach = rng.integers(1, 3, size), int(rng.integers(8, 18))
        starts = np.arange(size - reach)
        order = np.argsort(suffix_ranks(symbols, reach)[starts], kind="stable")
        strings = [tuple(symbols[i:i + reach]) for i in order]
        assert strings == sorted(strings)
        seen = Counter(tuple(symbols[i:i + reach]) for i in starts)
        assert repeated_strings(symbols.astype(np.uint8), starts, reach).tolist() == [
            seen[tuple(symbols[i:i + reach])] > 1 for i in starts]
