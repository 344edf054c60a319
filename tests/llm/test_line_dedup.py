"""Line removal against a plain version. All texts are made up for the tests."""

import random

import numpy as np

from logscreen.llm import line_dedup
from logscreen.llm.cuckoo import CuckooFilter

SPACE = " \t\n\v\f\r"


def plain_version(documents):
    def key(line):
        line = line.strip(SPACE)
        return "".join(c.lower() if c.isascii() else c for c in line) if len(line) >= 40 else None

    holders = {}
    for doc, text in documents:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    gone = {k: max(v) for k, v in holders.items() if k and len(v) >= 5}
    return {doc: "\n".join(x for x in (text or "").split("\n") if gone.get(key(x), doc) == doc)
            for doc, text in documents}


def corpus():
    rng = random.Random(2)
    lines = ["ä" * 39, "é" * 40, "A" * 40, "b" * 41 + "É", "short", "", " " * 60] + [
        f"line number {i} of the made-up corpus, long enough" for i in range(20)]
    texts = [None, "", "\n", lines[9]]
    for _ in range(80):
        own = [rng.choice(lines) for _ in range(rng.randrange(12))]
        texts.append("\n".join(rng.choice([x, x.upper() if x.isascii() else x, f"\t{x} \r"]) for x in own))
    return [(i * 3, t) for i, t in enumerate(texts)]


def result(frame):
    return {r.doc_id: r.text for r in frame.collect()}


def test_matches_plain_version(spark):
    documents = corpus()
    frame = spark.createDataFrame([(*d, "x") for d in documents], "doc_id long, text string, key string")
    rows = line_dedup.drop_repeated_lines(frame).collect()
    assert {r.doc_id: r.text for r in rows} == plain_version(documents)
    assert sum(r.n_dropped for r in rows) > 50
    for r in rows:
        assert r.n_lines - r.n_dropped == (len(r.text.split("\n")) if r.n_lines > r.n_dropped else 0)


def test_filters_sent_in_groups(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 8)
    monkeypatch.setattr(line_dedup, "SENT_SHARDS", 2)
    documents = corpus()
    frame = spark.createDataFrame(documents, "doc_id long, text string")
    keys = line_dedup.repeated_lines(line_dedup.line_references(frame).distinct())
    assert line_dedup.build_filters(keys)[1] > 4
    assert result(line_dedup.drop_repeated_lines(frame)) == plain_version(documents)


def test_removal_undoes_addition(spark):
    documents = corpus()
    frame = spark.createDataFrame(documents, "doc_id long, text string")
    first, later = frame.where("doc_id < 120"), frame.where("doc_id >= 120")
    index = line_dedup.line_references(first)
    grown = line_dedup.add_references(index, line_dedup.line_references(later))
    assert result(line_dedup.drop_repeated_lines(frame, grown)) == plain_version(documents)
    shrunk = line_dedup.remove_documents(grown, later)
    assert (result(line_dedup.drop_repeated_lines(first, shrunk))
            == plain_version([d for d in documents if d[0] < 120]))


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.drop_repeated_lines(frame).count() == 0


def test_filter_inserts_and_deletes():
    hashes = np.random.default_rng(1).integers(-(1 << 63), 1 << 63, 20000)
    made = CuckooFilter.load(CuckooFilter.of(hashes[:10000]).dump())
    assert made.contains(hashes[:10000]).all()
    assert made.contains(hashes[10000:]).mean() < 0.002
    assert all(made.delete(int(h)) for h in hashes[:5000])
    assert made.contains(hashes[5000:10000]).all()
    assert made.contains(hashes[:5000]).mean() < 0.002
