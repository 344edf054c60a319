"""Near-duplicate groups against comparing every pair. All texts are made up for the tests."""

import random
import re

import numpy as np

from pyspark.sql import functions as F

from logscreen.llm.near_duplicates import ORDERS, _rare_shingles, min_max_signature, near_duplicates
from logscreen.operators.shared import SharedTables


def shingles(text):
    low = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_version(texts):
    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return [(len(s), c, c == i) for i, (s, c) in enumerate(zip(sets, label))]


def test_matches_all_pairs(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(4))
    texts = [None, "", " \n", "one", "ONE ", "a b c", "A  b\tc", "a b c d", "x " * 5000, "x x x x x"]
    base = [word() for _ in range(120)]
    for _ in range(150):
        own = list(base)
        for _ in range(rng.randrange(12)):
            own[rng.randrange(len(own))] = word()
        texts.append(" ".join(own))
    for _ in range(60):
        own = [word() for _ in range(rng.randrange(1, 60))]
        texts += [" ".join(own), " ".join(own[:-1]), " ".join(own).upper().replace("É", "é")]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, id int")
    rows = near_duplicates(frame).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == plain_version(texts)


def test_repeated_rows_and_null_ids(spark):
    frame = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "same text"), (2, "same text")],
                                  "doc_id long, text string")
    rows = sorted(near_duplicates(frame).collect(), key=str)
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [
        (0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert near_duplicates(frame.limit(0)).count() == 0


def test_members_of_a_dense_bucket_rarely_meet(spark):
    # All sets of the bucket have 70 of 100 shingles in common, too few to be similar; two each share the others.
    def meetings(n):
        sets = spark.createDataFrame([(i, [*range(70), *range(1000 + i // 2 * 30, 1030 + i // 2 * 30)])
                                      for i in range(n)], "id long, shingles array<long>")
        placed = sets.select(F.lit(1).alias("bucket"), "id", F.lit(-1).alias("leader"), F.col("id").alias("component"))
        with SharedTables(spark) as tables:
            return [r["count"] for r in _rare_shingles(placed, sets, tables).groupBy("shingle").count().collect()]
    few, many = (sum(c * (c - 1) // 2 for c in meetings(n)) for n in (40, 160))
    assert few == 20 * 26 and many == 4 * few


def test_signature_estimates_similarity():
    rng = np.random.default_rng(2)
    found = []
    for _ in range(60):
        values = rng.integers(0, 1 << 63, 800, dtype=np.uint64)
        a, b = min_max_signature(values[:700]), min_max_signature(values[100:])
        found.append((a == b).reshape(2, ORDERS).mean(axis=1))
    assert np.abs(np.mean(found, axis=0) - 0.75).max() < 0.03
