"""Top-k search against scoring every pair. All vectors are made up for the tests."""

import math
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logscreen.llm import top_products


def scored(vector):
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(1024 * x) for x in vector]


def plain_version(rows, queries, k):
    rows = [(i, v) for i, v in ((i, scored(v)) for i, v in rows) if v is not None]
    found = []
    for q, own in rows:
        if q in queries:
            best = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in rows
                          if i != q and len(v) == len(own))[:k]
            found += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [4096, 7])
def test_matches_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(top_products, "QUERY_BLOCK", block)
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 1) for _ in range(6)]) for i in range(900)]
    rows += [(i, [0.5] * 6) for i in range(900, 1100)]
    rows += [(1100, None), (1101, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (1110, [float("nan")] * 6),
             (1120, [float("inf")] * 6), (1130, [1.0, 2.0]), (1131, [0.1, -2.0]), (1140, [90000.0] * 6),
             (1150, [1.0]), (1160, [])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, score string")
    found = top_products.top_products(frame, F.col("vec_id") % 10 == 0, k=7).collect()
    assert sorted(map(tuple, found)) == plain_version(rows, set(range(0, 1200, 10)), 7)


def test_few_rows(spark):
    frame = spark.createDataFrame([(0, [1.0])], "vec_id long, embedding array<float>")
    assert top_products.top_products(frame, F.lit(True)).count() == 0
    assert top_products.top_products(frame.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("largest", [2e5, 1e7, 1e30, 1e307])
def test_large_components(spark, largest):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 1) * rng.choice([1, largest]) for _ in range(5)]) for i in range(400)]
    rows += [(i, [largest, 1.0, -largest, float(i % 3), 0.5]) for i in range(400, 440)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_products.top_products(frame, F.col("vec_id") % 10 == 0, k=7).collect()
    exact = [(i, [math.floor(x) * 1024 if abs(x) > 2 ** 50 else math.floor(x * 1024) for x in v]) for i, v in rows]
    expected = []
    for q, own in exact[::10]:
        best = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in exact if i != q)[:7]
        expected += [(q, n, i, -s if abs(s) < 1 << 63 else None) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == expected


def test_queries_search_finished_trees(monkeypatch):
    vectors = np.random.default_rng(8).normal(size=(500, 3))
    rows = pa.RecordBatch.from_arrays([pa.array(range(500)), pa.array(vectors.tolist())], ["id", "vector"])
    monkeypatch.setattr(top_products, "SHARD_COMPONENTS", 600)
    shards = list(top_products._shard_rows([rows]))
    assert len(shards) == 3
    monkeypatch.delattr(top_products, "ball_tree")
    for block in (range(0, 7), range(7, 14)):
        asked = SimpleNamespace(value=top_products._block({3: {i: vectors[i] for i in block}}, 4))
        found = pa.Table.from_batches(top_products._search_shards(asked)(shards))
        assert set(found["query_id"].to_pylist()) == set(block) and len(found) == 28
