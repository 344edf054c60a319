"""Whitening against plain numpy. All vectors are made up for the tests."""

import numpy as np
import pytest

from logscreen.llm import whitening as W
from logscreen.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n int, component string, x double"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x", None) for i, v in vectors], SCHEMA)


@pytest.mark.parametrize("height", [1 << 16, 40])
def test_matches_numpy(spark, monkeypatch, height):
    monkeypatch.setattr(W, "BLOCK_NUMBERS", height)
    monkeypatch.setattr(W, "TASK_BLOCKS", 2)
    rng = np.random.default_rng(1)
    base = (rng.normal(size=(150, 20)) @ rng.normal(size=(20, 20))).astype(np.float32)
    vectors = dict(enumerate(base.tolist() + base[:30].tolist() * 2))
    odd = [(900, None), (901, [None] + [1.0] * 19), (902, [float("nan")] * 20), (903, [float("inf")] * 20), (904, []),
           (905, [1.0])]
    found = whiten(frame(spark, [*vectors.items(), *odd]).repartition(5)).collect()

    x = {i: [int(np.floor(64 * float(c))) + 1_000_000 for c in v] for i, v in vectors.items()}
    fit = np.array(sorted({tuple(v) for v in x.values()}))
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - fit.mean(axis=0)
    sizes, axes = np.linalg.eigh(centred.T @ centred / n)
    sizes, axes = sizes[::-1], axes[:, ::-1]
    assert {(r.vec_id, r.component) for r in found} == {(i, c) for i in vectors for c in range(1, 17)}
    assert len(found) == 16 * len(vectors)
    signs = {}
    for r in found:
        assert r.n == n and r.identity_error < 1e-9
        assert r.deviation == sum((n * a - int(s)) ** 2 for a, s in zip(x[r.vec_id], sums))
        assert abs(r.explained / (sizes[r.component - 1] / sizes.sum()) - 1) < 1e-9
        expected = (np.array(x[r.vec_id]) - sums / n) @ axes[:, r.component - 1] / np.sqrt(sizes[r.component - 1])
        sign = signs.setdefault(r.component, np.sign(expected * r.whitened))
        assert abs(r.whitened * sign - expected) < 1e-7


def test_tables_without_variance_and_large_numbers(spark):
    assert whiten(frame(spark, [])).count() == 0
    assert whiten(frame(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    found = whiten(frame(spark, [(1, [0.0, 2.0 ** 40]), (2, [0.0, -2.0 ** 40]), (None, [0.0, 0.0])])).collect()
    assert sorted((r.vec_id or 0, r.component, r.deviation) for r in found) == [(0, 1, 0), (1, 1, None), (2, 1, None)]
