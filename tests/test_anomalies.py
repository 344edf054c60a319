"""Anomaly scores against plain numpy, with a made-up scanner that stays below the rate limit."""

from __future__ import annotations

import random

import numpy as np

from logscreen.operators.anomalies import TRAITS, anomaly_scores, client_traits
from tests.builders import at

SCHEMA = "ip string, ts timestamp, method string, target string, status int, bytes long"


def test_a_slow_scanner_stands_out(spark):
    rng, rows = random.Random(2), []
    for client in range(120):
        for _ in range(rng.randrange(5, 30)):
            rows.append((f"c{client}", at(rng.randrange(7200)), rng.choice(["GET"] * 9 + ["POST"]),
                         f"/page{rng.randrange(8)}?x={rng.random()}", rng.choice([200] * 9 + [404]), rng.randrange(500, 5000)))
    rows += [("scanner", at(60 * i), "GET", f"/admin{i}", 404, None) for i in range(100)]
    found = anomaly_scores(client_traits(spark.createDataFrame(rows, SCHEMA))).collect()
    assert len(found) == 121 and max(found, key=lambda r: r.score).ip == "scanner"
    traits = np.array([[r[t] for t in TRAITS] for r in found])
    away = traits - traits.mean(axis=0)
    plain = np.sqrt(np.einsum("ri,ij,rj->r", away, np.linalg.inv(np.cov(traits.T, bias=True)), away))
    assert np.allclose(plain, [r.score for r in found])


def test_few_clients(spark):
    one = spark.createDataFrame([("a", at(0), "GET", "/", 200, None)], SCHEMA)
    assert [r.score for r in anomaly_scores(client_traits(one)).collect()] == [0.0]
    assert anomaly_scores(client_traits(one.limit(0))).count() == 0


def test_the_access_log_is_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(f"c{i % 7}", at(i), "GET", f"/page{i % 3}", 200, i) for i in range(50)]
    log = spark.createDataFrame(rows, SCHEMA).mapInArrow(counted, SCHEMA)
    assert anomaly_scores(client_traits(log)).count() == 7
    assert read.value == 50
