"""Shards of nearly equal bytes. All texts are made up for the tests."""

import random
import zlib
from collections import defaultdict

from logscreen.llm import sharding


def test_shards(spark, monkeypatch):
    rng = random.Random(3)
    texts = [None, "", "é" * 50] + ["y" * rng.randrange(1, 400) + str(i // 3) for i in range(3000)]
    texts += ["copied text"] * 40
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, shard string")
    for chunk in (20_000, 50):
        monkeypatch.setattr(sharding, "CHUNK", chunk)
        monkeypatch.setattr(sharding, "NUMBERED_ROWS", chunk)
        rows = sharding.balance_shards(frame, shards=7).collect()
        assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
        size, slots, places = defaultdict(int), defaultdict(list), defaultdict(set)
        for r in rows:
            data = (texts[r.doc_id] or "").encode()
            assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
            size[r.shard] += r.size
            slots[r.shard].append(r.slot)
            places[data].add(r.shard)
        assert set(size) == set(range(7))
        assert max(size.values()) - min(size.values()) <= 5
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert all(len(p) == 1 for p in places.values())


def test_empty_and_tiny_tables(spark):
    frame = spark.createDataFrame([(1, "a"), (1, "a")], "doc_id long, text string")
    assert sorted(r.slot for r in sharding.balance_shards(frame).collect()) == [0, 1]
    assert sharding.balance_shards(frame.limit(0)).count() == 0
