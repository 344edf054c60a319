"""Small landed-topic tables built in the tests.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
LANDED_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                 "timestamp timestamp, timestampType int")


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def _bytes(x):
    if x is None or isinstance(x, (bytes, bytearray)):
        return x
    return x.encode("utf-8")


def landed(spark: SparkSession, rows) -> DataFrame:
    """Rows ``(partition, offset, seconds, key, value)`` in the landed topic layout."""
    data = [(_bytes(k), _bytes(v), "logs", p, o, at(s), 0) for p, o, s, k, v in rows]
    return spark.createDataFrame(data, LANDED_SCHEMA)


def lines(ips_and_seconds, partition: int = 0):
    """``<ip> GET /`` lines with a null key, offsets from 0 in the given order."""
    return [(partition, i, s, None, f"{ip} GET /") for i, (ip, s) in enumerate(ips_and_seconds)]


# The window, emission and lateness scenario: (ip, seconds after BASE) in
# arrival order, one partition, offsets 0..22 (rows 1..23).
GOLDEN = (
    [("8.8.8.8", s) for s in range(0, 8)]
    + [("10.0.0.1", s) for s in range(8, 13)]
    + [("9.9.9.9", s) for s in range(13, 18)]
    + [("10.0.0.1", 19.999), ("9.9.9.9", 20), ("8.8.8.8", 15), ("8.8.8.8", 16), ("9.9.9.9", 45)]
)
# The micro-batch each golden row arrives in when replayed as a stream.
GOLDEN_BATCHES = [0] * 18 + [1, 2, 3, 4, 5]
