"""Decoding and quarantine against a plain-Python reading of the table."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from logscreen.plans import queries as Q
from tests.conftest import tables_dir


def _python_records(d):
    table = pq.read_table(f"{d}/log_topic_records.parquet").to_pylist()
    seen = {}
    for r in table:
        seen[(r["topic"], r["partition"], r["offset"])] = r
    dec = lambda b: None if b is None else bytes(b).decode("utf-8", errors="replace")
    return {(p, o): (dec(r["key"]), dec(r["value"])) for (_t, p, o), r in seen.items()}


def _blank(s):
    return s is None or all(ord(c) <= 0x20 for c in s)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_decode_and_malformed_match_python(spark, table_set):
    d = tables_dir(table_set)
    expected = _python_records(d)
    got = {(r.partition, r.offset): (r.key, r.value)
           for r in Q.decode_log_topic(spark, d).collect()}
    assert got == expected
    reasons = {}
    for key, (_k, v) in expected.items():
        if _blank(v):
            reasons[key] = "empty"
        elif _blank(v.split(" ", 1)[0]):
            reasons[key] = "invalid_format"
    got_reasons = {(r.partition, r.offset): r.reason for r in Q.malformed_logs(spark, d).collect()}
    assert got_reasons == reasons
