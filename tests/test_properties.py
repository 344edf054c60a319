"""Lateness, window counts and running counts against a plain-Python reading of the rules."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logscreen.plans.screening import Screening
from tests.builders import BASE, landed

# Made-up clients: addresses, a blank line, a space-led line and a missing line.
VALUES = ["1.1.1.1 GET /", "10.0.0.1 GET /", "8.8.8.8 x", "", " 7.7.7.7 x", None]
KEYS = [None, None, "9.9.9.9"]

record = st.tuples(st.integers(0, 120_000), st.sampled_from(VALUES), st.sampled_from(KEYS))
topic = st.lists(st.lists(record, max_size=30), min_size=1, max_size=3)


def _expected(parts):
    rows = []
    for p, recs in enumerate(parts):
        stream = None
        for o, (ms, value, key) in enumerate(recs):
            token = None if value is None else value.split(" ", 1)[0]
            ip = token if token and any(c > " " for c in token) else key
            if ip is None:
                continue
            ws = ms // 20_000 * 20_000
            late = stream is not None and stream >= ws + 20_000
            rows.append((p, o, ms, ip, ws, late))
            stream = ms if stream is None else max(stream, ms)
    counts = defaultdict(int)
    running = {}
    for p, o, ms, ip, ws, late in sorted((r for r in rows if not r[5]),
                                         key=lambda r: (r[2], r[0], r[1])):
        counts[(ip, ws)] += 1
        running[(p, o)] = counts[(ip, ws)]
    late = {(p, o) for p, o, _ms, _ip, _ws, is_late in rows if is_late}
    return late, dict(counts), running


def _millis(ts):
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return round((ts - BASE).total_seconds() * 1000)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(parts=topic, block=st.sampled_from([1, 2, 5, 1 << 16]), copies=st.integers(0, 3))
def test_matches_plain_python(spark, parts, block, copies):
    rows = [(p, o, ms / 1000, key, value)
            for p, recs in enumerate(parts) for o, (ms, value, key) in enumerate(recs)]
    extra = rows[:copies]
    rows += extra
    s = Screening(landed(spark, rows), block_offsets=block, share=False)
    late, counts, running = _expected(parts)

    assert {(r.partition, r.offset) for r in s.late.where("is_late").collect()} == late
    got_counts = {(r.ip, _millis(r.window_start)): r.requests for r in s.window_counts.collect()}
    assert got_counts == counts
    got_running = {(r.partition, r.offset): r.running_requests
                   for r in s.running_window_counts.collect()}
    assert got_running == running
    per_record = s.alerts_per_record.where("type = 'SUSPICIOUS'").count()
    final = s.alerts.where("type = 'SUSPICIOUS'").count()
    assert per_record == sum(max(0, n - 5) for n in counts.values())
    assert final == sum(1 for n in counts.values() if n > 5)
    assert final <= per_record
    assert s.flagged.count() == len(rows) - len(extra)
    # Per-client figures add up to the totals.
    assert sum(got_counts.values()) == s.counted.count()
    fraud_total = s.flagged.where("is_fraud").count()
    assert sum(r["count"] for r in s.fraud_ip_counts.collect()) == fraud_total


def test_shuffle_partitioning_changes_nothing(spark):
    from logscreen.plans import queries as Q
    from tests.conftest import tables_dir

    d = tables_dir("sf0.001")
    names = ["detect_alerts", "running_window_counts", "top_fraud_ips", "activity_by_minute"]
    def rows(name):
        return sorted((tuple(r) for r in getattr(Q, name)(spark, d).collect()),
                      key=lambda r: tuple((x is None, str(x)) for x in r))

    before = {n: rows(n) for n in names}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = {n: rows(n) for n in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
