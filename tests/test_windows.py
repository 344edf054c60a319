"""Windows, lateness and emission on the golden scenario."""

from __future__ import annotations

import pytest

from logscreen.plans.screening import Screening
from tests.builders import GOLDEN, at, landed, lines


@pytest.fixture(scope="module")
def golden(spark):
    return Screening(landed(spark, lines(GOLDEN)))


def _secs(ts):
    import datetime as dt
    base = at(0)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return (ts - base).total_seconds()


def test_late_rows(golden):
    late = sorted(r.offset + 1 for r in golden.late.where("is_late").collect())
    assert late == [21, 22]


def test_window_counts(golden):
    got = {(r.ip, _secs(r.window_start)): r.requests for r in golden.window_counts.collect()}
    assert got == {("8.8.8.8", 0): 8, ("10.0.0.1", 0): 6, ("9.9.9.9", 0): 5,
                   ("9.9.9.9", 20): 1, ("9.9.9.9", 40): 1}
    all_rows = {(r.ip, _secs(r.window_start)): r.requests
                for r in golden.window_counts_all_rows.collect()}
    assert all_rows[("8.8.8.8", 0)] == 10
    for key, n in got.items():
        assert all_rows[key] >= n


def test_final_and_per_record_alerts(golden):
    final = sorted(r.message for r in golden.alerts.where("type = 'SUSPICIOUS'").collect())
    assert final == ["Suspicious IP: 10.0.0.1 | Requests: 6",
                     "Suspicious IP: 8.8.8.8 | Requests: 8"]
    per_record = golden.alerts_per_record.where("type = 'SUSPICIOUS'").collect()
    assert sorted(r.offset + 1 for r in per_record) == [6, 7, 8, 19]
    fraud = golden.alerts.where("type = 'FRAUD'").collect()
    assert len(fraud) == 6 and {r.message for r in fraud} == {"Fraud IP: 10.0.0.1"}


def test_suspicious_time_is_latest_counted(golden):
    rows = {r.ip: _secs(r.ts) for r in golden.suspicious_alerts.collect()}
    assert rows == {"8.8.8.8": 7.0, "10.0.0.1": 19.999}


def test_snapshot_totals(golden):
    snap = golden.snapshot().collect()[0]
    assert snap.total_logs == 23 and snap.fraud_count == 6 and snap.suspicious_count == 2
    assert snap.fraud_rate == 6 / 23 * 100
    assert snap.fraud_rate_text == "26.09"


def test_running_counts_follow_time_order(golden):
    running = {r.offset + 1: r.running_requests for r in golden.running_window_counts.collect()}
    assert [running[i] for i in range(1, 9)] == list(range(1, 9))
    assert running[19] == 6 and 21 not in running


def test_small_block_size_gives_same_lateness(spark):
    rows = lines(GOLDEN)
    small = Screening(landed(spark, rows), block_offsets=4).late
    big = Screening(landed(spark, rows)).late
    cols = ["offset", "stream_time", "is_late"]
    assert sorted(small.select(*cols).collect()) == sorted(big.select(*cols).collect())


def test_out_of_order_but_not_late(spark):
    s = Screening(landed(spark, lines([("7.7.7.7", t) for t in [10, 11, 12, 13, 14, 15, 16, 1]])))
    assert s.late.where("is_late").count() == 0
    assert [r.requests for r in s.window_counts.collect()] == [8]


def test_blank_lines_with_and_without_key(spark):
    blank = [(0, i, i, None, "   ") for i in range(6)]
    s = Screening(landed(spark, blank))
    assert s.flagged.count() == 6 and s.alerts.count() == 0
    keyed = [(0, i, i, "10.9.9.9", "") for i in range(6)]
    s = Screening(landed(spark, keyed))
    kinds = [r.type for r in s.alerts.collect()]
    assert kinds == ["SUSPICIOUS"]


def test_relanded_copies_count_once(spark):
    rows = lines(GOLDEN)
    s = Screening(landed(spark, rows + rows[:5] + rows[-3:]))
    assert s.flagged.count() == 23
    assert s.window_counts.where("ip = '8.8.8.8'").collect()[0].requests == 8


def test_client_rate_profile(golden):
    from logscreen.operators.windows import client_rate_profile

    got = {r.ip: (r.records, r.peak_20s, r.peak_60s, r.peak_300s)
           for r in client_rate_profile(golden.keyed).collect()}
    # Late rows count here: 8.8.8.8 has 10 requests in its first 20 seconds.
    assert got == {"8.8.8.8": (10, 10, 10, 10), "10.0.0.1": (6, 6, 6, 6),
                   "9.9.9.9": (7, 5, 7, 7)}
