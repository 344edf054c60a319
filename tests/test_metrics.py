"""Feed, rankings, snapshot and export on small inputs."""

from __future__ import annotations

import json

from logscreen.operators import metrics as M
from logscreen.plans.screening import Screening
from tests.builders import landed, lines


def test_empty_input_snapshot(spark):
    s = Screening(landed(spark, []))
    snap = s.snapshot().collect()[0]
    assert (snap.total_logs, snap.fraud_count, snap.suspicious_count) == (0, 0, 0)
    assert snap.fraud_rate == 0.0 and snap.fraud_rate_text == "0.00"
    assert snap.top_fraud_ips == [] and snap.top_suspicious_ips == []
    assert snap.activity == [] and snap.alerts == []


def test_feed_keeps_latest_twenty(spark):
    s = Screening(landed(spark, lines([("91.0.0.1", 30 * i) for i in range(25)])))
    recent = s.recent_alerts.collect()
    assert [r.position for r in recent] == list(range(1, 21))
    assert [r.ts for r in recent] == sorted((r.ts for r in recent), reverse=True)
    snap = s.snapshot().collect()[0]
    assert snap.fraud_count == 25 and len(snap.alerts) == 20
    assert snap.alerts[0].details == "Fraud IP detected"


def test_ranking_ties_by_ip(spark):
    ips = ["91.0.0.1"] * 3 + ["212.0.0.1"] * 2 + ["10.0.0.1"] * 2
    s = Screening(landed(spark, lines([(ip, 60 * i) for i, ip in enumerate(ips)])))
    ranked = [(r["rank"], r["ip"], r["count"]) for r in M.ranking(s.fraud_ip_counts).orderBy("rank").collect()]
    assert ranked == [(1, "91.0.0.1", 3), (2, "10.0.0.1", 2), (3, "212.0.0.1", 2)]
    top = s.snapshot().collect()[0].top_fraud_ips
    assert [(e["ip"], e["count"]) for e in top] == [(ip, n) for _r, ip, n in ranked]


def test_export_parses_back_to_snapshot(spark):
    s = Screening(landed(spark, lines([("10.0.0.1", i) for i in range(8)]
                                      + [("8.8.8.8", 100 + i) for i in range(3)])))
    snap = s.snapshot().collect()[0]
    doc = json.loads(M.snapshot_json(s.snapshot()).collect()[0].json)
    assert doc["totalLogs"] == snap.total_logs and doc["fraudCount"] == snap.fraud_count
    assert doc["suspiciousCount"] == snap.suspicious_count
    assert doc["fraudRate"] == snap.fraud_rate
    assert doc["topFraudIPs"] == [e.asDict() for e in snap.top_fraud_ips]
    assert doc["topSuspiciousIPs"] == [e.asDict() for e in snap.top_suspicious_ips]
    assert doc["activity"] == [e.asDict() for e in snap.activity]
    assert doc["alerts"] == [e.asDict() for e in snap.alerts]
    assert set(doc) == {"totalLogs", "fraudCount", "suspiciousCount", "fraudRate",
                        "topFraudIPs", "topSuspiciousIPs", "activity", "alerts"}


def test_rate_text_rounds_half_up_from_shortest_decimal(spark):
    from pyspark.sql import functions as F
    from logscreen.functions.rates import two_decimals
    row = spark.range(1).select(two_decimals(F.lit(0.075)).alias("a"),
                                two_decimals(F.lit(26.086956521739133)).alias("b")).collect()[0]
    assert (row.a, row.b) == ("0.08", "26.09")


def test_bounded_rankings_activity_and_buckets(spark):
    ips = ["91.0.0.1"] * 3 + ["212.0.0.1"] * 2 + ["10.0.0.1"] * 2
    s = Screening(landed(spark, lines([(ip, 1800 * i) for i, ip in enumerate(ips)])))
    top2 = [(r["rank"], r["ip"]) for r in M.ranking(s.fraud_ip_counts, k=2).orderBy("rank").collect()]
    assert top2 == [(1, "91.0.0.1"), (2, "10.0.0.1")]
    full = s.snapshot().collect()[0].activity
    last2 = s.snapshot(max_points=2).collect()[0].activity
    assert len(full) == 4 and last2 == full[-2:]
    hours = M.activity_by_interval(s.flagged, 3600, "hour").orderBy("hour").collect()
    assert [r.cumulative for r in hours] == [e["count"] for e in full]
