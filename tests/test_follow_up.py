"""Missed alerts, blocking, gaps and unpublished lines, on made-up rows."""

from __future__ import annotations

import ipaddress
import os
import re

import pytest
from pyspark.sql import functions as F

from logscreen.functions.addresses import ipv4_number, ipv4_text, network
from logscreen.operators.alerts import per_record_suspicious_rows
from logscreen.operators.bursts import blocking_trial, network_bursts, split_burst_alerts
from logscreen.operators.recovery import landing_gaps, lines_to_republish, missed_blocklist_alerts, unpublished_lines
from logscreen.plans import jobs as J
from logscreen.plans import queries as Q
from logscreen.plans.screening import Screening
from tests.builders import at, landed, lines
from tests.conftest import tables_dir


@pytest.mark.parametrize("text, expected", [
    ("203.0.113.7", "203.0.113.0/24"), ("041.001.2.3,", "41.1.2.0/24"), ("1.2.3.4,,", None), ("1.2.3.256", None),
    ("1.2.3", None), ("1.2.3.4\n", None), ("2001:DB8:1:2::9", "2001:db8:1:2::/64"), ("::1,", "::/64"),
    ("::ffff:9.8.7.6", "9.8.7.0/24"), ("fe80::1%eth0", None), ("a:b", None), ("-", None), ("", None), (None, None)])
def test_networks(spark, text, expected):
    assert spark.createDataFrame([(text,)], "ip string").select(network(F.col("ip"))).first()[0] == expected


def test_ipv4_numbers_round_trip(spark):
    texts = ["0.0.0.0", "255.255.255.255", "128.0.0.1", "1.2.3.4"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", ipv4_number(F.col("t")).alias("n"))
    assert [r.n for r in rows.collect()] == [int(ipaddress.IPv4Address(t)) for t in texts]
    assert [r[0] for r in rows.select(ipv4_text(F.col("n"))).collect()] == texts


def test_bursts_across_a_border(spark):
    # a: three requests on each side within 20 seconds. b: exactly 20 seconds apart. c: its first window is over already.
    rows = ([("a", s) for s in (17, 18, 19, 20, 21, 22)] + [("b", s) for s in (2, 2, 2, 22, 22, 22)]
            + [("c", s) for s in (14, 15, 16, 17, 18, 19, 20)] + [("d", s) for s in (18, 18, 18, 18, 18, 20, 20, 20, 39)])
    found = split_burst_alerts(Screening(landed(spark, lines(rows)), share=False).keyed)
    micros = F.unix_micros("ts") - F.unix_micros("window_start")
    assert sorted(tuple(r) for r in found.select("ip", "requests", micros, "message").collect()) == [
        ("a", 6, 2_000_000, "Suspicious IP: a | Requests: 6"), ("d", 8, 0, "Suspicious IP: d | Requests: 8")]


def test_network_over_the_limit_with_quiet_clients(spark):
    counts = spark.createDataFrame(
        [("1.1.1.1", 3), ("1.1.1.2", 3), ("2.2.2.1", 6), ("2.2.2.2", 1), ("3.3.3.1", 5), ("x", 5), ("x.y", 5),
         ("::1", 3), ("0::0:1", 3)], "ip string, requests long").withColumn("window_start", F.lit(at(0)))
    assert sorted(tuple(r) for r in network_bursts(counts).drop("window_start").collect()) == [
        ("1.1.1.0/24", 2, 6), ("::/64", 2, 6)]


def test_blocks_last_ten_minutes_after_the_last_alert(spark):
    # The sixth to eighth requests are alerts, the last one at second 7: the block ends at 607.
    rows = [("a", s) for s in (0, 1, 2, 3, 4, 5, 6, 7, 607, 607.000001)] + [("b", 608)]
    rows += [("a", s) for s in (2000, 2000, 2000, 2000, 2000, 2000, 2000)]
    s = Screening(landed(spark, lines(rows)), share=False)
    found = blocking_trial(s.keyed, per_record_suspicious_rows(s.running_window_counts, s.threshold))
    assert [tuple(r) for r in found.collect()] == [("a", 17, 3, 2)]


def test_gaps_within_and_between_blocks(spark):
    offsets = [(0, o) for o in (3, 4, 7, 8, 40)] + [(1, 5)] + [(2, 0), (2, 1)]
    arrivals = spark.createDataFrame([("t", p, o, at(o)) for p, o in offsets],
                                     "topic string, partition int, offset long, ts timestamp")
    for block in (4, 1000):
        found = landing_gaps(arrivals, block).select("partition", "first_offset", "last_offset", "missing")
        assert sorted(tuple(r) for r in found.collect()) == [(0, 5, 6, 2), (0, 9, 39, 31)]


def test_lines_are_missing_until_published_often_enough(spark):
    files = spark.createDataFrame([("b", "x"), ("a", "x"), ("a", "x"), ("a", ""), ("a", "y"), ("a", "X")],
                                  "path string, value string")
    topic = spark.createDataFrame([("x",), ("y",), ("y",), (None,)], "value string")
    missing = unpublished_lines(files, topic)
    assert sorted(tuple(r) for r in missing.collect()) == [("", "a", 1, 0, 1), ("X", "a", 1, 0, 1), ("x", "a", 3, 1, 2)]
    for piece in (1, 2, 100):
        again = lines_to_republish(missing, piece)
        assert sorted(r.value for r in again.where("key is null").collect()) == ["", "X", "x", "x"]
    assert unpublished_lines(files, topic.union(again.select("value"))).count() == 0


def test_whole_lines_are_not_kept_to_drop_copies(spark, tmp_path):
    # Made-up lines: one cut off in an early landing, one in two files, one with ill-formed bytes in the topic.
    files = [("a", 1, "x", 0), ("a", 2, "cut o", 0), ("a", 1, "x", 9), ("a", 2, "cut off", 9), ("a", 2, "cut off", 9),
             ("a", 3, "", 9), ("b", 1, "x", 5), ("b", 2, "\ufffd", 5), ("b", 3, "", 5), ("b", 4, "", 5)]
    spark.createDataFrame([(p, n, v, at(s)) for p, n, v, s in files],
                          "path string, line_no long, value string, file_modified_at timestamp"
                          ).write.parquet(str(tmp_path / "log_file_lines.parquet"))
    landed(spark, [(0, 0, 0, None, "x"), (0, 0, 0, None, "x"), (0, 1, 0, "k", b"\xff"), (0, 2, 0, None, None)]
           ).write.parquet(str(tmp_path / "log_topic_records.parquet"))
    missing = Q.unpublished_log_lines(spark, str(tmp_path))
    assert sorted(tuple(r) for r in missing.collect()) == [("", "a", 3, 0, 3), ("cut off", "a", 1, 0, 1), ("x", "a", 2, 1, 1)]
    plan = missing._jdf.queryExecution().optimizedPlan().toString()
    texts = {t for scan in re.findall(r"Relation \[(.*?)\]", plan) for t in re.findall(r"value#\d+", scan)}
    kept = {t for keys in re.findall(r"Aggregate \[(.*?)\], \[", plan) for t in re.findall(r"value#\d+", keys)}
    assert texts and kept and not texts & kept


def test_line_texts_are_shuffled_once(spark, tmp_path):
    # Made-up lines: a repeated row, two texts at one place, a line without a text or a number, an older and longer landing.
    files = [("a", 1, "x", 9), ("a", 1, "x", 9), ("a", 1, "y", 9), ("a", 2, None, 9), ("a", None, "z", 9), ("a", 3, "old", 0),
             ("b", 1, "x", 5)]
    schema = "path string, line_no long, value string, file_modified_at timestamp"
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for name, rows, expected in (("some", files, [("x", "a", 2, 1, 1), ("y", "a", 1, 0, 1), ("z", "a", 1, 0, 1)]), ("none", [], [])):
            spark.createDataFrame([(p, n, v, at(s)) for p, n, v, s in rows], schema).write.parquet(
                str(tmp_path / name / "log_file_lines.parquet"))
            landed(spark, [(0, 0, 0, None, "x"), (0, 0, 0, None, "x"), (0, 1, 0, None, None), (0, 2, 0, "k", "other")]).write.parquet(
                str(tmp_path / name / "log_topic_records.parquet"))
            missing = Q.unpublished_log_lines(spark, str(tmp_path / name))
            assert sorted(tuple(r) for r in missing.collect()) == expected
            plan = missing._jdf.queryExecution().executedPlan().toString()
            assert len([scan for scan in re.findall(r"FileScan parquet \[(.*?)\]", plan) if "path#" in scan and "value#" in scan]) == 1
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_padded_and_ranged_entries(spark):
    entries = [" 41", "095", "7.0.0.0/9", "8.8.8.8", "9.9.9.9/33", "300", None, "50", "1.2.3.4,", "60.1"]
    blocklist = spark.createDataFrame([(e,) for e in entries], "first_octet string")
    clients = ["41.0.0.1", "041.0.0.1,", "95.1.1.1", "7.127.0.1", "7.128.0.1", "8.8.8.8", "8.8.8.9", "9.9.9.9",
               "50.1.1.1", "050.1.1.1", "1.2.3.4", "60.1.1.1", "host.name", "095.1.1.1"]
    s = Screening(landed(spark, lines([(c, 0) for c in clients]) + [(0, 99, 0, "41.0.0.9", "")]), share=False)
    found = {r.ip: (r.address, r.message) for r in missed_blocklist_alerts(s.flagged, blocklist).collect()}
    assert set(found) == {"41.0.0.1", "041.0.0.1,", "95.1.1.1", "7.127.0.1", "8.8.8.8", "050.1.1.1"}
    assert found["041.0.0.1,"] == ("41.0.0.1", "Fraud IP: 041.0.0.1,")
    assert missed_blocklist_alerts(s.flagged, blocklist.limit(0)).count() == 0


def test_network_bursts_agree_with_plain_python(spark):
    d, groups = tables_dir("sf0.01"), {}
    for r in Q.window_counts(spark, d).collect():
        try:
            text = r.ip.removesuffix(",")
            if ":" not in text:
                text = ".".join(str(int(part)) for part in text.split("."))
            address = ipaddress.ip_address(text)
        except ValueError:
            continue
        own = ipaddress.ip_network((address, 24 if address.version == 4 else 64), strict=False)
        groups.setdefault((str(own), r.window_start), []).append(r.requests)
    expected = {(*k, len(v), sum(v)) for k, v in groups.items() if sum(v) > 5 and max(v) <= 5}
    found = Q.network_burst_alerts(spark, d).select("network", "window_start", "clients", "requests")
    assert {tuple(r) for r in found.collect()} == expected


def test_jobs_publish_what_was_missed(spark, scratch_dir):
    d = tables_dir("sf0.001")
    for name, job in {"split": J.split_bursts_job, "blocklist": J.missed_blocklist_job}.items():
        out = os.path.join(scratch_dir, name)
        alerts = job(spark, d, out)
        sent = spark.read.parquet(os.path.join(out, "alert_topic"))
        assert sorted(tuple(r) for r in sent.collect()) == sorted((r.ip, r.message) for r in alerts.collect())
    out = os.path.join(scratch_dir, "lines")
    missing = J.republish_lines_job(spark, d, out).agg(F.sum("missing")).first()[0] or 0
    assert spark.read.parquet(os.path.join(out, "log_topic")).where("key is null").count() == missing
