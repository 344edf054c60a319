"""Access-log parsing, screening of archived files and follow-up on alerts, on made-up rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logscreen.functions.clock import log_time
from logscreen.operators.access_log import access_log_table, screen_log_lines, unparsed_lines
from logscreen.operators.investigation import alert_incidents, late_alert_corrections
from logscreen.plans import jobs as J
from logscreen.plans import queries as Q
from logscreen.plans.duckdb_sql import PARSED_LINES
from logscreen.plans.screening import Screening
from logscreen.sources.topic import decode_records
from tests.builders import at, landed
from tests.compare import assert_same
from tests.conftest import tables_dir

GOOD = '8.8.8.8 - bob [29/Feb/2024:23:59:59 -0130] "GET /a?b=1 HTTP/1.1" 404 - "" "An agent (x; y)"'
UTC = dt.timezone.utc


@pytest.mark.parametrize("text, expected", [
    ("02/Mar/2026:10:00:00 +0000", dt.datetime(2026, 3, 2, 10, tzinfo=UTC)),
    ("29/Feb/2024:23:59:59 -0130", dt.datetime(2024, 3, 1, 1, 29, 59, tzinfo=UTC)),
    ("02/Mar/2026:10:00:00 +1800", dt.datetime(2026, 3, 1, 16, tzinfo=UTC)),
    ("29/Feb/2026:10:00:00 +0000", None), ("02/Mar/2026:10:00:60 +0000", None),
    ("02/Mar/2026:10:00:00 +1801", None), ("02/mar/2026:10:00:00 +0000", None),
    ("02/Mar/2026:24:00:00 +0000", None), ("02/Mar/2026:10:00:00 +0000\n", None), ("", None), (None, None)])
def test_log_time(spark, text, expected):
    micros = spark.createDataFrame([(text,)], "t string").select(F.unix_micros(log_time("t"))).first()[0]
    assert micros == (None if expected is None else int(expected.timestamp() * 1_000_000))


def test_lines_are_parsed_or_quarantined(spark):
    values = [GOOD, GOOD + "\r", GOOD + "\r\r", GOOD + "\n", GOOD + " ", " " + GOOD, GOOD.replace("404", "40"),
              GOOD.replace("Feb", "Foo"), GOOD.replace('""', '"a"b"'), "", None, GOOD.replace(" - bob", "  bob")]
    records = decode_records(landed(spark, [(0, i, i, None, v) for i, v in enumerate(values)]))
    rows = access_log_table(records).orderBy("offset").collect()
    assert [r.offset for r in rows] == [0, 1]
    assert rows[0][3] == "8.8.8.8" and tuple(rows[0])[5:] == (
        "GET", "/a?b=1", "HTTP/1.1", 404, None, "", "An agent (x; y)")
    assert sorted(r.offset for r in unparsed_lines(records).collect()) == list(range(2, len(values)))


def test_archived_lines_are_screened_by_their_own_time(spark):
    def line(ip, second):
        return f"{ip} - - [02/Mar/2026:10:00:{second:02d} +0000] x"
    values = ([line("8.8.8.8", s) for s in (19, 0, 3, 2, 1, 4)] + [line("9.9.9.9", s) for s in range(15, 21)]
              + ["10.1.1.1 no time", "7.7.7.7 [bad]", "", None])
    lines = spark.createDataFrame([("/a", i, None, v) for i, v in enumerate(values)],
                                  "path string, line_no long, key string, value string")
    found = {r.type: r for r in screen_log_lines(lines).collect()}
    assert len(found) == 2 and screen_log_lines(lines).count() == 2
    assert (found["FRAUD"].line_no, found["FRAUD"].ts, found["FRAUD"].requests) == (12, None, None)
    fast = found["SUSPICIOUS"]
    assert (fast.message, fast.path) == ("Suspicious IP: 8.8.8.8 | Requests: 6", None)
    assert fast.ts - fast.window_start == dt.timedelta(seconds=19)


def test_incidents_end_after_more_than_five_quiet_minutes(spark):
    # Exactly five minutes continue an incident, across slice borders too.
    seconds = [10, 310, 610, 910.000001, 4000, 299.5]
    alerts = spark.createDataFrame(
        [("FRAUD" if i else "SUSPICIOUS", "a", at(s), None if i else 7) for i, s in enumerate(seconds)]
        + [("FRAUD", "A", at(0), None)], "type string, ip string, ts timestamp, requests long")
    # 910.000001 comes 300.000001 seconds after 610.
    rows = sorted((r.ip, r.fraud_alerts, r.suspicious_alerts, r.peak_requests)
                  for r in alert_incidents(alerts).collect())
    assert sorted(rows, key=str) == sorted(
        [("A", 1, 0, None), ("a", 3, 1, 7), ("a", 1, 0, None), ("a", 1, 0, None)], key=str)


def test_late_requests_complete_a_missed_alert(spark):
    rows = ([(0, i, i, None, "8.8.8.8 x") for i in range(4)] + [(0, 4, 60, None, "9.9.9.9 x")]
            + [(0, 5 + i, 5 + i, None, "8.8.8.8 x") for i in range(2)])
    missed = late_alert_corrections(Screening(landed(spark, rows), share=False).late).collect()
    assert [(r.ip, r.requests, r.counted_requests, r.message) for r in missed] == [
        ("8.8.8.8", 6, 4, "Suspicious IP: 8.8.8.8 | Requests: 6")]


def test_jobs_write_tables_topic_rows_and_quarantine(spark, scratch_dir):
    d = tables_dir("odd")
    parsed = J.access_log_job(spark, d, f"{scratch_dir}/log").count()
    rest = spark.read.parquet(f"{scratch_dir}/log/quarantine").count()
    assert parsed + rest == Q.total_logs(spark, d).first()[0]
    for name, job in (("late", J.late_corrections_job), ("files", J.screen_files_job)):
        alerts = job(spark, d, f"{scratch_dir}/{name}")
        assert spark.read.parquet(f"{scratch_dir}/{name}/alert_topic").count() == alerts.count()


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_parsed_lines_match_sql(spark, table_set):
    d = tables_dir(table_set)
    parsed = Q.access_log_table(spark, d)
    # The statement drops ill-formed bytes, which the query shows as U+FFFD.
    texts = {c: F.replace(c, F.lit("\ufffd"), F.lit("")) for c in ("target", "referer", "agent")}
    assert assert_same(parsed.withColumns(texts), d, PARSED_LINES) > 0


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_activity_of_alerted_clients(spark, table_set):
    d = tables_dir(table_set)
    log, alerts = Q.access_log_table(spark, d).collect(), Q.detect_alerts(spark, d).collect()
    expected = []
    for ip in {a.ip for a in alerts}:
        kinds, hits = Counter(a.type for a in alerts if a.ip == ip), [r for r in log if r.ip == ip]
        paths = Counter(r.target.split("?")[0] for r in hits)
        top = min(paths, key=lambda p: (-paths[p], p), default=None)
        expected.append((ip, kinds["FRAUD"], kinds["SUSPICIOUS"], len(hits), sum(r.status >= 400 for r in hits),
                         len(paths), len({r.agent for r in hits}), top))
    assert sorted(tuple(r) for r in Q.alerted_client_activity(spark, d).collect()) == sorted(expected)
