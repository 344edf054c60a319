"""Jobs write their outputs, and the outputs agree with the queries."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from logscreen.operators.alerts import alert_records, distinct_alerts
from logscreen.plans import jobs as J
from logscreen.plans import queries as Q
from logscreen.sources.sinks import file_records
from tests.conftest import tables_dir


def test_detection_job_writes_all_outputs(spark, scratch_dir):
    d = tables_dir("sf0.001")
    shared = os.path.join(spark.sparkContext.getCheckpointDir().removeprefix("file:"), "logscreen-tables")
    before = os.listdir(shared) if os.path.isdir(shared) else []
    alerts = J.detection_job(spark, d, scratch_dir)
    assert sorted(os.listdir(shared)) == sorted(before)
    n = alerts.count()
    assert n == Q.detect_alerts(spark, d).count()
    topic = spark.read.parquet(os.path.join(scratch_dir, "alert_topic"))
    assert topic.columns == ["key", "value"] and topic.count() == n
    audit = spark.read.text(os.path.join(scratch_dir, "audit_log"))
    assert sorted(r.value for r in audit.collect()) == sorted(r.message for r in alerts.collect())
    quarantine = spark.read.parquet(os.path.join(scratch_dir, "quarantine"))
    assert quarantine.count() == Q.malformed_logs(spark, d).count()


def test_export_and_publish_jobs(spark, scratch_dir):
    d = tables_dir("sf0.001")
    doc = J.export_metrics_job(spark, d, os.path.join(scratch_dir, "metrics")).collect()
    assert len(doc) == 1 and json.loads(doc[0].value)["totalLogs"] > 0
    published = J.publish_log_files_job(spark, d, os.path.join(scratch_dir, "topic"))
    assert published.count() == Q.ingest_log_files(spark, d).count()
    late = J.store_late_flags(spark, d, os.path.join(scratch_dir, "late"))
    assert late.count() == Q.flag_late(spark, d).count()


def test_per_record_detection_job(spark, scratch_dir):
    d = tables_dir("sf0.001")
    alerts = J.detection_job(spark, d, scratch_dir, per_record=True)
    assert alerts.count() == Q.detect_alerts_per_record(spark, d).count()
    topic = spark.read.parquet(os.path.join(scratch_dir, "alert_topic"))
    assert sorted(tuple(r) for r in topic.collect()) == sorted(
        (r.ip, r.message) for r in alerts.collect())


def test_published_lines_keep_file_order(spark, scratch_dir):
    import glob

    import pyarrow.parquet as pq

    out = os.path.join(scratch_dir, "topic")
    J.publish_log_files_job(spark, tables_dir("sf0.001"), out)
    files = sorted(glob.glob(os.path.join(out, "*.parquet")))
    assert files
    for f in files:
        rows = pq.read_table(f, columns=["path", "line_no"]).to_pylist()
        keys = [(r["path"], r["line_no"]) for r in rows]
        assert keys == sorted(keys)


def test_an_alert_sent_twice_counts_once(spark):
    alerts = Q.detect_alerts(spark, tables_dir("sf0.001"))
    records = alert_records(alerts)
    assert records.columns == ["key", "value", "headers"]
    again = distinct_alerts(records.unionByName(records))
    assert sorted(tuple(r) for r in again.select("key", "value").collect()) == sorted(
        (r.ip, r.message) for r in alerts.collect())


def test_files_keep_their_order_in_a_topic(spark):
    lines = Q.ingest_log_files(spark, tables_dir("sf0.001"))
    rows = file_records(lines, 4).withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == lines.count() and {r.partition for r in rows} == {0, 1, 2, 3}
    files = {}
    for r in rows:
        files.setdefault(r.path, []).append(r)
    for own in files.values():
        assert len({(r.task, r.partition) for r in own}) == 1
        assert [r.line_no for r in own] == sorted(r.line_no for r in own)
