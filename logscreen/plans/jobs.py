"""Batch jobs that screen the landed topic and write their outputs.

Each job reads its tables from ``tables_dir`` (``<name>.parquet``), writes
to the folders or topics it is given and returns the DataFrame it wrote,
so callers can inspect or count it. Output folders must not exist yet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from logscreen.functions.clock import utc_date
from logscreen.operators import access_log as AL
from logscreen.operators import keying as K
from logscreen.operators import metrics as M
from logscreen.operators.alerts import alert_records
from logscreen.operators.recovery import lines_to_republish
from logscreen.plans import queries as Q
from logscreen.sources import sinks
from logscreen.sources.sinks import KafkaTopic


def decode_topic_job(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Write the decoded, de-duplicated records as a table, partitioned by UTC day."""
    records = Q.decode_log_topic(spark, tables_dir).withColumn("day", utc_date("ts"))
    sinks.write_table(records, out_path, partition_by=["day"])
    return spark.read.parquet(out_path)


def quarantine_job(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Write malformed records, with their reason, to the quarantine table."""
    malformed = Q.malformed_logs(spark, tables_dir)
    sinks.write_table(malformed, out_path, partition_by=["reason"])
    return spark.read.parquet(out_path)


def store_late_flags(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Store every keyed record with its lateness flag, for backfills and audits."""
    late = Q.flag_late(spark, tables_dir).withColumn("day", utc_date("ts"))
    sinks.write_table(late, out_path, partition_by=["day"])
    return spark.read.parquet(out_path)


def detection_job(spark: SparkSession, tables_dir: str, out_dir: str,
                  alert_topic: str | KafkaTopic | None = None,
                  per_record: bool = False) -> DataFrame:
    """Screen the landed topic and publish the alerts.

    Writes, under ``out_dir``: the alerts table (``alerts``), the alert topic
    rows ``key = ip, value = message`` (``alert_topic`` unless a target is
    given), the text audit log of messages (``audit_log``) and the quarantine
    table of malformed records (``quarantine``). ``per_record`` emits a
    suspicious alert for every request past the threshold instead of one per
    window. The alerts are written once and the other outputs read that copy.
    """
    s = Q.screening(spark, tables_dir)
    alerts = s.alerts_per_record if per_record else s.alerts
    alerts_path = os.path.join(out_dir, "alerts")
    sinks.write_table(alerts.select(*Q.ALERT_COLUMNS), alerts_path)
    s.release()
    written = spark.read.parquet(alerts_path)
    sinks.write_topic(alert_records(written), alert_topic or os.path.join(out_dir, "alert_topic"))
    sinks.write_audit_log(written, os.path.join(out_dir, "audit_log"))
    if not per_record:
        sinks.write_table(s.malformed.select("partition", "offset", "ts", "key", "value", "reason"),
                          os.path.join(out_dir, "quarantine"))
    return written


def access_log_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write parsed access-log lines (``access_log``) and the lines that do not fit (``quarantine``)."""
    records = Q.read_records(spark, tables_dir)
    table = os.path.join(out_dir, "access_log")
    sinks.write_table(AL.access_log_table(records).withColumn("day", utc_date("ts")), table,
                      partition_by=["day"])
    sinks.write_table(AL.unparsed_lines(records), os.path.join(out_dir, "quarantine"))
    return spark.read.parquet(table)


def _publish_alerts(alerts: DataFrame, table: str, target: str | KafkaTopic) -> DataFrame:
    sinks.write_table(alerts, table)
    written = alerts.sparkSession.read.parquet(table)
    sinks.write_topic(alert_records(written), target)
    return written


def late_corrections_job(spark: SparkSession, tables_dir: str, out_dir: str,
                         alert_topic: str | KafkaTopic | None = None) -> DataFrame:
    """Write the rate alerts that late records hid, and publish them to the alert topic."""
    return _publish_alerts(Q.late_alert_corrections(spark, tables_dir), os.path.join(out_dir, "alerts"),
                           alert_topic or os.path.join(out_dir, "alert_topic"))


def split_bursts_job(spark: SparkSession, tables_dir: str, out_dir: str,
                     alert_topic: str | KafkaTopic | None = None) -> DataFrame:
    """Write the rate alerts that window borders hid, and publish them to the alert topic."""
    return _publish_alerts(Q.split_burst_alerts(spark, tables_dir), os.path.join(out_dir, "alerts"),
                           alert_topic or os.path.join(out_dir, "alert_topic"))


def missed_blocklist_job(spark: SparkSession, tables_dir: str, out_dir: str,
                         alert_topic: str | KafkaTopic | None = None) -> DataFrame:
    """Write the fraud alerts that padded or range entries missed, and publish them to the alert topic."""
    return _publish_alerts(Q.missed_blocklist_alerts(spark, tables_dir), os.path.join(out_dir, "alerts"),
                           alert_topic or os.path.join(out_dir, "alert_topic"))


def republish_lines_job(spark: SparkSession, tables_dir: str, out_dir: str,
                        log_topic: str | KafkaTopic | None = None) -> DataFrame:
    """Report log-file lines that never reached the log topic (``unpublished``) and send them again."""
    report = os.path.join(out_dir, "unpublished")
    sinks.write_table(Q.unpublished_log_lines(spark, tables_dir), report)
    written = spark.read.parquet(report)
    sinks.write_topic(lines_to_republish(written), log_topic or os.path.join(out_dir, "log_topic"))
    return written


def screen_files_job(spark: SparkSession, tables_dir: str, out_dir: str,
                     alert_topic: str | KafkaTopic | None = None) -> DataFrame:
    """Screen archived log files: alerts to a table and the alert topic, malformed lines to quarantine."""
    lines = Q.ingest_log_files(spark, tables_dir)
    sinks.write_table(K.malformed_logs(lines), os.path.join(out_dir, "quarantine"))
    return _publish_alerts(AL.screen_log_lines(lines), os.path.join(out_dir, "alerts"),
                           alert_topic or os.path.join(out_dir, "alert_topic"))


def export_metrics_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the metrics snapshot as one JSON document to ``out_dir``."""
    s = Q.screening(spark, tables_dir)
    sinks.write_json_document(M.snapshot_json(s.snapshot()), out_dir)
    s.release()
    return spark.read.text(out_dir)


def publish_log_files_job(spark: SparkSession, tables_dir: str,
                          target: str | KafkaTopic) -> DataFrame:
    """Publish the counted lines of landed log files, key null, in line order per file.

    A Kafka topic gets each file from one task. In a folder, the lines are
    range-partitioned on ``(path, line_no)``, so no file has to fit one task there.
    """
    lines = Q.ingest_log_files(spark, tables_dir)
    if isinstance(target, KafkaTopic):
        sinks.publish_files(lines, target)
        return lines
    n = max(1, spark.sparkContext.defaultParallelism)
    ordered = lines.repartitionByRange(n, "path", "line_no").sortWithinPartitions("path", "line_no")
    sinks.write_table(ordered.select("path", "line_no", "key", "value"), target)
    return spark.read.parquet(target)
