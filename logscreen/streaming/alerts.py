"""Alerts of one micro-batch: to the alert table, the alert topic and the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logscreen.operators.alerts import ALERT_COLUMNS, alert_records, fraud_alert_rows, suspicious_alert_rows
from logscreen.operators.fraud import fraud_alerts
from logscreen.operators.windows import suspicious_alerts, suspicious_ips
from logscreen.sources.sinks import KafkaTopic, write_audit_log, write_topic
from logscreen.streaming.runs import once, write_batch

ALERT_SCHEMA = ("type string, ip string, message string, ts timestamp, partition int, "
                "offset bigint, window_start timestamp, requests bigint")


def alert_batch(screened: DataFrame, updates: DataFrame | None, batch_id: int, out_dir: str,
                threshold: int = 5, topic: KafkaTopic | None = None) -> DataFrame:
    """Write and return a fraud alert per flagged record and one per count above ``threshold``.

    A window alerts whenever a batch raises its count above the threshold, so
    ``n`` requests give between 1 and ``n - threshold`` alerts, the last with
    the final count. Each output gets a finished batch once. A Kafka
    ``topic`` may get a batch again if the job stops while sending it; each alert
    carries an identity by which readers can drop the repeats.
    """
    alerts = fraud_alert_rows(fraud_alerts(screened))
    if updates is not None:
        alerts = alerts.unionByName(suspicious_alert_rows(suspicious_alerts(suspicious_ips(updates, threshold))))
    written = write_batch(alerts.select(*ALERT_COLUMNS), f"{out_dir}/alerts", batch_id)
    rows = alert_records(written)
    spark = written.sparkSession
    once(spark, f"{out_dir}/alert_topic", batch_id, lambda folder: write_topic(rows, topic or folder))
    once(spark, f"{out_dir}/audit_log", batch_id, lambda folder: write_audit_log(written, folder))
    return written
