"""Merged alert stream and the dashboard's alert feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscreen.functions.clock import hour_start, time_of_day
from logscreen.operators.windows import suspicious_message

ALERT_COLUMNS = ["type", "ip", "message", "ts", "partition", "offset", "window_start", "requests"]
FEED_DETAILS = {"FRAUD": "Fraud IP detected", "SUSPICIOUS": "Too many requests"}


def fraud_alert_rows(fraud: DataFrame) -> DataFrame:
    """Fraud alerts in the merged layout (no window, no request count)."""
    return fraud.select(
        F.lit("FRAUD").alias("type"), "ip", "message", "ts", "partition", "offset",
        F.lit(None).cast("timestamp").alias("window_start"),
        F.lit(None).cast("bigint").alias("requests"))


def suspicious_alert_rows(suspicious: DataFrame) -> DataFrame:
    """Suspicious alerts in the merged layout (no record coordinates)."""
    return suspicious.select(
        F.lit("SUSPICIOUS").alias("type"), "ip", "message", "ts",
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        "window_start", F.col("requests").cast("bigint").alias("requests"))


def per_record_suspicious_rows(running: DataFrame, threshold: int = 5) -> DataFrame:
    """One suspicious alert per counted request past the threshold in its window."""
    return (running.where(F.col("running_requests") > threshold)
            .select(F.lit("SUSPICIOUS").alias("type"), "ip",
                    suspicious_message(requests="running_requests").alias("message"),
                    "ts", "partition", "offset", "window_start",
                    F.col("running_requests").alias("requests")))


def merge_alerts(fraud_rows: DataFrame, suspicious_rows: DataFrame) -> DataFrame:
    """``UNION ALL`` of both kinds; the rules are independent and nothing is deduplicated."""
    return fraud_rows.select(*ALERT_COLUMNS).unionByName(suspicious_rows.select(*ALERT_COLUMNS))


ALERT_ID = "alert-id"


def alert_records(alerts: DataFrame) -> DataFrame:
    """Alerts as topic records: ``key`` the client, ``value`` the message, ``headers`` the alert's identity.

    The identity comes from the values of all the alert's columns, so an alert that
    is sent again has the same one.
    """
    values = [(F.unix_micros(name) if kind == "timestamp" else F.col(name)).cast("string") for name, kind in alerts.dtypes]
    identity = F.sha2(F.concat_ws(" ", *[F.coalesce(value, F.lit("-")) for value in values]), 256)
    return alerts.select(F.col("ip").alias("key"), F.col("message").alias("value"), F.array(
        F.struct(F.lit(ALERT_ID).alias("key"), identity.cast("binary").alias("value"))).alias("headers"))


def distinct_alerts(received: DataFrame) -> DataFrame:
    """Records of the alert topic, read with their headers, without alerts that were sent again.

    Records without an identity are all kept.
    """
    identity = F.filter("headers", lambda header: header["key"] == ALERT_ID)
    identity = F.when(F.size(identity) > 0, F.hex(identity[0]["value"]))
    own = F.concat_ws(" ", "topic", "partition", "offset") if "offset" in received.columns else F.uuid()
    return (received.withColumn("_alert", F.coalesce(identity, own)).dropDuplicates(["_alert"]).drop("_alert"))


def alert_feed(alerts: DataFrame) -> DataFrame:
    """Dashboard rows: ``time, type, ip, details`` plus the alert's coordinates."""
    details = F.when(F.col("type") == "FRAUD", F.lit(FEED_DETAILS["FRAUD"])) \
               .when(F.col("type") == "SUSPICIOUS", F.lit(FEED_DETAILS["SUSPICIOUS"]))
    return alerts.select(time_of_day("ts").alias("time"), "type", "ip",
                         details.alias("details"), "ts", "partition", "offset", "window_start")


def recent_alerts(feed: DataFrame, n: int = 20) -> DataFrame:
    """The latest ``n`` feed rows, newest first, numbered by ``position``.

    Newest is by ``ts``; on equal times a suspicious alert counts as newer,
    then the higher partition and offset, then ``ip`` ascending. Spark plans
    this as a distributed top-k; only ``n`` rows reach the final task.
    """
    order = [F.col("ts").desc(), F.col("type").desc(), F.col("partition").desc(),
             F.col("offset").desc(), F.col("ip").asc()]
    top = feed.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "time", "type", "ip", "details", "ts")


def alerts_per_hour(alerts: DataFrame) -> DataFrame:
    """Per UTC hour holding alerts: ``fraud_alerts`` and ``suspicious_alerts``."""
    return (alerts.groupBy(hour_start("ts").alias("hour"))
            .agg(F.count_if(F.col("type") == "FRAUD").alias("fraud_alerts"),
                 F.count_if(F.col("type") == "SUSPICIOUS").alias("suspicious_alerts")))


def dual_rule_ips(fraud: DataFrame, suspicious: DataFrame) -> DataFrame:
    """Clients with both alert kinds, with their count of each."""
    f = fraud.groupBy("ip").agg(F.count(F.lit(1)).alias("fraud_alerts"))
    s = suspicious.groupBy("ip").agg(F.count(F.lit(1)).alias("suspicious_windows"))
    return f.join(s, "ip")
