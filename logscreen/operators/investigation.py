"""Follow-up on alerts: incidents, what alerted clients did, and new blocklist entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscreen.functions.clock import window_start
from logscreen.operators.windows import DEFAULT_THRESHOLD, WINDOW_KEY, suspicious_alerts


def _alerts_of(kind: str):
    return F.count_if(F.col("type") == kind)


def alert_incidents(alerts: DataFrame, quiet_seconds: int = 300) -> DataFrame:
    """Each client's alerts merged into incidents that more than ``quiet_seconds`` separate.

    Alerts within one epoch-aligned slice of ``quiet_seconds`` always belong
    together. So they are first summed per client and slice (a partial
    aggregate), and only slices are put in order: a client with millions of
    alerts costs one row per slice of time.
    """
    slices = alerts.groupBy("ip", window_start("ts", quiet_seconds).alias("_slice")).agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
        _alerts_of("FRAUD").alias("fraud_alerts"), _alerts_of("SUSPICIOUS").alias("suspicious_alerts"),
        F.max("requests").alias("peak_requests"))
    in_order = Window.partitionBy("ip").orderBy("_slice")
    quiet = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    first = F.coalesce(quiet > quiet_seconds * 1_000_000, F.lit(True))
    numbered = (slices.withColumn("_first", first.cast("int"))
                .withColumn("_incident", F.sum("_first").over(in_order)))
    return numbered.groupBy("ip", "_incident").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("fraud_alerts").alias("fraud_alerts"),
        F.sum("suspicious_alerts").alias("suspicious_alerts"),
        F.max("peak_requests").alias("peak_requests")).drop("_incident")


def alerted_client_activity(alerts: DataFrame, access_log: DataFrame) -> DataFrame:
    """Per alerted client: its alerts, and its requests, errors, paths and agents.

    Requests are first counted per client and path and per client and agent,
    in one partial aggregate, so a busy client is spread over many groups.
    """
    alerted = alerts.groupBy("ip").agg(_alerts_of("FRAUD").alias("fraud_alerts"),
                                       _alerts_of("SUSPICIOUS").alias("suspicious_alerts"))
    path = F.substring_index("target", "?", 1)
    traits = F.array(F.struct(F.lit("path").alias("trait"), path.alias("text")),
                     F.struct(F.lit("agent").alias("trait"), F.col("agent").alias("text")))
    counts = (access_log.select("ip", "status", F.inline(traits))
              .groupBy("ip", "trait", "text")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") >= 400).alias("errors")))
    is_path = F.col("trait") == "path"
    most = F.min(F.when(is_path, F.struct((-F.col("n")).alias("n"), "text")))
    activity = counts.groupBy("ip").agg(
        F.sum(F.when(is_path, F.col("n"))).alias("requests"),
        F.sum(F.when(is_path, F.col("errors"))).alias("error_responses"),
        F.count_if(is_path).alias("paths"), F.count_if(~is_path).alias("agents"),
        most["text"].alias("top_path"))
    figures = ["requests", "error_responses", "paths", "agents"]
    return (alerted.join(activity, "ip", "left").fillna(0, figures)
            .select("ip", "fraud_alerts", "suspicious_alerts", *figures, "top_path"))


def blocklist_candidates(flagged: DataFrame, suspicious: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Unlisted first octets of clients over the rate limit, with all clients they would block.

    ``blocklist`` entries exclude an octet only when they are the very same text.
    """
    clients = (flagged.where(F.col("first_octet").isNotNull())
               .groupBy("first_octet", "ip").agg(F.count(F.lit(1)).alias("records")))
    windows = suspicious.groupBy("ip").agg(F.count(F.lit(1)).alias("windows"))
    octets = clients.join(windows, "ip", "left").groupBy("first_octet").agg(
        F.count("windows").alias("suspicious_clients"),
        F.coalesce(F.sum("windows"), F.lit(0)).alias("suspicious_windows"),
        F.count(F.lit(1)).alias("clients"), F.sum("records").alias("records"))
    return (octets.where(F.col("suspicious_clients") > 0)
            .join(blocklist.select("first_octet"), "first_octet", "left_anti"))


def late_alert_corrections(late: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Client windows over ``threshold`` only when late records count, with their alert message.

    ``requests`` includes late records, ``counted_requests`` does not.
    """
    counts = late.groupBy(*WINDOW_KEY).agg(F.count(F.lit(1)).alias("requests"),
                                           F.count_if(~F.col("is_late")).alias("counted_requests"))
    missed = counts.where((F.col("requests") > threshold) & (F.col("counted_requests") <= threshold))
    return suspicious_alerts(missed)
