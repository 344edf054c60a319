"""Monitoring metrics: totals, fraud rate, rankings, activity and the snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logscreen.functions.clock import hour_start, time_of_day, utc_date
from logscreen.functions.clock import window_start as window_start_of
from logscreen.functions.rates import percentage, two_decimals
from logscreen.operators.ordering import number_in_order, running_sum

SNAPSHOT_TOP = 20


def total_logs(records: DataFrame) -> DataFrame:
    """Every record, malformed and late ones included."""
    return records.agg(F.count(F.lit(1)).alias("total_logs"))


def fraud_count(flagged: DataFrame) -> DataFrame:
    """Records that hit the fraud rule (lines, not distinct clients)."""
    return flagged.agg(F.count_if("is_fraud").alias("fraud_count"))


def suspicious_count(suspicious: DataFrame) -> DataFrame:
    """Suspicious alerts when each window over the threshold alerts once."""
    return suspicious.agg(F.count(F.lit(1)).alias("suspicious_count"))


def fraud_rate(flagged: DataFrame) -> DataFrame:
    """``total_logs, fraud_count, fraud_rate, fraud_rate_text`` in one row."""
    totals = flagged.agg(F.count(F.lit(1)).alias("total_logs"),
                         F.count_if("is_fraud").alias("fraud_count"))
    rate = percentage("fraud_count", "total_logs")
    return totals.select("total_logs", "fraud_count", rate.alias("fraud_rate"),
                         two_decimals(rate).alias("fraud_rate_text"))


def ip_counts(alerts: DataFrame) -> DataFrame:
    """``ip, count`` over alert rows."""
    return alerts.groupBy("ip").agg(F.count(F.lit(1)).alias("count"))


def ranking(counts: DataFrame, k: int | None = None) -> DataFrame:
    """``rank, ip, count``: count descending, ties by ``ip``.

    Every client is listed unless ``k`` is given; then only the first ``k``,
    taken with a distributed top-k instead of a full numbering.
    """
    order = [F.col("count").desc(), F.col("ip").asc()]
    if k is not None:
        top = counts.orderBy(*order).limit(k)
        return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
                          "ip", "count")
    ranked = number_in_order(counts, order, "rank")
    return ranked.select("rank", "ip", "count")


def activity_timeline(records: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """Cumulative record count after each record, in ``ts, partition, offset`` order.

    ``num_ranges`` is the number of tasks that share the numbering, by default that of shuffle partitions.
    """
    numbered = number_in_order(records.select("topic", "partition", "offset", "ts"),
                               ["ts", "partition", "offset", "topic"], "count", num_ranges)
    return numbered.select("partition", "offset", "ts", time_of_day("ts").alias("time"), "count")


def activity_by_interval(records: DataFrame, seconds: int, name: str = "bucket") -> DataFrame:
    """Records per epoch-aligned interval of ``seconds`` and the running total through it.

    Records are counted per interval with a partial aggregate; the running
    total over intervals is a distributed prefix sum.
    """
    per_bucket = records.groupBy(window_start_of("ts", seconds).alias(name)).agg(
        F.count(F.lit(1)).alias("records"))
    return (running_sum(per_bucket, [name], "records", "cumulative")
            .select(name, "records", F.col("cumulative").cast("bigint").alias("cumulative")))


def activity_by_minute(records: DataFrame) -> DataFrame:
    """Records per UTC minute and the running total through that minute."""
    return activity_by_interval(records, 60, "minute")


def daily_metrics(flagged: DataFrame, suspicious: DataFrame) -> DataFrame:
    """Per UTC day: totals, fraud lines, fraud rate and suspicious windows."""
    days = flagged.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("total_logs"), F.count_if("is_fraud").alias("fraud_count"))
    windows = suspicious.groupBy(utc_date("window_start").alias("day")).agg(
        F.count(F.lit(1)).alias("suspicious_windows"))
    return (days.join(windows, "day", "left")
            .select("day", "total_logs", "fraud_count",
                    percentage("fraud_count", "total_logs").alias("fraud_rate"),
                    F.coalesce("suspicious_windows", F.lit(0)).cast("bigint")
                    .alias("suspicious_windows")))


def ip_alert_summary(late: DataFrame, threshold: int = 5) -> DataFrame:
    """Per keyed client: traffic, late requests, alerts, peak window, first and last seen.

    ``late`` holds every keyed record with ``is_late`` and ``is_fraud``. Records
    are summed per client window first, so a busy client is spread over many groups.
    """
    windows = late.groupBy("ip", "window_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("is_late").alias("late_records"),
        F.count_if("is_fraud").alias("fraud_alerts"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"))
    requests = F.col("records") - F.col("late_records")
    return windows.groupBy("ip").agg(
        F.sum("records").alias("records"),
        F.sum("late_records").alias("late_records"),
        F.sum("fraud_alerts").alias("fraud_alerts"),
        F.count_if(requests > threshold).alias("suspicious_windows"),
        F.max(F.when(requests > 0, requests)).alias("max_window_requests"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"))


def _top_list(counts: DataFrame, k: int):
    """The ``k`` highest ``(ip, count)`` pairs as an ordered array (one-row scalar)."""
    top = counts.orderBy(F.col("count").desc(), F.col("ip").asc()).limit(k)
    keyed = F.struct((-F.col("count")).alias("neg"), F.col("ip"), F.col("count"))
    arr = F.sort_array(F.collect_list(keyed))
    return top.agg(F.transform(arr, lambda e: F.struct(e["ip"].alias("ip"),
                                                       e["count"].alias("count")))).scalar()


def hourly_counts(records: DataFrame) -> DataFrame:
    """``hour, n``: records per UTC hour."""
    return records.groupBy(hour_start("ts").alias("hour")).agg(F.count(F.lit(1)).alias("n"))


def metrics_snapshot(spark: SparkSession, flagged: DataFrame, suspicious: DataFrame,
                     fraud_ip_counts: DataFrame, suspicious_ip_counts: DataFrame,
                     recent: DataFrame, top_k: int = SNAPSHOT_TOP,
                     max_points: int | None = None) -> DataFrame:
    """The dashboard's eight metrics in one row, from the batch dataflow."""
    totals = flagged.agg(F.count(F.lit(1)).alias("total_logs"),
                         F.count_if("is_fraud").alias("fraud_count"))
    n_suspicious = suspicious.agg(F.count(F.lit(1)).alias("n"))
    return assemble_snapshot(spark, totals, n_suspicious, fraud_ip_counts,
                             suspicious_ip_counts, hourly_counts(flagged), recent, top_k,
                             max_points)


def assemble_snapshot(spark: SparkSession, totals: DataFrame, n_suspicious: DataFrame,
                      fraud_ip_counts: DataFrame, suspicious_ip_counts: DataFrame,
                      hourly: DataFrame, recent: DataFrame,
                      top_k: int = SNAPSHOT_TOP, max_points: int | None = None) -> DataFrame:
    """One snapshot row from partial figures, also for empty input.

    ``totals`` (``total_logs, fraud_count``), ``n_suspicious`` (``n``) and
    ``hourly`` (``hour, n``) may hold several partial rows, e.g. one per
    micro-batch; they are summed. ``*_ip_counts`` hold ``ip, count`` (summed
    per ip), ``recent`` the feed rows with ``position``.

    Each piece is a global aggregate used as a scalar subquery, so the
    pieces need no join and the row exists even when every input is empty.
    The rankings and feed are bounded by ``top_k`` and the feed length; the
    activity list has one point per hour, the latest ``max_points`` of them
    when that is given.
    """
    sums = totals.agg(F.struct(
        F.coalesce(F.sum("total_logs"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum("fraud_count"), F.lit(0)).cast("bigint").alias("fraud"))).scalar()
    suspicious_total = n_suspicious.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")).scalar()
    alerts_arr = recent.agg(F.transform(
        F.sort_array(F.collect_list(F.struct("position", "time", "type", "ip", "details"))),
        lambda e: F.struct(e["time"].alias("time"), e["type"].alias("type"),
                           e["ip"].alias("ip"), e["details"].alias("details")))).scalar()
    row = spark.range(1).select(
        sums.alias("_totals"),
        suspicious_total.alias("suspicious_count"),
        _top_list(_summed(fraud_ip_counts), top_k).alias("top_fraud_ips"),
        _top_list(_summed(suspicious_ip_counts), top_k).alias("top_suspicious_ips"),
        _cumulative_hours(hourly, max_points).alias("activity"),
        alerts_arr.alias("alerts"))
    rate = percentage("_totals.fraud", "_totals.total")
    return row.select(
        F.col("_totals.total").alias("total_logs"),
        F.col("_totals.fraud").alias("fraud_count"),
        F.col("suspicious_count"),
        rate.alias("fraud_rate"),
        two_decimals(rate).alias("fraud_rate_text"),
        "top_fraud_ips", "top_suspicious_ips", "activity", "alerts")


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("ip").agg(F.sum("count").cast("bigint").alias("count"))


def _cumulative_hours(hourly: DataFrame, max_points: int | None = None):
    """Cumulative records through each UTC hour, oldest first, labelled in UTC."""
    per_hour = hourly.groupBy("hour").agg(F.sum("n").alias("n"))
    running = per_hour.withColumn(
        "count", F.sum("n").over(Window.orderBy("hour")
                                 .rowsBetween(Window.unboundedPreceding, 0)).cast("bigint"))
    micros = F.unix_micros("hour")
    label = F.format_string(
        "%s %02d:00",
        F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int")).cast("string"),
        F.pmod(F.floor(micros / F.lit(3_600_000_000)), F.lit(24)).cast("int"))
    arr = F.sort_array(F.collect_list(F.struct("hour", label.alias("time"), "count")))
    if max_points is not None:
        arr = F.when(F.size(arr) > max_points, F.slice(arr, -max_points, max_points)).otherwise(arr)
    return running.agg(F.transform(arr, lambda e: F.struct(
        e["time"].alias("time"), e["count"].alias("count")))).scalar()


SNAPSHOT_JSON_NAMES = {
    "total_logs": "totalLogs", "fraud_count": "fraudCount",
    "suspicious_count": "suspiciousCount", "fraud_rate": "fraudRate",
    "top_fraud_ips": "topFraudIPs", "top_suspicious_ips": "topSuspiciousIPs",
    "activity": "activity", "alerts": "alerts",
}


def snapshot_json(snapshot: DataFrame) -> DataFrame:
    """The snapshot as one JSON document in the metrics endpoint's field layout."""
    fields = [F.col(src).alias(dst) for src, dst in SNAPSHOT_JSON_NAMES.items()]
    return snapshot.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
                           .alias("json"))
