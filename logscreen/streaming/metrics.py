"""Monitoring metrics kept current while the stream runs.

Each micro-batch adds a delta to the metric tables: ``totals`` (records, fraud
lines), ``fraud_ips`` and ``suspicious_ips`` (alerts per client), ``hourly``
(records per UTC hour) and ``recent`` (its latest alerts). From time to time
:func:`compact_metrics` folds all deltas so far into one copy of each table.
:func:`read_snapshot` reads the newest such copy and the later deltas only, so
its cost does not grow with uptime.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscreen.operators.alerts import alert_feed, recent_alerts
from logscreen.operators.metrics import (
    SNAPSHOT_TOP,
    assemble_snapshot,
    hourly_counts,
    ip_counts,
    snapshot_json,
)
from logscreen.streaming.runs import finished_batches, newest_batch, once, read_batches, write_batch

FEED_LENGTH = 20

# Metric tables and the keys their deltas are summed over.
METRIC_TABLES = {"totals": ([], "total_logs bigint, fraud_count bigint"),
                 "fraud_ips": (["ip"], "ip string, count bigint"),
                 "suspicious_ips": (["ip"], "ip string, count bigint"),
                 "hourly": (["hour"], "hour timestamp, n bigint")}
FEED_SCHEMA = ("time string, type string, ip string, details string, ts timestamp, "
               "partition int, offset bigint, window_start timestamp")


def _latest(feed: DataFrame) -> DataFrame:
    """The feed rows that :func:`recent_alerts` can still choose."""
    return feed.orderBy(F.col("ts").desc(), F.col("type").desc(), F.col("partition").desc(),
                        F.col("offset").desc(), "ip").limit(FEED_LENGTH)


def metrics_batch(screened: DataFrame, alerts: DataFrame, batch_id: int, metrics_dir: str) -> None:
    """Write one micro-batch's metric deltas. ``totals`` comes last and completes the batch.

    ``alerts`` has one fraud alert for each flagged record, so the totals are
    summed from the counts already written.
    """
    fraud = write_batch(ip_counts(alerts.where("type = 'FRAUD'")), f"{metrics_dir}/fraud_ips", batch_id)
    write_batch(ip_counts(alerts.where("type = 'SUSPICIOUS'")), f"{metrics_dir}/suspicious_ips", batch_id)
    hourly = write_batch(hourly_counts(screened), f"{metrics_dir}/hourly", batch_id)
    write_batch(_latest(alert_feed(alerts)), f"{metrics_dir}/recent", batch_id)
    counts = hourly.select("n", F.lit(0).alias("fraud")).union(fraud.select(F.lit(0), "count"))
    write_batch(counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total_logs"),
                           F.coalesce(F.sum("fraud"), F.lit(0)).alias("fraud_count")),
                f"{metrics_dir}/totals", batch_id)


def _current_tables(spark: SparkSession, metrics_dir: str) -> tuple[dict[str, DataFrame], int | None]:
    """Every metric table as of the last complete batch, and that batch."""
    folded = newest_batch(spark, f"{metrics_dir}/compacted/totals")
    later = finished_batches(spark, f"{metrics_dir}/totals", since=0 if folded is None else folded + 1)

    def rows(name: str, schema: str) -> DataFrame:
        base = [] if folded is None else [folded]
        return (read_batches(spark, f"{metrics_dir}/compacted/{name}", schema, base)
                .unionByName(read_batches(spark, f"{metrics_dir}/{name}", schema, later)))

    tables = {"recent": _latest(rows("recent", FEED_SCHEMA))}
    for name, (keys, schema) in METRIC_TABLES.items():
        values = [c.split()[0] for c in schema.split(", ") if c.split()[0] not in keys]
        tables[name] = rows(name, schema).groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])
    return tables, max(later, default=folded)


def compact_metrics(spark: SparkSession, metrics_dir: str) -> None:
    """Fold the deltas of all complete batches into one copy of each table.

    ``totals`` is written last: readers use a copy only once that is there.
    """
    tables, last = _current_tables(spark, metrics_dir)
    if last is not None:
        for name in ["recent", "fraud_ips", "suspicious_ips", "hourly", "totals"]:
            write_batch(tables[name], f"{metrics_dir}/compacted/{name}", last)


def read_snapshot(spark: SparkSession, metrics_dir: str, top_k: int = SNAPSHOT_TOP,
                  max_points: int | None = None) -> DataFrame:
    """The current snapshot, in the layout of the batch one.

    ``top_k`` bounds the rankings and ``max_points`` keeps the latest activity points.
    """
    tables, _ = _current_tables(spark, metrics_dir)
    suspicious = tables["suspicious_ips"]
    return assemble_snapshot(
        spark, tables["totals"], suspicious.select(F.col("count").alias("n")), tables["fraud_ips"], suspicious,
        tables["hourly"], recent_alerts(tables["recent"], FEED_LENGTH), top_k, max_points)


def publish_snapshot(spark: SparkSession, metrics_dir: str, batch_id: int) -> None:
    """Write the current snapshot as a JSON document under ``metrics_dir``."""
    document = snapshot_json(read_snapshot(spark, metrics_dir))
    once(spark, f"{metrics_dir}/json", batch_id, document.coalesce(1).write.text)


def read_document(spark: SparkSession, metrics_dir: str) -> DataFrame:
    """The newest JSON document as one row; the current snapshot's if none is published yet."""
    last = newest_batch(spark, f"{metrics_dir}/json")
    if last is None:
        return snapshot_json(read_snapshot(spark, metrics_dir))
    attempt = finished_batches(spark, f"{metrics_dir}/json", [last])[last]
    return spark.read.text(f"{metrics_dir}/json/batch_id={last}/attempt={attempt}").select(
        F.col("value").alias("json"))
