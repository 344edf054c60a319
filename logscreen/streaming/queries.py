"""Live jobs, and the same jobs as functions of ``(spark, tables_dir)``.

:func:`run_screening` runs all live stages of each micro-batch in turn, under
one checkpoint; :func:`run_file_ingest` publishes landed files. The functions of
``(spark, tables_dir)`` replay a landed table with an ``availableNow`` trigger
in a fresh folder below the session's checkpoint folder, and return the
result that the job left there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logscreen.operators.fraud import Scanner, fraud_alerts
from logscreen.sources.sinks import KafkaTopic
from logscreen.sources.topic import table_path
from logscreen.streaming import metrics as M
from logscreen.streaming.alerts import ALERT_SCHEMA, alert_batch
from logscreen.streaming.ingest import PUBLISHED_SCHEMA, publish_batch
from logscreen.streaming.runs import file_stream_path, new_run_dir, read_batches, run_until_drained
from logscreen.streaming.screen import SCREENED_SCHEMA, screen_batch
from logscreen.streaming.windows import COUNT_UPDATE_SCHEMA, count_batch, final_counts

# Column layout of a landed topic (that of Spark's message-topic source).
LANDED_TOPIC_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                       "timestamp timestamp, timestampType int")
# Column layout of landed log-file lines.
LANDED_LINES_SCHEMA = "path string, line_no bigint, value string, file_modified_at timestamp"
# File sources skip files a week older than the newest one unless told otherwise.
ANY_AGE = "36500d"
# Metric deltas are folded together once in this many batches.
COMPACT_EVERY = 100


def read_landed_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None,
                       schema: str = LANDED_TOPIC_SCHEMA) -> DataFrame:
    """A landed table (a folder of Parquet files, or one file) as a stream."""
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(file_stream_path(spark, path))


def _start(stream: DataFrame, handle, out_dir: str, available_now: bool, interval: str | None) -> StreamingQuery:
    """Start draining and stopping (``availableNow``), on a processing-time trigger, or at once."""
    writer = stream.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint").foreachBatch(handle)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def run_screening(landed_stream: DataFrame, out_dir: str, window_seconds: int = 20, threshold: int = 5,
                  grace_seconds: int = 0, scanner: Scanner | None = None, blocklist: DataFrame | None = None,
                  rate_rule: bool = True, alerting: bool = True, alert_topic: KafkaTopic | None = None, json_export: bool = False,
                  available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Screen the live topic: records, window counts, alerts and metrics, all under ``out_dir``.

    Tables: ``screened``, ``window_updates``, ``alerts``, ``alert_topic`` (or
    the given Kafka topic), ``audit_log`` and ``metrics``, the last with a
    JSON document for each batch if ``json_export`` is set. Without ``rate_rule``
    no windows are counted; without ``alerting`` counts are the last table.
    A restart with the same ``out_dir`` resumes, and a batch repeated after a
    failure changes nothing.
    """
    metrics_dir = f"{out_dir}/metrics"

    def handle(batch: DataFrame, batch_id: int) -> None:
        screened = screen_batch(batch, batch_id, out_dir, window_seconds, grace_seconds, scanner, blocklist)
        updates = count_batch(screened, batch_id, out_dir, window_seconds) if rate_rule else None
        if not alerting:
            return
        alerts = alert_batch(screened, updates, batch_id, out_dir, threshold, alert_topic)
        M.metrics_batch(screened, alerts, batch_id, metrics_dir)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            M.compact_metrics(batch.sparkSession, metrics_dir)
        if json_export:
            M.publish_snapshot(batch.sparkSession, metrics_dir, batch_id)

    return _start(landed_stream, handle, out_dir, available_now, interval)


def run_file_ingest(landed_stream: DataFrame, out_dir: str, log_topic: KafkaTopic | None = None,
                    available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Publish log-file lines to ``published`` under ``out_dir``, and to ``log_topic``, as landings arrive.

    The stream is one of landed lines, or one of new raw files as
    :func:`~logscreen.sources.files.read_log_lines` gives it.
    """
    return _start(landed_stream, lambda batch, batch_id: publish_batch(batch, batch_id, out_dir, log_topic), out_dir,
                  available_now, interval)


def _replayed(spark: SparkSession, tables_dir: str, name: str, **settings) -> str:
    out_dir = new_run_dir(spark, name)
    landed = read_landed_stream(spark, table_path(tables_dir, "log_topic_records"))
    run_until_drained(run_screening(landed, out_dir, available_now=True, **settings))
    return out_dir


def stream_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window counts kept current on the replayed topic; the last count of each window."""
    out_dir = _replayed(spark, tables_dir, "window-counts", alerting=False)
    return final_counts(read_batches(spark, f"{out_dir}/window_updates", COUNT_UPDATE_SCHEMA))


def stream_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of both rules emitted on the replayed topic, as written to the alert table."""
    return read_batches(spark, f"{_replayed(spark, tables_dir, 'alerts')}/alerts", ALERT_SCHEMA)


def stream_blocklist_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud alerts on the replayed topic, by the blocklist table instead of the built-in octets."""
    blocklist = spark.read.parquet(table_path(tables_dir, "octet_blocklist"))
    out_dir = _replayed(spark, tables_dir, "blocklist", blocklist=blocklist, rate_rule=False)
    return fraud_alerts(read_batches(spark, f"{out_dir}/screened", SCREENED_SCHEMA)).select(
        "partition", "offset", "ts", "ip", "first_octet", "message")


def stream_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metrics snapshot maintained by the live job, after the replay drains."""
    return M.read_snapshot(spark, f"{_replayed(spark, tables_dir, 'metrics')}/metrics")


def stream_export_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live metrics as the JSON document that the job last published."""
    return M.read_document(spark, f"{_replayed(spark, tables_dir, 'export', json_export=True)}/metrics")


def stream_ingest_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every distinct landing, as published by the live ingest job."""
    out_dir = new_run_dir(spark, "ingest")
    lines = read_landed_stream(spark, table_path(tables_dir, "log_file_lines"), schema=LANDED_LINES_SCHEMA)
    run_until_drained(run_file_ingest(lines, out_dir, available_now=True))
    return read_batches(spark, f"{out_dir}/published", PUBLISHED_SCHEMA)
