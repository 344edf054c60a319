"""Each screening result as a function of ``(spark, tables_dir)``.

``tables_dir`` holds the input tables as ``<name>.parquet``:
``log_topic_records`` (the landed log topic), ``log_file_lines`` (landed
raw log files) and ``octet_blocklist`` (a blocklist feed). Every function
returns a DataFrame with flat, named columns. Those that read the screened
records more than once write them to the checkpoint folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscreen.functions.text import text_digest, utf8_text
from logscreen.operators import access_log as AL
from logscreen.operators import anomalies as AN
from logscreen.operators import bursts as B
from logscreen.operators import fraud as FR
from logscreen.operators import investigation as I
from logscreen.operators import keying as K
from logscreen.operators import lateness as L
from logscreen.operators import metrics as M
from logscreen.operators import recovery as R
from logscreen.operators import windows as W
from logscreen.operators.alerts import alerts_per_hour as _alerts_per_hour
from logscreen.operators.alerts import dual_rule_ips as _dual_rule_ips
from logscreen.operators.alerts import per_record_suspicious_rows
from logscreen.operators.ordering import ranges_for
from logscreen.plans.screening import Screening
from logscreen.sources import files as SF
from logscreen.sources import topic as ST

ALERT_COLUMNS = ["type", "ip", "message", "ts", "partition", "offset", "window_start", "requests"]


def read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded log records, one per distinct topic coordinate."""
    landed = ST.read_landed_topic(spark, ST.table_path(tables_dir, "log_topic_records"))
    return ST.decode_records(landed)


def screening(spark: SparkSession, tables_dir: str, **params) -> Screening:
    """The screening dataflow over the landed topic in ``tables_dir``."""
    landed = ST.read_landed_topic(spark, ST.table_path(tables_dir, "log_topic_records"))
    return Screening(landed, **params)


# Records and keys ---------------------------------------------------------------

def decode_log_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed topic without re-landed copies, keys and lines decoded as UTF-8."""
    return read_records(spark, tables_dir).select("partition", "offset", "ts", "key", "value")


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records landed more than once, with their number of copies."""
    landed = ST.read_landed_topic(spark, ST.table_path(tables_dir, "log_topic_records"))
    return ST.duplicate_deliveries(landed)


def key_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record keyed by its client address."""
    return screening(spark, tables_dir, share=False).keyed.select("partition", "offset", "ts", "ip")


def malformed_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty or malformed records with the reason, for quarantine."""
    return screening(spark, tables_dir).malformed.select(
        "partition", "offset", "ts", "key", "value", "reason")


def malformed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined records per reason, and how many carried a key."""
    return K.malformed_summary(screening(spark, tables_dir).malformed)


# Fraud rule ---------------------------------------------------------------------

def flag_fraud(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's first octet and whether it is on the default blocklist."""
    return screening(spark, tables_dir, share=False).flagged.select(
        "partition", "offset", "ts", "first_octet", "is_fraud")


def reserved_octet_scanner(octet):
    """Example scanner: first octets of the multicast and reserved ranges (224-255)."""
    number = octet.try_cast("int")
    plain = octet.rlike("^[1-9][0-9]{0,2}$")
    return plain & number.between(224, 255)


def custom_scanner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records flagged by a caller-supplied predicate on the first octet.

    Registered with :func:`reserved_octet_scanner`; any ``Column -> Column``
    predicate, including a ``pandas_udf``, can take its place.
    """
    s = screening(spark, tables_dir, scanner=reserved_octet_scanner, share=False)
    return s.flagged.select("partition", "offset", "ts", "first_octet", "is_fraud")


def fraud_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose first octet is listed in the blocklist table."""
    blocklist = spark.read.parquet(ST.table_path(tables_dir, "octet_blocklist"))
    flagged = screening(spark, tables_dir, share=False).flagged
    return FR.fraud_logs(flagged, blocklist).select(
        "partition", "offset", "ts", "ip", "first_octet")


def blocklist_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which blocklist entries match log records, and how often."""
    blocklist = spark.read.parquet(ST.table_path(tables_dir, "octet_blocklist"))
    return FR.blocklist_hits(screening(spark, tables_dir, share=False).flagged, blocklist)


def fraud_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``Fraud IP`` message per blocklisted record."""
    return screening(spark, tables_dir, share=False).fraud_alerts.select(
        "partition", "offset", "ts", "ip", "message")


def fraud_octet_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocklist hits and distinct clients per blocked first octet."""
    return FR.fraud_octet_counts(screening(spark, tables_dir, share=False).flagged)


def fraud_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of records that hit the fraud rule."""
    return M.fraud_count(screening(spark, tables_dir, share=False).flagged)


def total_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of records received."""
    return M.total_logs(screening(spark, tables_dir, share=False).arrivals)


def fraud_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud lines as a percentage of all lines, as a number and as text."""
    return M.fraud_rate(screening(spark, tables_dir, share=False).flagged)


# Lateness and the rate rule -----------------------------------------------------

def flag_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed records marked late when their window had closed on arrival."""
    return screening(spark, tables_dir).late.select(
        "partition", "offset", "ts", "ip", "window_start", "stream_time", "is_late")


def late_row_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed and late records and the worst delay per topic partition."""
    return L.late_row_summary(screening(spark, tables_dir).late)


def window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per client per 20-second window, late records left out."""
    return screening(spark, tables_dir, share_counts=False).window_counts.select(
        "ip", "window_start", "window_end", "requests")


def window_counts_all_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per client per 20-second window over every keyed record."""
    return screening(spark, tables_dir, share=False).window_counts_all_rows.select(
        "ip", "window_start", "window_end", "requests")


def client_rate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: records and peak requests in 20-second, 1-minute and 5-minute windows."""
    return W.client_rate_profile(screening(spark, tables_dir, share=False).keyed)


def suspicious_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client windows with more than five requests."""
    return screening(spark, tables_dir, share_counts=False).suspicious.select(
        "ip", "window_start", "window_end", "requests")


def suspicious_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``Suspicious IP`` message per client window over the threshold."""
    return screening(spark, tables_dir, share_counts=False).suspicious_alerts.select(
        "ip", "window_start", "requests", "ts", "message")


def running_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each counted request's position within its client window."""
    return screening(spark, tables_dir).running_window_counts.select(
        "partition", "offset", "ip", "window_start", "running_requests")


# Alerts -------------------------------------------------------------------------

def detect_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both rules merged: a fraud alert per blocklisted line, a suspicious one per window."""
    return screening(spark, tables_dir, share_counts=False).alerts.select(*ALERT_COLUMNS)


def alert_topic_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert topic's records as published: ``key`` the client, ``value`` the message."""
    s = screening(spark, tables_dir, share_counts=False)
    return s.alert_topic_rows()


def detect_alerts_per_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`detect_alerts`, with a suspicious alert per request past the fifth."""
    return screening(spark, tables_dir).alerts_per_record.select(*ALERT_COLUMNS)


def alert_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alert as a dashboard feed row."""
    return screening(spark, tables_dir, share_counts=False).feed


def recent_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most recent alerts, newest first."""
    return screening(spark, tables_dir, share_counts=False).recent_alerts


def alerts_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of each type per UTC hour."""
    return _alerts_per_hour(screening(spark, tables_dir, share_counts=False).alerts)


def dual_rule_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients that raised both a fraud alert and a suspicious alert."""
    s = screening(spark, tables_dir, share_counts=False)
    return _dual_rule_ips(s.fraud_alerts, s.suspicious_alerts)


def top_fraud_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every client ranked by its number of blocklisted lines."""
    return M.ranking(screening(spark, tables_dir, share=False).fraud_ip_counts)


def top_suspicious_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every client ranked by its number of suspicious windows."""
    return M.ranking(screening(spark, tables_dir, share_counts=False).suspicious_ip_counts)


def suspicious_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of suspicious alerts, one per window over the threshold."""
    return M.suspicious_count(screening(spark, tables_dir, share_counts=False).suspicious)


def ip_alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: requests, late requests, alerts, peak window, first and last seen."""
    return M.ip_alert_summary(screening(spark, tables_dir).late)


def late_alert_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client windows that pass the rate limit only with their late requests, as missed alerts."""
    return I.late_alert_corrections(screening(spark, tables_dir, share=False).late).select(
        "ip", "window_start", "requests", "counted_requests", "message")


def split_burst_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate alerts for bursts that the border between two windows hides."""
    return B.split_burst_alerts(screening(spark, tables_dir).keyed).select(
        "ip", "window_start", "ts", "requests", "message")


def network_burst_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks over the rate limit in a window while each of their clients stays within it."""
    return B.network_bursts(screening(spark, tables_dir, share=False).window_counts)


def missed_blocklist_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud alerts missed because an entry or an address is padded, zero-filled or a range."""
    blocklist = spark.read.parquet(ST.table_path(tables_dir, "octet_blocklist"))
    return R.missed_blocklist_alerts(screening(spark, tables_dir).flagged, blocklist).select(
        "partition", "offset", "ts", "ip", "address", "message")


def blocking_trial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What blocking each client for ten minutes after a rate alert would have refused."""
    s = screening(spark, tables_dir)
    return B.blocking_trial(s.keyed, per_record_suspicious_rows(s.running_window_counts, s.threshold))


# Investigation ------------------------------------------------------------------

def access_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's access-log lines as typed columns."""
    return AL.access_log_table(read_records(spark, tables_dir))


def alert_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's alerts merged into incidents that over five quiet minutes separate."""
    return I.alert_incidents(screening(spark, tables_dir, share_counts=False).alerts)


def alerted_client_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each alerted client did on the site: requests, errors, paths and agents."""
    return I.alerted_client_activity(screening(spark, tables_dir, share_counts=False).alerts,
                                     access_log_table(spark, tables_dir))


def client_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unusual each client's behaviour is, and whether either rule raised an alert for it."""
    alerted = screening(spark, tables_dir, share_counts=False).alerts.select("ip", F.lit(True).alias("alerted")).distinct()
    scores = AN.anomaly_scores(AN.client_traits(access_log_table(spark, tables_dir)))
    return scores.join(alerted, "ip", "left").fillna(False, ["alerted"])


def blocklist_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlisted first octets behind rate alerts, with every client that listing them would block."""
    s = screening(spark, tables_dir, share_counts=False)
    blocklist = spark.read.parquet(ST.table_path(tables_dir, "octet_blocklist"))
    return I.blocklist_candidates(s.flagged, s.suspicious, blocklist)


# Metrics ------------------------------------------------------------------------

def activity_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative record count after each record, oldest first."""
    s = screening(spark, tables_dir, share=False)
    return M.activity_timeline(s.arrivals, s.ranges)


def activity_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per minute and the running total."""
    return M.activity_by_minute(screening(spark, tables_dir, share=False).arrivals)


def daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day totals, fraud lines, fraud rate and suspicious windows."""
    s = screening(spark, tables_dir, share_counts=False)
    return M.daily_metrics(s.flagged, s.suspicious)


def metrics_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's eight metrics in one row."""
    return screening(spark, tables_dir).snapshot()


def export_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metrics snapshot as one JSON document."""
    return M.snapshot_json(screening(spark, tables_dir).snapshot())


# Raw log files ------------------------------------------------------------------

def ingest_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines to publish to the log topic: latest landing per file, unchanged, no key."""
    lines = SF.read_log_file_lines(spark, ST.table_path(tables_dir, "log_file_lines"))
    return SF.counted_landing_lines(lines)


def file_ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, empty, malformed and default-blocklist lines."""
    return SF.file_ingest_summary(ingest_log_files(spark, tables_dir))


def screen_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of both rules over archived log files, by the time written in each line."""
    return AL.screen_log_lines(ingest_log_files(spark, tables_dir))


# Lost on the way ----------------------------------------------------------------

def landing_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset ranges missing from the landed topic."""
    return R.landing_gaps(screening(spark, tables_dir, share=False).arrivals).drop("topic")


def unpublished_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-file lines that never reached the topic, with how often each is missing.

    Copies are dropped and lines counted by the digests of their texts, in as many
    parts as the number of rows asks for, so that no task holds more as the tables
    grow. Only missing lines get their text back, from the shuffle that dropped the copies.
    """
    lines = SF.read_log_file_lines(spark, ST.table_path(tables_dir, "log_file_lines"))
    landed = ST.read_landed_topic(spark, ST.table_path(tables_dir, "log_topic_records"))
    line_parts, record_parts = (ranges_for(t.count(), spark, range_rows=500_000) for t in (lines, landed))
    counted = SF.counted_landing_lines(lines, line_parts).withColumnRenamed("place", "path")
    # Records are decoded as text, so their digests are written as text and go back to bytes afterwards.
    digests = landed.dropna(subset=["value"]).withColumn("value", F.base64(text_digest(utf8_text("value"))))
    records = ST.decode_records(digests.repartition(record_parts, *ST.RECORD_KEY)).select(
        F.coalesce(F.unbase64("value"), F.lit("").cast("binary")).alias("value"))
    return R.with_texts(R.unpublished_lines(counted, records), SF.dealt_lines(lines, line_parts))
