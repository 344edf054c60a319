"""The detector's dataflow over one landed log topic.

::

    landed ─ first token ─ key_by_ip ─ flag_fraud ─ slim records ─┬─ fraud alerts ──────────────┐
                                                                  ├─ flag_late ─ window counts ─┼─ alerts ─ feed ─ metrics
    landed ─ full text ─ malformed (quarantine)                   └─ totals, activity          ┘

Every stage is a DataFrame built once per :class:`Screening`. Where several
later stages read the slim records or the window counts, these are written to
the checkpoint folder when first asked for; :meth:`Screening.release` removes
them. Everything else is lazy.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscreen.operators import alerts as A
from logscreen.operators import fraud as FR
from logscreen.operators import keying as K
from logscreen.operators import lateness as L
from logscreen.operators import metrics as M
from logscreen.operators import windows as W
from logscreen.operators.ordering import ranges_for
from logscreen.operators.shared import SharedTables
from logscreen.sources.topic import decode_records, decode_tokens


class Screening:
    """Both screening rules and the monitoring metrics over one landed topic.

    ``landed`` is the topic in its landed layout (``key``/``value`` bytes,
    ``topic``, ``partition``, ``offset``, ``timestamp``), possibly with
    re-landed copies.
    Parameters default to the detector's settings: 20-second windows, more
    than five requests, zero grace, the sixteen default octets, a feed of 20.
    ``share`` writes the slim records once so that several stages can read
    them, and ``share_counts`` the window counts (by default as ``share``);
    results with a single reader skip it.
    """

    def __init__(self, landed: DataFrame, window_seconds: int = W.DEFAULT_WINDOW_SECONDS,
                 threshold: int = W.DEFAULT_THRESHOLD, grace_seconds: int = 0,
                 scanner: FR.Scanner | None = None, feed_length: int = 20,
                 block_offsets: int = L.DEFAULT_BLOCK_OFFSETS, share: bool = True,
                 share_counts: bool | None = None):
        self.landed = landed
        self.window_seconds = window_seconds
        self.threshold = threshold
        self.grace_seconds = grace_seconds
        self.scanner = scanner
        self.feed_length = feed_length
        self.block_offsets = block_offsets
        self.share = share
        self.share_counts = share if share_counts is None else share_counts

    @cached_property
    def tables(self) -> SharedTables:
        """The tables written for several stages."""
        return SharedTables(self.spark)

    def release(self) -> None:
        """Remove the shared tables. Results that were not written elsewhere stop working."""
        self.tables.release()

    @property
    def spark(self):
        return self.landed.sparkSession

    @cached_property
    def records(self) -> DataFrame:
        """Decoded records with their full text, one per record."""
        return decode_records(self.landed)

    @cached_property
    def keyed(self) -> DataFrame:
        """One row per record: ``topic, partition, offset, ts, ip``."""
        return self.flagged.select("topic", "partition", "offset", "ts", "ip")

    @cached_property
    def flagged(self) -> DataFrame:
        """One slim row per record: coordinates, ``ts``, ``ip``, ``first_octet``, ``is_fraud``.

        Only the line's first token is decoded, to derive the address and
        octet, and it is dropped before de-duplication, so the shuffle that
        removes re-landed copies moves a few small columns instead of whole
        lines (copies stay identical after the projection). With ``share`` (the default) the
        result is written to the checkpoint folder once and every later stage
        reads these slim rows instead of scanning and decoding the lines
        again; a job that reads it only once can turn that off.
        """
        decoded = decode_tokens(self.landed)
        slim = (FR.flag_fraud(K.key_by_ip(decoded), self.scanner)
                .select("topic", "partition", "offset", "ts", "ip", "first_octet", "is_fraud")
                .distinct())
        return self.tables.save(slim) if self.share else slim

    @cached_property
    def ranges(self) -> int:
        """Ranges for numbering the records. Counting the landed rows reads no column."""
        return ranges_for(self.landed.count(), self.spark)

    @cached_property
    def arrivals(self) -> DataFrame:
        """Coordinates and ``ts`` of each record, for figures that need no line text."""
        return self.landed.select("topic", "partition", "offset",
                                  F.col("timestamp").alias("ts")).distinct()

    @cached_property
    def malformed(self) -> DataFrame:
        return K.malformed_logs(self.records)

    @cached_property
    def late(self) -> DataFrame:
        """Keyed records with ``window_start``, ``stream_time``, ``is_late``, ``is_fraud``."""
        return L.flag_late(self.flagged, self.window_seconds, self.grace_seconds,
                           self.block_offsets)

    @cached_property
    def counted(self) -> DataFrame:
        return W.counted_records(self.late)

    @cached_property
    def window_counts(self) -> DataFrame:
        """Requests per client window without late records, with the latest record time.

        With ``share_counts`` the counts (one row per client window) are written
        once, so the alerts, feed, rankings and metrics that all start here do
        not each recompute lateness.
        """
        counts = W.window_counts(self.counted, self.window_seconds)
        return self.tables.save(counts) if self.share_counts else counts

    @cached_property
    def window_counts_all_rows(self) -> DataFrame:
        return W.window_counts_all_rows(self.keyed, self.window_seconds)

    @cached_property
    def suspicious(self) -> DataFrame:
        return W.suspicious_ips(self.window_counts, self.threshold)

    @cached_property
    def running_window_counts(self) -> DataFrame:
        """Each counted request's position in its window."""
        return W.running_window_counts(self.counted, self.window_seconds, self.ranges, self.tables.save)

    @cached_property
    def fraud_alerts(self) -> DataFrame:
        return FR.fraud_alerts(self.flagged)

    @cached_property
    def suspicious_alerts(self) -> DataFrame:
        return W.suspicious_alerts(self.suspicious)

    @cached_property
    def alerts(self) -> DataFrame:
        """One alert per fraud record and one per client window over the threshold."""
        return A.merge_alerts(A.fraud_alert_rows(self.fraud_alerts),
                              A.suspicious_alert_rows(self.suspicious_alerts))

    @cached_property
    def alerts_per_record(self) -> DataFrame:
        """As :attr:`alerts`, but a suspicious alert for every request past the threshold."""
        return A.merge_alerts(A.fraud_alert_rows(self.fraud_alerts),
                              A.per_record_suspicious_rows(self.running_window_counts,
                                                           self.threshold))

    def alerts_with(self, emit: str = "final") -> DataFrame:
        """Merged alerts under an emission policy for the rate rule.

        ``final`` gives one suspicious alert per window over the threshold
        (the lower bound of a live detector's output); ``per_record`` one per
        request past the threshold (the upper bound).
        """
        if emit == "final":
            return self.alerts
        if emit == "per_record":
            return self.alerts_per_record
        raise ValueError(f"unknown emission policy {emit!r}; use 'final' or 'per_record'")

    @cached_property
    def feed(self) -> DataFrame:
        return A.alert_feed(self.alerts)

    @cached_property
    def recent_alerts(self) -> DataFrame:
        return A.recent_alerts(self.feed, self.feed_length)

    @cached_property
    def fraud_ip_counts(self) -> DataFrame:
        return M.ip_counts(self.fraud_alerts)

    @cached_property
    def suspicious_ip_counts(self) -> DataFrame:
        return M.ip_counts(self.suspicious_alerts)

    def snapshot(self, top_k: int = M.SNAPSHOT_TOP, max_points: int | None = None) -> DataFrame:
        """The one-row metrics snapshot; ``max_points`` keeps the latest activity points."""
        return M.metrics_snapshot(self.spark, self.flagged, self.suspicious,
                                  self.fraud_ip_counts, self.suspicious_ip_counts,
                                  self.recent_alerts, top_k, max_points)

    def alert_topic_rows(self, alerts: DataFrame | None = None) -> DataFrame:
        """Alerts as topic records: ``key`` the client, ``value`` the message."""
        src = self.alerts if alerts is None else alerts
        return src.select(F.col("ip").alias("key"), F.col("message").alias("value"))
