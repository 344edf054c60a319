"""The rate rule: requests per client in tumbling windows (20 seconds by default), and a
per-client rate profile over several window sizes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscreen.functions.clock import window_start as window_start_of
from logscreen.operators.ordering import materialize, position_in_group

WINDOW_KEY = ["ip", "window_start"]
DEFAULT_WINDOW_SECONDS = 20
DEFAULT_THRESHOLD = 5


def counted_records(late: DataFrame) -> DataFrame:
    """Keyed records that count for the rate rule: not late."""
    return late.where(~F.col("is_late"))


def window_counts(counted: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """``ip, window_start, window_end, requests, ts`` per client window.

    ``ts`` is the latest record time among the counted records. The aggregate
    runs partially before the shuffle, so a busy client costs one shuffled
    row per window and map task.
    """
    if "window_start" not in counted.columns:
        counted = counted.withColumn("window_start", window_start_of("ts", window_seconds))
    counts = counted.groupBy(*WINDOW_KEY).agg(
        F.count(F.lit(1)).alias("requests"), F.max("ts").alias("ts"))
    return counts.withColumn(
        "window_end", F.col("window_start") + F.expr(f"INTERVAL {window_seconds} SECONDS"))


def window_counts_all_rows(keyed: DataFrame,
                           window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Window counts over every keyed record, late ones included (backfills)."""
    return window_counts(keyed.where(F.col("ip").isNotNull()), window_seconds)


def suspicious_ips(counts: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Client windows with more than ``threshold`` requests."""
    return counts.where(F.col("requests") > threshold)


def suspicious_message(ip="ip", requests="requests"):
    """``Suspicious IP: <ip> | Requests: <n>``."""
    return F.concat(F.lit("Suspicious IP: "), F.col(ip), F.lit(" | Requests: "),
                    F.col(requests).cast("string"))


def suspicious_alerts(suspicious: DataFrame) -> DataFrame:
    """One message per client window over the threshold."""
    return suspicious.withColumn("message", suspicious_message())


def running_window_counts(counted: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                          num_ranges: int | None = None,
                          save: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """Each counted record with ``running_requests``: its 1-based position in its window.

    Records of one ``(ip, window_start)`` are ordered by ``ts, partition,
    offset``. However many requests a client sends in one moment, they are spread
    over ranges of that order (see :func:`~logscreen.operators.ordering.position_in_group`).
    """
    if "window_start" not in counted.columns:
        counted = counted.withColumn("window_start", window_start_of("ts", window_seconds))
    return position_in_group(counted, WINDOW_KEY, ["ts", "partition", "offset"], "running_requests",
                             num_ranges, save)


def client_rate_profile(keyed: DataFrame, sizes: tuple[int, ...] = (20, 60, 300)) -> DataFrame:
    """Per client: ``records`` and the peak requests in tumbling windows of each size.

    Helps choose the window and threshold of the rate rule against real
    traffic. Every keyed record counts, late ones included. Each record is
    expanded to its window of every size before a partial aggregate, so all
    sizes share one shuffle; columns are named ``peak_<size>s``.
    """
    rows = keyed.where(F.col("ip").isNotNull())
    windows = F.array(*[F.struct(F.lit(s).alias("size"), window_start_of("ts", s).alias("start"))
                        for s in sizes])
    per_window = (rows.select("ip", F.explode(windows).alias("w"))
                  .groupBy("ip", F.col("w.size").alias("size"), F.col("w.start").alias("start"))
                  .agg(F.count(F.lit(1)).alias("n")))
    first = sizes[0]
    peaks = [F.max(F.when(F.col("size") == s, F.col("n"))).alias(f"peak_{s}s") for s in sizes]
    # Every record lies in exactly one window of the first size.
    records = F.sum(F.when(F.col("size") == first, F.col("n"))).cast("bigint").alias("records")
    return per_window.groupBy("ip").agg(records, *peaks)
