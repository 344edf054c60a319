"""Bursts that fixed windows per client miss, and what blocking after an alert would do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscreen.functions.addresses import network
from logscreen.functions.clock import window_start
from logscreen.operators.investigation import alert_incidents
from logscreen.operators.windows import (
    DEFAULT_THRESHOLD,
    DEFAULT_WINDOW_SECONDS,
    WINDOW_KEY,
    suspicious_alerts,
    window_counts_all_rows,
)


def split_burst_alerts(keyed: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                       threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Rate alerts for bursts across the border of two windows that both stay within ``threshold``.

    A burst is any stretch of ``window_seconds`` up to and including a record.
    ``requests`` is the most that a burst ending in the window holds, ``ts`` the
    end of the first one over the threshold. Late records count.

    Window counts pick the few pairs of neighbouring windows that can hold such a
    burst. Only their records, at most ``2 * threshold`` for each pair, are put in order.
    """
    step = F.expr(f"INTERVAL {window_seconds} SECONDS")
    counts = window_counts_all_rows(keyed, window_seconds)
    none = F.lit(0).cast("bigint")
    pairs = (counts.select("ip", "window_start", F.col("requests").alias("own"), none.alias("before"))
             .union(counts.select("ip", F.col("window_start") + step, none, "requests"))
             .groupBy(*WINDOW_KEY).agg(F.sum("own").alias("own"), F.sum("before").alias("before"))
             .where((F.col("own") <= threshold) & (F.col("before") <= threshold)
                    & (F.col("own") + F.col("before") > threshold)))
    start = window_start("ts", window_seconds)
    near = keyed.select("ip", F.unix_micros("ts").alias("at"), F.explode(F.array(start, start + step)).alias("window_start"))
    times = (near.join(pairs, WINDOW_KEY, "left_semi").groupBy(*WINDOW_KEY)
             .agg(F.array_sort(F.collect_list("at")).alias("times")))

    def burst(end):
        held = F.filter("times", lambda t: (t > end - window_seconds * 1_000_000) & (t <= end))
        return F.struct(F.size(held).cast("bigint").alias("requests"), end.alias("at"))

    ends = F.filter("times", lambda t: t >= F.unix_micros("window_start"))
    bursts = F.filter(F.transform(ends, burst), lambda b: b["requests"] > threshold)
    found = times.select(*WINDOW_KEY, bursts.alias("bursts")).where(F.size("bursts") > 0)
    return suspicious_alerts(found.select(*WINDOW_KEY, F.timestamp_micros(F.col("bursts")[0]["at"]).alias("ts"),
                                          F.array_max("bursts.requests").alias("requests")))


def network_bursts(counts: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Networks over ``threshold`` in a window in which each of their clients stays within it.

    ``counts`` has one row per client window. Clients whose text is no address are left out.
    """
    return (counts.select(network(F.col("ip")).alias("network"), "window_start", "requests")
            .where(F.col("network").isNotNull()).groupBy("network", "window_start")
            .agg(F.count(F.lit(1)).alias("clients"), F.sum("requests").alias("requests"),
                 F.max("requests").alias("most"))
            .where((F.col("requests") > threshold) & (F.col("most") <= threshold)).drop("most"))


def blocking_trial(keyed: DataFrame, alerts: DataFrame, block_seconds: int = 600) -> DataFrame:
    """Per alerted client: all its requests, those that blocking would have refused, and the number of blocks.

    Every alert blocks its client for ``block_seconds``, starting right after it;
    an alert during a block prolongs it. Blocks of one client never overlap. They
    and the records meet by client and slice of time, so a busy client is spread
    over many groups.
    """
    def time_slice(ts):
        return F.floor(F.unix_micros(ts) / F.lit(block_seconds * 1_000_000))

    blocks = alert_incidents(alerts, block_seconds).select(
        "ip", "started_at", (F.col("ended_at") + F.expr(f"INTERVAL {block_seconds} SECONDS")).alias("until"))
    spread = blocks.select("*", F.explode(F.sequence(time_slice("started_at"), time_slice("until"))).alias("slice"))
    moments = (keyed.where(F.col("ip").isNotNull()).groupBy("ip", "ts").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("slice", time_slice("ts")))
    r, b = moments.alias("r"), spread.alias("b")
    judged = r.join(b, (F.col("r.ip") == F.col("b.ip")) & (F.col("r.slice") == F.col("b.slice"))
                    & (F.col("ts") > F.col("started_at")) & (F.col("ts") <= F.col("until")), "left")
    requests = judged.groupBy("r.ip").agg(
        F.sum("n").alias("requests"),
        F.sum(F.when(F.col("until").isNotNull(), F.col("n")).otherwise(0)).alias("blocked_requests"))
    return requests.join(blocks.groupBy("ip").agg(F.count(F.lit(1)).alias("blocks")), "ip")
