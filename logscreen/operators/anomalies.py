"""How unusual each client's behaviour is, learned from the access log."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscreen.operators.shared import SharedTables

TRAITS = ["pace", "peak", "errors", "writes", "variety", "volume"]
#: Average requests added to each client's own.
PRIOR_REQUESTS = 5


def client_traits(access_log: DataFrame) -> DataFrame:
    """Per client: its ``requests`` and six figures of its behaviour.

    ``pace`` and ``peak`` are requests per active minute and in the busiest one,
    ``errors`` and ``writes`` the shares of failed requests and of methods other than
    GET and HEAD, ``variety`` distinct paths (approximate), ``volume`` bytes per
    request. Counts are logarithms. Shares and volume take in ``PRIOR_REQUESTS`` average
    requests, so that a client does not stand out by one or two requests of its own.
    Requests are summed per client and minute first, so a busy client is spread out.

    The log is read once: what counts of each request is written to the checkpoint
    folder while the traits are worked out, and the traits, one row per client, stay there.
    """
    spark = access_log.sparkSession
    with SharedTables(spark) as tables:
        requests = tables.save(access_log.select(
            "ip", F.floor(F.unix_micros("ts") / 60_000_000).alias("minute"), (F.col("status") >= 400).alias("failed"),
            (~F.col("method").isin("GET", "HEAD")).alias("other"), F.coalesce(F.col("bytes"), F.lit(0)).alias("sent"),
            F.substring_index("target", "?", 1).alias("path")))
        counts = {"failed": F.count_if("failed"), "other": F.count_if("other"), "sent": F.sum(F.col("sent").cast("double"))}
        average = requests.agg(*[F.try_divide(c, F.count(F.lit(1))).alias(name) for name, c in counts.items()]).first()
        minutes = requests.groupBy("ip", "minute").agg(
            F.count(F.lit(1)).alias("n"), *[c.alias(name) for name, c in counts.items()])
        paths = requests.groupBy("ip").agg(F.approx_count_distinct("path").alias("paths"))
        n = F.sum("n")

        def per_request(name):
            return (F.sum(name) + PRIOR_REQUESTS * (average[name] or 0.0)) / (n + PRIOR_REQUESTS)

        figures = minutes.groupBy("ip").agg(
            n.alias("requests"), F.log1p(n / F.count(F.lit(1))).alias("pace"), F.log1p(F.max("n")).alias("peak"),
            per_request("failed").alias("errors"), per_request("other").alias("writes"),
            F.log1p(per_request("sent")).alias("volume"))
        return SharedTables(spark).save(figures.join(paths, "ip").select(
            "ip", "requests", *TRAITS[:4], F.log1p("paths").alias("variety"), "volume"))


def anomaly_scores(traits: DataFrame) -> DataFrame:
    """Add ``score``, the distance from the average client, and ``main_trait``, which deviates most.

    The distance counts in standard deviations and allows for traits that go
    together (Mahalanobis distance). Every client weighs the same in what is learned:
    six means and their covariances. A trait in which no client differs has no effect.
    """
    pairs = [(a, b) for a in TRAITS for b in TRAITS]
    learned = traits.agg(*[F.mean(t).alias(t) for t in TRAITS], *[F.covar_pop(a, b).alias(f"{a} {b}") for a, b in pairs]).first()
    covariance = np.array([learned[f"{a} {b}"] or 0.0 for a, b in pairs]).reshape(len(TRAITS), -1)
    inverse = np.linalg.pinv(covariance, rcond=1e-9, hermitian=True)
    away = {t: F.col(t) - (learned[t] or 0.0) for t in TRAITS}
    squared = sum(away[a] * away[b] * float(inverse[i, j]) for i, a in enumerate(TRAITS) for j, b in enumerate(TRAITS))
    spread = np.sqrt(np.diag(covariance))
    most = F.array_max(F.array(*[F.struct(F.abs(away[t]) / float(s or np.inf), F.lit(t).alias("trait"))
                                 for t, s in zip(TRAITS, spread)]))
    return traits.select("*", F.sqrt(F.greatest(squared, F.lit(0.0))).alias("score"), most["trait"].alias("main_trait"))
