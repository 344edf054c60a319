"""The fraud rule: a client's first octet against a blocklist."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscreen.functions.octets import DEFAULT_BLOCKED_OCTETS, first_octet

# A scanner maps the first-octet column to a boolean column.
Scanner = Callable[[Column], Column]


def list_scanner(octets=DEFAULT_BLOCKED_OCTETS) -> Scanner:
    """Scanner matching octets of a fixed list, compared as text."""
    listed = tuple(octets)
    return lambda octet: octet.isin(*listed)


def flag_fraud(records: DataFrame, scanner: Scanner | None = None) -> DataFrame:
    """Add ``first_octet`` and a never-null ``is_fraud``.

    The rule reads the line, never the key; malformed lines have a null
    octet and are never fraud. ``scanner`` replaces the default list with
    any predicate on the octet column, including a ``pandas_udf``.
    """
    scan = scanner or list_scanner()
    flagged = records.withColumn("first_octet", first_octet("value"))
    return flagged.withColumn(
        "is_fraud",
        F.when(F.col("first_octet").isNull(), F.lit(False))
        .otherwise(F.coalesce(scan(F.col("first_octet")), F.lit(False))),
    )


def fraud_logs(flagged: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Records whose ``first_octet`` equals a blocklist entry exactly as text.

    A left-semi join, so a record appears once however many entries list its
    octet. The blocklist is reduced to its distinct non-null octets first;
    Spark broadcasts that side when its measured size is under the broadcast
    threshold (a feed of a few dozen rows always is) and falls back to a
    shuffled join otherwise.
    """
    octets = (blocklist.select("first_octet").where(F.col("first_octet").isNotNull())
              .distinct())
    return flagged.join(octets, "first_octet", "left_semi")


def fraud_alerts(flagged: DataFrame) -> DataFrame:
    """One ``Fraud IP: <ip>`` message per record with ``is_fraud``."""
    return (flagged.where("is_fraud")
            .withColumn("message", F.concat(F.lit("Fraud IP: "), F.col("ip"))))


def fraud_octet_counts(flagged: DataFrame) -> DataFrame:
    """Per hit octet: ``fraud_records`` and ``distinct_ips`` behind them."""
    return (flagged.where("is_fraud").groupBy("first_octet")
            .agg(F.count(F.lit(1)).alias("fraud_records"),
                 F.countDistinct("ip").alias("distinct_ips")))


def blocklist_hits(flagged: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Per distinct blocklist entry: listings, sources and the records it matches.

    ``entry`` is the listed text as stored; ``listings`` counts its rows,
    ``sources`` the distinct feeds listing it, and ``matched_records`` the
    records whose first octet equals it exactly (0 for entries that never
    fire, such as padded or range forms). Null entries are left out.

    Records are first counted per first octet (a partial aggregate), so the
    join pairs two small tables: one row per entry and one per octet.
    """
    entries = (blocklist.where(F.col("first_octet").isNotNull())
               .groupBy(F.col("first_octet").alias("entry"))
               .agg(F.count(F.lit(1)).alias("listings"),
                    F.countDistinct("source").alias("sources")))
    per_octet = (flagged.where(F.col("first_octet").isNotNull())
                 .groupBy(F.col("first_octet").alias("entry"))
                 .agg(F.count(F.lit(1)).alias("matched_records")))
    return (entries.join(per_octet, "entry", "left")
            .select("entry", "listings", "sources",
                    F.coalesce("matched_records", F.lit(0)).alias("matched_records")))
