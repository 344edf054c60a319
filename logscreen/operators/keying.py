"""Keying records by client address and quarantining malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscreen.functions.text import first_token, has_visible_char, is_blank


def key_by_ip(records: DataFrame) -> DataFrame:
    """Add ``ip``: the line's first token, or the record key for bad lines.

    The token is the text before the first U+0020 space, untrimmed and
    unvalidated. When it holds no character above U+0020 (null, blank or
    space-led line) the record's own key is used instead, which may be null.
    """
    token = first_token("value")
    return records.withColumn(
        "ip", F.when(has_visible_char(token), token).otherwise(F.col("key"))
    )


def malformed_reason(value: str = "value"):
    """``'empty'`` for a null or blank line, ``'invalid_format'`` for a blank first token."""
    v = F.col(value)
    return (F.when(is_blank(v), F.lit("empty"))
            .when(~F.coalesce(has_visible_char(first_token(v)), F.lit(False)),
                  F.lit("invalid_format")))


def malformed_logs(records: DataFrame) -> DataFrame:
    """Records that are empty or whose first token is blank, with ``reason``.

    They are reported, not removed: they still count as records and a keyed
    one is still counted under its key.
    """
    return (records.withColumn("reason", malformed_reason())
            .where(F.col("reason").isNotNull()))


def malformed_summary(malformed: DataFrame) -> DataFrame:
    """Per reason: ``records`` and ``keyed_records`` (those with a key)."""
    return malformed.groupBy("reason").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("key").alias("keyed_records"),
    )
