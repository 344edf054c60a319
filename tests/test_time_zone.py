"""Results do not depend on the session time zone or the SQL mode."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logscreen.plans import queries as Q
from tests.conftest import tables_dir

TIME_SENSITIVE = ["alert_feed", "daily_metrics", "activity_by_minute", "alerts_per_hour",
                  "metrics_snapshot", "activity_timeline", "window_counts"]


def _absolute(df):
    """Rows with timestamps as epoch microseconds and dates as text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(f.name).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return sorted((repr(tuple(r)) for r in df.select(*cols).collect()))


@pytest.mark.parametrize("name", TIME_SENSITIVE)
def test_same_result_in_another_zone(spark, name):
    d = tables_dir("sf0.001")
    utc = _absolute(getattr(Q, name)(spark, d))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    try:
        other = _absolute(getattr(Q, name)(spark, d))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other


@pytest.mark.parametrize("name", ["fraud_rate", "custom_scanner", "daily_metrics",
                                  "ip_alert_summary", "export_metrics"])
def test_same_result_without_ansi_mode(spark, name):
    d = tables_dir("odd")
    ansi = _absolute(getattr(Q, name)(spark, d))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        legacy = _absolute(getattr(Q, name)(spark, d))
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert ansi == legacy
