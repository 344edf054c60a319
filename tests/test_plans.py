"""Physical plans stay on the JVM and never sort all records in one task."""

from __future__ import annotations

import re

import pytest

from logscreen.plans import queries as Q
from tests.conftest import tables_dir

RECORD_LEVEL = ["flag_late", "window_counts", "running_window_counts", "detect_alerts",
                "detect_alerts_per_record", "ip_alert_summary", "fraud_logs", "alert_feed",
                "client_rate_profile", "blocklist_hits"]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", RECORD_LEVEL)
def test_record_level_plan(spark, name):
    plan = _plan(getattr(Q, name)(spark, tables_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, op
    windows = [line for line in plan.splitlines() if line.strip().lstrip("+-:* ").startswith("Window ")]
    for line in windows:
        assert "], [], [" not in line, line


@pytest.mark.parametrize("name", ["activity_timeline", "activity_by_minute", "top_fraud_ips"])
def test_ordered_results_window_only_over_range_totals(spark, name):
    plan = _plan(getattr(Q, name)(spark, tables_dir("sf0.001")))
    for line in plan.splitlines():
        if "], [], [" in line:
            assert "_range" in line, line


def test_record_total_never_reads_line_text(spark):
    read = re.findall(r"ReadSchema: struct<([^>]*)>", _plan(Q.total_logs(spark, tables_dir("sf0.001"))))
    assert read and "value" not in read[0] and "key" not in read[0]
