"""The command line writes query results and job outputs."""

from __future__ import annotations

import os

from logscreen.__main__ import QUERIES, main
from tests.conftest import tables_dir


def test_query_and_job_commands(spark, scratch_dir):
    d = tables_dir("sf0.001")
    assert {"window_counts", "detect_alerts", "metrics_snapshot"} <= set(QUERIES)
    out = os.path.join(scratch_dir, "wc")
    main(["query", "window_counts", "--tables", d, "--out", out])
    assert spark.read.parquet(out).columns == ["ip", "window_start", "window_end", "requests"]
    main(["detect", "--tables", d, "--out", os.path.join(scratch_dir, "detect")])
    assert os.path.isdir(os.path.join(scratch_dir, "detect", "audit_log"))
