"""Raw log files, grace, emission policies and table jobs."""

from __future__ import annotations

import os

import pytest

from logscreen.plans import jobs as J
from logscreen.plans import queries as Q
from logscreen.plans.screening import Screening
from logscreen.sources.files import counted_landing_lines, read_log_lines
from tests.builders import GOLDEN, landed, lines
from tests.conftest import tables_dir


@pytest.mark.parametrize("split_bytes", [None, 16])
def test_read_log_lines_keeps_every_line(spark, scratch_dir, split_bytes):
    # Made-up access-log files: CR LF endings, a byte-order mark, blank lines.
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.log"), "wb") as f:
        f.write("﻿10.0.0.1 - GET /\r\n\r\n8.8.8.8 x\r\n".encode())
    with open(os.path.join(folder, "b.log"), "wb") as f:
        f.write(b"1.2.3.4 a\n\n \t\nlast-without-newline")
    with open(os.path.join(folder, "c.log"), "wb") as f:
        f.write("".join(f"{i}.0.0.1 request {i}\n" for i in range(1, 41)).encode())
    if split_bytes:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        got = {(os.path.basename(r.path), r.line_no): r.value
               for r in read_log_lines(spark, folder).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == {
        ("a.log", 1): "﻿10.0.0.1 - GET /\r", ("a.log", 2): "\r", ("a.log", 3): "8.8.8.8 x\r",
        ("b.log", 1): "1.2.3.4 a", ("b.log", 2): "", ("b.log", 3): " \t",
        ("b.log", 4): "last-without-newline",
        **{("c.log", i): f"{i}.0.0.1 request {i}" for i in range(1, 41)},
    }
    counted = counted_landing_lines(read_log_lines(spark, folder))
    assert counted.count() == 47 and counted.where("key IS NOT NULL").count() == 0


def test_grace_keeps_slightly_late_rows(spark):
    s = Screening(landed(spark, lines(GOLDEN)), grace_seconds=5)
    assert s.late.where("is_late").count() == 0
    assert s.window_counts.where("ip = '8.8.8.8'").collect()[0].requests == 10


def test_emission_policies(spark):
    s = Screening(landed(spark, lines(GOLDEN)))
    assert s.alerts_with("final").where("type = 'SUSPICIOUS'").count() == 2
    assert s.alerts_with("per_record").where("type = 'SUSPICIOUS'").count() == 4
    with pytest.raises(ValueError):
        s.alerts_with("sometimes")


def test_table_jobs(spark, scratch_dir):
    d = tables_dir("sf0.001")
    decoded = J.decode_topic_job(spark, d, os.path.join(scratch_dir, "decoded"))
    assert decoded.count() == Q.decode_log_topic(spark, d).count()
    quarantined = J.quarantine_job(spark, d, os.path.join(scratch_dir, "quarantine"))
    assert quarantined.count() == Q.malformed_logs(spark, d).count()
