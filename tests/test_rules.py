"""Keying, fraud and malformed-line rules on awkward lines."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from logscreen.operators import fraud as FR
from logscreen.plans.screening import Screening
from tests.builders import landed

# Made-up log lines for the test: (key, value, expected ip, expected is_fraud, expected reason).
AWKWARD = [
    (None, "212.1.2.3 GET /", "212.1.2.3", True, None),
    (None, "8.8.8.8 GET /", "8.8.8.8", False, None),
    (None, "10.0.0.1", "10.0.0.1", True, None),
    (None, "100.0.0.1 x", "100.0.0.1", False, None),
    (None, "010.0.0.1 x", "010.0.0.1", False, None),
    (None, "10 x", "10", True, None),
    (None, "10.example.org x", "10.example.org", True, None),
    (None, "10.0.0.1\tGET", "10.0.0.1\tGET", True, None),
    (None, "\t10.0.0.1 x", "\t10.0.0.1", False, None),
    (None, " 10.0.0.1 x", None, False, "invalid_format"),
    (None, "\t x", None, False, "invalid_format"),
    (None, "... x", "...", False, None),
    (None, ".10.0.0 x", ".10.0.0", False, None),
    (None, "2001:db8::1 x", "2001:db8::1", False, None),
    (None, "", None, False, "empty"),
    (None, " \t ", None, False, "empty"),
    (None, None, None, False, "empty"),
    ("10.9.9.9", "", "10.9.9.9", False, "empty"),
    ("10.9.9.9", "8.8.8.8 x", "8.8.8.8", False, None),
    (None, "﻿10.0.0.1 x", "﻿10.0.0.1", False, None),
    (None, "10.1.1.1\r", "10.1.1.1\r", True, None),
]


@pytest.fixture(scope="module")
def awkward(spark):
    rows = [(0, i, i, k, v) for i, (k, v, *_rest) in enumerate(AWKWARD)]
    return Screening(landed(spark, rows))


def test_key_fraud_and_reason(awkward):
    flagged = {r.offset: r for r in awkward.flagged.collect()}
    reasons = {r.offset: r.reason for r in awkward.malformed.collect()}
    for i, (_k, _v, ip, is_fraud, reason) in enumerate(AWKWARD):
        assert flagged[i].ip == ip, i
        assert flagged[i].is_fraud is is_fraud, i
        assert reasons.get(i) == reason, i


def test_malformed_records_stay_in_totals(awkward):
    assert awkward.flagged.count() == len(AWKWARD)
    assert awkward.malformed.where("key IS NOT NULL").count() == 1


def test_custom_scanner_accepts_pandas_udf(spark, awkward):
    @F.pandas_udf("boolean")
    def octet_is_eight(octets: pd.Series) -> pd.Series:
        return octets == "8"

    s = Screening(awkward.landed, scanner=octet_is_eight)
    hits = sorted(r.ip for r in s.flagged.where("is_fraud").collect())
    assert hits == ["8.8.8.8", "8.8.8.8"]


def test_blocklist_table_matches_text_exactly(spark, awkward):
    # A made-up feed: duplicates, padding and range forms never equal a plain
    # octet; a dot-less token (here an IPv6 address) is its own first octet.
    feed = spark.createDataFrame(
        [("10",), ("10",), (" 212",), ("0212",), ("212.0.0.0/8",), (None,), ("2001:db8::1",)],
        "first_octet string")
    hits = FR.fraud_logs(awkward.flagged, feed).collect()
    offsets = sorted(r.offset for r in hits)
    assert offsets == [2, 5, 6, 7, 13, 20]
    assert len(hits) == len(set(offsets))


def test_blocklist_hits_counts_each_entry(spark, awkward):
    # A made-up feed: a duplicate listing, a padded entry and a range form.
    feed = spark.createDataFrame(
        [("10", "feed-a"), ("10", "feed-b"), ("10", "feed-b"), (" 212", "feed-a"),
         ("212.0.0.0/8", "feed-c"), (None, "feed-a")],
        "first_octet string, source string")
    got = {r.entry: (r.listings, r.sources, r.matched_records)
           for r in FR.blocklist_hits(awkward.flagged, feed).collect()}
    assert got == {"10": (3, 2, 5), " 212": (1, 1, 0), "212.0.0.0/8": (1, 1, 0)}
