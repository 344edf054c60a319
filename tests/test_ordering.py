"""Positions in a total order against a brute-force enumeration."""

from __future__ import annotations

from pyspark.sql import functions as F

from logscreen.operators import ordering
from logscreen.operators.ordering import materialize, number_in_order, position_in_group, ranges_for


def test_numbering_with_a_hot_leading_value(spark):
    # A third of the rows share one timestamp; ties break on (p, o).
    rows = [(0 if i % 3 == 0 else i % 17, i % 5, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "t int, p int, o int")
    got = {(r.t, r.p, r.o): r.n for r in number_in_order(df, ["t", "p", "o"], "n", 7).collect()}
    expected = {key: i + 1 for i, key in enumerate(sorted(rows))}
    assert got == expected


def test_numbering_descending_and_empty(spark):
    df = spark.createDataFrame([(c, f"ip{c % 4}") for c in range(10)], "c int, ip string")
    ranked = number_in_order(df, [F.col("c").desc(), F.col("ip")], "rank", 3)
    assert [r.c for r in ranked.orderBy("rank").collect()] == list(range(9, -1, -1))
    empty = spark.createDataFrame([], "c int")
    assert number_in_order(empty, ["c"], "n").count() == 0


def test_running_sum_matches_prefix_sums(spark):
    from logscreen.operators.ordering import running_sum

    rows = [(k, (k * 7) % 11) for k in range(500)]
    df = spark.createDataFrame(rows, "k int, v int")
    got = {r.k: r.total for r in running_sum(df, ["k"], "v", "total", 6).collect()}
    running, expected = 0, {}
    for k, v in rows:
        running += v
        expected[k] = running
    assert got == expected


def test_a_busy_group_is_spread_over_tasks(spark):
    # One client sends 3,000 requests in the same second; others send a few.
    rows = [("busy", 5, i) for i in range(3000)] + [(f"ip{i % 40}", i % 7, i) for i in range(400)]
    df = spark.createDataFrame(rows, "ip string, t int, o int").repartition(5)
    ranged = []

    def save(frame):
        ranged.append(materialize(frame))
        return ranged[0]

    got = {(r.ip, r.t, r.o): r.n for r in position_in_group(df, ["ip"], ["t", "o"], "n", 8, save).collect()}
    expected, seen = {}, {}
    for row in sorted(rows):
        expected[row] = seen[row[0]] = seen.get(row[0], 0) + 1
    assert got == expected
    assert ranged[0].where("ip = 'busy'").select("_range").distinct().count() > 3


def test_large_tables_get_more_ranges(spark, monkeypatch):
    monkeypatch.setattr(ordering, "RANGE_ROWS", 100)
    assert (ranges_for(10, spark), ranges_for(2001, spark)) == (8, 21)
