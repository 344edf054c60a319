"""The live jobs replayed batch by batch, with restarts, repeated batches and lagging partitions."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from logscreen.plans import queries as Q
from logscreen.plans.screening import Screening
from logscreen.streaming import metrics as SM
from logscreen.streaming import queries as SQ
from logscreen.streaming import runs as streaming_runs
from logscreen.streaming.alerts import ALERT_SCHEMA, alert_batch
from logscreen.streaming.runs import once, read_batches, run_until_drained, write_batch
from logscreen.operators.keying import key_by_ip
from logscreen.sources import sinks
from logscreen.sources.files import lines_of, read_log_lines
from logscreen.sources.sinks import KafkaTopic
from logscreen.sources.topic import decode_tokens
from logscreen.streaming import screen as streaming_screen
from logscreen.streaming import windows as streaming_windows
from logscreen.streaming.offsets import RANGE_SCHEMA, add_offsets, unseen
from logscreen.streaming.screen import SCREENED_SCHEMA, screen_batch
from logscreen.streaming.windows import COUNT_UPDATE_SCHEMA, count_batch, final_counts
from tests.builders import BASE, GOLDEN, GOLDEN_BATCHES, landed, lines
from tests.compare import spark_rows
from tests.conftest import tables_dir


def _land(spark, folder, batch, rows):
    """Land one Parquet file for a micro-batch, dated after those before it."""
    landed(spark, rows).coalesce(1).write.parquet(f"{folder}-staging/{batch}")
    os.makedirs(folder, exist_ok=True)
    part = next(n for n in os.listdir(f"{folder}-staging/{batch}") if n.endswith(".parquet"))
    os.utime(f"{folder}-staging/{batch}/{part}", (1_700_000_000 + batch,) * 2)
    os.replace(f"{folder}-staging/{batch}/{part}", f"{folder}/{batch:03d}.parquet")


def _drain(spark, folder, out, **settings):
    stream = SQ.read_landed_stream(spark, folder, files_per_trigger=1)
    run_until_drained(SQ.run_screening(stream, out, available_now=True, **settings))


def _counts(spark, out):
    return sorted(final_counts(read_batches(spark, f"{out}/window_updates", COUNT_UPDATE_SCHEMA))
                  .select("ip", "window_start", "requests").collect())


def _batch_counts(spark, rows):
    return sorted(Screening(landed(spark, rows)).window_counts.select("ip", "window_start", "requests").collect())


def test_live_results_equal_the_stored_ones_after_a_restart(spark, scratch_dir):
    rows = lines(GOLDEN)
    src, out = f"{scratch_dir}/in", f"file://{scratch_dir}/out"
    for batch in range(6):
        part = [r for r, b in zip(rows, GOLDEN_BATCHES) if b == batch]
        # The fifth batch also lands two records of the first again.
        _land(spark, src, batch, part + (rows[:2] if batch == 4 else []))
        if batch in (2, 5):
            _drain(spark, src, out, json_export=True)
    screened = read_batches(spark, f"{out}/screened", SCREENED_SCHEMA)
    assert screened.count() == 23
    assert sorted(r.offset + 1 for r in screened.where("is_late").collect()) == [21, 22]
    assert _counts(spark, out) == _batch_counts(spark, rows)

    alerts = read_batches(spark, f"{out}/alerts", ALERT_SCHEMA)
    fraud = alerts.where("type = 'FRAUD'")
    assert fraud.count() == 6 and fraud.select("offset").distinct().count() == 6
    assert sorted((r.ip, r.requests) for r in alerts.where("type = 'SUSPICIOUS'").collect()) == [
        ("10.0.0.1", 6), ("8.8.8.8", 8)]
    assert read_batches(spark, f"{out}/alert_topic", "key string, value string").count() == alerts.count()

    live = SM.read_snapshot(spark, f"{out}/metrics").first()
    assert live.asDict(True) == Screening(landed(spark, rows)).snapshot().first().asDict(True)
    SM.compact_metrics(spark, f"{out}/metrics")
    assert SM.read_snapshot(spark, f"{out}/metrics").first() == live
    document = json.loads(SM.read_document(spark, f"{out}/metrics").first().json)
    assert (document["totalLogs"], document["fraudRate"]) == (live.total_logs, live.fraud_rate)


def test_lagging_partitions_and_files_out_of_order_lose_nothing(spark, scratch_dir):
    # Partition 1 runs three hours behind partition 0; its middle records land last, then once more.
    ahead = [(0, i, 10_800 + i, None, "8.8.8.8 GET /") for i in range(9)]
    behind = [(1, i, i, None, "9.9.9.9 GET /") for i in range(9)]
    src, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    for batch, part in enumerate([ahead + behind[:3], behind[6:], behind[3:6], behind[2:7]]):
        _land(spark, src, batch, part)
        _drain(spark, src, out)
    assert _counts(spark, out) == _batch_counts(spark, ahead + behind)


def test_batches_read_no_more_as_the_job_runs_on(spark, scratch_dir, monkeypatch):
    """The number of earlier tables that a batch reads stays within a bound."""
    read, real = [], read_batches

    def counted(spark, base, schema, batches=None):
        found = list(batches) if batches is not None else None
        read[-1].append((os.path.basename(base), len(found)))
        return real(spark, base, schema, found)

    for module in (streaming_windows, streaming_screen):
        monkeypatch.setattr(module, "read_batches", counted)
    monkeypatch.setattr(streaming_windows, "FOLD_AFTER", 3)
    out = f"{scratch_dir}/out"
    rows = lines([(f"9.9.9.{i % 3}", i) for i in range(24)])
    for batch in range(12):
        read.append([])
        # Each batch repeats the last record of the one before.
        screened = screen_batch(landed(spark, rows[max(0, 2 * batch - 1):2 * batch + 2]), batch, out)
        count_batch(screened, batch, out)
    totals = [sum(n for _, n in batch) for batch in read]
    assert max(totals[4:8]) == max(totals[8:]) <= 6
    assert not any(name == "screened" for batch in read for name, _ in batch)
    assert _counts(spark, out) == _batch_counts(spark, rows)


def test_totals_and_ranges_do_not_read_the_screened_records_again(spark, scratch_dir, monkeypatch):
    # Made-up rows: a flagged client landed twice, one without an address, a gap. The second batch holds nothing new.
    rows = [(0, 0, 0, None, "10.0.0.1 x"), (0, 0, 0, None, "10.0.0.1 x"), (0, 1, 1, None, ""), (0, 2, 2, "9.9.9.9", None),
            (0, 5, 3, None, "8.8.8.8 x")]
    read, real = {}, write_batch

    def noted(df, base, batch_id):
        read.setdefault(os.path.basename(base), []).extend(df.inputFiles())
        return real(df, base, batch_id)

    for module in (SM, streaming_runs):
        monkeypatch.setattr(module, "write_batch", noted)
    out, totals = f"{scratch_dir}/out", []
    for batch in range(2):
        screened = screen_batch(landed(spark, rows), batch, out)
        SM.metrics_batch(screened, alert_batch(screened, None, batch, out), batch, f"{out}/metrics")
        totals += read_batches(spark, f"{out}/metrics/totals", SM.METRIC_TABLES["totals"][1], [batch]).collect()
        ranges = read_batches(spark, f"{out}/offset_ranges", RANGE_SCHEMA, [batch])
        assert sorted(tuple(r) for r in ranges.select("first", "last", F.unix_seconds("latest") - int(BASE.timestamp())).collect()) == [
            (0, 2, 2), (5, 5, 3)]
    assert [tuple(r) for r in totals] == [(4, 1), (0, 0)]
    assert any("/screened/" in file for file in read["hourly"])
    assert not any("/screened/" in file for name in ("totals", "offset_ranges") for file in read[name])


def test_window_index_is_built_from_the_written_counts(spark, scratch_dir, monkeypatch):
    # Made-up rows: one client in two stretches of ten minutes, a repeated record, a record without an address, a late one.
    rows = lines([("9.9.9.9", 0), ("9.9.9.9", 700), ("8.8.8.8", 5)]) + [(0, 0, 0, None, "9.9.9.9 GET /"), (0, 3, 1300, None, None)]
    read, real = {}, write_batch

    def noted(df, base, batch_id):
        read.setdefault(os.path.basename(base), []).extend(df.inputFiles())
        return real(df, base, batch_id)

    monkeypatch.setattr(streaming_runs, "write_batch", noted)
    out = f"{scratch_dir}/out"
    for batch, more in enumerate([[], [(0, 4, 701, None, "9.9.9.9 GET /")], []]):
        count_batch(screen_batch(landed(spark, rows + more), batch, out), batch, out)
    index = read_batches(spark, f"{out}/window_index", streaming_windows.INDEX_SCHEMA, [2])
    assert sorted((r[0], r.folded, sorted(r.batches)) for r in index.select(
        F.unix_seconds("stretch") - int(BASE.timestamp()), "folded", "batches").collect()) == [(0, None, [0]), (600, None, [0, 1])]
    assert _counts(spark, out) == _batch_counts(spark, rows + [(0, 4, 701, None, "9.9.9.9 GET /")])
    assert not any("/screened/" in file for file in read["window_index"])


def test_ranges_of_offsets_join_and_keep_gaps(spark):
    ranges = spark.createDataFrame([], RANGE_SCHEMA)
    rows = [(0, o, o, None, "" if o == 70_001 else "1.1.1.1 x") for o in (3, 4, 5, 9, 65_535, 65_536, 70_000, 70_001)]
    keyed = key_by_ip(decode_tokens(landed(spark, rows + [(1, 7, 5, None, "1.1.1.1 x")])))
    ranges = add_offsets(ranges, keyed)
    more = key_by_ip(decode_tokens(landed(spark, [(0, o, 0, None, "1.1.1.1 x") for o in (5, 6, 7, 8, 9, 70_000)])))
    new = unseen(more, ranges)
    assert sorted(r.offset for r in new.collect()) == [6, 7, 8]
    found = sorted((r.partition, r.first, r["last"], r.latest.timestamp() - BASE.timestamp()) for r in add_offsets(ranges, new).collect())
    assert found == [(0, 3, 9, 9), (0, 65_535, 65_536, 65_536), (0, 70_000, 70_001, 70_000), (1, 7, 7, 5)]


def test_raw_files_are_published_as_they_land(spark, scratch_dir, monkeypatch):
    """New files reach the table and the topic once; the topic gets each file from one task in order."""
    sent = []
    monkeypatch.setattr(sinks, "write_topic", lambda records, topic: sent.append(
        records.withColumn("task", F.spark_partition_id()).collect()))
    folder, out = f"{scratch_dir}/landing [1]", f"{scratch_dir}/out"
    os.makedirs(folder)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        for day in range(2):
            with open(f"{folder}/{day} *.log", "w", encoding="utf-8-sig") as file:
                file.write("".join(f"{day}.0.0.1 request {i}\n" for i in range(500)))
            stream = read_log_lines(spark, f"{scratch_dir}/landing*", streaming=True)
            assert stream.columns == ["path", "file_modified_at"]
            run_until_drained(SQ.run_file_ingest(stream, out, KafkaTopic("broker:9092", "ip-logs", 3), available_now=True))
            assert lines_of(spark.createDataFrame([(f"{folder}/{day} *.log", None)], "path string, file_modified_at timestamp")
                            ).select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    published = read_batches(spark, f"{out}/published", SQ.PUBLISHED_SCHEMA)
    assert published.groupBy("path").count().select("count").collect() == [(500,), (500,)]
    assert [len(rows) for rows in sent] == [500, 500]
    for day, rows in enumerate(sent):
        assert len({(r.task, r.partition) for r in rows}) == 1 and 0 <= rows[0].partition < 3
        assert [r.value.lstrip("\ufeff") for r in rows] == [f"{day}.0.0.1 request {i}" for i in range(500)]
        assert rows[0].value.startswith("\ufeff") and all(r.key is None for r in rows)


def test_grace_keeps_slightly_late_records(spark, scratch_dir):
    src, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    _land(spark, src, 0, lines(GOLDEN)[:20])
    _land(spark, src, 1, lines(GOLDEN)[20:])
    _drain(spark, src, out, grace_seconds=5)
    assert read_batches(spark, f"{out}/screened", SCREENED_SCHEMA).where("is_late").count() == 0


def test_repeated_and_broken_attempts_are_read_once(spark, scratch_dir):
    base = f"file://{scratch_dir}/out"
    assert read_batches(spark, base, "n bigint").count() == 0

    def break_off(folder):
        spark.range(3).toDF("n").write.parquet(folder)
        raise OSError("made-up failure")

    with pytest.raises(OSError):
        once(spark, base, 0, break_off)
    assert read_batches(spark, base, "n bigint").count() == 0
    for _ in range(2):
        assert write_batch(spark.range(10).toDF("n"), base, 0).count() == 10
    assert read_batches(spark, base, "n bigint").count() == 10


def test_each_landing_is_published_once_however_late(spark, scratch_dir):
    # Made-up landings: a partial one, its complete re-landing with repeats, one three days older, a repeat.
    base = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)
    partial = [("/a", i, f"10.0.0.{i} x", base) for i in range(1, 3)]
    full = [("/a", i, f"10.0.0.{i} x", base + dt.timedelta(hours=1)) for i in range(1, 5)]
    old = [("/b", 1, "", base - dt.timedelta(days=3))]
    src, out = f"{scratch_dir}/lines", f"{scratch_dir}/out"
    for i, batch in enumerate([partial, full + full[:2], old, partial + old]):
        spark.createDataFrame(batch, SQ.LANDED_LINES_SCHEMA).coalesce(1).write.parquet(f"{src}/{i}")
        stream = SQ.read_landed_stream(spark, f"{src}/*", schema=SQ.LANDED_LINES_SCHEMA)
        run_until_drained(SQ.run_file_ingest(stream, out, available_now=True))
    published = read_batches(spark, f"{out}/published", "path string, file_modified_at timestamp, line_no bigint, "
                                                        "key string, value string")
    assert published.where(F.col("key").isNotNull()).count() == 0
    assert sorted(tuple(r) for r in published.select("path", "line_no", "value", "file_modified_at").collect()) \
        == sorted(tuple(r) for r in spark.createDataFrame(partial + full + old, SQ.LANDED_LINES_SCHEMA).collect())


def test_blocklist_table_replaces_the_built_in_list(spark):
    d = tables_dir("odd")
    live = SQ.stream_blocklist_alerts(spark, d)
    assert sorted(spark_rows(live.drop("message"))[1], key=str) == sorted(
        spark_rows(Q.fraud_logs(spark, d))[1], key=str)
    assert live.where("message <> 'Fraud IP: ' || ip").count() == 0
