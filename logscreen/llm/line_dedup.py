"""Remove lines that many documents repeat, reversibly.

The index of a corpus is a table of references: which document holds which long
line. Reference counts are exact, so adding documents adds rows, and removing
documents removes theirs and brings back lines that are no longer repeated.

Sharded cuckoo filters of the repeated lines stand before the exact counts.
Most lines of most documents miss every filter and never enter the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscreen.llm.cuckoo import CuckooFilter
from logscreen.llm.workers import releasing
from logscreen.operators.shared import SharedTables

MIN_CHARACTERS = 40
MIN_DOCUMENTS = 5
#: Keys in one filter.
SHARD_KEYS = 50_000
#: Shards whose filters are sent to the tasks at a time, about 64 KB each.
SENT_SHARDS = 500
BATCH_ROWS = 500


def line_key(line: bytes) -> bytes | None:
    """The key of a long line: stripped and lower-cased (ASCII), as a 128-bit hash."""
    line = line.strip(b" \t\n\v\f\r").lower()
    if len(line) < MIN_CHARACTERS or (not line.isascii() and len(line.decode()) < MIN_CHARACTERS):
        return None
    return xxhash.xxh3_128_digest(line)


def _texts(column):
    for value in column:
        yield (value.as_py() or "").encode()


def _reference_rows(batches):
    for batch in batches:
        for at in range(0, len(batch), BATCH_ROWS):
            part = batch.slice(at, BATCH_ROWS)
            rows, keys = [], []
            for row, text in enumerate(_texts(part.column("text"))):
                own = {line_key(line) for line in text.split(b"\n")} - {None}
                keys += own
                rows += [row] * len(own)
            ids = part.column("doc").take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), ids], ["key", "doc"])


def line_references(documents: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """The long lines of each document, once each: ``(key, doc)``."""
    texts = documents.select(F.col(id_column).cast("long").alias("doc"),
                             F.col(text_column).alias("text"))
    return texts.where("doc is not null").mapInArrow(releasing(_reference_rows), "key binary, doc long")


def add_references(index: DataFrame, references: DataFrame) -> DataFrame:
    """The index with more documents; adding a document again changes nothing."""
    return index.union(references).distinct()


def remove_documents(index: DataFrame, documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The index as if these documents had never been added."""
    gone = documents.select(F.col(id_column).cast("long").alias("doc"))
    return index.join(gone, "doc", "left_anti").select("key", "doc")


def repeated_lines(index: DataFrame) -> DataFrame:
    """Keys held by at least five documents: ``(key, documents, latest)``."""
    counts = index.groupBy("key").agg(F.count("*").alias("documents"), F.max("doc").alias("latest"))
    return counts.where(F.col("documents") >= MIN_DOCUMENTS)


def _hashes(keys) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.int64)[::2]


def _filter_rows(batches):
    """One filter for each bounded run of a partition's keys, all keys of one shard."""
    shards: dict[int, list[bytes]] = {}
    for batch in batches:
        for shard, key in zip(batch.column("shard").to_pylist(), batch.column("key").to_pylist()):
            own = shards.setdefault(shard, [])
            own.append(key)
            if len(own) == SHARD_KEYS:
                yield _filter_batch(shard, shards.pop(shard))
    for shard, own in shards.items():
        yield _filter_batch(shard, own)


def _filter_batch(shard: int, keys: list[bytes]) -> pa.RecordBatch:
    made = CuckooFilter.of(np.unique(_hashes(keys)))
    return pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([made.dump()])],
                                      ["shard", "filter"])


def build_filters(repeated: DataFrame) -> tuple[DataFrame, int]:
    """Cuckoo filters of the repeated keys ``(shard, filter)`` and the number of shards."""
    shards = repeated.count() // (SHARD_KEYS // 2) + 1
    keys = repeated.select("key", _shard(F.col("key"), shards).alias("shard"))
    return keys.repartition("shard").mapInArrow(releasing(_filter_rows), "shard int, filter binary"), shards


def _shard(key, shards: int):
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")


def _passing(filters):
    """Keep references whose key some filter of its shard may hold."""
    def run(batches):
        loaded: dict[int, list[CuckooFilter]] = {}
        for shard, data in filters.value:
            loaded.setdefault(shard, []).append(CuckooFilter.load(data))
        for batch in batches:
            if not len(batch):
                continue
            hashes = _hashes(batch.column("key").to_pylist())
            of = batch.column("shard").to_numpy()
            keep = np.zeros(len(hashes), bool)
            for shard in np.unique(of):
                own = np.flatnonzero(of == shard)
                for one in loaded.get(int(shard), ()):
                    keep[own] |= one.contains(hashes[own])
            yield batch.filter(pa.array(keep))
    return run


def _candidates(index: DataFrame, repeated: DataFrame, tables: SharedTables) -> DataFrame:
    """The references that may be to repeated lines.

    Filters are sent in groups of shards, one group at a time. With several groups,
    references are first ordered by shard, so that each group reads only its own.
    """
    filters, shards = build_filters(repeated)
    filters = tables.save(filters)
    references = index.select("key", "doc", _shard(F.col("key"), shards).alias("shard"))
    if shards > SENT_SHARDS:
        # A frequent line's references are spread by document.
        references = tables.save(references.repartitionByRange("shard", "doc"))
    found = []
    for first in range(0, shards, SENT_SHARDS):
        group = F.col("shard").between(first, first + SENT_SHARDS - 1)
        sent = index.sparkSession.sparkContext.broadcast([tuple(r) for r in filters.where(group).collect()])
        found.append(tables.save(references.where(group).mapInArrow(
            releasing(_passing(sent)), "key binary, doc long, shard int").drop("shard")))
        sent.destroy()
    return reduce(DataFrame.union, found)


def _kept_rows(batches):
    for batch in batches:
        for at in range(0, len(batch), BATCH_ROWS):
            part = batch.slice(at, BATCH_ROWS)
            kept, lines, dropped = [], [], []
            for text, own in zip(_texts(part.column("text")), part.column("repeated").to_pylist()):
                before = text.split(b"\n")
                own = set(own or ())
                after = [x for x in before if line_key(x) not in own] if own else before
                kept.append(b"\n".join(after).decode())
                lines.append(len(before))
                dropped.append(len(before) - len(after))
            yield pa.RecordBatch.from_arrays(
                [part.column("carried"), pa.array(kept, pa.string()), pa.array(lines, pa.int64()),
                 pa.array(dropped, pa.int64())], ["carried", "kept", "n_lines", "n_dropped"])


def drop_repeated_lines(documents: DataFrame, index: DataFrame | None = None,
                        id_column: str = "doc_id", text_column: str = "text",
                        carry: Sequence[str] = ()) -> DataFrame:
    """Texts without repeated long lines: ``(id, *carry, text, n_lines, n_dropped)``.

    A line of at least 40 characters found in at least five documents of the
    index stays only in the document with the largest id. Comparison ignores
    outer white space and the case of A-Z. ``index`` defaults to the documents
    themselves. A null text counts as one empty line and comes back empty. Rows
    with a null id are not counted and keep all lines. Other columns than those in
    ``carry`` are ignored.
    """
    with SharedTables(documents.sparkSession) as tables:
        if index is None:
            index = tables.save(line_references(documents, id_column, text_column).distinct())
        repeated = tables.save(repeated_lines(index))
        drops = (_candidates(index, repeated, tables).join(repeated, "key").where("doc != latest")
                 .groupBy("doc").agg(F.collect_set("key").alias("repeated")).checkpoint())
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                             F.struct(id_column, *carry).alias("carried"))
    kind = texts.schema["carried"].dataType.simpleString()
    return (texts.join(drops, F.col("id") == F.col("doc"), "left").select("carried", "text", "repeated")
            .mapInArrow(releasing(_kept_rows), f"carried {kind}, kept string, n_lines long, n_dropped long")
            .select("carried.*", F.col("kept").alias(text_column), "n_lines", "n_dropped"))
