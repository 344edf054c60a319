"""Remove passages of 200 bytes or more that occur anywhere else in a corpus.

The search for repeated strings of 200 bytes follows the difference-cover way of
building suffix arrays: sort samples, keep working only where their names are
not decided, and merge the other suffixes in.

1. *Sample.* Each 200-byte string picks the 50 bytes in it whose hash is smallest.
   Equal strings pick equal bytes at equal places, so two equal strings always
   share a sample, and the strings that picked one place form its *stretch* of text.
2. *Discard.* A sample that occurs once has no repeated string.
3. *Name.* Stretches with equal text are copies, and all their strings are repeated.
   This decides the inside of every copied passage.
4. *Sort.* What is left are stretches at the ends of passages: one sample, different
   texts. Their suffixes are sorted (:mod:`~logscreen.llm.suffixes`), many samples
   at a time, and neighbours are compared over 200 bytes.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscreen.llm.hashing import byte_table, mix, text_bytes
from logscreen.llm.suffixes import repeated_strings
from logscreen.llm.workers import releasing
from logscreen.operators.shared import SharedTables

LENGTH = 200
SAMPLE = 50
#: Bytes searched at a time. Longer texts are cut into pieces that overlap.
PIECE_BYTES = 1 << 20
#: Bytes of stretches sorted at a time.
SORT_BYTES = 1 << 20
#: A sample with more stretches than this is compared string by string instead of in one array.
MAX_STRETCHES = 2048
#: Keys with this share of all rows or more (one in so many) are dealt over as many tasks as ``DEALS``.
HEAVY = 1000
DEALS = 64

_BASE = 0x9E3779B97F4A7C15
_TABLE = byte_table(b"")
_TABLE[65:91] = np.random.default_rng(65).integers(1, 1 << 63, 26, dtype=np.uint64)
_PLACE = np.uint64((1 << 22) - 1)
_powers: list[np.ndarray] = []


def _power_tables() -> list[np.ndarray]:
    if not _powers:
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(PIECE_BYTES + LENGTH + 1, base, np.uint64)
            steps[0] = 1
            _powers.append(np.multiply.accumulate(steps))
    return _powers


class _Hashes:
    """Hashes of any stretch of some bytes, from one running sum."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _power_tables()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_TABLE[data] * powers[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))

    def all(self, length: int) -> np.ndarray:
        return mix((self.sums[length:] - self.sums[:-length]) * self.inverse[:len(self.sums) - length])


def _pieces(offsets: np.ndarray):
    """Runs of whole rows of about ``PIECE_BYTES``, and overlapping parts of longer rows."""
    row = 0
    while row < len(offsets) - 1:
        end = max(int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1, row + 1)
        bounds = offsets[row:end + 1]
        if bounds[-1] - bounds[0] <= PIECE_BYTES:
            yield row, bounds
        else:
            for at in range(int(bounds[0]), int(bounds[1]) - LENGTH + 1, PIECE_BYTES - LENGTH + 1):
                yield row, np.array([at, min(at + PIECE_BYTES, bounds[1])])
        row = end


def _stretches(data: np.ndarray, bounds: np.ndarray):
    """Samples of some texts: each stretch's first string, number of strings, and both hashes."""
    hashes, count = _Hashes(data), LENGTH - SAMPLE + 1
    samples = hashes.all(SAMPLE)
    least = (samples & ~_PLACE) | np.arange(len(samples), dtype=np.uint64)
    width = 1
    while 2 * width <= count:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:len(least) - (count - width)], least[count - width:])
    picked = (least & _PLACE).astype(np.int64)
    whole = np.zeros(len(data) + 1, np.int64)
    long = np.diff(bounds) >= LENGTH
    np.add.at(whole, bounds[:-1][long], 1)
    np.add.at(whole, bounds[1:][long] - LENGTH + 1, -1)
    whole = np.cumsum(whole)[:len(picked)] > 0
    edges = np.flatnonzero((np.diff(picked, prepend=-1) != 0) | np.diff(whole, prepend=False))
    ends = np.append(edges[1:], len(picked))[whole[edges]]
    starts = edges[whole[edges]]
    return starts, ends - starts, samples[picked[starts]], hashes.of(starts, ends + LENGTH - 1)


def _stretch_rows(batches):
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        texts = batch.column("key").to_numpy()
        for row, bounds in _pieces(offsets):
            if bounds[-1] - bounds[0] < LENGTH:
                continue
            starts, counts, samples, names = _stretches(data[bounds[0]:bounds[-1]], bounds - bounds[0])
            rows = row + np.searchsorted(bounds - bounds[0], starts, "right") - 1
            places = ((starts + bounds[0] - offsets[rows]) << 8) | counts
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts[rows]), pa.array(places), pa.array(samples.view(np.int64)),
                 pa.array(names.view(np.int64))], ["key", "place", "sample", "name"])


def _list_values(column: pa.ListArray) -> list[np.ndarray]:
    """The numbers in each row's list; none for null."""
    values = column.flatten().to_numpy()
    ends = np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False))
    return np.split(values, ends[:-1]) if len(column) else []


def _cut_rows(batches):
    """The texts of the wanted stretches of each document."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        places = _list_values(batch.column("places"))
        rows = np.repeat(np.arange(len(places)), [len(x) for x in places])
        places = np.concatenate([np.zeros(0, np.int64), *places])
        starts = offsets[rows] + (places >> 8)
        parts = [data[s:e].tobytes() for s, e in zip(starts, starts + (places & 255) + LENGTH - 1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("key").take(pa.array(rows)), pa.array(places), batch.column("samples").flatten(),
             pa.array(parts, pa.binary())], ["key", "place", "sample", "part"])


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _sorted_together(rows: list[dict]) -> pa.RecordBatch:
    """The repeated strings of some stretches, as runs ``(key, place)`` of the same form."""
    data = np.frombuffer(b"".join(r["part"] for r in rows), np.uint8)
    counts = np.array([r["place"] & 255 for r in rows])
    begins = np.cumsum(counts + LENGTH - 1) - (counts + LENGTH - 1)
    owner = np.repeat(np.arange(len(rows)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    found = repeated_strings(data, begins[owner] + within, LENGTH)
    keys, places = [], []
    for i, row in enumerate(np.split(found, np.cumsum(counts)[:-1])):
        for first, end in zip(*_runs(row)):
            keys.append(rows[i]["key"])
            places.append((((rows[i]["place"] >> 8) + int(first)) << 8) | int(end - first))
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(places, pa.int64())], ["key", "place"])


def _sorted_rows(batches):
    """Sort stretches, ordered by sample, in runs of whole samples."""
    held, size = [], 0
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, key=lambda row: row["sample"]):
        group = list(group)
        own = sum(len(row["part"]) for row in group)
        if held and size + own > SORT_BYTES:
            yield _sorted_together(held)
            held, size = [], 0
        held, size = held + group, size + own
    if held:
        yield _sorted_together(held)


def _string_rows(batches):
    """Each string of each stretch as a 128-bit name."""
    for batch in batches:
        places, parts = batch.column("place").to_numpy(), batch.column("part").to_pylist()
        counts = places & 255
        rows = np.repeat(np.arange(len(parts)), counts)
        within = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        names = [xxhash.xxh3_128_digest(parts[r][i:i + LENGTH]) for r, i in zip(rows, within)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("key").take(pa.array(rows)), pa.array((((places[rows] >> 8) + within) << 8) | 1),
             pa.array(names, pa.binary())], ["key", "place", "name"])


def _joined(stretches: DataFrame, matches: DataFrame, keys: list[str]) -> DataFrame:
    """The stretches whose keys are in ``matches``, which counts them as ``n``.

    At most ``HEAVY`` keys can be heavy, so these are broadcast, and their stretches dealt over many tasks.
    """
    total = matches.agg(F.sum("n")).first()[0] or 0
    heavy = F.broadcast(matches.where(F.col("n") * HEAVY >= total).select(*keys, F.lit(True).alias("heavy")))
    deal = F.when(F.col("heavy"), F.pmod(F.xxhash64("key", "place"), F.lit(DEALS))).otherwise(0).cast("int")
    deals = F.when(F.col("heavy"), F.sequence(F.lit(0), F.lit(DEALS - 1))).otherwise(F.array(F.lit(0)))
    left = stretches.join(heavy, keys, "left").withColumn("deal", deal).drop("heavy")
    right = matches.join(heavy, keys, "left").select(*keys, F.explode(deals).alias("deal"))
    return left.join(right, [*keys, "deal"]).drop("deal")


def _undecided(texts: DataFrame, classes: DataFrame, tables: SharedTables) -> DataFrame:
    """Repeated strings in stretches that share a sample but not their text."""
    groups = classes.groupBy("sample").agg(F.count("*").alias("stretches")).where("stretches > 1")
    wanted = (classes.join(groups, "sample").groupBy("first.key")
              .agg(F.collect_list(F.struct("first.place", "sample")).alias("wanted"))
              .select("key", F.col("wanted.place").alias("places"), F.col("wanted.sample").alias("samples")))
    parts = tables.save(texts.join(wanted, "key").select("key", "text", "places", "samples")
                        .mapInArrow(releasing(_cut_rows), "key long, place long, sample long, part binary"))
    crowded = groups.where(F.col("stretches") > MAX_STRETCHES).select("sample")
    few = parts.join(crowded, "sample", "left_anti").repartition("sample").sortWithinPartitions("sample")
    strings = (parts.join(crowded, "sample", "left_semi")
               .mapInArrow(releasing(_string_rows), "key long, place long, name binary"))
    repeated = strings.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    return (few.mapInArrow(releasing(_sorted_rows), "key long, place long")
            .union(strings.join(repeated, "name").select("key", "place")))


def _left_rows(batches):
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        columns = {"carried": batch.column("carried"), "n_bytes": pa.array(np.diff(offsets))}
        removed, spans, kept = [], [], []
        for row, places in enumerate(_list_values(batch.column("places"))):
            text = data[offsets[row]:offsets[row + 1]]
            change = np.zeros(len(text) + 1, np.int64)
            np.add.at(change, places >> 8, 1)
            np.add.at(change, (places >> 8) + (places & 255) + LENGTH - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            starts, ends = _runs(gone)
            spans.append([{"start": int(s), "end": int(e)} for s, e in zip(starts, ends)])
            removed.append(int(gone.sum()))
            kept.append(text[~gone].tobytes())
        columns |= {"n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.binary()),
                    "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))}
        yield pa.RecordBatch.from_pydict(columns)


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """Texts without repeated passages: ``(id, n_bytes, n_removed, kept, spans)``.

    Every byte covered by a string of 200 UTF-8 bytes that also starts anywhere
    else is removed, all copies alike; matches do not reach over documents.
    ``kept`` holds the bytes that are left, since a cut may split a character, and
    ``spans`` the removed runs. Null and empty texts have no bytes. Rows that repeat
    an id and text are copies of each other. Other columns are ignored.
    """
    texts = documents.select(F.struct(F.col(id_column).alias("id")).alias("carried"),
                             F.col(text_column).alias("text"), F.xxhash64(id_column, text_column).alias("key"))
    kind = texts.schema["carried"].dataType.simpleString()
    with SharedTables(documents.sparkSession) as tables:
        stretches = texts.select("key", "text").mapInArrow(
            releasing(_stretch_rows), "key long, place long, sample long, name long")
        common = tables.save(stretches.groupBy("sample").agg(F.count("*").alias("n")).where("n > 1"))
        found = tables.save(_joined(stretches, common, ["sample"]))
        classes = tables.save(found.groupBy("sample", "name")
                              .agg(F.count("*").alias("copies"), F.min(F.struct("key", "place")).alias("first")))
        copies = classes.where("copies > 1").select("sample", "name", F.col("copies").alias("n"))
        copied = _joined(found, copies, ["sample", "name"])
        places = copied.select("key", "place").union(_undecided(texts, classes, tables))
        places = places.groupBy("key").agg(F.collect_set("place").alias("places")).checkpoint()
    left = texts.join(places, "key", "left").select("carried", "text", "places").mapInArrow(
        releasing(_left_rows), f"carried {kind}, n_bytes long, n_removed long, kept binary, "
                               "spans array<struct<start: long, end: long>>")
    return left.select(F.col("carried.id").alias(id_column), "n_bytes", "n_removed", "kept", "spans")
