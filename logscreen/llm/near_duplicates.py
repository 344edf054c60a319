"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

A document's set holds its distinct runs of five words (white-space separated,
A-Z lower-cased); a document of fewer words has one shingle, all its words.
Under each of 64 random orders of the shingles, both the smallest and the
largest value are kept: two unbiased signature rows for one evaluation.
32 bands of four rows pick candidate pairs (a pair of similarity 0.75 is missed
with a probability of 1 in 200,000), and each candidate is confirmed by
intersecting the two full sets.

Documents with equal sets are one class from the start, so exact copies are
never compared. In a bucket, everything is first compared with the smallest id;
only where the bucket still spans several components are further pairs formed,
only between different components, and only between sets that share a rare shingle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscreen.llm.components import connected_components
from logscreen.llm.hashing import SPACED, Words, hash_words, mix, row_slices
from logscreen.llm.workers import releasing
from logscreen.operators.shared import SharedTables

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
ORDERS = 64
ROWS_PER_BAND = 4
MAP_WORDS = 8
#: Bytes of text hashed at a time.
SLICE_BYTES = 1 << 20

_rng = np.random.default_rng(75)
_FLIPS = _rng.integers(0, 1 << 32, (ORDERS, 1), dtype=np.uint32)
_FACTORS = _rng.integers(0, 1 << 31, (ORDERS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
#: The order whose smallest (below 64) or largest value each band row takes. Neighbouring bands
#: share their orders with the roles swapped, so no band holds both ends of one order.
_BAND_ROWS = np.array([[o + (ORDERS if (i + swap) % 2 else 0)
                        for i, o in enumerate(range(first, first + ROWS_PER_BAND))]
                       for first in range(0, ORDERS, ROWS_PER_BAND) for swap in (0, 1)])
BANDS = len(_BAND_ROWS)


def _shingles(words: Words, row: int) -> np.ndarray:
    """The distinct shingle hashes of one text, sorted."""
    own = words.hashes[words.rows[row]:words.rows[row + 1]]
    if not len(own):
        return own
    width = min(SHINGLE_WORDS, len(own))
    sums = np.full(len(own) - width + 1, width, np.uint64)
    for i in range(width):
        sums = sums * np.uint64(0x9E3779B97F4A7C15) + own[i:len(own) - width + 1 + i]
    return np.unique(mix(sums))


def min_max_signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest values under each order, then largest ones."""
    low = np.full(ORDERS, 0xFFFFFFFF, np.uint32)
    high = np.zeros(ORDERS, np.uint32)
    short = shingles.astype(np.uint32)
    for at in range(0, len(short), 4096):
        values = (short[at:at + 4096] ^ _FLIPS) * _FACTORS
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    return np.concatenate([low, high])


def _band_keys(signature: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in signature[_BAND_ROWS].T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _signature_rows(batches):
    none = np.zeros(0, np.int64)
    for batch in batches:
        for first, count in row_slices(batch.column("text"), SLICE_BYTES):
            part = batch.slice(first, count)
            words = hash_words(part.column("text"), SPACED)
            sizes, digests, bands = [], [], []
            for row in range(count):
                shingles = _shingles(words, row)
                sizes.append(len(shingles))
                digests.append(np.array([shingles.sum(), mix(shingles ^ np.uint64(5)).sum()],
                                        np.uint64).tobytes())
                bands.append(_band_keys(min_max_signature(shingles)) if len(shingles) else none)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["id", "n_shingles", "digest", "bands"])


def _set_rows(batches):
    for batch in batches:
        for first, count in row_slices(batch.column("text"), SLICE_BYTES):
            part = batch.slice(first, count)
            words = hash_words(part.column("text"), SPACED)
            sets = [_shingles(words, row).view(np.int64) for row in range(count)]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    of_a, of_b = (sets.select(F.col("id").alias(side), F.col("shingles").alias(f"of_{side}"))
                  for side in "ab")
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    return (pairs.distinct().join(of_a, "a").join(of_b, "b")
            .where(100 * common >= MIN_SIMILARITY_PERCENT * union).select("a", "b"))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Each document's near-duplicate group: ``(id, n_shingles, component_id, kept)``.

    ``component_id`` is the smallest id reachable over links of similarity 0.75
    or more, the document itself included; ``kept`` marks the document that
    bears it. Null, empty and blank texts have no shingles and link with
    nothing. A row with a null id links with nothing either and is kept. Rows
    that repeat an id and text give a row each. Other columns are ignored.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"),
                             F.col(text_column).alias("text"))
    with SharedTables(documents.sparkSession) as tables:
        signed = texts.mapInArrow(releasing(_signature_rows),
                                  "id long, n_shingles long, digest binary, bands array<long>")
        signed = tables.save(signed)
        filled = signed.where("n_shingles > 0 and id is not null")
        classes = tables.save(filled.groupBy("digest", "n_shingles")
                              .agg(F.min(F.struct("id", "bands")).alias("first"))
                              .select("digest", "n_shingles", "first.id", "first.bands"))
        links = _links(texts, classes.select("id", "bands"), tables)
        groups = connected_components(links)
        own = classes.join(groups, F.col("id") == F.col("node"), "left").select(
            "digest", "n_shingles", F.coalesce("component", "id").alias("component_id"))
        result = (signed.select("id", "n_shingles", "digest")
                  .join(own, ["digest", "n_shingles"], "left")
                  .select(F.col("id").alias(id_column), "n_shingles",
                          F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
                          .alias("component_id")))
        kept = F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))
        return result.withColumn("kept", kept).checkpoint()


def _links(texts: DataFrame, classes: DataFrame, tables: SharedTables) -> DataFrame:
    """Links between classes ``(a, b)`` that join all classes that belong together."""
    members = classes.select("id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("id").alias("leader"), F.count("*").alias("size"))
    members = tables.save(members.join(shared.where("size > 1"), "bucket"))
    pairs = members.where("id != leader").select(F.col("leader").alias("a"), F.col("id").alias("b"))
    sets = tables.save(texts.join(members.select("id").distinct(), "id", "left_semi")
                       .dropDuplicates(["id"]).mapInArrow(releasing(_set_rows), "id long, shingles array<long>"))
    links = tables.save(_confirmed(pairs, sets))
    groups = connected_components(links)
    placed = (members.where("size > 2").join(groups, F.col("id") == F.col("node"), "left")
              .select("bucket", "id", "leader", F.coalesce("component", "id").alias("component")))
    open_buckets = (placed.groupBy("bucket")
                    .agg(F.min("component").alias("low"), F.max("component").alias("high"))
                    .where("low != high").select("bucket"))
    placed = placed.join(open_buckets, "bucket")
    return links.union(tables.save(_confirmed(_pairs_across(placed, sets, tables), sets)))


def _rare_shingles(placed: DataFrame, sets: DataFrame, tables: SharedTables) -> DataFrame:
    """The shingles by which members of open buckets can meet similar ones of other components.

    Two similar sets share one of the rarest quarter, and one more, of each one's
    shingles. So members of a dense bucket that have only frequent ones in common
    never meet. Only shingles found in several components can be common to such a
    pair; each set also marks its own ones in a map of 512 bits.
    """
    members = tables.save(placed.select("id", "component", "leader"))
    shingles = tables.save(sets.join(members.select("id", "component").distinct(), "id")
                           .select("id", "component", F.explode("shingles").alias("shingle")))
    across = (shingles.groupBy("shingle")
              .agg(F.count("*").alias("holders"), F.min("component").alias("low"), F.max("component").alias("high"))
              .where("low != high").select("shingle", "holders"))
    maps = [f"map{i}" for i in range(MAP_WORDS)]
    bits = [F.expr(f"bit_or(if(holders is not null and pmod(shingle >> 6, {MAP_WORDS}) = {i}, "
                   "shiftleft(1L, cast(shingle & 63 as int)), 0L))").alias(name)
            for i, name in enumerate(maps)]
    sizes = (shingles.join(across, "shingle", "left").groupBy("id")
             .agg(F.count("*").alias("n"), F.count("holders").alias("most"), *bits)
             .where(100 * F.col("most") >= MIN_SIMILARITY_PERCENT * F.col("n")))
    able = tables.save(members.where("id != leader").select("id").distinct().join(sizes, "id"))
    # Shingles of a single component count as the rarest; they take the first n - most places.
    places = F.col("most") - F.ceil(F.col("n") * MIN_SIMILARITY_PERCENT / 100) + 1
    rarity = Window.partitionBy("id").orderBy("holders", "shingle")
    return tables.save(shingles.join(across, "shingle").join(able, "id").withColumn("place", F.row_number().over(rarity))
                       .where(F.col("place") <= places).select("shingle", "component", "id", "n", "most", *maps))


def _pairs_across(placed: DataFrame, sets: DataFrame, tables: SharedTables) -> DataFrame:
    """Pairs of members of open buckets, from different components, that can still be similar enough.

    A bit that the other map lacks is a shingle that the other set lacks. This
    rules out most pairs that share a rare shingle without reading their sets.
    """
    rare = _rare_shingles(placed, sets, tables)
    maps = [f"map{i}" for i in range(MAP_WORDS)]
    left, right = (rare.select("shingle", *(F.col(c).alias(f"{c}_{side}")
                                            for c in ("id", "component", "n", "most", *maps)))
                   for side in "ab")
    lacking = {(x, y): sum(F.bit_count(F.expr(f"{m}_{x} & ~{m}_{y}")) for m in maps)
               for x, y in ("ab", "ba")}
    common = F.least(F.col("most_a") - lacking["a", "b"], F.col("most_b") - lacking["b", "a"])
    enough = MIN_SIMILARITY_PERCENT * (F.col("n_a") + F.col("n_b"))
    return (left.join(right, "shingle").where("component_a < component_b")
            .where((100 + MIN_SIMILARITY_PERCENT) * common >= enough)
            .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")))
