"""Find passages of benchmark items in training documents.

Each shard of documents gets an FM-index of its words. Runs of 13 words of an
item (shorter items as a whole) are searched backwards in it, their occurrences
located, and overlapping ones merged into spans to remove.

Only runs of words that occur in the benchmark can hold a match, so a shard's
index leaves out all other words, and runs shorter than the shortest phrase.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscreen.llm.fm_index import FMIndex, ranges
from logscreen.llm.hashing import ALPHANUMERIC, Words, hash_words, row_slices
from logscreen.llm.workers import releasing

WINDOW_WORDS = 13
#: Bytes of document text in one index.
SHARD_BYTES = 1 << 22
#: Characters of benchmark text searched at a time; a larger benchmark takes several passes.
BLOCK_CHARS = 1 << 25

SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


@dataclass
class Phrases:
    """Distinct phrases of some benchmark items, by length, and the items that hold each."""

    vocabulary: np.ndarray
    by_length: dict[int, np.ndarray]
    holders: dict[int, list[list[int]]]
    items: list[str | None]


def item_phrases(items: list[str | None], texts: list[str | None]) -> Phrases:
    words = hash_words(pa.array(texts, pa.large_string()), ALPHANUMERIC)
    vocabulary, symbols = np.unique(words.hashes, return_inverse=True)
    symbols = symbols + 1
    found: dict[tuple, set[int]] = {}
    for item, (first, end) in enumerate(zip(words.rows, words.rows[1:])):
        width = min(WINDOW_WORDS, end - first)
        for at in range(first, end - width + 1 if width else first):
            found.setdefault(tuple(symbols[at:at + width].tolist()), set()).add(item)
    by_length: dict[int, list] = {}
    for phrase in found:
        by_length.setdefault(len(phrase), []).append(phrase)
    return Phrases(vocabulary, {n: np.array(p, np.int64) for n, p in by_length.items()},
                   {n: [sorted(found[x]) for x in p] for n, p in by_length.items()}, items)


def _occurrences(words: Words, phrases: Phrases):
    """Yield ``(phrase length, first word of each occurrence, phrase number)``."""
    if not phrases.by_length or not len(words.hashes):
        return
    place = np.searchsorted(phrases.vocabulary, words.hashes)
    place[place == len(phrases.vocabulary)] = 0
    known = phrases.vocabulary[place] == words.hashes
    # Runs of known words within one text.
    first = known.copy()
    first[1:] &= ~known[:-1]
    row_starts = words.rows[:-1][words.rows[:-1] < len(known)]
    first[row_starts] = known[row_starts]
    run = np.cumsum(first)[known] - 1
    long_enough = np.bincount(run) >= min(phrases.by_length) if len(run) else np.zeros(0, bool)
    source = np.flatnonzero(known)[long_enough[run]]
    if not len(source):
        return
    run = (np.cumsum(long_enough) - 1)[run[long_enough[run]]]
    places = np.arange(len(source)) + run
    symbols = np.zeros(places[-1] + 2, np.int64)
    symbols[places] = place[source] + 1
    origin = np.zeros(len(symbols), np.int64)
    origin[places] = source
    index = FMIndex(symbols, len(phrases.vocabulary))
    for length, table in phrases.by_length.items():
        rows, owner = ranges(*index.search(table))
        yield length, origin[index.locate(rows)], owner


def _character_spans(words: Words, row: int, hit: np.ndarray) -> list[dict]:
    """Merged spans of hit words of one text, in characters."""
    base = words.offsets[row]
    own = np.concatenate([[0], hit[words.rows[row]:words.rows[row + 1]], [0]]).astype(np.int8)
    first = words.rows[row] + np.flatnonzero(np.diff(own) == 1)
    last = words.rows[row] + np.flatnonzero(np.diff(own) == -1) - 1
    text = words.data[base:words.offsets[row + 1]]
    characters = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])
    return [{"start": int(a), "end": int(b)} for a, b in
            zip(characters[words.starts[first] - base], characters[words.ends[last] - base])]


def _search(blocks):
    def run(batches):
        for batch in batches:
            for first, count in row_slices(batch.column("text"), SHARD_BYTES):
                part = batch.slice(first, count)
                words = hash_words(part.column("text"), ALPHANUMERIC)
                change = np.zeros(len(words.hashes) + 1, np.int64)
                items: dict[int, set[str]] = {}
                for block in blocks:
                    phrases = block.value
                    for length, at, phrase in _occurrences(words, phrases):
                        np.add.at(change, at, 1)
                        np.add.at(change, at + length, -1)
                        row = np.searchsorted(words.rows, at, "right") - 1
                        for r, p in np.unique(np.stack([row, phrase]), axis=1).T.tolist():
                            items.setdefault(r, set()).update(
                                phrases.items[i] for i in phrases.holders[length][p])
                hit = np.cumsum(change[:-1]) > 0
                hits = np.diff(np.concatenate([[0], np.cumsum(hit)])[words.rows])
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array(np.diff(words.rows), pa.int64()),
                    pa.array(hits, pa.int64()),
                    pa.array([sorted(items.get(r, set()) - {None}) for r in range(count)],
                             pa.list_(pa.string())),
                    pa.array([_character_spans(words, r, hit) if hits[r] else []
                              for r in range(count)], SPANS)],
                    ["id", "n_words", "n_hit", "items", "spans"])
    return run


def _blocks(benchmark: DataFrame):
    """The benchmark's phrases, broadcast in blocks of bounded size."""
    context = benchmark.sparkSession.sparkContext
    items, texts, size, blocks = [], [], 0, []
    for row in benchmark.toLocalIterator():
        items.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= BLOCK_CHARS:
            blocks.append(context.broadcast(item_phrases(items, texts)))
            items, texts, size = [], [], 0
    return [*blocks, context.broadcast(item_phrases(items, texts))]


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text", item_column: str = "item_id",
                       item_text_column: str = "text") -> DataFrame:
    """Each document's benchmark passages: ``(id, n_words, n_hit, items, spans, contaminated)``.

    ``n_hit`` counts the words inside any occurrence of an item's phrase,
    ``items`` lists the ids found as sorted strings, and ``spans`` gives the
    merged passages as character positions ``[start, end)``. ``contaminated``
    marks documents with at least one hit word in twenty. Null, empty and
    wordless texts have no words and no hits; null and wordless items match
    nothing. An item without an id still marks words but is not listed. Repeated
    rows each get a row. The other columns are ignored.
    """
    items = benchmark.select(F.col(item_column).cast("string"), F.col(item_text_column))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(releasing(_search(_blocks(items))),
                             f"id {kind}, n_words long, n_hit long, items array<string>, "
                             "spans array<struct<start: long, end: long>>")
    return (found.withColumnRenamed("id", id_column)
            .withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words")))


def remove_spans(text: str, spans) -> str:
    """The text without its spans ``(start, end)``."""
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        at = end
    return "".join([*kept, text[at:]])
