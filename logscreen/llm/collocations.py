"""The strongest phrases of each language, grown best first.

A phrase of two to four words scores by how often its words stand together:
``2,000,000 * n / (left + right)`` at its weakest cut, where ``left`` and ``right``
count the two parts. Words and pairs are counted for the whole corpus. Longer
phrases are counted only where they can still matter:

* No phrase that begins with ``p`` scores more than ``2,000,000 * n / (first + n)``,
  where ``n`` counts ``p`` and ``first`` its first word. Longer phrases are rarer, so
  this bounds all growth of ``p``.
* A phrase is dropped if one word more, on either side, keeps 80% of its count.
  Whether that holds is known once the phrase has been grown.

Each round grows a block of the most promising phrases by one word on both sides in
one pass over the texts. The search ends when nothing left can reach the last place
of its language, ties included.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscreen.llm.hashing import byte_table, hash_words, mix, row_slices
from logscreen.llm.workers import releasing
from logscreen.operators.shared import SharedTables

UNKNOWN = "und"
MIN_COUNT = 30
MAX_WORDS = 4
TOP = 2000
KEPT_PERCENT = 80
#: Phrases grown in one pass over the texts; their 64-bit hashes go to every task.
BLOCK = 1 << 17
SLICE_BYTES = 1 << 21

_BREAKS = b".,;:!?\n\v\f\r"
_TABLE = byte_table(b" \t" + _BREAKS)
_BREAK = np.isin(np.arange(256), list(_BREAKS))


def _joined(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a phrase and one more word."""
    return mix(phrase * np.uint64(0x9E3779B97F4A7C15) + word)


class _Tokens:
    """Words of some texts: hashes that differ by language, and which words the next one follows."""

    def __init__(self, part: pa.RecordBatch):
        self.found = hash_words(part.column("text"), _TABLE)
        self.rows = np.repeat(np.arange(len(part)), np.diff(self.found.rows))
        langs = part.column("lang").dictionary_encode()
        seeds = np.array([xxhash.xxh3_64_intdigest(x) for x in langs.dictionary.to_pylist()], np.uint64)
        self.words = mix(self.found.hashes ^ seeds[langs.indices.to_numpy()][self.rows])
        breaks = np.zeros(len(self.found.data) + 1, np.int32)
        np.cumsum(_BREAK[self.found.data], out=breaks[1:])
        self.goes_on = ((breaks[self.found.starts[1:]] == breaks[self.found.ends[:-1]])
                        & (self.rows[1:] == self.rows[:-1]))

    def texts(self, at: np.ndarray) -> pa.Array:
        found = self.found
        return pc.ascii_lower(pa.array([found.data[s:e].tobytes().decode() for s, e in
                                        zip(found.starts[at], found.ends[at])], pa.string()))


def _each(batches):
    for batch in batches:
        for first, count in row_slices(batch.column("text"), SLICE_BYTES):
            part = batch.slice(first, count)
            tokens = _Tokens(part)
            if len(tokens.words):
                yield part, tokens


def _word_rows(batches):
    for part, tokens in _each(batches):
        words, at, n = np.unique(tokens.words, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(words.view(np.int64)), tokens.texts(at), part.column("lang").take(pa.array(tokens.rows[at])),
             pa.array(n)], ["word", "text", "lang", "n"])


def _counted(words: np.ndarray, phrases: np.ndarray, starts: np.ndarray, size: int) -> pa.RecordBatch:
    _, at, n = np.unique(phrases[starts], return_index=True, return_counts=True)
    columns = [pa.array((words[starts[at] + i] if i < size else np.zeros(len(at), np.uint64)).view(np.int64))
               for i in range(2 if size == 2 else MAX_WORDS)]
    return pa.RecordBatch.from_arrays([*columns, pa.array(n)], [*"abcd"[:len(columns)], "n"])


def _pair_rows(batches):
    for _, tokens in _each(batches):
        words = tokens.words
        yield _counted(words, _joined(words[:-1], words[1:]), np.flatnonzero(tokens.goes_on), 2)


def _longer_rows(sent):
    """Count phrases that add a word to a grown one, at either end, and the wanted ones."""
    def run(batches):
        grown, wanted = sent.value
        for _, tokens in _each(batches):
            words, phrases, whole = tokens.words, tokens.words, np.ones(len(tokens.words), bool)
            for size in range(2, MAX_WORDS + 1):
                shorter = np.isin(phrases, grown) if size > 2 else None
                phrases = _joined(phrases[:-1], words[size - 1:])
                whole = whole[:-1] & tokens.goes_on[size - 2:]
                if size > 2:
                    keep = shorter[:-1] | shorter[1:] | np.isin(phrases, wanted)
                    yield _counted(words, phrases, np.flatnonzero(whole & keep), size)
    return run


_PAIR_COUNTS = "a long, b long, n long"
_LONGER_COUNTS = "a long, b long, c long, d long, n long"


def _phrases(rows: DataFrame) -> DataFrame:
    """Candidates ``(words, n)`` from partial counts."""
    words = rows.columns[:-1]
    counts = rows.groupBy(*words).agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)
    return counts.select(F.filter(F.array(*words), lambda x: x != 0).alias("words"), "n")


def _score(n, left, right):
    wide = [F.col(c).cast("decimal(20,0)") if isinstance(c, str) else c for c in (n, left, right)]
    return F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * wide[0], wide[1] + wide[2])


def _scored(known: DataFrame, words: DataFrame) -> DataFrame:
    """Each phrase at its weakest counted cut, with its parts that are not counted yet."""
    counts = words.select(F.array("word").alias("part"), F.col("n").alias("of_part")).union(
        known.select("words", "n"))
    size = F.size("words")
    cuts = known.select("words", "n", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("words", "n", "k", F.slice("words", 1, F.col("k")).alias("left"),
                       F.slice("words", F.col("k") + 1, size - F.col("k")).alias("right"))
    for side in ("left", "right"):
        cuts = (cuts.join(counts.withColumnRenamed("part", side), side, "left")
                .withColumnRenamed("of_part", "l" if side == "left" else "r"))
    lacking = F.when(F.col("l").isNull(), F.col("left")).when(F.col("r").isNull(), F.col("right"))
    cut = F.when(lacking.isNull(), F.struct(_score("n", "l", "r").alias("score"), "k", "l", "r"))
    first = F.max(F.when(F.col("k") == 1, F.col("l"))).alias("first")
    return cuts.groupBy("words", "n").agg(F.min(cut).alias("cut"), F.collect_set(lacking).alias("lacking"), first)


def _judged(known: DataFrame, words: DataFrame) -> DataFrame:
    """Scores, growth bounds, languages, and whether a longer phrase stands for this one."""
    longer = known.where(F.size("words") > 2)
    parts = F.array(F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words") - 1))
    longer = longer.select(F.explode(parts).alias("words"), F.col("n").alias("longer"))
    longer = longer.groupBy("words").agg(F.max("longer").alias("longer"))
    langs = words.select(F.col("word").alias("of"), "lang")
    return (_scored(known, words).join(longer, "words", "left").withColumn("of", F.col("words")[0]).join(langs, "of")
            .select("lang", "words", "n", "cut", "lacking", _score("n", "first", "n").alias("bound"),
                    F.coalesce(100 * F.col("longer") >= KEPT_PERCENT * F.col("n"), F.lit(False)).alias("dropped")))


def _hashes(rows) -> np.ndarray:
    found = np.zeros(len(rows), np.uint64)
    for i, row in enumerate(rows):
        words = np.array(row[0], np.int64).view(np.uint64)
        phrase = words[:1]
        for at in range(1, len(words)):
            phrase = _joined(phrase, words[at:at + 1])
        found[i] = phrase[0]
    return found


def _last_places(settled: DataFrame, top: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("n")))
    return (settled.withColumn("place", place).where(F.col("place") == top)
            .select("lang", F.struct("cut.score", "n").alias("last")))


def top_phrases(documents: DataFrame, text_column: str = "text", lang_column: str = "lang",
                top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    ``a``, ``l`` and ``r`` count the phrase and the parts at its weakest cut, ``n``
    all words of the language. Phrases have at least 30 occurrences and do not reach
    over punctuation or line ends; A-Z are lower-cased. Ties go to the more frequent
    phrase, then to the first in byte order. A null language is ``und``; null and
    empty texts have no words. Repeated rows count each time. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(text_column).alias("text"),
                             F.coalesce(F.col(lang_column), F.lit(UNKNOWN)).alias("lang"))
    with SharedTables(spark) as tables:
        words = tables.save(texts.mapInArrow(releasing(_word_rows), "word long, text string, lang string, n long")
                            .groupBy("word").agg(F.min("text").alias("text"), F.min("lang").alias("lang"),
                                                 F.sum("n").alias("n")))
        totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
        words = words.where(F.col("n") >= MIN_COUNT)
        known = tables.save(_phrases(texts.mapInArrow(releasing(_pair_rows), _PAIR_COUNTS))
                            .withColumn("grown", F.lit(False)))
        while True:
            judged = tables.save(_judged(known.select("words", "n"), words).join(known.select("words", "grown"), "words"))
            settled = judged.where("not dropped and grown and size(lacking) = 0")
            open_ = judged.join(_last_places(settled, top), "lang", "left").where(
                F.col("last").isNull() | (F.struct(F.col("bound").alias("score"), "n") >= F.col("last")))
            grown = (open_.where("not grown").orderBy(F.desc("bound"), F.desc("n"), "words").limit(BLOCK)
                     .select("words"))
            wanted = open_.select(F.explode("lacking").alias("words")).distinct().limit(BLOCK)
            grown, wanted = grown.collect(), wanted.collect()
            if not grown and not wanted:
                break
            sent = spark.sparkContext.broadcast((_hashes(grown), _hashes(wanted)))
            found = _phrases(texts.mapInArrow(releasing(_longer_rows(sent)), _LONGER_COUNTS))
            done = spark.createDataFrame(grown, "words array<long>").withColumn("now", F.lit(True))
            found = found.withColumn("grown", F.size("words") == MAX_WORDS)
            known = tables.save(known.unionByName(found).groupBy("words").agg(
                F.max("n").alias("n"), F.max("grown").alias("grown")).join(done, "words", "left")
                .select("words", "n", (F.col("grown") | F.coalesce("now", F.lit(False))).alias("grown")))
            sent.unpersist()
        best = settled.join(_last_places(settled, top), "lang", "left").where(
            F.col("last").isNull() | (F.struct("cut.score", "n") >= F.col("last")))
        spelled = (best.select("words", F.posexplode("words").alias("at", "word"))
                   .join(words.select("word", "text"), "word").groupBy("words")
                   .agg(F.array_sort(F.collect_list(F.struct("at", "text"))).alias("texts"))
                   .select("words", F.array_join("texts.text", " ").alias("phrase")))
        order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        return (best.join(spelled, "words").join(totals, "lang")
                .select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
                .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
                .select("lang", "rank", "phrase", "a", "l", "r", "n", "score").checkpoint())
