"""Language identification with string kernels.

Two texts are similar if they contain the same runs of one to three bytes,
whatever their number (a blended spectrum presence kernel, normalised by
length). A one-versus-rest kernel ridge regression learns from a bounded sample
of labelled texts, through landmark texts (Nyström). As presence kernels are
linear in the n-grams, the trained model folds into one matrix, and a batch of
texts is scored by a single matrix product. Kernel products are summed in Spark:
the driver holds the landmarks and a few numbers for each landmark and language.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscreen.llm.hashing import row_slices, text_bytes
from logscreen.llm.workers import releasing
from logscreen.operators.shared import SharedTables

LONGEST_GRAM = 3
FEATURES = 1 << 14
UNDETERMINED = "und"
#: Landmark texts: ``LANDMARKS``, or one for each language if there are more, up to ``MAX_LANDMARKS``.
LANDMARKS = 300
MAX_LANDMARKS = 2000
RIDGE = 0.01
#: Tasks that sum kernel products.
SUMMING_TASKS = 16

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 32


def presence(texts: pa.Array) -> np.ndarray:
    """Which hashed n-grams each text contains, as a 0/1 matrix."""
    data, offsets = text_bytes(texts)
    found = np.zeros((len(texts), FEATURES), np.float32)
    for row, (first, end) in enumerate(zip(offsets, offsets[1:])):
        for at in range(first, end, 1 << 16):
            own = _FOLD[data[at:min(at + (1 << 16) + LONGEST_GRAM - 1, end)]]
            gram = np.zeros(len(own), np.uint32)
            for n in range(1, min(LONGEST_GRAM, len(own)) + 1):
                gram = (gram[:len(own) - n + 1] << np.uint32(8)) | own[n - 1:]
                code = (gram ^ np.uint32(n << 24)) * np.uint32(2654435761)
                found[row, code >> np.uint32(18)] = 1
    return found


def _unit(found: np.ndarray) -> np.ndarray:
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))


def _unpack(packed) -> np.ndarray:
    """Presence matrix of texts whose n-grams were packed into bits."""
    rows = [np.unpackbits(np.frombuffer(one, np.uint8)) for one in packed]
    return np.array(rows, np.float32).reshape(-1, FEATURES)


@dataclass
class LanguageModel:
    """Landmark texts as packed n-grams, and the weight of each for each language."""

    languages: list[str]
    landmarks: list[bytes]
    weights: np.ndarray

    @cached_property
    def _factors(self) -> list[np.ndarray]:
        factors = [_unit(_unpack(self.landmarks)).T, self.weights.astype(np.float32)]
        return [factors[0] @ factors[1]] if len(self.languages) <= len(self.landmarks) else factors

    def scores(self, found: np.ndarray) -> np.ndarray:
        return reduce(np.matmul, self._factors, _unit(found))


def _feature_rows(batches):
    for batch in batches:
        for first, count in row_slices(batch.column("text"), 1 << 20):
            part = batch.slice(first, count)
            packed = [np.packbits(presence(part.column("text").slice(i, 1)) > 0).tobytes()
                      for i in range(count)]
            yield pa.RecordBatch.from_arrays([part.column("lang"), part.column("draw"),
                                              pa.array(packed, pa.binary())], ["lang", "draw", "found"])


def _product_rows(landmarks):
    """Sums over a task's texts: landmark products by landmark (``place``), and by language."""
    def run(batches):
        chosen = _unit(_unpack(landmarks.value))
        among, by_language = np.zeros((len(chosen), len(chosen))), {}
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                near = (_unit(_unpack(part.column("found").to_pylist())) @ chosen.T).astype(np.float64)
                among += near.T @ near
                for lang, row in zip(part.column("lang").to_pylist(), near):
                    by_language[lang] = by_language.get(lang, 0) + row
        if by_language:
            places = [*range(len(chosen)), *[None] * len(by_language)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([*[None] * len(chosen), *by_language], pa.string()), pa.array(places, pa.int32()),
                 pa.array([*among, *by_language.values()], pa.list_(pa.float64()))], ["lang", "place", "sums"])
    return run


def train(labelled: DataFrame, per_language: int = 400, id_column: str = "doc_id",
          text_column: str = "text", label_column: str = "lang") -> LanguageModel:
    """Fit a model on about ``per_language`` labelled texts of each language.

    The sample is drawn by a hash of the id, so it is the same every time. Whole
    texts are read on the executors; the driver gets 2 KB for each landmark.
    Every label is learned. Rows with a null text or label are left out. Without
    any, the model knows no language.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).alias("lang"),
                           (F.pmod(F.xxhash64(id_column), F.lit(1 << 30)) / (1 << 30)).alias("draw"))
    rows = rows.where("text is not null and lang is not null")
    shares = rows.groupBy("lang").agg((per_language / F.count("*")).alias("share"))
    # The model holds every language in memory anyway, so their shares can be sent.
    drawn = rows.join(F.broadcast(shares), "lang").where("draw < share").select("text", "lang", "draw")
    with SharedTables(labelled.sparkSession) as tables:
        sample = tables.save(drawn.mapInArrow(releasing(_feature_rows), "lang string, draw double, found binary"))
        languages = sample.select("lang").distinct().count()
        # Take the languages in turn.
        turn = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "found"))
        first = sample.withColumn("turn", turn).orderBy("turn", "lang")
        landmarks = [bytes(r.found) for r in
                     first.limit(min(max(LANDMARKS, languages), MAX_LANDMARKS)).select("found").collect()]
        if not landmarks:
            return LanguageModel([], [], np.zeros((0, 0)))
        sent = labelled.sparkSession.sparkContext.broadcast(landmarks)
        sums = (sample.select("lang", "found").repartition(SUMMING_TASKS)
                .mapInArrow(releasing(_product_rows(sent)), "lang string, place int, sums array<double>")
                .groupBy("lang", "place").agg(Summarizer.sum(array_to_vector("sums")).alias("sums"))
                .select("lang", "place", vector_to_array("sums").alias("sums")).collect())
        texts = sample.count()
    products = np.array([r.sums for r in sorted((r for r in sums if r.lang is None), key=lambda r: r.place)])
    targets = sorted((r.lang, r.sums) for r in sums if r.lang is not None)
    chosen = _unit(_unpack(landmarks))
    system = products + RIDGE * texts * (chosen @ chosen.T).astype(np.float64) + 1e-6 * np.eye(len(chosen))
    return LanguageModel([lang for lang, _ in targets], landmarks,
                         np.linalg.solve(system, np.array([own for _, own in targets]).T))


def _predicted_rows(model):
    def run(batches):
        known = model.value
        for batch in batches:
            for at in range(0, len(batch), 128):
                part = batch.slice(at, 128)
                scores = known.scores(presence(part.column("text")))
                clear = part.column("has_letter").to_numpy(zero_copy_only=False)
                if not known.languages:
                    scores, clear = np.zeros((len(part), 1)), np.zeros(len(part), bool)
                best = scores.argmax(axis=1)
                sure = np.where(clear, np.clip(scores[np.arange(len(part)), best], 0, 1), 0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"),
                     pa.array([known.languages[b] if c else UNDETERMINED for b, c in zip(best, clear)],
                              pa.string()), pa.array(sure, pa.float64())],
                    ["id", "lang_pred", "score"])
    return run


def has_letter(text_column: str = "text") -> Column:
    """Whether a text has a letter of any script. The language of others cannot be told."""
    return F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))


def predict_language(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """The language of each whole text: ``(id, lang_pred, score)``, with a score from 0 to 1.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    everything if the model knows no language. Repeated rows each get a row.
    Other columns are ignored.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                             has_letter(text_column).alias("has_letter"))
    kind = texts.schema["id"].dataType.simpleString()
    sent = documents.sparkSession.sparkContext.broadcast(model)
    return (texts.mapInArrow(releasing(_predicted_rows(sent)), f"id {kind}, lang_pred string, score double")
            .withColumnRenamed("id", id_column))
