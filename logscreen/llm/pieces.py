"""Encode and decode texts with SentencePiece models, through the tokenizers library.

The model file is parsed and rebuilt as a tokenizers pipeline: normaliser,
white-space marker, vocabulary with unigram scores or merges, byte fallback and
decoder. That library encodes whole batches on several threads. Where no piece
reaches over the start of a word, it gets each distinct word of a batch once, and
the texts' ids are put together from those.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as protobuf
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from logscreen.llm.hashing import row_slices, text_bytes
from logscreen.llm.workers import releasing

MARK = "▁"
NORMAL, UNKNOWN, BYTE = 1, 2, 6
UNIGRAM, BPE = 1, 2
#: Text encoded at a time, and the threads for it. Every thread keeps memory of its own.
BATCH_BYTES = 1 << 21
THREADS = 2
#: Distinct words encoded by one call, and how many of them a thread takes at a time.
CALL_WORDS = 8192
WORDS_AT_ONCE = 512


def _merges(pieces: dict[str, float]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best-scored result first."""
    order = sorted(pieces, key=lambda p: -pieces[p])
    return [(piece[:i], piece[i:]) for piece in order for i in range(1, len(piece))
            if piece[:i] in pieces and piece[i:] in pieces]


def rebuild(model: bytes) -> Tokenizer:
    """The tokenizer that a serialized SentencePiece model describes."""
    proto = protobuf.ModelProto.FromString(model)
    spec, trained = proto.normalizer_spec, proto.trainer_spec
    if any(p.type not in (NORMAL, UNKNOWN, 3, BYTE) for p in proto.pieces):
        raise ValueError("user-defined and unused pieces are not supported")
    normal = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
    unknown = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
    if trained.model_type == UNIGRAM:
        made = Tokenizer(models.Unigram([(p.piece, p.score) for p in proto.pieces], unknown,
                                        trained.byte_fallback))
    elif trained.model_type == BPE:
        made = Tokenizer(models.BPE({p.piece: i for i, p in enumerate(proto.pieces)},
                                    _merges(normal), unk_token=proto.pieces[unknown].piece,
                                    fuse_unk=True, byte_fallback=trained.byte_fallback))
    else:
        raise ValueError("only unigram and byte-pair models are supported")
    steps = [normalizers.Precompiled(spec.precompiled_charsmap)] if spec.precompiled_charsmap else []
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(MARK)] if spec.add_dummy_prefix else []
    made.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    if not any(MARK in piece.lstrip(MARK) for piece in normal):
        # No piece reaches over the start of a word, so words can be encoded by themselves.
        made.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}*[^{MARK}]+|{MARK}+"), "isolated")
    made.decoder = _decoder(spec.add_dummy_prefix)
    return made


def _decoder(strip_prefix: bool) -> decoders.Decoder:
    return decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()]
                             + [decoders.Strip(" ", 1, 0)] * strip_prefix)


class PieceEncoder:
    """Encodes columns of texts, decodes the ids again, and tells which texts come back unchanged."""

    def __init__(self, model: bytes):
        proto = protobuf.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        self.tokenizer = rebuild(model)
        self.nothing = pa.scalar("", pa.large_string())
        self.prefix = pa.scalar(" ", pa.large_string()) if spec.add_dummy_prefix else self.nothing
        self.by_word = not (self.tokenizer.pre_tokenizer is None or spec.precompiled_charsmap
                            or spec.remove_extra_whitespaces)
        if self.by_word:
            # Words come with their own marker, and keep its space when decoded.
            self.tokenizer.normalizer = normalizers.Replace(" ", MARK)
            self.tokenizer.decoder = _decoder(False)

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """The ids of each text, and whether they decode to the text."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if self.by_word:
            marked = pc.if_else(pc.equal(texts, self.nothing), texts,
                                pc.binary_join_element_wise(self.prefix, texts, self.nothing))
            ids, decoded = self._from_words(marked)
            return ids, pc.equal(decoded, marked)
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
        return pa.array(ids, pa.list_(pa.int32())), pc.equal(self._decoded(ids), texts)

    def _decoded(self, ids: list[list[int]]) -> pa.Array:
        return pa.array(self.tokenizer.decode_batch(ids, skip_special_tokens=False), pa.large_string())

    def _from_words(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Ids of texts and what these decode to, each distinct word once. A word begins with its spaces."""
        data, rows = text_bytes(pc.replace_substring(texts, MARK, " "))
        begins = data == ord(" ")
        begins[1:] &= ~begins[:-1]
        begins[rows[:-1][rows[:-1] < rows[1:]]] = True
        starts = np.flatnonzero(begins)
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))),
                                                 pa.py_buffer(data)).dictionary_encode()
        ids, decoded = self._each_word(words.dictionary.to_pylist())
        of_texts, spelled, ends = ids.take(words.indices), decoded.take(words.indices), np.searchsorted(starts, rows)
        ids = pa.ListArray.from_arrays(pa.array(of_texts.offsets.to_numpy()[ends], pa.int32()), of_texts.values)
        _, places, letters = spelled.buffers()
        places = np.frombuffer(places, np.int64)[ends] if len(starts) else np.zeros(len(rows), np.int64)
        return ids, pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(places), letters or pa.py_buffer(b""))

    def _each_word(self, words: list[str]) -> tuple[pa.Array, pa.Array]:
        """Ids of each word, and the text they decode to: many words at once unless that changes any."""
        ids, sizes, decoded = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], [pa.array([], pa.large_string())]
        for first in range(0, len(words), CALL_WORDS):
            some = words[first:first + CALL_WORDS]
            parts = [some[at:at + WORDS_AT_ONCE] for at in range(0, len(some), WORDS_AT_ONCE)]
            encoded = self.tokenizer.encode_batch(parts, is_pretokenized=True, add_special_tokens=False)
            together = self._decoded([found.ids for found in encoded]).to_pylist()
            for part, found, text in zip(parts, encoded, together):
                counts = np.bincount(found.word_ids, minlength=len(part))
                ids.append(np.array(found.ids, np.int32))
                sizes.append(counts)
                if text == "".join(part):
                    decoded.append(pa.array(part, pa.large_string()))
                else:
                    ends = np.cumsum(counts).tolist()
                    decoded.append(self._decoded([found.ids[a:b] for a, b in zip([0, *ends], ends)]))
        return (pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()),
                                         pa.array(np.concatenate(ids))), pa.concat_arrays(decoded))


def _encoded_rows(model):
    def run(batches):
        os.environ.setdefault("RAYON_NUM_THREADS", str(THREADS))
        encoder = PieceEncoder(model.value)
        for batch in batches:
            for first, count in row_slices(batch.column("text"), BATCH_BYTES):
                part = batch.slice(first, count)
                ids, exact = encoder.encode(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("id"), ids, exact], ["id", "pieces", "exact"])
    return run


def _decoded_rows(model):
    def run(batches):
        os.environ.setdefault("RAYON_NUM_THREADS", str(THREADS))
        tokenizer = rebuild(model.value)
        for batch in batches:
            ids = [x or [] for x in batch.column("pieces").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"),
                 pa.array(tokenizer.decode_batch(ids, skip_special_tokens=False), pa.string())],
                ["id", "text"])
    return run


def _sent(frame: DataFrame, model_file: str):
    with open(model_file, "rb") as file:
        return frame.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(documents: DataFrame, model_file: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Piece ids of each whole text: ``(id, pieces, n_pieces, exact)``.

    The ids are decoded again, and ``exact`` tells whether that gives the very same
    text; models that normalise texts may change some. ``model_file`` is a local file that the
    driver reads. Null and empty texts have no pieces. Repeated rows each get a
    row. Other columns are ignored.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return (texts.mapInArrow(releasing(_encoded_rows(_sent(documents, model_file))),
                             f"id {kind}, pieces array<int>, exact boolean")
            .select(F.col("id").alias(id_column), "pieces", F.size("pieces").alias("n_pieces"), "exact"))


def decode_texts(encoded: DataFrame, model_file: str, id_column: str = "doc_id",
                 pieces_column: str = "pieces") -> DataFrame:
    """Texts of piece ids: ``(id, text)``. Null and empty lists give empty texts."""
    rows = encoded.select(F.col(id_column).alias("id"), F.col(pieces_column).alias("pieces"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(releasing(_decoded_rows(_sent(encoded, model_file))), f"id {kind}, text string")
            .withColumnRenamed("id", id_column))
