"""Token counts and pieces against the libraries. All texts are made up for the tests."""

import json
import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as protobuf
from tokenizers import Tokenizer

from logscreen.llm.pieces import PieceEncoder, decode_texts, encode_texts
from logscreen.llm.token_counts import TokenCounter, token_counts


def vocabulary(name):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts():
    rng = random.Random(4)
    parts = ["the", " quick", "  ", "\n", "\t", "it's", "WE'LL", "é", "ß", "漢字", "🙂", "​", "\x85",
             " ", "\x1c", "123", "½", "<|endoftext|>", "<s>", "<0x0A>", "▁", "token", "ization", "!!", " "]
    return ["", " ", "a" * 3000, "x y " * 20000, " a  b   c    ", "́"] + [
        "".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(400)]


def test_counts_match_library():
    path = vocabulary("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        counter = TokenCounter(json.load(file))
    library, texts = Tokenizer.from_file(path), odd_texts()
    expected = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [counter.count(t) for t in texts] == expected


def test_count_query(spark):
    path = vocabulary("byte_bpe_50k.json")
    frame = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "é" * 1100, 5), (3, "é" * 1100, 5)],
                                  "doc_id long, text string, n_tokens long")
    rows = [tuple(r) for r in token_counts(frame, path, limit=100).orderBy("doc_id").collect()]
    assert rows[:2] == [(1, 0, 0, False), (2, 0, 0, False)] and rows[2] == rows[3]
    assert rows[2][1] == 2200 and rows[2][3]
    assert token_counts(frame.limit(0), path).count() == 0


def test_pieces_match_library_and_decode(spark):
    path, texts = vocabulary("piece_bpe_32k.model"), odd_texts()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    frame = spark.createDataFrame(list(enumerate([None, *texts])), "doc_id long, text string")
    encoded = encode_texts(frame, path)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert rows[0].pieces == []
    for i, text in enumerate(texts, 1):
        assert rows[i].pieces == library.encode(text), text
    assert all(r.exact for r in rows.values() if "▁" not in (texts[r.doc_id - 1] if r.doc_id else ""))
    decoded = {r.doc_id: r.text for r in decode_texts(encoded, path).collect()}
    assert all(decoded[i] == (t or "") for i, t in enumerate([None, *texts]) if rows[i].exact)


@pytest.mark.parametrize("across_words", [False, True])
def test_unigram_model_matches_library(across_words):
    """A tiny unigram model whose pieces and scores are set by hand; one may reach over two words."""
    model = protobuf.ModelProto()
    pieces = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3)]
    pieces += [(f"<0x{b:02X}>", 0, 6) for b in range(256)]
    pieces += [("▁", -2, 1), ("a", -3, 1), ("b", -3.5, 1), ("ab", -4, 1), ("▁a", -4.2, 1), ("ba", -5.1, 1),
               ("▁ab", -6.5, 1), ("aba", -6.9, 1)] + [("a▁b", -3.1, 1)] * across_words
    for piece, score, kind in pieces:
        model.pieces.add(piece=piece, score=score, type=kind)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 1, True
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.remove_extra_whitespaces = False
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    rng = random.Random(1)
    texts = ["", "é", None] + ["".join(rng.choice("aab cé") for _ in range(12)) for _ in range(200)]
    encoder = PieceEncoder(model.SerializeToString())
    ids, exact = encoder.encode(pa.array(texts))
    assert encoder.by_word != across_words
    assert ids.to_pylist() == [library.encode(t or "") for t in texts] and all(exact.to_pylist())


def test_pieces_of_odd_tables(spark):
    path = vocabulary("piece_bpe_32k.model")
    frame = spark.createDataFrame([(1, "two words", "x", 1), (1, "two words", "x", 1), (None, None, None, None), (2, "a▁b", "", 2)],
                                  "doc_id long, text string, pieces string, exact int")
    rows = encode_texts(frame, path).collect()
    assert sorted((r.doc_id or 0, r.n_pieces > 0, r.exact) for r in rows) == [
        (0, False, True), (1, True, True), (1, True, True), (2, True, False)]
    assert encode_texts(frame.limit(0), path).count() == 0


def test_exact_comes_from_decoding():
    with open(vocabulary("piece_bpe_32k.model"), "rb") as file:
        encoder = PieceEncoder(file.read())
    texts = pa.array(["plain words", "other words", ""])
    assert encoder.encode(texts)[1].to_pylist() == [True] * 3
    decode = encoder.tokenizer.decode_batch

    class Broken:
        """A made-up fault: the decoder loses the letter p."""
        encode_batch = encoder.tokenizer.encode_batch

        @staticmethod
        def decode_batch(ids, **settings):
            return [text.replace("p", "") for text in decode(ids, **settings)]

    encoder.tokenizer = Broken
    assert encoder.encode(texts)[1].to_pylist() == [False, True, True]
