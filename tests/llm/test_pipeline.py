"""The corpus pipeline on a few documents. All texts are made up for the tests."""

import os
import random

import pytest

import corpus_pipeline
from logscreen.llm.pieces import decode_texts
from logscreen.llm.queries import vocabulary_file


def test_stages(spark, scratch_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(1)
    prose = lambda n: " ".join("".join(rng.choice("aeioustrn") for _ in range(5)) for _ in range(n))
    shared, item, copied = prose(12), prose(20), prose(60)
    texts = {0: None, 1: "12 34", 2: copied, 3: copied + " end", 4: f"{prose(30)} {item} {prose(30)}"}
    texts |= {i: f"{prose(40)}\n{shared}" for i in range(5, 11)}
    docs = spark.createDataFrame([(i, t, "aa", None, len(t or "")) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    benchmark.write.parquet(f"{scratch_dir}/benchmark.parquet")
    found = decode_texts(corpus_pipeline.run(spark, scratch_dir), vocabulary_file("piece_bpe_32k.model"))
    left = {r.doc_id: r.text for r in found.collect()}
    assert left == {2: copied} | {i: texts[i].split("\n")[0] for i in range(5, 10)} | {10: texts[10]}


def test_unlabelled_corpus_is_kept(spark):
    docs = spark.createDataFrame([(1, "nota bari", None), (2, "12 34", None), (3, None, None), (4, "日本語", None)],
                                 "doc_id long, text string, lang string")
    left = corpus_pipeline.known_language(spark, docs, "")
    assert sorted(r.doc_id for r in left.collect()) == [1, 4]


def test_stages_keep_other_columns_and_odd_rows(spark, scratch_dir):
    """Columns named like the stages' own results, no ``n_chars``, repeated rows, and empty tables."""
    columns = "doc_id long, text string, lang string, n_lines string, n_dropped int, kept string, contaminated int"
    rows = [(1, "nota bari\nluma", "aa", "x", 7, "y", 1), (1, "nota bari\nluma", "aa", "x", 7, "y", 1),
            (2, "seru " * 30_000, None, None, None, None, None)]
    spark.createDataFrame([(1, "other words")], "item_id long, text string").write.parquet(
        f"{scratch_dir}/benchmark.parquet")
    for docs in (spark.createDataFrame(rows, columns), spark.createDataFrame([], columns)):
        expected = sorted(map(tuple, docs.collect()), key=str)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, scratch_dir)
            assert docs.columns == [c.split()[0] for c in columns.split(", ")]
            assert sorted(map(tuple, docs.collect()), key=str) == expected
