"""Language identification on held-out texts. All texts are made up for the tests."""

import random

from logscreen.llm.language import predict_language, train

SYLLABLES = {"aa": ["ba", "no", "ri", "ta"], "bb": ["sch", "ung", "ver", "eit"], "cc": ["ção", "lhé", "ou", "ri"]}


def text(rng, lang):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4)))
                    for _ in range(rng.randrange(8, 60)))


def test_held_out_accuracy(spark):
    rng = random.Random(1)
    rows = [(i, lang, text(rng, lang), "x") for i in range(600) for lang in [rng.choice(list(SYLLABLES))]]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string, score string")
    model = train(frame.where("doc_id < 300"), per_language=60)
    assert model.languages == list(SYLLABLES)
    found = predict_language(frame.where("doc_id >= 300"), model).collect()
    assert sum(r.lang_pred == rows[r.doc_id][1] for r in found) >= 0.98 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_rows(spark):
    frame = spark.createDataFrame(
        [(1, None, "aa"), (2, "", "aa"), (3, "12 ½ !!", None), (4, "nota bari", "aa"), (4, "nota bari", "aa"),
         (5, "verungung " * 30000, "bb"), (6, "é", "bb")], "doc_id long, text string, lang string")
    rows = predict_language(frame, train(frame)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:5]] == ["und", "und", "und", "aa", "aa"]
    assert rows[5].lang_pred == "bb" and rows[6].lang_pred in ("aa", "bb")
    empty = train(frame.limit(0))
    assert predict_language(frame, empty).where("lang_pred = 'und' and score = 0").count() == 7
    assert predict_language(frame.limit(0), empty).count() == 0


def test_learns_every_label(spark):
    rng = random.Random(3)
    own = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(12)) for _ in range(1200)]
    rows = [(4 * lang + i, f"l{lang:04}", " ".join([own[lang]] * (i + 1))) for lang in range(1200) for i in range(4)]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = train(frame.where("doc_id % 4 < 3"))
    assert model.languages == [f"l{lang:04}" for lang in range(1200)]
    found = predict_language(frame.where("doc_id % 4 = 3"), model).collect()
    assert sum(r.lang_pred == rows[r.doc_id][1] for r in found) >= 0.98 * 1200
