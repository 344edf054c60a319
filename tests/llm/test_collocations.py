"""Phrases against a plain count of everything. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from logscreen.llm import collocations as C
from logscreen.llm.collocations import top_phrases

SCHEMA = "text string, lang string, n long, word string, score double"


def plain(rows, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= 30}
        inside = defaultdict(int)
        for q, a in candidates.items():
            for size in range(2, len(q)):
                for i in range(len(q) - size + 1):
                    inside[q[i:i + size]] = max(inside[q[i:i + size]], a)
        scored = []
        for p, a in candidates.items():
            if 100 * inside[p] < 80 * a:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                     for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        result += [(lang, i, p.decode(), -a, l, r, totals[lang], -s)
                   for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def corpus():
    rng = random.Random(5)
    names = [a + b for a in "aeiouéAß" for b in "nrst漢"]
    fixed = [[rng.choice(names) for _ in range(rng.randrange(2, 7))] for _ in range(40)]
    rows = [(None, "aa"), ("", None), ("one. two", "bb")]
    for i in range(900):
        parts = [w for _ in range(12) for w in (rng.choice(fixed) if rng.random() < .6 else [rng.choice(names)])]
        text = "".join(w + rng.choice([" ", " ", " ", " \t ", ", ", "\n", " "]) for w in parts)
        rows.append((text, ["aa", "bb", None][i % 3]))
    return rows


def test_matches_full_count(spark, monkeypatch):
    rows = corpus()
    frame = spark.createDataFrame([(t, x, 1, "x", .5) for t, x in rows], SCHEMA).repartition(4)
    for top, block in ((20, 7), (5000, 1 << 18)):
        monkeypatch.setattr(C, "BLOCK", block)
        found = sorted(tuple(r) for r in top_phrases(frame, top=top).collect())
        assert found == plain(rows, top) and found


def test_no_words(spark):
    assert top_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
    assert top_phrases(spark.createDataFrame([(None, None, 1, "", .1), (" .\n", "aa", 1, "", .1)], SCHEMA)).count() == 0
