"""License notices, exact and damaged. All documents are made up for the tests."""

import random

from logscreen.llm.licenses import NOTICES, scan_licenses, whole_licenses


def test_finds_notices(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join(rng.choice(["lorem", "the", "License", "été", "of", "under"]) for _ in range(n))
    rows = [(0, None, []), (1, "", []), (2, prose(4000), []), (3, "Licensed under", [])]
    for name, notice in NOTICES:
        rows.append((len(rows), f"{prose(30)}. {notice} {prose(30)}", [name]))
        rows.append((len(rows), f"{prose(9)}. {notice.upper()}\n{prose(5)}\n{notice}", [name, name]))
    words = NOTICES[5][1].split()
    words[12:13] = ["another", "word"]
    del words[30]
    rows.append((len(rows), " ".join(["é", *words]), ["GPL-3.0"]))
    rows.append(rows[-1])
    frame = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, licenses string")
    found = scan_licenses(frame).collect()
    assert len(found) == len(rows)
    texts, expected = {i: t for i, t, _ in rows}, {i: e for i, _, e in rows}
    for row in found:
        assert [m.license for m in row.licenses] == expected[row.doc_id]
        for match in row.licenses:
            part = texts[row.doc_id][match.start:match.end].lower().rstrip(".")
            assert match.coverage < 1 or part in [n.lower().rstrip(".") for _, n in NOTICES]
    assert scan_licenses(frame.limit(0)).count() == 0


def found_licenses(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    return [[m.license for m in r.licenses] for r in scan_licenses(frame).orderBy("doc_id").collect()]


def test_tells_similar_licenses_apart(spark):
    header = NOTICES[5][1]
    cases = {header.replace("version 3", "version 2"): ["GPL-2.0"],
             header.replace("version 3", "version 2").replace("program", "library"): ["GPL-2.0"],
             "licensed under the GNU Lesser General Public License, version 3": ["LGPL-3.0"],
             "licensed under the GNU Affero General Public License, version 3": ["AGPL-3.0"],
             "licensed under the Mozilla Public License, version 2.0": ["MPL-2.0"],
             "Licensed under CC BY-SA 4.0": ["CC-BY-SA-4.0"], "Licensed under CC BY 4.0": ["CC-BY-4.0"],
             "Released under the ISC License": ["ISC"], "Licensed under the Apache License, Version 1.1": [],
             "Licensed under the MIT License or the Apache License, Version 2.0": ["Apache-2.0", "MIT"]}
    assert [sorted(x) for x in found_licenses(spark, cases)] == list(cases.values())


def test_finds_short_notices_wherever_they_stand(spark):
    texts = ["under the Apache License, Version 2.0", "Released under an MIT License",
             "Released under the MIT License. Released under the MIT License."]
    assert found_licenses(spark, texts) == [["Apache-2.0"], ["MIT"], ["MIT", "MIT"]]


def test_whole_licenses_give_only_themselves(spark):
    rng = random.Random(4)
    prose = " ".join(rng.choice(["lorem", "ipsum", "dolor", "sit", "the"]) for _ in range(300))
    texts = dict(whole_licenses())
    assert {"MPL-2.0", "MPL-1.1", "LGPL-3.0", "CC0-1.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause"} <= set(texts)
    names = list(texts)
    found = found_licenses(spark, [f"{prose}\n{texts[name]}\n{prose}" for name in names])
    assert found == [[name] for name in names]
    pairs = [(a, b) for a, b in zip(names, names[3:])]
    found = found_licenses(spark, [f"{texts[a]}\n{prose}\n{texts[b]} {prose} {texts[a]}" for a, b in pairs])
    assert found == [[a, b, a] for a, b in pairs]


def test_damaged_whole_licenses(spark):
    rng = random.Random(5)
    texts = dict(whole_licenses())
    def damaged(name):
        words = texts[name].split()
        return " ".join(w for i, w in enumerate(words) if i < 12 or rng.random() > 0.05)
    page = " page header repeated between the parts of a license " * 3
    cut = texts["Apache-2.0"]
    cases = [(damaged("MPL-2.0"), ["MPL-2.0"]), (damaged("GPL-2.0"), ["GPL-2.0"]),
             (cut[:3000] + page + cut[3000:], ["Apache-2.0"]), (cut[:len(cut) // 2], []),
             # A license without a template is not taken for its neighbour.
             (texts["GPL-1.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL").split("END OF TERMS")[0], [])]
    assert found_licenses(spark, [text for text, _ in cases]) == [expected for _, expected in cases]


def plain_alignment(template, words):
    """Matches of the best local alignment, over all places: 2 for a match, -1 for a skipped or other word."""
    above, best = [(0, 0)] * (len(words) + 1), (0, 0)
    for wanted in template:
        row = [(0, 0)]
        for i, word in enumerate(words):
            (score, matches), (up, m), (left, n) = above[i], above[i + 1], row[-1]
            cell = (score + 2, matches + 1) if word == wanted else (score - 1, matches)
            cell = max(cell, (up - 1, m), (left - 1, n))
            row.append(cell if cell[0] > 0 else (0, 0))
        above, best = row, max(best, *row)
    return best[1]


def test_agrees_with_plain_alignment(spark):
    rng = random.Random(6)
    templates = [(f"T{n}", " ".join(f"{chr(97 + n)}{rng.randrange(40)}" for _ in range(size)))
                 for n, size in enumerate((3, 5, 8, 10, 14, 25, 60))]
    documents = []
    for _ in range(200):
        words = rng.choice(templates)[1].split()
        for _ in range(rng.randrange(len(words) // 3 + 1)):
            words[rng.randrange(len(words))] = rng.choice(["", "zz"])
        documents.append(" ".join(["yy"] * rng.randrange(9) + words + ["yy"] * rng.randrange(9)))
    frame = spark.createDataFrame(list(enumerate(documents)), "doc_id long, text string")
    found = {r.doc_id: {m.license: round(m.coverage, 9) for m in r.licenses}
             for r in scan_licenses(frame, templates).collect()}
    for i, text in enumerate(documents):
        shares = {name: plain_alignment(t.split(), text.split()) / len(t.split()) for name, t in templates}
        assert found[i] == {name: round(share, 9) for name, share in shares.items() if share >= 0.8}
    assert 50 < sum(map(bool, found.values())) < 190


def test_common_words_cost_no_more(spark):
    """German "mit" (with) is no license name."""
    assert found_licenses(spark, ["Wir fahren mit dem Auto und mit der Bahn. " * 20000]) == [[]]
