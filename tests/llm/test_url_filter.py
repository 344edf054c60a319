"""URL rules against a plain version. All addresses are made up for the tests."""

import random

from logscreen.llm import url_filter

RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"),
         ("block", "a.example.net/en/x"), ("allow", "b.a.example.net/"), ("block", "ample.net/")]


def plain_version(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
    host, path = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:]
    path = path[:min([i for i in map(path.find, "?#") if i >= 0], default=len(path))]
    fits = [(len(r), r, v) for v, r in RULES
            if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def test_matches_plain_version(spark, monkeypatch):
    rng = random.Random(1)
    urls = [None, "", "example.net/en/", "http://", "x://y", "http://NET/", "http://a?b://c/d", "://net/", "a://net"]
    for _ in range(600):
        host = ".".join(rng.choice(["a", "b", "example", "ample", "net", "com", "org", "Net"])
                        for _ in range(rng.randrange(1, 5)))
        host = rng.choice([host, host + ".example.net", host + ".example.com"])
        urls.append(f"http://{host}{rng.choice(['', '/', '/en/', '/en/x1', '/de/1', '/fr/?/en/', '#/en', '?q'])}")
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    for at_once in (200_000, 3):
        monkeypatch.setattr(url_filter, "RULES_AT_ONCE", at_once)
        rows = url_filter.judge_urls(pages, RULES).orderBy("page_id").collect()
        assert [tuple(r)[1:] for r in rows] == [plain_version(u) for u in urls]
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0
    assert url_filter.judge_urls(pages, []).where("verdict = 'allow'").count() == len(urls)
