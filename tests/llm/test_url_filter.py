"""URL verdicts against every entry tried on every URL."""

from __future__ import annotations

import re

from seismark.llm import url_filter

ENTRIES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
    ("com", "", "block"), ("a.example.com", "/de/x", "allow"),
]
URLS = [
    "http://example.net/en/1", "http://A.Example.NET/en/1?q=/de/", "http://notexample.net/en/", "http://net", "http://net/",
    "https://example.com?x", "https://a.example.com/de/xyz", "https://b.a.example.com/de/", "http://x.org/fr/#", "x.org/fr/",
    "ftp://u@h.org:80/fr/://com/", "://com", "http://", "", None, "http://example.com/de/\nnext", "http://a..net/",
]


def judged(url):
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [e for e in ENTRIES if (host == e[0] or host.endswith("." + e[0])) and path.startswith(e[1])]
    best = max(fits, key=lambda e: len(e[0] + e[1]), default=(None, None, "allow"))
    return host, path, best[0] and best[0] + best[1], best[2]


def test_urls(spark):
    entries = spark.createDataFrame(ENTRIES + ENTRIES[:1], "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(URLS + URLS)], "page_id long, url string, rule string")
    rows = url_filter.judge(pages, entries).collect()
    assert len(rows) == 2 * len(URLS)
    for row in rows:
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == judged(row["url"]), row["url"]
    assert url_filter.judge(pages.limit(0), entries).count() == 0
    assert {r["verdict"] for r in url_filter.judge(pages, entries.limit(0)).collect()} == {"allow"}


def test_long_list(spark):
    entries = spark.range(5000).selectExpr("concat('h', id, '.test') host", "'/' path", "'block' verdict")
    pages = spark.range(20_000).selectExpr("id page_id", "concat('http://h', id, '.test/') url")
    blocked = url_filter.judge(pages, entries).where("verdict = 'block'")
    assert sorted(r["page_id"] for r in blocked.collect()) == list(range(5000))


def test_second_list_and_long_hosts(spark):
    """Made-up lists: the second one counts only where the first has nothing; a host of 20,000 labels is no trouble."""
    schema = "host string, path string, verdict string"
    first = spark.createDataFrame([("net", "/", "block")], schema)
    others = [("EXAMPLE.com.", None, "block"), ("example.com", "/en/", "allow"), ("a.net", "/en/long/", "allow"), ("b.org", "/x", "allow"), ("b.org", "/x", "block")]
    urls = ["http://a.net/en/long/1", "http://www.example.com", "http://example.com/en/1", "http://b.org/xy", "http://c.org/x", "http://" + "a." * 20_000 + "b.org/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.judge(pages, first, others=url_filter.canonical(spark.createDataFrame(others, schema)))
    assert [(r["rule"], r["listed"], r["verdict"]) for r in found.orderBy("page_id").collect()] == [
        ("net/", None, "block"), (None, "example.com", "block"), (None, "example.com/en/", "allow"),
        (None, "b.org/x", "block"), (None, None, "allow"), (None, "b.org/x", "block"),
    ]
