"""Address rules against a plain search for the longest rule that fits."""

from __future__ import annotations

import re

from reqlens.llm.url_filter import build_cascade, judge

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("org", "", "block"), ("a.org", "/x", "allow")]
URLS = [None, "", "no scheme", "http://", "http://com/", "http://com", "HTTPS://Example.COM/en/a?q#f", "x://example.com/en",
        "http://www.example.com/en/1", "http://deep.www.example.com/en/", "http://shop.example.com/en/", "http://badexample.com/en/",
        "http://a.net/es/b", "http://a.net/ES/b", "http://a.net?/es/", "http://a.net#/es/", "http://x.a.org/xy", "http://x.b.org",
        "http://user@example.com:80/en/", "a://b://example.com/en/", "http://..com/", "http://com./", "http://a.net/es/\nb",
        "http://" + "a." * 300 + "net/es/" + "p" * 5000, "http://com/", "http://É.com/"]


def plain_verdict(url: str | None) -> tuple:
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def pages(spark, urls):
    return spark.createDataFrame([(i, u, "x", "y", "z") for i, u in enumerate(urls)],
                                 "page_id long, url string, host string, path string, key string")


def test_verdicts_equal_a_plain_search(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = {r.page_id: tuple(r)[1:] for r in judge(pages(spark, URLS), rules).collect()}
    assert found == {i: plain_verdict(u) for i, u in enumerate(URLS)}


def test_no_rules_and_no_pages(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert judge(pages(spark, []), rules).collect() == []
    assert {r.verdict for r in judge(pages(spark, URLS), rules.limit(0), default="block").collect()} == {"block"}


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20_000).selectExpr("cast(id AS string) AS key")
    cascade = build_cascade(universe.where("key % 7 = 0"), universe)
    keys = universe.selectExpr("key", "xxhash64(key) AS one", "xxhash64('second', key) AS two").toPandas()
    listed = cascade.contains(keys.one.to_numpy(), keys.two.to_numpy())
    assert (listed == (keys.key.astype(int) % 7 == 0)).all()
    assert len(cascade) > 1
