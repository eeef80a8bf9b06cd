"""Url verdicts against a search through all rules."""

import pytest

from tracecraft.llm.urls import Rule, allowed_pages, judge_urls

RULES = [
    Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/"),
    Rule("block", "net", "/e"), Rule("allow", "net", "/es/a/b"), Rule("block", "a.net", ""), Rule("block", "x.org", "/q"),
]
URLS = [
    None, "", "no scheme", "http://", "http://example.com", "HTTP://WWW.Example.COM/en/x?q=/a#b", "http://b.example.com/en/", "http://b.example.com/en",
    "http://badexample.com/en/", "https://a.b.net/es/a/bc", "https://b.net/es/a", "https://b.net/english", "https://b.net/fr?x=/es/", "ftp://a.net#/es/",
    "http://a.net", "http://x.org/q", "http://x.org/quite", "http://x.org//q", "a://b://c.com/", "http://É.com/\n/x", "http://example.com:80/en/",
]


def plain(host, path):
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (r.host.count("."), len(r.path)), default=None)
    return (best.host + best.path, best.verdict) if best else (None, "allow")


def split(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
    return host, rest[end:].split("?")[0].split("#")[0]


def test_verdicts_equal_a_search_through_all_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS * 2)], "page_id long, url string, host string")
    found = judge_urls(pages, RULES).collect()
    assert len(found) == len(URLS) * 2
    for r in found:
        assert (r["host"], r["path"]) == split(r["row"]["url"])
        assert (r["rule"], r["verdict"]) == plain(r["host"], r["path"]), r
    kept = allowed_pages(pages, RULES)
    assert kept.columns == pages.columns
    assert kept.count() == sum(r["verdict"] == "allow" for r in found)
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_too_many_rules_are_refused(spark, monkeypatch):
    monkeypatch.setattr("tracecraft.llm.urls.MAX_RULES", 3)
    with pytest.raises(ValueError, match="too many"):
        judge_urls(spark.createDataFrame([("x",)], "url string"), RULES)
