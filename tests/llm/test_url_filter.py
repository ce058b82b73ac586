from __future__ import annotations

import re

from quoteflow.llm import url_filter

RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
URLS = [None, "", "example.net/en/", "http://example.net/en/x?y", "HTTP://A.Example.NET/EN/", "http://net/",
        "http://net", "https://x.net?q=/", "http://notexample.com/de/1", "ftp://www.example.com/de/#a://b",
        "http://example.com:80/de/", "http://a.org/fr/", "http://org/fr", "http:///net/", "x://y.net/a\nb"]


def plain(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = []
    for verdict, rule in rules:
        at = rule.index("/")
        if (host == rule[:at] or host.endswith("." + rule[:at])) and path.startswith(rule[at:]):
            fits.append((len(rule), rule, verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def check(spark, urls, rules):
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge(df, rules).collect()}
    assert found == {i: plain(u, rules) for i, u in enumerate(urls)}


def test_rules_on_odd_urls(spark):
    check(spark, URLS, RULES)
    check(spark, [], RULES)


def test_filters_stay_exact_over_a_long_list(spark, monkeypatch):
    """Hundreds of listed hosts among thousands: later filters mend the first one's errors, in blocks of a few words."""
    monkeypatch.setattr(url_filter, "BLOCK", 8)
    check(spark, [f"http://h{i}.test/" for i in range(3000)], [("block", f"h{i}.test/") for i in range(0, 3000, 7)])
