"""URL filter: parts of URLs, rules, and host reputation against exact probabilities."""

from __future__ import annotations

import math

import numpy as np

from matchmart.llm import url_filter

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_bound_matches_binomial_sums():
    for bad, good in [(1, 1), (1, 40), (3, 2), (30, 5), (200, 220)]:
        share = url_filter.beta_quantile(0.05, np.array([good], float), np.array([bad], float))[0]
        draws = bad + good - 1
        below = sum(math.comb(draws, k) * share**k * (1 - share)**(draws - k) for k in range(bad, draws + 1))
        assert abs(below - 0.05) < 1e-3


def judged(spark, urls, outcomes=()):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    labelled = spark.createDataFrame(list(outcomes), "url string, bad boolean")
    return {r["page_id"]: r for r in url_filter.judge(pages, RULES, labelled).collect()}


def test_parts_and_rules(spark):
    expected = {
        "https://WWW.Example.NET/en/1?a=/de/": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://a.example.com/de/x#y": ("a.example.com", "/de/x", "example.com/de/", "block"),
        "http://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
        "ftp://É.org/fr/?://b.net/": ("É.org", "/fr/", "org/fr/", "allow"),
        "https://example.net": ("example.net", "", None, "allow"),
        "https://example.net?q=/": ("example.net", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow")}
    found = judged(spark, expected)
    assert [tuple(found[i][c] for c in ("host", "path", "rule", "verdict")) for i in range(len(expected))] == list(
        expected.values())
    assert judged(spark, []) == {}


def test_domain_and_suffix(spark):
    hosts = ["a.b.example.com", "example.com", "com", "x.shop.co.uk", "co.uk", "me@a.de:80", "10.0.0.1", ""]
    rows = url_filter.with_levels(spark.createDataFrame([(h,) for h in hosts], "host string")).collect()
    assert [(r["domain"], r["suffix"]) for r in rows] == [
        ("example.com", ".com"), ("example.com", ".com"), ("com", ".com"), ("shop.co.uk", ".co.uk"),
        ("co.uk", ".co.uk"), ("a.de", ".de"), ("10.0.0.1", "10.0.0.1"), ("", "")]


def test_only_well_proven_hosts_are_blocked(spark):
    # Made-up hosts: one with many bad pages, one with a single bad page, many with good ones.
    outcomes = [("http://bad.farm.com/", True)] * 60 + [("http://new.site.com/", True)]
    outcomes += [(f"http://h{i % 30}.good.com/", i % 15 == 0) for i in range(600)]
    urls = ["http://bad.farm.com/a", "http://new.site.com/a", "http://h1.good.com/a", "http://other.com/"]
    found = judged(spark, urls, outcomes)
    assert [found[i]["verdict"] for i in range(4)] == ["block", "allow", "allow", "allow"]
    assert found[1]["bad_bound"] > found[2]["bad_bound"]
