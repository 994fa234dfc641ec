"""Page verdicts against plain Python; hosts and addresses are made up for the tests."""

import re

import pytest
from pyspark.sql import functions as F

from merchscope.llm import url_filter as uf

URLS = [None, "", "no address", "https://example.com", "https://example.com/en/1?x=/fr/", "HTTP://WWW.Example.COM/en/#a",
        "https://a.www.example.com/en/", "https://myexample.com/en/", "https://shop.net/es/a", "https://shop.net/it/a",
        "https://shop.net?/es/", "https://casino-one.org/x", "https://m.casino-one.org/x", "https://casino-one.net/fr/",
        "x://y://z/en/", "https://É.org/p", "https:///es/", "https://net/es/", "https://a.org/" + "p" * 100_000,
        "https://shop.net/es/a", "https://a\nb.org/c\nd?e"]


def brute_force(url, listed):
    at = (url or "").find("://")
    rest = url[at + 3:] if at >= 0 else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for v, h, p in uf.RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    rule, verdict = max(fits)[1:] if fits else (None, "block" if host in listed else "allow")
    return host, path, rule, verdict


@pytest.mark.parametrize("largest_bytes", [uf.LARGEST_BYTES, 0])
def test_verdicts_equal_brute_force(spark, largest_bytes):
    pages = spark.createDataFrame([(i, u, "h", "r", True) for i, u in enumerate(URLS)],
                                  "page_id long, url string, host string, rule string, listed boolean").repartition(3)
    listed = {"casino-one.org", "m.casino-one.org", "unseen.org"}
    hosts = spark.createDataFrame([(h,) for h in listed] * 2, "host string")
    got = {r[0]: tuple(r)[1:] for r in uf.judge_pages(pages, hosts, largest_bytes=largest_bytes).collect()}
    assert got == {i: brute_force(u, listed) for i, u in enumerate(URLS)}


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "https://a.org/")], "page_id long, url string")
    hosts = spark.createDataFrame([("a.org",)], "host string")
    assert uf.judge_pages(pages.limit(0), hosts).collect() == []
    assert uf.judge_pages(pages, hosts.limit(0)).collect()[0]["verdict"] == "allow"
    assert uf.judge_pages(pages, hosts).collect()[0]["verdict"] == "block"


@pytest.mark.parametrize("every", [3, 50])
def test_cascade_is_exact_for_all_hosts(spark, every):
    hosts = spark.range(20_000).select(F.concat(F.lit("h"), "id", F.lit(".org")).alias("host"),
                                       (F.col("id") % every == 0).alias("listed"))
    cascade = uf.HostCascade(hosts, share=0.25)
    assert len(cascade.filters) > 3 and cascade.bytes < 20_000
    assert hosts.where(cascade.contains(F.col("host")) != F.col("listed")).count() == 0


def test_listed_domains_cover_their_subdomains(spark):
    hosts = spark.createDataFrame([("a.b.org",), ("b.org",), ("xb.org",), ("org",)], "host string")
    domains = spark.createDataFrame([("b.org",)], "domain string")
    assert {r[0] for r in uf.hosts_below(hosts, domains).collect()} == {"a.b.org", "b.org"}


def test_unwanted_words_are_whole_words(spark):
    urls = ["https://m.casino-one.org/", "https://bets.org/", "https://alphabets.org/", "https://a.org/casino"]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r[0] for r in uf.unwanted_hosts(pages).collect()} == {"m.casino-one.org", "bets.org"}
