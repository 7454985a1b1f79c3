"""The filter cascade answers exactly; rules are read as written."""

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import url_filter as u
from shelfcast.llm.blocklist import blocked_hosts


@pytest.mark.parametrize("segments", [2000, 0])
def test_cascade_is_exact(spark, monkeypatch, segments):
    monkeypatch.setattr(u, "CONSTANT_SEGMENTS", segments)
    monkeypatch.setattr(u, "HASHES", 1)  # many mistakes, so many levels
    keys = spark.range(9000).select(F.concat(F.lit("host"), "id").alias("key"))
    listed = keys.where("pmod(hash(key), 5) = 0")
    cascade = u.build_cascade(listed, keys.union(keys))
    assert cascade.depth > 2
    marked = cascade.mark(keys, "key", "listed")
    assert marked.where("listed <> (pmod(hash(key), 5) = 0)").count() == 0
    assert marked.where("listed").count() == listed.count()


def test_pages(spark):
    pages = [
        (1, "https://www.Example.com/en/a?b#c", "www.example.com", "/en/a", "www.example.com/en/", "allow"),
        (2, "http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
        (3, "http://m.example.com/fr", "m.example.com", "/fr", "com/", "allow"),
        (4, "http://m.example.com", "m.example.com", "", None, "allow"),
        (5, "http://spam-farm.example.org/x://y", "spam-farm.example.org", "/x://y", None, "block"),
        (6, "http://badexample.net/es/1", "badexample.net", "/es/1", "net/es/", "block"),
        (7, None, "", "", None, "allow"), (8, "no address", "", "", None, "allow"),
        (10, "http://me@Ads.Spam-Farm.example.org:80", "me@ads.spam-farm.example.org:80", "", None, "block"),
        (9, "x\n://a.org?q", "a.org", "", None, "allow"), (9, "http://ÀB.org/", "Àb.org", "/", None, "allow"),
    ]
    table = spark.createDataFrame([(p[0], p[1], "x") for p in pages], "page_id long, url string, host string")
    listed = spark.createDataFrame([(" SPAM-farm.example.org.",), ("org.a",), (None,)], "host string")  # made up
    rows = u.judge_urls(table, blocked_hosts(table, listed)).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(((p[0], *p[2:]) for p in pages), key=str)
    assert u.judge_urls(table.limit(0), blocked_hosts(table.limit(0), listed)).count() == 0
