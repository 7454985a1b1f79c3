import duckdb
import pytest

from shelfcast.llm.blocklist import AFFECTED_PAGES_SQL, affected_pages
from tests.conftest import assert_same_rows, data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_affected_pages_match_sql(spark, scale):
    root, con = data_root(scale), duckdb.connect()
    for name in ("pages", "host_blocklist"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    tables = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("pages", "host_blocklist"))
    assert_same_rows(affected_pages(*tables), con, AFFECTED_PAGES_SQL)


def test_subdomains_ports_and_repeated_entries(spark):
    # made-up addresses and entries for the test
    urls = ["http://a.example.org/x", "https://user@b:1@EXAMPLE.org.:80?q", "http://myexample.org", "http://x.a.example.org#f",
            "no address", None, "http://", "ftp://odd..org/"]
    entries = ["example.org", " Example.ORG. ", "a.example.org", "unused.net", "", None, ".org", "."]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = affected_pages(pages, spark.createDataFrame([(e,) for e in entries], "host string"))
    assert {tuple(row) for row in found.collect()} == {
        ("example.org", 3, 1), ("a.example.org", 2, 0), ("unused.net", 0, 0), (".org", 1, 1)}
    assert affected_pages(pages.limit(0), found.limit(0)).count() == 0
