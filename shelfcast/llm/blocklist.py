"""Review of a list of blocked hosts: what each entry does to a corpus of web pages.

A listed host stands for its subdomains too. Pages are counted per host first; each host then looks
up its own endings (``a.b.org``, ``b.org``, ``org``) among the listed hosts, so no page is compared
with the list as a whole, and a host with very many pages is one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.url_filter import host_of


def plain_host(host: Column) -> Column:
    """``host`` in lower case, without white space around it and one final dot; null if nothing is left."""
    bare = F.regexp_replace(F.lower(F.regexp_replace(host, r"(?U)^\s+|\s+$", "")), r"\.\z", "")
    return F.when(bare != "", bare)


def server_of(url: Column) -> Column:
    """The host of an address without user and port; null if there is none."""
    place = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return plain_host(F.regexp_replace(F.regexp_replace(place, r"(?s)^.*@", ""), r":[0-9]+\z", ""))


def endings(host: str, longest: Column) -> Column:
    """``host`` and the domains it belongs to, up to ``longest`` parts."""
    parts = F.size(F.split(host, r"\.", -1))
    return F.transform(F.sequence(F.lit(1), F.least(parts, longest)), lambda n: F.call_function("substring_index", F.col(host), F.lit("."), -n))


def listed_hosts(blocklist: DataFrame) -> DataFrame:
    """The distinct hosts of the list."""
    return blocklist.select(plain_host(F.col("host")).alias("host")).where("host is not null").distinct()


def entries_that_fit(servers: DataFrame, listed: DataFrame) -> DataFrame:
    """``servers`` (with ``server``) once for each listed ``host`` that stands for them."""
    longest = listed.agg(F.max(F.size(F.split("host", r"\.", -1)))).first()[0]
    return (servers.where("server is not null").withColumn("host", F.explode(endings("server", F.lit(longest or 1))))
            .join(listed, "host", "left_semi"))


def affected_pages(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """For every listed host, the ``pages`` it affects and the ``pages_freed`` if it left the list.

    A page is freed if no other listed host affects it. Repeated entries count once. Null and empty
    hosts, and addresses without a host, are left out; hosts that affect no page have 0.
    """
    listed = listed_hosts(blocklist)
    servers = pages.groupBy(server_of(F.col("url")).alias("server")).agg(F.count("*").alias("n"))
    hits = entries_that_fit(servers, listed).groupBy("server", "n").agg(F.collect_list("host").alias("hosts"))
    freed = F.when(F.size("hosts") == 1, F.col("n")).otherwise(0)
    sums = (hits.select("n", freed.alias("freed"), F.explode("hosts").alias("host"))
            .groupBy("host").agg(F.sum("n").alias("n"), F.sum("freed").alias("freed")))
    return listed.join(sums, "host", "left").select(
        "host", F.coalesce("n", F.lit(0)).alias("pages"), F.coalesce("freed", F.lit(0)).alias("pages_freed"))


def blocked_hosts(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """The block list as the corpus writes it: ``key`` is each host of ``pages``, as
    :func:`url_filter.host_of` gives it, that is listed or a subdomain of a listed host."""
    keys = pages.select(host_of("url").alias("key"), server_of(F.col("url")).alias("server")).distinct()
    return entries_that_fit(keys, listed_hosts(blocklist)).select("key").distinct()


_SPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _plain_sql(host: str) -> str:
    return rf"nullif(regexp_replace(lower(regexp_replace({host}, '^{_SPACE}+|{_SPACE}+$', '', 'g')), '\.$', ''), '')"


_SERVER_SQL = r"regexp_replace(regexp_replace(regexp_extract(url, '(?s)^.*?://([^/?#]*)', 1), '(?s)^.*@', ''), ':[0-9]+$', '')"

#: The same in DuckDB SQL, comparing every listed host with every page.
AFFECTED_PAGES_SQL = f"""
WITH listed AS (SELECT DISTINCT {_plain_sql("host")} AS host FROM host_blocklist),
page_hosts AS (SELECT page_id, {_plain_sql(_SERVER_SQL)} AS page_host, row_number() OVER () AS r FROM pages),
hits AS (SELECT r, host, count(*) OVER (PARTITION BY r) AS n FROM page_hosts JOIN listed
         ON page_host = host OR ends_with(page_host, '.' || host))
SELECT l.host, count(r) AS pages, count(r) FILTER (n = 1) AS pages_freed
FROM listed l LEFT JOIN hits h ON h.host = l.host WHERE l.host IS NOT NULL GROUP BY l.host
"""
