"""Allow and block decisions for web addresses, with an exact filter for long host lists.

Written rules (host and path) come first. Where none fits, a cascade of Bloom filters
tells whether the host is on a block list. Level 1 holds the listed hosts; level 2 the
hosts of the corpus that level 1 accepts by mistake; level 3 the listed hosts that level 2
accepts, and so on until no mistake is left. The first level that lacks a host settles it,
so over the hosts that the corpus holds the answer is exact, and no row is joined with the
list.

Hosts are dealt over segments by hash, each with one bitmap of 32,768 bits per level. The
bitmaps reach the tasks as one constant while they are small; beyond ``CONSTANT_SEGMENTS``
each row fetches its own segment instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.storage import stored

#: Bits of the bitmaps that ``bitmap_construct_agg`` makes.
BITMAP_BITS = 32_768
HASHES = 5

#: Listed hosts per segment, and corpus hosts per segment, at most on average.
LISTED_PER_SEGMENT = 2_500
KNOWN_PER_SEGMENT = 250_000

#: Segments sent to every task (4 KB a level each).
CONSTANT_SEGMENTS = 2_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Host, path prefix and verdict.
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"),
         ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]


def host_of(url: str) -> Column:
    """Lower-cased host: what stands between ``://`` and the path; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       UPPER, LOWER)


def path_of(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_columns(host: str, path: str, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; null if none fits."""
    ordered = sorted(rules, key=lambda rule: -len(rule[0] + rule[1]))
    fits = [((F.col(host) == name) | F.endswith(host, F.lit("." + name)))
            & F.startswith(path, F.lit(prefix)) for name, prefix, _ in ordered]
    return (F.coalesce(*(F.when(fit, F.lit(r[0] + r[1])) for fit, r in zip(fits, ordered))),
            F.coalesce(*(F.when(fit, F.lit(r[2])) for fit, r in zip(fits, ordered))))


def _bit(key: Column, level: int, number: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level), F.lit(number)), F.lit(BITMAP_BITS))


def _holds(bitmap: Column, key: Column, level: int) -> Column:
    """True when all bits of ``key`` are set."""
    found = F.lit(True)
    for number in range(HASHES):
        bit = _bit(key, level, number)
        byte = F.conv(F.hex(F.substring(bitmap, F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10)
        found &= F.call_function("getbit", byte.cast("int"), (bit % 8).cast("int")) == 1
    return found


@dataclass
class FilterCascade:
    """``table`` holds, for each ``segment``, its bitmap of every level in ``levels``."""

    table: DataFrame
    segments: int
    depth: int

    def _segment(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.segments)).cast("int")

    def _listed(self, levels: Column, key: Column, level: int = 1) -> Column:
        if level > self.depth:
            return F.lit(self.depth % 2 == 1)
        bitmap = F.try_element_at(levels, F.lit(level))
        return F.when(F.coalesce(_holds(bitmap, key, level), F.lit(False)),
                      self._listed(levels, key, level + 1)).otherwise(level % 2 == 0)

    def mark(self, rows: DataFrame, key: str, name: str) -> DataFrame:
        """``rows`` with a column ``name``: whether ``key`` is listed."""
        if self.segments <= CONSTANT_SEGMENTS:
            entries = F.map_from_entries(F.collect_list(F.struct("segment", "levels")))
            every = F.transform(F.sequence(F.lit(0), F.lit(self.segments - 1)),
                                lambda i: F.try_element_at(F.col("m"), i))
            constant = self.table.agg(entries.alias("m")).select(every.alias("m")).scalar()
            levels = F.get(constant, self._segment(F.col(key)))
            return rows.withColumn(name, self._listed(levels, F.col(key)))
        filters = self.table.select(F.col("segment").alias("_segment"), F.col("levels").alias("_levels"))
        return (rows.join(filters, self._segment(rows[key]) == F.col("_segment"), "left")
                .withColumn(name, self._listed(F.col("_levels"), F.col(key)))
                .drop("_segment", "_levels"))


def build_cascade(listed: DataFrame, known: DataFrame) -> FilterCascade:
    """Filters that tell ``listed`` keys from all others in ``known`` (column ``key`` each)."""
    listed = stored(listed.where("key is not null").distinct())
    others = stored(known.where("key is not null").distinct().join(listed, "key", "left_anti"))
    segments = 1 + max(listed.count() // LISTED_PER_SEGMENT, others.count() // KNOWN_PER_SEGMENT)
    cascade = FilterCascade(None, segments, 0)
    segment = cascade._segment(F.col("key")).alias("segment")
    inside, outside, levels = listed, others, []
    while cascade.depth == 0 or not inside.isEmpty():
        level = cascade.depth = cascade.depth + 1
        bits = F.array(*(_bit(F.col("key"), level, i) for i in range(HASHES)))
        made = stored(inside.select(segment, F.explode(bits).alias("bit"))
                      .groupBy("segment").agg(F.bitmap_construct_agg("bit").alias("bitmap")))
        levels.append(made.withColumn("level", F.lit(level)))
        wrong = stored(outside.withColumn("segment", segment).join(made, "segment")
                       .where(_holds(F.col("bitmap"), F.col("key"), level)).select("key"))
        inside, outside = wrong, inside
    table = levels[0]
    for made in levels[1:]:
        table = table.unionByName(made)
    by_level = F.map_from_entries(F.collect_list(F.struct("level", "bitmap")))
    table = table.groupBy("segment").agg(by_level.alias("m")).select("segment", F.array(
        *(F.try_element_at("m", F.lit(i)) for i in range(1, cascade.depth + 1))).alias("levels"))
    cascade.table = stored(table)
    return cascade


def judge_urls(pages: DataFrame, listed: DataFrame, rules=RULES) -> DataFrame:
    """One row per page: page_id, host, path, the rule that fits, and the verdict.

    ``listed`` has the blocked hosts in ``key``. Addresses that are null or lack ``://`` have
    an empty host and path, fit no rule and are allowed.
    """
    parts = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    cascade = build_cascade(listed, parts.select(F.col("host").alias("key")))
    rule, verdict = rule_columns("host", "path", rules)
    return cascade.mark(parts, "host", "listed").select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"))
