"""Benchmark passages in documents, found with a bounded number of edits.

A test item of n characters may differ in k = n * 6% characters. Cut into k + 1 pieces,
at least one piece stands unchanged in any passage within that distance, so an
Aho-Corasick pass over each document for all pieces finds every candidate place. The
stretch around it is then measured with Myers' bit-parallel edit distance, from left to
right until no further place is within the budget. Places of one item share at most k
characters.

Letters are compared in lower case and white space as plain spaces, one for one, so
places are positions in the document as it is. Null texts and blank items hold nothing.
Items shorter than ``WORDS_BELOW`` count only as whole words, since such wording turns up
inside other words by chance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ERROR_SHARE = 0.06

#: Characters from which an item may also begin or end inside a word.
WORDS_BELOW = 25

#: Characters of test items sent to the tasks at once; more items take more passes.
ITEM_CHARS = 16_000_000

PLACES = "array<struct<item_id: long, start: int, end: int, distance: int>>"

def normal(text: str) -> str:
    """Lower case with plain spaces, character for character."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c if len(c.lower()) != 1 else c.lower() for c in text)
    for space in "\t\n\r\x0b\x0c\xa0":
        low = low.replace(space, " ")
    return low


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` pieces of near-equal length, with their offsets."""
    cuts = np.linspace(0, len(item), errors + 2).astype(int)
    return [(int(a), item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_end(item: str, text: str, errors: int = -1) -> tuple[int, int]:
    """Least edit distance of ``item`` to any substring of ``text``, and where that ends.

    The search ends early at the first place within ``errors``: places with the same start
    end within twice as many characters of each other.
    """
    where: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        where[c] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best, last = (distance, 0), len(text)
    for end, c in enumerate(text, 1):
        equal = where.get(c, 0)
        vertical = equal | down
        diagonal = (((equal & up) + up) ^ up) | equal
        plus, minus = down | (full & ~(diagonal | up)), up & diagonal
        distance += bool(plus & top) - bool(minus & top)
        plus, minus = plus << 1, minus << 1
        up, down = (minus | ~(vertical | plus)) & full, plus & vertical & full
        if distance < best[0]:
            if distance <= errors < best[0]:
                last = end + 2 * errors
            best = distance, end
        if end >= last:
            break
    return best


def whole_words(item: str, text: str, start: int, stop: int, errors: int) -> tuple[int, int, int]:
    """The place widened to whole words, and the edit distance of all of it to ``item``."""
    while 0 < start < len(text) and text[start - 1].isalnum() and text[start].isalnum():
        start -= 1
    while 0 < stop < len(text) and text[stop - 1].isalnum() and text[stop].isalnum():
        stop += 1
    # With more marks than errors at both ends, no character there can be left out for free.
    marks = "\0" * (errors + 1)
    return start, stop, best_end(marks + item + marks, marks + text[start:stop] + marks)[0]


class Finder:
    """Finds test items in texts."""

    def __init__(self, items: list[tuple[int | None, str]]):
        self.items = [(key, normal(text)) for key, text in items]
        self.errors = [int(len(text) * ERROR_SHARE) for _, text in self.items]
        found = defaultdict(list)
        for number, (_, text) in enumerate(self.items):
            for offset, piece in pieces(text, self.errors[number]):
                found[piece].append((number, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in found.items():
            self.automaton.add_word(piece, (len(piece), owners))
        if found:
            self.automaton.make_automaton()

    def places(self, text: str) -> list[tuple[int | None, int, int, int]]:
        """(item, start, end, distance) of each place that holds an item."""
        if not self.items or not text:
            return []
        text = normal(text)
        stretches: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for last, (length, owners) in self.automaton.iter(text):
            for number, offset in owners:
                start = last + 1 - length - offset - self.errors[number]
                end = start + len(self.items[number][1]) + 2 * self.errors[number]
                known = stretches[number]
                while known and start <= known[-1][1]:
                    low, high = known.pop()
                    start, end = min(start, low), max(end, high)
                known.append((start, end))
        found = []
        for number, known in stretches.items():
            item, errors = self.items[number][1], self.errors[number]
            for start, end in known:
                start = max(start, 0)
                distance, length = best_end(item, text[start:end], errors)
                while distance <= errors:
                    stop = start + length
                    _, back = best_end(item[::-1], text[start:stop][::-1])
                    place = stop - back, stop, distance
                    if len(item) < WORDS_BELOW:
                        place = whole_words(item, text, stop - back, stop, errors)
                    if place[2] <= errors:
                        found.append((number, *place))
                    start = stop - errors
                    distance, length = best_end(item, text[start:end], errors)
        return [(self.items[number][0], *place) for number, *place in sorted(found)]


def _scan(spark: SparkSession, text: Column, items: list[tuple[int, str]]) -> Column:
    shared = spark.sparkContext.broadcast(items)

    @F.pandas_udf(PLACES)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = Finder(shared.value)  # let go with the task
        names = "item_id", "start", "end", "distance"
        for texts in batches:
            yield pd.Series([[dict(zip(names, p)) for p in finder.places(t)] for t in texts],
                            dtype=object)

    # Else the optimiser would scan once more to drop texts without places first.
    return scan.asNondeterministic()(F.coalesce(text, F.lit("")))


def places_column(text: Column, items: DataFrame, item_id: str = "item_id",
                  item_text: str = "text") -> Column:
    """Every place in ``text`` that holds one of ``items`` (id, text) within its error budget."""
    usable = items.select(F.col(item_id).cast("long").alias("item_id"),
                          F.col(item_text).alias("text")).where(
        F.col("text").rlike(r"[^\s\xa0]")).distinct()
    chars = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + chars // ITEM_CHARS
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    scans = [_scan(items.sparkSession, text,
                   sorted(map(tuple, usable.where(part == i).collect()),
                          key=lambda item: (item[0] is None, item[0] or 0, item[1])))
             for i in range(parts)]
    return scans[0] if parts == 1 else F.concat(*scans)


def contaminated_places(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per place: doc_id, item_id, start, end (code points, end exclusive), distance."""
    return (docs.select("doc_id", places_column(F.col("text"), items).alias("places"))
            .select("doc_id", F.inline("places")))


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no test item, with their columns as they were."""
    return docs.where(F.size(places_column(docs["text"], items)) == 0)
