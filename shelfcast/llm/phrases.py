"""Phrases whose words keep together, mined shard by shard.

A phrase that occurs at least ``support`` times in a language must, in some shard, reach the part
of that support which the shard has of the language's text. So every shard is mined completely
at its own lowered support, the phrases found anywhere are united, and one more pass counts the
united phrases exactly over all texts.

Shards are as large as a task's memory allows, so a larger corpus has more of them and lower
local supports. Words and pairs are therefore counted over all shards first: mining only looks at
longer phrases in which every pair is frequent, and doesn't drown in rare ones.

What is known to be frequent is a bitmap of fixed size over the phrases' hashes. Others that share
a bit are counted as well and fall to the exact support, so the result is exact and no task holds
more than the bitmap, whatever the corpus.

Words are runs of characters other than blanks and tabs, with A-Z lower-cased. Phrases don't
reach over ``. , ; : ! ?`` or line ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm import words as w
from shelfcast.llm.storage import stored

#: Words of the longest phrase.
LONGEST = 5

#: Least text of a shard (where a task has as much) and text whose phrases are written out
#: together, in bytes.
SHARD_BYTES, COUNTED_BYTES = 24_000_000, 12_000_000

#: Text whose words or pairs are counted together, in bytes. All of them are counted, so they need more memory.
PAIRED_BYTES = 6_000_000

#: Phrases written out at a time.
WRITTEN = 50_000

#: Bits of the united phrases, as a power of two (16 MB).
UNION_POWER = 27
#: Bits in one row of Spark's bitmap functions, as a power of two.
ROW_POWER = 15

#: Languages with a smaller part of all text than this count as if they had this part, which
#: lowers their local support. It bounds how many languages the tasks are told about.
SMALL_LANGUAGE = 1000

#: 0 for the bytes of words, 1 between words, 2 between pieces that phrases don't reach over.
KIND = np.zeros(256, np.int8)
KIND[[*b" \t"]] = 1
KIND[[*b".,;:!?\n\x0b\x0c\r"]] = 2


class Shard:
    """The words of many texts: hashes, the piece each stands in, and where it is written."""

    def __init__(self) -> None:
        self.size = self.length = self.pieces = 0
        self.parts: list[list] = []

    def add(self, texts: list[str], written: bool) -> None:
        encoded = [text.encode("utf-8", "replace").lower() for text in texts]
        raw = b"\n".join([b"", *encoded, b""])
        data = np.frombuffer(raw, np.uint8)
        kind = KIND[data]
        edges = np.flatnonzero((kind[1:] == 0) != (kind[:-1] == 0)) + 1
        found = w.Words(data, edges[::2], edges[1::2], edges[:0])
        piece = np.cumsum(kind == 2, dtype=np.int32)
        place = ((edges + self.length).astype(np.int32).reshape(-1, 2), raw) if written else ()
        self.parts.append([w.word_hashes(found), piece[found.starts] + np.int32(self.pieces), *place])
        self.size += sum(map(len, encoded)) + len(encoded)
        self.length += len(raw)
        self.pieces += int(piece[-1]) + 1

    def join(self, other: Shard) -> None:
        """Add the words of ``other``, which is left empty."""
        for hashes, piece, *place in other.parts:
            if place:
                place[0] += self.length
            self.parts.append([hashes, piece + np.int32(self.pieces), *place])
        self.size, self.length, self.pieces = self.size + other.size, self.length + other.length, self.pieces + other.pieces

    def column(self, i: int) -> np.ndarray:
        """One column of the parts, which let go of it."""
        column = np.concatenate([part[i] for part in self.parts])
        for part in self.parts:
            part[i] = None
        return column


def shards(batches: Iterator[pa.RecordBatch], limit: int, written: bool) -> Iterator[dict[str, Shard]]:
    """Shards by language, of at least ``limit`` bytes together and less than twice as many.

    Only a task with less text has a smaller one.
    """
    full: dict[str, Shard] = {}
    found: dict[str, Shard] = {}
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False)) // w.BLOCK_BYTES
        cuts = [0, *np.flatnonzero(np.diff(size)) + 1, batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            texts: dict[str, list[str]] = {}
            for lang, text in zip(*(batch[c][start:end].to_pylist() for c in ("lang", "text"))):
                texts.setdefault(lang, []).append(text)
            for lang, some in texts.items():
                found.setdefault(lang, Shard()).add(some, written)
            if sum(shard.size for shard in found.values()) >= limit:
                if full:
                    yield full
                full, found = found, {}
    for lang, shard in found.items():
        full.setdefault(lang, Shard()).join(shard)
    if full:
        yield full


def phrases(shard: Shard, lang: str, keep: Callable, longest: int = LONGEST) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, first words and hashes of the phrases that ``keep`` keeps, by rising length.

    A phrase is only looked at if both phrases of one word less in it were kept.
    """
    hashes, piece = shard.column(0), shard.column(1)
    salt = np.frombuffer(lang.encode("utf-8", "replace").ljust(8, b"\0")[-8:], np.uint64)
    at, keys = np.arange(len(hashes), dtype=np.int32), w.mix(hashes + salt)
    for length in range(1, longest + 1):
        kept = keep(length, keys)
        at, keys = at[kept], keys[kept]
        yield length, at, keys
        longer = np.flatnonzero(at[1:] == at[:-1] + 1)
        longer = longer[piece[at[longer]] == piece[at[longer] + length]]
        at, keys = at[longer], w.mix(keys[longer] + hashes[at[longer] + length] + np.uint64(length))


class Known:
    """Frequent phrases as bits of their hashes."""

    def __init__(self, bits: bytes):
        self.bits = np.frombuffer(bits, np.uint8)

    def among(self, keys: np.ndarray) -> np.ndarray:
        bit = (keys >> np.uint64(64 - UNION_POWER)).astype(np.uint32)
        return self.bits[bit >> np.uint32(3)] >> (bit & np.uint32(7)).astype(np.uint8) & 1 == 1


def in_batches(**columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The columns in batches of WRITTEN rows, as Spark holds a whole batch in memory."""
    every = pa.RecordBatch.from_pydict(columns)
    for i in range(0, every.num_rows, WRITTEN):
        yield every.slice(i, WRITTEN)


def _with_bits(known: bytes, keys: DataFrame) -> bytes:
    """``known`` and the bits of ``keys`` (key)."""
    bit = F.shiftrightunsigned("key", 64 - UNION_POWER)
    rows = keys.groupBy(F.shiftright(bit, ROW_POWER).alias("row")).agg(
        F.bitmap_construct_agg(bit.bitwiseAND(F.lit((1 << ROW_POWER) - 1))).alias("bits"))
    union = np.frombuffer(known, np.uint8).reshape(-1, 1 << ROW_POWER - 3).copy()
    for row in rows.collect():
        union[row.row] |= np.frombuffer(row.bits, np.uint8)
    return union.tobytes()


def _counted(texts: DataFrame, length: int, known: bytes, support: int, shard_bytes: int) -> DataFrame:
    """``key`` of the phrases of ``length`` words that are frequent over all texts."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = Known(shared.value)
        for found in shards(batches, min(PAIRED_BYTES, shard_bytes), written=False):
            for lang, shard in found.items():
                for size, _, keys in phrases(shard, lang, lambda n, k: frequent.among(k) if n < length else slice(None), length):
                    if size == length:
                        key, n = np.unique(keys, return_counts=True)
                        yield from in_batches(key=key.view(np.int64), n=n)

    return texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= support)


def locally_frequent(shard: Shard, lang: str, least: int, frequent: Known) -> np.ndarray:
    """Hashes of the phrases of three or more words that occur at least ``least`` times in the
    shard and whose pairs are all frequent."""
    found = [np.zeros(0, np.uint64)]

    def keep(length: int, keys: np.ndarray) -> np.ndarray:
        if length < 3:
            return frequent.among(keys)
        key, count = np.unique(keys, return_counts=True)
        found.append(key[count >= least])
        if not len(found[-1]):
            return np.zeros(len(keys), bool)
        near = np.minimum(np.searchsorted(found[-1], keys), len(found[-1]) - 1)
        return found[-1][near] == keys

    for _ in phrases(shard, lang, keep):
        pass
    return np.concatenate(found)


def _mined(texts: DataFrame, known: bytes, support: int, shard_bytes: int) -> DataFrame:
    """``key`` of the longer phrases that are frequent in some shard."""
    sizes = texts.groupBy("lang").agg(F.sum(F.octet_length("text") + 1).alias("bytes"))
    small = (sizes.agg(F.sum("bytes")).first()[0] or 0) // SMALL_LANGUAGE + 1
    large = {row.lang: row.bytes for row in sizes.where(F.col("bytes") >= small).collect()}
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = Known(shared.value)
        for found in shards(batches, shard_bytes, written=False):
            for lang, shard in found.items():
                least = -(-support * shard.size // large.get(lang, small))
                yield from in_batches(key=locally_frequent(shard, lang, least, frequent).view(np.int64))

    return texts.mapInArrow(mine, "key long")


def _written(lang: str, found: list[str], count: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"lang": [lang] * len(found), "phrase": found, "count": count})


def phrase_counts(texts: DataFrame, support: int, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``lang``, ``phrase`` and ``count`` of every phrase of 1 to LONGEST words that occurs at
    least ``support`` times, and of all words together as the phrase ``''``."""
    known = bytes(1 << UNION_POWER - 3)
    for length in (1, 2):
        known = _with_bits(known, _counted(texts, length, known, support, shard_bytes))
    shared = texts.sparkSession.sparkContext.broadcast(_with_bits(known, _mined(texts, known, support, shard_bytes)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = Known(shared.value)
        for found in shards(batches, min(COUNTED_BYTES, shard_bytes), written=True):
            for lang, shard in found.items():
                places, raw = shard.column(2), b"".join(part[3] for part in shard.parts)
                yield _written(lang, [""], np.array([len(places)]))
                for length, at, keys in phrases(shard, lang, lambda _, k: frequent.among(k)):
                    _, first, times = np.unique(keys, return_index=True, return_counts=True)
                    starts, ends = places[at[first], 0], places[at[first] + length - 1, 1]
                    for i in range(0, len(first), WRITTEN):
                        some = slice(i, i + WRITTEN)
                        yield _written(lang, [b" ".join(raw[a:b].split()).decode() for a, b in zip(starts[some], ends[some])],
                                       times[some])

    return (texts.mapInArrow(count, "lang string, phrase string, count long").groupBy("lang", "phrase")
            .agg(F.sum("count").alias("count")).where((F.col("count") >= support) | (F.col("phrase") == "")))


def _wide(name: str) -> Column:
    return F.col(name).cast("decimal(20,0)")


def collocations(docs: DataFrame, support: int = 100, best: int = 2000, lang: str = "lang", text: str = "text",
                 shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The ``best`` phrases of two or more words of each language, by how much more often their
    parts stand together than apart.

    A phrase is cut into two parts in every way, and its weakest cut counts: ``a`` is the number
    of its occurrences, ``l`` and ``r`` those of the parts, ``n`` that of all words, and the score
    is 1000 a n / (l r) rounded down. Phrases that only occur within one longer phrase are left
    out. Null texts count as empty, null languages as ``und``; repeated rows count each time.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(text, F.lit("")).alias("text"))
    counts = stored(phrase_counts(texts, support, shard_bytes))
    part = counts.withColumnRenamed("count", "times")
    totals = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    split = F.split("phrase", " ")
    cuts = (counts.where("instr(phrase, ' ') > 0").select("lang", "phrase", F.col("count").alias("a"), split.alias("words"),
                                                        F.explode(F.sequence(F.lit(1), F.size(split) - 1)).alias("k"))
            .withColumn("left", F.array_join(F.slice("words", 1, F.col("k")), " "))
            .withColumn("right", F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ")))
    cuts = stored(cuts.join(part.select("lang", F.col("phrase").alias("left"), F.col("times").alias("l")), ["lang", "left"])
                  .join(part.select("lang", F.col("phrase").alias("right"), F.col("times").alias("r")), ["lang", "right"])
                  .join(totals, "lang").withColumn("above", 1000 * _wide("a") * _wide("n"))
                  .withColumn("below", _wide("l") * _wide("r")).withColumn("score", F.expr("above div below")))
    # A part of one word less that never occurs without the phrase.
    inside = (cuts.where((F.col("r") == F.col("a")) & (F.col("k") == 1)).select("lang", F.col("right").alias("phrase"))
              .unionByName(cuts.where((F.col("l") == F.col("a")) & (F.col("k") == F.size("words") - 1))
                           .select("lang", F.col("left").alias("phrase"))))
    weakest = (cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
               .join(inside.distinct(), ["lang", "phrase"], "left_anti").select("lang", "phrase", "cut.*"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (weakest.withColumn("rank", rank).where(F.col("rank") <= best)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
