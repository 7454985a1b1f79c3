"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A document is its shingles of five words, each weighted by how often it occurs. The
elements of a document arrive as Poisson processes whose rates are the weights; every
register keeps the first element that arrives in it. Arrivals are drawn in rising order,
so an element stops as soon as its next arrival is later than the last register to fill.
Two signatures agree in a register with the documents' probability Jaccard similarity.

A document that repeats shingles has a second signature in which each of them weighs the
same. Its registers agree with the similarity of the shingle sets, so copies that repeat a
line a different number of times meet as well. The bands of both signatures count.

Equal texts form one class before anything else, so copies cost one row each. Documents
that agree in all registers of a band are candidates, and a candidate pair is linked if
the Jaccard similarity of its shingle sets is 0.8 or more. Bands can be shared by any
number of documents, so their pairs are never listed in full:

* in every band, each document is compared with the next few and with one pivot. Documents
  are ordered by their other registers, so neighbours agree in more than the band;
* links are joined into classes, and bands whose documents all lie in one class are done;
* the others are ordered anew, and their pivot is now the document with the most links: the
  original that many copies resemble more than each other;
* at last, the bands that still hold several classes are compared completely, in blocks of
  bounded size: every document outside a block's largest class with all others there.

Few documents are left for the last step, which only returns one link per document and class.
Texts are only sent to pairs, and to documents of these last blocks, whose registers agree so
often that they may be similar: the registers are 56 bytes. Texts that share no band with others
are left out where they are read, before any shuffle.

Similar documents are missed only if they share no band: one pair in 1,500 at a similarity of
0.8, far fewer above it or where other copies connect them. Too few agreeing registers hide one
such pair in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, ByteType, DoubleType, LongType, StructType

from shelfcast.llm import words as w
from shelfcast.llm.components import connected_classes
from shelfcast.llm.storage import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 14
BAND_ROWS = 4
REGISTERS = BANDS * BAND_ROWS

#: Registers in which similar documents agree at least.
AGREEING = 30

#: Documents after it in its band that each document is compared with in a round.
NEIGHBOURS = 3

#: Rounds of neighbours and pivots.
ROUNDS = 2

#: Registers that order a band.
ORDER_REGISTERS = 6

#: Documents of a band that are ordered together; larger bands are split at random.
ORDERED_TOGETHER = 20_000

#: Texts compared completely in one task, in bytes. Each counts as DOCUMENT_BYTES more, which
#: bounds their number.
BLOCK_BYTES = 3_000_000
DOCUMENT_BYTES = 3_000

#: Bits of the filter for texts that are needed, as a power of two (2 MB).
FILTER_POWER = 24
#: Bits in one row of Spark's bitmap functions, as a power of two.
ROW_POWER = 15

#: Shingles whose holders are multiplied out at a time.
COLUMNS = 1024
#: Documents compared with all others of a block at a time.
ROWS = 128


def _uniform(keys: np.ndarray) -> np.ndarray:
    return ((w.mix(keys) >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def _counted_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and count of every distinct shingle of each text."""
    hashes, text = w.shingles(w.find_words(texts), SHINGLE_WORDS)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(new)
    weight = np.diff(np.append(begin, len(hashes))).astype(np.float64)
    return hashes[begin], text[begin], weight


def _filled(hashes: np.ndarray, text: np.ndarray, weight: np.ndarray, texts: int,
            registers: int) -> np.ndarray:
    """Register values of ``texts`` texts with these shingles."""
    first = np.full(texts * registers, np.inf)
    holder = np.zeros(texts * registers, np.uint64)
    arrival, step = np.zeros(len(hashes)), 0
    while len(hashes):
        step += 1
        draw = w.mix(hashes + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64))
        arrival = arrival - np.log(_uniform(draw)) / weight
        slot = text * registers + (draw % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, slot, arrival)
        won = first[slot] == arrival
        holder[slot[won]] = hashes[won]
        last = first.reshape(-1, registers).max(axis=1)
        alive = arrival < last[text]
        hashes, text, weight, arrival = hashes[alive], text[alive], weight[alive], arrival[alive]
    return holder.reshape(-1, registers)


def signatures(texts: list[str], registers: int = REGISTERS) -> np.ndarray:
    """One row of register values per text; texts without words have zeros only."""
    return _filled(*_counted_shingles(texts), len(texts), registers)


def both_signatures(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Signatures with counted shingles, and those in which all shingles weigh the same."""
    hashes, text, weight = _counted_shingles(texts)
    counted = _filled(hashes, text, weight, len(texts), REGISTERS)
    repeats = np.zeros(len(texts), bool)
    repeats[text[weight > 1]] = True
    inside, number = repeats[text], np.cumsum(repeats) - 1
    even = counted.copy()
    even[repeats] = _filled(hashes[inside], number[text[inside]], np.ones(inside.sum()),
                            repeats.sum(), REGISTERS)
    return counted, even


def _band_keys(rows: np.ndarray) -> np.ndarray:
    keys = np.zeros((len(rows), BANDS), np.uint64)
    for i in range(BAND_ROWS):
        keys = w.mix(keys + rows[:, i::BAND_ROWS] + np.arange(1, BANDS + 1, dtype=np.uint64))
    return keys.view(np.int64)


SIGNATURE = (StructType().add("bands", ArrayType(LongType()))
             .add("registers", ArrayType(ByteType())))


@F.pandas_udf(SIGNATURE)
def signature_column(texts: pd.Series) -> pd.DataFrame:
    """Distinct band keys of both signatures, and the registers of the one with equal weights
    (a byte of each); null for texts without words.

    Bytes of different shingles are equal once in 256 times, so registers seem to agree slightly
    more often than they do. That lets a few more pairs through to the exact check, none less."""
    found = []
    for start, end in w.blocks(texts):
        counted, even = both_signatures(list(texts[start:end]))
        keys = np.hstack([_band_keys(counted), _band_keys(even)])
        empty = ~even.any(axis=1)
        for key, row, none in zip(keys, w.mix(even).astype(np.uint8).view(np.int8), empty):
            found.append((None, None) if none else (np.unique(key), row))
    return pd.DataFrame(found, columns=["bands", "registers"])


def _shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every distinct shingle of each text."""
    hashes, owners = [], []
    for start, end in w.blocks(texts):
        found, text = w.shingles(w.find_words(texts[start:end]), SHINGLE_WORDS)
        order = np.lexsort((found, text))
        found, text = found[order], text[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
        hashes.append(found[new])
        owners.append(text[new] + start)
    return np.concatenate(hashes), np.concatenate(owners)


def class_links(block: pd.DataFrame) -> pd.DataFrame:
    """Similar documents of different classes, one of each class per document.

    Documents outside the block's largest class are compared with all others: a product of
    0/1 matrices (documents by shingles) counts the shingles that two of them share.
    """
    classes = pd.factorize(block["class"])[0]
    rest = np.flatnonzero(classes != np.bincount(classes).argmax())
    hashes, text = _shingle_sets(list(block["text"])) if len(rest) else (np.zeros(0), np.zeros(0, int))
    size = np.bincount(text, minlength=len(block))
    _, column, holders = np.unique(hashes, return_inverse=True, return_counts=True)
    common = holders[column] > 1
    _, column = np.unique(column[common], return_inverse=True)
    order = np.argsort(column)
    column, text = column[order], text[common][order]
    shared = np.zeros((len(rest), len(block)), np.float32)
    for start in range(0, column[-1] + 1 if len(column) else 0, COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        holds = np.zeros((len(block), COLUMNS), np.float32)
        holds[text[low:high], column[low:high] - start] = 1
        shared += holds[rest] @ holds.T
    doc, found = block["doc"].to_numpy(), []
    for start in range(0, max(len(rest), 1), ROWS):
        some, common = rest[start:start + ROWS], shared[start:start + ROWS]
        similarity = common / np.maximum(size[some][:, None] + size - common.astype(np.float64), 1)
        one, other = np.nonzero((similarity >= SIMILARITY) & (classes[some][:, None] != classes))
        links = pd.DataFrame({"one": doc[some[one]], "other": doc[other], "similarity": similarity[one, other]})
        found.append(links[~pd.DataFrame({"one": one, "class": classes[other]}).duplicated()])
    return pd.concat(found)


def may_be_similar(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
    """The documents of a block that agree in enough registers with one of another class."""
    classes = pd.factorize(block["class"])[0]
    rest = np.flatnonzero(classes != np.bincount(classes).argmax())
    registers, close = np.stack(block["registers"].to_numpy()), np.zeros(len(block), bool)
    for start in range(0, len(rest), ROWS):
        some = rest[start:start + ROWS]
        agreeing = np.zeros((len(some), len(block)), np.int16)
        for column in registers.T:
            agreeing += column[some][:, None] == column
        pairs = (agreeing >= AGREEING) & (classes[some][:, None] != classes)
        close[some] |= pairs.any(axis=1)
        close |= pairs.any(axis=0)
    return block.loc[close, ["doc", "class"]].assign(band=key[0], low=key[1], high=key[2])


@F.pandas_udf(DoubleType())
def shingle_similarity(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Jaccard similarity of the shingle sets of two texts."""
    for left, right in batches:
        found = []
        for start, end in w.blocks(left + right):
            rows = end - start
            hashes, text = w.shingles(
                w.find_words([*left[start:end], *right[start:end]]), SHINGLE_WORDS)
            pair = text % rows
            order = np.lexsort((text, hashes, pair))
            hashes, text, pair = hashes[order], text[order], pair[order]
            new = np.ones(len(hashes), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
            hashes, pair = hashes[new], pair[new]
            shared = (hashes[1:] == hashes[:-1]) & (pair[1:] == pair[:-1])
            both = np.bincount(pair[1:][shared], minlength=rows)
            found.append(both / np.maximum(np.bincount(pair, minlength=rows) - both, 1))
        yield pd.Series(np.concatenate(found) if found else [], dtype="float64")


def may_be_among(wanted: DataFrame) -> Column:
    """True for the ids (doc) of ``wanted``, and for few others.

    The ids' hashes are kept as a bitmap of fixed size, whatever their number.
    """
    bit = F.shiftrightunsigned(F.xxhash64("doc"), 64 - FILTER_POWER)
    parts = wanted.groupBy(F.shiftright(bit, ROW_POWER).alias("row")).agg(
        F.bitmap_construct_agg(bit.bitwiseAND(F.lit((1 << ROW_POWER) - 1))).alias("bits"))
    bits = np.zeros((1 << FILTER_POWER - ROW_POWER, 1 << ROW_POWER - 3), np.uint8)
    for part in parts.collect():
        bits[part.row] = np.frombuffer(part.bits, np.uint8)
    shared = wanted.sparkSession.sparkContext.broadcast(bits.ravel())

    @F.pandas_udf("boolean")
    def marked(places: pd.Series) -> pd.Series:
        at = places.to_numpy(np.int64)
        return pd.Series(shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1)

    return marked(bit)


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough. All texts are shuffled once, those in
    pairs once more."""
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("doc"))
    both = (texts.join(ends, "doc").groupBy("a", "b")
            .agg(F.min_by("text", "doc").alias("left"), F.max_by("text", "doc").alias("right")))
    return (both.withColumn("similarity", shingle_similarity("left", "right"))
            .where(F.col("similarity") >= SIMILARITY).select("a", "b", "similarity"))


def _agreeing(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """The pairs (a, b) that agree in enough registers to be similar."""
    for end in ("a", "b"):
        pairs = pairs.join(signed.select(F.col("doc").alias(end), F.col("registers").alias(f"of_{end}")), end)
    same = F.zip_with("of_a", "of_b", lambda x, y: (x == y).cast("int"))
    return pairs.where(F.aggregate(same, F.lit(0), lambda n, x: n + x) >= AGREEING).select("a", "b")


def _pair(left: str, right: str) -> list:
    return [F.least(left, right).alias("a"), F.greatest(left, right).alias("b")]


def _with_classes(bands: DataFrame, classes: DataFrame | None) -> DataFrame:
    """The bands that hold more than one class, with each document's class."""
    if classes is None:
        return bands.withColumn("class", F.col("doc"))
    placed = bands.join(classes, "doc", "left").withColumn("class", F.coalesce("class", "doc"))
    mixed = placed.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high"))
    return placed.join(mixed.where("low <> high").select("band"), "band")


def _link_counts(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array("a", "b")).alias("doc")).groupBy("doc").agg(
        F.count("*").alias("links"))


def _near_pairs(placed: DataFrame, signed: DataFrame, links: DataFrame | None, step: int) -> DataFrame:
    """Each document with its neighbours in its bands and with the bands' pivots."""
    start = 1 + step * ORDER_REGISTERS % (REGISTERS - ORDER_REGISTERS)
    order = signed.select("doc", F.slice("registers", start, ORDER_REGISTERS).alias("order"))
    part = F.pmod(F.xxhash64("doc", F.lit(step)), 1 + F.floor(F.col("n") / ORDERED_TOGETHER))
    rows = placed.join(order, "doc").withColumn("links", F.lit(0))
    if links:
        rows = rows.drop("links").join(_link_counts(links), "doc", "left")
    rows = rows.select("band", part.alias("part"), "order", F.struct("doc", "class").alias("one"),
                       F.struct(F.coalesce("links", F.lit(0)), F.xxhash64("doc", F.lit(step))).alias("rank"))
    in_band = Window.partitionBy("band", "part").orderBy("order", "one")
    others = [F.lead("one", i).over(in_band) for i in range(1, NEIGHBOURS + 1)]
    pivots = rows.groupBy("band").agg(F.max_by("one", "rank").alias("pivot"))
    return (rows.select("band", "one", F.array(*others).alias("next")).join(pivots, "band")
            .select("one", F.explode(F.array_append("next", F.col("pivot"))).alias("other"))
            .where("one.class <> other.class").select(*_pair("one.doc", "other.doc")).distinct())


def _remaining_links(placed: DataFrame, signed: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between the classes in each band, after a comparison of all its documents.

    A band's documents are dealt into parts, and every two parts meet in one block.
    """
    parts = F.ceil(F.col("bytes") / BLOCK_BYTES)
    dealt = (placed.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("doc"), "parts"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .where("part <> with or parts = 1")
             .select("doc", "class", "band", F.least("part", "with").alias("low"),
                     F.greatest("part", "with").alias("high")))
    doc = placed.schema["doc"].dataType
    found = StructType().add("one", doc).add("other", doc).add("similarity", DoubleType())
    block = ["band", "low", "high"]
    close = StructType().add("doc", doc).add("class", doc).add("band", "long").add("low", "long").add("high", "long")
    close = stored(dealt.join(signed.select("doc", "registers"), "doc").groupBy(*block).applyInPandas(may_be_similar, close))
    return (close.join(texts, "doc").groupBy(*block).applyInPandas(class_links, found)
            .select(*_pair("one", "other"), "similarity"))


def _row_classes(rows: DataFrame) -> DataFrame:
    """``doc``, ``doc_id``, ``class`` and ``links`` of each of ``rows`` (doc, doc_id, text).

    ``doc`` is a number that no two rows share, and ``class`` is the smallest in the class.
    """
    rows = rows.withColumn("text", F.coalesce("text", F.lit("")))
    every = stored(rows.select("doc", "doc_id", F.unhex(F.sha2("text", 256)).alias("key"),
                               F.octet_length("text").alias("size"), signature_column("text").alias("s")))
    firsts = every.groupBy("key").agg(F.min("doc").alias("first"))
    members = stored(every.select("doc", "doc_id", "key").join(firsts, "key").select("doc", "doc_id", "first"))
    copies = members.where("doc <> first").select("doc")
    signed = stored(every.where("s.bands is not null").join(copies, "doc", "left_anti").select("doc", "size", "s.*"))
    every = signed.select("doc", "size", F.explode("bands").alias("band"))
    shared = every.groupBy("band").agg(
        F.count("*").alias("n"), F.sum(F.col("size") + DOCUMENT_BYTES).alias("bytes")).where("n > 1")
    bands = stored(every.drop("size").join(shared, "band"))
    wanted = stored(bands.select("doc").distinct())
    texts = stored(rows.select("doc", "text").where(may_be_among(wanted)).join(wanted, "doc", "left_semi"))
    links = classes = None
    for step in range(ROUNDS + 1):
        placed = stored(_with_classes(bands, classes))
        more = stored(_verified(_agreeing(_near_pairs(placed, signed, links, step), signed), texts) if step < ROUNDS
                      else _remaining_links(placed, signed, texts))
        links = links.unionByName(more) if links else more
        classes = connected_classes(links)
    ends = _link_counts(links.distinct()).withColumnRenamed("doc", "first")
    return (members.join(classes.withColumnRenamed("doc", "first"), "first", "left")
            .join(ends, "first", "left")
            .select("doc", "doc_id", F.coalesce("class", "first").alias("class"),
                    F.coalesce("links", F.lit(0)).alias("links")))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and the number of ``links``.

    ``class_id`` is the smallest id in the document's class, null if none there has an id.
    ``links`` counts the verified links of the document's text to different texts, as far as
    classes needed them. Null texts count as empty; documents without words are similar only
    to equal texts. Each row is a document of its own, whether or not others have its id.
    """
    found = _row_classes(stored(docs.select(
        F.monotonically_increasing_id().alias("doc"), F.col(doc_id).alias("doc_id"),
        F.col(text).alias("text"))))
    ids = found.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return found.join(ids, "class").select("doc_id", "class_id", "links")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each class, with its columns as they were.

    It is the one with the smallest id; rows without an id stay only if no other has one.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("doc"), F.struct("*").alias("row")))
    lowest = F.min(F.struct(F.isnull("doc_id"), "doc_id", "doc")).alias("lowest")
    kept = (_row_classes(rows.select("doc", "row.doc_id", "row.text")).groupBy("class").agg(lowest)
            .select("lowest.doc"))
    return rows.join(kept, "doc", "left_semi").select("row.*")
