"""A Merkle manifest of a document table: proof for every row that it is part of the data set.

Each row is a leaf. The leaves of a language stand in the order of their ids and are hashed
together eight at a time, level by level, until one subroot is left; the subroots of all
languages, in the order of their names, give the root in the same way.

Nothing is sorted to find a leaf's place. The ids of a language are kept as bitmaps, one for
every 32,768 ids, merged from the bitmaps of all tasks. A directory holds how many ids lie
before each bitmap, so a leaf's place is that number and the bits before its own. Leaves then go
by place into slot arrays of 4,096. An array is reduced four levels at once; its own hash has a
place in an array of the next step, so a step takes a tree down to a 4,096th.

Rows without an id, and rows of a language that share one, have no place in a bitmap. They
come after all other leaves of their language, in the order of their hashes.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.storage import stored

#: Nodes hashed together, and levels that one slot array spans.
FANOUT, LEVELS = 8, 4

#: Ids of one bitmap, as a power of two.
BITMAP_POWER = 15

#: What a row's leaf is made of.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(parts: list[str]) -> str:
    """SHA-256 of hashes, given and returned as hexadecimal text."""
    return sha256("".join(parts).encode()).hexdigest()


def leaf_hash(text: Column) -> Column:
    """A row's hash: every field as its length in bytes, a colon and its value; ``-`` for null."""
    parts = []
    for name in FIELDS:
        value = text if name == "text" else F.col(name).cast("string")
        size = F.octet_length(value).cast("string")
        parts.append(F.coalesce(F.concat(size, F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


# ------------------------------------------------------------------- places of leaves


def _bits_before(bitmap: Column, bit: Column) -> Column:
    """How many bits of ``bitmap`` are set before ``bit`` (each byte starts at its lowest bit)."""
    byte = F.shiftright(bit, 3).cast("int")
    own = F.conv(F.hex(F.substring(bitmap, byte + 1, F.lit(1))), 16, 10).cast("int")
    below = F.element_at(F.array(*(F.lit((1 << i) - 1) for i in range(8))), bit.bitwiseAND(7).cast("int") + 1)
    return F.bitmap_count(F.substring(bitmap, F.lit(1), byte)) + F.bit_count(own.bitwiseAND(below))


def _with_earlier(counts: DataFrame, order: str) -> DataFrame:
    """``counts`` (tree, ``order``, n) with the sum of n before each row of its tree."""
    earlier = Window.partitionBy("tree").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")


def _placed_by_id(leaves: DataFrame) -> DataFrame:
    """Places of leaves whose ids are unique in their tree."""
    keyed = leaves.withColumn("bucket", F.shiftright("id", BITMAP_POWER)).withColumn(
        "bit", F.col("id").bitwiseAND(F.lit((1 << BITMAP_POWER) - 1)))
    bitmaps = stored(keyed.groupBy("tree", "bucket").agg(F.bitmap_construct_agg("bit").alias("bitmap")))
    directory = _with_earlier(bitmaps.select("tree", "bucket", F.bitmap_count("bitmap").alias("n")), "bucket")
    return (keyed.join(bitmaps.join(directory, ["tree", "bucket"]), ["tree", "bucket"])
            .withColumn("place", F.col("before") + _bits_before(F.col("bitmap"), F.col("bit")))
            .drop("bucket", "bit", "bitmap", "before"))


def _placed_by_hash(leaves: DataFrame) -> DataFrame:
    """Places in the order of the leaves themselves.

    They are dealt by their first four digits, so many tasks share a tree without ids.
    """
    keyed = leaves.withColumn("head", F.substring("leaf", 1, 4))
    directory = _with_earlier(keyed.groupBy("tree", "head").agg(F.count("*").alias("n")), "head")
    inside = F.row_number().over(Window.partitionBy("tree", "head").orderBy("leaf"))
    return (keyed.withColumn("inside", inside).join(directory, ["tree", "head"])
            .withColumn("place", F.col("before") + F.col("inside") - 1).drop("head", "inside", "before"))


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, id, leaf, ...) with their ``place`` in the tree, gapless from 0."""
    repeated = stored(leaves.where("id is not null").groupBy("tree", "id").agg(F.count("*").alias("n"))
                      .where("n > 1").select("tree", "id", F.lit(True).alias("again")))
    if repeated.isEmpty() and leaves.where("id is null").isEmpty():
        return _placed_by_id(leaves)
    marked = stored(leaves.join(repeated, ["tree", "id"], "left")
                    .withColumn("again", F.col("again").isNotNull() | F.col("id").isNull()))
    first = marked.groupBy("tree").agg(F.count_if(~F.col("again")).alias("first"))
    others = _placed_by_hash(marked.where("again")).join(first, "tree").withColumn(
        "place", F.col("place") + F.col("first")).drop("first")
    return _placed_by_id(marked.where("not again")).unionByName(others).drop("again")


# ------------------------------------------------------------------------ slot arrays


def levels_of(nodes: list[str], span: int, count: int) -> list[list[str]]:
    """The levels over an array's nodes: ``span`` of them, or as many as it takes to one node
    where all ``count`` nodes of the tree are in the array."""
    found = [nodes]
    while len(found[-1]) > 1 or (count > len(nodes) and len(found) <= span):
        below = found[-1]
        found.append([digest(below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return found


def siblings(levels: list[list[str]], slot: int) -> tuple[list[str], list[str]]:
    """What stands before and what stands after a slot's node in its run, level by level."""
    before, after = [], []
    for nodes in levels[:-1]:
        start = slot - slot % FANOUT
        before.append("".join(nodes[start:slot]))
        after.append("".join(nodes[slot + 1:start + FANOUT]))
        slot //= FANOUT
    return before, after


def fold(leaf: str, before: list[str], after: list[str]) -> str:
    """The root that a leaf leads to with these siblings."""
    for left, right in zip(before, after):
        leaf = digest([left, leaf, right])
    return leaf


NODE = "tree long, array long, hash string, count long"
PATH = "tree long, array long, top string, before array<string>, after array<string>"
PROOF = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
         "folded_root string")


def _node_paths(nodes: pd.DataFrame, above: pd.DataFrame, span: int) -> pd.DataFrame:
    """Every node of an array with its siblings on all levels up to the top of its tree."""
    nodes, above = nodes.sort_values("place"), above.iloc[0]
    levels = levels_of(list(nodes["hash"]), span, nodes["count"].iloc[0])
    both = [siblings(levels, slot) for slot in range(len(nodes))]
    return pd.DataFrame({"tree": nodes["tree"], "array": nodes["place"], "top": above["top"],
                         "before": [before + list(above["before"]) for before, _ in both],
                         "after": [after + list(above["after"]) for _, after in both]})


def _leaf_proofs(leaves: pd.DataFrame, above: pd.DataFrame, span: int) -> pd.DataFrame:
    leaves, above = leaves.sort_values("place"), above.iloc[0]
    levels, rows = levels_of(list(leaves["hash"]), span, leaves["count"].iloc[0]), []
    for slot, (doc_id, leaf, present) in enumerate(zip(leaves["id"], leaves["hash"], leaves["present"])):
        before, after = siblings(levels, slot)
        before, after = before + list(above["before"]), after + list(above["after"])
        rows.append((doc_id, leaf, above["top"], above["root"], digest([x for pair in zip(before, after) for x in pair]),
                     fold(present or leaf, before, after)))
    found = pd.DataFrame(rows, columns=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])
    return found.astype({"doc_id": "Int64"})


def _in_arrays(nodes: DataFrame, span: int):
    return nodes.groupBy("tree", F.floor(F.col("place") / FANOUT ** span).alias("array"))


def _with_paths(nodes: DataFrame, above: DataFrame, span: int, paths, schema: str) -> DataFrame:
    """``paths`` of every slot array of ``nodes`` and the row of ``above`` that belongs to it."""
    return _in_arrays(nodes, span).cogroup(above.groupBy("tree", "array")).applyInPandas(
        lambda inside, path: paths(inside, path, span), schema)


def _paths_above(nodes: DataFrame, span: int) -> DataFrame:
    """The siblings above each slot array of ``nodes`` (tree, place, hash, count), and the tree's
    top. ``count`` is the number of nodes in the tree."""
    def array_hash(key: tuple, inside: pd.DataFrame) -> pd.DataFrame:
        count = int(inside["count"].iloc[0])
        top = levels_of(list(inside.sort_values("place")["hash"]), span, count)[-1][0]
        return pd.DataFrame([(*key, top, count)], columns=["tree", "array", "hash", "count"])

    hashes = stored(_in_arrays(nodes, span).applyInPandas(array_hash, NODE))
    none = F.array().cast("array<string>")
    whole = F.col("count") <= FANOUT ** span
    tops = hashes.where(whole).select("tree", "array", F.col("hash").alias("top"), none.alias("before"),
                                      none.alias("after"))
    rest = hashes.where(~whole).select("tree", F.col("array").alias("place"), "hash",
                                       F.ceil(F.col("count") / FANOUT ** span).alias("count"))
    if rest.isEmpty():
        return tops
    return tops.unionByName(_with_paths(rest, _paths_above(rest, span), span, _node_paths, PATH))


def merkle_proofs(docs: DataFrame, present: Column | None = None, span: int = LEVELS) -> DataFrame:
    """One row per document: its leaf, the roots, a hash of its proof and whether it holds.

    ``present`` is the text as it is found now, null where it is unchanged; the proof is folded
    from it and compared with the root of the table. Any column may be null. An empty table has
    no proofs; rows that are equal in all fields have leaves of their own. ``span`` is the number of
    levels that a slot array holds.
    """
    present = F.lit(None).cast("string") if present is None else present
    rows = docs.select("lang", F.col("doc_id").cast("long").alias("id"), leaf_hash(F.col("text")).alias("leaf"),
                       F.when(present.isNotNull(), leaf_hash(present)).alias("present"))
    rows = stored(rows)
    trees = rows.groupBy("lang").agg(F.count("*").alias("count")).select(
        F.col("lang").alias("of"), "count",
        # A table's languages are few, so one task may number them.
        (F.row_number().over(Window.orderBy(F.asc_nulls_first("lang"))) - 1).cast("long").alias("tree"))
    trees = stored(trees)
    leaves = rows.join(trees, F.col("lang").eqNullSafe(F.col("of"))).drop("lang", "of")
    leaves = stored(_placed(leaves).withColumnRenamed("leaf", "hash"))
    above = stored(_paths_above(leaves.select("tree", "place", "hash", "count"), span))
    tops = above.where("array = 0").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("top").alias("hash"),
        F.lit(trees.count()).cast("long").alias("count"))
    roots = stored(_with_paths(tops, _paths_above(tops, span), span, _node_paths, PATH)).select(
        F.col("array").alias("tree"), F.col("top").alias("root"), F.col("before").alias("more_before"),
        F.col("after").alias("more_after"))
    above = above.join(roots, "tree").select("tree", "array", "top", "root",
                                             F.concat("before", "more_before").alias("before"),
                                             F.concat("after", "more_after").alias("after"))
    return _with_paths(leaves, above, span, _leaf_proofs, PROOF).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
