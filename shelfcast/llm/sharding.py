"""A uniform random order for more records than fit in memory, cut into equal shards.

First pass: a seeded hash of id and text scatters the records over buckets that fit in memory.
Second pass: each bucket is put in random order by a Fisher-Yates shuffle (Spark's
``shuffle`` on an array) and written. The buckets in turn, each in its new order, are the
shuffled table; shards are equal stretches of it, so their row counts differ by one at most.

A bucket is sorted before it is shuffled and the generator's seed is fixed, so a task that
runs again after a lost executor gives the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Text bytes per bucket. Small enough for many tasks at once; raise it with the data.
BUCKET_BYTES = 4_000_000

#: Buckets whose counts one task adds up.
BUCKETS_PER_SUM = 4096


def _text_bytes(text: str) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def bucket_of(doc_id: str, text: str, buckets: int, seed: int) -> Column:
    """The bucket that a record is scattered to."""
    return F.pmod(F.xxhash64(F.lit(seed), doc_id, text), F.lit(buckets))


def _starts(counts: DataFrame) -> DataFrame:
    """Position of each bucket's first record: running sums within groups of buckets and over them."""
    group = F.floor(F.col("bucket") / BUCKETS_PER_SUM)
    counts = counts.withColumn("group", group)
    groups = counts.groupBy("group").agg(F.sum("rows").alias("all")).select(
        "group", (F.sum("all").over(Window.orderBy("group")) - F.col("all")).alias("before"))
    within = F.sum("rows").over(Window.partitionBy("group").orderBy("bucket")) - F.col("rows")
    return counts.select("bucket", "group", within.alias("within")).join(groups, "group").select(
        "bucket", (F.col("before") + F.col("within")).alias("start"))


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 42, doc_id: str = "doc_id",
                    text: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` in a random order: ``record`` (all its columns), ``shard`` and ``slot``.

    Slots count from 0 in each shard without gaps. Id and text choose a row's bucket, so rows
    without an id are spread as well; only rows that repeat both share one. Null ids and texts
    are allowed; an empty table has no shards.
    """
    total, rows = docs.agg(F.sum(_text_bytes(text)), F.count("*")).first()
    buckets = 1 + (total or 0) // bucket_bytes
    placed = docs.select(bucket_of(doc_id, text, buckets, seed).alias("bucket"),
                         F.struct(F.col(doc_id).alias("id"), F.struct("*").alias("record")).alias("r"))
    starts = _starts(placed.groupBy("bucket").agg(F.count("*").alias("rows")))
    mixed = (placed.repartition("bucket").groupBy("bucket").agg(F.sort_array(F.collect_list("r")).alias("r"))
             .join(starts, "bucket").sortWithinPartitions("bucket")
             .select("start", F.posexplode(F.shuffle("r", seed))))
    at = F.col("start") + F.col("pos")
    shard = F.floor(at * shards / F.lit(max(rows, 1)).cast("decimal(20,0)")).cast("int")
    first = F.ceil(F.col("shard") * F.lit(rows).cast("decimal(20,0)") / shards).cast("long")
    return (mixed.select("col.record", at.alias("at"), shard.alias("shard"))
            .select("record", "shard", (F.col("at") - first).alias("slot")))


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write one folder of Parquet files per shard, in slot order within each file.

    The folders are named ``shard=0`` and so on. If the table has a column ``shard`` or ``slot``
    itself, the added one gets an underscore more.
    """
    taken = {name.lower() for name in shuffled.schema["record"].dataType.names}
    names = []
    for name in ("shard", "slot"):
        while name in taken:
            name += "_"
        names.append(name)
    (shuffled.select("record.*", *(F.col(own).alias(name) for own, name in zip(("shard", "slot"), names)))
     .write.partitionBy(names[0]).parquet(path))


def shard_assignment(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Where each document goes: its size in bytes, checksum, shard and slot."""
    text = F.coalesce("record.text", F.lit(""))
    return shuffled_shards(docs, shards).select(
        "record.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
