"""Shuffled shards hold every record once, in even shards and an order free of the input's."""

import zlib
from collections import Counter

from shelfcast.llm import sharding as s


def test_shards(spark):
    texts = [None, "", "é" * 9] + ["same"] * 400 + [f"text {i}" * (i % 40) for i in range(600)]
    docs = spark.createDataFrame([(i, t, i % 3) for i, t in enumerate(texts)],
                                 "doc_id long, text string, shard int").repartition(5)
    for bucket_bytes in (300, 10**9):
        mixed = s.shuffled_shards(docs, 8, bucket_bytes=bucket_bytes)
        rows = mixed.select("record.doc_id", "record.text", "shard", "slot").collect()
        assert sorted((r.doc_id, r.text or "") for r in rows) == [(i, t or "") for i, t in enumerate(texts)]
        sizes = Counter(r.shard for r in rows)
        assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
        for shard, size in sizes.items():
            assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))
        order = [r.doc_id for r in sorted(rows, key=lambda r: (r.shard, r.slot))]
        rising = sum(a < b for a, b in zip(order, order[1:])) / len(order)
        assert 0.42 < rising < 0.58
        assert rows == mixed.select("record.doc_id", "record.text", "shard", "slot").collect()


def test_digest_columns(spark, tmp_path):
    docs = spark.createDataFrame([(1, "é"), (2, None), (2, "twice")], "doc_id long, text string")
    rows = {(r.doc_id, r["size"], r.text_crc32) for r in s.shard_assignment(docs).collect()}
    assert rows == {(1, 3, zlib.crc32("é".encode())), (2, 1, 0), (2, 6, zlib.crc32(b"twice"))}
    assert s.shard_assignment(docs.limit(0)).count() == 0
    s.write_shards(s.shuffled_shards(docs, 2), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_columns_named_like_the_shards_are_kept(spark, tmp_path):
    docs = spark.createDataFrame([(i, "x", i * 7, "own") for i in range(40)], "doc_id long, text string, shard int, Slot string")
    s.write_shards(s.shuffled_shards(docs, 4), str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(back.select(*docs.columns).collect()) == sorted(docs.collect())
    assert Counter(r.shard_ for r in back.collect()) == dict.fromkeys(range(4), 10)


def test_rows_without_an_id_are_spread(spark):
    docs = spark.createDataFrame([(None, f"text {i}") for i in range(5000)], "doc_id long, text string")
    sizes = docs.groupBy(s.bucket_of("doc_id", "text", 50, seed=42)).count().collect()
    assert len(sizes) == 50 and max(row["count"] for row in sizes) < 200
    assert s.shuffled_shards(docs, 8, bucket_bytes=1000).select("record.text").distinct().count() == 5000
