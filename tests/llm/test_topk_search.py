"""Top-k search against all inner products."""

import math
import random

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import topk_search as t


def _plain(rows, k):
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for q, a in whole.items():
        if q % 20 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole.items() if i != q)
            found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return found


@pytest.mark.parametrize("shard_rows", [100, 10**6])
def test_equals_all_products(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(t, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(t, "BLOCK_QUERIES", 17)
    monkeypatch.setattr(t, "LEAF_ROWS", 8)
    rng = random.Random(1)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, 0.2) for c in rng.choice(centres)]) for i in range(600)]
    rows += [(600 + i, [0.5] * 6) for i in range(150)]
    rows += [(1000, None), (1020, [1.0, None]), (1040, [math.nan] * 6), (1060, [math.inf] * 6),
             (1080, []), (1100, [2.0]), (1120, [-3.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    found = [tuple(r) for r in t.top_k(table, F.col("vec_id") % 20 == 0, k=20).collect()]
    assert len(found) == len(set(found)) and set(found) == _plain(rows, 20)


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    query = F.col("vec_id") % 20 == 0
    assert [tuple(r) for r in t.top_k(table, query).collect()] == [(0, 1, 1, 64 * 128)]
    assert t.top_k(table.limit(0), query).count() == 0
