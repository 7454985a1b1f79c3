"""The stages from raw documents to tokens take effect one after the other."""

import os

from corpus_pipeline import STAGES, run
from shelfcast.llm import queries


def test_run(spark, small_root):
    docs = queries.table(spark, small_root, "documents")
    toxic = queries.toxic_documents(spark, small_root).where("predicted = 1").select("doc_id")
    leaks = queries.benchmark_leaks(spark, small_root).select("doc_id").distinct()
    rows = run(spark, small_root)
    assert [name for name, _ in STAGES] == ["toxicity", "near_dedup", "decontamination", "pii", "bpe"]
    assert 0 < rows.count() < docs.count() and rows.where("not exact").count() == 0
    assert rows.join(toxic, "doc_id").count() == 0 and rows.join(leaks, "doc_id").count() == 0


def test_odd_rows(spark, small_root):
    odd = os.path.join(os.path.dirname(small_root), "odd")
    docs = queries.table(spark, odd if os.path.isdir(odd) else small_root, "documents").limit(60)
    blank = spark.createDataFrame([(None, None), (None, ""), (7, None), (7, "x")], "doc_id long, text string")
    for rows in (docs.unionByName(blank, allowMissingColumns=True), docs.limit(0)):
        for _, stage in STAGES[:-1]:
            kept = stage(spark, rows, small_root)
            assert kept.columns == rows.columns and kept.count() <= rows.count()
        assert STAGES[-1][1](spark, rows, small_root).count() == rows.count()


def test_few_texts_are_sent_to_python_at_a_time(spark, small_root):
    queries.table(spark, small_root, "documents")
    rows = spark.range(0, 3000, 1, 1).mapInPandas(lambda batches: (b.head(1).assign(id=len(b)) for b in batches), "id long")
    assert max(row.id for row in rows.collect()) <= 500
