"""Toxicity and language: accuracy on held-out documents, and odd texts."""

import os

import numpy as np
import pytest

from shelfcast.llm import language_id, toxicity

#: Odd rows made up for the tests.
ODD = [(-1, None, None), (-2, "", "en"), (-3, "123 ...", "en"), (-4, "x" * 70_000, None), (-5, "a", "en"),
       (-6, "½ ² ① Ⅷ", "en")]


@pytest.fixture(scope="module")
def docs(spark, small_root):
    root = os.path.join(os.path.dirname(small_root), "sf0.01")
    odd = spark.createDataFrame(ODD, "doc_id long, text string, lang string")
    return spark.read.parquet(f"{root}/documents.parquet").unionByName(odd, allowMissingColumns=True)


@pytest.fixture(scope="module")
def labels(spark, small_root):
    return spark.read.parquet(os.path.join(os.path.dirname(small_root), "sf0.01", "labels.parquet"))


def test_toxicity(docs, labels):
    rows = toxicity.toxicity_scores(docs, labels).join(labels, "doc_id", "left").collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert all(r.predicted == (r.score >= 0.5) for r in rows)
    truth = [r for r in rows if r.held_out and r.toxic is not None]
    toxic, ordinary = ([r.score for r in truth if r.toxic == t] for t in (1, 0))
    assert np.mean([a > b for a in toxic for b in ordinary]) > 0.8
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert kept.count() == sum(not r.predicted for r in rows)


def test_toxicity_without_labels(docs, labels):
    assert toxicity.toxicity_scores(docs, labels.limit(0)).where("predicted = 1").count() == 0
    assert toxicity.toxicity_scores(docs.limit(0), labels).count() == 0


def test_language(docs):
    rows = language_id.document_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    truth = [r.lang_pred == r.lang for r in rows if r.held_out and r.lang and r.doc_id >= 0]
    assert np.mean(truth) > 0.95
    odd = {r.doc_id: r.lang_pred for r in rows if r.doc_id < 0}
    assert [odd[-1], odd[-2], odd[-3], odd[-6]] == ["und"] * 4 and odd[-4] != "und"
    assert language_id.document_languages(docs.limit(0)).count() == 0


def test_folded_tables_equal_the_network():
    rng = np.random.default_rng(1)
    windows = rng.integers(0, 256, (50, language_id.WINDOW), dtype=np.uint8)
    net = language_id.train(windows, np.arange(50) % 3, ["a", "b", "c"], steps=3)
    embedded, pooled = net.embedding[windows], []
    for width, kernel in zip(language_id.WIDTHS, net.filters):
        spans = [sum(embedded[:, at + i] @ kernel[i] for i in range(width))
                 for at in range(language_id.WINDOW - width + 1)]
        pooled.append(np.max(spans, axis=0))
    logits = np.maximum(np.concatenate(pooled, axis=1) + net.biases, 0) @ net.dense + net.offset
    p = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
    assert np.allclose(p, language_id.Predictor(net).window_probabilities(windows), atol=1e-5)
