"""Toxic documents told by how well two compression dictionaries fit their wording.

One zstandard dictionary is trained on the wording that sets toxic documents apart, one on
ordinary text. Each word is a window: it is compressed with both, and its saving is the
share of its length that the toxic dictionary saves over the ordinary one. Every window
ends in the same filler, which both dictionaries hold, because zstandard leaves the last
bytes of an input and very short gains alone.

A document is scored by its largest savings and by the share of its words that save more
than a threshold. The threshold and the weights are calibrated on labelled documents that
the dictionaries were not trained on.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shelfcast.llm.sampling import held_out, sample_by_class

#: Documents of each label to fit on, and the largest text among them. Scoring has no limits.
FIT_TOXIC, FIT_ORDINARY, FIT_BYTES = 3000, 5000, 12_000

#: Dictionary sizes in bytes.
TOXIC_BYTES, ORDINARY_BYTES = 32_768, 400_000

#: Words remembered per worker before the memory starts afresh.
REMEMBERED = 200_000

FILLER = bytes(range(1, 32))
WORDS = re.compile(rb"[a-z0-9\x80-\xff]+")


def words_of(text: str) -> list[bytes]:
    return WORDS.findall(text.encode("utf-8", "replace").lower())


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary's content; the samples themselves if they are too few to train on."""
    try:
        content = zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        content = b"".join(samples)[-size:]
    return content + FILLER


class Savings(dict):
    """Saving of each word, compressed on demand."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.pack = [self._compressor(content) for content in (ordinary, toxic)]
        self.least = len(self.pack[0](b"  " + FILLER)) - 2

    @staticmethod
    def _compressor(content: bytes):
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        settings = zstandard.ZstdCompressionParameters.from_level(
            3, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0,
            write_dict_id=0, window_log=19, min_match=3, hash_log=17, chain_log=17)
        dictionary.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress

    def __missing__(self, word: bytes) -> float:
        window = b" " + word + b" " + FILLER
        ordinary, toxic = (len(pack(window)) for pack in self.pack)
        if len(self) >= REMEMBERED:
            self.clear()
        saving = self[word] = (ordinary - toxic) / max(ordinary - self.least, 1)
        return saving


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    threshold: float
    weights: tuple[float, ...]


def _features(savings: np.ndarray, threshold: float) -> list[float]:
    if not len(savings):
        return [1.0, 0.0, 0.0, 0.0, 0.0]
    top = np.sort(savings)[-2:]
    over = np.count_nonzero(savings >= threshold)
    return [1.0, max(top[-1], 0), max(top.mean(), 0), np.log1p(over), np.sqrt(over / len(savings))]


def _logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton steps."""
    weights = np.zeros(features.shape[1])
    penalty = np.full(features.shape[1], 0.1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (p - labels) + penalty * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + np.diag(penalty)
        weights -= np.linalg.solve(curve, slope)
    return weights


def _marked(toxic: list[list[bytes]], ordinary: list[list[bytes]]) -> set[bytes]:
    """Words much more frequent among toxic documents than among ordinary ones."""
    in_toxic = Counter(word for words in toxic for word in set(words))
    in_ordinary = Counter(word for words in ordinary for word in set(words))
    least, ratio = max(2, len(toxic) / 150), len(toxic) / max(len(ordinary), 1)
    return {word for word, n in in_toxic.items()
            if n >= least and n > 6 * ratio * (in_ordinary[word] + 0.5)}


def fit_model(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Dictionaries from three quarters of the documents, thresholds from the rest.

    Without a toxic document to calibrate on, every score is close to 0.
    """
    words = [words_of(text) for text in texts]
    train = [[w for i, w in enumerate(words) if i % 4 and labels[i] == label] for label in (0, 1)]
    marked = _marked(train[1], train[0])
    toxic = [b" " + b" ".join(part) + b" " for ws in train[1]
             if (found := [w for w in ws if w in marked])
             for part in (found[i:i + 25] for i in range(0, len(found), 25))]
    ordinary = [b" " + b" ".join(ws[i:i + 100]) + b" " for ws in train[0] for i in range(0, len(ws), 100)]
    contents = _dictionary(ordinary, ORDINARY_BYTES), _dictionary(toxic, TOXIC_BYTES)
    savings = Savings(*contents)
    rest = [i for i in range(len(words)) if i % 4 == 0]
    found = [np.array([savings[w] for w in words[i]]) for i in rest]
    truth = np.array([labels[i] for i in rest], float)
    best = None
    for threshold in np.arange(0.2, 0.75, 0.05):
        features = np.array([_features(s, threshold) for s in found]).reshape(-1, 5)
        weights = _logistic(features, truth)
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        loss = -np.log(np.where(truth == 1, p, 1 - p) + 1e-9).sum()
        if best is None or loss < best[0]:
            best = loss, float(threshold), tuple(map(float, weights))
    if not truth.any():
        best = 0, 1.0, (-20.0, 0.0, 0.0, 0.0, 0.0)
    return ToxicityModel(*contents, *best[1:])


def score_texts(model: ToxicityModel, texts: pd.Series, known: Savings | None = None) -> np.ndarray:
    """Scores of ``texts``. ``known`` keeps the savings of words for further calls."""
    savings, rows = (known if known is not None else Savings(model.ordinary, model.toxic)).__getitem__, []
    for text in texts:
        words = words_of(text)
        rows.append(_features(np.fromiter(map(savings, words), float, len(words)), model.threshold))
    high = np.clip(np.array(rows).reshape(-1, 5) @ np.array(model.weights), -30, 30)
    return 1 / (1 + np.exp(-high))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents outside the held-out fold."""
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    picked = (sample_by_class(labels.where("toxic = 1"), "toxic", FIT_TOXIC)
              .unionByName(sample_by_class(labels.where("toxic = 0"), "toxic", FIT_ORDINARY)))
    rows = (docs.select("doc_id", "text").where(F.octet_length("text") <= FIT_BYTES)
            .join(F.broadcast(picked), "doc_id").collect())
    rows.sort(key=lambda row: (row.doc_id, row.text))
    return fit_model([row.text for row in rows], [row.toxic for row in rows])


def toxicity_column(docs: DataFrame, text: Column, model: ToxicityModel) -> Column:
    """Probability that ``text`` is toxic; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        known = Savings(model.ordinary, model.toxic)  # let go with the task
        for texts in batches:
            yield pd.Series(score_texts(model, texts, known))

    return score(F.coalesce(text, F.lit("")))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: whether it was held out of the fit, its score and the decision."""
    score = toxicity_column(docs, F.col("text"), fit_toxicity(docs, labels))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below 0.5, with their columns as they were."""
    return docs.where(toxicity_column(docs, docs["text"], fit_toxicity(docs, labels)) < 0.5)
