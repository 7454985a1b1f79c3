"""Language of a text by a small convolutional network over its bytes.

Filters of two, three and four bytes run over windows of fixed length; each keeps its
highest answer in the window, and a softmax layer turns these into languages. Training is
plain NumPy with Adam. To predict, embedding and filters are folded into one table per byte
pair, so a filter's answer is a sum of one or two table rows.

A text's probabilities are the mean over all its windows, weighted by their bytes; the last
window is filled up with spaces. Null texts and texts without a letter are ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from shelfcast.llm.sampling import held_out, sample_by_class
from shelfcast.llm.words import blocks

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 8
EMBEDDING = 8

#: Documents of each language to fit on, and windows taken from each. Prediction has no limits.
FIT_DOCS, FIT_WINDOWS = 600, 6

UNKNOWN = "und"


@dataclass
class ByteNetwork:
    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]  # width x embedding x filters
    biases: np.ndarray
    dense: np.ndarray
    offset: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, self.biases, self.dense, self.offset]


def windows_of(data: bytes) -> np.ndarray:
    """The bytes in rows of WINDOW, the last filled up with spaces."""
    rows = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(rows * WINDOW), np.uint8).reshape(rows, WINDOW)


def _gradients(net: ByteNetwork, batch: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Cross-entropy slopes; only the place of each filter's highest answer passes one on."""
    embedded, pooled, places = net.embedding[batch], [], []
    for width, kernel in zip(WIDTHS, net.filters):
        span = WINDOW - width + 1
        answers = sum(embedded[:, i:i + span] @ kernel[i] for i in range(width))
        places.append(answers.argmax(axis=1))
        pooled.append(answers.max(axis=1))
    hidden = np.concatenate(pooled, axis=1) + net.biases
    active = np.maximum(hidden, 0)
    logits = active @ net.dense + net.offset
    p = np.exp(logits - logits.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    p[np.arange(len(labels)), labels] -= 1
    p /= len(labels)
    back = (p @ net.dense.T) * (hidden > 0)
    slopes = [np.zeros_like(net.embedding)]
    row = np.arange(len(batch))[:, None]
    for n, (width, kernel) in enumerate(zip(WIDTHS, net.filters)):
        own, slope = back[:, n * FILTERS:(n + 1) * FILTERS], np.empty_like(kernel)
        for i in range(width):
            byte = batch[row, places[n] + i]
            slope[i] = np.einsum("bf,bfe->ef", own, net.embedding[byte])
            np.add.at(slopes[0], byte, own[:, :, None] * kernel[i].T[None])
        slopes.append(slope)
    return [*slopes, back.sum(axis=0), active.T @ p, p.sum(axis=0)]


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str],
          steps: int = 900, batch: int = 64, rate: float = 0.01) -> ByteNetwork:
    rng = np.random.default_rng(7)
    net = ByteNetwork(
        languages, rng.normal(0, 0.5, (256, EMBEDDING)),
        [rng.normal(0, (width * EMBEDDING) ** -0.5, (width, EMBEDDING, FILTERS)) for width in WIDTHS],
        np.zeros(len(WIDTHS) * FILTERS),
        rng.normal(0, 0.2, (len(WIDTHS) * FILTERS, max(len(languages), 1))),
        np.zeros(max(len(languages), 1)))
    first = [np.zeros_like(p) for p in net.parameters()]
    second = [np.zeros_like(p) for p in net.parameters()]
    groups = [np.flatnonzero(labels == i) for i in range(len(languages))]
    for step in range(1, steps + 1 if len(languages) > 1 else 1):
        language = rng.integers(0, len(languages), batch)
        picked = np.array([rng.choice(groups[i]) for i in language])
        slopes = _gradients(net, windows[picked], labels[picked])
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for p, slope, m, v in zip(net.parameters(), slopes, first, second):
            m += 0.1 * (slope - m)
            v += 0.001 * (slope**2 - v)
            p -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


class Predictor:
    """The network with embedding and filters folded into tables."""

    def __init__(self, net: ByteNetwork):
        self.net = net
        byte = [[(net.embedding @ kernel[i]).astype(np.float32) for i in range(len(kernel))]
                for kernel in net.filters]
        pair = lambda a, b: (a[:, None] + b[None]).reshape(-1, FILTERS)
        self.two = pair(*byte[0])
        self.three = pair(*byte[1][:2]), byte[1][2]
        self.four = pair(*byte[2][:2]), pair(*byte[2][2:])

    def window_probabilities(self, windows: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(windows.T)
        pairs = columns[:-1].astype(np.int64) * 256 + columns[1:]
        best = [np.full((len(windows), FILTERS), -np.inf, np.float32) for _ in WIDTHS]
        one, two = np.empty_like(best[0]), np.empty_like(best[0])
        for at in range(WINDOW - 1):
            np.take(self.two, pairs[at], axis=0, out=one, mode="clip")
            np.maximum(best[0], one, out=best[0])
            if at < WINDOW - 2:
                np.take(self.three[0], pairs[at], axis=0, out=one, mode="clip")
                np.take(self.three[1], columns[at + 2], axis=0, out=two, mode="clip")
                np.maximum(best[1], np.add(one, two, out=one), out=best[1])
            if at < WINDOW - 3:
                np.take(self.four[0], pairs[at], axis=0, out=one, mode="clip")
                np.take(self.four[1], pairs[at + 2], axis=0, out=two, mode="clip")
                np.maximum(best[2], np.add(one, two, out=one), out=best[2])
        logits = np.maximum(np.concatenate(best, axis=1) + self.net.biases, 0) @ self.net.dense
        logits += self.net.offset
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        encoded = [text.encode("utf-8", "replace") for text in texts]
        rows = [windows_of(data) for data in encoded]
        windows = np.concatenate(rows)
        p = np.concatenate([self.window_probabilities(windows[i:i + 4096])
                            for i in range(0, len(windows), 4096)])
        begins = np.cumsum([0, *map(len, rows)])
        weight = np.full(len(windows), float(WINDOW))
        weight[begins[1:] - 1] = [len(d) - WINDOW * (len(r) - 1) or 1 for d, r in zip(encoded, rows)]
        total = np.add.reduceat(p * weight[:, None], begins[:-1]) / np.add.reduceat(
            weight, begins[:-1])[:, None]
        return [(self.net.languages[i], min(float(row[i]), 1.0)) if self.net.languages
                and any(map(str.isalpha, text)) else (UNKNOWN, 0.0)
                for text, row, i in zip(texts, total, total.argmax(axis=1))]


def fit_languages(docs: DataFrame) -> ByteNetwork:
    """Train on windows from all over the texts of a bounded sample outside the held-out fold."""
    length = F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1
    parts = [F.substring(F.col("text"), (F.pmod(F.xxhash64("doc_id", F.lit(i)), length) + 1).cast("int"),
                         F.lit(WINDOW)) for i in range(FIT_WINDOWS)]
    rows = (sample_by_class(docs.select("doc_id", "text", "lang"), "lang", FIT_DOCS)
            .select("doc_id", "lang", F.explode(F.array(*parts)).alias("part"))
            .where(F.col("part").rlike(r"\p{L}")).collect())
    rows.sort()
    languages = sorted({row.lang for row in rows})
    windows = np.array([windows_of(row.part.encode("utf-8", "replace"))[0] for row in rows],
                       np.uint8).reshape(-1, WINDOW)
    return train(windows, np.array([languages.index(row.lang) for row in rows], int), languages)


def language_column(docs: DataFrame, text: Column, net: ByteNetwork) -> Column:
    """``lang_pred`` and ``score`` (its probability) of ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf(StructType().add("lang_pred", StringType()).add("score", DoubleType()))
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        predictor = Predictor(shared.value)
        for texts in batches:
            yield pd.DataFrame([row for a, b in blocks(texts) for row in predictor.predict(list(texts[a:b]))],
                               columns=["lang_pred", "score"])

    return predict(F.coalesce(text, F.lit("")))


def document_languages(docs: DataFrame) -> DataFrame:
    """One row per document: whether it was held out of the fit, its language and score."""
    found = language_column(docs, F.col("text"), fit_languages(docs))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.*")
