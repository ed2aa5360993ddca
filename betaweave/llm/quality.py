"""Quality classifier on random-indexing word vectors.

Every token has a sparse random index vector. A token's word vector is the sum of the index vectors
around it in the sample, so tokens that keep the same company lie close together. A document is the
mean of its tokens' word vectors. A two-layer network reads that mean, and a temperature fitted on
documents that the network hasn't seen turns its output into a calibrated probability.

Tokens are hashed to ``slots``, so that the vectors have the same size for any corpus.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from betaweave.llm.shared import small_batches, written

_TOKEN = re.compile(r"\w+|[^\w\s]+")
# Tasks that read the sample; each sends one table of word vectors to the driver.
_FIT_TASKS = 8


@dataclass(frozen=True)
class Fit:
    """``documents`` bounds the labelled sample that vectors, network and temperature are fitted on."""

    documents: int = 20_000
    slots: int = 8192
    dimensions: int = 64
    nonzeros: int = 4
    window: int = 2
    hidden: int = 32
    epochs: int = 60
    seed: int = 11


class _Slots(dict):
    """The slot of each token; forgets what it has met when it grows large."""

    def __init__(self, slots: int):
        self._slots = slots

    def __missing__(self, token: str) -> int:
        if len(self) > 300_000:
            self.clear()
        self[token] = slot = zlib.crc32(token.encode()) % self._slots
        return slot

    def of(self, text: str | None) -> np.ndarray:
        """Slots of a text's tokens; a token that repeats the one or two before it counts as a repeat instead."""
        tokens = np.fromiter(map(self.__getitem__, _TOKEN.findall(text or "")), np.int64)
        marked = tokens.copy()
        for gap in (2, 1):
            marked[gap:][tokens[gap:] == tokens[:-gap]] = gap
        return marked


def context_vectors(texts: Iterator[str | None], fit: Fit) -> np.ndarray:
    """Sum, for each slot, the index vectors of its tokens' neighbours."""
    rng = np.random.default_rng(fit.seed)
    place = rng.integers(0, fit.dimensions, (fit.slots, fit.nonzeros))
    sign = rng.choice([-1.0, 1.0], (fit.slots, fit.nonzeros))
    total, slots = np.zeros(fit.slots * fit.dimensions), _Slots(fit.slots)
    for text in texts:
        tokens = slots.of(text)
        for gap in range(1, fit.window + 1):
            for word, near in ((tokens[gap:], tokens[:-gap]), (tokens[:-gap], tokens[gap:])):
                for k in range(fit.nonzeros):
                    np.add.at(total, word * fit.dimensions + place[near, k], sign[near, k])
    return total.reshape(fit.slots, fit.dimensions)


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float

    def score(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_logits((pooled - self.mean) / self.deviation, self.layers)[1] / self.temperature))


def pool(texts: list[str | None], vectors: np.ndarray, slots: _Slots) -> np.ndarray:
    """Each text's mean word vector; a text without tokens has the zero vector."""
    pooled = np.zeros((len(texts), vectors.shape[1]), np.float32)
    for i, text in enumerate(texts):
        if len(tokens := slots.of(text)):
            pooled[i] = np.bincount(tokens, minlength=len(vectors)).astype(np.float32) @ vectors / len(tokens)
    return pooled


def _logits(x: np.ndarray, layers: tuple) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.tanh(x @ w1 + b1)
    return hidden, np.clip(hidden @ w2 + b2, -60, 60)


def train_network(x: np.ndarray, y: np.ndarray, fit: Fit) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fit the two layers to labels from 0 to 1 by Adam on the log loss."""
    rng = np.random.default_rng(fit.seed)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], fit.hidden)), np.zeros(fit.hidden),
              rng.normal(0, fit.hidden**-0.5, fit.hidden), np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(fit.epochs):
        order = rng.permutation(len(x))
        for part in np.array_split(order, max(1, len(x) // 128)):
            hidden, logit = _logits(x[part], layers)
            error = (1 / (1 + np.exp(-logit)) - y[part]) / len(part)
            back = np.outer(error, layers[2]) * (1 - hidden**2)
            step += 1
            for i, gradient in enumerate((x[part].T @ back, back.sum(0), hidden.T @ error, error.sum(keepdims=True))):
                gradient = gradient + 1e-4 * layers[i]
                first[i] += 0.1 * (gradient - first[i])
                second[i] += 0.001 * (gradient**2 - second[i])
                layers[i] -= 0.003 * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return tuple(layers)


def best_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The temperature with the least log loss, between 0.1 and 10; 1 without samples."""
    if not len(y):
        return 1.0
    choices = np.geomspace(0.1, 10, 81)
    loss = [np.mean(np.logaddexp(0, logits / t) - y * logits / t) for t in choices]
    return float(choices[int(np.argmin(loss))])


def fit_quality(docs: DataFrame, labels: DataFrame, fit: Fit = Fit()) -> QualityModel:
    """Learn to predict ``labels.quality`` (0 or 1) from the texts of ``docs``.

    At most ``fit.documents`` labelled documents are used, chosen by a hash of their ids. A document
    with several labels counts with their mean; labels that are null or have no document are left out.
    Without any labelled document every score is one half.
    """
    wanted = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.avg("quality").alias("label"))
    wanted = wanted.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit.documents)
    sample = written(docs.select("doc_id", "text").join(F.broadcast(wanted), "doc_id"), "quality-sample")
    sample = sample.coalesce(_FIT_TASKS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = context_vectors((text for batch in batches for text in batch.column("text").to_pylist()), fit)
        yield pa.RecordBatch.from_pydict({"table": [table.astype("<f4").tobytes()]})

    tables = sample.select("text").mapInArrow(count, "table binary").collect()
    vectors = sum(np.frombuffer(row["table"], "<f4") for row in tables).reshape(fit.slots, fit.dimensions)
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = _Slots(fit.slots)
        for batch in small_batches(batches):
            pooled = pool(batch.column("text").to_pylist(), vectors, slots)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array(pooled.tolist(), pa.list_(pa.float32()))],
                ["doc_id", "label", "pooled"])

    found = sample.mapInArrow(reduce, "doc_id long, label double, pooled array<float>").toArrow().sort_by("doc_id")
    x = np.array(found["pooled"].to_pylist(), float).reshape(-1, fit.dimensions)
    y = found["label"].to_numpy()
    mean, deviation = (x.mean(0), x.std(0) + 1e-6) if len(x) else (np.zeros(fit.dimensions), np.ones(fit.dimensions))
    held = np.random.default_rng(fit.seed).random(len(x)) < 0.2
    z = (x - mean) / deviation
    layers = train_network(z[~held], y[~held], fit) if (~held).any() else (
        np.zeros((fit.dimensions, 1)), np.zeros(1), np.zeros(1), np.zeros(1))
    return QualityModel(vectors, mean, deviation, layers, best_temperature(_logits(z[held], layers)[1], y[held]))


def score_quality(docs: DataFrame, model: QualityModel, score: str = "score") -> DataFrame:
    """Add the probability that each whole text is good. Null counts as the empty text, which has a score too.

    A column that already has the name ``score`` is replaced.
    """
    kept = docs.drop(score)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = _Slots(len(shared.value.vectors))
        for batch in small_batches(batches):
            scores = shared.value.score(pool(batch.column("text").to_pylist(), shared.value.vectors, slots))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores.astype(float))], [*batch.schema.names, score])

    return kept.mapInArrow(predict, T.StructType([*kept.schema.fields, T.StructField(score, T.DoubleType())]))
