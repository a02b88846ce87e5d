"""Hashed text features and small logistic models on them.

Models are fitted on the Spark driver from a bounded sample of labelled rows and
are a few hundred kilobytes, whatever the size of the corpus; scoring runs in
Arrow batches on the executors.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field
from typing import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertwise.llm import text as tx

#: Buckets for words, and as many for character n-grams.
BUCKETS = 4096
GRAM = 4
#: At most so many labelled rows are used to fit a model.
SAMPLE_ROWS = 3000


def features(texts: pa.Array, buckets: int = BUCKETS) -> np.ndarray:
    """One row per text: square roots of the shares of its hashed words and character n-grams.

    Each half has length 1, so long and short texts weigh alike. An empty text has zeros.
    """
    b = tx.Bytes(texts)
    words = b.spans(tx.WHITE_SPACE)
    counts = np.zeros((b.n_texts, 2 * buckets), np.float32)
    w = np.bincount(words.text * buckets + (words.hash % np.uint64(buckets)).astype(np.int64), minlength=b.n_texts * buckets)
    counts[:, :buckets] = w.reshape(b.n_texts, buckets)
    if len(b.raw) >= GRAM:
        r = b.raw.astype(np.uint32)
        n = len(r) - GRAM + 1
        h = r[:n] * np.uint32(0x01000193)
        for i in range(1, GRAM):
            h = (h ^ r[i : n + i]) * np.uint32(0x01000193)
        h = (h ^ (h >> np.uint32(15))) & np.uint32(buckets - 1)
        of = np.repeat(np.arange(b.n_texts), np.diff(b.offsets))
        same = of[:n] == of[GRAM - 1 :]
        g = np.bincount(of[:n][same] * buckets + h[same], minlength=b.n_texts * buckets)
        counts[:, buckets:] = g.reshape(b.n_texts, buckets)
    for half in (counts[:, :buckets], counts[:, buckets:]):
        half /= np.maximum(half.sum(1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)


@dataclass
class Logistic:
    """A softmax model with a calibration: the score is scaled and shifted before it becomes a probability."""

    weights: np.ndarray
    bias: np.ndarray
    scale: float = 1.0
    shift: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def logits(self, x: np.ndarray) -> np.ndarray:
        return (x @ self.weights + self.bias) * self.scale + self.shift

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        z = self.logits(x).astype(np.float64)
        e = np.exp(z - z.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)


def descend(x: np.ndarray, y: np.ndarray, ridge: float, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Accelerated gradient descent on the mean log loss with a ridge term."""
    n, classes = len(x), y.shape[1]
    v = np.ones(x.shape[1], np.float32)
    for _ in range(8):
        v = x.T @ (x @ v)
        v /= max(float(np.linalg.norm(v)), 1e-12)
    rate = 1.0 / (0.5 * (float(np.linalg.norm(x @ v)) ** 2 / n + 1.0) + ridge)
    w, b = np.zeros((x.shape[1], classes), np.float32), np.log(np.maximum(y.mean(0), 1e-6)).astype(np.float32)
    pw, pb = w, b
    for t in range(1, steps + 1):
        m = (t - 1) / (t + 2)
        aw, ab = w + m * (w - pw), b + m * (b - pb)
        z = x @ aw + ab
        e = np.exp(z - z.max(1, keepdims=True))
        d = (e / e.sum(1, keepdims=True) - y) / n
        pw, pb = w, b
        w, b = aw - rate * (x.T @ d + ridge * aw), ab - rate * d.sum(0)
    return w, b


def _single(x: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The chosen rows in single precision, copied a few at a time."""
    at = np.flatnonzero(chosen)
    out = np.empty((len(at), x.shape[1]), np.float32)
    for i in range(0, len(at), 128):
        out[i : i + 128] = x[at[i : i + 128]]
    return out


def fit(x: np.ndarray, labels: np.ndarray, classes: int, ridge: float = 3e-5, steps: int = 300) -> Logistic:
    """A model for labels 0 to ``classes - 1``, calibrated on every fifth row, which the weights are not fitted on.

    Without rows, every class has the same probability. ``x`` may be in half precision, which halves the memory that it takes.
    """
    if not len(x):
        return Logistic(np.zeros((x.shape[1], classes), np.float32), np.zeros(classes, np.float32))
    y = np.eye(classes, dtype=np.float32)[labels]
    held = np.arange(len(x)) % 5 == 4
    if len(x) < 50:
        held[:] = False
    w, b = descend(_single(x, ~held), y[~held], ridge, steps)
    model = Logistic(w, b)
    if held.any():
        z = (_single(x, held) @ w + b).astype(np.float64)
        model.scale, model.shift = calibrate(z, y[held])
    return model


def calibrate(z: np.ndarray, y: np.ndarray, steps: int = 200) -> tuple[float, np.ndarray]:
    """Scale and shifts under which the held-out rows' scores give the least log loss; labels are smoothed a little."""
    y = (y * len(y) + 1.0 / y.shape[1]) / (len(y) + 1)
    spread = max(float(z.std()), 1e-6)
    u, a, c = z / spread, 1.0, np.zeros(z.shape[1])
    for _ in range(steps):
        s = a * u + c
        e = np.exp(s - s.max(1, keepdims=True))
        d = (e / e.sum(1, keepdims=True) - y) / len(y)
        a, c = max(a - 2.0 * float((d * u).sum()), 0.05), c - 2.0 * d.sum(0)
    return a / spread, c


def chosen(labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id, label`` of all labelled documents, or of the ``rows`` with the smallest hashes of their ids."""
    known = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col("label").cast("long").alias("label"))
    return known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)


def sample(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, columns: Sequence[str] = ("doc_id", "text")) -> DataFrame:
    """The :func:`chosen` documents (``columns`` and ``label``).

    The choice is made on the labels alone; only the ids chosen are sent to the
    executors, at most ``rows`` of them.
    """
    few = F.broadcast(chosen(labels, rows).withColumnRenamed("doc_id", "_id"))
    return documents.select(*columns).join(few, F.col("doc_id") == F.col("_id")).select(*columns, "label")


def text_features(batch: pa.RecordBatch) -> np.ndarray:
    return features(batch.column("text"))


def collect_features(labelled: DataFrame, make: Callable[[pa.RecordBatch], np.ndarray] = text_features, width: int = 2 * BUCKETS, precision: type = np.float32) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows, ``width`` wide, and labels of a bounded sample, in the order of the ids' hashes."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in tx.slices(batches):
            # Most features of a text are 0, so they travel in a fraction of their size.
            x = pa.array([zlib.compress(row, 1) for row in make(s).astype(np.float16)], pa.binary())
            yield tx.batch_of("doc_id long, label long, x binary", [s.column("doc_id"), s.column("label"), x])

    found = labelled.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(rows, "doc_id long, label long, x binary").toArrow()
    ids = found.column("doc_id").to_numpy().astype(np.int64)
    order = np.argsort(tx.mix(ids.view(np.uint64)), kind="stable")
    x = np.empty((len(order), width), precision)
    # Row by row into their places, so that the matrix is in memory once.
    place = np.argsort(order)
    for at, row in zip(place, found.column("x")):
        x[at] = np.frombuffer(zlib.decompress(row.as_buffer()), np.float16)
    return x, found.column("label").to_numpy().astype(np.int64)[order]
