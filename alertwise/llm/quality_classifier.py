"""Quality of documents by co-training.

Two classifiers look at different views of a document: one at its words and
characters, the other at its metadata and layout (source, language, length, lines).
In each round both look at all other documents, and each teaches the other one those that
it is sure about. These are too many to fetch, so they are added up on the executors: the
means of a few groups per label become training rows, which together weigh the same
whatever the size of the corpus. Both are then calibrated on
labelled documents that neither was trained on. As the views say different things about
a document, their evidence adds up: the sum of both log odds, less the odds that any
document has, scores every document.

Missing metadata is a value of its own; null and empty texts count as empty and are
scored like any other, and so are repeated rows. Without labels of both kinds every score
is one half. An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertwise.llm import logistic
from alertwise.llm import text as tx

#: Labelled documents to learn from, at most.
LABELLED_ROWS = 2000
ROUNDS = 3
#: How sure a view must be to teach, and what it teaches weighs as much as this share of the labelled rows.
SURE, TAUGHT_SHARE = 0.9, 0.5
#: Documents taught are averaged per label in so many groups, by a hash of their source.
GROUPS = 8
BUCKETS = 128
LAYOUT = 8
TEXT_WIDTH = 2 * logistic.BUCKETS
WIDTH = TEXT_WIDTH + BUCKETS + LAYOUT
COLUMNS = ("doc_id", "text", "source", "lang", "n_chars")


def metadata(batch: pa.RecordBatch) -> np.ndarray:
    """Hashed source and language, and figures on size and layout."""
    out = np.zeros((batch.num_rows, BUCKETS + LAYOUT), np.float32)
    for salt, column in enumerate(("source", "lang")):
        b = tx.Bytes(pc.fill_null(batch.column(column).cast(pa.large_string()), "\0"))
        h = tx.mix(b.hash(b.offsets[:-1], b.offsets[1:]), 40 + salt)
        out[np.arange(len(out)), (h % np.uint64(BUCKETS)).astype(np.int64)] += 0.5
    raw, offsets = tx.utf8(batch.column("text"))

    def number(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[offsets[1:]] - total[offsets[:-1]]

    size = np.maximum(np.diff(offsets), 1)
    lines, spaces = number(raw == 0x0A) + 1, number(tx.WHITE_SPACE[raw]) + 1
    stops, marks = number(np.isin(raw, list(b".!?"))), number(tx.NOT_ALPHANUMERIC[raw] & ~tx.WHITE_SPACE[raw])
    given = np.maximum(pc.fill_null(batch.column("n_chars").cast(pa.float64()), 0.0).to_numpy(zero_copy_only=False), 0.0)
    figures = [np.log1p(given) / 10, np.log(size) / 10, np.log(size / lines) / 5, np.log(size / spaces), np.log1p(stops) / 5, 10 * stops / size, 5 * marks / size, np.log1p(spaces / (stops + 1)) / 2]
    out[:, BUCKETS:] = np.stack(figures, 1)
    return out


def views(batch: pa.RecordBatch) -> np.ndarray:
    return np.hstack([logistic.features(batch.column("text")), metadata(batch)])


@dataclass
class TwoViews:
    text: logistic.Logistic
    page: logistic.Logistic
    #: Log odds of good quality before a document is looked at.
    prior: float = 0.0

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Calibrated log odds of good quality: by text, by metadata."""
        z = [m.logits(v) for m, v in ((self.text, x[:, :TEXT_WIDTH]), (self.page, x[:, TEXT_WIDTH:]))]
        return np.stack([v[:, 1] - v[:, 0] for v in z], 1).astype(np.float64)


TAUGHT_SCHEMA = "taught long, n long, total binary"
Taught = tuple[np.ndarray, np.ndarray]
HALVES = (slice(None, TEXT_WIDTH), slice(TEXT_WIDTH, None))


def train(x: np.ndarray, y: np.ndarray, taught: Sequence[Taught] = ()) -> TwoViews:
    """Both views' models from labelled rows and, for each view, what the other one taught it:
    the number of documents per label and group, and their mean features."""
    held = np.arange(len(x)) % 5 == 4
    models = []
    for i, half in enumerate(HALVES):
        rows, labels = [x[~held][:, half]], [y[~held]]
        if taught:
            n, means = taught[i]
            for label in (0, 1):
                # As many of each kind as the labelled rows have, so that the common one doesn't take over.
                weight = TAUGHT_SHARE * (labels[0] == label).sum() * n[label] / max(n[label].sum(), 1)
                times = np.ceil(weight).astype(np.int64)
                rows.append(np.repeat(means[label], times, 0))
                labels.append(np.full(int(times.sum()), label))
        found = np.concatenate(rows), np.eye(2, dtype=np.float32)[np.concatenate(labels)]
        models.append(logistic.Logistic(*logistic.descend(*found, 3e-5, 150)))
        if held.any():
            models[i].scale, models[i].shift = logistic.calibrate(models[i].logits(x[held][:, half]).astype(np.float64), np.eye(2)[y[held]])
    good = float(y.mean())
    return TwoViews(*models, prior=float(np.log(good / (1 - good))))


def _added(totals: dict[int, list]) -> Iterator[pa.RecordBatch]:
    for group, (n, total) in totals.items():
        yield tx.batch_of(TAUGHT_SCHEMA, [[group], [n], [total.tobytes()]])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per group: the sums of all its rows."""
    totals: dict[int, list] = {}
    for batch in batches:
        for group, n, total in zip(*(c.to_pylist() for c in batch.columns[:3])):
            so_far = totals.setdefault(group, [0, 0.0])
            so_far[0] += n
            so_far[1] = so_far[1] + np.frombuffer(total)
    yield from _added(totals)


def teach(documents: DataFrame, model: TwoViews) -> list[Taught]:
    """What the views teach each other about the documents: for the text view, then for the metadata view,
    the number of documents per label and group and their mean features."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros((2, 2 * GROUPS), np.int64)
        totals = [np.zeros((2 * GROUPS, w)) for w in (TEXT_WIDTH, WIDTH - TEXT_WIDTH)]
        for s in tx.slices(batches):
            x = views(s)
            source = tx.Bytes(pc.fill_null(s.column("source").cast(pa.large_string()), "\0"))
            group = (tx.mix(source.hash(source.offsets[:-1], source.offsets[1:]), 43) % np.uint64(GROUPS)).astype(np.int64)
            odds = model.log_odds(x)
            for pupil, half in enumerate(HALVES):
                z = odds[:, 1 - pupil]
                sure = np.abs(z) >= np.log(SURE / (1 - SURE))
                member = (np.arange(2 * GROUPS)[:, None] == (z > 0) * GROUPS + group) & sure
                n[pupil] += member.sum(1)
                totals[pupil] += member.astype(np.float32) @ x[:, half]
        yield from _added({p * 2 * GROUPS + g: [int(n[p, g]), totals[p][g]] for p in (0, 1) for g in np.flatnonzero(n[p])})

    found = documents.select(*COLUMNS).mapInArrow(rows, TAUGHT_SCHEMA)
    # Every task sends a row per group, so these are added up in two steps.
    salted = found.withColumn("part", F.spark_partition_id() % 64)
    some = salted.repartition("taught", "part").mapInArrow(_add_up, TAUGHT_SCHEMA)
    out = [(np.zeros((2, GROUPS), np.int64), np.zeros((2, GROUPS, w), np.float32)) for w in (TEXT_WIDTH, WIDTH - TEXT_WIDTH)]
    for row in some.repartition("taught").mapInArrow(_add_up, TAUGHT_SCHEMA).collect():
        pupil, label, group = np.unravel_index(row.taught, (2, 2, GROUPS))
        out[pupil][0][label, group] = row.n
        out[pupil][1][label, group] = np.frombuffer(row.total) / row.n
    return out


def fit(documents: DataFrame, labels: DataFrame, rounds: int = ROUNDS) -> TwoViews:
    """Models from a bounded sample of labelled documents (``doc_id, quality``; 1 is good) and from all other documents."""
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("label"))
    learnt = logistic.sample(documents, known, LABELLED_ROWS, COLUMNS)
    x, y = logistic.collect_features(learnt, views, WIDTH)
    if len(np.unique(y)) < 2:
        even = lambda width: logistic.Logistic(np.zeros((width, 2), np.float32), np.zeros(2, np.float32))
        return TwoViews(even(TEXT_WIDTH), even(WIDTH - TEXT_WIDTH))
    sampled = logistic.chosen(known, LABELLED_ROWS).select("doc_id")
    others = documents.join(F.broadcast(sampled), "doc_id", "left_anti")
    model = train(x, y)
    for _ in range(rounds):
        model = train(x, y, teach(others, model))
    return model


def score(documents: DataFrame, model: TwoViews, min_score: float = 0.5) -> DataFrame:
    """One row per document: both views' probabilities of good quality, the joint ``score``, and ``kept``."""
    schema = "doc_id long, text_score double, page_score double, score double, kept boolean"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in tx.slices(batches):
            z = model.log_odds(views(s))
            text, page, both = (1 / (1 + np.exp(-np.clip(v, -50, 50))) for v in (z[:, 0], z[:, 1], z.sum(1) - model.prior))
            yield tx.batch_of(schema, [s.column("doc_id"), text, page, both, both >= min_score])

    return documents.select(*COLUMNS).withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(rows, schema)
