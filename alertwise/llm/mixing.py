"""Mix documents so that each domain gets its target share of the training tokens.

A document need not belong to one domain: a classifier fitted on labelled documents
gives each one a probability per domain. Projected gradient descent then finds a rate
for every document, 0 or more, such that the expected tokens of each domain (rate x
tokens x probability, summed over the corpus) come closest to the targets in the least
squares sense. Rates start at 1 and every step is one pass over a narrow table; only the
domains' totals reach the driver. Tokens are those of the tokenizer that will encode the
corpus, as languages differ in how many a word takes.

By default the token budget is the smallest at which no domain has to shrink, so scarce
domains are repeated and nothing is thrown away.

Null and empty texts have no tokens and keep a rate from their probabilities like any
other. Without labelled documents there is one domain and every rate is 1. An empty table
gives an empty result.
"""

from __future__ import annotations

import warnings
from typing import Iterator, Optional

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertwise.llm import logistic
from alertwise.llm import text as tx
from alertwise.llm.tokens import encoder
from alertwise.session import new_work_dir

#: Default targets are the domains' shares to this power: below 1, scarce domains gain.
SMOOTHING = 0.7
MAX_STEPS = 60
#: Descent ends when every domain is this close to its target, as a share of the budget.
CLOSE = 1e-3
#: Labelled documents per domain to learn from, where there are many domains.
ROWS_PER_DOMAIN = 50
#: The default budget is this much larger than needed, so that no rate ends just below 1.
HEADROOM = 1.02


def fit(documents: DataFrame, labels: DataFrame, rows: int = logistic.SAMPLE_ROWS) -> tuple[list[str], logistic.Logistic]:
    """Domain names, most frequent first, and their classifier.

    It learns from ``rows`` rows of ``labels`` (``doc_id, domain``) at most, or 50 times the number of domains if
    that is more. Every domain of the labels is told apart, so the model grows with their number: 32 kB each.
    """
    known = labels.where("domain is not null").select("doc_id", F.col("domain").cast("string").alias("domain"))
    names = [r[0] for r in known.groupBy("domain").count().orderBy(F.desc("count"), "domain").collect()] or ["all"]
    number = F.array_position(F.lit(names), F.col("domain")).cast("long") - 1
    x, y = logistic.collect_features(logistic.sample(documents, known.select("doc_id", number.alias("label")), max(rows, ROWS_PER_DOMAIN * len(names))), precision=np.float16)
    return names, logistic.fit(x, y, len(names))


def posteriors(documents: DataFrame, model: logistic.Logistic, tokenizer: str) -> DataFrame:
    """``doc_id``, number of tokens and a probability per domain."""
    schema = "doc_id long, n_tokens long, membership array<double>"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in tx.slices(batches, size=2 << 20, rows=20_000):
            n = encoder(tokenizer).count(s.column("text"))
            # Features are wide, so they are made for fewer texts at a time than tokens are counted for.
            p = np.concatenate([model.probabilities(logistic.features(part.column("text"))) for part in tx.slices([s], rows=64)])
            lists = pa.ListArray.from_arrays((np.arange(len(p) + 1) * p.shape[1]).astype(np.int32), p.ravel())
            yield tx.batch_of(schema, [s.column("doc_id"), n, lists])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rows, schema)


def rates(membership: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The documents' rates after the given gradient steps, each a price per domain; rates never fall below 0.

    Every step also carries on with a part of the last change, which speeds up the descent.
    """
    now = before = np.ones(len(membership))
    for t, price in enumerate(steps):
        ahead = now + t / (t + 3) * (now - before)
        before, now = now, np.maximum(ahead - membership @ price, 0.0)
    return now


def _ahead(membership: np.ndarray, steps: np.ndarray) -> np.ndarray:
    now, before = rates(membership, steps), rates(membership, steps[:-1]) if len(steps) else 1.0
    return now + len(steps) / (len(steps) + 3) * (now - before)


def _matrix(batch: pa.RecordBatch, classes: int) -> np.ndarray:
    return batch.column("membership").flatten().to_numpy(zero_copy_only=False).reshape(-1, classes)


def _totals(table: DataFrame, classes: int, steps: np.ndarray) -> np.ndarray:
    """Expected tokens per domain: at the current rates, then at the point where the next gradient is taken."""
    schema = "domain int, now double, ahead double"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, classes))
        for batch in batches:
            p, n = _matrix(batch, classes), batch.column("n_tokens").to_numpy(zero_copy_only=False)
            total += np.stack([(r * n) @ p for r in (rates(p, steps), _ahead(p, steps))])
        yield tx.batch_of(schema, [np.arange(classes, dtype=np.int32), *total])

    found = table.mapInArrow(rows, schema).groupBy("domain").agg(F.sum("now"), F.sum("ahead")).collect()
    out = np.zeros((2, classes))
    for domain, now, ahead in found:
        out[:, domain] = now, ahead
    return out


def solve(table: DataFrame, classes: int, targets: Optional[np.ndarray] = None, budget: Optional[float] = None) -> np.ndarray:
    """Gradient steps that bring the domains' expected tokens to ``budget`` x ``targets``."""
    steps = np.zeros((0, classes))
    have = _totals(table, classes, steps)[0]
    if not have.sum():
        return steps
    if targets is None:
        targets = (have / have.sum()) ** SMOOTHING
    targets = np.asarray(targets, float) / np.sum(targets)
    budget = budget or HEADROOM * float((have[targets > 0] / targets[targets > 0]).max())
    ahead = have
    for _ in range(MAX_STEPS):
        # A document's gradient is its tokens times this price; measured per token, the largest share bounds the curvature.
        price = (ahead - budget * targets) / have.max()
        steps = np.vstack([steps, price])
        now, ahead = _totals(table, classes, steps)
        missed = np.abs(now - budget * targets).max() / budget
        if missed <= CLOSE:
            break
    else:
        warnings.warn(f"a domain is still {missed:.1%} of all tokens away from its target after {MAX_STEPS} steps")
    return steps


def mix(documents: DataFrame, names: list[str], model: logistic.Logistic, tokenizer: str, targets: Optional[dict[str, float]] = None) -> tuple[DataFrame, np.ndarray]:
    """Per document: ``doc_id, n_tokens``, its most likely ``domain``, ``rate`` and whole ``copies``; and the gradient steps.

    Repeated rows are documents of their own. ``targets`` may leave out domains, which then get nothing, but not name unknown ones.

    ``tokenizer`` is a ``.json`` file that every executor has. ``copies`` is the rate rounded up or down by a hash of the id, so that its mean is the rate.
    """
    if unknown := set(targets or ()) - set(names):
        raise ValueError(f"targets for unknown domains: {sorted(unknown)}")
    spark = documents.sparkSession
    path = new_work_dir(spark, "mixing")
    posteriors(documents, model, tokenizer).write.parquet(path)
    table = spark.read.parquet(path)
    steps = solve(table, len(names), [targets.get(n, 0.0) for n in names] if targets else None)
    schema = "doc_id long, n_tokens long, domain string, rate double, copies long"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = _matrix(batch, len(names))
            r = rates(p, steps)
            yield tx.batch_of(schema, [batch.column("doc_id"), batch.column("n_tokens"), pa.array(np.array(names, object)[p.argmax(1)], pa.string()), r, copies(batch.column("doc_id"), r)])

    return table.mapInArrow(rows, schema), steps


def copies(doc_ids: pa.Array, rate: np.ndarray) -> np.ndarray:
    ids = doc_ids.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return np.floor(rate + 1.0 - tx.unit(tx.mix(ids, 20)) + 1e-9).astype(np.int64)


def repeat(documents: DataFrame, model: logistic.Logistic, steps: np.ndarray) -> DataFrame:
    """The documents, with all their columns, each as often as its rate says."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in tx.slices(batches):
            r = rates(model.probabilities(logistic.features(s.column("text"))), steps)
            n = copies(s.column("doc_id").cast(pa.int64()), r)
            for i in range(int(n.max(initial=0))):
                yield s.filter(pa.array(n > i))

    return documents.mapInArrow(rows, documents.schema)
