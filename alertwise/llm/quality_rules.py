"""Quality rules: reject documents that read like junk.

Two plain rules on word counts come first: a document needs 50 words, and at most
half of its words may lie in three-word runs that it repeats. The rest is judged by
a logistic regression on hashed words and character n-grams, fitted on labelled
documents and calibrated, so that one fixed threshold on the probability of good
quality serves every corpus.

A null text counts as empty and is rejected for its length. Without labelled
documents only the plain rules decide. Repeated rows are judged alike.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertwise.llm import logistic
from alertwise.llm import text as tx

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Documents are kept from this probability of good quality on.
MIN_PROBABILITY = 0.5
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
LINE_FEED = np.arange(256) == 0x0A

RESULT = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, quality double"


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _keyed(text: np.ndarray, h: np.ndarray) -> np.ndarray:
    return tx.mix(h ^ tx.mix(text.astype(np.uint64), 5), 6)


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of each text."""
    b = tx.Bytes(texts)
    words = b.spans(tx.WHITE_SPACE)
    in_word = ~tx.WHITE_SPACE[b.raw]
    word_bytes = np.concatenate([[0], np.cumsum(in_word)])

    lines = b.spans(LINE_FEED)
    with_word = word_bytes[lines.end] > word_bytes[lines.start]
    line_text, line_hash = lines.text[with_word], lines.hash[with_word]
    later = np.ones(len(line_text), bool)
    later[np.unique(_keyed(line_text, line_hash), return_index=True)[1]] = False

    at, run = tx.windows(words, 3)
    _, which, times = np.unique(_keyed(words.text[at], run), return_inverse=True, return_counts=True)
    repeated = np.zeros(len(words.text), bool)
    for i in range(3):
        repeated[at[times[which] > 1] + i] = True

    count = lambda of: np.bincount(of, minlength=b.n_texts)
    return {
        "n_words": count(words.text),
        "word_chars": _per_text(in_word & ((b.raw & 0xC0) != 0x80), b.offsets),
        "n_symbols": _per_text(SYMBOLS[b.raw], b.offsets),
        "n_dup_lines": count(line_text[later]),
        "n_repeat_words": count(words.text[repeated]),
    }


def judge(texts: pa.Array, model: logistic.Logistic, min_probability: float = MIN_PROBABILITY) -> dict[str, np.ndarray]:
    """The statistics, whether the plain rules fail, the probability of good quality, and the verdict."""
    s = statistics(texts)
    failed = (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEATED_PERCENT * s["n_words"])
    good = model.probabilities(logistic.features(texts))[:, 1]
    return s | {"base_failed": failed, "kept": ~failed & (good >= min_probability), "quality": good}


def fit(documents: DataFrame, labels: DataFrame, rows: int = logistic.SAMPLE_ROWS) -> logistic.Logistic:
    """The quality model, from at most ``rows`` rows of ``labels`` (``doc_id, quality``; 1 is good)."""
    known = labels.select("doc_id", F.col("quality").alias("label")).where(F.col("label").isin(0, 1))
    x, y = logistic.collect_features(logistic.sample(documents, known, rows), precision=np.float16)
    return logistic.fit(x, y, 2)


def score(documents: DataFrame, model: logistic.Logistic) -> DataFrame:
    """One row per document with its counts, rule outcomes, quality and verdict."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in tx.slices(batches):
            yield tx.batch_of(RESULT, [s.column("doc_id"), *judge(s.column("text"), model).values()])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rows, RESULT)


def keep(documents: DataFrame, model: logistic.Logistic) -> DataFrame:
    """The documents that pass, with all their columns."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in tx.slices(batches):
            yield s.filter(pa.array(judge(s.column("text"), model)["kept"]))

    return documents.mapInArrow(rows, documents.schema)
