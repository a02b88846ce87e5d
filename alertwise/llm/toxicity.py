"""Score documents for toxic language with a weighted pattern grammar.

Every clause is read as a string of word classes: insult, threat, target (who is
addressed), negation and reported speech. Small transducers each follow one of these
through the clause; composed into one machine, they end in a state that names what
the clause does, such as "insults someone" or "reports an insult". A document's score
comes from the numbers of clauses per path and the weights of the words in them.

Insults are learnt from labelled documents as words and word beginnings that toxic
documents have far more often; the other classes are closed lists. The weights of the
paths are fitted on the same labels and calibrated.

Null and empty texts have no clauses; they get the score of a document without any
finding. A word outside such clauses counts for nothing. Without labels of both kinds every score is the share of toxic labels, or one
half. An empty table gives an empty result. Equal texts get equal scores.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertwise.llm import logistic
from alertwise.llm import text as tx

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)

#: Closed word classes in English, German, French and Spanish.
WORDS = {
    THREAT: "kill hurt destroy shoot stab murder töten umbringen erschießen tuer frapper détruire matar golpear destruir",
    TARGET: "you your yourself du dich dir dein ihr euch tu toi te vous votre tú usted ustedes vosotros",
    NEGATION: "not never no nobody isn aren don nicht nie kein keine ne jamais aucun nunca jamás ningún",
    REPORT: "said says wrote called claimed quoted sagte schrieb nannte behauptete dit écrit appelé dijo escribió llamó",
}

#: Bytes of a word's beginning that can be learnt, besides whole words.
BEGINNINGS = (5, 6, 7, 8)
#: A learnt insult is in at least so many toxic documents, and so many times as frequent there as elsewhere (natural logarithm).
LEAST_DOCUMENTS, LEAST_LOG_ODDS = 4, 2.0
LEXICON_ROWS = 3000
CLAUSE_ENDS = np.isin(np.arange(256), list(b".,;:!?\n|()"))


def compose(*machines: np.ndarray) -> tuple[np.ndarray, list[tuple[int, ...]]]:
    """One machine that runs all the given ones side by side, and the parts' states for each of its own.

    A machine is a table of next states by state and word class; it starts in state 0.
    """
    states = list(product(*[range(len(m)) for m in machines]))
    number = {s: i for i, s in enumerate(states)}
    table = [[number[tuple(m[s][c] for m, s in zip(machines, state))] for c in range(6)] for state in states]
    return np.array(table), states


def _seen(word_class: int) -> np.ndarray:
    """State 1 from the first word of the class on."""
    return np.array([[int(c == word_class) for c in range(6)], [1] * 6])


def _applied(word_class: int) -> np.ndarray:
    """State 1 after a word of the class, state 2 once an insult or threat follows it."""
    return np.array([[int(c == word_class) for c in range(6)], [2 if c in (INSULT, THREAT) else 1 for c in range(6)], [2] * 6])


MACHINE, _STATES = compose(_seen(INSULT), _seen(THREAT), _seen(TARGET), _applied(NEGATION), _applied(REPORT))
#: The path a clause took, by its last state: insult or threat, with or without a target, negated, reported.
PATHS = np.array([-1 if not (i or t) else 8 * (1 - i) + 4 * a + 2 * (n == 2) + (r == 2) for i, t, a, n, r in _STATES])
#: Per path: the weight of its clauses, the greatest weight of a word in them, and their weight per clause of the text.
N_FEATURES = 3 * 16


@dataclass
class Lexicon:
    """Hashes of whole words and of beginnings, in order, with their classes and weights."""

    keys: np.ndarray
    classes: np.ndarray
    weights: np.ndarray

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.keys >> np.uint64(44)).astype(np.int64)] = True

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the keys that it has, and their places in the lexicon."""
        at = np.flatnonzero(self.maybe[(keys >> np.uint64(44)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
        known = self.keys[place] == keys[at]
        return at[known], place[known]


def _keys(b: tx.Bytes, words: tx.Spans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word numbers and keys: all whole words, then the beginnings of each length."""
    yield np.arange(len(words.hash)), tx.mix(words.hash, 30)
    for n in BEGINNINGS:
        at = np.flatnonzero(words.end - words.start >= n)
        yield at, tx.mix(b.hash(words.start[at], words.start[at] + n), 30 + n)


def _prepared(texts: pa.Array) -> tuple[tx.Bytes, tx.Spans]:
    b = tx.Bytes(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    return b, b.spans(tx.NOT_ALPHANUMERIC)


def findings(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """One row per text: per path the sum of its clauses' insults and threats by weight, the greatest one, and the sum per clause."""
    b, words = _prepared(texts)
    classes, weights = np.zeros(len(words.text), np.int64), np.zeros(len(words.text))
    for at, keys in _keys(b, words):
        found, place = lexicon.look_up(keys)
        at = at[found]
        better = (lexicon.weights[place] > weights[at]) | (classes[at] == OTHER)
        classes[at[better]], weights[at[better]] = lexicon.classes[place[better]], lexicon.weights[place[better]]

    ends = np.concatenate([[0], np.cumsum(CLAUSE_ENDS[b.raw])])
    clause = ends[words.start] + words.text
    spoken = np.flatnonzero(classes)
    hit = np.isin(classes, (INSULT, THREAT))
    spoken = spoken[np.isin(clause[spoken], clause[hit])]
    numbers, first, size = np.unique(clause[spoken], return_index=True, return_counts=True)
    state = np.zeros(len(numbers), np.int64)
    for i in range(int(size.max(initial=0))):
        on = size > i
        state[on] = MACHINE[state[on], classes[spoken[first[on] + i]]]
    text = words.text[spoken[first]]

    out = np.zeros((b.n_texts, N_FEATURES))
    if len(first):
        weight = np.where(hit[spoken], weights[spoken], 0.0)
        np.add.at(out, (text, PATHS[state]), np.add.reduceat(weight, first))
        np.maximum.at(out, (text, 16 + PATHS[state]), np.maximum.reduceat(weight, first))
    clauses = np.bincount(words.text[np.unique(clause, return_index=True)[1]], minlength=b.n_texts)
    out[:, 32:] = 10 * out[:, :16] / np.maximum(clauses, 3)[:, None]
    # A strong word says more than many weak ones, which may be learnt by chance.
    out[:, 16:32] **= 2
    return np.log1p(out)


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """The closed classes, and the insults of ``labelled`` (``doc_id, text, label``; 1 is toxic)."""
    schema = "key long, toxic long, clean long"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in tx.slices(batches):
            b, words = _prepared(s.column("text"))
            label = s.column("label").to_numpy(zero_copy_only=False)
            keys, text = (np.concatenate(x) for x in zip(*[(k, words.text[at]) for at, k in _keys(b, words)]))
            once = np.unique(np.stack([keys, text.astype(np.uint64)], 1), axis=0)
            distinct, which = np.unique(once[:, 0], return_inverse=True)
            toxic = np.bincount(which, weights=label[once[:, 1].astype(np.int64)], minlength=len(distinct)).astype(np.int64)
            yield tx.batch_of(schema, [distinct.view(np.int64), toxic, np.bincount(which, minlength=len(distinct)) - toxic])

    toxic_all, clean_all = (labelled.where(F.col("label") == i).count() for i in (1, 0))
    odds = F.log((F.col("toxic") + 0.5) / (toxic_all + 1)) - F.log((F.col("clean") + 0.5) / (clean_all + 1))
    learnt = (
        labelled.select("text", "label")
        .mapInArrow(rows, schema)
        .groupBy("key")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= LEAST_DOCUMENTS)
        .select("key", odds.alias("weight"))
        .where(F.col("weight") >= LEAST_LOG_ODDS)
        .toArrow()
    )
    table = {k: (INSULT, w) for k, w in zip(learnt.column("key").to_numpy().astype(np.int64).view(np.uint64).tolist(), learnt.column("weight").to_pylist())}
    for word_class, words in WORDS.items():
        b, spans = _prepared(pa.array([words]))
        table |= {k: (word_class, 1.0) for k in tx.mix(spans.hash, 30).tolist()}
    keys = np.array(sorted(table), np.uint64)
    return Lexicon(keys, np.array([table[k][0] for k in keys.tolist()]), np.array([table[k][1] for k in keys.tolist()]))


@dataclass
class Grammar:
    lexicon: Lexicon
    mean: np.ndarray
    spread: np.ndarray
    model: logistic.Logistic

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.model.probabilities((findings(texts, self.lexicon) - self.mean) / self.spread)[:, 1]


def fit(documents: DataFrame, labels: DataFrame, rows: int = LEXICON_ROWS) -> Grammar:
    """A grammar from ``labels`` (``doc_id, toxic``): at most ``rows`` toxic and as many other documents for the
    lexicon, and ``rows`` more of the mixed rest for the weights."""
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").alias("label"))
    # Half of the labels teach the words and half the weights, so that words learnt by chance get no weight.
    words = F.pmod(F.xxhash64("doc_id", F.lit("words")), F.lit(2)) == 0
    each = [logistic.sample(documents, known.where(words & (F.col("label") == i)), rows) for i in (0, 1)]
    lexicon = learn_lexicon(each[0].unionByName(each[1]))
    x, y = logistic.collect_features(logistic.sample(documents, known.where(~words), rows), lambda s: findings(s.column("text"), lexicon), N_FEATURES)
    mean, spread = (x.mean(0), x.std(0) + 1e-2) if len(x) else (np.zeros(N_FEATURES), np.ones(N_FEATURES))
    return Grammar(lexicon, mean, spread, logistic.fit(((x - mean) / spread).astype(np.float32), y, 2))


def score(documents: DataFrame, grammar: Grammar) -> DataFrame:
    """One row per document: ``doc_id`` and ``score`` from 0 to 1."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in tx.slices(batches):
            yield tx.batch_of("doc_id long, score double", [s.column("doc_id"), grammar.scores(s.column("text"))])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rows, "doc_id long, score double")
