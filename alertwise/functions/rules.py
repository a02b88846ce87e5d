"""The weighted risk rules, expressed as Spark Column predicates.

A rule is a value: a column name for its points, a label for the fired-rule
list, a predicate builder and a weight. The default rule list and the level
bands reproduce the alert job's fixed settings. Every expression is built-in,
so scoring stays inside whole-stage code generation and works unchanged on a
batch or a streaming DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert threshold: transactions scoring at least this many points become alerts.
ALERT_THRESHOLD = 3
# Amount above which a payment is large, and the lower cut for large electronics (PLN).
HIGH_AMOUNT_LIMIT = 3000
ELECTRONICS_AMOUNT_LIMIT = 1000
# Hours before this one count as night.
NIGHT_END_HOUR = 6
# Category value that marks electronics, compared exactly.
ELECTRONICS = "elektronika"


@dataclass(frozen=True)
class Rule:
    """One weighted rule: ``points`` when ``predicate()`` holds, else 0.

    A predicate that evaluates to null (a null input) counts as not fired.
    """

    column: str
    label: str
    predicate: Callable[[], Column]
    points: int

    def fired(self) -> Column:
        return F.coalesce(self.predicate(), F.lit(False))

    def points_column(self) -> Column:
        return F.when(self.predicate(), F.lit(self.points)).otherwise(F.lit(0))


def _high_amount() -> Column:
    # Spark orders NaN above every number, so a NaN amount is large.
    return F.col("amount") > F.lit(HIGH_AMOUNT_LIMIT)


def _electronics() -> Column:
    return F.col("category") == F.lit(ELECTRONICS)


def _night() -> Column:
    return F.col("hour") < F.lit(NIGHT_END_HOUR)


def _electronics_high() -> Column:
    return (F.col("amount") > F.lit(ELECTRONICS_AMOUNT_LIMIT)) & _electronics()


# The four rules in label order: column, label, predicate, points.
DEFAULT_RULES: tuple[Rule, ...] = (
    Rule("rule_high_amount", "HIGH_AMOUNT", _high_amount, 2),
    Rule("rule_electronics", "ELECTRONICS", _electronics, 1),
    Rule("rule_night", "NIGHT_TX", _night, 2),
    Rule("rule_electronics_high", "ELEC+HIGH_AMT", _electronics_high, 1),
)

# Risk level bands, checked top down: (lowest score, level); below all is LOW.
LEVEL_BANDS: tuple[tuple[int, str], ...] = ((5, "CRITICAL"), (3, "HIGH"), (1, "MEDIUM"))
LOWEST_LEVEL = "LOW"


def score_column(rules: Sequence[Rule] = DEFAULT_RULES) -> Column:
    """Sum of the rules' points; never null."""
    return reduce(lambda a, b: a + b, [r.points_column() for r in rules])


def level_column(score: Column, bands: Sequence[tuple[int, str]] = LEVEL_BANDS) -> Column:
    """First band whose lower bound the score reaches."""
    expr = None
    for lowest, level in bands:
        cond = score >= F.lit(lowest)
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return expr.otherwise(F.lit(LOWEST_LEVEL)) if expr is not None else F.lit(LOWEST_LEVEL)


def triggered_rules_column(rules: Sequence[Rule] = DEFAULT_RULES) -> Column:
    """Labels of the fired rules in rule order, joined by ', '; '' when none fired."""
    return F.concat_ws(", ", *[F.when(r.fired(), F.lit(r.label)) for r in rules])


def suspicious_column() -> Column:
    """The producer's looser marker: large amount or night hour, never null.

    Either condition alone scores only 2 points, so this flags more rows than
    the alert threshold does.
    """
    return F.coalesce(_high_amount(), F.lit(False)) | F.coalesce(_night(), F.lit(False))
