"""Scoring: rule points, score, level, fired-rule labels, alerts.

All functions take and return DataFrames and never look at whether the input
is streaming, so the alert stream and batch jobs share one definition. The
whole scoring is a single projection (no shuffle), followed by a filter for
alerts.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertwise.functions.rules import (
    ALERT_THRESHOLD,
    DEFAULT_RULES,
    LEVEL_BANDS,
    Rule,
    level_column,
    score_column,
    suspicious_column,
    triggered_rules_column,
)
from alertwise.schema import ALERT_COLUMNS


def apply_rules(
    df: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    bands: Sequence[tuple[int, str]] = LEVEL_BANDS,
    clock: Optional[Column] = None,
) -> DataFrame:
    """Add one points column per rule, then risk_score, risk_level,
    triggered_rules and processed_at.

    ``clock`` replaces the processing time (``current_timestamp()``, one value
    per query or micro-batch) when a fixed value is wanted.
    """
    score = score_column(rules)
    with_points = df.withColumns({r.column: r.points_column() for r in rules})
    return with_points.withColumns(
        {
            "risk_score": score,
            "risk_level": level_column(score, bands),
            "triggered_rules": triggered_rules_column(rules),
            "processed_at": clock if clock is not None else F.current_timestamp(),
        }
    )


def risk_score(df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Add ``risk_score``: the sum of the rules' points, never null."""
    return df.withColumn("risk_score", score_column(rules))


def risk_level(df: DataFrame, bands: Sequence[tuple[int, str]] = LEVEL_BANDS) -> DataFrame:
    """Add ``risk_level`` from an existing ``risk_score``."""
    return df.withColumn("risk_level", level_column(F.col("risk_score"), bands))


def triggered_rules(df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Add ``triggered_rules``: labels of the fired rules in rule order, ', '-joined."""
    return df.withColumn("triggered_rules", triggered_rules_column(rules))


def stamp_processed_at(df: DataFrame, clock: Optional[Column] = None) -> DataFrame:
    """Add ``processed_at``: the processing time (one value per query or
    micro-batch), or ``clock`` when a fixed value is wanted."""
    return df.withColumn("processed_at", clock if clock is not None else F.current_timestamp())


def filter_alerts(df: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Keep the rows scoring at least ``threshold``."""
    return df.filter(F.col("risk_score") >= F.lit(threshold))


def alert_columns(df: DataFrame) -> DataFrame:
    """The twelve alert columns in file order; the rule-points columns are dropped."""
    return df.select(*ALERT_COLUMNS)


def score_alerts(
    df: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    threshold: int = ALERT_THRESHOLD,
    clock: Optional[Column] = None,
) -> DataFrame:
    """Transactions to alerts: score, keep those at or above the threshold, twelve columns."""
    return alert_columns(filter_alerts(apply_rules(df, rules, clock=clock), threshold))


def flag_suspicious(df: DataFrame) -> DataFrame:
    """Add ``suspicious``: amount above 3000 (NaN included) or hour before 6; never null."""
    return df.withColumn("suspicious", suspicious_column())


def select_present(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The requested columns that exist, in the requested order."""
    present = set(df.columns)
    return df.select(*[c for c in cols if c in present])
