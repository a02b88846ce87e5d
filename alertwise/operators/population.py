"""Views of the whole transaction population under the rules, alerts and non-alerts alike.

These answer how the rules spread the data: score and level distributions,
how often each rule fires, alert rates per store, the effect of other alert
thresholds, and how the producer's looser marker relates to real alerts. Each
is a single aggregation over scored rows (one projection, then a hash
aggregate with map-side partial counts), so a hot key such as one very
active store costs nothing extra.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertwise.functions.rules import ALERT_THRESHOLD, DEFAULT_RULES, Rule, score_column
from alertwise.operators.quality import written_time
from alertwise.operators.scoring import flag_suspicious

# Thresholds compared by the sweep: every score the rules can reach, and one above.
SWEEP_THRESHOLDS = tuple(range(0, 8))


def score_distribution_all(scored: DataFrame) -> DataFrame:
    """``risk_score, risk_level, n`` over scored rows, ascending by score."""
    return scored.groupBy("risk_score", "risk_level").agg(F.count(F.lit(1)).alias("n")).orderBy("risk_score")


def level_distribution_all(scored: DataFrame) -> DataFrame:
    """``risk_level, n`` over scored rows, LOW to CRITICAL."""
    counts = scored.groupBy("risk_level").agg(F.count(F.lit(1)).alias("n"), F.min("risk_score").alias("_s"))
    return counts.orderBy("_s").drop("_s")


def rule_hit_counts(transactions: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """``rule, points, n_fired``: one row per rule, in rule order, always present."""
    fired = transactions.agg(*[F.count_if(r.fired()).alias(f"n{i}") for i, r in enumerate(rules)])
    cells = [
        F.struct(
            F.lit(r.label).alias("rule"),
            F.lit(r.points).cast("int").alias("points"),
            F.col(f"n{i}").cast("bigint").alias("n_fired"),
        )
        for i, r in enumerate(rules)
    ]
    return fired.select(F.inline(F.array(*cells)))


def alert_rate_by_store(scored: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """``store, n_transactions, n_alerts, alert_rate`` per non-null store."""
    return (
        scored.filter(F.col("store").isNotNull())
        .groupBy("store")
        .agg(
            F.count(F.lit(1)).alias("n_transactions"),
            F.count_if(F.col("risk_score") >= F.lit(threshold)).alias("n_alerts"),
        )
        .withColumn("alert_rate", F.col("n_alerts") / F.col("n_transactions"))
        .orderBy(F.desc("n_transactions"), "store")
    )


def threshold_sweep(
    transactions: DataFrame,
    thresholds: Sequence[int] = SWEEP_THRESHOLDS,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """``threshold, n_alerts, share``: how many rows would alert at each threshold.

    One pass: a conditional count per threshold in a single aggregate.
    """
    score = score_column(rules)
    counts = transactions.select(score.alias("s")).agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("s") >= F.lit(t)).alias(f"t{t}") for t in thresholds],
    )
    cells = [
        F.struct(
            F.lit(t).cast("int").alias("threshold"),
            F.col(f"t{t}").cast("bigint").alias("n_alerts"),
            F.when(F.col("total") > 0, F.col(f"t{t}") / F.col("total")).alias("share"),
        )
        for t in thresholds
    ]
    return counts.select(F.inline(F.array(*cells)))


def suspicion_crosstab(transactions: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """``suspicious, is_alert, n``: the looser marker against real alerts."""
    marked = flag_suspicious(transactions).select(
        "suspicious", (score_column() >= F.lit(threshold)).alias("is_alert")
    )
    return marked.groupBy("suspicious", "is_alert").agg(F.count(F.lit(1)).alias("n")).orderBy("suspicious", "is_alert")


def alert_geography_drift(scored: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Per store, rows, alerts and alert share in each half of the period, and the change of the share.

    The period runs from the first to the last date written in any row; a date nearer to
    the last one is in the second half. Rows without a store or a readable date don't count.
    """
    dated = scored.select("store", F.to_date(written_time(F.col("timestamp"))).alias("day"), (F.col("risk_score") >= threshold).alias("alert"))
    period = dated.agg(F.min("day").alias("from"), F.max("day").alias("to"))  # one row
    second = F.datediff("to", "day") < F.datediff("day", "from")
    halves = dated.filter(F.col("store").isNotNull() & F.col("day").isNotNull()).crossJoin(F.broadcast(period)).withColumn("second", second)
    counts = halves.groupBy("store").agg(
        F.count_if(~F.col("second")).alias("n_first"),
        F.count_if(~F.col("second") & F.col("alert")).alias("alerts_first"),
        F.count_if(F.col("second")).alias("n_second"),
        F.count_if(F.col("second") & F.col("alert")).alias("alerts_second"),
    )
    share = lambda half: F.try_divide(f"alerts_{half}", f"n_{half}")
    return counts.select(
        "store", "n_first", "alerts_first", share("first").alias("share_first"),
        "n_second", "alerts_second", share("second").alias("share_second"),
        (share("second") - share("first")).alias("share_change"),
    )


def alert_rate_by_hour(scored: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """``hour, n_transactions, n_alerts, alert_rate`` per non-null hour field:
    how strongly the night rule drives the alert load."""
    return (
        scored.filter(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("n_transactions"),
            F.count_if(F.col("risk_score") >= F.lit(threshold)).alias("n_alerts"),
        )
        .withColumn("alert_rate", F.col("n_alerts") / F.col("n_transactions"))
        .orderBy("hour")
    )
