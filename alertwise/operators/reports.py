"""Reports over the alert archive: headline figures, breakdowns, distributions,
histogram, correlations and the newest alerts.

Every report takes the typed alerts (as read by the archive reader) and
returns a small DataFrame; nothing is collected to the driver. Measures skip
null and NaN amounts; grouped counts skip null keys. Global figures are one
aggregation with map-side partial results; scalars needed by a second step
(totals, the value range) travel as scalar subqueries, evaluated once and
broadcast as literals.
"""

from __future__ import annotations

from itertools import combinations
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertwise.functions.coerce import money_cents, money_whole
from alertwise.functions.rules import NIGHT_END_HOUR
from alertwise.operators.ordering import with_positions
from alertwise.operators.scoring import select_present
from alertwise.schema import ALERT_COLUMNS


def _clean_amount() -> Column:
    a = F.col("amount").cast("double")
    return F.when(~F.isnan(a), a)


def union_alerts(*frames: DataFrame) -> DataFrame:
    """UNION ALL of alert frames aligned by column name; a column missing from a
    frame is null there; repeats stay."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


# ---- headline figures -------------------------------------------------------


def alert_count(alerts: DataFrame) -> DataFrame:
    """``n``: number of alerts, repeats and rows with nulls included."""
    return alerts.agg(F.count(F.lit(1)).alias("n"))


def mean_amount(alerts: DataFrame) -> DataFrame:
    """``mean_amount``: mean of the amounts that are neither null nor NaN."""
    return alerts.agg(F.avg(_clean_amount()).alias("mean_amount"))


def max_amount(alerts: DataFrame) -> DataFrame:
    """``max_amount``: largest amount that is neither null nor NaN."""
    return alerts.agg(F.max(_clean_amount()).alias("max_amount"))


def _level_counts() -> list[Column]:
    return [
        F.count_if(F.col("risk_level") == F.lit("CRITICAL")).alias("n_critical"),
        F.count_if(F.col("risk_level") == F.lit("HIGH")).alias("n_high"),
    ]


def level_kpis(alerts: DataFrame) -> DataFrame:
    """``n_critical, n_high``: alerts at the two alerting levels (exact match)."""
    if "risk_level" not in alerts.columns:
        return alerts.agg(F.lit(0).cast("bigint").alias("n_critical"), F.lit(0).cast("bigint").alias("n_high"))
    return alerts.agg(*_level_counts())


def dashboard_kpis(alerts: DataFrame) -> DataFrame:
    """The dashboard's four headline figures in one pass: n, mean_amount, n_critical, n_high."""
    return alerts.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(_clean_amount()).alias("mean_amount"),
        *_level_counts(),
    )


def alerts_exist(alerts: DataFrame) -> bool:
    """Whether at least one alert exists: the check that gates every report
    (stops at the first row found)."""
    return not alerts.isEmpty()


def has_alerts(alerts: DataFrame) -> DataFrame:
    """``has_alerts``: whether at least one alert exists (stops at the first row found)."""
    return alerts.limit(1).agg((F.count(F.lit(1)) > 0).alias("has_alerts"))


# ---- exact and approximate median ------------------------------------------


def median_amount(alerts: DataFrame) -> DataFrame:
    """``median_amount``: exact median of the clean amounts (mean of the middle two
    for an even count); null when there are none.

    The amounts are first counted per distinct value (a hash aggregate), then the
    distinct values are ranked with cumulative counts across range partitions, so
    no single task holds all values.
    """
    values = alerts.select(_clean_amount().alias("v")).filter(F.col("v").isNotNull())
    counts = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    cum = with_positions(counts, [F.col("v").asc()], position="upto", weight="c")
    # The value count is one number, read from the checkpointed positions.
    n = cum.agg(F.max("upto")).first()[0] or 0
    # Middle positions (1-based): equal for an odd count.
    lo_pos = F.lit((n + 1) // 2)
    hi_pos = F.lit((n + 2) // 2)
    def covers(p: Column) -> Column:
        return (F.col("upto") - F.col("c") < p) & (F.col("upto") >= p)

    picked = cum.agg(
        F.max(F.when(covers(lo_pos), F.col("v"))).alias("lo"),
        F.max(F.when(covers(hi_pos), F.col("v"))).alias("hi"),
    )
    return picked.select(((F.col("lo") + F.col("hi")) / 2).cast("double").alias("median_amount"))


def approx_median_amount(alerts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``approx_median``: a stored amount whose rank is within n/accuracy of the middle.

    Uses mergeable quantile sketches, one per partition, so it costs one pass
    and bounded memory whatever the data size.
    """
    return alerts.agg(F.percentile_approx(_clean_amount(), 0.5, accuracy).alias("approx_median"))


def notebook_summary(alerts: DataFrame) -> DataFrame:
    """``n, mean_amount, median_amount, max_amount`` of the alerts."""
    head = alerts.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(_clean_amount()).alias("mean_amount"),
        F.max(_clean_amount()).alias("max_amount"),
    )
    med = median_amount(alerts).scalar()
    return head.select("n", "mean_amount", med.alias("median_amount"), "max_amount")


def money_labels(summary: DataFrame) -> DataFrame:
    """PLN labels of a summary's mean, median and maximum, as the dashboard and
    notebook show them: '1,234 PLN' for the headline mean, '1234.50 PLN' otherwise."""
    return summary.select(
        money_whole(F.col("mean_amount")).alias("kpi_mean_label"),
        money_cents(F.col("mean_amount")).alias("mean_label"),
        money_cents(F.col("median_amount")).alias("median_label"),
        money_cents(F.col("max_amount")).alias("max_label"),
    )


# ---- breakdowns -------------------------------------------------------------


def count_by(alerts: DataFrame, key: str) -> DataFrame:
    """``key, n``: alerts per non-null key value, largest first, then by key."""
    return (
        alerts.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc(key))
    )


def alerts_by_store(alerts: DataFrame) -> DataFrame:
    return count_by(alerts, "store")


def alerts_by_level(alerts: DataFrame) -> DataFrame:
    return count_by(alerts, "risk_level")


def alerts_by_category(alerts: DataFrame) -> DataFrame:
    return count_by(alerts, "category")


def alerts_by_payment_method(alerts: DataFrame) -> DataFrame:
    return count_by(alerts, "payment_method")


def alerts_by_user(alerts: DataFrame) -> DataFrame:
    """``user_id, n, share``: alerts per user, largest first, with each user's share
    of all alerts that name a user. Counting is a hash aggregate with map-side
    partial counts, so a user owning a large part of the alerts costs one row per
    map task."""
    counts = alerts.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.select("user_id", "n", (F.col("n") / total).alias("share")).orderBy(F.desc("n"), "user_id")


def alerts_by_day(alerts: DataFrame) -> DataFrame:
    """``day, risk_level, n``: alerts per event date and level, oldest first; the
    daily trend behind the amount timeline. Alerts without a readable event time
    or level are left out."""
    return (
        alerts.select(F.to_date(F.col("timestamp")).alias("day"), "risk_level")
        .filter(F.col("day").isNotNull() & F.col("risk_level").isNotNull())
        .groupBy("day", "risk_level")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("day", "risk_level")
    )


def repeat_offender_users(alerts: DataFrame, min_days: int = 2) -> DataFrame:
    """``user_id, n_alerts, n_days, first_day, last_day``: users with alerts on at
    least ``min_days`` distinct event dates, most days first.

    Alerts are counted per (user, day) first and then per user, both with
    map-side partial counts, so a user owning a large share of the alerts
    never lands whole in one task. Alerts without a readable event time count
    in ``n_alerts`` but not as a day.
    """
    per_day = (
        alerts.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", F.to_date(F.col("timestamp")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_user = per_day.groupBy("user_id").agg(
        F.sum("n").alias("n_alerts"),
        F.count("day").alias("n_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    return per_user.filter(F.col("n_days") >= F.lit(min_days)).orderBy(F.desc("n_days"), F.desc("n_alerts"), "user_id")


def category_share(alerts: DataFrame) -> DataFrame:
    """``category, n, pct``: each category's count and percentage of all alerts
    with a category (the data behind the category pie charts)."""
    counts = alerts.filter(F.col("category").isNotNull()).groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.select("category", "n", (F.lit(100.0) * F.col("n") / total).alias("pct")).orderBy(
        F.desc("n"), F.asc("category")
    )


def score_distribution(alerts: DataFrame) -> DataFrame:
    """``risk_score, n``: alerts per stored score, ascending."""
    return (
        alerts.filter(F.col("risk_score").isNotNull())
        .groupBy("risk_score")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("risk_score")
    )


def alerts_by_hour(alerts: DataFrame) -> DataFrame:
    """``hour, n, is_night``: alerts per hour field (not event time), ascending;
    hours without alerts are absent."""
    return (
        alerts.filter(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("is_night", F.col("hour") < F.lit(NIGHT_END_HOUR))
        .orderBy("hour")
    )


# ---- histogram and correlation ----------------------------------------------


def amount_histogram(alerts: DataFrame, bins: int = 30) -> DataFrame:
    """``bin, lo, hi, n``: equal-width histogram of the clean amounts, empty bins kept.

    Bins run from the minimum to the maximum (widened by 0.5 on each side when
    they are equal); each is half-open except the last, which includes the
    maximum. Bin indexes are corrected against the computed edges so that a
    value on an edge lands where the edges say, not where rounding puts it.
    """
    values = alerts.select(_clean_amount().alias("v")).filter(F.col("v").isNotNull())
    # The range is two numbers: one small aggregate job fetches them.
    mn, mx = values.agg(F.min("v"), F.max("v")).first()
    spark = alerts.sparkSession
    if mn is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, n bigint")
    if mn == mx:
        mn, mx = mn - 0.5, mx + 0.5
    lo0, hi0 = F.lit(float(mn)), F.lit(float(mx))
    width = (hi0 - lo0) / F.lit(float(bins))

    def edge(i: Column) -> Column:
        return F.when(i >= F.lit(bins), hi0).otherwise(lo0 + i.cast("double") * width)

    guess = F.least(F.greatest(F.floor((F.col("v") - lo0) / width), F.lit(0)), F.lit(bins - 1)).cast("int")
    down = F.when((guess > 0) & (F.col("v") < edge(guess)), guess - 1).otherwise(guess)
    up = F.when((down < bins - 1) & (F.col("v") >= edge(down + 1)), down + 1).otherwise(down)
    counts = values.select(up.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    # The bin list has exactly `bins` rows.
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            edge(F.col("bin")).alias("lo"),
            edge(F.col("bin") + 1).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
        .orderBy("bin")
    )


def correlation_matrix(alerts: DataFrame, cols: Sequence[str] = ("amount", "hour", "risk_score")) -> DataFrame:
    """``x, y, r``: Pearson correlation for every ordered pair of ``cols``.

    Each pair uses the rows where both values are present (NaN counts as
    missing). r is null, not an error, when fewer than two rows qualify or a
    variable is constant over them; the diagonal is 1.0 when defined.
    """

    def clean(c: str) -> Column:
        v = F.col(c).cast("double")
        return F.when(~F.isnan(v), v)

    aggs = []
    for c in cols:
        aggs.append(F.var_pop(clean(c)).alias(f"var__{c}"))
    for a, b in combinations(cols, 2):
        x, y = clean(a), clean(b)
        aggs += [
            F.regr_sxy(y, x).alias(f"sxy__{a}__{b}"),
            F.regr_sxx(y, x).alias(f"sxx__{a}__{b}"),
            F.regr_syy(y, x).alias(f"syy__{a}__{b}"),
        ]
    stats = alerts.agg(*aggs)

    def pair_r(a: str, b: str) -> Column:
        if a == b:
            return F.when(F.col(f"var__{a}") > 0, F.lit(1.0))
        if (a, b) not in set(combinations(cols, 2)):
            a, b = b, a
        den = F.sqrt(F.col(f"sxx__{a}__{b}") * F.col(f"syy__{a}__{b}"))
        return F.when(den > 0, F.col(f"sxy__{a}__{b}") / den)

    cells = [F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), pair_r(a, b).cast("double").alias("r")) for a in cols for b in cols]
    return stats.select(F.inline(F.array(*cells)))


# ---- newest alerts ---------------------------------------------------------


def newest_order(df: DataFrame) -> list[Column]:
    """Newest first by processing time, then every other alert column ascending;
    nulls last throughout."""
    order = [F.col("processed_at").desc_nulls_last()] if "processed_at" in df.columns else []
    order += [F.col(c).asc_nulls_last() for c in ALERT_COLUMNS if c != "processed_at" and c in df.columns]
    return order


def newest_first(alerts: DataFrame) -> DataFrame:
    """Every alert with ``rank``, its 1-based place newest first."""
    ranked = with_positions(alerts, newest_order(alerts), position="rank")
    return ranked.select("rank", *[c for c in ALERT_COLUMNS if c in alerts.columns])


def newest(alerts: DataFrame, k: int) -> DataFrame:
    """The ``k`` newest alerts with ``rank``. Each partition keeps its own top k
    before one task merges them, so only k rows per partition move."""
    top = alerts.orderBy(*newest_order(alerts)).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*newest_order(alerts))).cast("bigint"))


def amount_timeline(alerts: DataFrame, k: int = 300) -> DataFrame:
    """The ``k`` newest alerts with event time, amount and level: the timeline chart's data."""
    return newest(alerts, k).select("rank", "timestamp", "amount", "risk_level", "tx_id", "category", "store").orderBy("rank")


# Columns of the dashboard's alert table, in display order.
LATEST_ALERT_COLUMNS = [
    "tx_id", "user_id", "amount", "category", "store", "hour",
    "risk_score", "risk_level", "triggered_rules", "timestamp",
]


def latest_alerts(alerts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` newest alerts with the alert table's columns that the data has."""
    return select_present(newest(alerts, k), ["rank"] + LATEST_ALERT_COLUMNS).orderBy("rank")


def preview(alerts: DataFrame, k: int = 5) -> DataFrame:
    """Any ``k`` alerts, for a quick look."""
    return alerts.limit(k)


# ---- report bundles -----------------------------------------------------------


def dashboard(alerts: DataFrame) -> dict[str, DataFrame]:
    """Every dashboard report from one read of the archive.

    Persist ``alerts`` before, and release them once the reports are written. When
    there is no alert at all, no report is produced and the result is empty.
    """
    if not alerts_exist(alerts):
        return {}
    return {
        "kpis": dashboard_kpis(alerts),
        "alerts_by_store": alerts_by_store(alerts),
        "alerts_by_level": alerts_by_level(alerts),
        "category_share": category_share(alerts),
        "amount_timeline": amount_timeline(alerts),
        "latest_alerts": latest_alerts(alerts),
    }


def notebook(alerts: DataFrame) -> dict[str, DataFrame]:
    """Every analysis-notebook report from one read of the archive (empty when
    there are no alerts); see :func:`dashboard`."""
    if not alerts_exist(alerts):
        return {}
    return {
        "summary": notebook_summary(alerts),
        "alerts_by_level": alerts_by_level(alerts),
        "alerts_by_category": alerts_by_category(alerts),
        "alerts_by_store": alerts_by_store(alerts),
        "category_share": category_share(alerts),
        "score_distribution": score_distribution(alerts),
        "alerts_by_hour": alerts_by_hour(alerts),
        "amount_histogram": amount_histogram(alerts),
        "correlation_matrix": correlation_matrix(alerts),
    }
