"""What is usual for a customer, and what two people with one account do."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertwise.functions.spelling import known_spelling
from alertwise.operators.quality import written_time
from alertwise.schema import STORES


def payments(transactions: DataFrame, *more: str) -> DataFrame:
    """``tx_id, user_id, event_time, amount`` and columns ``more`` of transactions with a customer, a readable time and a finite amount above 0."""
    placed = transactions.select("tx_id", "user_id", written_time(F.col("timestamp")).alias("event_time"), "amount", *more)
    return placed.where((F.col("amount") > 0) & (F.col("amount") < float("inf")) & F.col("user_id").isNotNull() & F.col("event_time").isNotNull())


def unusual_amounts(transactions: DataFrame) -> DataFrame:
    """Each payment with the number and mean amount of its customer's earlier ones, and how many times that mean it is.

    Payments of the same second don't count for each other; without earlier ones the mean
    and the ratio are null.

    A customer's payments are summed per hour first and these few sums added up over time. Only
    the payments within one hour are then ordered one by one, so a customer with a large part
    of all payments spreads over as many tasks as there are hours.
    """
    hourly = payments(transactions).withColumn("hour", F.date_trunc("hour", "event_time"))
    before = lambda c: F.sum(c).over(Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    sums = hourly.groupBy("user_id", "hour").agg(F.count("*").alias("_n"), F.sum("amount").alias("_sum"))
    sums = sums.select("user_id", "hour", before("_n").alias("_n_hours"), before("_sum").alias("_sum_hours"))
    second = F.minute("event_time") * 60 + F.second("event_time")
    inside = Window.partitionBy("user_id", "hour").orderBy("_second").rangeBetween(Window.unboundedPreceding, -1)
    found = hourly.join(sums, ["user_id", "hour"]).withColumn("_second", second)
    total = lambda hours, now: F.coalesce(hours, F.lit(0)) + F.coalesce(now, F.lit(0))
    found = found.withColumns({"n_before": total(F.col("_n_hours"), F.count("*").over(inside)), "_total": total(F.col("_sum_hours"), F.sum("amount").over(inside))})
    mean = F.when(F.col("n_before") > 0, F.col("_total") / F.col("n_before"))
    found = found.withColumn("mean_before", mean)
    return found.select("tx_id", "user_id", "event_time", "amount", F.col("n_before").cast("long").alias("n_before"), "mean_before", (F.col("amount") / F.col("mean_before")).alias("times_usual"))


def payments_in_two_cities(transactions: DataFrame) -> DataFrame:
    """Payments whose customer also paid in another city in the same second or up to an hour before, with these ``other_stores``.

    Stores count in any spelling; those that are no known city are left out.

    Payments are ordered only within a customer's full hour. Of the hour before, the last payment
    in each city says enough, so a customer with a large part of all payments spreads over as
    many tasks as there are hours, and no pairs of payments are made.
    """
    cities = sorted(STORES)
    placed = payments(transactions, "store").withColumn("store", known_spelling(F.col("store"), cities)).where(F.col("store").isin(cities))
    # Seconds by the wall clock, which no time zone of the session can shift.
    at = F.unix_date(F.to_date("event_time")).cast("long") * 86400 + F.hour("event_time") * 3600 + F.minute("event_time") * 60 + F.second("event_time")
    placed = placed.withColumn("_at", at).withColumn("_hour", F.floor(F.col("_at") / 3600))
    last_in = lambda city: F.max(F.when(F.col("store") == city, F.col("_at")))
    before = placed.groupBy("user_id", (F.col("_hour") + 1).alias("_hour")).agg(*[last_in(c).alias(f"_before_{i}") for i, c in enumerate(cities)])
    so_far = Window.partitionBy("user_id", "_hour").orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    found = placed.join(before, ["user_id", "_hour"], "left").withColumns({f"_now_{i}": last_in(c).over(so_far) for i, c in enumerate(cities)})
    paid = lambda i: F.col(f"_now_{i}").isNotNull() | F.coalesce(F.col(f"_before_{i}") >= F.col("_at") - 3600, F.lit(False))
    others = F.array_compact(F.array(*[F.when(paid(i) & (F.col("store") != c), F.lit(c)) for i, c in enumerate(cities)]))
    return found.withColumn("other_stores", others).where(F.size("other_stores") > 0).select("tx_id", "user_id", "event_time", "amount", "store", "other_stores")
