"""Compare an alert folder with the alerts that its messages should have given.

A job's first start skips messages that came before it, and a lost checkpoint makes it
write some alerts again. Both show as alerts held in different numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertwise.functions.coerce import event_time, to_double
from alertwise.schema import ALERT_COLUMNS

COMPARED = [c for c in ALERT_COLUMNS if c != "processed_at"]


def as_archived(alerts: DataFrame) -> DataFrame:
    """Fresh or reread alerts, their event time still text, with the types of archived ones: unreadable times and NaN amounts are null."""
    return alerts.withColumns({"timestamp": event_time(F.col("timestamp")), "amount": to_double(F.col("amount").cast("string"))})


def differences(expected: DataFrame, found: DataFrame) -> DataFrame:
    """Distinct alerts that the two sides hold in different numbers, with ``n_expected`` and ``n_found``.

    Processing times are left out; null equals null. Both sides are counted in one
    aggregation, so an alert repeated very often is a few rows when it is shuffled.
    """
    sides = expected.select(*COMPARED, F.lit(True).alias("_expected")).unionByName(found.select(*COMPARED, F.lit(False).alias("_expected")))
    counts = sides.groupBy(*COMPARED).agg(F.count_if("_expected").alias("n_expected"), F.count_if(~F.col("_expected")).alias("n_found"))
    return counts.where("n_expected != n_found")
