"""Turn the raw message feed into a clean transaction table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertwise.functions.spelling import known_spelling
from alertwise.operators.quality import written_time
from alertwise.schema import CATEGORIES, MESSAGE_SCHEMA, PAYMENT_METHODS, STORES
from alertwise.sources.messages import parse_transactions, value_text

CLEAN_COLUMNS = ["tx_id", "user_id", "amount", "category", "store", "payment_method", "hour", "event_time"]


def _cleaned(messages: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Each record's columns ``keep`` (as ``_record``) and its eight clean values."""
    text = messages.select(F.struct(*keep).alias("_record"), value_text(messages).alias("json"))
    parsed = parse_transactions(text, keep=("_record",))
    known = {"category": CATEGORIES, "store": STORES, "payment_method": PAYMENT_METHODS}
    spelt = parsed.withColumns({c: known_spelling(F.col(c), values) for c, values in known.items()})
    return spelt.withColumn("event_time", written_time(F.col("timestamp"))).select("_record", *CLEAN_COLUMNS)


def _useless() -> Column:
    return reduce(Column.__and__, [F.col(c).isNull() for c in CLEAN_COLUMNS])


def clean_transactions(messages: DataFrame) -> DataFrame:
    """Distinct transactions with known values spelt one way, a typed ``event_time``, and ``first_seen``, their earliest broker time.

    Records equal in all eight values are one transaction, null being equal to null and NaN
    to NaN; an id alone identifies nothing. Records without any value are left out.
    """
    found = _cleaned(messages, ("timestamp",)).where(~_useless())
    return found.groupBy(*CLEAN_COLUMNS).agg(F.min("_record.timestamp").alias("first_seen"))


def useless_messages(messages: DataFrame) -> DataFrame:
    """The records that :func:`clean_transactions` leaves out, unchanged."""
    return _cleaned(messages, tuple(f.name for f in MESSAGE_SCHEMA.fields)).where(_useless()).select("_record.*")
