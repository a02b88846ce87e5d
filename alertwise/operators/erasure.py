"""Erase one customer's data on request."""

from __future__ import annotations

import re
from functools import reduce
from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertwise.sources.messages import parse_transactions, value_text


def names_customer(text: Column, customer: str) -> Column:
    """Whether the text holds the customer's id, not as part of a longer word or number; never null."""
    alone = f"(?<![A-Za-z0-9]){re.escape(customer)}(?![A-Za-z0-9])"
    return F.coalesce(text.rlike(alone), F.lit(False))


def in_messages(messages: DataFrame, customer: str) -> DataFrame:
    """The messages with a flag ``_erased``: their text names the customer, or their parsed ``user_id`` does, which may be written with escapes."""
    text = messages.select(F.struct(*messages.columns).alias("_record"), value_text(messages).alias("json"))
    parsed = parse_transactions(text.withColumn("_named", names_customer(F.col("json"), customer)), keep=("_record", "_named"))
    return parsed.select("_record.*", (F.col("_named") | names_customer(F.col("user_id"), customer)).alias("_erased"))


def in_texts(table: DataFrame, customer: str, columns: Optional[Sequence[str]] = None) -> DataFrame:
    """The rows with a flag ``_erased``: one of the columns, by default of all text columns, names the customer."""
    columns = columns or [name for name, kind in table.dtypes if kind == "string"]
    texts = [names_customer(F.col(name), customer) for name in columns]
    return table.withColumn("_erased", reduce(Column.__or__, texts, F.lit(False)))


def erase(spark: SparkSession, flagged: dict[str, DataFrame], path: str) -> DataFrame:
    """Write each table anew, as ``<path>/<name>.parquet``, without its ``_erased`` rows; return a receipt
    with the rows before and the rows removed. What is left stays as it was, repeats and nulls included."""
    receipts = []
    for name, table in flagged.items():
        table.where("not _erased").drop("_erased").write.parquet(f"{path}/{name}.parquet")
        receipts.append(table.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"), F.count_if("_erased").alias("n_removed")))
    return reduce(DataFrame.unionByName, receipts)
