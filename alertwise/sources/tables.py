"""Stored inputs: the transaction history, landed messages and archived alert lines.

Each reader selects its columns by name and casts them to the fixed schema, so a
Parquet scan reads only those columns and later filters reach the scan.
"""

from __future__ import annotations

import os
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertwise.schema import ALERT_LINES_SCHEMA, MESSAGE_SCHEMA, TRANSACTION_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The schema's columns by name, cast only where the stored type differs."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        *[F.col(f.name) if stored.get(f.name) == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Stored transactions with the fixed eight-field schema."""
    return _conform(spark.read.parquet(path), TRANSACTION_SCHEMA)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Landed topic records with the stream source's seven columns."""
    return _conform(spark.read.parquet(path), MESSAGE_SCHEMA)


def read_alert_lines(spark: SparkSession, path: str) -> DataFrame:
    """Archived alert files as lines: file_name, line_no, line."""
    return _conform(spark.read.parquet(path), ALERT_LINES_SCHEMA)
