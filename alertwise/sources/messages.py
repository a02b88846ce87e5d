"""Transaction messages: decode, parse, flatten, encode, and the Kafka endpoints.

Only a message's ``value`` bytes matter. They hold one UTF-8 JSON object with
the eight transaction fields. Parsing is Spark's ``from_json`` in permissive
mode: a field of the wrong type becomes null and the others survive; input
that is not exactly one JSON object gives all eight fields null, never an error.

The struct is flattened with ``inline(array(...))`` rather than ``select("t.*")``:
with the latter, Catalyst copies the parse into every field reference and into
pushed-down filters, parsing each message many times.
"""

from __future__ import annotations

import os
from typing import Optional

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertwise.schema import (
    DEFAULT_TOPIC,
    MESSAGE_SCHEMA,
    RAW_TRANSACTION_SCHEMA,
    TRANSACTION_COLUMNS,
    TRANSACTION_SCHEMA,
)

DEFAULT_BOOTSTRAP_SERVERS = "broker:9092"
BOOTSTRAP_ENV = "KAFKA_BOOTSTRAP_SERVERS"


def value_text(df: DataFrame, column: str = "value") -> Column:
    """The message bytes as UTF-8 text (null for a null value)."""
    return F.col(column).cast("string")


def decode_value(df: DataFrame) -> DataFrame:
    """Keep only the message text as ``json``; key, offset and broker time are dropped."""
    return df.select(value_text(df).alias("json"))


def _one_object(text: Column, schema: T.StructType) -> Column:
    """The JSON object that ``text`` holds, null for anything else or more.

    ``from_json`` stops at the end of the first object and ignores what follows. So the
    text is read as the first element of an array that a second, empty object closes:
    only with exactly one value in the text does the array have two elements.
    """
    both = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), T.ArrayType(schema), {"allowSingleQuotes": "false"})
    # The array is bound to a name so that it is parsed once for both uses.
    return F.transform(F.array(both), lambda x: F.when(F.size(x) == 2, F.get(x, 0)))


def parse_transactions(df: DataFrame, keep: tuple[str, ...] = (), text_column: str = "json") -> DataFrame:
    """Parse the JSON text column into the eight typed transaction columns.

    One output row per input row; ``keep`` names input columns carried along
    in front of the transaction fields.
    """
    # A null value yields a null struct; substitute an all-null struct so the row survives.
    empty = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in TRANSACTION_SCHEMA.fields])
    rows = F.transform(_one_object(F.col(text_column), TRANSACTION_SCHEMA), lambda x: F.coalesce(x, empty))
    return df.select(*keep, F.inline(rows))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Raw messages to typed transactions: one row per record, bad input as nulls."""
    return parse_transactions(decode_value(messages))


def encode_json(df: DataFrame) -> DataFrame:
    """Transactions to unkeyed messages: ``key`` null, ``value`` UTF-8 JSON of the
    eight fields in schema order (null fields written as JSON null)."""
    payload = F.to_json(
        F.struct(*[F.col(c) for c in TRANSACTION_COLUMNS]),
        {"ignoreNullFields": "false", "allowNonNumericNumbers": "true"},
    )
    return df.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(payload, "UTF-8").alias("value"),
    )


def bootstrap_servers(servers: Optional[str] = None) -> str:
    """Broker list: the argument, else the environment, else the default broker."""
    return servers or os.environ.get(BOOTSTRAP_ENV) or DEFAULT_BOOTSTRAP_SERVERS


def kafka_source(
    spark: SparkSession,
    servers: Optional[str] = None,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "latest",
    fail_on_data_loss: bool = False,
    min_partitions: Optional[int] = None,
    max_offsets_per_trigger: Optional[int] = None,
) -> DataFrame:
    """Streaming DataFrame over one Kafka topic, starting at the newest offsets and
    carrying on past lost offsets. Needs the spark-sql-kafka connector on the classpath.

    ``min_partitions`` lets Spark split the offset range of a busy topic
    partition over several tasks, so one hot partition does not bound the
    micro-batch time; ``max_offsets_per_trigger`` caps a micro-batch's size
    when catching up on a backlog.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers(servers))
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def message_file_source(
    spark: SparkSession,
    folder: str,
    name_glob: str = "*.parquet",
    max_files_per_trigger: Optional[int] = None,
) -> DataFrame:
    """Streaming DataFrame over landed messages: Parquet files with the Kafka source's
    columns in ``folder`` whose names match ``name_glob``. New files are picked up
    as they land; a stand-in for the topic that replays landed records.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet").option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def publish_messages(df: DataFrame, servers: Optional[str] = None, topic: str = DEFAULT_TOPIC) -> None:
    """Send transactions to a Kafka topic as unkeyed JSON messages.

    A batch write returns only after every message is acknowledged, which is
    the flush before ending.
    """
    (
        encode_json(df)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers(servers))
        .option("topic", topic)
        .save()
    )


def messages_for_topic(df: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The rows a topic write sends: key, value and topic for each transaction."""
    return encode_json(df).withColumn("topic", F.lit(topic))


def raw_fields(df: DataFrame, text_column: str = "json") -> DataFrame:
    """Parse the JSON text twice in one projection: typed (``t``) and every field as
    raw text (``r``). A field present with a value has a non-null raw text."""
    return df.select(
        "*",
        F.get(_one_object(F.col(text_column), TRANSACTION_SCHEMA), 0).alias("t"),
        F.get(_one_object(F.col(text_column), RAW_TRANSACTION_SCHEMA), 0).alias("r"),
    )
