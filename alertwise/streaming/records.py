"""Alerts together with the message records that carried them.

Two live outputs build on them: notifications, one per customer, day and level, and a table of
distinct alerts that takes the place of a folder in which re-sent messages count twice. Both keep
state without a watermark, so that late and re-sent messages change nothing; it grows with the
number of distinct customers and days, or of distinct alerts and records.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alertwise.operators.scoring import apply_rules, filter_alerts
from alertwise.schema import ALERT_COLUMNS, ALERT_SCHEMA, TRANSACTION_COLUMNS
from alertwise.sources.messages import parse_transactions, value_text
from alertwise.streaming.live import REFRESH, finished_refreshes

RECORD = ("topic", "partition", "offset", "timestamp")
NOTIFIED = ["user_id", "alert_date", "risk_level"]


def alert_records(messages: DataFrame) -> DataFrame:
    """The messages' alerts, twelve columns, and the ``_record`` each came with; streaming or batch."""
    text = messages.select(F.struct(*RECORD).alias("_record"), value_text(messages).alias("json"))
    return filter_alerts(apply_rules(parse_transactions(text, keep=("_record",)))).select("_record", *ALERT_COLUMNS)


def notifications(messages: DataFrame) -> DataFrame:
    """The first alert of each customer, UTC day of arrival and risk level.

    Alerts without a customer are notified as if they were one more customer's.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("_record.timestamp") / 86400).cast("int"))
    first = alert_records(messages).withColumn("alert_date", day).dropDuplicates(NOTIFIED)
    return first.select(*NOTIFIED, "tx_id", "amount", "category", "store", "triggered_rules")


def start_notifications(found: DataFrame, path: str, checkpoint: str, trigger: Optional[dict] = None) -> StreamingQuery:
    """Append streaming :func:`notifications` to a Parquet folder, each once, also after a restart."""
    writer = found.writeStream.queryName("alert-notifications").outputMode("append").format("parquet").option("path", path)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or REFRESH)).start()


def distinct_alerts(messages: DataFrame) -> DataFrame:
    """Alerts that are equal in all transaction columns as one row, with the number of records that carried
    them and the earliest and latest arrival. A record that was read twice counts once."""
    # Adding zero turns -0.0 into 0.0, which a stream would otherwise tell apart.
    once = alert_records(messages).withColumns({"amount": F.col("amount") + F.lit(0.0), **{f"_{c}": F.col(f"_record.{c}") for c in RECORD}})
    once = once.dropDuplicates(["_topic", "_partition", "_offset"])
    same = [c for c in ALERT_COLUMNS if c != "processed_at"]
    counts = F.count("*").alias("n_records"), F.min("_timestamp").alias("first_seen"), F.max("_timestamp").alias("last_seen")
    return once.groupBy(*same).agg(F.max("processed_at").alias("processed_at"), *counts).select(*ALERT_COLUMNS, "n_records", "first_seen", "last_seen")


def start_alert_table(found: DataFrame, path: str, checkpoint: str, trigger: Optional[dict] = None) -> StreamingQuery:
    """Keep a table of streaming :func:`distinct_alerts` current: one subfolder per micro-batch with the rows it changed."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/refresh={batch_id}")

    writer = found.writeStream.queryName("alert-table").outputMode("update").option("checkpointLocation", checkpoint)
    return writer.foreachBatch(publish).trigger(**(trigger or REFRESH)).start()


def read_alert_table(spark: SparkSession, path: str) -> DataFrame:
    """The table's present state: each alert as its last finished update left it."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ALERT_SCHEMA.fields)
    changes = finished_refreshes(spark, path, f"{fields}, n_records bigint, first_seen timestamp, last_seen timestamp, refresh long")
    rest = [c for c in changes.columns if c not in TRANSACTION_COLUMNS and c != "refresh"]
    newest = changes.groupBy(*TRANSACTION_COLUMNS).agg(F.max(F.struct("refresh", *rest)).alias("_newest"))
    return newest.select(*TRANSACTION_COLUMNS, *[f"_newest.{c}" for c in rest])
