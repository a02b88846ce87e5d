"""New alerts together with what the alert archive knows of their customer.

The archive is reduced to one row per customer once and stored, so no micro-batch parses it
again. Joining a stream with a stored table keeps no state: every alert leaves with the
micro-batch that brings it, also when the archive doesn't know the customer.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alertwise.schema import ALERT_COLUMNS


def customer_history(archived: DataFrame) -> DataFrame:
    """Per customer of the archive: number of alerts, of critical ones, and the latest event time."""
    return archived.where("user_id is not null").groupBy("user_id").agg(
        F.count("*").alias("archived_alerts"), F.count_if(F.col("risk_level") == F.lit("CRITICAL")).alias("archived_critical"), F.max("timestamp").alias("last_alert_time")
    )


def with_history(alerts: DataFrame, history: DataFrame) -> DataFrame:
    """The alerts (streaming or batch) with their customer's history; counts are 0 without one."""
    known = history.withColumnRenamed("user_id", "_customer")
    joined = alerts.join(known, F.col("user_id") == F.col("_customer"), "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return joined.select(*ALERT_COLUMNS, count("archived_alerts"), count("archived_critical"), "last_alert_time")


def start_history_sink(enriched: DataFrame, path: str, checkpoint: str, trigger: Optional[dict] = None) -> StreamingQuery:
    """Append a streaming :func:`with_history` result to a Parquet folder, each alert once, also after a restart."""
    writer = enriched.writeStream.queryName("alerts-with-history").outputMode("append").format("parquet").option("path", path)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def store_history(spark: SparkSession, archived: DataFrame, path: str) -> DataFrame:
    """Write :func:`customer_history` and read it back."""
    customer_history(archived).write.parquet(path)
    return spark.read.parquet(path)
