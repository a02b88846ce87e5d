"""Customers with several transactions within one hour, kept current as messages arrive.

Stolen cards are often used in quick succession, which rules on single transactions cannot
see. A re-sent message would look like a second payment, so messages are reduced to distinct
transactions first. Both steps keep state by event time and without a watermark: a message
counts however late it comes, and neither the order of messages nor the cut of micro-batches
changes the result. The state therefore grows with the stream; ``since`` bounds it where old
events no longer matter. It is kept on the executors' disks, not in their memory. The six windows
of a customer that start within one clock hour share a row of it, so a transaction changes two rows at most.

Each micro-batch writes only the windows of the rows that it changed, as a folder of its own with a commit
mark. Readers take the newest row of every customer and window.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alertwise.operators.quality import written_time
from alertwise.schema import TRANSACTION_COLUMNS
from alertwise.session import state_on_disk
from alertwise.sources.messages import decode_messages
from alertwise.streaming.live import REFRESH, finished_refreshes

#: Windows last an hour, and so many start in each clock hour.
STARTS = 6
MIN_TRANSACTIONS = 3


def distinct_transactions(messages: DataFrame) -> DataFrame:
    """The messages' transactions, each once however often it was sent; streaming or batch."""
    # Adding zero turns -0.0 into 0.0, which a stream would otherwise tell apart.
    return decode_messages(messages).withColumn("amount", F.col("amount") + F.lit(0.0)).dropDuplicates(TRANSACTION_COLUMNS)


def bursts(messages: DataFrame, min_transactions: int = MIN_TRANSACTIONS, since: Optional[Column] = None) -> DataFrame:
    """``user_id, window_start, n_transactions, total_amount`` of windows with enough distinct transactions.

    Windows last an hour and start every ten minutes. Transactions without a customer or a
    readable time are left out, and with ``since`` those before that time. Amounts that are
    null or NaN count as transactions but not in the total, which is null without any other.
    """
    at = written_time(F.col("timestamp"))
    placed = distinct_transactions(messages).select("user_id", "amount", at.alias("event_time")).where("user_id is not null and event_time is not null")
    if since is not None:
        placed = placed.where(F.col("event_time") >= since)
    # Windows that start within an hour hold events of two hours.
    placed = placed.select("user_id", "amount", "event_time", F.window("event_time", "2 hours", "1 hour")["start"].alias("hour"))
    later = F.col("event_time") >= F.col("hour") + F.expr("interval 1 hour")
    part = F.floor(F.minute("event_time") * STARTS / 60) + F.when(later, STARTS).otherwise(0)
    placed = placed.select("user_id", "hour", F.when(~F.isnan("amount"), F.col("amount")).alias("amount"), part.alias("part")).where(F.col("part") < 2 * STARTS - 1)
    inside = [F.col("part").between(i, i + STARTS - 1) for i in range(STARTS)]
    counts = [F.count_if(x).alias(f"n_{i}") for i, x in enumerate(inside)] + [F.sum(F.when(x, F.col("amount"))).alias(f"total_{i}") for i, x in enumerate(inside)]
    start = lambda i: F.col("hour") + F.expr(f"interval {60 // STARTS * i} minutes")
    windows = F.array(*[F.struct(start(i).alias("window_start"), F.col(f"n_{i}").alias("n_transactions"), F.col(f"total_{i}").alias("total_amount")) for i in range(STARTS)])
    enough = F.filter(windows, lambda w: w["n_transactions"] >= max(min_transactions, 1))
    return placed.groupBy("user_id", "hour").agg(*counts).select("user_id", F.inline(enough))


def start_burst_report(found: DataFrame, path: str, checkpoint: str, trigger: Optional[dict] = None) -> StreamingQuery:
    """Keep a streaming :func:`bursts` result current in a folder: one subfolder per micro-batch with the rows it changed."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/refresh={batch_id}")

    writer = found.writeStream.queryName("transaction-bursts").outputMode("update").option("checkpointLocation", checkpoint)
    with state_on_disk(found.sparkSession):
        return writer.foreachBatch(publish).trigger(**(trigger or REFRESH)).start()


def read_bursts(spark: SparkSession, path: str) -> DataFrame:
    """The present state of the report in ``path``: the newest row of every customer and window."""
    schema = "user_id string, window_start timestamp_ntz, n_transactions bigint, total_amount double, refresh long"
    changes = finished_refreshes(spark, path, schema)
    newest = Window.partitionBy("user_id", "window_start").orderBy(F.desc("refresh"))
    return changes.withColumn("_place", F.row_number().over(newest)).where("_place = 1").drop("_place", "refresh")
