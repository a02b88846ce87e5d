"""The streaming alert job: messages -> parse -> score -> alerts -> CSV files and console.

The stream is stateless: every micro-batch is one narrow stage (decode, parse
once, score, filter) with no shuffle, so throughput scales with the number of
topic partitions. Two independent queries read the source: ``alerts-csv``
appends part files (each with a header) to the alert folder and records its
progress in a checkpoint, so a restart resumes from the saved offsets and the
file sink's commit log keeps any alert from being written twice;
``alerts-console`` prints each batch's alerts for watching the stream live.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from alertwise.functions.rules import ALERT_THRESHOLD, DEFAULT_RULES, Rule
from alertwise.operators.scoring import score_alerts
from alertwise.sources.messages import decode_messages

CSV_QUERY_NAME = "alerts-csv"
CONSOLE_QUERY_NAME = "alerts-console"
CONSOLE_ROWS = 50

# CSV options used for writing alerts and expected when reading them back:
# keep blanks around text, write empty strings as "" and nulls as nothing.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}


def alert_stream(
    raw: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    threshold: int = ALERT_THRESHOLD,
) -> DataFrame:
    """Alerts from a DataFrame of messages (streaming or not) with a binary ``value``."""
    return score_alerts(decode_messages(raw), rules, threshold)


def _with_trigger(writer, trigger: Optional[dict]):
    return writer.trigger(**trigger) if trigger else writer


def console_sink(
    alerts: DataFrame,
    num_rows: int = CONSOLE_ROWS,
    truncate: bool = False,
    trigger: Optional[dict] = None,
    checkpoint: Optional[str] = None,
) -> StreamingQuery:
    """Print up to ``num_rows`` alerts of each micro-batch, untruncated.

    Only the rows printed leave the executors, however large the batch is.
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}")
        batch.show(num_rows, truncate=truncate)

    writer = alerts.writeStream.outputMode("append").queryName(CONSOLE_QUERY_NAME).foreachBatch(show)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start()


def csv_sink(alerts: DataFrame, path: str, checkpoint: str, trigger: Optional[dict] = None) -> StreamingQuery:
    """Append alerts as CSV part files with a header each, unpartitioned, checkpointed."""
    writer = (
        alerts.writeStream.outputMode("append")
        .format("csv")
        .queryName(CSV_QUERY_NAME)
        .options(**CSV_WRITE_OPTIONS)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return _with_trigger(writer, trigger).start()


def start_sinks(
    alerts: DataFrame,
    path: str,
    checkpoint: str,
    console: bool = True,
    trigger: Optional[dict] = None,
) -> list[StreamingQuery]:
    """Start the CSV query and, optionally, the console query on the same alerts."""
    queries = [csv_sink(alerts, path, checkpoint, trigger)]
    if console:
        queries.append(console_sink(alerts, trigger=trigger))
    return queries


def run_alert_job(
    spark: SparkSession,
    raw: DataFrame,
    path: str,
    checkpoint: str,
    console: bool = True,
    trigger: Optional[dict] = None,
) -> list[StreamingQuery]:
    """Run the alert job until either query stops (or, with an ``availableNow``
    trigger, until both have processed everything available)."""
    queries = start_sinks(alert_stream(raw), path, checkpoint, console=console, trigger=trigger)
    to_the_end = bool(trigger and trigger.get("availableNow"))
    try:
        # Only this job's queries count: others of the session may have ended long ago.
        running = list(queries)
        while running and (to_the_end or len(running) == len(queries)):
            running = [q for q in running if not q.awaitTermination(1)]
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    return queries


def write_alert_files(alerts: DataFrame, path: str) -> None:
    """Batch counterpart of the CSV sink: append alerts as CSV part files with headers."""
    alerts.write.mode("append").options(**CSV_WRITE_OPTIONS).csv(path)


def main(argv: Optional[Sequence[str]] = None) -> None:
    """Run the alert job against Kafka (``spark-submit ... alertwise/streaming/alert_job.py``).

    The broker list comes from ``KAFKA_BOOTSTRAP_SERVERS`` (default broker:9092)
    and the alert folder from ``--output`` or ``ALERTS_CSV_PATH``.
    """
    import argparse
    import os

    from alertwise.session import build_session
    from alertwise.sources.messages import kafka_source

    parser = argparse.ArgumentParser(description="Score transaction messages and write alerts.")
    parser.add_argument("--output", default=os.environ.get("ALERTS_CSV_PATH"), help="alert folder")
    parser.add_argument("--checkpoint", help="checkpoint folder of the CSV query (default: <output>-checkpoint)")
    parser.add_argument("--topic", default="transactions")
    parser.add_argument("--min-partitions", type=int, default=None)
    args = parser.parse_args(argv)
    if not args.output:
        parser.error("--output or ALERTS_CSV_PATH is required")
    spark = build_session(app_name="alertwise-alert-job")
    raw = kafka_source(spark, topic=args.topic, min_partitions=args.min_partitions)
    run_alert_job(spark, raw, args.output, args.checkpoint or args.output.rstrip("/") + "-checkpoint")


if __name__ == "__main__":
    main()
