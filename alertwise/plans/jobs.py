"""Named jobs over a data folder.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the input
tables as ``<name>.parquet`` (``tx_messages``, ``tx_history``,
``alert_lines``), and returns a DataFrame. Jobs that write files (alert
folders, stream checkpoints) put them in a new folder under the session's
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertwise.functions.coerce import event_time
from alertwise.operators import cleaning, customers, erasure, population, quality, reports, scoring
from alertwise.schema import ALERT_COLUMNS
from alertwise.session import new_work_dir
from alertwise.sources import archive, messages, tables
from alertwise.streaming import alert_job, bursts, history, live, records


# ---- inputs ------------------------------------------------------------------


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_transactions(spark, tables.table_path(data_dir, "tx_history"))


def raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_messages(spark, tables.table_path(data_dir, "tx_messages"))


def alert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_alert_lines(spark, tables.table_path(data_dir, "alert_lines"))


def archived_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert archive's rows, typed (tolerant read)."""
    return archive.parse_alert_lines(alert_lines(spark, data_dir))


# ---- archive reads and reports -------------------------------------------------


def load_alert_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return archived_alerts(spark, data_dir)


def load_alert_archive_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.strict_file_report(alert_lines(spark, data_dir))


def compact_alert_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the archive's many small files as one table by event date, copies of a file
    counting once, and return it."""
    path = new_work_dir(spark, "alert-table")
    archive.write_alert_table(archive.parse_alert_lines(alert_lines(spark, data_dir), copies=False), path)
    return archive.read_alert_table(spark, path)


def alert_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.alert_count(archived_alerts(spark, data_dir))


def mean_alert_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mean_amount(archived_alerts(spark, data_dir))


def median_alert_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.median_amount(archived_alerts(spark, data_dir))


def approx_median_alert_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_median_amount(archived_alerts(spark, data_dir))


def max_alert_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.max_amount(archived_alerts(spark, data_dir))


def level_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.level_kpis(archived_alerts(spark, data_dir))


def _written_reports(spark: SparkSession, alerts: DataFrame, build, headline: str) -> Optional[DataFrame]:
    """Write all reports that ``build`` makes of the alerts, each to its own folder, and
    return the one named ``headline``; None when there are no alerts to report on."""
    shared = alerts.persist()
    try:
        path = new_work_dir(spark, "reports")
        found = build(shared)
        for name, report in found.items():
            report.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{headline}") if found else None
    finally:
        shared.unpersist()


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every dashboard report from one read of the archive; return the headline figures."""
    alerts = archived_alerts(spark, data_dir)
    return _written_reports(spark, alerts, reports.dashboard, "kpis") or reports.dashboard_kpis(alerts)


def notebook_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every notebook report, with the numbers of files and rows read, from one
    read of the archive; return the summary."""
    lines = alert_lines(spark, data_dir)
    alerts = archive.parse_alert_lines(lines)
    build = lambda shared: (found := reports.notebook(shared)) and {"files": archive.read_summary(lines), **found}
    return _written_reports(spark, alerts, build, "summary") or reports.notebook_summary(alerts)


def money_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.money_labels(reports.notebook_summary(archived_alerts(spark, data_dir)))


def alerts_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.alerts_by_store(archived_alerts(spark, data_dir))


def alerts_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.alerts_by_level(archived_alerts(spark, data_dir))


def alerts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.alerts_by_category(archived_alerts(spark, data_dir))


def alerts_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.alerts_by_payment_method(archived_alerts(spark, data_dir))


def alerts_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.alerts_by_user(archived_alerts(spark, data_dir))


def alerts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.alerts_by_day(archived_alerts(spark, data_dir))


def repeat_offender_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.repeat_offender_users(archived_alerts(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_share(archived_alerts(spark, data_dir))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.score_distribution(archived_alerts(spark, data_dir))


def alerts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.alerts_by_hour(archived_alerts(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.amount_histogram(archived_alerts(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.correlation_matrix(archived_alerts(spark, data_dir))


def has_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.has_alerts(archived_alerts(spark, data_dir))


def newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.newest_first(archived_alerts(spark, data_dir))


def amount_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.amount_timeline(archived_alerts(spark, data_dir))


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest alerts with the alert table's columns that the archive has: a
    column no file names is left out rather than shown empty."""
    lines = alert_lines(spark, data_dir)
    present = archive.columns_present(lines)
    if not present:
        return reports.latest_alerts(archive.parse_alert_lines(lines).limit(0))
    return reports.latest_alerts(archive.parse_alert_lines(lines).select(*present))


def preview_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.preview(archived_alerts(spark, data_dir))


def alert_archive_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.alert_archive_consistency(archived_alerts(spark, data_dir))


def union_alert_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived alerts plus fresh alerts of the stored transactions, aligned by name."""
    fresh = batch_alerts(transactions(spark, data_dir)).withColumn(
        "timestamp", event_time(F.col("timestamp"))
    )
    return reports.union_alerts(archived_alerts(spark, data_dir), fresh)


# ---- the stored transactions -----------------------------------------------------


def batch_alerts(txs: DataFrame) -> DataFrame:
    """Alerts of a transaction table, twelve columns."""
    return scoring.score_alerts(txs)


def score_transaction_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.apply_rules(transactions(spark, data_dir))


def batch_alert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stored transactions' alerts to a new alert table and return it."""
    path = new_work_dir(spark, "alert-table")
    batch_alerts(transactions(spark, data_dir)).write.mode("append").parquet(path)
    return spark.read.parquet(path).select(*ALERT_COLUMNS)


def flag_suspicious(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.flag_suspicious(transactions(spark, data_dir))


def suspicion_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.suspicion_crosstab(transactions(spark, data_dir))


def score_distribution_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.score_distribution_all(scoring.apply_rules(transactions(spark, data_dir)))


def level_distribution_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.level_distribution_all(scoring.apply_rules(transactions(spark, data_dir)))


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.rule_hit_counts(transactions(spark, data_dir))


def alert_rate_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.alert_rate_by_store(scoring.apply_rules(transactions(spark, data_dir)))


def alert_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.alert_rate_by_hour(scoring.apply_rules(transactions(spark, data_dir)))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.threshold_sweep(transactions(spark, data_dir))


def hour_field_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.hour_field_mismatch(transactions(spark, data_dir))


def alert_geography_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.alert_geography_drift(scoring.apply_rules(transactions(spark, data_dir)))


def missed_alerts_by_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missed_alerts_by_spelling(raw_messages(spark, data_dir))


def alert_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.file_report(alert_lines(spark, data_dir))


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages a publish of the stored transactions sends: key, value, topic."""
    return messages.messages_for_topic(transactions(spark, data_dir))


def alert_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored transactions' alerts as CSV part files and read them back."""
    path = new_work_dir(spark, "alerts-csv")
    alert_job.write_alert_files(batch_alerts(transactions(spark, data_dir)), path)
    return archive.load_alert_archive(spark, path)


def unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.unusual_amounts(transactions(spark, data_dir))


def payments_in_two_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.payments_in_two_cities(transactions(spark, data_dir))


def erase_customer(spark: SparkSession, data_dir: str, customer: str = "u001") -> DataFrame:
    """Write messages, stored transactions and archived alert files anew without the customer; return the receipt."""
    # Read as they are, so that columns no other job knows of are searched and kept too.
    stored = lambda name: spark.read.parquet(tables.table_path(data_dir, name))
    flagged = {
        "tx_messages": erasure.in_messages(stored("tx_messages"), customer),
        "tx_history": erasure.in_texts(stored("tx_history"), customer),
        "alert_lines": erasure.in_texts(stored("alert_lines"), customer, ["line"]),
    }
    return erasure.erase(spark, flagged, new_work_dir(spark, "without-customer"))


# ---- the message feed ---------------------------------------------------------------


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_messages(raw_messages(spark, data_dir))


def quarantine_unparsable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the messages that yield no transaction to their own output, and return them."""
    path = new_work_dir(spark, "quarantine")
    quality.quarantine_unparsable(raw_messages(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def clean_transaction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the messages' distinct transactions as a table, and records without any value to
    an output of their own; return the table."""
    path = new_work_dir(spark, "transactions")
    records = raw_messages(spark, data_dir)
    cleaning.useless_messages(records).write.parquet(f"{path}/set-aside")
    cleaning.clean_transactions(records).write.parquet(f"{path}/transactions")
    return spark.read.parquet(f"{path}/transactions")


def field_type_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.field_type_errors(raw_messages(spark, data_dir))


def duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_payloads(raw_messages(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.offset_gaps(raw_messages(spark, data_dir))


def event_time_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.event_time_lag(raw_messages(spark, data_dir))


def message_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = scoring.apply_rules(messages.decode_messages(raw_messages(spark, data_dir)))
    return population.score_distribution_all(scored)


def backfill_message_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch re-run of the alert job over all landed messages into a new alert folder."""
    path = new_work_dir(spark, "alerts-backfill")
    alert_job.write_alert_files(alert_job.alert_stream(raw_messages(spark, data_dir)), path)
    return archive.read_written_alerts(spark, path)


# ---- streaming -------------------------------------------------------------------------


def _message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # A file source takes folders or patterns. This pattern names the table alone, which
    # may be one file or a folder of part files.
    return messages.message_file_source(spark, tables.table_path(data_dir, "tx_messages")[:-1] + "[t]")


def score_transaction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming alert job over the landed messages until all are processed;
    return the alert folder's rows."""
    out = new_work_dir(spark, "alerts-stream")
    alert_job.run_alert_job(
        spark,
        _message_stream(spark, data_dir),
        path=out,
        checkpoint=out + "-checkpoint",
        trigger={"availableNow": True},
    )
    return archive.read_written_alerts(spark, out)


def console_alert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print each micro-batch's alerts (up to 50, untruncated) while streaming the
    landed messages; return the alerts that were streamed."""
    q = alert_job.console_sink(alert_job.alert_stream(_message_stream(spark, data_dir)), trigger={"availableNow": True})
    q.awaitTermination()
    return alert_job.alert_stream(raw_messages(spark, data_dir))


def enrich_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed messages' alerts with their customers' history in the archive into a
    folder; return its rows."""
    path = new_work_dir(spark, "alerts-with-history")
    known = history.store_history(spark, archived_alerts(spark, data_dir), f"{path}/customers")
    enriched = history.with_history(alert_job.alert_stream(_message_stream(spark, data_dir)), known)
    history.start_history_sink(enriched, f"{path}/alerts", f"{path}/checkpoint", {"availableNow": True}).awaitTermination()
    return spark.read.schema(enriched.schema).parquet(f"{path}/alerts")


def live_transaction_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed messages into the report of customers with several transactions
    within an hour; return its final state."""
    path = new_work_dir(spark, "bursts")
    found = bursts.bursts(_message_stream(spark, data_dir))
    bursts.start_burst_report(found, f"{path}/report", f"{path}/checkpoint", {"availableNow": True}).awaitTermination()
    return bursts.read_bursts(spark, f"{path}/report")


def alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed messages into notifications, one per customer, day and risk level; return those sent."""
    path = new_work_dir(spark, "notifications")
    found = records.notifications(_message_stream(spark, data_dir))
    records.start_notifications(found, f"{path}/sent", f"{path}/checkpoint", {"availableNow": True}).awaitTermination()
    return spark.read.schema(found.schema).parquet(f"{path}/sent")


def live_alert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed messages into a table of distinct alerts; return its final state."""
    path = new_work_dir(spark, "live-alerts")
    found = records.distinct_alerts(_message_stream(spark, data_dir))
    records.start_alert_table(found, f"{path}/table", f"{path}/checkpoint", {"availableNow": True}).awaitTermination()
    return records.read_alert_table(spark, f"{path}/table")


def _live(spark: SparkSession, data_dir: str, report_of) -> DataFrame:
    out = new_work_dir(spark, "live-report")
    report = report_of(alert_job.alert_stream(_message_stream(spark, data_dir)))
    q = live.start_live_report(report, out, out + "-checkpoint")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return live.read_live_report(spark, out)


def live_alert_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _live(spark, data_dir, live.live_kpis)


def live_alerts_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return _live(spark, data_dir, lambda a: live.live_counts(a, "store"))


def live_alerts_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return _live(spark, data_dir, lambda a: live.live_counts(a, "risk_level"))


def live_alerts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _live(spark, data_dir, lambda a: live.live_counts(a, "category"))


def live_alerts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return _live(spark, data_dir, lambda a: live.live_counts(a, "hour"))


def live_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return _live(spark, data_dir, lambda a: live.live_counts(a, "risk_score"))


# ---- anomaly scoring -------------------------------------------------------------------


def isolation_forest_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest anomaly score of every stored transaction (amount and hour)."""
    from alertwise.operators.anomaly import isolation_forest_anomalies as score

    return score(transactions(spark, data_dir))
