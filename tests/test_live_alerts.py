"""Notifications and the table of distinct alerts, against plain versions."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from alertwise.plans import jobs
from alertwise.schema import ALERT_COLUMNS
from alertwise.sources.messages import message_file_source
from alertwise.streaming import records
from tests.compare import as_multiset, norm

SAME = [c for c in ALERT_COLUMNS if c != "processed_at"]


def carried(spark, data_dir):
    """Alerts and their records, one by one."""
    return [({c: norm(r[c]) for c in SAME}, r._record) for r in records.alert_records(jobs.raw_messages(spark, data_dir)).collect()]


def plain_table(found):
    alerts = {}
    for alert, record in found:
        alerts.setdefault(tuple(alert.values()), {})[record.topic, record.partition, record.offset] = record.timestamp
    return {a: (len(r), min(r.values()), max(r.values())) for a, r in alerts.items()}


def table(rows):
    out = {tuple(norm(r[c]) for c in SAME): (r.n_records, r.first_seen, r.last_seen) for r in rows}
    assert len(out) == len(rows) and all(r.processed_at for r in rows)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_messages(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    found = carried(spark, data_dir)
    assert as_multiset([a for a, _ in found], range(0)) or not found
    assert table(jobs.live_alert_table(spark, data_dir).collect()) == plain_table(found)
    sent = jobs.alert_notifications(spark, data_dir).collect()
    day = lambda record: record.timestamp.date()
    due = {(a["user_id"], day(r), a["risk_level"]) for a, r in found}
    assert len(sent) == len(due) and {(s.user_id, s.alert_date, s.risk_level) for s in sent} == due
    # All of a notification comes from one alert.
    parts = ("user_id", "risk_level", "tx_id", "amount", "category", "store", "triggered_rules")
    assert {(s.alert_date, *(norm(s[c]) for c in parts)) for s in sent} <= {(day(r), *(a[c] for c in parts)) for a, r in found}


def test_a_restart_and_messages_sent_again_change_nothing(spark, sf001, scratch):
    messages = jobs.raw_messages(spark, sf001).where("offset < 3000")
    for part in (F.col("offset") % 2 == 0, F.col("offset") % 3 == 0, F.lit(True)):
        messages.where(part).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = message_file_source(spark, f"{scratch}/in", max_files_per_trigger=1)
        now = {"availableNow": True}
        records.start_alert_table(records.distinct_alerts(stream), f"{scratch}/table", f"{scratch}/c1", now).awaitTermination()
        records.start_notifications(records.notifications(stream), f"{scratch}/sent", f"{scratch}/c2", now).awaitTermination()
    got = records.read_alert_table(spark, f"{scratch}/table").collect()
    assert got and table(got) == table(records.distinct_alerts(messages).collect())
    keys = lambda df: as_multiset(df.collect(), records.NOTIFIED)
    assert keys(spark.read.parquet(f"{scratch}/sent")) == keys(records.notifications(messages))
