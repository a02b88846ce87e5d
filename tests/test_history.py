"""Alerts with their customer's archive record."""

import os

import pytest

from alertwise.plans import jobs
from alertwise.schema import ALERT_COLUMNS, ALERT_SCHEMA, ARCHIVED_ALERT_SCHEMA
from alertwise.streaming import history
from tests.compare import as_multiset

SAME = [c for c in ALERT_COLUMNS if c != "processed_at"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_alert_comes_with_its_customers_counts(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    known = {}
    for r in jobs.load_alert_archive(spark, data_dir).collect():
        n, critical, last = known.get(r.user_id, (0, 0, None))
        known[r.user_id] = (n + 1, critical + (r.risk_level == "CRITICAL"), max(filter(None, (last, r.timestamp)), default=None))
    known.pop(None, None)
    got = jobs.enrich_alert_stream(spark, data_dir).collect()
    assert as_multiset(got, SAME) == as_multiset(jobs.backfill_message_alerts(spark, data_dir).collect(), SAME)
    for r in got:
        assert (r.archived_alerts, r.archived_critical, r.last_alert_time) == known.get(r.user_id, (0, 0, None))
    assert len({r.archived_alerts for r in got}) > 1


def test_unknown_and_missing_customers_stay(spark):
    alerts = spark.createDataFrame([("TX1", u, *[None] * 10) for u in ("u1", "u2", None)], ALERT_SCHEMA)
    archived = spark.createDataFrame([("TX9", u, *[None] * 10) for u in ("u1", "u1", None)], ARCHIVED_ALERT_SCHEMA)
    rows = history.with_history(alerts, history.customer_history(archived)).collect()
    assert {(r.user_id, r.archived_alerts, r.archived_critical, r.last_alert_time) for r in rows} == {("u1", 2, 0, None), ("u2", 0, 0, None), (None, 0, 0, None)}
