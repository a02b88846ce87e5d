"""Alerts that a folder lost or holds too often."""

from alertwise.operators.reconcile import as_archived, differences
from alertwise.plans import jobs
from alertwise.sources import archive
from alertwise.streaming.alert_job import alert_stream, write_alert_files


def test_complete_folder_and_faulty_ones(spark, sf001, scratch):
    alerts = alert_stream(jobs.raw_messages(spark, sf001))
    expected = as_archived(alerts)
    write_alert_files(alerts, f"{scratch}/whole")
    found = as_archived(archive.read_written_alerts(spark, f"{scratch}/whole"))
    assert differences(expected, found).count() == 0
    some = found.where("hour < 3")
    rows = differences(expected, found.where("hour is null or hour >= 3")).collect()
    assert rows and all(r.hour < 3 and r.n_found == 0 for r in rows) and sum(r.n_expected for r in rows) == some.count()
    rows = differences(expected, found.unionByName(some)).collect()
    assert all(r.n_found == 2 * r.n_expected for r in rows) and sum(r.n_expected for r in rows) == some.count()
