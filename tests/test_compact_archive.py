"""The compacted alert table, and what counts as a line of an alert file."""

import os

import pytest
from pyspark.sql import functions as F

from alertwise.plans import jobs
from alertwise.schema import ALERT_COLUMNS
from alertwise.sources import archive
from tests.compare import as_multiset
from tests.test_archive import HEADER, ROW

DATED = [*ALERT_COLUMNS, "event_date"]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_files_reported_as_loaded_add_up_to_the_rows_read(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    report = jobs.alert_file_report(spark, data_dir).collect()
    assert sum(r.n_rows for r in report if r.status == "loaded") == jobs.load_alert_archive(spark, data_dir).count()
    strict = jobs.load_alert_archive_strict(spark, data_dir)
    if any(r.status == "unreadable" for r in report):
        with pytest.raises(Exception, match="unreadable alert file"):
            strict.collect()
    else:
        assert strict.count() == len([r for r in report if r.status != "ignored"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_copies_of_files_count_once(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    files = {}
    for r in jobs.alert_lines(spark, data_dir).collect():
        files.setdefault(r.file_name, []).append((r.line_no, r.line is None, r.line or ""))
    copies, first = {}, []
    for name in sorted(n for n in files if os.path.basename(n).startswith("part-") and n.endswith(".csv")):
        if copies.setdefault(tuple(sorted(files[name])), name) == name:
            first.append(name)
    expected = archive.parse_alert_lines(jobs.alert_lines(spark, data_dir).where(F.col("file_name").isin(first))).withColumn("event_date", F.to_date("timestamp"))
    got = jobs.compact_alert_archive(spark, data_dir)
    assert got.columns == DATED and dict(got.dtypes)["event_date"] == "date"
    assert as_multiset(got.collect(), DATED) == as_multiset(expected.collect(), DATED)


def test_renamed_copies_change_nothing_and_equal_rows_elsewhere_stay(spark, scratch):
    # Made up: two files that differ in the order of their lines only, a copy, and a file with a repeated row.
    other = ROW.replace("TX1", "TX2").replace("2026-03-02T03:04:05", "bad-time")
    texts = {"a/part-1.csv": [HEADER, ROW, other], "a/part-2.csv": [HEADER, other, ROW], "a/b/part-3.csv": [HEADER, ROW, other], "a/part-4.csv": [HEADER, ROW, ROW]}
    lines = spark.createDataFrame([(f, i + 1, t) for f, x in texts.items() for i, t in enumerate(x)], "file_name string, line_no int, line string")
    archive.write_alert_table(archive.parse_alert_lines(lines.repartition(5), copies=False), f"{scratch}/table")
    rows = archive.read_alert_table(spark, f"{scratch}/table").collect()
    assert sorted((r.tx_id, str(r.event_date)) for r in rows) == [("TX1", "2026-03-02")] * 4 + [("TX2", "None")] * 2
    parts = [f for _, _, names in os.walk(f"{scratch}/table") for f in names if f.startswith("part-")]
    assert len(parts) == 2


def test_blank_and_null_lines_are_data(spark, scratch):
    read = lambda *texts: archive.parse_alert_lines(spark.createDataFrame([("part-1.csv", i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no int, line string")).count()
    assert read(HEADER, ROW) == 1 and read(HEADER, ROW, "") == read(HEADER, None, ROW) == 0 and read("tx_id", "TX1", None, "") == 3
    os.makedirs(f"{scratch}/alerts.csv")
    with open(f"{scratch}/alerts.csv/part-1.csv", "w") as f:
        f.write(f"{HEADER}\n{ROW}\n\n{ROW}\n")
    assert archive.load_alert_archive(spark, f"{scratch}/alerts.csv").count() == 0
