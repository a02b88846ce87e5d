import os

import pytest

from alertwise.sources.archive import (
    folder_lines,
    load_alert_archive,
    load_alert_archive_strict,
    parse_alert_lines,
    read_alerts,
)
from alertwise.schema import ALERT_LINES_SCHEMA, ARCHIVED_ALERT_SCHEMA

# Alert files below are made up for the test.
HEADER = "tx_id,user_id,amount,category,store,payment_method,hour,timestamp,risk_score,risk_level,triggered_rules,processed_at"
ROW = 'TX1,u001,4200.5,elektronika,Kraków,blik,3,2026-03-02T03:04:05,6,CRITICAL,"HIGH_AMOUNT, ELECTRONICS, NIGHT_TX, ELEC+HIGH_AMT",2026-03-02T12:00:00.123Z'
REORDERED = "store,tx_id,amount,risk_level,hour"


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


@pytest.fixture
def archive_dir(scratch):
    root = os.path.join(scratch, "alerts.csv")
    _write(root, "part-00000-a-c000.csv", f"{HEADER}\n{ROW}\n{ROW}\n")
    _write(root, "part-00001-a-c000.csv", f"{REORDERED}\nGdańsk,TX2,abc,HIGH,2\n,TX3,,HIGH,24\n")
    _write(root, "part-00002-a-c000.csv", f"{HEADER}\n")
    _write(root, "part-00003-a-c000.csv", "")
    _write(root, "recovered/part-00004-a-c000.csv", f"{HEADER}\n{ROW.replace('TX1', 'TX5')}\n")
    _write(root, "tmp/other-00005.csv", f"{HEADER}\n{ROW}\n")
    return root


def test_folder_read(spark, archive_dir):
    rows = load_alert_archive(spark, archive_dir).collect()
    ids = sorted(r.tx_id for r in rows)
    assert ids == ["TX1", "TX1", "TX2", "TX3", "TX5"]
    by_id = {r.tx_id: r for r in rows}
    assert by_id["TX1"].triggered_rules == "HIGH_AMOUNT, ELECTRONICS, NIGHT_TX, ELEC+HIGH_AMT"
    assert by_id["TX1"].processed_at is not None and by_id["TX1"].timestamp is not None
    assert by_id["TX2"].store == "Gdańsk" and by_id["TX2"].amount is None and by_id["TX2"].user_id is None
    assert by_id["TX3"].store is None and by_id["TX3"].hour == 24


def test_unreadable_file_is_skipped_or_fails_strictly(spark, archive_dir):
    _write(archive_dir, "part-00006-a-c000.csv", f"{HEADER}\n{ROW}\n{ROW},extra\n")
    assert load_alert_archive(spark, archive_dir).count() == 5
    with pytest.raises(Exception, match="part-00006"):
        load_alert_archive_strict(spark, archive_dir).collect()


def test_strict_report(spark, archive_dir):
    rows = {os.path.basename(r.file_name): r for r in load_alert_archive_strict(spark, archive_dir).collect()}
    assert set(rows) == {f"part-0000{i}-a-c000.csv" for i in range(5)}
    assert (rows["part-00000-a-c000.csv"].n_rows, rows["part-00000-a-c000.csv"].n_columns) == (2, 12)
    assert (rows["part-00002-a-c000.csv"].n_rows, rows["part-00002-a-c000.csv"].n_columns) == (0, 12)
    assert (rows["part-00003-a-c000.csv"].n_rows, rows["part-00003-a-c000.csv"].n_columns) == (0, 0)


def test_read_summary(spark, archive_dir):
    from alertwise.sources.archive import folder_lines, read_summary

    s = read_summary(folder_lines(spark, archive_dir)).first()
    assert (s.n_files, s.n_rows) == (3, 5)


def test_missing_or_empty_folder(spark, scratch):
    missing = load_alert_archive(spark, os.path.join(scratch, "nope"))
    assert missing.count() == 0 and missing.schema == ARCHIVED_ALERT_SCHEMA
    os.makedirs(os.path.join(scratch, "empty"))
    assert load_alert_archive(spark, os.path.join(scratch, "empty")).count() == 0


def test_environment_default(spark, archive_dir, monkeypatch):
    monkeypatch.setenv("ALERTS_CSV_PATH", archive_dir)
    assert load_alert_archive(spark).count() == 5
    assert read_alerts(spark).count() == 5
    assert read_alerts(spark, strict=True).count() == 5


def test_quoting_rules(spark):
    lines = [
        ("alerts.csv/part-1.csv", 1, "tx_id,store,category,risk_level"),
        ("alerts.csv/part-1.csv", 2, 'TX1,"a, b","say \\"hi\\"",'),
        ("alerts.csv/part-1.csv", 3, 'TX2,"", x ,HIGH'),
    ]
    df = spark.createDataFrame(lines, ALERT_LINES_SCHEMA)
    rows = {r.tx_id: r for r in parse_alert_lines(df).collect()}
    assert rows["TX1"].store == "a, b" and rows["TX1"].category == 'say "hi"' and rows["TX1"].risk_level is None
    assert rows["TX2"].store == "" and rows["TX2"].category == " x "
    assert len(rows) == 2


def test_latest_alerts_leave_out_absent_columns(spark):
    from alertwise.operators.reports import latest_alerts
    from alertwise.sources.archive import columns_present

    # Archive lines made up for the test: no file names triggered_rules or hour.
    lines = spark.createDataFrame(
        [
            ("alerts.csv/part-1.csv", 1, "tx_id,user_id,amount,processed_at"),
            ("alerts.csv/part-1.csv", 2, "TX1,u1,5.0,2026-03-02T12:00:00.000Z"),
            ("alerts.csv/part-2.csv", 1, "store,tx_id"),
            ("alerts.csv/part-2.csv", 2, "Kraków,TX2"),
            ("alerts.csv/part-3.csv", 1, "tx_id,hour"),
            ("alerts.csv/part-3.csv", 2, "TX3,4,extra"),
        ],
        ALERT_LINES_SCHEMA,
    )
    present = columns_present(lines)
    assert present == ["tx_id", "user_id", "amount", "store", "processed_at"]
    out = latest_alerts(parse_alert_lines(lines).select(*present))
    assert out.columns == ["rank", "tx_id", "user_id", "amount", "store"]
    assert [r.tx_id for r in out.collect()] == ["TX1", "TX2"]


def test_one_named_file(spark, archive_dir, scratch):
    one = os.path.join(scratch, "exported alerts+1.txt")
    _write(scratch, "exported alerts+1.txt", f"{HEADER}\n{ROW}\n")
    rows = load_alert_archive(spark, one).collect()
    assert [r.tx_id for r in rows] == ["TX1"]
    report = load_alert_archive_strict(spark, one).collect()
    assert [(r.file_name, r.n_rows, r.n_columns) for r in report] == [("exported alerts+1.txt", 1, 12)]
    # A named part file inside a folder is also read on its own.
    part = os.path.join(archive_dir, "part-00000-a-c000.csv")
    assert load_alert_archive(spark, part).count() == 2


def test_folder_read_equals_line_table_read(spark, sf001, scratch):
    lines = spark.read.parquet(os.path.join(sf001, "alert_lines.parquet"))
    files = {}
    for r in lines.collect():
        files.setdefault(r.file_name, {})[r.line_no] = r.line
    root = os.path.join(scratch, "copy")
    for name, by_no in files.items():
        text = "".join(by_no[k] + "\n" for k in sorted(by_no) if k > 0 and by_no[k] is not None)
        _write(root, name, text)
    folder = os.path.join(root, "alerts.csv")
    from_folder = load_alert_archive(spark, folder)
    from_table = parse_alert_lines(lines)
    assert from_folder.count() == from_table.count() > 0
    assert from_folder.exceptAll(from_table).count() == 0 and from_table.exceptAll(from_folder).count() == 0


def test_folder_read_has_no_shuffle(spark, archive_dir):
    plan = load_alert_archive(spark, archive_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
