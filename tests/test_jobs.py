"""Named jobs run as they are registered, over small tables that the tests build."""

import os

import pytest
from pyspark.errors import PySparkException

from alertwise.functions.coerce import instant, to_double
from alertwise.plans import jobs
from alertwise.schema import ALERT_COLUMNS, MESSAGE_SCHEMA
from alertwise.sources import archive
from alertwise.sources.messages import decode_messages
from alertwise.streaming.alert_job import CONSOLE_QUERY_NAME, CSV_QUERY_NAME
from pyspark.sql import functions as F

ALERT = '{"tx_id":"%s","user_id":"u1","amount":5000.0,"category":"%s","store":"Kraków","payment_method":"blik","hour":3,"timestamp":"2026-03-02T03:00:00"}'


def _messages(spark, values):
    rows = [(None, v.encode() if v is not None else None, "transactions", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumn("timestamp", F.lit("2026-03-02T04:00:00Z").cast("timestamp"))


@pytest.mark.parametrize("job", ["score_transaction_stream", "live_alerts_by_store", "live_alert_kpis", "console_alert_preview"])
def test_streams_read_a_folder_of_part_files_like_one_file(spark, sf001, scratch, job):
    messages = spark.read.parquet(os.path.join(sf001, "tx_messages.parquet"))
    messages.repartition(4).write.parquet(os.path.join(scratch, "tx_messages.parquet"))
    results = [getattr(jobs, job)(spark, d).drop("processed_at") for d in (sf001, scratch)]
    if job == "live_alert_kpis":
        results = [r.withColumn("mean_amount", F.round("mean_amount", 6)) for r in results]
    one, many = results
    assert one.count() > 0 and one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_alert_job_runs_both_queries_after_another_stream_has_ended(spark, scratch, capsys):
    _messages(spark, [ALERT % ("TX1", "sport")]).write.parquet(os.path.join(scratch, "tx_messages.parquet"))
    for _ in range(2):
        assert jobs.score_transaction_stream(spark, scratch).count() == 1
    assert "TX1" in capsys.readouterr().out
    assert {CSV_QUERY_NAME, CONSOLE_QUERY_NAME} == {"alerts-csv", "alerts-console"} and not spark.streams.active


def test_text_that_is_not_exactly_one_json_object_gives_nulls(spark, scratch):
    good = ALERT % ("TX1", "sport")
    # Made up: text after the object, two objects in a row, single quotes, an array, nothing.
    broken = [good + " trailing", good + good, good.replace('"', "'"), f"[{good}]", "", None, f"{good},{good}"]
    messages = _messages(spark, [good, *broken])
    decoded = decode_messages(messages).collect()
    assert decoded[0].tx_id == "TX1" and all(v is None for r in decoded[1:] for v in r)
    messages.write.parquet(os.path.join(scratch, "tx_messages.parquet"))
    assert sorted(r.offset for r in jobs.quarantine_unparsable_messages(spark, scratch).collect()) == list(range(1, 8))


def test_spelling_variants_that_hide_an_alert(spark, scratch):
    # 1500 in electronics scores 2 with the category spelt right and 0 otherwise; at night 2 more.
    at_night = (ALERT % ("TX%d", "%s")).replace("5000.0", "1500.0")
    spelt = [" Elektronika ", "elektronika", "electronics", "ELEKTRONIKA"]
    _messages(spark, [at_night % (i, c) for i, c in enumerate(spelt)]).write.parquet(os.path.join(scratch, "tx_messages.parquet"))
    got = jobs.missed_alerts_by_spelling(spark, scratch).orderBy("offset").collect()
    assert [(r.tx_id, r.category, r.risk_score, r.corrected_score) for r in got] == [("TX0", " Elektronika ", 2, 4), ("TX3", "ELEKTRONIKA", 2, 4)]


def test_long_quoted_field_and_strict_conversions(spark):
    long = "x, " * 70_000
    values = ["TX1", "u1", "4d", f'"{long}"', "Kraków", "blik", "3", "2026-03-02T03:00:00", "5", "CRITICAL", "HIGH_AMOUNT", "12:30"]
    rows = [("alerts.csv/part-0.csv", 1, ",".join(ALERT_COLUMNS)), ("alerts.csv/part-0.csv", 2, ",".join(values))]
    got = archive.parse_alert_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string")).first()
    assert got.category == long and got.amount is None and got.processed_at is None
    texts = spark.createDataFrame([("2026",), ("12:30",), ("2026-03-02T10:00:00",), ("2026-03-02T11:00:00+01:00",)], "t string")
    assert [r[0] for r in texts.select(instant(F.col("t")).cast("long")).collect()] == [None, None, 1772445600, 1772445600]
    assert spark.range(1).select(to_double(F.lit("4d")), to_double(F.lit(" 1e3 "))).first() == (None, 1000.0)


def _archive(spark, folder):
    rows = [
        ("a/part-1.csv", 1, "tx_id,amount"), ("a/part-1.csv", 2, "TX1,5"), ("a/part-1.csv", 3, "TX2,6"),
        ("a/part-2.csv", 1, "tx_id,amount"), ("a/part-2.csv", 2, "TX3,7,8"),
        ("a/part-3.csv", 0, None), ("a/part-4.csv", 1, "tx_id"), ("a/other.csv", 1, "tx_id"), ("a/other.csv", 2, "TX4"),
    ]
    spark.createDataFrame(rows, "file_name string, line_no int, line string").write.parquet(os.path.join(folder, "alert_lines.parquet"))


def test_file_report_and_strict_read(spark, scratch):
    _archive(spark, scratch)
    got = {r.file_name: (r.status, r.n_rows, r.n_bad_rows) for r in jobs.alert_file_report(spark, scratch).collect()}
    assert got == {
        "a/part-1.csv": ("loaded", 2, 0), "a/part-2.csv": ("unreadable", 1, 1), "a/part-3.csv": ("empty", 0, 0),
        "a/part-4.csv": ("empty", 0, 0), "a/other.csv": ("ignored", 1, 0),
    }
    for use in (lambda d: d.collect(), lambda d: d.count(), lambda d: d.select("file_name").collect()):
        with pytest.raises(PySparkException, match="part-2"):
            use(jobs.load_alert_archive_strict(spark, scratch))


def test_reports_over_an_empty_archive(spark, scratch):
    spark.createDataFrame([], "file_name string, line_no int, line string").write.parquet(os.path.join(scratch, "alert_lines.parquet"))
    assert jobs.latest_alerts(spark, scratch).count() == 0
    assert jobs.dashboard_kpis(spark, scratch).count() == 1 and jobs.notebook_summary(spark, scratch).count() == 1


def test_geography_drift(spark, scratch):
    tx = lambda store, day, amount: ("TX", "u1", amount, "sport", store, "blik", 3, day)
    rows = [tx("A", "2026-03-01T03:00:00", 5000.0), tx("A", "2026-03-03T03:00:00", 1.0), tx("A", "2026-03-04 03:00:00Z", 5000.0), tx("B", "2026-03-04T03:00:00", 1.0), tx(None, "2026-03-05T03:00:00", 1.0), tx("A", "n/a", 1.0)]
    spark.createDataFrame(rows, "tx_id string, user_id string, amount double, category string, store string, payment_method string, hour int, timestamp string").write.parquet(os.path.join(scratch, "tx_history.parquet"))
    got = {r.store: tuple(r)[1:] for r in jobs.alert_geography_drift(spark, scratch).collect()}
    # 3 March is as near to the first day as to the last, so it belongs to the first half.
    assert got == {"A": (2, 1, 0.5, 1, 1, 1.0, 0.5), "B": (0, 0, None, 1, 0, 0.0, None)}
