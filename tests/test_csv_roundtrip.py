"""Alerts written by the CSV sink's options and read back by the archive reader
come back unchanged, whatever their text holds."""

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st

from alertwise.schema import ALERT_SCHEMA
from alertwise.sources.archive import load_alert_archive, read_written_alerts
from alertwise.streaming.alert_job import write_alert_files

AWKWARD = st.text(alphabet=list('ab ,"\\\t\n\r;żółćĘ\'') + [" "], max_size=12)
VALUE = st.one_of(st.none(), AWKWARD)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(VALUE, VALUE, VALUE), min_size=1, max_size=40))
def test_text_survives_write_and_read(spark, tmp_path_factory, values):
    stamp = dt.datetime(2026, 3, 2, 12, 0, 0, 123000)
    rows = [
        (f"TX{i}", a, 1.5, b, c, "blik", 3, "2026-03-02T03:04:05", 4, "HIGH", "HIGH_AMOUNT, NIGHT_TX", stamp)
        for i, (a, b, c) in enumerate(values)
    ]
    folder = os.path.join(tmp_path_factory.mktemp("csv"), "alerts.csv")
    write_alert_files(spark.createDataFrame(rows, ALERT_SCHEMA).repartition(3), folder)
    key = lambda r: r[0]
    for back in (load_alert_archive(spark, folder, as_written=True), read_written_alerts(spark, folder)):
        assert sorted(map(tuple, back.collect()), key=key) == sorted(rows, key=key)


def test_line_breaks_inside_values_survive(spark, tmp_path):
    stamp = dt.datetime(2026, 3, 2, 12, 0, 0, 123000)
    # Values made up for the test, including line breaks inside text.
    texts = ["two\nlines", "crlf\r\nend", 'q"\n\\', None, "", "plain", "back\\\nslash", '"\n"', "a\n\nb", "\n", "\r", "x" * 200_000 + ","]
    rows = [(f"TX{i}", t, 2.0, "c", "s", "p", 1, "t", 3, "HIGH", "r", stamp) for i, t in enumerate(texts)]
    folder = str(tmp_path / "alerts.csv")
    write_alert_files(spark.createDataFrame(rows, ALERT_SCHEMA).coalesce(1), folder)
    for read in (load_alert_archive(spark, folder, as_written=True), read_written_alerts(spark, folder)):
        back = {r.tx_id: r for r in read.collect()}
        assert [back[f"TX{i}"].user_id for i in range(len(texts))] == texts
