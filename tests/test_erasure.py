"""Erasing a customer from messages, stored transactions and archived lines."""

import os
import re

import pyarrow.parquet as pq
import pytest

from alertwise.operators import erasure
from alertwise.plans import jobs
from alertwise.schema import MESSAGE_SCHEMA
from tests.compare import as_multiset

ID = re.compile(r"(?<![A-Za-z0-9])u001(?![A-Za-z0-9])")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rows_naming_the_customer_go_and_all_others_stay(spark, data_root, scratch, folder):
    names = lambda x: isinstance(x, str) and bool(ID.search(x))
    read = lambda name: pq.read_table(os.path.join(data_root, folder, f"{name}.parquet")).to_pylist()
    flagged = {"tx_history": None, "alert_lines": ["line"]}
    receipts = {r.table_name: (r.n_rows, r.n_removed) for r in jobs.erase_customer(spark, os.path.join(data_root, folder)).collect()}
    for name, columns in flagged.items():
        rows = read(name)
        assert receipts[name] == (len(rows), sum(any(names(r[c]) for c in columns or r) for r in rows))
    messages = read("tx_messages")
    plain = sum(names((m["value"] or b"").decode("utf-8", "replace")) for m in messages)
    assert receipts["tx_messages"][0] == len(messages) and receipts["tx_messages"][1] >= plain > 0


def test_what_is_left_is_unchanged_and_holds_nothing_more(spark, scratch):
    # Made up: ids inside longer words stay; an id written with an escape is found by parsing.
    texts = ['{"user_id": "u001"}', '{"user_id": "u0011"}', '{"user_id": "xu001"}', '{"user_id": "\\u0075001"}', "broken u001,", "U001", None, None]
    messages = spark.createDataFrame([(None, t and t.encode(), "t", 0, i, None, 0) for i, t in enumerate(texts)], MESSAGE_SCHEMA)
    lines = spark.createDataFrame([("u001.csv", 1, None), ("b", 1, "a,u001"), ("b", 1, "a,u002"), ("b", 1, "a,u002")], "file_name string, line_no int, line string")
    flag = lambda m, l: {"m": erasure.in_messages(m, "u001"), "l": erasure.in_texts(l, "u001", ["line"])}
    first = erasure.erase(spark, flag(messages, lines), f"{scratch}/1")
    assert {tuple(r) for r in first.collect()} == {("m", 8, 3), ("l", 4, 1)}
    left = [spark.read.parquet(f"{scratch}/1/{name}.parquet") for name in "ml"]
    assert sorted(r.offset for r in left[0].collect()) == [1, 2, 5, 6, 7] and left[0].columns == messages.columns
    assert as_multiset(left[1].collect(), lines.columns) == as_multiset([r for r in lines.collect() if r.line != "a,u001"], lines.columns)
    assert {tuple(r) for r in erasure.erase(spark, flag(*left), f"{scratch}/2").collect()} == {("m", 5, 0), ("l", 3, 0)}
