"""The clean transaction table against a plain version."""

import datetime as dt
import math
import os
import unicodedata

import pytest
from pyspark.sql import functions as F

from alertwise.functions.spelling import known_spelling
from alertwise.operators import cleaning
from alertwise.plans import jobs
from alertwise.schema import CATEGORIES, PAYMENT_METHODS, STORES, TRANSACTION_COLUMNS
from alertwise.sources.messages import parse_transactions
from tests.compare import as_multiset
from tests.test_bursts import written


def fold(text):
    text = unicodedata.normalize("NFD", text.replace("ł", "l").replace("Ł", "L"))
    return "".join(c for c in text if not unicodedata.category(c).startswith("M")).strip().lower()


def spelt(text, known):
    return {fold(k): k for k in known}.get(fold(text), text) if text is not None else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_messages(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    records = jobs.raw_messages(spark, data_dir)
    parsed = parse_transactions(records.select(F.col("timestamp").alias("seen"), F.col("value").cast("string").alias("json")), keep=("seen",))
    expected, aside = {}, 0
    for r in parsed.toDF("seen", *TRANSACTION_COLUMNS).collect():
        amount = "NaN" if r.amount is not None and math.isnan(r.amount) else r.amount
        key = (r.tx_id, r.user_id, amount, spelt(r.category, CATEGORIES), spelt(r.store, STORES), spelt(r.payment_method, PAYMENT_METHODS), r.hour, written(r.timestamp))
        if any(v is not None for v in key):
            expected[key] = min(expected.get(key, r.seen), r.seen)
        else:
            aside += 1
    got = jobs.clean_transaction_table(spark, data_dir)
    assert as_multiset(got.collect(), got.columns) == as_multiset([(*k, seen) for k, seen in expected.items()], got.columns)
    left_out = cleaning.useless_messages(records)
    assert left_out.columns == records.columns and left_out.count() == aside > 0
    assert as_multiset(cleaning.clean_transactions(records.union(records)).collect(), got.columns) == as_multiset(got.collect(), got.columns)


def test_spellings(spark):
    alike = ["Kraków", "krakow", "KRAKÓW", " Krako\u0301w\u00a0", "Krâkòw\n", "kra\u0328ków"]
    other = ["Krakow 1", "Kra ków", "Cracow", "", " "]
    rows = spark.createDataFrame([(t,) for t in [*alike, *other, "wrocław", "WROCLAW", "Wrocl\u0335aw", None]], "t string")
    got = [r[0] for r in rows.select(known_spelling(F.col("t"), STORES)).collect()]
    assert got == ["Kraków"] * len(alike) + other + ["Wrocław"] * 3 + [None]
