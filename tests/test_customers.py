"""Unusual amounts and payments in two cities against plain versions."""

import datetime as dt
import math
import os
import unicodedata

import pytest

from alertwise.operators.customers import payments_in_two_cities, unusual_amounts
from alertwise.plans import jobs
from alertwise.schema import TRANSACTION_SCHEMA
from tests.test_bursts import written

COLUMNS = ["tx_id", "user_id", "event_time", "amount", "n_before", "mean_before", "times_usual"]


def plain(rows):
    payments = [(r, written(r.timestamp)) for r in rows if r.user_id is not None and r.amount is not None and 0 < r.amount < math.inf]
    payments = [(r, at) for r, at in payments if at]
    of = {}
    for r, at in payments:
        of.setdefault(r.user_id, []).append((at, r.amount))
    out = []
    for r, at in payments:
        before = [a for t, a in of[r.user_id] if t < at]
        mean = math.fsum(before) / len(before) if before else None
        out.append((r.tx_id, r.user_id, at, r.amount, len(before), mean, r.amount / mean if before else None))
    return out


def check(df, rows):
    assert df.columns == COLUMNS
    got, expected = sorted(map(tuple, df.collect()), key=repr), sorted(plain(rows), key=repr)
    assert [r[:5] for r in got] == [r[:5] for r in expected]
    for a, b in zip(got, expected):
        assert a[5:] == b[5:] == (None, None) or a[5:] == pytest.approx(b[5:], rel=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_payments(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    check(jobs.unusual_amounts(spark, data_dir), jobs.transactions(spark, data_dir).collect())


def test_payments_of_the_same_second_do_not_count_for_each_other(spark):
    # Made up: one customer with nearly all payments, several a second, over hours and days.
    rows = [(f"TX{i}", "u1", float(1 + i % 7), "sport", None, None, None, f"2026-03-{2 + i % 3:02}T{i % 5:02}:{i % 2 * 59:02}:{i % 4:02}") for i in range(400)]
    rows += [("TXa", "u2", 5.0, None, None, None, None, "2026-03-02 10:00:00.5+01:00"), ("TXb", "u2", float("nan"), None, None, None, None, "2026-03-02T10:00:00"), ("TXc", None, 5.0, None, None, None, None, "2026-03-02T10:00:00")]
    df = spark.createDataFrame(rows, TRANSACTION_SCHEMA)
    check(unusual_amounts(df), df.collect())
    assert unusual_amounts(df.limit(0)).count() == 0


CITIES = {"gdansk": "Gdańsk", "krakow": "Kraków", "poznan": "Poznań", "warszawa": "Warszawa", "wroclaw": "Wrocław"}


def plain_two_cities(rows):
    of = {}
    for r in rows:
        text = unicodedata.normalize("NFD", (r.store or "").lower().replace("ł", "l"))
        city = CITIES.get("".join(c for c in text if not unicodedata.combining(c)).strip())
        at = written(r.timestamp)
        if city and at and r.user_id is not None and r.amount is not None and 0 < r.amount < math.inf:
            of.setdefault(r.user_id, []).append((at, city, r))
    out = []
    for found in of.values():
        for at, city, r in found:
            others = sorted({c for t, c, _ in found if dt.timedelta(0) <= at - t <= dt.timedelta(hours=1)} - {city})
            if others:
                out.append((r.tx_id, r.user_id, at, r.amount, city, others))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_payments_in_two_cities(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = sorted(map(tuple, jobs.payments_in_two_cities(spark, data_dir).collect()), key=repr)
    assert got == plain_two_cities(jobs.transactions(spark, data_dir).collect())


def test_two_cities_up_to_exactly_an_hour_apart(spark):
    # Made up: one busy customer, and pairs an hour, a second more and no time apart, one over midnight.
    stores = ["KRAKÓW", " krakow ", "Gdańsk", "Online", None, "wroclaw", "Warszawa"]
    rows = [(f"TX{i}", "u1", 5.0, None, stores[i % 7], None, None, f"2026-03-{2 + i % 3:02}T{i % 11:02}:{i % 4 * 19:02}:{i % 5:02}") for i in range(300)]
    times = {"u2": ("2026-03-02T23:30:00", "2026-03-03T00:30:00"), "u3": ("2026-03-02T10:00:00", "2026-03-02T11:00:01"), "u4": ("2026-03-29T02:30:00", "2026-03-29T02:30:00")}
    rows += [(f"{u}{i}", u, 5.0, None, ("Poznań", "Gdańsk")[i], None, None, t) for u, both in times.items() for i, t in enumerate(both)]
    df = spark.createDataFrame(rows, TRANSACTION_SCHEMA)
    got = sorted(map(tuple, payments_in_two_cities(df).collect()), key=repr)
    assert got == plain_two_cities(df.collect()) and [r[0] for r in got if r[1] != "u1"] == ["u21", "u40", "u41"]
    assert payments_in_two_cities(df.limit(0)).count() == 0
