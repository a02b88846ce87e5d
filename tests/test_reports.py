import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from alertwise.operators import reports
from alertwise.schema import ARCHIVED_ALERT_SCHEMA


def _alerts(spark, rows):
    """Alerts made up for the test: defaults plus the given overrides."""
    full = []
    for i, r in enumerate(rows):
        base = dict(tx_id=f"TX{i}", user_id="u001", amount=None, category="elektronika", store="Kraków",
                    payment_method="blik", hour=3, timestamp=None, risk_score=6, risk_level="CRITICAL",
                    triggered_rules="", processed_at=dt.datetime(2026, 3, 2, 12, 0, 0))
        base.update(r)
        full.append(tuple(base[f.name] for f in ARCHIVED_ALERT_SCHEMA.fields))
    return spark.createDataFrame(full, ARCHIVED_ALERT_SCHEMA)


def test_summary_figures(spark):
    df = _alerts(spark, [{"amount": a} for a in (1.0, 2.0, 3.0, 10.0, None)])
    s = reports.notebook_summary(df).first()
    assert (s.n, s.mean_amount, s.median_amount, s.max_amount) == (5, 4.0, 2.5, 10.0)
    odd = _alerts(spark, [{"amount": a} for a in (7.0, 1.0, 3.0, 3.0, float("nan"))])
    assert reports.median_amount(odd).first().median_amount == 3.0
    empty = _alerts(spark, [])
    e = reports.notebook_summary(empty).first()
    assert (e.n, e.mean_amount, e.median_amount, e.max_amount) == (0, None, None, None)


def test_median_matches_numpy(spark):
    rng = np.random.default_rng(7)
    values = np.round(rng.lognormal(5, 1, 2001), 2)
    for vals in (values, values[:-1]):
        df = _alerts(spark, [{"amount": float(v)} for v in vals])
        assert reports.median_amount(df).first().median_amount == pytest.approx(float(np.median(vals)))


def test_approx_median_rank_bound(spark):
    vals = list(range(1, 1002))
    df = _alerts(spark, [{"amount": float(v)} for v in vals])
    got = reports.approx_median_amount(df).first().approx_median
    assert abs(sorted(vals).index(got) + 1 - math.ceil(len(vals) / 2)) <= 0.01 * len(vals)


def test_level_kpis_and_breakdowns(spark):
    df = _alerts(spark, [{"risk_level": "CRITICAL", "store": "Kraków"}, {"risk_level": "HIGH", "store": None},
                         {"risk_level": "high", "store": "Krakow"}, {"risk_level": None, "store": "Kraków"}])
    k = reports.level_kpis(df).first()
    assert (k.n_critical, k.n_high) == (1, 1)
    stores = [(r.store, r.n) for r in reports.alerts_by_store(df).collect()]
    assert stores == [("Kraków", 2), ("Krakow", 1)]
    shares = {r.category: r.pct for r in reports.category_share(df).collect()}
    assert shares == {"elektronika": 100.0}


def test_histogram_matches_numpy(spark):
    vals = [round(i * 0.01, 2) for i in range(301)]
    df = _alerts(spark, [{"amount": v} for v in vals])
    got = reports.amount_histogram(df).collect()
    counts, edges = np.histogram(vals, bins=30)
    assert [r.n for r in got] == list(counts)
    assert [r.lo for r in got] == pytest.approx(list(edges[:-1]))
    assert got[-1].hi == pytest.approx(edges[-1])


def test_histogram_constant_and_empty(spark):
    got = reports.amount_histogram(_alerts(spark, [{"amount": 5.0}, {"amount": 5.0}])).collect()
    assert len(got) == 30 and got[0].lo == 4.5 and got[-1].hi == 5.5
    assert [r.bin for r in got if r.n] == [15] and got[15].n == 2
    assert reports.amount_histogram(_alerts(spark, [{"amount": None}])).count() == 0


def test_correlation(spark):
    pairs = [(1.0, 4), (2.0, 7), (None, 9), (5.0, None), (3.0, 5)]
    df = _alerts(spark, [{"amount": a, "hour": h, "risk_score": 6} for a, h in pairs])
    r = {(x.x, x.y): x.r for x in reports.correlation_matrix(df).collect()}
    assert r[("amount", "hour")] == pytest.approx(0.327327, abs=1e-6)
    assert r[("hour", "amount")] == r[("amount", "hour")]
    assert r[("amount", "amount")] == 1.0
    assert r[("risk_score", "amount")] is None and r[("risk_score", "risk_score")] is None
    pdf = pd.DataFrame(pairs, columns=["a", "h"])
    assert r[("amount", "hour")] == pytest.approx(pdf["a"].corr(pdf["h"]))


def test_newest_order_and_ranks(spark):
    t = dt.datetime(2026, 3, 2, 12)
    rows = [{"tx_id": "B", "processed_at": t}, {"tx_id": "A", "processed_at": t},
            {"tx_id": "C", "processed_at": None}, {"tx_id": "D", "processed_at": t + dt.timedelta(hours=1)}]
    df = _alerts(spark, rows)
    ranked = [(r.rank, r.tx_id) for r in reports.newest_first(df).orderBy("rank").collect()]
    assert ranked == [(1, "D"), (2, "A"), (3, "B"), (4, "C")]
    assert [r.tx_id for r in reports.latest_alerts(df, 2).collect()] == ["D", "A"]
    assert reports.amount_timeline(df, 3).count() == 3


def test_newest_first_many_partitions(spark):
    base = dt.datetime(2026, 3, 2)
    rows = [{"tx_id": f"T{i:04d}", "processed_at": base + dt.timedelta(seconds=i % 97)} for i in range(1500)]
    df = _alerts(spark, rows).repartition(7)
    got = reports.newest_first(df).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, 1501))
    keys = [(-(r.processed_at.timestamp()), r.tx_id) for r in got]
    assert keys == sorted(keys)


def test_money_labels(spark):
    summary = spark.createDataFrame([(1234.5, 2.5, -1234.567)], "mean_amount double, median_amount double, max_amount double")
    r = reports.money_labels(summary).first()
    assert (r.kpi_mean_label, r.mean_label, r.median_label, r.max_label) == ("1,234 PLN", "1234.50 PLN", "2.50 PLN", "-1234.57 PLN")
    none = spark.createDataFrame([(None, None, None)], "mean_amount double, median_amount double, max_amount double")
    assert reports.money_labels(none).first().kpi_mean_label is None


def test_has_alerts(spark):
    assert reports.has_alerts(_alerts(spark, [{}])).first().has_alerts is True
    assert reports.has_alerts(_alerts(spark, [])).first().has_alerts is False
    assert reports.alerts_exist(_alerts(spark, [{}])) is True
    assert reports.alerts_exist(_alerts(spark, [])) is False


def test_report_bundles(spark):
    df = _alerts(spark, [{"amount": float(a), "store": s} for a, s in [(10, "Kraków"), (20, "Gdańsk"), (30, "Kraków")]])
    dash = reports.dashboard(df)
    assert set(dash) == {"kpis", "alerts_by_store", "alerts_by_level", "category_share", "amount_timeline", "latest_alerts"}
    assert dash["kpis"].first().n == 3
    assert [(r.store, r.n) for r in dash["alerts_by_store"].collect()] == [("Kraków", 2), ("Gdańsk", 1)]
    nb = reports.notebook(df)
    assert nb["summary"].first().median_amount == 20.0 and nb["amount_histogram"].count() == 30
    assert reports.dashboard(_alerts(spark, [])) == {} and reports.notebook(_alerts(spark, [])) == {}
