import datetime as dt

from alertwise.functions.coerce import coerce_numeric, coerce_timestamps
from alertwise.operators.reports import level_kpis, union_alerts


def test_numeric_and_time_coercion(spark):
    # Text values made up for the test.
    df = spark.createDataFrame(
        [("12.5", "3", "2026-03-05T11:30:27", "2026-03-05T12:00:00.123Z"),
         ("abc", "", "bad-time", "n/a"),
         ("NaN", "4.0", "2026-02-30T10:00:00", None)],
        "amount string, risk_score string, timestamp string, processed_at string",
    )
    rows = coerce_timestamps(coerce_numeric(df)).collect()
    assert [r.amount for r in rows] == [12.5, None, None]
    assert [r.risk_score for r in rows] == [3.0, None, 4.0]
    assert rows[0].timestamp == dt.datetime(2026, 3, 5, 11, 30, 27) and rows[1].timestamp is None and rows[2].timestamp is None
    assert rows[0].processed_at is not None and rows[1].processed_at is None
    only_amount = spark.createDataFrame([("7",)], "amount string")
    assert coerce_timestamps(coerce_numeric(only_amount)).columns == ["amount"]


def test_level_kpis_without_level_column(spark):
    df = spark.createDataFrame([("TX1",), ("TX2",)], "tx_id string")
    r = level_kpis(df).first()
    assert (r.n_critical, r.n_high) == (0, 0)


def test_union_aligns_by_name(spark):
    a = spark.createDataFrame([("TX1", "HIGH")], "tx_id string, risk_level string")
    b = spark.createDataFrame([("CRITICAL", "TX2", 5.0), ("CRITICAL", "TX2", 5.0)], "risk_level string, tx_id string, amount double")
    out = sorted(tuple(r) for r in union_alerts(a, b).collect())
    assert out == [("TX1", "HIGH", None), ("TX2", "CRITICAL", 5.0), ("TX2", "CRITICAL", 5.0)]
