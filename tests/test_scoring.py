import math

from pyspark.sql import functions as F

from alertwise.operators.scoring import apply_rules, filter_alerts, flag_suspicious, score_alerts
from alertwise.schema import ALERT_COLUMNS, TRANSACTION_SCHEMA

# Transactions made up for the test.
# amount, category, hour -> risk_score, risk_level, triggered_rules
CASES = [
    (1000.00, "sport", 6, 0, "LOW", ""),
    (3000.00, "sport", 6, 0, "LOW", ""),
    (3000.01, "sport", 6, 2, "MEDIUM", "HIGH_AMOUNT"),
    (1000.00, "sport", 5, 2, "MEDIUM", "NIGHT_TX"),
    (3000.00, "sport", 5, 2, "MEDIUM", "NIGHT_TX"),
    (3000.01, "sport", 5, 4, "HIGH", "HIGH_AMOUNT, NIGHT_TX"),
    (1000.00, "elektronika", 6, 1, "MEDIUM", "ELECTRONICS"),
    (1000.01, "elektronika", 6, 2, "MEDIUM", "ELECTRONICS, ELEC+HIGH_AMT"),
    (3000.01, "elektronika", 23, 4, "HIGH", "HIGH_AMOUNT, ELECTRONICS, ELEC+HIGH_AMT"),
    (1000.00, "elektronika", 0, 3, "HIGH", "ELECTRONICS, NIGHT_TX"),
    (3000.00, "elektronika", 5, 4, "HIGH", "ELECTRONICS, NIGHT_TX, ELEC+HIGH_AMT"),
    (3000.01, "elektronika", 5, 6, "CRITICAL", "HIGH_AMOUNT, ELECTRONICS, NIGHT_TX, ELEC+HIGH_AMT"),
    (None, "elektronika", 2, 3, "HIGH", "ELECTRONICS, NIGHT_TX"),
    (5000.00, None, 2, 4, "HIGH", "HIGH_AMOUNT, NIGHT_TX"),
    (5000.00, "elektronika", None, 4, "HIGH", "HIGH_AMOUNT, ELECTRONICS, ELEC+HIGH_AMT"),
    (None, None, None, 0, "LOW", ""),
    (5000.00, "Elektronika", 12, 2, "MEDIUM", "HIGH_AMOUNT"),
    (5000.00, " elektronika", 12, 2, "MEDIUM", "HIGH_AMOUNT"),
    (-10.00, "elektronika", -1, 3, "HIGH", "ELECTRONICS, NIGHT_TX"),
    (float("nan"), "sport", 2, 4, "HIGH", "HIGH_AMOUNT, NIGHT_TX"),
    # Examples of alerts as the alert job documents them.
    (4523.50, "elektronika", 3, 6, "CRITICAL", "HIGH_AMOUNT, ELECTRONICS, NIGHT_TX, ELEC+HIGH_AMT"),
    (3890.00, "sport", 2, 4, "HIGH", "HIGH_AMOUNT, NIGHT_TX"),
    (5200.00, "elektronika", 14, 4, "HIGH", "HIGH_AMOUNT, ELECTRONICS, ELEC+HIGH_AMT"),
]


def _frame(spark, cases):
    rows = [(f"TX{i}", "u001", a, c, "Kraków", "karta", h, "2026-03-02T03:04:05") for i, (a, c, h, *_) in enumerate(cases)]
    return spark.createDataFrame(rows, TRANSACTION_SCHEMA)


def test_truth_table_and_nulls(spark):
    out = apply_rules(_frame(spark, CASES)).orderBy(F.expr("int(substr(tx_id, 3))")).collect()
    assert len(out) == len(CASES)
    for row, (_, _, _, score, level, rules) in zip(out, CASES):
        assert (row.risk_score, row.risk_level, row.triggered_rules) == (score, level, rules), row
        assert row.rule_high_amount in (0, 2) and row.rule_night in (0, 2)
        assert row.processed_at is not None


def test_one_processing_time_per_run(spark):
    out = apply_rules(_frame(spark, CASES)).select("processed_at").distinct().count()
    assert out == 1


def test_alerts_keep_twelve_columns_and_repeats(spark):
    df = _frame(spark, CASES + CASES)
    alerts = score_alerts(df)
    assert alerts.columns == ALERT_COLUMNS
    expected = 2 * sum(1 for c in CASES if c[3] >= 3)
    assert alerts.count() == expected
    assert {r.risk_level for r in alerts.select("risk_level").distinct().collect()} <= {"HIGH", "CRITICAL"}
    assert filter_alerts(apply_rules(df), 7).count() == 0


def test_flag_suspicious_never_null(spark):
    rows = flag_suspicious(_frame(spark, CASES)).collect()
    for row in rows:
        a, h = row.amount, row.hour
        big = a is not None and (math.isnan(a) or a > 3000)
        night = h is not None and h < 6
        assert row.suspicious is (big or night)


def test_scoring_has_no_shuffle_and_no_python(spark):
    plan = score_alerts(_frame(spark, CASES))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_step_by_step_helpers_match_apply_rules(spark):
    from alertwise.operators.scoring import risk_level, risk_score, stamp_processed_at, triggered_rules

    df = _frame(spark, CASES)
    stepwise = stamp_processed_at(triggered_rules(risk_level(risk_score(df))), F.lit(None).cast("timestamp"))
    whole = apply_rules(df, clock=F.lit(None).cast("timestamp")).drop(
        "rule_high_amount", "rule_electronics", "rule_night", "rule_electronics_high"
    )
    assert stepwise.exceptAll(whole).count() == 0 and whole.exceptAll(stepwise).count() == 0
