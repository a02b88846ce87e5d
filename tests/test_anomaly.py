import numpy as np

from alertwise.operators.anomaly import average_path, fit_isolation_forest, isolation_forest_anomalies
from alertwise.schema import TRANSACTION_SCHEMA


def _transactions(spark, n_normal=3000, seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n_normal):
        amount = float(np.round(np.clip(rng.lognormal(5, 1), 5, 3000), 2))
        rows.append((f"TX{i}", "u001", amount, "sport", "Kraków", "karta", int(rng.integers(6, 24)), "2026-03-02T10:00:00"))
    # Injected outliers, made up for the test: huge night-time amounts.
    for j in range(10):
        rows.append((f"OUT{j}", "u999", 90000.0 + j, "elektronika", "Kraków", "karta", 3, "2026-03-02T03:00:00"))
    # Rows with missing or NaN features still get a score.
    rows.append(("NULLS", None, None, None, None, None, None, None))
    rows.append(("NAN", "u001", float("nan"), "sport", "Kraków", "karta", 12, "2026-03-02T12:00:00"))
    return spark.createDataFrame(rows, TRANSACTION_SCHEMA)


def test_average_path():
    assert average_path(1) == 0.0 and average_path(2) == 1.0
    assert abs(average_path(256) - 10.2448) < 1e-3


def test_outliers_score_highest(spark):
    df = _transactions(spark)
    scored = isolation_forest_anomalies(df, trees=50, sample_size=128).collect()
    assert len(scored) == df.count()
    assert all(r.anomaly_score is not None and 0 < r.anomaly_score < 1 for r in scored)
    top = sorted(scored, key=lambda r: -r.anomaly_score)[:10]
    assert {r.tx_id for r in top} == {f"OUT{j}" for j in range(10)}
    normal = [r.anomaly_score for r in scored if r.tx_id.startswith("TX")]
    assert np.median(normal) < 0.5
    assert all(r.is_anomaly for r in top)


def test_forest_size_is_bounded_and_repeatable(spark):
    df = _transactions(spark, n_normal=500)
    a = fit_isolation_forest(df, trees=20, sample_size=64, seed=5)
    assert a.count() <= 20 * (2 * 64 - 1)
    sizes = a.filter("node = 0").select("size").collect()
    assert len(sizes) == 20 and all(s.size <= 64 for s in sizes)
    b = fit_isolation_forest(df, trees=20, sample_size=64, seed=5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
