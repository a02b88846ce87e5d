import datetime as dt
import random

from pyspark.sql import functions as F

from alertwise.operators.quality import duplicate_payloads, hour_field_mismatch, offset_gaps
from alertwise.operators.reports import latest_alerts
from alertwise.schema import MESSAGE_SCHEMA, TRANSACTION_SCHEMA


def _records(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumn(
        "timestamp", (F.lit(1_772_000_000) + F.col("offset")).cast("timestamp"))


def _brute_gaps(offsets_by_partition):
    out = set()
    for p, offs in offsets_by_partition.items():
        present = sorted(set(offs))
        for a, b in zip(present, present[1:]):
            if b - a > 1:
                out.add((p, a + 1, b - 1, b - a - 1))
    return out


def test_offset_gaps_match_brute_force_across_blocks(spark):
    rng = random.Random(4)
    by_partition = {}
    rows = []
    for p in range(3):
        offs = [o for o in range(100 * p, 100 * p + 300) if rng.random() > 0.3]
        offs += rng.sample(offs, 20)  # records landed twice
        by_partition[p] = offs
        rows += [(None, b"{}", "transactions", p, o, None, 0) for o in offs]
    df = _records(spark, rows).repartition(5)
    for block in (8, 1 << 20):
        got = {tuple(r) for r in offset_gaps(df, block=block).collect()}
        assert got == _brute_gaps(by_partition)


def test_duplicate_payloads_brute_force(spark):
    # Payloads made up for the test.
    payloads = [b'{"tx_id": "A"}', b'{"tx_id": "B"}', b'{"tx_id":"A"}', b"x"]
    rows, seen = [], {}
    for i in range(40):
        v = payloads[i % 3] if i % 5 else payloads[3]
        rows.append((None, v, "transactions", 0, i, None, 0))
        seen.setdefault(v, set()).add(i)
    rows += rows[:6]  # records landed twice count once
    rows.append((None, None, "transactions", 0, 99, None, 0))
    got = {(r.value_text, r.n_records) for r in duplicate_payloads(_records(spark, rows)).collect()}
    want = {(v.decode(), len(ids)) for v, ids in seen.items() if len(ids) >= 2}
    assert got == want
    first = {r.value_text: r.first_seen for r in duplicate_payloads(_records(spark, rows)).collect()}
    a = payloads[0]
    assert first[a.decode()].replace(tzinfo=dt.timezone.utc).timestamp() == 1_772_000_000 + min(seen[a])


def test_hour_field_mismatch_cases(spark):
    # Event-time texts made up for the test.
    cases = [
        ("2026-03-05T11:30:27", 11, False),
        ("2026-03-05T11:30:27", 12, True),
        ("2026-03-05 18:00:00", 3, True),
        ("2026-03-05T18:00:00.123+01:00", 18, False),
        ("2026-03-05T18:00:00Z", 17, True),
        ("2026-02-30T10:00:00", 3, False),
        ("2026-03-05T25:00:00", 3, False),
        ("n/a", 3, False),
        ("2026-03-05T18:00:00 extra", 3, False),
        ("2026-03-05T18:00:00", None, False),
    ]
    rows = [(f"TX{i}", "u", 1.0, "c", "s", "p", h, ts) for i, (ts, h, _) in enumerate(cases)]
    got = {r.tx_id for r in hour_field_mismatch(spark.createDataFrame(rows, TRANSACTION_SCHEMA)).collect()}
    assert got == {f"TX{i}" for i, (_, _, out) in enumerate(cases) if out}


def test_top_k_reports_avoid_a_full_sort(spark, sf001):
    from alertwise.plans import jobs

    plan = latest_alerts(jobs.archived_alerts(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
