import json
import math

from pyspark.sql import functions as F

from alertwise.operators.quality import field_type_errors, quarantine_unparsable
from alertwise.schema import MESSAGE_SCHEMA, TRANSACTION_COLUMNS
from alertwise.sources.messages import decode_messages, encode_json
from alertwise.streaming.alert_job import alert_stream

GOOD = {"tx_id": "TX1", "user_id": "u001", "amount": 4200.5, "category": "elektronika",
        "store": "Kraków", "payment_method": "blik", "hour": 3, "timestamp": "2026-03-02T03:04:05"}


def _messages(spark, values):
    rows = [(None, v.encode("utf-8") if v is not None else None, "transactions", 0, i, None, 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA.simpleString()).withColumn(
        "timestamp", F.lit("2026-03-02 00:00:00").cast("timestamp"))


def _with(**changes):
    d = dict(GOOD)
    d.update(changes)
    return json.dumps({k: v for k, v in d.items() if v is not ...})


# Malformed and oddly typed payloads, made up for the test.
VALUES = [
    json.dumps(GOOD, ensure_ascii=True),
    _with(amount=4000),
    _with(amount="4000"),
    _with(hour="3"),
    _with(hour=3.0),
    _with(amount=float("nan")),
    _with(amount="NaN"),
    _with(category=7),
    _with(Amount=5, device="x"),
    _with(hour=99),
    '{"tx_id": "TX1", "amount": 5',
    "ping",
    "[" + json.dumps(GOOD) + "]",
    "{}",
    "",
    None,
    '{"tx_id": "TX1" "amount": 5}',
]


def test_decode_cases(spark):
    rows = decode_messages(_messages(spark, VALUES)).collect()
    assert len(rows) == len(VALUES)
    assert rows[0].store == "Kraków" and rows[0].amount == 4200.5
    assert rows[1].amount == 4000.0
    assert rows[2].amount is None and rows[2].tx_id == "TX1"
    assert rows[3].hour is None and rows[4].hour is None and rows[3].store == "Kraków"
    assert math.isnan(rows[5].amount) and math.isnan(rows[6].amount)
    assert rows[7].category == "7"
    assert rows[8].amount == 4200.5
    assert rows[9].hour == 99
    for r in rows[10:]:
        assert all(r[c] is None for c in TRANSACTION_COLUMNS)


def test_quarantine_and_decode_partition_the_input(spark):
    msgs = _messages(spark, VALUES)
    q = quarantine_unparsable(msgs)
    assert q.count() == 7
    decoded = decode_messages(msgs)
    some = decoded.filter(" OR ".join(f"{c} IS NOT NULL" for c in TRANSACTION_COLUMNS)).count()
    assert some + q.count() == len(VALUES)


def test_field_type_errors(spark):
    counts = {r.field: r.n_mistyped for r in field_type_errors(_messages(spark, VALUES)).collect()}
    assert set(counts) == set(TRANSACTION_COLUMNS)
    assert counts["amount"] == 1
    assert counts["hour"] == 2
    assert counts["category"] == 0


def test_parse_happens_once(spark):
    plan = alert_stream(_messages(spark, VALUES))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1


def test_publish_round_trip_keeps_values(spark, sf001):
    from alertwise.sources.tables import read_transactions

    txs = read_transactions(spark, f"{sf001}/tx_history.parquet")
    msgs = encode_json(txs).select("key", "value", F.lit("transactions").alias("topic"))
    back = decode_messages(msgs)
    assert back.exceptAll(txs).count() == 0 and txs.exceptAll(back).count() == 0


def test_event_time_lag_brute_force(spark):
    import datetime as dt

    from alertwise.operators.quality import event_time_lag

    broker = dt.datetime(2026, 3, 5, 12, 30, tzinfo=dt.timezone.utc)
    # Event times made up for the test: on time, late by days, later than broker, unreadable.
    events = ["2026-03-05T12:10:00", "2026-03-02T11:00:00", "2026-03-05T20:00:00", "n/a", "2026-02-30T10:00:00",
              "2026-03-05 12:10:00"]
    rows = [(None, json.dumps(dict(GOOD, timestamp=e)).encode(), "transactions", 0, i, broker, 0) for i, e in enumerate(events)]
    msgs = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = {r.lag_hours: r.n for r in event_time_lag(msgs).collect()}
    want = {}
    for e in events:
        try:
            t = dt.datetime.strptime(e, "%Y-%m-%dT%H:%M:%S").replace(tzinfo=dt.timezone.utc)
        except ValueError:
            continue
        h = int((broker - t).total_seconds() // 3600)
        want[h] = want.get(h, 0) + 1
    assert got == want
