"""Live bursts of transactions against a plain version, under several orders and cuts of the stream."""

import datetime as dt
import json
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from alertwise.plans import jobs
from alertwise.schema import MESSAGE_SCHEMA
from alertwise.sources.messages import message_file_source
from alertwise.streaming import bursts

TIME = re.compile(r"(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d)(\.\d+)?(Z|[+-]\d\d:?\d\d)?")


def written(text):
    found = TIME.fullmatch(text or "")
    try:
        return found and dt.datetime.fromisoformat(f"{found[1]}T{found[2]}")
    except ValueError:
        return None


def plain(rows):
    """Bursts of decoded messages, counted one by one."""
    key = lambda r: tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
    windows = {}
    for r in {key(r): r for r in rows}.values():
        at = written(r.timestamp)
        if r.user_id is None or at is None:
            continue
        first = at.replace(minute=at.minute // 10 * 10, second=0)
        for i in range(6):
            windows.setdefault((r.user_id, first - dt.timedelta(minutes=10 * i)), []).append(r.amount)
    amounts = lambda v: [a for a in v if a is not None and not math.isnan(a)]
    return {k: (len(v), round(math.fsum(amounts(v)), 4) if amounts(v) else None) for k, v in windows.items() if len(v) >= 3}


def found(df):
    rows = df.collect()
    out = {(r.user_id, r.window_start): (r.n_transactions, None if r.total_amount is None else round(r.total_amount, 4)) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_messages(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    expected = plain(jobs.decode_messages(spark, data_dir).collect())
    assert expected and found(jobs.live_transaction_bursts(spark, data_dir)) == expected


def message(user, at, amount=10.0, **more):
    return json.dumps({"tx_id": "TX1", "user_id": user, "amount": amount, "timestamp": at, **more})


@pytest.mark.parametrize("order, files", [("i", 1), ("i", 4), ("-i", 5), ("hash(i)", 3)])
def test_any_order_and_any_batches_give_the_same_result(spark, scratch, order, files):
    # Made up: four payments within an hour, one of them re-sent, one far too late, and odd ones.
    texts = [message("u1", f"2026-03-02T10:0{i}:00", float(i)) for i in range(4)]
    texts += [texts[0], texts[0].replace("10:00:00", "10:00:00Z"), message("u1", "2026-03-02T10:59:59", None), message("u1", "n/a"), message(None, "2026-03-02T10:00:00")]
    texts += [message("u2", "2026-03-02T23:50:00", float("nan"), store=str(i)) for i in range(3)] + [message("u2", "2026-03-02T23:50:00", 0.0), message("u2", "2026-03-02T23:50:00", -0.0), "", "no json"]
    rows = [(None, t.encode(), "transactions", 0, i, dt.datetime(2026, 3, 2), 0) for i, t in enumerate(texts)]
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    ordered = messages.withColumn("i", F.col("offset")).orderBy(F.expr(order)).drop("i").collect()
    for k in range(files):
        spark.createDataFrame(ordered[k::files], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    stream = bursts.bursts(message_file_source(spark, f"{scratch}/in", max_files_per_trigger=1))
    bursts.start_burst_report(stream, f"{scratch}/out", f"{scratch}/checkpoint", {"availableNow": True}).awaitTermination()
    expected = plain(jobs.messages.decode_messages(messages).collect())
    assert found(bursts.read_bursts(spark, f"{scratch}/out")) == found(bursts.bursts(messages)) == expected
    assert expected["u1", dt.datetime(2026, 3, 2, 10)] == (6, 6.0) and expected["u2", dt.datetime(2026, 3, 2, 23, 50)] == (4, 0.0)


def test_nothing_arrived(spark, scratch):
    assert bursts.read_bursts(spark, f"{scratch}/none").count() == 0


def test_state_is_small_and_on_disk(spark, scratch):
    # Made up: forty payments of one customer, far apart.
    start = dt.datetime(2026, 3, 2, 0, 20)
    texts = [message("u1", (start + dt.timedelta(hours=5 * i)).isoformat()) for i in range(40)]
    rows = [(None, t.encode(), "transactions", 0, i, start, 0) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{scratch}/in")
    query = bursts.start_burst_report(bursts.bursts(message_file_source(spark, f"{scratch}/in")), f"{scratch}/out", f"{scratch}/checkpoint", {"availableNow": True})
    query.awaitTermination()
    operators = [o for p in query.recentProgress for o in p["stateOperators"]]
    assert 40 < sum(o["numRowsUpdated"] for o in operators) <= 3 * 40
    assert all(any(k.startswith("rocksdb") for k in o["customMetrics"]) for o in operators)
