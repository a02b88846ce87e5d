import os

from alertwise.operators import reports
from alertwise.sources.archive import load_alert_archive
from alertwise.sources.messages import message_file_source
from alertwise.sources.tables import read_messages
from alertwise.streaming import live
from alertwise.streaming.alert_job import alert_stream, run_alert_job

ROW_COLUMNS = ["tx_id", "user_id", "amount", "category", "store", "payment_method", "hour", "timestamp",
               "risk_score", "risk_level", "triggered_rules"]


def _land(spark, sf001, inbox, parts):
    msgs = read_messages(spark, os.path.join(sf001, "tx_messages.parquet"))
    pieces = msgs.randomSplit([1.0] * parts, seed=3)
    for i, piece in enumerate(pieces):
        piece.write.parquet(os.path.join(inbox, f"part-{i}"))
    return msgs


def _same(a, b):
    a, b = a.select(ROW_COLUMNS), b.select(ROW_COLUMNS)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_equals_batch_and_restart_adds_only_new(spark, sf001, scratch):
    inbox, out, ckpt = (os.path.join(scratch, p) for p in ("inbox", "alerts.csv", "ckpt"))
    msgs = read_messages(spark, os.path.join(sf001, "tx_messages.parquet"))
    first, second = msgs.randomSplit([0.6, 0.4], seed=5)
    first.write.parquet(os.path.join(inbox, "a"))
    source = message_file_source(spark, inbox + "/*", max_files_per_trigger=2)
    run_alert_job(spark, source, out, ckpt, console=False, trigger={"availableNow": True})
    assert _same(load_alert_archive(spark, out, as_written=True), alert_stream(first))
    second.write.parquet(os.path.join(inbox, "b"))
    source = message_file_source(spark, inbox + "/*", max_files_per_trigger=2)
    run_alert_job(spark, source, out, ckpt, console=False, trigger={"availableNow": True})
    got = load_alert_archive(spark, out, as_written=True)
    assert _same(got, alert_stream(msgs))
    assert got.select("processed_at").distinct().count() >= 2


def test_live_counts_equal_batch(spark, sf001, scratch):
    inbox = os.path.join(scratch, "inbox")
    msgs = _land(spark, sf001, inbox, 4)
    stream = alert_stream(message_file_source(spark, inbox + "/*", max_files_per_trigger=1))
    out = os.path.join(scratch, "live")
    q = live.start_live_report(live.live_counts(stream, "store"), out, out + "-ckpt", trigger={"availableNow": True})
    q.awaitTermination()
    got = live.read_live_report(spark, out)
    want = reports.count_by(alert_stream(msgs), "store")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    out2 = os.path.join(scratch, "kpis")
    q = live.start_live_report(live.live_kpis(stream), out2, out2 + "-ckpt", trigger={"availableNow": True})
    q.awaitTermination()
    k = live.read_live_report(spark, out2).first()
    b = live.live_kpis(alert_stream(msgs)).first()
    assert (k.n, k.n_critical, k.n_high, k.max_amount) == (b.n, b.n_critical, b.n_high, b.max_amount)
    assert abs(k.mean_amount - b.mean_amount) < 1e-6


def test_orphan_part_files_are_ignored(spark, sf001, scratch):
    inbox, out, ckpt = (os.path.join(scratch, p) for p in ("inbox", "alerts.csv", "ckpt"))
    msgs = read_messages(spark, os.path.join(sf001, "tx_messages.parquet"))
    msgs.limit(3000).write.parquet(os.path.join(inbox, "a"))
    run_alert_job(spark, message_file_source(spark, inbox + "/*"), out, ckpt, console=False,
                  trigger={"availableNow": True})
    before = load_alert_archive(spark, out, as_written=True).count()
    # A part file no batch committed, made up for the test (as a crashed writer leaves it).
    header = "tx_id,user_id,amount,category,store,payment_method,hour,timestamp,risk_score,risk_level,triggered_rules,processed_at"
    with open(os.path.join(out, "part-99999-orphan-c000.csv"), "w", encoding="utf-8") as f:
        f.write(header + "\nTX0,u0,5000.0,sport,Kraków,karta,2,2026-03-02T02:00:00,4,HIGH,\"HIGH_AMOUNT, NIGHT_TX\",2026-03-02T12:00:00.000Z\n")
    assert before > 0
    assert load_alert_archive(spark, out, as_written=True).count() == before


def test_one_live_query_serves_every_report(spark, sf001, scratch):
    inbox = os.path.join(scratch, "inbox")
    msgs = _land(spark, sf001, inbox, 3)
    stream = alert_stream(message_file_source(spark, inbox + "/*", max_files_per_trigger=1))
    out = os.path.join(scratch, "live-all")
    q = live.start_live_report(live.live_dashboard(stream), out, out + "-ckpt", trigger={"availableNow": True})
    q.awaitTermination()
    result = live.read_live_report(spark, out)
    batch = alert_stream(msgs)
    for report in live.LIVE_BREAKDOWNS:
        got = live.live_view(result, report)
        want = live.live_counts(batch, live.LIVE_BREAKDOWNS[report])
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, report
    k = live.live_view(result, "kpis").first()
    b = live.live_kpis(batch).first()
    assert (k.n, k.max_amount, k.n_critical, k.n_high) == (b.n, b.max_amount, b.n_critical, b.n_high)
    assert abs(k.mean_amount - b.mean_amount) < 1e-6
