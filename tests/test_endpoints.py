import json

from pyspark.sql import functions as F

from alertwise.sources import messages
from alertwise.sources.messages import DEFAULT_BOOTSTRAP_SERVERS, bootstrap_servers, messages_for_topic
from alertwise.schema import TRANSACTION_SCHEMA


def test_bootstrap_servers_order(monkeypatch):
    monkeypatch.delenv("KAFKA_BOOTSTRAP_SERVERS", raising=False)
    assert bootstrap_servers() == DEFAULT_BOOTSTRAP_SERVERS == "broker:9092"
    monkeypatch.setenv("KAFKA_BOOTSTRAP_SERVERS", "k1:9092,k2:9092")
    assert bootstrap_servers() == "k1:9092,k2:9092"
    assert bootstrap_servers("x:1") == "x:1"


class _Recorder:
    """Stands in for a stream reader or writer and records the options set."""

    def __init__(self):
        self.options = {}
        self.format_name = None
        self.saved = False

    def format(self, name):
        self.format_name = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self

    def save(self):
        self.saved = True


def test_kafka_source_options(monkeypatch):
    rec = _Recorder()

    class FakeSpark:
        readStream = rec

    monkeypatch.delenv("KAFKA_BOOTSTRAP_SERVERS", raising=False)
    messages.kafka_source(FakeSpark())
    assert rec.format_name == "kafka"
    assert rec.options == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "transactions",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    rec.options.clear()
    messages.kafka_source(FakeSpark(), min_partitions=64, max_offsets_per_trigger=100000)
    assert rec.options["minPartitions"] == "64" and rec.options["maxOffsetsPerTrigger"] == "100000"


def test_publish_writes_unkeyed_json_to_topic(spark, monkeypatch):
    # A transaction made up for the test.
    txs = spark.createDataFrame(
        [("TX1", "u001", float("nan"), "odzież", " Kraków ", None, 3, "2026-03-02T03:04:05")], TRANSACTION_SCHEMA
    )
    rec = _Recorder()
    monkeypatch.setattr(type(txs), "write", property(lambda self: rec.__setattr__("df", self) or rec))
    messages.publish_messages(txs, servers="k:1")
    assert rec.format_name == "kafka" and rec.saved
    assert rec.options == {"kafka.bootstrap.servers": "k:1", "topic": "transactions"}
    row = rec.df.first()
    assert row.key is None
    payload = json.loads(bytes(row.value).decode("utf-8"))
    assert list(payload) == [f.name for f in TRANSACTION_SCHEMA.fields]
    assert payload["store"] == " Kraków " and payload["payment_method"] is None
    shaped = messages_for_topic(txs)
    assert shaped.columns == ["key", "value", "topic"] and shaped.select(F.col("topic")).first()[0] == "transactions"
