"""Data-quality checks on the raw feed, the history and the archive.

They surface what the alert job otherwise hides: messages it silently drops,
fields nulled by a type mismatch, re-sent payloads that would be scored twice,
offsets lost while the stream tolerated data loss, stored hours that disagree
with the event time, and archived alerts that the current rules would score
differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertwise.functions.coerce import event_time
from alertwise.functions.rules import ALERT_THRESHOLD, DEFAULT_RULES, ELECTRONICS, level_column, score_column, triggered_rules_column
from alertwise.schema import ALERT_COLUMNS, TRANSACTION_COLUMNS
from alertwise.sources.messages import parse_transactions, raw_fields, value_text

# Offsets per block when looking for gaps; bounds the rows one window group sorts.
OFFSET_BLOCK = 1 << 20


def quarantine_unparsable(messages: DataFrame) -> DataFrame:
    """Records whose value yields no transaction field at all (null, empty, not
    JSON, not an object, or an object without any of the eight fields set):
    ``partition, offset, timestamp, value_text``."""
    text = messages.select(
        F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"),
        F.col("timestamp").alias("_broker_time"),
        F.col("value").cast("string").alias("value_text"),
    )
    keep = ("_partition", "_offset", "_broker_time", "value_text")
    parsed = parse_transactions(text, keep=keep, text_column="value_text")
    all_null = F.lit(True)
    for c in TRANSACTION_COLUMNS:
        all_null = all_null & F.col(c).isNull()
    return parsed.filter(all_null).select(
        F.col("_partition").alias("partition"),
        F.col("_offset").alias("offset"),
        F.col("_broker_time").alias("timestamp"),
        "value_text",
    )


def field_type_errors(messages: DataFrame) -> DataFrame:
    """``field, n_mistyped``: per transaction field, records where the key is
    present with a non-null value that the typed parse had to null. All eight
    fields are listed; text fields accept any scalar and so stay at zero."""
    both = raw_fields(messages.select(F.col("value").cast("string").alias("json")))
    counts = both.agg(
        *[F.count_if(F.col(f"r.{c}").isNotNull() & F.col(f"t.{c}").isNull()).alias(c) for c in TRANSACTION_COLUMNS]
    )
    cells = [F.struct(F.lit(c).alias("field"), F.col(c).cast("bigint").alias("n_mistyped")) for c in TRANSACTION_COLUMNS]
    return counts.select(F.inline(F.array(*cells)))


# Event-time text: date, 'T' or blank, time, optional fraction and zone.
_EVENT_TEXT = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$"


def written_time(text: Column) -> Column:
    """The date and time written in an event-time text, its zone and fraction ignored; null when unreadable."""
    wall = F.concat_ws("T", F.regexp_extract(text, _EVENT_TEXT, 1), F.regexp_extract(text, _EVENT_TEXT, 2))
    # A zone-free cast checks that the date and time exist (no 30 February, no 25:00).
    return F.when(text.rlike(_EVENT_TEXT), wall.try_cast("timestamp_ntz"))


def hour_field_mismatch(transactions: DataFrame) -> DataFrame:
    """Transactions whose ``hour`` field differs from the hour written in their
    event-time text, with that hour as ``ts_hour``. Unreadable times and null
    hours are skipped; the zone is ignored."""
    out = transactions.withColumn("ts_hour", F.hour(written_time(F.col("timestamp"))))
    return out.filter(F.col("hour").isNotNull() & F.col("ts_hour").isNotNull() & (F.col("hour") != F.col("ts_hour")))


def missed_alerts_by_spelling(messages: DataFrame) -> DataFrame:
    """Messages that would be alerts had their category been spelt ``elektronika``.

    The category is compared without case and surrounding blanks; ``risk_score`` is the
    message's own score and ``corrected_score`` the one with the right spelling.
    """
    text = messages.select(F.col("partition").alias("_p"), F.col("offset").alias("_o"), value_text(messages).alias("json"))
    parsed = parse_transactions(text, keep=("_p", "_o"))
    spelt = F.lower(F.regexp_replace("category", r"(?U)^\s+|\s+$", "")) == ELECTRONICS
    corrected = parsed.withColumns({"_written": F.col("category"), "risk_score": score_column()}).withColumn(
        "category", F.when(spelt, ELECTRONICS).otherwise(F.col("category"))
    )
    scored = corrected.withColumn("corrected_score", score_column()).withColumn("category", F.col("_written"))
    missed = scored.filter((F.col("risk_score") < ALERT_THRESHOLD) & (F.col("corrected_score") >= ALERT_THRESHOLD))
    return missed.select(F.col("_p").alias("partition"), F.col("_o").alias("offset"), *TRANSACTION_COLUMNS, "risk_score", "corrected_score")


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """``value_text, n_records, first_seen``: payloads carried by two or more
    distinct records. A record landed twice (same partition and offset) counts
    once; bytes compare exactly.

    Records are first reduced to one row per (value, record) by a hash
    aggregate, spread evenly by the record key; the count per value then runs
    with map-side partial counts, so one payload re-sent very often still
    costs one row per map task.
    """
    records = (
        messages.filter(F.col("value").isNotNull())
        .groupBy("value", "partition", "offset")
        .agg(F.min("timestamp").alias("timestamp"))
    )
    grouped = records.groupBy("value").agg(
        F.count(F.lit(1)).alias("n_records"), F.min("timestamp").alias("first_seen")
    )
    return grouped.filter(F.col("n_records") >= 2).select(
        F.col("value").cast("string").alias("value_text"), "n_records", "first_seen"
    )


def offset_gaps(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """``partition, gap_start, gap_end, n_missing``: runs of offsets missing
    between a partition's smallest and largest present offset.

    Offsets are cut into blocks of ``block`` values and shuffled once by
    (partition, block); that partitioning serves the de-duplication and one
    window (at most ``block`` rows per group) that finds the gaps inside a block
    and the block's first and last offsets. Gaps that cross block edges come
    from a window over one row per block. A busy topic partition is thus spread
    over many tasks.
    """
    offs = (
        messages.select("partition", "offset")
        .withColumn("blk", F.floor(F.col("offset") / block))
        .repartition("partition", "blk")
        .dropDuplicates(["partition", "blk", "offset"])
    )
    in_block = Window.partitionBy("partition", "blk").orderBy("offset")
    whole_block = in_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = (
        offs.withColumn("nxt", F.lead("offset").over(in_block))
        .withColumn("first", F.first("offset").over(whole_block))
        .withColumn("last", F.last("offset").over(whole_block))
    )
    inner = marked.filter(F.col("nxt") - F.col("offset") > 1).select(
        "partition", (F.col("offset") + 1).alias("gap_start"), (F.col("nxt") - 1).alias("gap_end")
    )
    # One row per block, from the same windowed rows (so the same shuffle serves both).
    edges = marked.filter(F.col("offset") == F.col("first")).select("partition", "blk", "first", "last")
    by_block = Window.partitionBy("partition").orderBy("blk")
    across = (
        edges.withColumn("next_first", F.lead("first").over(by_block))
        .filter(F.col("next_first") - F.col("last") > 1)
        .select("partition", (F.col("last") + 1).alias("gap_start"), (F.col("next_first") - 1).alias("gap_end"))
    )
    gaps = inner.unionByName(across)
    return gaps.withColumn("n_missing", F.col("gap_end") - F.col("gap_start") + 1).orderBy("partition", "gap_start")


def alert_archive_consistency(alerts: DataFrame) -> DataFrame:
    """Archived alerts whose stored score, level or rule list differs from what the
    current rules give for their amount, category and hour, with the expected
    values. A null stored value differs from any expected value."""
    score = score_column(DEFAULT_RULES)
    expected = alerts.withColumns(
        {
            "expected_score": score,
            "expected_level": level_column(score),
            "expected_rules": triggered_rules_column(DEFAULT_RULES),
        }
    )
    differs = (
        ~F.col("risk_score").eqNullSafe(F.col("expected_score"))
        | ~F.col("risk_level").eqNullSafe(F.col("expected_level"))
        | ~F.col("triggered_rules").eqNullSafe(F.col("expected_rules"))
    )
    return expected.filter(differs).select(*ALERT_COLUMNS, "expected_score", "expected_level", "expected_rules")


def event_time_lag(messages: DataFrame) -> DataFrame:
    """``lag_hours, n``: how many hours each message's event time lies before its
    broker time (negative when the event claims to be later), per whole hour.

    Event-time text is read as written (no zone) and compared with the broker
    time's UTC wall clock; unreadable event times are left out. Late events are
    scored like any other, so this shows how much a watermark would drop.
    """
    decoded = parse_transactions(
        messages.select(F.col("timestamp").alias("_broker_time"), F.col("value").cast("string").alias("json")),
        keep=("_broker_time",),
    )
    event = event_time(F.col("timestamp"))
    # Both sides as seconds since the epoch without any time-zone rule: the
    # broker time is an instant; the event's wall clock is counted as UTC.
    event_seconds = (
        F.unix_date(F.to_date(event)).cast("bigint") * 86400
        + F.hour(event) * 3600
        + F.minute(event) * 60
        + F.second(event)
    )
    lag = F.floor((F.unix_seconds(F.col("_broker_time")) - event_seconds) / F.lit(3600)).cast("int")
    return (
        decoded.select(lag.alias("lag_hours"))
        .filter(F.col("lag_hours").isNotNull())
        .groupBy("lag_hours")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("lag_hours")
    )
