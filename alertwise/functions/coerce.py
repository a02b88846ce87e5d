"""Lenient text-to-value conversions and display labels.

Spark runs in ANSI mode, where a bad ``cast`` raises; reports must instead turn
unreadable text into null and keep the row, so every conversion here goes
through ``try_cast`` / ``try_to_timestamp``.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO date and time with an optional fraction and zone.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$"

# Decimal numbers, and the names a double's special values are written by. A plain
# cast would also take Java's type suffixes, as in "4d".
NUMBER_PATTERN = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity)\s*$"

# Event-time layout written by the producer: ISO date and time, no zone, no fraction.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"


def number(c: Column) -> Column:
    """Text to double; null when not written as a number."""
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def to_double(c: Column) -> Column:
    """Text to double; null when not a number. NaN counts as not a number."""
    d = number(c)
    return F.when(~F.isnan(d), d)


def whole_number(d: Column) -> Column:
    """A double to int when it is a whole number in the int range; else null
    (NaN and infinities included)."""
    whole = d == F.floor(d)
    in_range = (d >= F.lit(-2147483648.0)) & (d <= F.lit(2147483647.0))
    return F.when(whole & in_range, d.cast("int"))


def to_int(c: Column) -> Column:
    """Text to int via double, so '4' and '4.0' both give 4; null for non-numbers,
    fractions and values outside the int range."""
    return whole_number(number(c))


def event_time(c: Column) -> Column:
    """Event-time text ``yyyy-MM-ddTHH:mm:ss`` to a wall-clock timestamp; else null.

    Only that exact layout is read; invalid dates such as 30 February give null.
    The conversion never involves a time zone, so a wall-clock time that a
    daylight-saving change skips in the session's zone is kept as written.
    """
    return F.when(c.rlike(EVENT_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def instant(c: Column) -> Column:
    """ISO-8601 date and time (as the CSV sink writes processed_at) to a timestamp; else null.

    Text without a zone is in UTC, whatever the session's zone.
    """
    zone = F.regexp_extract(c, INSTANT_PATTERN, 2)
    return F.when(c.rlike(INSTANT_PATTERN), F.concat(c, F.when(zone == "", "Z").otherwise("")).try_cast("timestamp"))


def money_whole(c: Column) -> Column:
    """'1,234 PLN': rounded half-to-even to a whole number, thousands separated."""
    return F.when(c.isNotNull(), F.concat(F.format_number(F.bround(c, 0), 0), F.lit(" PLN")))


def money_cents(c: Column) -> Column:
    """'1234.50 PLN': rounded half-to-even to two decimals, no separators."""
    return F.when(c.isNotNull(), F.format_string("%.2f PLN", F.bround(c, 2)))


def coerce_numeric(df: DataFrame, cols: Sequence[str] = ("amount", "risk_score")) -> DataFrame:
    """Columns converted to double, null where not a number (NaN included);
    columns the frame lacks are skipped."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: to_double(F.col(c).cast("string")) for c in present})


def coerce_timestamps(df: DataFrame, cols: Sequence[str] = ("timestamp", "processed_at")) -> DataFrame:
    """``timestamp`` to a wall-clock time and other columns to instants, null where
    unreadable; columns the frame lacks are skipped."""
    present = [c for c in cols if c in df.columns]
    conv = {c: (event_time if c == "timestamp" else instant)(F.col(c).cast("string")) for c in present}
    return df.withColumns(conv)
