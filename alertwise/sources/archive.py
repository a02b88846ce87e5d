"""The alert archive: CSV part files left by the alert job, read back as typed alerts.

An archive is handled as a table of lines (file_name, line_no, line). A folder
on disk is turned into that table by :func:`folder_lines`; a table of lines that
was already landed can be passed directly. Parsing then runs on every executor:

* one aggregation per file finds its header and checks that every data line
  has as many fields as the header (a file failing that is unreadable);
* the data lines are joined to the readable files' headers on ``file_name``
  (a small per-file table, broadcast by adaptive execution when it fits) and
  each column is taken by header name, so files whose columns are in another
  order, or missing some, still line up;
* the text fields are converted leniently: bad numbers and times become null.

A folder on disk arrives one row per file, so its header and data records
are together: :func:`parse_alert_files` checks and splits each file inside its
own row, with no aggregation, join or shuffle. The line-table path above is
for archives landed one row per line.

Only files whose name is ``part-*.csv`` count, at any depth. Zero-byte and
header-only files contribute nothing. Every line after the header is data: a blank
line has one field, so it makes a file of several columns unreadable instead of
hiding damage, and a null line of a landed table counts as a blank one. When a
folder is read, a quoted value may hold line breaks: files are cut into records at
line breaks outside quotes.

The archive is scanned twice, once for the per-file aggregate and once for the
data lines; no data line is shuffled unless the per-file table is too large to
broadcast.
"""

from __future__ import annotations

import os
import re
from typing import Optional
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertwise.functions.coerce import event_time, instant, number, whole_number
from alertwise.functions.csvline import field_value, field_values, header_names, tokens
from alertwise.schema import ALERT_COLUMNS, ALERT_LINES_SCHEMA, ALERT_SCHEMA, ARCHIVED_ALERT_SCHEMA

ARCHIVE_PATH_ENV = "ALERTS_CSV_PATH"
# Last path segment of a file that holds alerts.
PART_FILE_PATTERN = r"(^|/)part-[^/]*\.csv$"
# Stands for a quoted empty value while files are read, to tell it from a missing one:
# two private-use characters, which no alert holds.
_EMPTY = "\ue000\ue001"
# One CSV record: quoted runs (which may hold line breaks) or other characters,
# up to a line break.
_RECORD = r'(?s)((?:"(?:[^"\\]++|\\.)*+"|[^\n"]++|")*+)\n'


def part_file_lines(lines: DataFrame, any_name: bool = False) -> DataFrame:
    """Lines of part files only (of every file with ``any_name``), with ``is_data``
    (a line after the header) and ``n_fields`` (its field count). Null lines become
    blank ones, but for the one that stands for a zero-byte file. ``mark_0`` and
    ``mark_1`` are hashes of the line as it is and its number."""
    is_data = F.col("line_no") > 1
    kept = lines if any_name else lines.filter(F.col("file_name").rlike(PART_FILE_PATTERN))
    return (
        kept.withColumns({"is_data": is_data, **{f"mark_{i}": F.xxhash64("line_no", "line", F.lit(i)) for i in (0, 1)}})
        .withColumn("line", F.when(F.col("line_no") > 0, F.coalesce("line", F.lit(""))))
        .withColumn("n_fields", F.when(is_data, F.size(tokens(F.col("line")))))
    )


def file_layouts(lines: DataFrame, any_name: bool = False) -> DataFrame:
    """One row per part file: its header line, header field count (0 without a
    header), number of data lines, whether every data line fits the header, and two
    digests that copies of the file share, in whatever order its lines arrive.

    One aggregation with map-side partial results does it all, so a file holding
    most of the lines does not load one task: field counts reduce to a min and a
    max, and the header (the file's only line 1) to a list of at most one line.
    """
    parts = part_file_lines(lines, any_name)
    per_file = parts.groupBy("file_name").agg(
        F.count_if(F.col("is_data")).alias("n_rows"),
        F.min("n_fields").alias("min_fields"),
        F.max("n_fields").alias("max_fields"),
        F.collect_list(F.when(F.col("line_no") == 1, F.col("line"))).alias("headers"),
        F.bit_xor("mark_0").alias("mark_0"),
        F.bit_xor("mark_1").alias("mark_1"),
    )
    header = F.col("header")
    n_columns = F.when(header.isNotNull(), F.size(tokens(header))).otherwise(F.lit(0))
    return (
        per_file.select("file_name", "n_rows", "min_fields", "max_fields", F.get(F.col("headers"), 0).alias("header"), "mark_0", "mark_1")
        .withColumn("n_columns", n_columns.cast("int"))
        .withColumn(
            "readable",
            (F.col("n_rows") == 0)
            | ((F.col("min_fields") == F.col("n_columns")) & (F.col("max_fields") == F.col("n_columns"))),
        )
    )


def _typed(raw: DataFrame, as_written: bool = False) -> DataFrame:
    """Text columns as written; numbers and times converted, null when unreadable.

    ``as_written`` keeps the alert job's own layout: event time stays text and a
    NaN amount stays NaN.

    Each text value is cast once, in its own projection, and the typed row is
    emitted through ``inline``: filters written on the result then stay above
    it instead of being pushed down and re-evaluating every conversion.
    """
    cast = raw.select(
        *[F.col(c) for c in ALERT_COLUMNS],
        number(F.col("amount")).alias("_amount"),
        number(F.col("hour")).alias("_hour"),
        number(F.col("risk_score")).alias("_score"),
    )
    amount = F.col("_amount") if as_written else F.when(~F.isnan("_amount"), F.col("_amount"))
    typed = {
        "amount": amount,
        "hour": whole_number(F.col("_hour")),
        "risk_score": whole_number(F.col("_score")),
        "processed_at": instant(F.col("processed_at")),
    }
    schema = ALERT_SCHEMA if as_written else ARCHIVED_ALERT_SCHEMA
    if not as_written:
        typed["timestamp"] = event_time(F.col("timestamp"))
    row = F.struct(*[typed.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])
    return cast.select(F.inline(F.array(row)))


def parse_alert_lines(lines: DataFrame, as_written: bool = False, any_name: bool = False, copies: bool = True) -> DataFrame:
    """Tolerant read: the typed alerts of every readable part file, repeats kept.

    With ``as_written`` the rows keep the alert job's layout (see :func:`_typed`);
    with ``any_name`` files count whatever their name. Without ``copies``, files that
    are equal line by line count once, whatever their names.
    """
    layouts = file_layouts(lines, any_name).filter(F.col("readable") & (F.col("n_rows") > 0))
    if not copies:
        one = F.min(F.struct("file_name", "header")).alias("one")
        layouts = layouts.groupBy("mark_0", "mark_1", "n_rows").agg(one).select("one.*")
    headers = layouts.select("file_name", header_names(F.col("header")).alias("names"))
    data = part_file_lines(lines, any_name).filter("is_data").select("file_name", field_values(F.col("line")).alias("vals"))
    joined = data.join(headers, "file_name")

    def by_name(c: str):
        return F.get(F.col("vals"), (F.array_position(F.col("names"), F.lit(c)) - 1).cast("int")).alias(c)

    return _typed(joined.select(*[by_name(c) for c in ALERT_COLUMNS]), as_written)


def write_alert_table(alerts: DataFrame, path: str) -> None:
    """Write alerts as Parquet, a folder per ``event_date`` (the date of ``timestamp``, also when that is null).

    Adaptive execution gathers the rows of a date before they are written and cuts dates
    with many rows apart, so files are neither as small as the alert job's nor ever huge.
    """
    dated = alerts.withColumn("event_date", F.to_date("timestamp"))
    dated.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(path)


def read_alert_table(spark: SparkSession, path: str) -> DataFrame:
    """The alerts that :func:`write_alert_table` wrote, with ``event_date`` last."""
    schema = T.StructType([*ARCHIVED_ALERT_SCHEMA.fields, T.StructField("event_date", T.DateType())])
    return spark.read.schema(schema).parquet(path)


def strict_file_report(lines: DataFrame, any_name: bool = False) -> DataFrame:
    """Strict read: per part file its name, data line count and header field count.

    Evaluating the result fails, naming a file, if any part file is unreadable.
    """
    return _fail_on_unreadable(file_layouts(lines, any_name)).select("file_name", "n_rows", "n_columns")


def _fail_on_unreadable(layouts: DataFrame) -> DataFrame:
    """The same rows; evaluating any part of them fails, naming a file, if one is unreadable.

    The check is a filter, which no later selection of columns can drop.
    """
    failing = F.raise_error(F.concat(F.lit("unreadable alert file: "), F.col("file_name"))).cast("boolean")
    return layouts.filter(F.when(F.col("readable"), F.lit(True)).otherwise(failing))


def file_report(lines: DataFrame) -> DataFrame:
    """``file_name, status, n_rows, n_bad_rows``: what the tolerant read makes of every file.

    ``status`` is ``ignored`` for files not named ``part-*.csv``, ``empty`` without data
    lines, ``unreadable`` when a line's number of fields differs from the header's, else
    ``loaded``. A null line counts as an empty one, which has one field.
    """
    text = F.coalesce(F.col("line"), F.lit(""))
    sizes = lines.select("file_name", "line_no", F.when(F.col("line_no") > 0, F.size(tokens(text))).alias("n_fields"))
    # One row per file and number of fields, so that counts are all that is left to compare with the header.
    counts = sizes.groupBy("file_name", "n_fields").agg(
        F.count_if(F.col("line_no") > 1).alias("n"), F.count_if(F.col("line_no") == 1).alias("is_header")
    )
    per_file = counts.groupBy("file_name").agg(
        F.sum("n").alias("n_rows"),
        F.max(F.when(F.col("is_header") > 0, F.col("n_fields"))).alias("n_columns"),
        F.collect_list(F.struct("n_fields", "n")).alias("by_size"),
    )
    bad = F.filter("by_size", lambda x: ~x["n_fields"].eqNullSafe(F.col("n_columns")))
    report = per_file.withColumn("n_bad_rows", F.aggregate(bad, F.lit(0).cast("bigint"), lambda total, x: total + x["n"]))
    status = (
        F.when(~F.col("file_name").rlike(PART_FILE_PATTERN), "ignored")
        .when(F.col("n_rows") == 0, "empty")
        .when(F.col("n_bad_rows") > 0, "unreadable")
        .otherwise("loaded")
    )
    return report.select("file_name", status.alias("status"), "n_rows", "n_bad_rows")


def columns_present(lines: DataFrame) -> list[str]:
    """Alert columns named in the header of at least one readable part file.

    The distinct header names form a small set (one entry per column name in
    use), fetched with one aggregate job.
    """
    readable = file_layouts(lines).filter(F.col("readable") & F.col("header").isNotNull())
    names = readable.select(F.explode(header_names(F.col("header"))).alias("name")).filter(F.col("name").isin(ALERT_COLUMNS)).distinct()
    found = {r.name for r in names.collect()}
    return [c for c in ALERT_COLUMNS if c in found]


def read_summary(lines: DataFrame) -> DataFrame:
    """``n_files, n_rows``: part files the tolerant read takes rows from, and the rows."""
    taken = file_layouts(lines).filter(F.col("readable") & (F.col("n_rows") > 0))
    return taken.agg(F.count(F.lit(1)).alias("n_files"), F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"))


def report_totals(report: DataFrame) -> DataFrame:
    """Number of files and of rows in a strict file report, as one row."""
    return report.agg(F.count("*").alias("n_files"), F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"))


def empty_lines(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], ALERT_LINES_SCHEMA)


def _folder_files(spark: SparkSession, path: Optional[str]):
    """(files, base): each file of an archive folder as one row (file_path, value),
    and the folder's own name; None when there is no such path."""
    path = path or os.environ.get(ARCHIVE_PATH_ENV)
    if not path:
        raise ValueError(f"name an archive folder, or set {ARCHIVE_PATH_ENV}")
    try:
        files = (
            spark.read.option("recursiveFileLookup", "true")
            .text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("file_path"), F.col("value"))
        )
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise
    return files, os.path.basename(os.path.normpath(path))


def _relative(uri, base: str):
    """A file's name relative to the archive folder's parent (its own name when the
    path named the file itself). File paths come percent-encoded; '+' is
    protected so it stays a '+'."""
    c = F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))
    inside = F.regexp_extract(c, r".*/(" + re.escape(base) + r"/.*)$", 1)
    return F.when(inside != "", inside).otherwise(F.regexp_extract(c, r"([^/]+)$", 1))


def _materialize(df: DataFrame) -> DataFrame:
    """The same rows, computed once: a generator is a barrier the optimizer does
    not inline through, so an expensive per-file column is not copied into
    every expression (or per-record lambda) that reads it."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def _records(text):
    """A file's text cut into records at line breaks outside double quotes, with a
    trailing carriage return removed from each. Possessive quantifiers keep the
    match linear; an unmatched quote is then read as an ordinary character."""
    body = F.concat(F.regexp_replace(text, r"\n$", ""), F.lit("\n"))
    return F.transform(F.regexp_extract_all(body, F.lit(_RECORD), 1), lambda r: F.regexp_replace(r, r"\r$", ""))


def _zero_byte_files(spark: SparkSession, files: DataFrame, base: str, seen: DataFrame) -> DataFrame:
    """Files of the listing that produced no text (zero-byte files), as file names.

    The text reader yields nothing for them; they are found by comparing the file
    index (already held by Spark's driver) with the files read."""
    listed = spark.createDataFrame([(p,) for p in files.inputFiles()], "path string")
    return listed.select(_relative(F.col("path"), base).alias("file_name")).join(seen, "file_name", "left_anti")


def folder_lines(spark: SparkSession, path: Optional[str] = None, include_empty: bool = True) -> DataFrame:
    """An archive folder on disk as a table of lines (records).

    ``path`` defaults to the ``ALERTS_CSV_PATH`` environment variable. File names
    are relative to the folder's parent (``alerts.csv/part-....csv``). A missing
    folder gives no lines. When the folder is a streaming file sink's output, only
    the files recorded in its commit log are read. A quoted value may hold line
    breaks, so a "line" here is a CSV record. A zero-byte file appears as one row
    with line 0 and no text, unless ``include_empty`` is off.
    """
    found = _folder_files(spark, path)
    if found is None:
        return empty_lines(spark)
    files, base = found
    exploded = files.select(
        _relative(F.col("file_path"), base).alias("file_name"), F.posexplode(_records(F.col("value"))).alias("pos", "line")
    )
    lines = exploded.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
    if not include_empty:
        return lines
    empty = _zero_byte_files(spark, files, base, lines.select("file_name").distinct())
    return lines.unionByName(
        empty.select("file_name", F.lit(0).alias("line_no"), F.lit(None).cast("string").alias("line"))
    )


def folder_files(spark: SparkSession, path: Optional[str] = None) -> DataFrame:
    """An archive folder as one row per non-empty file: ``file_name, records``."""
    found = _folder_files(spark, path)
    if found is None:
        return spark.createDataFrame([], "file_name string, records array<string>")
    return _file_rows(*found)


def _file_rows(files: DataFrame, base: str) -> DataFrame:
    """``file_name, records`` for each file read, computed once per file."""
    return _materialize(
        files.select(_relative(F.col("file_path"), base).alias("file_name"), _records(F.col("value")).alias("records"))
    )


def _file_checks(files: DataFrame, any_name: bool) -> DataFrame:
    """Per file: header, tokenised data records, field counts, readability.

    Everything is computed inside the file's own row: no aggregation, no join."""
    kept = files if any_name else files.filter(F.col("file_name").rlike(PART_FILE_PATTERN))
    header = F.element_at(F.col("records"), 1)
    data = F.slice(F.col("records"), 2, F.greatest(F.size("records"), F.lit(1)))
    split = _materialize(
        kept.select(
            "file_name",
            header.alias("header"),
            F.transform(data, lambda r: tokens(r)).alias("toks"),
            F.when(header.isNotNull(), F.size(tokens(header))).otherwise(F.lit(0)).cast("int").alias("n_columns"),
        )
    )
    return split.withColumn("n_rows", F.size("toks").cast("bigint")).withColumn(
        "readable", F.forall("toks", lambda t: F.size(t) == F.col("n_columns"))
    )


def parse_alert_files(files: DataFrame, as_written: bool = False, any_name: bool = False) -> DataFrame:
    """Tolerant read of an archive given as one row per file (``file_name, records``):
    the same result as :func:`parse_alert_lines`, computed file by file in one pass."""
    checked = _file_checks(files, any_name).filter(F.col("readable") & (F.col("n_rows") > 0))
    rows = checked.select(
        header_names(F.col("header")).alias("names"), F.explode("toks").alias("t")
    ).select("names", F.transform("t", field_value).alias("vals"))

    def by_name(c: str):
        return F.get(F.col("vals"), (F.array_position(F.col("names"), F.lit(c)) - 1).cast("int")).alias(c)

    return _typed(rows.select(*[by_name(c) for c in ALERT_COLUMNS]), as_written)


def _one_file(files: DataFrame, path: str) -> bool:
    """Whether the listing behind ``files`` is the single file that ``path`` names."""
    listed = files.inputFiles()
    if len(listed) != 1:
        return False
    target = path.rstrip("/")
    if "://" not in target and not target.startswith("/"):
        target = os.path.abspath(target)
    return unquote(listed[0]).rstrip("/").endswith(target.split(":", 1)[-1].lstrip("/"))


def load_alert_archive(spark: SparkSession, path: Optional[str] = None, as_written: bool = False) -> DataFrame:
    """Tolerantly read an archive folder (default ``ALERTS_CSV_PATH``) into typed alerts.

    A path naming one file reads that file whatever its name; in a folder only
    ``part-*.csv`` files count.
    """
    # Each file is one row, so the file-by-file parse needs no shuffle; zero-byte
    # files contribute no rows and need not be listed.
    path = path or os.environ.get(ARCHIVE_PATH_ENV)
    found = _folder_files(spark, path)
    if found is None:
        return spark.createDataFrame([], ALERT_SCHEMA if as_written else ARCHIVED_ALERT_SCHEMA)
    files, base = found
    return parse_alert_files(_file_rows(files, base), as_written, any_name=_one_file(files, path))


def read_written_alerts(spark: SparkSession, path: str, as_written: bool = True) -> DataFrame:
    """Alerts of a folder that the alert job or a batch run of it filled by itself.

    Its files all have the twelve columns in order, so Spark's CSV reader takes them
    record by record, however large a file is. Archives of mixed origin need
    :func:`load_alert_archive`.
    """
    text = ", ".join(f"`{c}` string" for c in ALERT_COLUMNS)
    raw = spark.read.schema(text).csv(path, header=True, multiLine=True, lineSep="\n", emptyValue=_EMPTY)
    return _typed(raw.select(*[F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)).alias(c) for c in ALERT_COLUMNS]), as_written)


def load_alert_archive_strict(spark: SparkSession, path: Optional[str] = None) -> DataFrame:
    """Strictly read an archive folder: the per-file report, failing on an unreadable file."""
    path = path or os.environ.get(ARCHIVE_PATH_ENV)
    found = _folder_files(spark, path)
    if found is None:
        return spark.createDataFrame([], "file_name string, n_rows bigint, n_columns int")
    files, base = found
    any_name = _one_file(files, path)
    checks = _file_checks(_file_rows(files, base), any_name)
    zero = _zero_byte_files(spark, files, base, checks.select("file_name"))
    if not any_name:
        zero = zero.filter(F.col("file_name").rlike(PART_FILE_PATTERN))
    report = _fail_on_unreadable(checks).select("file_name", "n_rows", "n_columns")
    return report.unionByName(zero.select("file_name", F.lit(0).cast("bigint").alias("n_rows"), F.lit(0).alias("n_columns")))


def read_alerts(spark: SparkSession, path: Optional[str] = None, strict: bool = False) -> DataFrame:
    """The archive at ``path`` (default ``ALERTS_CSV_PATH``): typed alerts, or with
    ``strict`` the per-file report that fails on an unreadable part file."""
    return load_alert_archive_strict(spark, path) if strict else load_alert_archive(spark, path)
