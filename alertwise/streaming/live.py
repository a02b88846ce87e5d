"""Live reports: alert counts kept current as messages arrive.

Each report is a streaming aggregation over the alert stream in complete
output mode, refreshed on a processing-time trigger (5 seconds by default).
There is no watermark: the keys (store, level, category, hour, score) have low
cardinality, so the state stays small, and late events still count. Every
refresh is written to a folder of its own and counts once its commit mark is there, so
readers never see half a result; :func:`read_live_report` takes the newest. A running
report removes its own refreshes but for the last few.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alertwise.functions.rules import NIGHT_END_HOUR

REFRESH = {"processingTime": "5 seconds"}
#: Refreshes that stay, for readers that are still at an older one.
KEPT_REFRESHES = 5


def _clean_amount():
    a = F.col("amount")
    return F.when(~F.isnan(a), a)


def live_counts(alerts: DataFrame, key: str) -> DataFrame:
    """``key, n``: alerts per non-null key value (streaming or batch)."""
    counts = alerts.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    if key == "hour":
        counts = counts.withColumn("is_night", F.col("hour") < F.lit(NIGHT_END_HOUR))
    return counts


def live_kpis(alerts: DataFrame) -> DataFrame:
    """``n, mean_amount, max_amount, n_critical, n_high`` over all alerts so far."""
    return alerts.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(_clean_amount()).alias("mean_amount"),
        F.max(_clean_amount()).alias("max_amount"),
        F.count_if(F.col("risk_level") == F.lit("CRITICAL")).alias("n_critical"),
        F.count_if(F.col("risk_level") == F.lit("HIGH")).alias("n_high"),
    )


# Breakdowns kept by the combined live query: report name -> alert column.
LIVE_BREAKDOWNS = {
    "store": "store",
    "risk_level": "risk_level",
    "category": "category",
    "hour": "hour",
    "risk_score": "risk_score",
}
_ALL = "all"


def live_dashboard(alerts: DataFrame) -> DataFrame:
    """Every live report in one streaming aggregation.

    Each alert is counted once per breakdown (and once under ``all`` for the
    headline figures) by grouping on (report, key): one query, one read of the
    source and one state store serve all reports, instead of one query per
    report. Use :func:`live_view` to cut a single report out of the result.
    """
    entries = [
        F.struct(F.lit(name).alias("report"), F.col(column).cast("string").alias("key"))
        for name, column in LIVE_BREAKDOWNS.items()
    ] + [F.struct(F.lit(_ALL).alias("report"), F.lit("").alias("key"))]
    exploded = alerts.select(
        _clean_amount().alias("amount"), "risk_level", F.explode(F.array(*entries)).alias("e")
    ).select("e.report", "e.key", "amount", "risk_level")
    return (
        exploded.filter(F.col("key").isNotNull())
        .groupBy("report", "key")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("amount").alias("amount_sum"),
            F.count("amount").alias("amount_n"),
            F.max("amount").alias("max_amount"),
            F.count_if(F.col("risk_level") == F.lit("CRITICAL")).alias("n_critical"),
            F.count_if(F.col("risk_level") == F.lit("HIGH")).alias("n_high"),
        )
    )


def live_view(dashboard: DataFrame, report: str) -> DataFrame:
    """One report out of :func:`live_dashboard`'s result (a batch DataFrame):
    ``kpis`` for the headline figures, else a breakdown name."""
    if report == "kpis":
        row = dashboard.filter(F.col("report") == F.lit(_ALL))
        return row.select(
            "n",
            (F.col("amount_sum") / F.col("amount_n")).alias("mean_amount"),
            "max_amount",
            "n_critical",
            "n_high",
        )
    column = LIVE_BREAKDOWNS[report]
    types = {"hour": "int", "risk_score": "int"}
    out = dashboard.filter(F.col("report") == F.lit(report)).select(
        F.col("key").cast(types.get(column, "string")).alias(column), "n"
    )
    if column == "hour":
        out = out.withColumn("is_night", F.col("hour") < F.lit(NIGHT_END_HOUR))
    return out


def _file_system(spark: SparkSession, path: str):
    """The path for Hadoop's file system interface, and the file system that it is on."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def _finished(spark: SparkSession, path: str) -> dict[int, str]:
    """Refreshes under ``path`` that have their commit mark, by number."""
    marks, files = _file_system(spark, f"{path}/refresh=*/_SUCCESS")
    folders = [m.getPath().getParent() for m in files.globStatus(marks) or []]
    return {int(f.getName().split("=")[1]): f.toString() for f in folders}


def finished_refreshes(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All finished refreshes under ``path``, with the column ``refresh`` for their numbers."""
    folders = list(_finished(spark, path).values())
    return spark.read.schema(schema).option("basePath", path).parquet(*folders) if folders else spark.createDataFrame([], schema)


def start_live_report(
    report: DataFrame,
    path: str,
    checkpoint: str,
    name: Optional[str] = None,
    trigger: Optional[dict] = None,
    keep: int = KEPT_REFRESHES,
) -> StreamingQuery:
    """Keep ``report`` current: each refresh becomes a new Parquet folder under ``path``.

    The last ``keep`` refreshes stay. Only folders that this run wrote are removed; those of
    an earlier run stay until someone clears them.
    """
    written: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        # A report has one row per key, so one file holds it.
        batch.coalesce(1).write.mode("overwrite").parquet(f"{path}/refresh={batch_id}")
        written.append(f"{path}/refresh={batch_id}")
        while len(written) > keep:
            old, files = _file_system(batch.sparkSession, written.pop(0))
            files.delete(old, True)

    writer = report.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or REFRESH)).start()


def read_live_report(spark: SparkSession, path: str) -> DataFrame:
    """The newest finished result of the live report kept under ``path``; only its own files are read."""
    finished = _finished(spark, path)
    if not finished:
        raise FileNotFoundError(f"no finished refresh in {path} yet")
    return spark.read.parquet(finished[max(finished)])
