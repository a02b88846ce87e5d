"""Connected components of a large, sparse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def components(links: DataFrame, work_dir: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for all ends of ``links`` (``a``, ``b``).

    Every node is first merged into its smallest neighbour, which leaves little of the
    dense groups that copies form. Passes over the remaining links then hand each node
    the smallest label among its neighbours and after that the label of that label, so
    their number grows with the logarithm of the longest chain. Each pass is written to
    ``work_dir``, which all executors must share.
    """
    spark = links.sparkSession
    links.write.parquet(f"{work_dir}/links")
    links = spark.read.parquet(f"{work_dir}/links")
    _both_ways(links).groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("parent")).write.parquet(f"{work_dir}/parents")
    parents = spark.read.parquet(f"{work_dir}/parents")
    of = lambda end: parents.select(F.col("node").alias(end), F.col("parent").alias(f"{end}_parent"))
    merged = links.join(of("a"), "a").join(of("b"), "b").where("a_parent <> b_parent")
    merged.select(F.least("a_parent", "b_parent").alias("a"), F.greatest("a_parent", "b_parent").alias("b")).distinct().write.parquet(f"{work_dir}/merged")
    labels = _labels(spark.read.parquet(f"{work_dir}/merged"), work_dir).withColumnRenamed("node", "parent")
    return parents.join(labels, "parent", "left").select("node", F.coalesce("component", "parent").alias("component"))


def _labels(links: DataFrame, work_dir: str) -> DataFrame:
    spark, both, step = links.sparkSession, _both_ways(links), 0
    lowest = both.groupBy("a").agg(F.min("b").alias("b"))
    labels = lowest.select(F.col("a").alias("node"), F.least("a", "b").alias("component"), F.lit(True).alias("changed"))
    while True:
        labels.write.parquet(f"{work_dir}/labels-{step}")
        labels = spark.read.parquet(f"{work_dir}/labels-{step}")
        if labels.where("changed").isEmpty():
            return labels.select("node", "component")
        near = both.join(labels.select(F.col("node").alias("b"), F.col("component").alias("c")), "b").groupBy("a").agg(F.min("c").alias("c"))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", F.col("component").alias("old"), F.least("component", "c").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        labels = lower.join(jump, "next").select("node", F.least("next", "further").alias("component"), (F.least("next", "further") < F.col("old")).alias("changed"))
        step += 1
