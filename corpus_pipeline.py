"""From raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)``, where
``data_dir`` holds the ``labels`` and ``benchmark`` tables, and returns a DataFrame;
:func:`run` writes each result as Parquet and hands the reread table to the next step,
so a lost executor never sends the work back beyond one step. All steps but the last
return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertwise.llm import decontaminate, mixing, near_duplicates, quality_rules, queries, token_files
from alertwise.session import new_work_dir

#: Documents that Spark hands to a Python worker at a time. Each worker holds a batch several times over, so
#: Spark's own 64 MB are much beside the memory that the work itself needs.
BATCH_BYTES = "8m"


def small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def reject_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    small_batches(spark)
    return quality_rules.keep(docs, quality_rules.fit(docs, queries.table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    small_batches(spark)
    return near_duplicates.keep_one(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    small_batches(spark)
    return decontaminate.keep_clean(docs, queries.table(spark, data_dir, "benchmark"))


def balance_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    small_batches(spark)
    names, model = mixing.fit(docs, docs.select("doc_id", F.col("lang").alias("domain")))
    return mixing.repeat(docs, model, mixing.mix(docs, names, model, queries.tokenizer("byte_bpe_50k.json"))[1])


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    small_batches(spark)
    path = new_work_dir(spark, "corpus-tokens")
    token_files.write_tokens(docs, path, queries.tokenizer("byte_bpe_50k.json"), queries.END_ID)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("quality rules", reject_junk),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("language mix", balance_languages),
    ("token files", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the last one's result."""
    docs = queries.table(spark, data_dir, "documents")
    path = new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
