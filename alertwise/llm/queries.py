"""The corpus jobs over a data folder.

Each takes ``(spark, data_dir)``; the folder holds ``documents``, ``labels`` and
``benchmark``, and ``embeddings``, as ``<name>.parquet``. Tokenizer files are found in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertwise.llm import credentials, decontaminate, infill, mixing, near_duplicates, ngram_join, quality_classifier, quality_rules, token_files, tokens, toxicity, vector_codes
from alertwise.session import new_work_dir
from alertwise.sources.tables import table_path

END_ID = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to repeat each document so that scarce languages gain weight."""
    documents = table(spark, data_dir, "documents")
    names, model = mixing.fit(documents, documents.select("doc_id", F.col("lang").alias("domain")))
    return mixing.mix(documents, names, model, tokenizer("byte_bpe_50k.json"))[0]


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and list where each document starts, with a checksum."""
    path = new_work_dir(spark, "tokens")
    token_files.write_tokens(table(spark, data_dir, "documents"), path, tokenizer("byte_bpe_50k.json"), END_ID)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of each document in bytes and tokens, and whether it exceeds the context."""
    return tokens.count_tokens(table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, named by its smallest id."""
    return near_duplicates.classes(table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts they are judged by."""
    documents = table(spark, data_dir, "documents")
    return quality_rules.score(documents, quality_rules.fit(documents, table(spark, data_dir, "labels")))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark passages, and where."""
    return decontaminate.find(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by two classifiers that taught each other."""
    documents = table(spark, data_dir, "documents")
    return quality_classifier.score(documents, quality_classifier.fit(documents, table(spark, data_dir, "labels")))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document. A source stands for an owner, and its languages for repositories."""
    found = credentials.find(table(spark, data_dir, "documents"), repository="concat(source, '/', lang)", owner="source")
    base = F.filter("spans", lambda s: s["kind"] < credentials.KINDS.index("mixed"))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == credentials.KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id",
        *[number(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(credentials.spelled(base), 256).alias("base_sha256"),
        credentials.spelled(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["owners"] > 1)).cast("long").alias("n_copied"),
        F.size(F.filter("spans", lambda s: s["owners"] <= 1)).cast("long").alias("n_live"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. Labels of the held-out fifth are never learnt from."""
    documents = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    grammar = toxicity.fit(documents, table(spark, data_dir, "labels").where(~held_out))
    scored = toxicity.score(documents, grammar)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all vectors, with their errors, alone and summed by label."""
    codes, books = vector_codes.encoded(spark, table(spark, data_dir, "embeddings"), keep=["label"])
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    found = codes.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
    return found.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents with mostly the same runs of four words that each document belongs to."""
    return ngram_join.classes(table(spark, data_dir, "documents"))


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged for filling in the middle, with digests of the result and of the text restored from it."""
    path = new_work_dir(spark, "frames")
    infill.store(table(spark, data_dir, "documents")).write.parquet(path)
    found = infill.digests(infill.rearrange(spark.read.parquet(path)))
    return found.withColumnRenamed("n_units", "n")
