"""Find credentials in documents, and tell live ones from examples that many people copied.

Three patterns find assignments to password-like names, access keys and long
hexadecimal strings. A fourth finds other long strings that mix letters and digits;
those are reported only when the whole corpus knows them from a single owner, since a
string that several owners have is a published example or a checksum. Owners and
repositories are counted per distinct value over the whole corpus, after the pairs of
value and owner have been made distinct, so a value that is everywhere costs no more
than one row per owner.

Everything runs as SQL functions: the text between the matches of a pattern gives each
match its place, in code points.

Null and empty texts have no secrets. Without an owner or a repository the document
counts as owned by nobody, which adds no owner. Each repeated row is reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertwise.session import new_work_dir

#: What each kind looks like. An assignment's value also needs six characters, or the whole match is dropped.
PATTERNS = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "mixed": r"[A-Za-z0-9_-]{32,}",
}
ASSIGNED = r"""(?i)^(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
LEAST_ASSIGNED = 6
KINDS = list(PATTERNS)


def _matches(text: Column, kind: str) -> Column:
    """A pattern's leftmost matches that do not overlap, in order, and how much text lies before each since the last one."""
    pattern = PATTERNS[kind]
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    piece = lambda x: F.struct(F.lit(KINDS.index(kind)).alias("kind"), F.length(x["gap"]).alias("gap"), x["match"].alias("match"))
    # What follows the last match is a gap without one.
    found = F.transform(F.filter(pairs, lambda x: x["match"].isNotNull()), piece)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<kind:int,gap:int,match:string>>"))


def candidates(documents: DataFrame, repository: str, owner: str) -> DataFrame:
    """Per document: ``doc_id``, its repository and owner, and the matches of all patterns."""
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        "doc_id", F.expr(repository).cast("string").alias("repository"), F.expr(owner).cast("string").alias("owner"), F.concat(*[_matches(text, k) for k in KINDS]).alias("matches")
    )


def placed(found: DataFrame) -> DataFrame:
    """One row per candidate span of the rows of :func:`candidates`, with its place in the text and its secret value.

    Lengths are added up by a window over each document's matches, so the time for a
    document with very many of them grows in proportion.
    """
    size = F.length("match")
    so_far = F.sum(F.col("gap") + size).over(Window.partitionBy("row", "kind").orderBy("pos"))
    spans = found.select("row", "repository", "owner", F.posexplode("matches").alias("pos", "m")).select("row", "repository", "owner", "pos", "m.*")
    spans = spans.withColumn("end", so_far.cast("int")).withColumn("start", F.col("end") - size)
    is_kind = lambda k: F.col("kind") == KINDS.index(k)
    spans = spans.withColumn("value", F.when(is_kind("assign"), F.regexp_replace("match", ASSIGNED, "")).otherwise(F.col("match")))
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[a-z]") & F.col("value").rlike("[A-Z]")
    wanted = F.when(is_kind("assign"), F.length("value") >= LEAST_ASSIGNED).when(is_kind("mixed"), mixed).otherwise(True)
    return spans.where(wanted).select("row", "repository", "owner", "kind", "start", "end", F.sha2("value", 256).alias("value_hash"))


def find(documents: DataFrame, repository: str = "repository", owner: str = "owner") -> DataFrame:
    """One row per document with its secrets.

    ``spans`` lists start, kind and end in order, with the numbers of owners and
    repositories that have the same value: one owner for a live secret, several for a
    copied example. ``repository`` and ``owner`` are SQL expressions over the
    documents' columns.
    """
    spark = documents.sparkSession
    path = new_work_dir(spark, "secrets")
    candidates(documents, repository, owner).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{path}/matches")
    found = spark.read.parquet(f"{path}/matches")
    placed(found).write.parquet(f"{path}/spans")
    each = spark.read.parquet(f"{path}/spans")
    spread = (
        each.select("value_hash", "repository", "owner")
        .distinct()
        .groupBy("value_hash")
        .agg(F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories"))
    )
    judged = (
        each.join(spread, "value_hash")
        .where((F.col("kind") != KINDS.index("mixed")) | (F.col("owners") <= 1))
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "kind", "end", "owners", "repositories"))).alias("spans"),
        )
    )
    none = F.array().cast("array<struct<start:int,kind:int,end:int,owners:bigint,repositories:bigint>>")
    return found.select("doc_id", "row").join(judged, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def spelled(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    name = lambda s: F.element_at(F.array(*[F.lit(k) for k in KINDS]), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")
