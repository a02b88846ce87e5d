"""Complete "not modified" captures of a web archive.

A crawler that is told that a page has not changed stores a revisit: headers, but no
page. Here each revisit gets the page of the latest earlier full response for the same
canonical address, if the validators (entity tag, else modification date) that both
carry agree. Headers that a 304 response may renew replace the stored ones; those that
describe the stored page (length, encoding, range, type) stay.

The match is an as-of join. Captures are range-partitioned and sorted by address and
time, so that one address with very many captures spreads over several partitions; each
partition then needs only the last response of the ones before it. Page bodies are
fetched by record id once the match is known.

Captures without an address or a time match nothing and come back unresolved. Of
captures with the same time the smaller ``record_id`` counts as the earlier one. Rows that
share a ``record_id`` are one record: the earliest of them. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertwise.session import new_work_dir

#: Headers of the stored response that a 304 response does not renew.
KEPT_HEADERS = ["content-encoding", "content-length", "content-range", "content-type", "transfer-encoding"]

#: Which of the rows that share a record id counts.
FIRST = "struct(captured_at is null, captured_at, kind, url)"


def canonical(url: Column) -> Column:
    """One spelling per page: no scheme, fragment, default port or last slash; the host in lower case."""
    portless = F.regexp_replace(F.trim(url), r"(?i)^(http://[^/?#]*):80(?!\d)|^(https://[^/?#]*):443(?!\d)", "$1$2")
    bare = F.regexp_replace(portless, r"(?i)^https?://|#.*$", "")
    host = F.lower(F.regexp_extract(bare, r"^[^/?]*", 0))
    rest = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*(.*)$", 1), r"/+(?=$|\?)", "")
    return F.concat(host, rest)


def _lower_names(headers: Column) -> Column:
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    # Of names that differ only in case the last one counts.
    names = F.array_distinct(entries["key"])
    return F.map_from_entries(F.transform(names, lambda n: F.struct(n.alias("key"), F.element_at(F.filter(entries, lambda e: e["key"] == n), -1)["value"].alias("value"))))


def merged(stored: Column, renewed: Column) -> Column:
    """The stored headers with those that a 304 response may renew."""
    allowed = F.map_filter(renewed, lambda k, v: ~k.isin(KEPT_HEADERS))
    return F.map_concat(F.map_filter(stored, lambda k, v: ~F.map_contains_key(allowed, k)), allowed)


def _agree(a: Column, b: Column) -> Column:
    """Entity tags decide if both have one (a weak one equals its strong form), else modification dates, else the address."""
    tag = lambda h: F.regexp_replace(h["etag"], "^W/", "")
    same = lambda x, y: F.when(x.isNotNull() & y.isNotNull(), x == y)
    return F.coalesce(same(tag(a), tag(b)), same(a["last-modified"], b["last-modified"]), F.lit(True))


def resolve(captures: DataFrame) -> DataFrame:
    """One row per revisit with the response it stands for.

    ``captures`` has ``record_id, url, captured_at, kind`` ("response" or "revisit"),
    ``headers`` (a map) and ``body``. The result has ``record_id, url, captured_at,
    outcome`` ("resolved", "changed" when the validators differ, or "no response"),
    ``response_id``, the merged ``headers`` and the ``body``.
    """
    spark = captures.sparkSession
    work = new_work_dir(spark, "revisits")
    order = ["address", "captured_at", "record_id"]
    headers = _lower_names(F.coalesce("headers", F.create_map().cast("map<string,string>")))
    narrow = captures.where(F.col("kind").isin("response", "revisit") & F.col("record_id").isNotNull()).select("record_id", "url", "captured_at", "kind", headers.alias("headers"))
    fields = F.struct(*[c for c in narrow.columns if c != "record_id"])
    narrow = narrow.groupBy("record_id").agg(F.min_by(fields, F.expr(FIRST)).alias("one")).select("record_id", "one.*")
    known = narrow.withColumn("address", F.when(F.col("captured_at").isNotNull(), canonical(F.col("url"))))
    # Missing addresses are many equal keys that match nothing: they need no place in the order.
    placed = known.where("address is not null").repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    placed.write.parquet(f"{work}/captures")
    placed = spark.read.parquet(f"{work}/captures")

    response = F.when(F.col("kind") == "response", F.struct("record_id", "headers"))
    earlier = Window.partitionBy("address", "part").orderBy("captured_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    here = placed.withColumn("found", F.last(response, ignorenulls=True).over(earlier)).where("kind = 'revisit'")
    # Per address one row for each partition that it reaches into.
    latest = placed.where("kind = 'response'").groupBy("address", "part").agg(F.max_by(F.struct("record_id", "headers"), F.struct("captured_at", "record_id")).alias("last"))
    reached = placed.select("address", "part").distinct().join(latest, ["address", "part"], "left")
    before = Window.partitionBy("address").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = reached.select("address", "part", F.last("last", ignorenulls=True).over(before).alias("carried")).where("carried is not null")
    matched = here.join(carried, ["address", "part"], "left").withColumn("found", F.coalesce("found", "carried"))

    lost = known.where("address is null and kind = 'revisit'").select("record_id", "url", "captured_at", "headers", F.lit(None).cast(matched.schema["found"].dataType).alias("found"))
    all_revisits = matched.select("record_id", "url", "captured_at", "headers", "found").unionByName(lost)
    outcome = F.when(F.col("found").isNull(), "no response").when(_agree(F.col("found.headers"), F.col("headers")), "resolved").otherwise("changed")
    judged = all_revisits.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome",
        F.when(F.col("outcome") == "resolved", F.col("found.record_id")).alias("response_id"),
        F.when(F.col("outcome") == "resolved", merged(F.col("found.headers"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
    )
    responses = captures.where("kind = 'response'").groupBy(F.col("record_id").alias("response_id"))
    bodies = responses.agg(F.min_by(F.struct("body"), F.expr(FIRST)).alias("one")).select("response_id", "one.body")
    resolved = judged.where("response_id is not null").join(bodies, "response_id")
    rest = judged.where("response_id is null").withColumn("body", F.lit(None).cast("string"))
    return resolved.select(rest.columns).unionByName(rest)
