"""Near-duplicate documents by weighted MinHash.

A document is the multiset of its five-word shingles (lower case, letters and
digits only); two documents are near duplicates when the weighted Jaccard
similarity of these multisets is 0.8 or more. Signatures come from darts thrown at
the area that each shingle's weight covers: every unit of area holds a Poisson
number of hashed darts, each dart belongs to one coordinate of the signature, and a
coordinate keeps its earliest dart. The work for a text is therefore its length
plus a fixed number of darts, not length times signature size.

Texts with equal multisets are folded into one representative first. Representatives that
agree on a band of the signature are compared with one member picked by hash in that band,
never with all others. Copies of one original can differ more from each other than from
it, so a second round compares those still apart with the member of the band that has
the most links, which is the original or comes close to it. Signatures only sort out pairs
that are clearly apart: the similarity of every other pair is computed from its texts, and
0.8 or more makes a link.

This joins most copies at little cost, but can leave similar texts apart where many texts on
one template crowd a band, or where two signatures agree on no band. So a last, exact step
takes the representatives that still are in different classes. Two similar multisets share one of
the first elements of each in a common order, rare ones first, if every occurrence of a
shingle is an element of its own. All pairs that do are compared as in
:mod:`alertwise.llm.ngram_join`, so no link between two classes is lost. Classes are the
connected components of all links.

Texts of one to four words are one shingle. Texts without letters or digits are
copies only of equal texts; null counts as empty. Rows without ``doc_id`` cannot be
named and are left out. An empty table gives an empty result.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertwise.llm import ngram_join
from alertwise.llm import text as tx
from alertwise.llm.graph import components
from alertwise.session import new_work_dir

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS, BAND_ROWS = 21, 6
#: Coordinates of a signature; the bands use the first 126, the comparison all.
COORDINATES = 504
#: Pairs measured this close below the threshold are compared in full: four standard errors of a measured similarity of 0.8.
TOLERANCE = 0.07

_EMPTY = np.uint64(2**64 - 1)
#: Texts whose darts are thrown at once.
_TOGETHER = 32
_POISSON = np.cumsum([np.exp(-1.0) / np.prod(np.arange(1, i + 1, dtype=float)) for i in range(16)])


def darts_in_groups(element: np.ndarray, weight: np.ndarray, text: np.ndarray, n_texts: int, size: int = COORDINATES) -> np.ndarray:
    """As :func:`darts`, a few texts at a time: their areas take far more memory than their signatures."""
    first = np.arange(0, n_texts, _TOGETHER)
    bounds = np.searchsorted(text, np.append(first, n_texts))
    found = [darts(element[a:b], weight[a:b], text[a:b] - i, min(_TOGETHER, n_texts - i), size) for i, a, b in zip(first, bounds, bounds[1:])]
    return np.concatenate(found) if found else np.zeros((0, size), np.uint64)


def darts(element: np.ndarray, weight: np.ndarray, text: np.ndarray, n_texts: int, size: int = COORDINATES) -> np.ndarray:
    """Signatures of weighted sets, one row of ``size`` dart numbers per text.

    Two sets agree on a coordinate with a probability equal to their weighted
    Jaccard similarity. Sets without elements get a row of the largest number.
    """
    best = np.full((n_texts, size), _EMPTY)
    total = np.bincount(text, weights=weight, minlength=n_texts)
    open_, wanted = total > 0, size * (np.log(size) + 3)
    while open_.any():
        chosen = open_[text]
        e, w, t = element[chosen], weight[chosen], text[chosen]
        limit = wanted / np.maximum(total, 1e-300)
        # Areas of one unit of weight by one unit of rank.
        units, ranks = np.ceil(w).astype(np.int64), np.ceil(limit[t]).astype(np.int64)
        areas = units * ranks
        of = np.repeat(np.arange(len(e)), areas)
        place = np.arange(len(of)) - np.repeat(np.cumsum(areas) - areas, areas)
        unit_no, rank_no = np.divmod(place, ranks[of])
        with np.errstate(over="ignore"):
            area = tx.mix(e[of] + unit_no.astype(np.uint64) * np.uint64(0xA24BAED4963EE407) + rank_no.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25), 7)
        n_darts = np.searchsorted(_POISSON, tx.unit(area))
        found = np.full(n_texts * size, _EMPTY)
        at = np.flatnonzero(n_darts)
        number = 0
        while len(at):
            h = tx.mix(area[at], 8 + number)
            rank = rank_no[at] + (h >> np.uint64(40)).astype(np.float64) / (1 << 24)
            inside = rank < limit[t[of[at]]]
            if (w != units).any():
                inside &= unit_no[at] + tx.unit(tx.mix(h, 3)) <= w[of[at]]
            h, rank, owner = h[inside], rank[inside], t[of[at[inside]]]
            dart = (rank.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (h & np.uint64(0xFFFFFFFF))
            np.minimum.at(found, owner * size + (tx.mix(h, 4) % np.uint64(size)).astype(np.int64), dart)
            number += 1
            at = at[n_darts[at] > number]
        found = found.reshape(n_texts, size)
        done = open_ & (found != _EMPTY).all(1)
        best[done] = found[done]
        open_, wanted = open_ & ~done, 2 * wanted
    return best


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    """Distinct shingles with their weights and text numbers, and two hashes of each text's words."""
    b = tx.Bytes(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    words = b.spans(tx.NOT_ALPHANUMERIC)
    n = np.bincount(words.text, minlength=b.n_texts)
    first = np.cumsum(n) - n
    place = (np.arange(len(words.text)) - first[words.text]).astype(np.uint64)
    digest = np.empty((b.n_texts, 2), np.uint64)
    for i in (0, 1):
        with np.errstate(over="ignore"):
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tx.mix(words.hash + place * np.uint64(0x9E6C63D0876A9A47), 10 + i), dtype=np.uint64)])
            digest[:, i] = np.where(n > 0, sums[first + n] - sums[first], b.hash(b.offsets[:-1], b.offsets[1:]) + np.uint64(i))
            if i == 0:
                short = (n > 0) & (n < SHINGLE_WORDS)
    at, h = tx.windows(words, SHINGLE_WORDS)
    text = np.concatenate([words.text[at], np.flatnonzero(short)])
    h = np.concatenate([h, digest[short, 0]])
    order = np.lexsort((h, text))
    text, h = text[order], h[order]
    new = np.concatenate([[True], (text[1:] != text[:-1]) | (h[1:] != h[:-1])])[: len(h)]
    starts = np.flatnonzero(new)
    return h[starts], np.diff(np.append(starts, len(h))).astype(np.float64), text[starts], digest, b.n_texts


def occurrences(element: np.ndarray, weight: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each occurrence of a shingle as an element of its own, with its text number: sets of them are as similar as the multisets."""
    times = weight.astype(np.int64)
    before = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    with np.errstate(over="ignore"):
        return np.repeat(element, times) + before.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93), np.repeat(text, times)


def elements(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The :func:`occurrences` of the texts' shingles."""
    return occurrences(*shingles(texts)[:3])


SIGNATURES = f"{ngram_join.SIGNED}, bands array<long>, signature binary"


def signatures(documents: DataFrame, slots: np.ndarray, levels: np.ndarray) -> DataFrame:
    """Per document: what the exact comparison finds candidates by, its band hashes, and a byte of each coordinate.

    ``copy_a`` and ``copy_b`` are hashes of its multiset, or of the text where that is empty.
    """
    least = round(100 * MIN_SIMILARITY)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in tx.slices(batches):
            element, weight, text, digest, n = shingles(s.column("text"))
            coordinates = darts_in_groups(element, weight, text, n)
            empty = coordinates[:, 0] == _EMPTY
            bands = np.zeros((n, BANDS), np.uint64)
            with np.errstate(over="ignore"):
                for i in range(BAND_ROWS):
                    bands = tx.mix(bands + coordinates[:, i : BANDS * BAND_ROWS : BAND_ROWS], 12)
                bands = tx.mix(bands + np.arange(BANDS, dtype=np.uint64), 13)
            counts = np.where(empty, 0, BANDS)
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), bands[~empty].ravel().view(np.int64))
            h, size = ngram_join.ordered(*occurrences(element, weight, text), n, slots, levels)
            copies = [np.where(empty, d.view(np.int64), found) for d, found in zip(digest.T.copy(), ngram_join.digests(h, size))]
            exact = [ngram_join.band(size, least), ngram_join.first_elements(h, size, least), pa.array(ngram_join.bitmaps(h, size, least), pa.binary())]
            last_bytes = tx.packed((coordinates & np.uint64(0xFF)).astype(np.uint8))
            yield tx.batch_of(SIGNATURES, [s.column("doc_id"), size, *copies, *exact, lists, last_bytes])

    return documents.mapInArrow(rows, SIGNATURES)


def likely_pairs(pairs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Pairs ``a, b`` that may be similar, as their signatures ``signature_a, signature_b`` agree on enough coordinates."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, COORDINATES) for c in ("signature_a", "signature_b"))
            # Unequal darts share their last byte once in 256 cases.
            similarity = ((a == b).mean(1) - 1 / 256) / (1 - 1 / 256)
            yield batch.select(["a", "b"]).filter(pa.array(similarity >= min_similarity - TOLERANCE))

    return pairs.mapInArrow(rows, "a long, b long")


def similarities(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of each text of ``a`` with the one of ``b`` at the same place; 0 for two without shingles."""
    (h, weight, text, _, n), (other_h, other_weight, other_text, _, _) = shingles(a), shingles(b)
    total = np.bincount(text, weight, n) + np.bincount(other_text, other_weight, n)
    h, weight, text = np.concatenate([h, other_h]), np.concatenate([weight, other_weight]), np.concatenate([text, other_text])
    order = np.lexsort((h, text))
    h, weight, text = h[order], weight[order], text[order]
    # A shingle stands here once per side that has it.
    both = np.flatnonzero((h[1:] == h[:-1]) & (text[1:] == text[:-1]))
    shared = np.bincount(text[both], np.minimum(weight[both], weight[both + 1]), n)
    return shared / np.maximum(total - shared, 1)


def similar_pairs(pairs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Pairs ``a, b`` whose texts ``text_a, text_b`` are similar enough."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in tx.slices(batches, "text_a"):
            yield s.select(["a", "b"]).filter(pa.array(similarities(s.column("text_a"), s.column("text_b")) >= min_similarity))

    return pairs.mapInArrow(rows, "a long, b long")


def classes(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and ``class_id``, the smallest id among its near duplicates."""
    spark = documents.sparkSession
    work = new_work_dir(spark, "near-duplicates")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.col("doc_id").isNotNull())
    slots, levels = ngram_join.common_slots(documents, elements)
    signatures(documents, slots, levels).write.parquet(f"{work}/signatures")
    signed = spark.read.parquet(f"{work}/signatures")

    copies = signed.groupBy("copy_a", "copy_b").agg(F.min("doc_id").alias("doc_id"))
    signed.join(copies.select("doc_id"), "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("band")).write.parquet(f"{work}/bands")
    banded = spark.read.parquet(f"{work}/bands")

    def linked(pairs: DataFrame, to: str) -> DataFrame:
        ordered = pairs.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()
        side = lambda x: signed.select(F.col("doc_id").alias(x), F.col("signature").alias(f"signature_{x}"))
        likely_pairs(ordered.join(side("a"), "a").join(side("b"), "b")).write.parquet(f"{work}/{to}-likely")
        likely = spark.read.parquet(f"{work}/{to}-likely")
        # Few documents have a likely partner; only their texts are sent on.
        ends = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        documents.join(ends, "doc_id", "left_semi").write.parquet(f"{work}/{to}-texts")
        texts = spark.read.parquet(f"{work}/{to}-texts")
        text = lambda x: texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}"))
        similar_pairs(likely.join(text("a"), "a").join(text("b"), "b")).write.parquet(f"{work}/{to}")
        return spark.read.parquet(f"{work}/{to}")

    # The order of ids differs from band to band, so a document meets different members.
    picked = F.col("doc_id").bitwiseXOR(F.col("band"))
    members = banded.groupBy("band").agg(F.min(picked).alias("low"), F.max(picked).alias("high")).where("low <> high")
    first = linked(banded.join(members.select("band", F.col("low").bitwiseXOR(F.col("band")).alias("other")), "band").where("doc_id <> other"), "first-links")

    n_links = first.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_links"))
    nodes = components(first, f"{work}/first").join(n_links, "node").withColumnRenamed("node", "doc_id")
    hubs = banded.join(nodes, "doc_id").groupBy("band").agg(F.max(F.struct("n_links", "doc_id", "component")).alias("hub"))
    hubs = hubs.select("band", F.col("hub.doc_id").alias("other"), F.col("hub.component").alias("hub_component"))
    apart = banded.join(nodes, "doc_id", "left").join(hubs, "band").where(F.coalesce("component", "doc_id") != F.col("hub_component"))
    links = first.unionByName(linked(apart, "second-links"))

    stored, least = ngram_join.store_in(f"{work}/exact"), round(100 * MIN_SIMILARITY)
    members = stored(ngram_join.sharing(signed, least), "members")
    maps = signed.select("doc_id", "copy_a", "n_shingles", "bitmap")
    rest = stored(ngram_join.apart(members, components(links, f"{work}/near"), maps, stored, least), "pairs")
    rest = stored(ngram_join.linked(documents, rest, slots, levels, elements, least), "links")
    joined = components(links.unionByName(rest), f"{work}/all")

    of_copy = copies.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("copy_a", "copy_b", F.coalesce("component", "doc_id").alias("class_id"))
    return signed.select("doc_id", "copy_a", "copy_b").join(of_copy, ["copy_a", "copy_b"]).select("doc_id", "class_id")


def keep_one(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, without those that have a near duplicate with a smaller id.

    Of rows that share a ``doc_id`` one stays.
    """
    kept = classes(documents).where("doc_id = class_id").groupBy("doc_id").agg((F.count("*") > 1).alias("_repeated"))
    kept = kept.select(F.col("doc_id").alias("_kept_id"), "_repeated")
    found = documents.join(kept, documents["doc_id"] == kept["_kept_id"])
    once = found.where("not _repeated").select(*documents.columns)
    repeated = found.where("_repeated").dropDuplicates(["_kept_id"]).select(*documents.columns)
    return once.unionByName(repeated)
