"""Link documents whose sets of word n-grams have a Jaccard similarity of 0.85 or more.

The join is exact: no link is lost, whatever the sizes of the groups. A document's set holds
the hashes of its distinct runs of four words, words being what white space separates, with
A to Z in lower case. Documents with equal sets are folded into one first. Then:

* Two similar sets share one of the first elements of each (15 % of them), in any order that
  all documents keep to. The order puts elements last that many documents have, so common
  passages bring few documents together. How common an element is, is counted over the whole
  corpus in a table of fixed size; the counts set the order only, never the result.
* Documents that share such an element are first compared with one of them each, which joins
  the groups that copies form.
* Documents that share one and still are in different groups are compared with each other, in
  tiles. A tile holds documents of two neighbouring size bands, as sets that differ more in
  size can't be similar, and a bounded number of them. Its documents come as bitmaps. The bits
  in which two differ bound the overlap of their sets from above, which settles most pairs.
  So does the place of the shared element in each set: a pair only has to be found at the
  first element that both have, where all elements before it are in one of them only. Elements
  that come late in all sets that have them therefore need no tile.
* Whatever passes is decided by intersecting the sorted sets.

With fewer than four words, the whole sequence is the one element. Documents without text or
words have an empty set and no links. Rows without ``doc_id`` cannot be named and are left
out. Ids are expected to be unique; where rows share one, each gets its own row. An empty table
gives an empty result.

The steps take other elements and another least similarity too (``of`` and ``least``), so that other
comparisons of sets can use them.
"""

from __future__ import annotations

from functools import partial
from typing import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertwise.llm import text as tx
from alertwise.llm.graph import components
from alertwise.session import new_work_dir

WORDS = 4
#: Least similarity in hundredths.
SIMILAR = 85
#: Counters for how common elements are.
SLOTS = 1 << 20
#: Counters that are added up together.
BLOCK = 1 << 12
#: Documents on one side of a tile.
TILE = 1024
#: Bitmaps have eight bits an element up to this length, which tells pairs just below the least similarity apart. Larger sets need fewer bits an element for that.
SHARP_BITS = 1 << 11
#: Longer texts are worked through in pieces of this many bytes.
PIECE_BYTES = tx.SLICE_BYTES

#: Gives the texts' elements and the text numbers they belong to.
Elements = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

SIGNED = "doc_id long, n_shingles long, copy_a long, copy_b long, band int, first array<long>, bitmap binary"


def _elements(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of words, and the text numbers they belong to."""
    b = tx.Bytes(texts)
    words = b.spans(tx.WHITE_SPACE)
    at, h = tx.windows(words, WORDS)
    n = np.bincount(words.text, minlength=b.n_texts)
    short = np.flatnonzero((n > 0) & (n < WORDS))
    begin = np.cumsum(n) - n
    whole = np.zeros(len(short), np.uint64)
    for i in range(WORDS - 1):
        has = n[short] > i
        whole[has] = tx.mix(whole[has] + words.hash[begin[short[has]] + i], 30)
    return np.concatenate([h, whole]), np.concatenate([words.text[at], short])


def _pieces(text: bytes) -> Iterator[bytes]:
    """A long text in pieces that share three words with the next, so that no run of words is lost."""
    raw, at = np.frombuffer(text, np.uint8), 0
    size = PIECE_BYTES
    while at < len(raw):
        end = min(at + size, len(raw))
        while end < len(raw) and not tx.WHITE_SPACE[raw[end]]:
            ahead = np.flatnonzero(tx.WHITE_SPACE[raw[end : end + 65536]])
            end = min(end + (int(ahead[0]) if len(ahead) else 65536), len(raw))
        if end == len(raw):
            yield text[at:end]
            return
        inside = ~tx.WHITE_SPACE[raw[at:end]]
        starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        if len(starts) < WORDS:
            size *= 2
            continue
        yield text[at:end]
        at, size = at + int(starts[1 - WORDS]), PIECE_BYTES


def elements(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`_elements`, with A to Z in lower case, in memory that a long text's number of words bounds, not its length."""
    raw, offsets = tx.utf8(texts)
    lowered = np.where((raw >= ord("A")) & (raw <= ord("Z")), raw | 0x20, raw).tobytes()
    if len(texts) != 1 or len(raw) <= PIECE_BYTES:
        return _elements(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.tobytes()), pa.py_buffer(lowered)))
    found = [np.unique(_elements(pa.array([x], pa.large_binary()).cast(pa.large_string()))[0]) for x in _pieces(lowered)]
    h = np.concatenate(found)
    return h, np.zeros(len(h), np.int64)


def common_slots(documents: DataFrame, of: Elements = elements) -> tuple[np.ndarray, np.ndarray]:
    """Counters that common elements fall into, and how common they are on a scale of doublings.

    All tasks' counters are added up before those are chosen that stand out. So what counts as common
    hardly depends on the number of documents, and the groups that share a rare element stay small.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for s in tx.slices(batches):
            at, n = np.unique((of(s.column("text"))[0] % np.uint64(SLOTS)).astype(np.int64), return_counts=True)
            counts[at] += n
        blocks = np.minimum(counts, 2**16 - 1).astype(np.uint16).reshape(-1, BLOCK)
        used = np.flatnonzero(blocks.any(1))
        yield tx.batch_of("block int, counts binary", [used.astype(np.int32), pa.array([blocks[i].tobytes() for i in used], pa.binary())])

    def standing_out(block: pa.Table) -> pa.Table:
        n = np.zeros(BLOCK, np.int64)
        for counts in block.column("counts"):
            n += np.frombuffer(counts.as_buffer(), np.uint16)
        # Rare elements fill all counters about equally.
        usual = np.median(n)
        at = np.flatnonzero(n > usual + 4 * np.sqrt(usual) + 8)
        return pa.table({"slot": (block.column("block")[0].as_py() * BLOCK + at).astype(np.int32), "n": (n[at] - usual).astype(np.int64)})

    # At most one row per counter.
    found = documents.select("text").mapInArrow(rows, "block int, counts binary").groupBy("block").applyInArrow(standing_out, "slot int, n long").toArrow()
    n = found.column("n").to_numpy().astype(np.float64)
    return found.column("slot").to_numpy(), np.log2(np.maximum(n, 1)).astype(np.uint8) + np.uint8(1)


def sets(texts: pa.Array, slots: np.ndarray, levels: np.ndarray, of: Elements = elements) -> tuple[np.ndarray, np.ndarray]:
    """The texts' distinct elements in the common order, one text after another, and their numbers."""
    return ordered(*of(texts), len(texts), slots, levels)


def ordered(h: np.ndarray, text: np.ndarray, n_texts: int, slots: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`sets`, of elements ``h`` that belong to the texts ``text``."""
    level = np.zeros(SLOTS, np.uint64)
    level[slots] = levels
    h = level[(h % np.uint64(SLOTS)).astype(np.int64)] << np.uint64(57) | h >> np.uint64(7)
    order = np.lexsort((h, text))
    h, text = h[order], text[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
    return h[new], np.bincount(text[new], minlength=n_texts)


def band(n: np.ndarray, least: int = SIMILAR) -> np.ndarray:
    """Size band: similar sets are in the same or in neighbouring ones."""
    return np.floor(np.log(np.maximum(n, 1)) / np.log(100 / least) + 1e-9).astype(np.int32)


def width(band: np.ndarray, least: int = SIMILAR) -> np.ndarray:
    """Bits of a band's bitmaps: a power of two, at least 64, and at least as many as the smallest sets have elements.

    Sets that have little in common then differ in a third of the bits or more, twice what similar ones may.
    Sets on one template differ in few, so bitmaps are eight times as long where that makes :data:`SHARP_BITS` at most.
    """
    bits = 64 << np.ceil(np.maximum(np.log2(100 / least) * band - 6, 0)).astype(np.int64)
    return np.maximum(bits, np.minimum(8 * bits, SHARP_BITS))


def bitmaps(h: np.ndarray, n: np.ndarray, least: int = SIMILAR) -> list[bytes]:
    """A bitmap per set, as long as its size band asks for.

    A bit says whether an odd number of elements fall on it. So two bitmaps differ in no more
    bits than the sets have elements that the other lacks, also after folding one in half.
    """
    bits = width(band(n, least), least)
    begin = np.cumsum(bits) - bits
    owner = np.repeat(np.arange(len(n)), n)
    at = begin[owner] + (tx.mix(h, 31) & (bits[owner] - 1).astype(np.uint64)).astype(np.int64)
    packed = np.packbits((np.bincount(at, minlength=int(bits.sum())) & 1).astype(np.uint8), bitorder="little").tobytes()
    return [packed[a : a + w] for a, w in zip((begin // 8).tolist(), (bits // 8).tolist())]


def digests(h: np.ndarray, n: np.ndarray) -> list[np.ndarray]:
    """Two hashes of each set."""
    ends, found = np.cumsum(n), []
    for salt in (32, 33):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tx.mix(h, salt), dtype=np.uint64)])
        found.append((sums[ends] - sums[ends - n]).view(np.int64))
    return found


def first_elements(h: np.ndarray, n: np.ndarray, least: int = SIMILAR) -> pa.ListArray:
    """The first elements of each set in the common order, as many as similar sets need to share one of them."""
    length = np.where(n > 0, n - (least * n + 99) // 100 + 1, 0)
    chosen = h[np.arange(len(h)) - np.repeat(np.cumsum(n) - n, n) < np.repeat(length, n)]
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(length)]).astype(np.int32), chosen.view(np.int64))


def signatures(documents: DataFrame, slots: np.ndarray, levels: np.ndarray) -> DataFrame:
    """Per document what candidates are found by, see :data:`SIGNED`; ``first`` are the elements that similar sets share one of."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in tx.slices(batches):
            h, n = sets(s.column("text"), slots, levels)
            yield tx.batch_of(SIGNED, [s.column("doc_id"), n, *digests(h, n), band(n), first_elements(h, n), pa.array(bitmaps(h, n), pa.binary())])

    return documents.mapInArrow(rows, SIGNED)


def folded(bitmap: bytes, bits: int) -> bytes:
    """A bitmap at a shorter length."""
    while 8 * len(bitmap) > bits:
        half = len(bitmap) // 2
        bitmap = (int.from_bytes(bitmap[:half], "little") ^ int.from_bytes(bitmap[half:], "little")).to_bytes(half, "little")
    return bitmap


def may_be_similar(n: np.ndarray, m: np.ndarray, differing: np.ndarray, least: int = SIMILAR) -> np.ndarray:
    """Whether sets of ``n`` and ``m`` elements can be similar if at least ``differing`` elements are in one of them only."""
    overlap = np.minimum((n + m - differing) // 2, np.minimum(n, m))
    return 100 * overlap >= least * (n + m - overlap)


def likely(pairs: DataFrame) -> DataFrame:
    """The pairs ``a, b`` that may be similar by their sizes ``n_a, n_b`` and their bitmaps ``map_a, map_b``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differing = []
            for x, y in zip(batch.column("map_a").to_pylist(), batch.column("map_b").to_pylist()):
                bits = 8 * min(len(x), len(y))
                differing.append((int.from_bytes(folded(x, bits), "little") ^ int.from_bytes(folded(y, bits), "little")).bit_count())
            n, m = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
            yield batch.select(["a", "b"]).filter(pa.array(may_be_similar(n, m, np.array(differing, np.int64))))

    return pairs.mapInArrow(rows, "a long, b long")


_TILE = ["key", "band", "low", "high"]


def whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Batches of sorted tiles, cut where a tile begins, with each row's distance to the end of its tile."""
    waiting: list[pa.RecordBatch] = []

    def ready(table: pa.Table, last: bool) -> tuple[pa.Table, np.ndarray]:
        same = np.ones(max(table.num_rows - 1, 0), bool)
        for c in _TILE:
            x = table.column(c).to_numpy()
            same &= x[1:] == x[:-1]
        ends = np.append(np.flatnonzero(~same) + 1, table.num_rows)
        if not last:
            ends = ends[:-1]
        rows = np.arange(ends[-1] if len(ends) else 0)
        return table.slice(0, len(rows)), ends[np.searchsorted(ends, rows, side="right")] - rows

    for batch in batches:
        waiting.append(batch)
        table = pa.Table.from_batches(waiting)
        found = ready(table, False)
        if len(found[1]):
            yield found
            waiting = table.slice(len(found[1])).combine_chunks().to_batches()
    if waiting:
        yield ready(pa.Table.from_batches(waiting), True)


def tile_pairs(batches: Iterator[pa.RecordBatch], least: int = SIMILAR) -> Iterator[pa.RecordBatch]:
    """Pairs ``a, b`` inside sorted tiles that are in different groups and may be similar.

    Every row is compared with the next one of its tile, then with the one after that, and so
    on, for all tiles of a batch at once. A pair may be left to the tile of an earlier element that
    both sets have: here it counts as similar only if it could be with no such element.
    """
    for table, left in whole_tiles(batches):
        ids, group, n, block, tile_band, low, high = (table.column(c).to_numpy() for c in ("doc_id", "component", "n_shingles", "block", "band", "low", "high"))
        upper, rest = table.column("upper").to_numpy().astype(bool), n - table.column("place").to_numpy()
        bits = width(np.maximum(tile_band, 0), least)
        maps = [folded(m, w) for m, w in zip(table.column("bitmap").to_pylist(), bits.tolist())]
        words = np.frombuffer(b"".join(maps), np.uint64)
        begin = np.cumsum(bits // 64) - bits // 64
        for length in np.unique(bits // 64):
            rows, step = np.flatnonzero(bits // 64 == length), 1
            place = np.zeros(len(ids), np.int64)
            place[rows] = np.arange(len(rows))
            matrix = words[begin[rows][:, None] + np.arange(length)]
            while len(rows := rows[left[rows] > step]):
                a, b = rows, rows + step
                open_ = (group[a] != group[b]) & ~(upper[a] & upper[b]) & ((low[a] == high[a]) | (block[a] != block[b]))
                a, b = a[open_], b[open_]
                first_here = may_be_similar(n[a], n[b], n[a] + n[b] - 2 * np.minimum(rest[a], rest[b]), least)
                a, b = a[first_here], b[first_here]
                differing = np.bitwise_count(matrix[place[a]] ^ matrix[place[b]]).sum(1, dtype=np.int64)
                chosen = may_be_similar(n[a], n[b], differing, least)
                a, b = ids[a[chosen]], ids[b[chosen]]
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])
                step += 1


def similar(pairs: DataFrame, least: int = SIMILAR) -> DataFrame:
    """The pairs ``a, b`` whose sorted sets ``set_a, set_b`` are similar."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(batch.num_rows, bool)
            for i, (x, y) in enumerate(zip(batch.column("set_a"), batch.column("set_b"))):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                shared = np.count_nonzero(y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x)
                linked[i] = 100 * shared >= least * (len(x) + len(y) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    return pairs.mapInArrow(rows, "a long, b long")


Store = Callable[[DataFrame, str], DataFrame]


def store_in(work: str) -> Store:
    """A function that writes a table to the folder ``work`` under a name and returns it, read back."""

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return frame.sparkSession.read.parquet(f"{work}/{name}")

    return stored


def sharing(signed: DataFrame, least: int = SIMILAR) -> DataFrame:
    """``key, copy_a, doc_id, band, place, early`` for the first elements that different sets share, dealt by ``key``; equal sets are named by their smallest id.

    ``place`` is the number of elements that the set has before ``key``. Of two similar sets at least one is
    ``early``: at the first element that both have, it has used up no more than half of the difference they may have.
    """
    firsts = signed.select("doc_id", "copy_a", "band", F.size("first").alias("length"), F.posexplode("first").alias("place", "key"))
    firsts = firsts.withColumn("early", F.col("place") * (100 + least) <= 100 * F.col("length")).drop("length").repartition("key")
    once = firsts.groupBy("key", "copy_a").agg(*[F.min(c).alias(c) for c in ("doc_id", "band", "place", "early")])
    # Most elements are in one set only and go at once.
    of_key = Window.partitionBy("key")
    once = once.withColumns({"sets": F.count("*").over(of_key), "any_early": F.max("early").over(of_key)})
    return once.where("sets > 1 and any_early").drop("sets", "any_early")


def apart(members: DataFrame, groups: DataFrame, maps: DataFrame, stored: Store, least: int = SIMILAR) -> DataFrame:
    """Pairs ``a, b`` of ``members`` that share an element, are in different groups (``node, component``) and may be similar."""
    grouped = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    grouped = grouped.select("key", "band", "place", "early", "doc_id", "copy_a", "component").repartition("key")
    several = lambda *by: F.min("component").over(Window.partitionBy(*by)) != F.max("component").over(Window.partitionBy(*by))
    # A tile's second size band is the next larger one.
    sides = F.array(F.struct("band", F.lit(False).alias("upper")), F.struct((F.col("band") - 1).alias("band"), F.lit(True).alias("upper")))
    sided = grouped.withColumn("open", several("key")).where("open")
    columns = ["key", "place", "early", "doc_id", "copy_a", "component"]
    sided = sided.select(*columns, F.explode(sides).alias("side")).select(*columns, "side.*")
    # Documents that have a passage in common share many elements; one tile serves all elements with the same members, the first of them.
    tile = Window.partitionBy("key", "band")
    marks = {f"mark_{i}": F.bit_xor(F.xxhash64("doc_id", "copy_a", "upper", F.lit(i))).over(tile) for i in (0, 1)}
    sided = sided.withColumns({"open": several("key", "band"), "only_upper": F.min("upper").over(tile), "any_early": F.max("early").over(tile), "n": F.count("*").over(tile), **marks})
    banded = stored(sided.where("open and any_early and not only_upper").drop("open", "any_early", "only_upper", "early"), "banded")
    open_ = banded.groupBy("band", "n", "mark_0", "mark_1").agg(F.min("key").alias("key"))
    open_ = stored(open_.select("key", "band", F.ceil(F.col("n") / TILE).cast("int").alias("blocks")), "open")
    banded = banded.drop("n", "mark_0", "mark_1")
    tiled = banded.join(open_, ["key", "band"]).join(maps, ["doc_id", "copy_a"]).withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    tiled = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tiled = tiled.select("key", "band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "upper", "place", "doc_id", "n_shingles", "component", "bitmap")
    return tiled.repartition(*_TILE).sortWithinPartitions(*_TILE).mapInArrow(partial(tile_pairs, least=least), "a long, b long").distinct()


def linked(texts: DataFrame, pairs: DataFrame, slots: np.ndarray, levels: np.ndarray, of: Elements = elements, least: int = SIMILAR) -> DataFrame:
    """The stored ``pairs`` whose sets are similar; only the texts of their documents are read again."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in tx.slices(batches):
            h, n = sets(s.column("text"), slots, levels, of)
            ends = np.cumsum(n)
            yield tx.batch_of("a long, b long, elements binary", [s.column("a"), s.column("b"), pa.array([h[e - k : e].tobytes() for e, k in zip(ends, n)], pa.binary())])

    # The first documents of the pairs are few; the others' sets are sent to them.
    with_sets = lambda ends, on: texts.join(ends, texts["doc_id"] == ends[on]).select("a", "b", "text").mapInArrow(rows, "a long, b long, elements binary")
    of_a = with_sets(pairs.groupBy("a").agg(F.min("b").alias("b")), "a").select("a", F.col("elements").alias("set_a"))
    return similar(with_sets(pairs, "b").withColumnRenamed("elements", "set_b").join(of_a, "a"), least)


def classes(documents: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to."""
    work = new_work_dir(documents.sparkSession, "ngram-join")
    stored = store_in(work)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.col("doc_id").isNotNull())
    slots, levels = common_slots(texts)
    signed = stored(signatures(texts, slots, levels), "signed")
    copies = stored(signed.where("n_shingles > 0").groupBy("copy_a", "copy_b").agg(F.min("doc_id").alias("doc_id")), "copies")
    # The smallest id of a group of copies is the one that most of them meet, whatever element they share.
    members = stored(sharing(signed).withColumn("hub", F.min("doc_id").over(Window.partitionBy("key", "band"))), "members")
    maps = signed.select("doc_id", "copy_a", "n_shingles", "bitmap")

    stars = members.where("doc_id <> hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    side = lambda x: maps.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("bitmap").alias(f"map_{x}"))
    near_hubs = stored(likely(stars.join(side("b"), "b").join(side("a"), "a")), "first-pairs")
    first = stored(linked(texts, near_hubs, slots, levels), "first")

    others = stored(apart(members, components(first, f"{work}/groups"), maps, stored), "second-pairs")
    joined = components(first.unionByName(stored(linked(texts, others, slots, levels), "second")), f"{work}/all")

    of_copy = copies.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("copy_a", "copy_b", F.coalesce("component", "doc_id").alias("component_id"))
    return signed.join(of_copy, ["copy_a", "copy_b"], "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
