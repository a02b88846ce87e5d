"""Find documents that contain benchmark passages, also with some words replaced.

Words are compared in lower case without punctuation. Where a few neighbouring words
of a document equal those of a benchmark item, both are laid side by side at that place
and compared word by word over their whole length: the longest overlap is reported when
it has at least 13 words (or the whole item, if it is shorter) of which at least 80 %
agree, the first and the last among them. Every such overlap has four equal words in a
row, or three on both sides of a replaced one, so none is missed.

In items of five to eleven words three equal words in a row, or two on both sides of a
replaced one, are enough to lay both side by side. Shorter items are too common to mean
anything and are ignored, as are null texts. Repeated rows of either table are compared
each on their own, and an empty one gives an empty result. The benchmark is read
in blocks of bounded size, each of which is compared with all documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertwise.llm import text as tx

#: 1: the word counts; 0: it is ignored.
MASKS = ("1111", "1110111")
#: Those for items that have fewer words than ``SHORT_ITEM``, but ``MIN_WORDS`` or more.
SHORT_MASKS = ("111", "11011")
SHORT_ITEM, MIN_WORDS = 12, 5
MIN_OVERLAP = 13
MIN_AGREEMENT = 0.8
#: Words compared at a time.
COMPARED = 1 << 20
#: Benchmark text sent to the executors at a time.
BLOCK_BYTES = 16 << 20

OVERLAPS = "doc_id long, item_id long, first_word long, overlap_words long, equal_words long"


def masked(words: tx.Spans, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """First positions of all windows as long as ``mask`` in one text, and the hashes of their unmasked words."""
    n = len(words.text) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    h = np.full(n, len(mask), np.uint64)
    with np.errstate(over="ignore"):
        for i, c in enumerate(mask):
            if c == "1":
                h = (h ^ words.hash[i : n + i]) * np.uint64(0x9FB21C651E98DF25)
                h ^= h >> np.uint64(32)
    inside = words.text[:n] == words.text[len(mask) - 1 :]
    return np.flatnonzero(inside), h[inside]


def normal_words(texts: pa.Array) -> tuple[tx.Spans, np.ndarray]:
    """Lower-case words of the texts, and the first word number of each text with the end last."""
    b = tx.Bytes(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    words = b.spans(tx.NOT_ALPHANUMERIC)
    return words, np.searchsorted(words.text, np.arange(b.n_texts + 1))


@dataclass
class Seeds:
    """A block of benchmark items: their words, and the masked hashes in order with the word where each begins."""

    item_ids: np.ndarray
    words: np.ndarray
    item_of: np.ndarray
    bounds: np.ndarray
    hashes: dict[str, np.ndarray]
    places: dict[str, np.ndarray]
    maybe: dict[str, np.ndarray]


_FILTER_BITS = 22


def seeds(item_ids: np.ndarray, texts: pa.Array) -> Seeds:
    words, bounds = normal_words(texts)
    lengths = np.diff(bounds)
    hashes, places, maybe = {}, {}, {}
    for mask in (*MASKS, *SHORT_MASKS):
        at, h = masked(words, mask)
        n = lengths[words.text[at]]
        wanted = (n >= MIN_WORDS) & (n < SHORT_ITEM) if mask in SHORT_MASKS else n >= SHORT_ITEM
        at, h = at[wanted], h[wanted]
        order = np.argsort(h, kind="stable")
        hashes[mask], places[mask] = h[order], at[order]
        maybe[mask] = np.zeros(1 << _FILTER_BITS, bool)
        maybe[mask][(h >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
    return Seeds(item_ids, words.hash, words.text, bounds, hashes, places, maybe)


def _longest(equal: np.ndarray) -> tuple[int, int]:
    """The longest stretch that begins and ends with words that agree and has enough of them."""
    loss = round(MIN_AGREEMENT / (1 - MIN_AGREEMENT))
    # A stretch has enough if the balance at its end is not below the one at its start.
    balance = np.concatenate([[0], np.cumsum(np.where(equal, 1, -loss))])
    lowest = np.minimum.accumulate(np.where(equal, balance[:-1], len(equal) + 1))
    ends = np.flatnonzero(equal) + 1
    starts = np.searchsorted(-lowest, -balance[ends])
    best = int((ends - starts).argmax())
    return int(starts[best]), int(ends[best])


def overlaps(texts: pa.Array, block: Seeds) -> list[tuple[int, int, int, int, int]]:
    """Text number, item id, first word, length and equal words of the longest overlap of each text and item."""
    words, bounds = normal_words(texts)
    found: dict[tuple[int, int], tuple[int, int, int]] = {}
    hits = []
    for mask, known in block.hashes.items():
        if not len(known):
            continue
        at, h = masked(words, mask)
        likely = block.maybe[mask][(h >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)]
        at, h = at[likely], h[likely]
        low, high = np.searchsorted(known, h, "left"), np.searchsorted(known, h, "right")
        n = high - low
        of = np.repeat(np.arange(len(h)), n)
        place = block.places[mask][low[of] + np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)]
        hits.append(np.stack([at[of] - place, at[of], place], 1))
    if not hits:
        return []
    shift, at, place = np.concatenate(hits).T
    # Each pair of text and item is compared once for each shift between them.
    text, item = words.text[at], block.item_of[place]
    span = len(words.text) + len(block.words)
    _, one = np.unique((text * len(block.item_ids) + item) * span + shift + len(block.words), return_index=True)
    text, item, shift = text[one], item[one], shift[one]
    start = np.maximum(bounds[text], block.bounds[item] + shift)
    size = np.minimum(bounds[text + 1], block.bounds[item + 1] + shift) - start
    needed = np.minimum(MIN_OVERLAP, np.diff(block.bounds)[item])
    chunk = np.cumsum(size) // COMPARED
    for part in np.split(np.arange(len(one)), np.flatnonzero(np.diff(chunk)) + 1):
        ends = np.cumsum(size[part])
        word = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start[part] - ends + size[part], size[part])
        equal = words.hash[word] == block.words[word - np.repeat(shift[part], size[part])]
        sums = np.concatenate([[0], np.cumsum(equal)])
        enough = sums[ends] - sums[ends - size[part]] >= MIN_AGREEMENT * needed[part]
        for k, end in zip(part[enough], ends[enough]):
            here = equal[end - size[k] : end]
            a, b = _longest(here)
            if b - a >= needed[k] and b - a > found.get((text[k], item[k]), (0, 0, 0))[1]:
                found[text[k], item[k]] = (int(start[k] + a - bounds[text[k]]), b - a, int(here[a:b].sum()))
    return [(int(t), int(block.item_ids[i]), *v) for (t, i), v in sorted(found.items())]


def blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[Seeds]:
    """The benchmark (``item_id, text``) in blocks of about ``block_bytes``."""
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // block_bytes)
    for i in range(n):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i).toArrow()
        if block.num_rows:
            yield seeds(block.column("item_id").to_numpy(), block.column("text").combine_chunks())


def find(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that overlap: where, over how many words, and how many agree."""

    def against(block: Seeds) -> DataFrame:
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for s in tx.slices(batches):
                if found := overlaps(s.column("text"), block):
                    text, *rest = zip(*found)
                    yield tx.batch_of(OVERLAPS, [s.column("doc_id").take(pa.array(text)), *[pa.array(x, pa.int64()) for x in rest]])

        return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rows, OVERLAPS)

    parts = [against(b) for b in blocks(benchmark)]
    return reduce(DataFrame.unionByName, parts) if parts else documents.sparkSession.createDataFrame([], OVERLAPS)


def keep_clean(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that overlap with no benchmark item."""

    def without(df: DataFrame, block: Seeds) -> DataFrame:
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for s in tx.slices(batches):
                clean = np.ones(s.num_rows, bool)
                clean[[x[0] for x in overlaps(s.column("text"), block)]] = False
                yield s.filter(pa.array(clean))

        return df.mapInArrow(rows, df.schema)

    return reduce(without, blocks(benchmark), documents)
