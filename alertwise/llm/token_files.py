"""Token ids of a corpus as compact files.

Documents are stored in ascending order of ``doc_id``. Each row of a file is a block of
about four megabytes of text: the block's distinct ids from the most to the least
frequent one, and every token as its place in that list. Places take one to four bytes
each, the frequent ones one; their lengths stand apart in control bytes, two bits per
token. Reading looks up each control byte in a table of four lengths, so no token is
decoded in a loop.

The container is Parquet, which gives committed, checksummed files on any store that
Spark writes to.

A null text counts as empty and has only the end mark. A row without ``doc_id`` comes
first and keeps its null. Repeated rows are stored as often as they come, next to each
other. An empty table gives a folder without blocks.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertwise.llm import text as tx
from alertwise.llm.tokens import encoder

#: Text per block.
BLOCK_BYTES = 4 << 20
BLOCK = "shard int, first long, n_ids long, doc_ids array<long>, lengths array<long>, ranked binary, control binary, data binary"

#: For each control byte, the lengths of its four values.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1
_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Ids as a list ranked by frequency, control bytes and data bytes."""
    times = np.bincount(ids)  # as long as the vocabulary at most
    ranked = np.argsort(-times, kind="stable")[: np.count_nonzero(times)]
    rank = np.zeros(len(times), np.uint32)
    rank[ranked] = np.arange(len(ranked), dtype=np.uint32)
    places = rank[ids]
    length = 1 + (places > 0xFF).astype(np.uint8) + (places > 0xFFFF) + (places > 0xFFFFFF)
    codes = np.zeros(-(-len(places) // 4) * 4, np.uint8)
    codes[: len(places)] = length - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1).astype(np.uint8)
    data = places.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < length[:, None]]
    return ranked.astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack(ranked: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ids that :func:`pack` was given."""
    length = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    at = np.cumsum(length) - length
    raw = np.frombuffer(data + b"\0\0\0", np.uint8).astype(np.uint32)
    four = raw[at] | raw[at + 1] << np.uint32(8) | raw[at + 2] << np.uint32(16) | raw[at + 3] << np.uint32(24)
    return np.frombuffer(ranked, "<u4")[four & _MASKS[length]]


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``text`` with a ``.json`` tokenizer file that every executor has, and write new token files at ``path``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first = TaskContext.get().partitionId(), 0
        for s in tx.slices(batches, size=BLOCK_BYTES, rows=20_000):
            ids, lengths = encoder(tokenizer).encode(s.column("text"), end_id)
            doc_ids = pa.ListArray.from_arrays(pa.array([0, s.num_rows], pa.int32()), s.column("doc_id"))
            packed = [pa.array([x], pa.binary()) for x in pack(ids)]
            yield tx.batch_of(BLOCK, [pa.array([shard], pa.int32()), [first], [len(ids)], doc_ids, [lengths], *packed])
            first += len(ids)

    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(rows, BLOCK).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids before it in the corpus), ``n_tokens`` and ``ids``, unsigned 32-bit little-endian."""
    schema = "doc_id long, start long, n_tokens long, ids binary"
    blocks = spark.read.schema(BLOCK).parquet(path)
    # One row per file that was written, so small enough to broadcast, and the blocks stay where they are read.
    sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    before = F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = sizes.select("shard", F.coalesce(before, F.lit(0)).alias("before"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = {c: batch.column(c)[i] for c in batch.schema.names}
                ids = unpack(*[block[c].as_py() for c in ("ranked", "control", "data", "n_ids")])
                lengths = block["lengths"].values.to_numpy(zero_copy_only=False)
                ends = np.cumsum(lengths)
                offsets = pa.py_buffer((np.concatenate([[0], ends]) * 4).astype(np.int64).tobytes())
                texts = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, offsets, pa.py_buffer(ids.astype("<u4").tobytes())])
                start = block["before"].as_py() + block["first"].as_py() + ends - lengths
                yield tx.batch_of(schema, [block["doc_ids"].values, start, lengths, texts.cast(pa.binary())])

    return blocks.join(F.broadcast(shards), "shard").mapInArrow(rows, schema)
