"""Compress vectors to one byte per part, by codebooks that Lloyd's algorithm improves.

Vectors are scaled to whole numbers and cut into equal parts; each part position has a
codebook, and a vector's code names the nearest entry of each. All arithmetic is on whole
numbers, so the result does not depend on how the rows are spread.

While codebooks are fitted, the parts live with the entry they belong to: the table of
parts is dealt out once by position, entry and a salt, which bounds what one owner gets
even if most parts share an entry. An owner adds up its own members for the next codebook
and then looks for members that are now nearer to another entry. Only these go through the
next shuffle; the others are written back where they are. Entries settle soon, so the
later rounds move little. Each round is written to a shared folder, from which a lost
executor's work is repeated.

Rows whose vector is null or holds null, NaN or infinite components are left out. Components
beyond 32,768 count as that, so that sums fit into 64 bits. Shorter vectors are filled up
with zeros to the length of the longest, and all to a multiple of the number of parts.
Repeated rows count as often as they come and each gets its code. With fewer vectors than
entries the codebooks are shorter; an empty table gives an empty result.
"""

from __future__ import annotations

from typing import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertwise.llm import text as tx
from alertwise.session import new_work_dir

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
LIMIT = 1 << 25
#: Vectors handled at once, members of a stored block, and blocks read at once.
_VECTORS, _MEMBERS, _BLOCKS = 16_384, 128, 1_000
#: An owner gets members from so many tasks at most.
_SOURCES = 8

RESIDENTS = "position int, entry int, salt int, members array<int>"


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` has only finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite)


def whole_parts(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as whole numbers, by row, part and place in the part."""
    n = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = np.clip(np.floor(x * SCALE), -LIMIT, LIMIT).astype(np.int64)
    out = np.zeros((len(n), PARTS * width), np.int64)
    out[np.arange(PARTS * width) < n[:, None]] = x
    return out.reshape(-1, PARTS, width)


def nearest(x: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``x`` its nearest entry (of equals the first), and the squared distance, both exact."""
    entry, distance = np.zeros((2, len(x)), np.int64)
    if not len(x):
        return entry, distance
    largest = int(max(np.abs(x).max(), np.abs(book).max()))
    # Doubles hold all sums exactly while they stay below 2 ** 53, and multiply far faster.
    kind = np.float64 if 4 * x.shape[1] * largest**2 < 1 << 53 else np.int64
    book = book.astype(kind)
    lengths = (book * book).sum(1)
    for at in range(0, len(x), 4096):
        rows = x[at : at + 4096].astype(kind)
        d = lengths - 2 * (rows @ book.T)
        best = d.argmin(1)
        entry[at : at + 4096] = best
        distance[at : at + 4096] = d[np.arange(len(d)), best] + (rows * rows).sum(1)
    return entry, distance


def _blocks(position: np.ndarray, entry: np.ndarray, members: np.ndarray) -> list:
    """Columns of :data:`RESIDENTS`: members of the same position and entry together."""
    key = position * ENTRIES + entry
    order = np.argsort(key, kind="stable")
    key, members = key[order], members[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[: len(key)])
    ends = np.append(first[1:], len(key))
    starts = np.concatenate([np.zeros(0, np.int64), *(np.arange(a, b, _MEMBERS) for a, b in zip(first, ends))])
    salt = np.full(len(starts), TaskContext.get().partitionId() // _SOURCES, np.int32)
    lists = pa.ListArray.from_arrays((np.append(starts, len(key)) * members.shape[1]).astype(np.int32), members.astype(np.int32).ravel())
    return [(key[starts] // ENTRIES).astype(np.int32), (key[starts] % ENTRIES).astype(np.int32), salt, lists]


def _members(batch: pa.RecordBatch, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Position, entry and whole numbers of every member of the batch's blocks."""
    for at in range(0, batch.num_rows, _BLOCKS):
        part = batch.slice(at, _BLOCKS)
        n = pc.list_value_length(part.column("members")).to_numpy() // width
        position, entry = (np.repeat(part.column(c).to_numpy().astype(np.int64), n) for c in ("position", "entry"))
        yield position, entry, part.column("members").flatten().to_numpy().astype(np.int64).reshape(-1, width)


def _move_in(blocks: DataFrame, path: str) -> DataFrame:
    """Send blocks to the owners of their entries, and store them there."""
    blocks.select("position", "entry", "salt", "members").repartition("position", "entry", "salt").write.parquet(path)
    return blocks.sparkSession.read.schema(RESIDENTS).parquet(path)


def settle(vectors: DataFrame, books: np.ndarray, path: str) -> DataFrame:
    """All parts of the vectors with the nearest entries, see :data:`RESIDENTS`."""
    width = books.shape[2]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _VECTORS):
                x = whole_parts(batch.column("embedding").slice(at, _VECTORS), width)
                entry = np.stack([nearest(x[:, p], books[p])[0] for p in range(PARTS)], 1)
                yield tx.batch_of(RESIDENTS, _blocks(np.tile(np.arange(PARTS), len(x)), entry.ravel(), x.reshape(-1, width)))

    return _move_in(vectors.select("embedding").mapInArrow(rows, RESIDENTS), path)


def resettle(residents: DataFrame, books: np.ndarray, path: str) -> DataFrame:
    """The parts with their nearest entries in new codebooks; only those that change theirs are shuffled."""
    width, schema = books.shape[2], f"{RESIDENTS}, moved boolean"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for position, entry, x in _members(batch, width):
                now = entry.copy()
                for p in range(PARTS):
                    now[position == p] = nearest(x[position == p], books[p])[0]
                for moved in (False, True):
                    chosen = (now != entry) == moved
                    if chosen.any():
                        blocks = _blocks(position[chosen], now[chosen], x[chosen])
                        yield tx.batch_of(schema, [*blocks, np.full(len(blocks[0]), moved)])

    residents.mapInArrow(rows, schema).write.partitionBy("moved").parquet(f"{path}/found")
    found = residents.sparkSession.read.schema(schema).parquet(f"{path}/found")
    return found.where("not moved").drop("moved").unionByName(_move_in(found.where("moved"), f"{path}/arrived"))


def improved(residents: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of their members; entries without members stay."""
    width, schema = books.shape[2], "position int, entry int, sums array<long>"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((PARTS * ENTRIES, width + 1), np.int64)
        for batch in batches:
            for position, entry, x in _members(batch, width):
                key = position * ENTRIES + entry
                order = np.argsort(key, kind="stable")
                first = np.flatnonzero(np.diff(key[order], prepend=-1))
                if len(first):
                    sums[key[order][first], :width] += np.add.reduceat(x[order], first, axis=0)
                sums[:, width] += np.bincount(key, minlength=len(sums))
        at = np.flatnonzero(sums[:, width])
        lists = pa.ListArray.from_arrays((np.arange(len(at) + 1) * (width + 1)).astype(np.int32), sums[at].ravel())
        yield tx.batch_of(schema, [(at // ENTRIES).astype(np.int32), (at % ENTRIES).astype(np.int32), lists])

    each = residents.mapInArrow(rows, schema).select("position", "entry", F.posexplode("sums").alias("place", "x"))
    # As many rows as the codebooks have numbers.
    total = np.zeros((PARTS, books.shape[1], width + 1), np.int64)
    for position, entry, place, x in each.groupBy("position", "entry", "place").agg(F.sum("x")).collect():
        total[position, entry, place] = x
    n = total[:, :, width:]
    return np.where(n > 0, total[:, :, :width] // np.maximum(n, 1), books)


def fit(vectors: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks, by part, entry and place in the part, for the column ``embedding``.

    They start as the parts of the vectors with the smallest ``vec_id``, in that order.
    """
    kept = usable(vectors.select("vec_id", "embedding"))
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(-(-longest // PARTS), 1)
    first = kept.orderBy("vec_id", "embedding").limit(ENTRIES).select("embedding").toArrow().column("embedding").combine_chunks()
    books = whole_parts(first, width).transpose(1, 0, 2)
    if not len(first):
        return books
    path = new_work_dir(vectors.sparkSession, "vector-codes")
    for i in range(rounds):
        residents = resettle(residents, books, f"{path}/{i}") if i else settle(kept, books, f"{path}/{i}")
        books = improved(residents, books)
    return books


def encode(vectors: DataFrame, books: np.ndarray, keep: Sequence[str] = ()) -> DataFrame:
    """``vec_id``, the columns ``keep``, ``code`` (a byte per part) and ``error``, the squared distance to what the code stands for."""
    kept = usable(vectors).select("vec_id", *keep, "embedding")
    types = dict(kept.dtypes)
    schema = ", ".join(f"`{c}` {types[c]}" for c in ("vec_id", *keep)) + ", code binary, error long"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _VECTORS):
                part = batch.slice(at, _VECTORS)
                x = whole_parts(part.column("embedding"), books.shape[2])
                found = [nearest(x[:, p], books[p]) for p in range(PARTS)]
                code = tx.packed(np.stack([entry for entry, _ in found], 1).astype(np.uint8))
                columns = [*part.columns[:-1], code, pa.array(sum(distance for _, distance in found))]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", *keep, "code", "error"])

    return kept.mapInArrow(rows, schema)


def decode(codes: np.ndarray, books: np.ndarray) -> np.ndarray:
    """The vectors that rows of codes stand for."""
    return np.concatenate([books[p][codes[:, p]] for p in range(PARTS)], 1) / SCALE


def encoded(spark: SparkSession, vectors: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, np.ndarray]:
    """The codes of all usable vectors, stored and read back, and the codebooks fitted on them."""
    books = fit(vectors)
    path = new_work_dir(spark, "encoded-vectors")
    encode(vectors, books, keep).write.parquet(path)
    return spark.read.parquet(path), books
