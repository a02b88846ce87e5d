"""Column-wise text helpers for functions that run on Arrow batches.

A batch of texts is one run of UTF-8 bytes with offsets. Word boundaries, word
hashes and character n-grams are computed for all texts of a batch at once with
NumPy. Null texts count as empty. Batches are cut into slices of a few megabytes
first, so memory follows the slice size, or the longest single text.
"""

from __future__ import annotations

import ctypes
from dataclasses import dataclass
from typing import Iterator, Optional

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Everything but ASCII letters and digits and the bytes of longer characters.
NOT_ALPHANUMERIC = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def mix(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other one."""
    with np.errstate(over="ignore"):
        h = h + np.uint64((salt * 0xD1342543DE82EF95 + 0x9E3779B97F4A7C15) & (2**64 - 1))
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return h ^ (h >> np.uint64(31))


def unit(h: np.ndarray) -> np.ndarray:
    """Hashes as numbers above 0 and up to 1."""
    return ((h >> np.uint64(11)).astype(np.float64) + 1.0) / float(1 << 53)


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), _BASE if kind == "up" else _BASE_INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


def _give_back() -> None:
    """Return freed memory to the system, which Python's and Arrow's allocators would keep for a worker's next task."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches, cut where ``size`` bytes of ``column`` or ``rows`` rows are reached. A single longer text is a slice of its own."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            to = min(to, at + rows)
            yield batch.slice(at, to - at)
            at = to
        _give_back()


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in a row, and the offset of each text with the end last."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if offsets else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8)
    return raw, at - at[0]


@dataclass
class Spans:
    """Stretches of the texts' bytes: text number, first byte, end and hash of each."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


class Bytes:
    """A slice of texts prepared for hashing any stretch of it in constant time."""

    def __init__(self, texts: pa.Array):
        self.raw, self.offsets = utf8(texts)
        self.n_texts = len(texts)
        with np.errstate(over="ignore"):
            terms = (self.raw.astype(np.uint64) + np.uint64(1)) * _power("up", len(self.raw))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Equal for equal bytes, wherever they stand."""
        with np.errstate(over="ignore"):
            return mix((self._sums[end] - self._sums[start]) * _power("down", len(self.raw) + 1)[start], 1)

    def spans(self, separator: np.ndarray) -> Spans:
        """The longest stretches without a separator, in order; none crosses two texts."""
        inside = ~separator[self.raw]
        edge = np.zeros(len(self.raw) + 1, bool)
        edge[self.offsets] = True
        before = np.concatenate([[False], inside])
        after = np.concatenate([inside, [False]])
        start = np.flatnonzero(after & (edge | ~before))
        end = np.flatnonzero(before & (edge | ~after))
        text = np.searchsorted(self.offsets, start, side="right") - 1
        return Spans(text, start, end, self.hash(start, end))


def windows(spans: Spans, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First positions of all runs of ``size`` spans inside one text, and the hash of each run."""
    n = len(spans.text) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(spans.text[:n] == spans.text[size - 1 :])
    with np.errstate(over="ignore"):
        h = np.zeros(len(at), np.uint64)
        for i in range(size):
            h = (h + spans.hash[at + i]) * np.uint64(_BASE)
    return at, mix(h, 2)


def batch_of(schema: str, columns: list, types: Optional[list] = None) -> pa.RecordBatch:
    """A record batch with the names of a Spark schema text (``"a long, b double"``)."""
    names = [x.split()[0] for x in schema.split(",")]
    return pa.RecordBatch.from_arrays([c if isinstance(c, (pa.Array, pa.ChunkedArray)) else pa.array(c) for c in columns], names=names)


def packed(values: np.ndarray) -> pa.Array:
    """A matrix's rows as binary values."""
    rows = np.ascontiguousarray(values)
    width = rows.dtype.itemsize * rows.shape[1]
    return pa.Array.from_buffers(
        pa.binary(), len(rows), [None, pa.py_buffer((np.arange(len(rows) + 1) * width).astype(np.int32).tobytes()), pa.py_buffer(rows.tobytes())]
    )
