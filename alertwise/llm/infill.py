"""Rearrange documents so that a model learns to fill in a missing middle.

A document is cut at two places into prefix, middle and suffix, which are written in
another order behind the marks ``<P>``, ``<S>`` and ``<M>``. Cuts fall between units: a
run of ASCII letters is one unit, any other character another.

Texts are stored as independent zstandard frames of about 32 kB, with the number of units
and characters up to the end of each. So a cut is found by bisection and only the frame
that it falls into is unpacked; all other frames move to their new place as they are. The
frames of a result, one after another, are themselves a valid zstandard stream. Digests
and restored texts are made frame by frame, so that no long text is held whole.

Null texts count as empty, and empty texts stay as they are, as do texts that hold a mark
already. A row without ``doc_id`` is cut as if its id were an empty text. Each row is
rearranged on its own, repeated ones too. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from itertools import accumulate
from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertwise.llm import text as tx

FRAME_BYTES = 32 << 10
LEVEL = 3
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Of a hundred documents so many are rearranged, and of a hundred of those so many begin with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20

#: ``units`` and ``chars`` count those up to the end of each frame.
FRAMED = "doc_id long, has_marks boolean, units array<long>, chars array<long>, frames array<binary>"
REARRANGED_ROWS = "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, frames array<binary>"

_LETTER = np.array([chr(c).isalpha() and c < 128 for c in range(256)])
#: Documents unpacked together.
_ROWS = 256


def _starts(raw: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes begin a unit, and which a character; ``texts`` are the first bytes of the texts."""
    letter = _LETTER[raw]
    character = (raw & 0xC0) != 0x80
    inside = np.zeros(len(raw), bool)
    inside[1:] = letter[1:] & letter[:-1]
    inside[texts[texts < len(raw)]] = False
    return character & ~inside, character


def _cuts(starts: np.ndarray, begin: int, end: int) -> list[int]:
    """First bytes of the frames of the text in ``begin:end``; each is the start of a unit."""
    cuts = [begin] if end > begin else []
    while cuts and end - cuts[-1] > FRAME_BYTES:
        at = cuts[-1] + FRAME_BYTES
        at += int(starts[at:end].argmax())
        if not starts[at]:
            break
        cuts.append(at)
    return cuts


def store(documents: DataFrame) -> DataFrame:
    """``documents`` (``doc_id, text``) as compressed frames, see :data:`FRAMED`."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=LEVEL)
        for s in tx.slices(batches):
            raw, offsets = tx.utf8(s.column("text"))
            starts, characters = _starts(raw, offsets[:-1])
            cuts = [_cuts(starts, a, b) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            first = np.fromiter((c for x in cuts for c in x), np.int64)
            ends = np.append(first[1:], len(raw))
            data = pa.array([packer.compress(raw[a:b]) for a, b in zip(first.tolist(), ends.tolist())], pa.binary())
            lists = np.cumsum([0] + [len(x) for x in cuts]).astype(np.int32)
            totals = []
            for counted in (starts, characters):
                n = np.add.reduceat(counted, first, dtype=np.int64) if len(first) else first
                sums = np.concatenate([[0], np.cumsum(n)])
                totals.append(pa.ListArray.from_arrays(lists, sums[1:] - np.repeat(sums[lists[:-1]], np.diff(lists))))
            marked = pc.match_substring_regex(pc.fill_null(s.column("text"), ""), "<[PSM]>")
            yield tx.batch_of(FRAMED, [s.column("doc_id"), marked, *totals, pa.ListArray.from_arrays(lists, data)])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rows, FRAMED)


def _draws(salt: str) -> list[Column]:
    """Four whole numbers that depend on the document's id alone."""
    digest = F.sha2(F.concat(F.lit(salt), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def rearrange(stored: DataFrame, salt: str = "1:", rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Cut and reorder the texts that :func:`store` made, see :data:`REARRANGED_ROWS`.

    ``form`` is ``plain`` for a text left as it is, ``psm`` for prefix, suffix, middle and
    ``spm`` for suffix, prefix, middle. The counts of characters are null for ``plain``.
    """
    n = F.coalesce(F.try_element_at("units", F.lit(-1)), F.lit(0))
    one, two, chosen, order = _draws(salt)
    form = F.when((F.size("frames") == 0) | F.col("has_marks") | (chosen % 100 >= rearranged), "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")
    planned = stored.select("doc_id", n.alias("n_units"), form.alias("form"), F.least(one % (n + 1), two % (n + 1)).alias("first"), F.greatest(one % (n + 1), two % (n + 1)).alias("second"), "units", "chars", "frames")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, unpacker = zstandard.ZstdCompressor(level=LEVEL), zstandard.ZstdDecompressor()
        p, s, m = (packer.compress(x) for x in (PREFIX, SUFFIX, MIDDLE))
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                form, frames = part.column("form").to_pylist(), part.column("frames").to_pylist()
                cuts = _places(part, form, frames, unpacker)
                output, sizes = [], []
                for kind, parts, places in zip(form, frames, cuts):
                    if kind == "plain":
                        output.append(parts)
                        sizes.append((None, None))
                        continue
                    (a, a_chars), (b, b_chars) = places
                    prefix, middle, suffix = _between(parts, (0, 0, b""), a, packer), _between(parts, a, b, packer), _between(parts, b, (len(parts), 0, b""), packer)
                    output.append([p, *prefix, s, *suffix, m, *middle] if kind == "psm" else [s, *suffix, p, *prefix, m, *middle])
                    sizes.append((a_chars, b_chars - a_chars))
                columns = [pa.array(x, pa.int64()) for x in zip(*sizes)]
                yield tx.batch_of(REARRANGED_ROWS, [part.column("doc_id"), part.column("n_units"), part.column("form"), *columns, pa.array(output, pa.list_(pa.binary()))])

    return planned.mapInArrow(rows, REARRANGED_ROWS)


def _places(part: pa.RecordBatch, form: list[str], frames: list[list[bytes]], unpacker) -> list[list]:
    """Per document both cuts, each as ``((frame, byte in it, its text), characters before)``.

    Only frames that a cut falls inside of are unpacked, and all of them are searched at once.
    """
    found, wanted = [], []
    columns = [part.column(c).to_pylist() for c in ("first", "second", "units", "chars")]
    for row, (kind, first, second, units, chars) in enumerate(zip(form, *columns)):
        found.append([])
        for cut in (first, second) if kind != "plain" else ():
            frame = bisect_right(units, cut)
            inside = cut - (units[frame - 1] if frame else 0)
            found[row].append(((frame, 0, b""), chars[frame - 1] if frame else 0))
            if inside:
                wanted.append((row, len(found[row]) - 1, frame, inside))
    if wanted:
        texts = {key: unpacker.decompress(frames[key[0]][key[1]]) for key in dict.fromkeys((row, frame) for row, _, frame, _ in wanted)}
        begin = dict(zip(texts, accumulate((len(t) for t in texts.values()), initial=0)))
        starts, characters = _starts(np.frombuffer(b"".join(texts.values()), np.uint8), np.fromiter(begin.values(), np.int64))
        unit, before = np.flatnonzero(starts), np.cumsum(characters, dtype=np.int32)
        for row, which, frame, inside in wanted:
            start = begin[row, frame]
            at = int(unit[np.searchsorted(unit, start) + inside])
            passed = int(before[at - 1] - (before[start - 1] if start else 0))
            found[row][which] = ((frame, at - start, texts[row, frame]), found[row][which][1] + passed)
    return found


def _between(frames: list[bytes], a: tuple[int, int, bytes], b: tuple[int, int, bytes], packer) -> list[bytes]:
    """The frames from place ``a`` to place ``b``; only those cut in two are packed anew."""
    (i, start, text), (j, end, last) = a, b
    if i == j:
        return [packer.compress(last[start:end])] if end > start else []
    head = [packer.compress(text[start:])] if start else frames[i : i + 1]
    return head + frames[i + 1 : j] + ([packer.compress(last[:end])] if end else [])


def stream(frames: Iterable[bytes]) -> Iterator[bytes]:
    """The text of the frames, piece by piece."""
    unpacker = zstandard.ZstdDecompressor()
    return (unpacker.decompress(f) for f in frames)


def restore(frames: list[bytes], form: str) -> Iterator[bytes]:
    """The text that :func:`rearrange` was given, piece by piece, from its result alone."""
    if form == "plain":
        yield from stream(frames)
        return
    # Rearranged texts hold no mark of their own, so a frame that is one was put there.
    marks = [(i, t) for i, t in enumerate(stream(frames)) if t in (PREFIX, SUFFIX, MIDDLE)]
    ends = [i for i, _ in marks[1:]] + [len(frames)]
    parts = {mark: frames[i + 1 : end] for (i, mark), end in zip(marks, ends)}
    for mark in (PREFIX, MIDDLE, SUFFIX):
        yield from stream(parts[mark])


def digest(pieces: Iterable[bytes]) -> str:
    """SHA-256 of a text that comes in pieces."""
    sha = hashlib.sha256()
    for piece in pieces:
        sha.update(piece)
    return sha.hexdigest()


def digests(rearranged: DataFrame) -> DataFrame:
    """The rows of :func:`rearrange` with digests of the result and of the restored text in place of the frames."""
    schema = REARRANGED_ROWS.replace("frames array<binary>", "output_sha256 string, restored_sha256 string")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output, restored = [], []
            for frames, form in zip(batch.column("frames"), batch.column("form").to_pylist()):
                frames = frames.as_py()
                output.append(digest(stream(frames)))
                restored.append(digest(restore(frames, form)))
            yield tx.batch_of(schema, [*batch.columns[:-1], pa.array(output, pa.string()), pa.array(restored, pa.string())])

    return rearranged.mapInArrow(rows, schema)
