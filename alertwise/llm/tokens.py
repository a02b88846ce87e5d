"""Encode texts with a public tokenizer, and count their tokens.

Texts are split at spaces that every tokenizer file in use also splits at, so the
pieces can be encoded one by one: long texts never reach the tokenizer whole, and a
word that comes back is encoded once. New pieces go to the tokenizer in batches. Where
the tokenizer would cut a piece into words, a mark and a line break anyway, these go
straight to its vocabulary model, which saves most of the time per new word. What is known
is kept in flat arrays and found by hash, so that 600,000 pieces take some 40 MB.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain
from typing import Iterator, Optional

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertwise.llm import text as tx

MAX_LENGTH = 2048
#: Distinct pieces remembered by a Python worker, and the bytes that their texts or their ids may take.
REMEMBERED, REMEMBERED_BYTES = 600_000, 32 << 20
LEARNT_AT_ONCE = 20_000

#: A space before any other white space belongs to it. First UTF-8 bytes of all white space, and of some other characters.
_MAYBE_SPACE = np.isin(np.arange(256), list({chr(c).encode()[0] for c in range(0x3001) if chr(c).isspace()}))
_CUT = re.compile(r" (?=\S)")


_MARKS = ".,;:!?\n"
#: How byte-level vocabularies spell bytes: printable ones as themselves, the others as the letters from 256 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SPELT = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class _Pieces:
    """Pieces seen so far: the lengths of their encodings, and the ids."""

    def __init__(self, tokenizer, prefix: str):
        self.tokenizer, self.prefix = tokenizer, prefix
        settings = json.loads(tokenizer.to_str())
        split = settings["pre_tokenizer"] or {}
        self.keeps_words = settings["normalizer"] is None and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
        self.model, self.spelt_prefix = tokenizer.model, prefix.translate(_SPELT)
        self.marks = {c: [t.id for t in self.model.tokenize(c.translate(_SPELT))] for c in _MARKS} if self.keeps_words else {}
        self.clear()

    def clear(self) -> None:
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.known = pa.array([], pa.large_string())
        self.lengths, self.starts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def forget_if_full(self) -> None:
        if len(self.known) > REMEMBERED or self.known.nbytes > REMEMBERED_BYTES or self.ids.nbytes > REMEMBERED_BYTES:
            self.clear()

    def number(self, pieces: pa.Array) -> np.ndarray:
        """The pieces' numbers; new ones are encoded."""
        found = pieces.dictionary_encode()
        distinct = found.dictionary
        b = tx.Bytes(distinct)
        h = b.hash(b.offsets[:-1], b.offsets[1:])
        numbers, old = np.zeros(len(h), np.int64), np.zeros(len(h), bool)
        if len(self.hashes):
            place = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
            at = np.flatnonzero(self.hashes[place] == h)
            numbers[at] = self.numbers[place[at]]
            # Equal hashes are no proof: of two pieces that share one, the later is encoded anew each time.
            old[at] = pc.equal(self.known.take(pa.array(numbers[at])), distinct.take(pa.array(at))).to_numpy(zero_copy_only=False)
        new = np.flatnonzero(~old)
        if len(new):
            numbers[new] = len(self.known) + np.arange(len(new))
            # Python's own strings and lists take far more memory than what is kept of them.
            for part in np.split(new, np.arange(LEARNT_AT_ONCE, len(new), LEARNT_AT_ONCE)):
                self._learn(distinct.take(pa.array(part)))
            self._index(h[new], numbers[new])
        return numbers[found.indices.to_numpy()]

    def _learn(self, pieces: pa.Array) -> None:
        ids = self._encode(pieces.to_pylist())
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        self.lengths = np.concatenate([self.lengths, lengths])
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum()))])
        self.known = pa.concat_arrays([self.known, pieces])

    def _index(self, hashes: np.ndarray, numbers: np.ndarray) -> None:
        order = np.argsort(hashes, kind="stable")
        place = np.searchsorted(self.hashes, hashes[order], side="right")
        self.hashes, self.numbers = np.insert(self.hashes, place, hashes[order]), np.insert(self.numbers, place, numbers[order])

    def _encode(self, pieces: list[str]) -> list[list[int]]:
        ids = [self._plain(x) for x in pieces] if self.keeps_words else [None] * len(pieces)
        others = iter(self.tokenizer.encode_batch_fast([self.prefix + x for x, i in zip(pieces, ids) if i is None], add_special_tokens=False))
        return [next(others).ids if i is None else i for i in ids]

    def _plain(self, piece: str) -> Optional[list[int]]:
        """Ids of a word, perhaps with a mark behind it and another such word in the next line; None for other pieces."""
        if piece.isalpha():
            return self._word(self.spelt_prefix, piece)
        head, line, tail = piece.partition("\n")
        ids = self._marked(self.spelt_prefix, head)
        if ids is None or not line:
            return ids
        more = self._marked("", tail)
        return None if more is None else ids + self.marks["\n"] + more

    def _marked(self, prefix: str, text: str) -> Optional[list[int]]:
        if text.isalpha():
            return self._word(prefix, text)
        mark = self.marks.get(text[-1:])
        return self._word(prefix, text[:-1]) + mark if mark and text[:-1].isalpha() else None

    def _word(self, prefix: str, word: str) -> list[int]:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_SPELT)
        return [t.id for t in self.model.tokenize(prefix + word)]


@lru_cache(maxsize=1)
def encoder(path: str) -> "Encoder":
    """The worker's encoder for a tokenizer file; a worker keeps what it has learnt for its next task."""
    return Encoder(path)


class Encoder:
    """A ``.json`` tokenizer file, applied piece by piece with the same result as to whole texts."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.first, self.later = _Pieces(tokenizer, ""), _Pieces(tokenizer, " ")

    def _numbered(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of the texts' first pieces and of all later ones, and how many later ones each has."""
        for pieces in (self.first, self.later):
            pieces.forget_if_full()
        raw, offsets = tx.utf8(texts)
        doubled = np.flatnonzero((raw[:-1] == 0x20) & _MAYBE_SPACE[raw[1:]])
        careful = np.searchsorted(doubled, offsets[:-1]) < np.searchsorted(doubled, offsets[1:])
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        parts = pc.split_pattern(texts, " ").cast(pa.large_list(pa.large_string()))
        if careful.any():
            slowly = pa.array(map(_CUT.split, texts.filter(pa.array(careful)).to_pylist()), parts.type)
            order = np.arange(len(texts))
            order[careful] = len(texts) + np.arange(len(slowly))
            parts = pa.concat_arrays([parts, slowly]).take(pa.array(order))
        n = pc.list_value_length(parts).to_numpy()
        pieces, is_first = parts.flatten(), np.zeros(int(n.sum()), bool)
        is_first[np.cumsum(n) - n] = True
        return self.first.number(pieces.filter(pa.array(is_first))), self.later.number(pieces.filter(pa.array(~is_first))), n - 1

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        first, later, n = self._numbered(texts)
        sums = np.concatenate([[0], np.cumsum(self.later.lengths[later])])
        ends = np.cumsum(n)
        return self.first.lengths[first] + sums[ends] - sums[ends - n]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, each text's followed by ``end_id``, and the number of ids of each text."""
        first, later, n = self._numbered(texts)
        # Per text: its first piece, its later ones, and the end mark; all take their ids from one table.
        ids = np.concatenate([self.later.ids, self.first.ids, [np.uint32(end_id)]])
        at = np.cumsum(n + 2) - (n + 2)
        starts, lengths = np.zeros((2, int((n + 2).sum())), np.int64)
        starts[at], lengths[at] = self.first.starts[first] + len(self.later.ids), self.first.lengths[first]
        starts[at + n + 1], lengths[at + n + 1] = len(ids) - 1, 1
        rest = np.ones(len(starts), bool)
        rest[at] = rest[at + n + 1] = False
        starts[rest], lengths[rest] = self.later.starts[later], self.later.lengths[later]
        ends = np.cumsum(lengths)
        found = ids[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]
        return found, np.add.reduceat(lengths, at) if len(at) else np.zeros(0, np.int64)


def count_tokens(documents: DataFrame, tokenizer: str, max_length: int = MAX_LENGTH) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether it exceeds ``max_length`` tokens.

    ``tokenizer`` is a ``.json`` file that every executor has. Null texts count as
    empty; begin, end and other added marks are not counted, but a special token
    written out in a text is one token, as the tokenizers library has it. Each row is
    counted on its own, repeated ones too.
    """
    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in tx.slices(batches):
            n = encoder(tokenizer).count(s.column("text"))
            size = pc.fill_null(pc.binary_length(s.column("text")), 0).cast(pa.int64())
            yield tx.batch_of(schema, [s.column("doc_id"), size, n, n > max_length])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rows, schema)
