"""Recognise known values in other spellings.

Two texts are spelt alike if they differ only in case, surrounding white space, diacritics and
Unicode form: ``KRAKÓW``, ``krakow`` and ``Kraków`` with a combining accent are all ``Kraków``.
All work is done by built-in expressions.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache
from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Letters with a stroke don't decompose into a letter and a mark.
_STROKES = {"ł": "l", "Ł": "L"}


@lru_cache(maxsize=1)
def _base_letters() -> tuple[str, str]:
    """All single characters that stand for an ASCII letter with marks, and these letters."""
    found = dict(_STROKES)
    for c in map(chr, range(0x80, 0x3000)):
        first, *marks = unicodedata.normalize("NFD", c)
        if first.isascii() and first.isalpha() and all(map(unicodedata.combining, marks)):
            found[c] = first
    return "".join(found), "".join(found.values())


def folded(text: Column) -> Column:
    """The text in lower case, without marks on its letters and white space around it."""
    plain = F.translate(F.regexp_replace(text, r"\p{M}+", ""), *_base_letters())
    return F.lower(F.regexp_replace(plain, r"(?U)^\s+|\s+$", ""))


def known_spelling(text: Column, known: Sequence[str]) -> Column:
    """The known value that ``text`` is another spelling of, else ``text`` as written."""
    values = F.create_map(*[x for value in known for x in (folded(F.lit(value)), F.lit(value))])
    return F.coalesce(F.try_element_at(values, folded(text)), text)
