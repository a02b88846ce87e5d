"""Split one CSV line into its fields with built-in Spark expressions.

The dialect is the one Spark's CSV sink writes by default: comma separator,
double quotes around fields that hold a comma or a quote, inside which every
quote and backslash is escaped with a backslash; an unquoted field is taken as
written (backslashes included); an unquoted empty field means null and ``""``
the empty string. Working on lines as rows lets a folder of part files be parsed
by every executor in parallel, with per-file header mapping done by a join
instead of one reader per layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after its leading comma: a quoted run (escapes allowed) or plain text.
# The quantifiers are possessive: without them the matcher recurses for every
# character, and a long quoted field overflows its stack.
_FIELD = r'(?s),("(?:[^"\\]++|\\.)*+"|[^,]*)'


def tokens(line: Column) -> Column:
    """Raw field texts of a line, quotes still on; the array's size is the field count."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def field_value(token: Column) -> Column:
    """Value of one raw token: quoted text unwrapped and unescaped (a backslash
    and the character after it stand for that character), an empty unquoted
    token null, anything else as written."""
    quoted = token.startswith('"') & token.endswith('"') & (F.length(token) >= 2)
    unwrapped = F.regexp_replace(F.regexp_extract(token, r'(?s)^"(.*)"$', 1), r"(?s)\\(.)", "$1")
    return F.when(quoted, unwrapped).when(token == F.lit(""), F.lit(None)).otherwise(token)


def field_values(line: Column) -> Column:
    """All field values of a line, as an array of nullable strings."""
    return F.transform(tokens(line), field_value)


def header_names(line: Column) -> Column:
    """Column names from a header line."""
    return field_values(line)
