"""Text expressions: white-space tests, collation keys and fixed-width counters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters treated as white space when a body is stripped: space, tab,
# newline, carriage return, form feed and vertical tab.
WHITESPACE_CHARS = " \t\n\r\f\x0b"
WHITESPACE_CLASS = "[ \\t\\n\\r\\f\\x0B]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing white space (``WHITESPACE_CHARS``).

    ``btrim`` only looks at the two ends of the text, so stripping a large
    body costs the length of its white-space margins, not of the body.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def is_blank(c: str | Column) -> Column:
    """True when the text is NULL, empty or only white space."""
    col = _col(c)
    return col.isNull() | ~col.rlike(f"[^{WHITESPACE_CLASS[1:-1]}]")


def collation_key(c: str | Column) -> Column:
    """Comparison key under a case-insensitive, trailing-space-insensitive
    collation: lower case with trailing U+0020 spaces removed. Leading spaces
    and accents still matter."""
    return F.lower(F.rtrim(_col(c)))


def last_chars_counter(n: str | Column, width: int = 3) -> Column:
    """The last ``width`` characters of ``'0' * width + n``.

    Counters wrap after 10**width - 1: with width 3, 7 gives '007', 1000
    gives '000' and 1234 gives '234'.
    """
    padded = F.concat(F.lit("0" * width), _col(n).cast("string"))
    return F.substring(padded, -width, width)
