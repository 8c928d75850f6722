"""JSON payload expressions for landed HTTP responses.

Bodies are parsed once into Spark's ``VARIANT`` type with ``try_parse_json``;
field lookups then use ``try_variant_get``, which tells the three cases the
feeds care about apart:

* absent member      -> SQL NULL
* explicit JSON null -> a variant null (``is_variant_null`` is true)
* present value      -> the value, cast to the requested type (NULL if it
  cannot be cast)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import is_blank, strip_whitespace

END_MARK = "~end"
# Reasons a whole response is rejected, in the order they are checked.
RESPONSE_REASONS = ("no_response", "bad_status", "blank_body", "too_long", "bad_json")
# Characters in one string that Spark's JSON parser reads at most.
LONGEST_STRING = 20_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_object(body: str | Column) -> Column:
    """The body as a VARIANT when, stripped of white space, it is a JSON
    object; NULL for blank text, malformed JSON, arrays, scalars and null.

    The parser stops after the first value of a text. So the body is parsed
    as the first element of an array that ends with a marker: text after the
    object breaks the array or moves the marker.
    """
    stripped = strip_whitespace(_col(body))
    framed = F.try_parse_json(F.concat(F.lit("["), stripped, F.lit(f',"{END_MARK}"]')))
    alone = (F.try_variant_get(framed, "$[1]", "string") == END_MARK) & F.try_variant_get(
        framed, "$[2]", "variant").isNull()
    return F.when(stripped.startswith("{") & alone, F.try_variant_get(framed, "$[0]", "variant"))


def response_reason(status: str | Column, body: str | Column,
                    parsed: str | Column) -> Column:
    """First failing check of a landed response, or NULL when it is accepted.

    ``too_long`` marks a body that could not be parsed and may hold a string
    beyond the parser's limit, so it is not known to be malformed.
    """
    s = _col(status)
    return (F.when(s.isNull(), F.lit("no_response"))
            .when(s != 200, F.lit("bad_status"))
            .when(is_blank(body), F.lit("blank_body"))
            .when(_col(parsed).isNull(), F.when(F.length(_col(body)) > LONGEST_STRING, F.lit("too_long"))
                  .otherwise(F.lit("bad_json"))))


def member(v: Column, path: str, dtype: str = "variant") -> Column:
    """``try_variant_get`` with a literal JSON path."""
    return F.try_variant_get(v, path, dtype)


def is_json_null(v: Column) -> Column:
    """True for a present member holding JSON null; false when absent."""
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def count_with_default(parent: Column, leaf_path: str, default: int = 0) -> Column:
    """A count from ``parent``: ``default`` when the parent or the leaf is
    absent, NULL when the leaf is JSON null, else the leaf as bigint."""
    leaf = member(parent, leaf_path)
    return (F.when(leaf.isNull(), F.lit(default).cast("bigint"))
            .when(is_json_null(leaf), F.lit(None).cast("bigint"))
            .otherwise(F.try_variant_get(leaf, "$", "bigint")))


def text_or_null(parent: Column, leaf_path: str) -> Column:
    """A text leaf from ``parent``; NULL when absent or JSON null."""
    return F.try_variant_get(member(parent, leaf_path), "$", "string")
