"""Codes that a misspelt value was probably meant to be."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import is_blank, strip_whitespace


def without_accents(text: Column) -> Column:
    """A text without the combining marks of its canonical decomposition."""
    def strip(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t if t is None or t.isascii() else "".join(
            c for c in unicodedata.normalize("NFD", t) if not unicodedata.combining(c)))

    return F.pandas_udf(strip, "string")(text)


def folded(text: Column) -> Column:
    """A text without outer white space, case and accents."""
    return F.lower(without_accents(strip_whitespace(text)))


def nearest_codes(values: DataFrame, codes: DataFrame, value: str, code: str, most: int = 2) -> DataFrame:
    """Add ``suggested_code`` and ``edit_distance`` to distinct values that are no code.

    Both are compared folded. The distance is to the nearest code; a code is
    suggested if it is at most ``most`` edits away and no other is as near. NULL
    and blank values have neither. ``codes`` is a lookup list and is compared as a
    whole with each value.
    """
    known = codes.select(F.struct(folded(F.col(code)).alias("text"), F.col(code).alias("code")).alias("c")).agg(
        F.collect_set("c").alias("all")).scalar()
    near = values.withColumn("_text", folded(F.col(value))).withColumn("_codes", known).withColumn(
        "_near", F.array_sort(F.transform("_codes", lambda c: F.struct(
            F.levenshtein("_text", c["text"]).alias("distance"), c["code"].alias("code")))))
    first, second = F.get("_near", F.lit(0)), F.get("_near", F.lit(1))
    alone = second.isNull() | (second["distance"] > first["distance"])
    blank = is_blank(value)
    return near.withColumns({
        "suggested_code": F.when(~blank & alone & (first["distance"] <= most), first["code"]),
        "edit_distance": F.when(~blank, first["distance"])}).drop("_text", "_codes", "_near")
