"""Keyed merges: last row per key and insert-or-replace.

``last_per_key`` reduces with ``max_by`` over a struct of the ordering
columns. That is an ordinary aggregate with a map-side partial step, so a
key holding a large share of the rows is reduced in every task before the
shuffle, unlike a ``row_number()`` window that would sort the whole hot key
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` tuple. The
    result keeps all columns of ``df`` in their order."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    order = F.struct(*[F.col(c) for c in order_by])
    reduced = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in rest]), order).alias("_row"))
    return reduced.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)


def insert_or_replace(stored: DataFrame, incoming: DataFrame, keys: Sequence[str],
                      order_by: Sequence[str]) -> DataFrame:
    """Stored rows whose key is absent from ``incoming``, plus the last
    incoming row per key (by ``order_by``), which replaces the whole stored
    row regardless of timestamps. Columns of the stored table that the
    incoming rows lack become NULL; extra incoming columns are dropped."""
    keys = list(keys)
    last = last_per_key(incoming, keys, order_by)
    aligned = last.select(*[
        (F.col(f.name) if f.name in last.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in stored.schema.fields])
    kept = stored.join(last.select(*keys), keys, "left_anti")
    return kept.unionByName(aligned)


def newest_merge(stored: DataFrame, incoming: DataFrame, keys: Sequence[str],
                 order_by: Sequence[str]) -> DataFrame:
    """The newest row per key among stored and incoming rows together, by
    ``order_by`` (which the stored table must hold). Applying the same rows
    again, or batches out of order, gives the same table."""
    aligned = incoming.select(*[
        (F.col(f.name) if f.name in incoming.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in stored.schema.fields])
    return last_per_key(stored.unionByName(aligned), keys, order_by)


def null_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any key column."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return df.where(cond)
