"""Data-quality checks: nulls, duplicate keys, orphans, out-of-range values,
unmapped codes and column counts.

Each check takes DataFrames and column names and returns a small DataFrame.
Counts use ``count_if`` so an empty input gives one row holding 0.

Scale notes
-----------
* Row checks on one table are fused into a single aggregate (one scan).
* Duplicate and orphan checks aggregate the big side per key before any
  join, so a hot key becomes one row before the shuffle.
* Lookup tables are broadcast only after their size has been checked.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import path_exists, store_once


def null_count(df: DataFrame, col: str) -> DataFrame:
    """One row: rows whose ``col`` is NULL (empty text is not NULL)."""
    return df.agg(F.count_if(F.col(col).isNull()).alias("null_count"))


def null_profile(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``table_name, column_name, row_count, null_count``.

    All columns are counted in one aggregate, then unpivoted, so the table is
    scanned once whatever its width.
    """
    cols = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(cols)]))
    return (wide.select(F.col("_rows"), stacked.alias("_c"))
            .select(F.lit(table_name).alias("table_name"), F.col("_c.column_name"),
                    F.col("_rows").alias("row_count"), F.col("_c.null_count")))


def duplicate_keys(df: DataFrame, keys: str | Sequence[str],
                   count_name: str = "duplicate_count") -> DataFrame:
    """Key values held by more than one row, with their row count. NULL keys
    form one group like any other value."""
    key_list = [keys] if isinstance(keys, str) else list(keys)
    return (df.groupBy(*key_list).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def duplicate_profile(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """One row summarising duplicates of ``key``: ``duplicated_keys`` (values
    held by more than one row, NULL counting as one value),
    ``rows_in_duplicates`` and ``row_count``."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.count_if(F.col("_n") > 1).alias("duplicated_keys"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("rows_in_duplicates"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"))


def orphan_count(child: DataFrame, parent: DataFrame, key: str,
                 parent_key: str | None = None) -> DataFrame:
    """One row: child rows whose ``key`` is NULL or matches no parent key.

    The child is reduced to one row per key with its row count and anti
    joined with the distinct parent keys. A NULL key never matches, so
    NULL-keyed children are always orphans.

    The distinct parent keys are written once, so Spark knows their size and
    broadcasts them when they are small. A larger parent gives a sort-merge anti join on the
    per-key counts; either way only per-key partial counts of the child
    cross the network, so a hot child key costs one row per task.
    """
    pk = parent_key or key
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    parents = store_once(
        parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull()).distinct(), "parent_keys")
    # "_n > 0" always holds; naming the count in the condition keeps Catalyst
    # from moving the anti join below the per-key count, so with a large
    # parent only per-key partial counts are shuffled, never the child rows.
    orphans = per_key.join(parents, (per_key[key] == parents["_pk"]) & (per_key["_n"] > 0),
                           "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_count"))


def future_date_count(df: DataFrame, col: str, as_of: dt.datetime) -> DataFrame:
    """One row: values strictly after ``as_of``; NULLs do not count."""
    return df.agg(F.count_if(F.col(col) > F.lit(as_of).cast("timestamp_ntz"))
                  .alias("future_date_count"))


def negative_count(df: DataFrame, col: str) -> DataFrame:
    """One row: values strictly below zero; zero and NULL do not count."""
    return df.agg(F.count_if(F.col(col) < 0).alias("negative_value_count"))


def unmapped_codes(df: DataFrame, lookup: DataFrame, col: str, code_col: str,
                   columns: Sequence[str], normalise: Callable[[Column], Column] | None = None,
                   empty_matches: bool = True,
                   description_name: str = "status_description") -> DataFrame:
    """Rows of ``df`` whose ``col`` matches no ``code_col`` of ``lookup``.

    Matching is exact unless ``normalise`` maps both sides to a comparison
    key (for example a case-insensitive collation key). NULL never matches;
    with ``empty_matches=False`` empty text never matches either. Repeated
    rows are kept. The description column is always NULL: the rows have no
    code to describe.
    """
    norm = normalise or (lambda c: c)
    codes = lookup.select(norm(F.col(code_col)).alias("_code")).where(F.col("_code").isNotNull()).distinct()
    codes = store_once(codes, "codes")
    cond = norm(df[col]) == codes["_code"]
    if not empty_matches:
        cond = cond & (df[col] != F.lit(""))
    return (df.join(codes, cond, "left_anti")
            .select(*columns, F.lit(None).cast("string").alias(description_name)))


def column_count(spark: SparkSession, table: str) -> int:
    """Number of columns of a catalog table or a readable table path; 0 when
    neither exists. Only metadata is read."""
    if "/" not in table and spark.catalog.tableExists(table):
        return len(spark.table(table).columns)
    if "/" in table and path_exists(spark, table):
        return len(spark.read.parquet(table).columns)
    return 0


def column_counts(spark: SparkSession, raw: str, staging: str) -> DataFrame:
    """One row comparing the column counts of a raw table and its staging copy."""
    return spark.createDataFrame(
        [(column_count(spark, raw), column_count(spark, staging))],
        "raw_column_count bigint, staging_column_count bigint")


def approx_distinct_profile(df: DataFrame, table_name: str, key: str,
                            rsd: float = 0.01) -> DataFrame:
    """One row: exact row count and a HyperLogLog++ estimate of the distinct
    non-NULL ``key`` values (relative standard deviation ``rsd``). The sketch
    merges map-side, so no shuffle of the key values is needed."""
    return df.agg(F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"),
                  F.count(F.lit(1)).alias("row_count"),
                  F.approx_count_distinct(key, rsd).cast("double").alias("approx_distinct"))
