"""Post-load audits of a batch-loaded table: rows per load date and batch
id, rows updated by the batch, duplicate keys, and the combined audit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.quality import duplicate_keys


def _midnight(d: dt.date) -> Column:
    return F.lit(dt.datetime(d.year, d.month, d.day)).cast("timestamp_ntz")


def batch_counts(df: DataFrame, col: str, count_name: str = "record_count") -> DataFrame:
    """Rows per value of ``col`` (NULL is one group), ascending, NULL first."""
    return (df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.col(col).asc_nulls_first()))


def updated_count(df: DataFrame, col: str, batch_date: dt.date) -> DataFrame:
    """One row: ``updated_records`` counts values equal to the batch date at
    00:00:00 exactly; ``updated_records_whole_day`` counts values anywhere in
    that day. NULLs never match."""
    start = _midnight(batch_date)
    end = _midnight(batch_date + dt.timedelta(days=1))
    c = F.col(col)
    return df.agg(F.count_if(c == start).alias("updated_records"),
                  F.count_if((c >= start) & (c < end)).alias("updated_records_whole_day"))


def updated_counts_per_date(df: DataFrame, load_col: str, updated_col: str) -> DataFrame:
    """The update check for every distinct non-NULL load date at once.

    Update times are aggregated by calendar day (partial aggregation, one row
    per day) and joined to the distinct load dates, so the cost is one pass
    over the table however many load dates there are.
    """
    upd = F.col(updated_col)
    per_day = (df.where(upd.isNotNull())
               .select(upd.alias("_upd"), F.to_date(upd).alias("_day"))
               .groupBy("_day")
               .agg(F.count_if(F.col("_upd") == F.col("_day").cast("timestamp_ntz"))
                    .alias("updated_at_midnight"),
                    F.count(F.lit(1)).alias("updated_during_day")))
    dates = df.select(F.col(load_col)).where(F.col(load_col).isNotNull()).distinct()
    joined = dates.join(per_day, dates[load_col] == per_day["_day"], "left")
    return (joined.select(load_col,
                          F.coalesce("updated_at_midnight", F.lit(0)).cast("bigint").alias("updated_at_midnight"),
                          F.coalesce("updated_during_day", F.lit(0)).cast("bigint").alias("updated_during_day"))
            .orderBy(load_col))


def audit_batch(df: DataFrame, load_date: str, batch_id: str, key: str, updated: str,
                batch_date: dt.date) -> DataFrame:
    """The post-load audit as one long table ``check_name, group_value, value``:
    counts by load date and by batch id, rows updated at the batch date's
    midnight, and each duplicated key with its row count."""
    by_date = batch_counts(df, load_date).select(
        F.lit("records_by_load_date").alias("check_name"),
        F.date_format(load_date, "yyyy-MM-dd").alias("group_value"),
        F.col("record_count").alias("value"))
    by_batch = batch_counts(df, batch_id).select(
        F.lit("records_by_batch_id").alias("check_name"),
        F.col(batch_id).cast("string").alias("group_value"),
        F.col("record_count").alias("value"))
    updated_rows = updated_count(df, updated, batch_date).select(
        F.lit("updated_records").alias("check_name"),
        F.lit(None).cast("string").alias("group_value"),
        F.col("updated_records").alias("value"))
    dups = duplicate_keys(df, key).select(
        F.lit("duplicate_keys").alias("check_name"),
        F.col(key).cast("string").alias("group_value"),
        F.col("duplicate_count").alias("value"))
    return by_date.unionByName(by_batch).unionByName(updated_rows).unionByName(dups)
