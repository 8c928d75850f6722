"""Order and payment reports: frequencies, period summaries, extremes,
rankings and cumulative averages.

Every operator is a DataFrame-to-DataFrame function with column names as
arguments. Amounts are exact decimals; means are computed as
``double(sum(x)) / count(x)``, so rows with a NULL amount count towards the
row count but not towards the mean.

Scale notes
-----------
* Grouped reports rely on Spark's partial (map-side) aggregation, so a hot
  key such as one customer holding a third of the rows is combined before
  the shuffle.
* Per-row metrics of a group (``group_metrics``) aggregate first and join the
  result back instead of running a window over each group, so no task has
  to hold a whole hot group. The per-group table is broadcast when it is
  provably small, so the rows are not shuffled at all; beyond that bound
  AQE's skew-join handling splits the hot key.
* ``top_per_group`` ranks the distinct amounts of a group, cut to ``n`` by a
  ``WindowGroupLimit`` on both sides of the shuffle, and joins the ranks back.
* Cumulative averages aggregate to one row per period first; only those
  period rows pass through the single ordered window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.periods import period_columns, period_names
from ledgerlens.session import store_once


def _mean(amount: Column) -> Column:
    """Exact sum divided by the count of non-NULL values, as double."""
    return F.sum(amount).cast("double") / F.count(amount)


def frequency(df: DataFrame, col: str, key_expr: Column | None = None,
              key_name: str | None = None, count_name: str = "frequency") -> DataFrame:
    """Rows per value of ``col`` (NULL is one group), most frequent first.

    ``key_expr`` groups by a derived key instead, e.g. a collation key.
    """
    key = (key_expr if key_expr is not None else F.col(col)).alias(key_name or col)
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.col(count_name).desc()))


def frequent_keys(df: DataFrame, key: str, more_than: int = 50,
                  count_name: str = "order_count") -> DataFrame:
    """Keys (NULL is one group) held by strictly more than ``more_than`` rows."""
    if more_than < 0:
        raise ValueError("more_than must not be negative")
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > more_than))


def ytd_summary(df: DataFrame, ts: str, amount: str, as_of: dt.datetime) -> DataFrame:
    """Sum, mean and count per calendar year from 1 January of ``as_of``'s
    year, with no upper bound: future years appear as extra groups."""
    start = dt.datetime(as_of.year, 1, 1)
    return (df.where(F.col(ts) >= F.lit(start).cast("timestamp_ntz"))
            .groupBy(F.year(ts).alias("year"))
            .agg(F.sum(amount).alias("ytd_total"),
                 _mean(F.col(amount)).alias("ytd_avg"),
                 F.count(F.lit(1)).alias("ytd_count"))
            .orderBy("year"))


def period_summary(df: DataFrame, ts: str, amount: str, grain: str = "month",
                   count_name: str = "order_count", total_name: str = "total_amount",
                   avg_name: str = "avg_amount") -> DataFrame:
    """Count, exact sum and mean of ``amount`` per calendar period of ``ts``,
    in calendar order with the NULL-date group first."""
    keys = period_columns(ts, grain)
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias(count_name),
                 F.sum(amount).alias(total_name),
                 _mean(F.col(amount)).alias(avg_name))
            .orderBy(*[F.col(k).asc_nulls_first() for k in period_names(grain)]))


def extremes(df: DataFrame, ts: str, amount: str, grain: str = "month") -> DataFrame:
    """Largest and smallest ``amount`` per calendar period, NULLs ignored."""
    keys = period_columns(ts, grain)
    return (df.groupBy(*keys)
            .agg(F.max(amount).alias("highest_order"), F.min(amount).alias("lowest_order"))
            .orderBy(*[F.col(k).asc_nulls_first() for k in period_names(grain)]))


def top_n(df: DataFrame, amount: str, n: int = 10, tiebreak: str = "order_id",
          columns: list[str] | None = None) -> DataFrame:
    """The ``n`` rows with the largest ``amount`` (NULLs last), ties broken by
    ``tiebreak`` ascending. Planned as a single ``TakeOrderedAndProject``:
    each task keeps its own top ``n`` and only those rows are merged."""
    if n < 0:
        raise ValueError("n must not be negative")
    out = df.orderBy(F.col(amount).desc_nulls_last(), F.col(tiebreak).asc_nulls_last()).limit(n)
    return out.select(*columns) if columns else out


def recent(df: DataFrame, ts: str, as_of: dt.datetime, days: int = 30,
           columns: list[str] | None = None) -> DataFrame:
    """Rows with ``ts`` at or after ``as_of`` minus ``days`` days, keeping the
    time of day and with no upper bound. The bound is a literal, so the filter
    reaches the Parquet scan."""
    cutoff = as_of - dt.timedelta(days=days)
    out = df.where(F.col(ts) >= F.lit(cutoff).cast("timestamp_ntz"))
    return out.select(*columns) if columns else out


def top_amounts(df: DataFrame, group: str, amount: str, n: int, rank_name: str) -> DataFrame:
    """The amounts of each group that hold ranks 1..n, as ``_group``, ``_amount`` and the rank.

    Amounts are counted per group first, so ties are one row however many
    there are, and each task passes on only ``n`` amounts of a group.
    """
    falling = Window.partitionBy("_group").orderBy(F.col("_amount").desc_nulls_last())
    levels = df.groupBy(F.col(group).alias("_group"), F.col(amount).alias("_amount")).agg(F.count(F.lit(1)).alias("_n"))
    best = levels.withColumn("_level", F.row_number().over(falling)).where(F.col("_level") <= n)
    above = F.sum("_n").over(falling.rowsBetween(Window.unboundedPreceding, -1))
    return best.withColumn(rank_name, (F.coalesce(above, F.lit(0)) + 1).cast("int")).where(
        F.col(rank_name) <= n).select("_group", "_amount", rank_name)


def top_per_group(df: DataFrame, group: str, amount: str, n: int = 3,
                  rank_name: str = "order_rank", columns: list[str] | None = None) -> DataFrame:
    """Rows ranked within ``group`` by ``amount`` descending (NULLs last, tied
    with each other), keeping ranks 1..n; ties share a rank and skip the next.

    Rows are ranked within 64 parts of each group first. Every row above a kept
    one is kept too, so the rest gives the same ranks, and Spark drops the others
    before the shuffle.
    """
    part = F.pmod(F.xxhash64(*df.columns), F.lit(64))
    within = F.rank().over(Window.partitionBy(group, part).orderBy(F.col(amount).desc_nulls_last()))
    kept = store_once(df.withColumn("_rank", within).where(F.col("_rank") <= n).drop("_rank"), "top_rows")
    ranks = store_once(top_amounts(kept, group, amount, n, rank_name), "top_amounts")
    out = kept.join(ranks, kept[group].eqNullSafe(ranks["_group"]) & kept[amount].eqNullSafe(ranks["_amount"]))
    return out.select(*(columns or [*df.columns, rank_name]))


def group_metrics(df: DataFrame, group: str, amount: str,
                  avg_name: str = "avg_order_amount", total_name: str = "total_amount",
                  count_name: str = "order_count") -> DataFrame:
    """The group's mean, exact sum and row count repeated on every row.

    Aggregated once per group (partial aggregation absorbs hot groups) and
    joined back on the group key with NULL-safe equality, so the NULL group
    gets its own metrics. The per-group table is written once, so Spark
    knows its size: a small one is broadcast and the rows are never shuffled;
    otherwise it plans a sort-merge join and AQE splits a hot group's rows.
    """
    metrics = store_once(
        df.groupBy(group)
        .agg(_mean(F.col(amount)).alias(avg_name),
             F.sum(amount).alias(total_name),
             F.count(F.lit(1)).alias(count_name))
        .withColumnRenamed(group, "_group_key"), "group_metrics")
    rows = df.select(group)
    return (rows.join(metrics, rows[group].eqNullSafe(metrics["_group_key"]), "inner")
            .select(group, avg_name, total_name, count_name))


def cumulative_avg(df: DataFrame, ts: str, amount: str, grain: str = "day",
                   value_name: str = "rolling_avg") -> DataFrame:
    """For each period, the mean of the non-NULL period totals of that period
    and every earlier one. Periods without rows do not exist; the NULL-date
    period sorts first; the running mean never resets."""
    names = period_names(grain)
    totals = df.groupBy(*period_columns(ts, grain)).agg(F.sum(amount).alias("_total"))
    order = [F.col(k).asc_nulls_first() for k in names]
    frame = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = (F.sum("_total").over(frame).cast("double") / F.count("_total").over(frame))
    return totals.select(*names, running.alias(value_name)).orderBy(*order)
