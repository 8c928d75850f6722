"""Order amounts by period from one daily summary, and quantiles from stored sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.periods import period_columns, period_names

# From finest to coarsest: the level and the period columns it fills.
LEVELS = {"month": ("year", "quarter", "month"), "quarter": ("year", "quarter"), "year": ("year",), "all": ()}
# Sketch size: ranks are off by about 0.3 %.
SKETCH_SIZE = 1000


def daily_amounts(rows: DataFrame, ts: str, amount: str, by: Sequence[str] = ()) -> DataFrame:
    """Per day of ``ts`` and value of ``by``: rows, non-NULL amounts, their sum, largest and smallest."""
    return rows.groupBy(F.to_date(ts).alias("day"), *by).agg(
        F.count("*").alias("n_rows"), F.count(amount).alias("n_amounts"), F.sum(amount).alias("total"),
        F.max(amount).alias("highest"), F.min(amount).alias("lowest"))


def combined(daily: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Daily summaries added up by other keys."""
    return daily.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_amounts").alias("n_amounts"),
        F.sum("total").cast("decimal(28,2)").alias("total"), F.max("highest").alias("highest"),
        F.min("lowest").alias("lowest"))


def period_figures(daily: DataFrame, grain: str, **columns: str) -> DataFrame:
    """Figures of daily summaries per calendar period, in calendar order.

    ``columns`` names what to return: each is a new name for ``n_rows``, ``total``,
    ``mean``, ``highest`` or ``lowest``.
    """
    names = period_names(grain)
    sums = combined(daily, period_columns("day", grain)).withColumn("mean", F.col("total").cast("double") / F.col("n_amounts"))
    return sums.select(*names, *[F.col(source).alias(name) for name, source in columns.items()]).orderBy(
        *[F.col(n).asc_nulls_first() for n in names])


def period_rollup(daily: DataFrame, by: str) -> DataFrame:
    """Month, quarter, year and overall figures of daily summaries, each in total and per value of ``by``.

    All levels come from one pass as grouping sets. A NULL day or ``by`` is a
    group of its own, told from a total by ``period_level`` and ``all_values``.
    """
    dated = daily.withColumns({"year": F.year("day"), "quarter": F.quarter("day"), "month": F.month("day")})
    periods = LEVELS["month"]
    sets = [[F.col(c) for c in (*columns, *extra)] for columns in LEVELS.values() for extra in ((), (by,))]
    level = F.lit("all")
    for name in ("year", "quarter", "month"):
        level = F.when(F.grouping(name) == 0, name).otherwise(level)
    return dated.groupingSets(sets, *periods, by).agg(
        level.alias("period_level"), (F.grouping(by) == 1).alias("all_values"),
        F.sum("n_rows").alias("n_rows"), F.sum("total").cast("decimal(28,2)").alias("total"),
        (F.sum("total").cast("double") / F.sum("n_amounts")).alias("mean"),
        F.max("highest").alias("highest"), F.min("lowest").alias("lowest")).where("n_rows > 0")


def latest_value(rows: DataFrame, key: str, value: Column, newest: str) -> DataFrame:
    """(key, value): each key's non-NULL value with the greatest ``newest``, of several the least one."""
    found = rows.select(key, F.struct((-F.col(newest)).alias("age"), value.alias("value")).alias("v"))
    return found.where("v.value IS NOT NULL").groupBy(key).agg(F.min("v").alias("v")).select(key, F.col("v.value").alias("value"))


def daily_sketches(rows: DataFrame, ts: str, amount: str) -> DataFrame:
    """Per day: the number of amounts and a sketch of them in hundredths, which are whole numbers."""
    cents = (F.col(amount) * 100).cast("bigint")
    return rows.groupBy(F.to_date(ts).alias("day")).agg(
        F.count(amount).alias("n_amounts"), F.kll_sketch_agg_bigint(cents, SKETCH_SIZE).alias("sketch"))


def quantiles(sketches: DataFrame, keys: Sequence[Column], shares: dict[str, float]) -> DataFrame:
    """Quantiles of the amounts of any groups of days, by name, from their sketches alone."""
    merged = sketches.groupBy(*keys).agg(F.sum("n_amounts").alias("amount_count"),
                                         F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    found = {name: F.when(F.col("amount_count") > 0, F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)))
             for name, p in shares.items()}
    return merged.withColumns({n: (q.cast("decimal(20,0)") / 100).cast("decimal(18,2)") for n, q in found.items()}).drop(
        "sketch")
