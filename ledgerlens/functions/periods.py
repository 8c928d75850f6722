"""Calendar period keys used by the order and payment reports.

All helpers return Column expressions, so they run inside whole-stage
codegen and let Catalyst push filters on the raw timestamp column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_GRAINS = ("day", "week", "month", "quarter", "year")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sunday_week(ts: str | Column) -> Column:
    """Week of year with weeks starting on Sunday and 1 January in week 1.

    ``week = floor((day_of_year + w - 2) / 7) + 1`` where ``w`` is the weekday
    of 1 January (Sunday = 1 .. Saturday = 7). Values run from 1 to 54. This is
    the US calendar week count, not ISO ``weekofyear``.
    """
    d = F.to_date(_col(ts))
    jan1_weekday = F.dayofweek(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) + jan1_weekday - 2) / 7) + 1).cast("int")


def period_columns(ts: str | Column, grain: str) -> list[Column]:
    """Key columns for a calendar period of ``ts``, named as in the reports.

    ``day`` -> order_day; ``week`` -> year, week; ``month`` -> year, month;
    ``quarter`` -> year, quarter; ``year`` -> year. A NULL timestamp gives NULL
    keys, which group together.
    """
    t = _col(ts)
    year = F.year(t).alias("year")
    if grain == "day":
        return [F.to_date(t).alias("order_day")]
    if grain == "week":
        return [year, sunday_week(t).alias("week")]
    if grain == "month":
        return [year, F.month(t).alias("month")]
    if grain == "quarter":
        return [year, F.quarter(t).alias("quarter")]
    if grain == "year":
        return [year]
    raise ValueError(f"unknown period grain {grain!r}; expected one of {PERIOD_GRAINS}")


def period_names(grain: str) -> list[str]:
    return {"day": ["order_day"], "week": ["year", "week"], "month": ["year", "month"],
            "quarter": ["year", "quarter"], "year": ["year"]}[grain]
