"""A declarative integrity audit over several tables.

A suite is a list of ``Check`` records. Row checks (NULLs, future dates,
negative values) on the same table are fused into one aggregate, so each
table is scanned once for all of them; set checks (duplicate keys, orphans)
aggregate per key; column counts read only metadata. The result is one long
table ``check_name, table_name, column_name, value``.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.quality import column_count, orphan_count

ROW_CHECKS = ("null_count", "future_dates", "negative_values")
SET_CHECKS = ("duplicate_keys", "orphan_count")


@dataclass(frozen=True)
class Check:
    """One audit line. ``parent``/``parent_column`` name the referenced table
    of an orphan check; ``column`` is None for a column count."""
    check_name: str
    table_name: str
    column_name: str | None = None
    parent: str | None = None
    parent_column: str | None = None


def _row_predicate(check: Check, as_of: dt.datetime) -> Column:
    c = F.col(f"`{check.column_name}`")
    if check.check_name == "null_count":
        return c.isNull()
    if check.check_name == "future_dates":
        return c > F.lit(as_of).cast("timestamp_ntz")
    if check.check_name == "negative_values":
        return c < 0
    raise ValueError(check.check_name)


def _line(check: Check, value: Column) -> list[Column]:
    return [F.lit(check.check_name).alias("check_name"), F.lit(check.table_name).alias("table_name"),
            F.lit(check.column_name).cast("string").alias("column_name"),
            value.cast("bigint").alias("value")]


def run_checks(spark: SparkSession, tables: dict[str, DataFrame], checks: list[Check],
               as_of: dt.datetime, table_paths: dict[str, str] | None = None) -> DataFrame:
    """Run ``checks`` over ``tables`` and return one row per check, in the
    order given. ``table_paths`` resolves column counts of tables that are
    not loaded (a missing table counts 0)."""
    parts: list[DataFrame] = []
    row_checks: dict[str, list[tuple[int, Check]]] = defaultdict(list)
    for i, check in enumerate(checks):
        if check.check_name in ROW_CHECKS:
            row_checks[check.table_name].append((i, check))
    for table, items in row_checks.items():
        wide = tables[table].agg(*[F.count_if(_row_predicate(c, as_of)).alias(f"_v{i}")
                                   for i, c in items])
        rows = F.explode(F.array(*[F.struct(*_line(c, F.col(f"_v{i}")), F.lit(i).alias("_order"))
                                   for i, c in items]))
        parts.append(wide.select(rows.alias("_r")).select("_r.*"))
    for i, check in enumerate(checks):
        if check.check_name == "duplicate_keys":
            per_key = tables[check.table_name].groupBy(f"`{check.column_name}`").agg(
                F.count(F.lit(1)).alias("_n"))
            line = _line(check, F.count_if(F.col("_n") > 1))
        elif check.check_name == "orphan_count":
            counted = orphan_count(tables[check.table_name], tables[check.parent],
                                   check.column_name, check.parent_column or check.column_name)
            parts.append(counted.select(*_line(check, F.col("orphan_count")), F.lit(i).alias("_order")))
            continue
        elif check.check_name == "column_count":
            path = (table_paths or {}).get(check.table_name, check.table_name)
            n = column_count(spark, path)
            parts.append(spark.range(1).select(*_line(check, F.lit(n)), F.lit(i).alias("_order")))
            continue
        elif check.check_name in ROW_CHECKS:
            continue
        else:
            raise ValueError(f"unknown check {check.check_name!r}")
        parts.append(per_key.agg(*line, F.lit(i).alias("_order")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.orderBy("_order").drop("_order")
