"""Order validation reports over ``staging_orders`` (and payments).

Each job reads the named tables from ``data_dir`` and returns one report as
a DataFrame. The reports take staging data as it stands: repeated rows count
each time. The clock is always a parameter (``as_of``), never the real time,
so a report can be rerun for any day.

The ``*_SQL`` constants state each report in plain SQL over views named
like the tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import collation_key
from ledgerlens.operators import reports, rollups
from ledgerlens.operators.quality import unmapped_codes
from ledgerlens.session import run_folder, store_once
from ledgerlens.sources.tables import read_table

AS_OF = dt.datetime(2024, 7, 1)


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staging_orders")


def status_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each exact order_status occurs, most frequent first."""
    return reports.frequency(_orders(spark, data_dir), "order_status")


def collated_status_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status frequencies where case and trailing spaces do not matter."""
    return reports.frequency(_orders(spark, data_dir), "order_status",
                             key_expr=collation_key("order_status"), key_name="status_key")


def frequent_customers(spark: SparkSession, data_dir: str, more_than: int = 50) -> DataFrame:
    """Customers with strictly more than ``more_than`` order rows."""
    return reports.frequent_keys(_orders(spark, data_dir), "customer_id", more_than)


def ytd_summary(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Sum, mean and count per year from 1 January of the clock's year."""
    return reports.ytd_summary(_orders(spark, data_dir), "order_date", "order_amount", as_of)


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum and mean of order amounts per calendar month."""
    return reports.period_summary(_orders(spark, data_dir), "order_date", "order_amount", "month")


def payment_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum and mean of payment amounts per month of payment."""
    payments = read_table(spark, data_dir, "staging_payments")
    return reports.period_summary(payments, "paid_at", "amount", "month",
                                  count_name="payment_count")


def quarterly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest and smallest order amount per calendar quarter."""
    return reports.extremes(_orders(spark, data_dir), "order_date", "order_amount", "quarter")


def monthly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest and smallest order amount per calendar month."""
    return reports.extremes(_orders(spark, data_dir), "order_date", "order_amount", "month")


def yearly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest and smallest order amount per calendar year."""
    return reports.extremes(_orders(spark, data_dir), "order_date", "order_amount", "year")


def top_ten_orders(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` largest orders by amount, ties broken by order id."""
    return reports.top_n(_orders(spark, data_dir), "order_amount", n, "order_id",
                         ["order_id", "customer_id", "order_amount"])


def recent_orders(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                  days: int = 30) -> DataFrame:
    """Orders dated within ``days`` days before the clock, or later."""
    return reports.recent(_orders(spark, data_dir), "order_date", as_of, days,
                          ["order_id", "customer_id", "order_date", "order_amount"])


def top_orders_per_customer(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Each customer's orders of rank ``n`` or better by amount, ties kept."""
    orders = _orders(spark, data_dir).select("customer_id", "order_id", "order_amount")
    return reports.top_per_group(orders, "customer_id", "order_amount", n,
                                 columns=["customer_id", "order_id", "order_amount", "order_rank"])


def customer_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's mean, total and count, repeated on every order row."""
    return reports.group_metrics(_orders(spark, data_dir), "customer_id", "order_amount")


def cumulative_daily_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean of daily order totals."""
    return reports.cumulative_avg(_orders(spark, data_dir), "order_date", "order_amount",
                                  "day", "rolling_avg")


def cumulative_weekly_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean of weekly totals over Sunday-start weeks."""
    return reports.cumulative_avg(_orders(spark, data_dir), "order_date", "order_amount",
                                  "week", "rolling_weekly_avg")


def cumulative_monthly_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean of monthly order totals."""
    return reports.cumulative_avg(_orders(spark, data_dir), "order_date", "order_amount",
                                  "month", "rolling_monthly_avg")


def unmapped_status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose status equals no lookup code, compared exactly."""
    return unmapped_codes(_orders(spark, data_dir), read_table(spark, data_dir, "status_codes"),
                          "order_status", "status_code", ["order_id", "order_status"])


def collated_unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose status matches no code when case and trailing spaces
    are ignored; NULL and empty statuses never match."""
    return unmapped_codes(_orders(spark, data_dir), read_table(spark, data_dir, "status_codes"),
                          "order_status", "status_code", ["order_id", "order_status"],
                          normalise=collation_key, empty_matches=False)


def report_set(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, top_n: int = 10,
               rank_limit: int = 3, more_than: int = 50,
               recent_days: int = 30) -> list[tuple[str, DataFrame]]:
    """The fifteen order validation reports, in run order, all on one clock.

    The eight reports by period share one daily summary, which is written once.
    """
    daily = store_once(rollups.daily_amounts(_orders(spark, data_dir), "order_date", "order_amount"), "daily_orders")
    this_year = daily.where(F.col("day") >= F.lit(dt.date(as_of.year, 1, 1)))
    extremes = {"highest_order": "highest", "lowest_order": "lowest"}
    return [
        ("status_frequency", status_frequency(spark, data_dir)),
        ("unmapped_status_codes", unmapped_status_codes(spark, data_dir)),
        ("top_orders_per_customer", top_orders_per_customer(spark, data_dir, rank_limit)),
        ("customer_order_metrics", customer_order_metrics(spark, data_dir)),
        ("cumulative_daily_avg", reports.cumulative_avg(daily, "day", "total", "day", "rolling_avg")),
        ("cumulative_weekly_avg", reports.cumulative_avg(daily, "day", "total", "week", "rolling_weekly_avg")),
        ("cumulative_monthly_avg", reports.cumulative_avg(daily, "day", "total", "month", "rolling_monthly_avg")),
        ("ytd_summary", rollups.period_figures(this_year, "year", ytd_total="total", ytd_avg="mean", ytd_count="n_rows")),
        ("monthly_summary", rollups.period_figures(daily, "month", order_count="n_rows", total_amount="total",
                                                   avg_amount="mean")),
        ("quarterly_extremes", rollups.period_figures(daily, "quarter", **extremes)),
        ("monthly_extremes", rollups.period_figures(daily, "month", **extremes)),
        ("yearly_extremes", rollups.period_figures(daily, "year", **extremes)),
        ("top_ten_orders", top_ten_orders(spark, data_dir, top_n)),
        ("frequent_customers", frequent_customers(spark, data_dir, more_than)),
        ("recent_orders", recent_orders(spark, data_dir, as_of, recent_days)),
    ]


def order_report_run(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                     parallel_jobs: int = 4, out_dir: str | None = None) -> DataFrame:
    """Run every order validation report, write each to its own Parquet
    folder below one run folder, and return the rows each report holds.

    The clock is fixed once for the whole run. Reports that are ordered are
    written from their sorted plan, so their part files follow that order.
    Up to ``parallel_jobs`` reports are written at the same time as separate
    Spark jobs; each is a full distributed job of its own. The returned
    counts are read from the written folders (Parquet footers), so they
    describe exactly what was stored. ``out_dir`` (default: a new folder
    below the checkpoint root) must not exist yet.
    """
    out = out_dir or run_folder(spark, "order_reports")
    reports_to_run = report_set(spark, data_dir, as_of)

    def write(item: tuple[str, DataFrame]) -> tuple[str, str, object]:
        name, df = item
        path = os.path.join(out, name)
        df.write.mode("errorifexists").parquet(path)
        return name, path, df.schema

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        written = list(pool.map(write, reports_to_run))
    counts = [spark.read.schema(schema).parquet(path)
              .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
              .select(F.lit(name).alias("report_name"), "row_count")
              for name, path, schema in written]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


# --- Reference statements over views named like the tables ---------------------------

_MEAN = "CAST(sum({a}) AS DOUBLE) / count({a})"

STATUS_FREQUENCY_SQL = """
SELECT order_status, count(*)::BIGINT AS frequency
FROM staging_orders GROUP BY order_status ORDER BY frequency DESC
"""

COLLATED_STATUS_FREQUENCY_SQL = """
SELECT lower(regexp_replace(order_status, ' +$', '')) AS status_key, count(*)::BIGINT AS frequency
FROM staging_orders GROUP BY 1 ORDER BY frequency DESC
"""

FREQUENT_CUSTOMERS_SQL = """
SELECT customer_id, count(*)::BIGINT AS order_count
FROM staging_orders GROUP BY customer_id HAVING count(*) > 50
"""

YTD_SUMMARY_SQL = f"""
SELECT year(order_date)::INTEGER AS year,
       sum(order_amount)::DECIMAL(28,2) AS ytd_total,
       {_MEAN.format(a='order_amount')} AS ytd_avg,
       count(*)::BIGINT AS ytd_count
FROM staging_orders WHERE order_date >= TIMESTAMP '2024-01-01 00:00:00'
GROUP BY 1 ORDER BY 1
"""

MONTHLY_SUMMARY_SQL = f"""
SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month,
       count(*)::BIGINT AS order_count,
       sum(order_amount)::DECIMAL(28,2) AS total_amount,
       {_MEAN.format(a='order_amount')} AS avg_amount
FROM staging_orders GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

PAYMENT_MONTHLY_SUMMARY_SQL = f"""
SELECT year(paid_at)::INTEGER AS year, month(paid_at)::INTEGER AS month,
       count(*)::BIGINT AS payment_count,
       sum(amount)::DECIMAL(28,2) AS total_amount,
       {_MEAN.format(a='amount')} AS avg_amount
FROM staging_payments GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""


def _extremes_sql(keys: list[str]) -> str:
    cols = ", ".join(f"{k}(order_date)::INTEGER AS {k}" for k in keys)
    pos = ", ".join(str(i + 1) for i in range(len(keys)))
    order = ", ".join(f"{i + 1} NULLS FIRST" for i in range(len(keys)))
    return (f"SELECT {cols}, max(order_amount) AS highest_order, min(order_amount) AS lowest_order "
            f"FROM staging_orders GROUP BY {pos} ORDER BY {order}")


QUARTERLY_EXTREMES_SQL = _extremes_sql(["year", "quarter"])
MONTHLY_EXTREMES_SQL = _extremes_sql(["year", "month"])
YEARLY_EXTREMES_SQL = _extremes_sql(["year"])

TOP_TEN_ORDERS_SQL = """
SELECT order_id, customer_id, order_amount FROM staging_orders
ORDER BY order_amount DESC NULLS LAST, order_id ASC NULLS LAST LIMIT 10
"""

RECENT_ORDERS_SQL = """
SELECT order_id, customer_id, order_date, order_amount FROM staging_orders
WHERE order_date >= TIMESTAMP '2024-06-01 00:00:00'
"""

TOP_ORDERS_PER_CUSTOMER_SQL = """
SELECT customer_id, order_id, order_amount, order_rank FROM (
  SELECT customer_id, order_id, order_amount,
         rank() OVER (PARTITION BY customer_id ORDER BY order_amount DESC NULLS LAST)::INTEGER AS order_rank
  FROM staging_orders) WHERE order_rank <= 3
"""

CUSTOMER_ORDER_METRICS_SQL = f"""
SELECT customer_id,
       CAST(sum(order_amount) OVER w AS DOUBLE) / count(order_amount) OVER w AS avg_order_amount,
       (sum(order_amount) OVER w)::DECIMAL(28,2) AS total_amount,
       (count(*) OVER w)::BIGINT AS order_count
FROM staging_orders WINDOW w AS (PARTITION BY customer_id)
"""


def _cumulative_sql(key_sql: str, names: list[str], value: str) -> str:
    keys = ", ".join(names)
    order = ", ".join(f"{k} NULLS FIRST" for k in names)
    return f"""
WITH totals AS (SELECT {key_sql}, sum(order_amount) AS total FROM staging_orders GROUP BY ALL)
SELECT {keys},
       CAST(sum(total) OVER w AS DOUBLE) / count(total) OVER w AS {value}
FROM totals WINDOW w AS (ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY {order}
"""


CUMULATIVE_DAILY_AVG_SQL = _cumulative_sql("CAST(order_date AS DATE) AS order_day",
                                           ["order_day"], "rolling_avg")
CUMULATIVE_WEEKLY_AVG_SQL = _cumulative_sql(
    "year(order_date)::INTEGER AS year, "
    "((dayofyear(order_date) + dayofweek(date_trunc('year', order_date)) - 1) // 7 + 1)::INTEGER AS week",
    ["year", "week"], "rolling_weekly_avg")
CUMULATIVE_MONTHLY_AVG_SQL = _cumulative_sql(
    "year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month",
    ["year", "month"], "rolling_monthly_avg")

UNMAPPED_STATUS_CODES_SQL = """
SELECT o.order_id, o.order_status, CAST(NULL AS VARCHAR) AS status_description
FROM staging_orders o
WHERE NOT EXISTS (SELECT 1 FROM status_codes s WHERE s.status_code = o.order_status)
"""

COLLATED_UNMAPPED_CODES_SQL = """
SELECT o.order_id, o.order_status, CAST(NULL AS VARCHAR) AS status_description
FROM staging_orders o
WHERE o.order_status IS NULL OR o.order_status = '' OR NOT EXISTS (
  SELECT 1 FROM status_codes s
  WHERE lower(regexp_replace(s.status_code, ' +$', '')) = lower(regexp_replace(o.order_status, ' +$', '')))
"""

# Rows of every report of one run, stated with the statements above.
ORDER_REPORT_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report_name, count(*)::BIGINT AS row_count FROM ({sql})"
    for name, sql in [
        ("status_frequency", STATUS_FREQUENCY_SQL),
        ("unmapped_status_codes", UNMAPPED_STATUS_CODES_SQL),
        ("top_orders_per_customer", TOP_ORDERS_PER_CUSTOMER_SQL),
        ("customer_order_metrics", CUSTOMER_ORDER_METRICS_SQL),
        ("cumulative_daily_avg", CUMULATIVE_DAILY_AVG_SQL),
        ("cumulative_weekly_avg", CUMULATIVE_WEEKLY_AVG_SQL),
        ("cumulative_monthly_avg", CUMULATIVE_MONTHLY_AVG_SQL),
        ("ytd_summary", YTD_SUMMARY_SQL),
        ("monthly_summary", MONTHLY_SUMMARY_SQL),
        ("quarterly_extremes", QUARTERLY_EXTREMES_SQL),
        ("monthly_extremes", MONTHLY_EXTREMES_SQL),
        ("yearly_extremes", YEARLY_EXTREMES_SQL),
        ("top_ten_orders", TOP_TEN_ORDERS_SQL),
        ("frequent_customers", FREQUENT_CUSTOMERS_SQL),
        ("recent_orders", RECENT_ORDERS_SQL),
    ])
