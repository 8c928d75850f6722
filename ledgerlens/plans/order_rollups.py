"""Drill-down sales, monthly amount quantiles, status repairs and the audited load of order batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import strip_whitespace
from ledgerlens.operators import repairs, rollups
from ledgerlens.plans.ingest_jobs import Workspace
from ledgerlens.session import path_exists, store_once
from ledgerlens.sinks import tables
from ledgerlens.sources.tables import read_table


def order_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by month, quarter, year and overall, for each customer country and in total.

    Orders meet their customers' countries as they are. Few customers order twice a
    day, so sums per customer and day would be about as many rows, only wider, and
    go through a shuffle of their own. The join hashes the countries, one row per
    customer, and reads the orders unsorted. The countries are stored before, since
    Spark can split the join where a customer has very many orders only if nothing
    stands between the join and its shuffles.
    """
    country = F.upper(F.nullif(strip_whitespace("country_code"), F.lit("")))
    countries = store_once(rollups.latest_value(read_table(spark, data_dir, "staging_customers"), "customer_id", country,
                                                "etl_batch_id").withColumnRenamed("value", "country"), "customer_countries")
    # A date takes less room in the join's shuffle than a time.
    orders = read_table(spark, data_dir, "staging_orders").withColumn("order_date", F.to_date("order_date"))
    daily = rollups.daily_amounts(orders.join(countries.hint("shuffle_hash"), "customer_id", "left"), "order_date",
                                  "order_amount", ["country"])
    # The rollup copies each row once per level, so days are added up to months first.
    by_country = rollups.combined(daily, [F.trunc("day", "month").alias("day"), "country"])
    return rollups.period_rollup(by_country, "country").select(
        "period_level", "year", "quarter", "month", F.col("all_values").alias("all_countries"), "country",
        F.col("n_rows").alias("order_count"), F.col("total").alias("total_amount"), F.col("mean").alias("avg_amount"),
        F.col("highest").alias("highest_order"), F.col("lowest").alias("lowest_order"))


def monthly_amount_quantiles(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Median and 95th percentile of order amounts per month, from one stored summary per order day."""
    ws = workspace or Workspace(spark, "amount_quantiles")
    days = ws.save("daily_amounts", rollups.daily_sketches(read_table(spark, data_dir, "staging_orders"),
                                                           "order_date", "order_amount"))
    return rollups.quantiles(days, [F.year("day").alias("year"), F.month("day").alias("month")],
                             {"median_amount": 0.5, "p95_amount": 0.95})


def status_code_repairs(spark: SparkSession, data_dir: str, most: int = 2, workspace: Workspace | None = None) -> DataFrame:
    """The code that each unknown order status was probably meant to be; repaired orders are written as a table."""
    ws = workspace or Workspace(spark, "status_repairs")
    orders, codes = read_table(spark, data_dir, "staging_orders"), read_table(spark, data_dir, "status_codes")
    statuses = orders.groupBy("order_status").agg(F.count("*").alias("order_count"))
    unknown = statuses.join(codes, statuses["order_status"] == codes["status_code"], "left_anti")
    found = store_once(repairs.nearest_codes(unknown, codes, "order_status", "status_code", most).select(
        "order_status", "order_count", "suggested_code", "edit_distance"), "status_repairs")
    fixes = found.where("suggested_code IS NOT NULL").select(F.col("order_status").alias("original_status"), "suggested_code")
    ws.save("repaired_orders", orders.withColumnRenamed("order_status", "original_status")
            .join(fixes, "original_status", "left")
            .withColumn("order_status", F.coalesce("suggested_code", "original_status"))
            .select(*orders.columns, "original_status"))
    return found


ORDERS = ("order_id bigint, customer_id bigint, order_status string, order_amount decimal(18,2), order_date timestamp_ntz, "
          "etl_load_date date, etl_batch_id bigint, last_updated timestamp_ntz")


BATCH_LOG = ("etl_batch_id bigint, record_count bigint, load_dates bigint, updated_records bigint, duplicate_keys bigint, "
             "new_orders bigint, replaced_orders bigint, table_rows bigint")


def _after(spark: SparkSession, path: str) -> Column:
    """Whether a batch comes after all those that the folder records."""
    last = (spark.read.schema("etl_batch_id bigint").parquet(path).agg(F.count("*"), F.max("etl_batch_id")).first()
            if path_exists(spark, path) else (0, None))
    batch = F.col("etl_batch_id")
    return F.lit(True) if not last[0] else batch.isNotNull() if last[1] is None else F.coalesce(batch > last[1], F.lit(False))


def audited_order_load(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Load order batches into a table of current orders and return the log of all batches.

    Batches count in ascending order, those without id first. With a lasting
    workspace, only batches newer than the loaded ones are read. All of them are
    merged at once: an order is new in the first batch that has it, unless the
    table held it before, and the last batch that has it leaves its row. The
    staged rows are counted while they are written, and the log must add up to
    that count before the table changes. A batch is logged, merged and then
    marked as loaded; one that was stopped in between is merged again, and its
    log stays.
    """
    ws = workspace or Workspace(spark, "order_batches")
    table, log_path, loaded_path = ws.table("current_orders"), ws.path("batch_log"), ws.path("loaded_batches")
    tables.ensure_table(spark, table, ORDERS, ["order_id"], ws.path("tables/current_orders"))
    order = ["etl_batch_id", "last_updated"]
    waiting = read_table(spark, data_dir, "staging_orders").where(_after(spark, loaded_path))
    new = _after(spark, log_path)
    if path_exists(spark, log_path):
        tables.upsert(spark, table, waiting.where(~new), order)
    seen = Observation("staged orders")
    rows = store_once(waiting.where(new).observe(seen, F.count(F.lit(1)).alias("n")), "order_batches")
    log = store_once(batch_log(rows, spark.table(table).select("order_id")), "batch_log")
    if log.agg(F.coalesce(F.sum("record_count"), F.lit(0))).first()[0] != seen.get["n"]:
        raise RuntimeError("the batch log does not add up to the staged rows")
    log.write.mode("append").parquet(log_path)
    tables.upsert(spark, table, rows, order, materialized=True)
    log.select("etl_batch_id").write.mode("append").parquet(loaded_path)
    return spark.read.schema(BATCH_LOG).parquet(log_path)


def batch_log(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per batch of orders that are loaded after those whose ids are ``stored``."""
    batch = F.col("etl_batch_id")
    midnight = F.col("last_updated") == F.col("etl_load_date").cast("timestamp_ntz")
    # Per batch and load date first, so that distinct dates need no second pass over the rows.
    dated = rows.groupBy("etl_batch_id", "etl_load_date").agg(F.count("*").alias("n"), F.count_if(midnight).alias("midnight"))
    counts = dated.groupBy("etl_batch_id").agg(
        F.sum("n").alias("record_count"), F.count("etl_load_date").alias("load_dates"), F.sum("midnight").alias("updated_records"))
    versions = rows.groupBy("order_id", "etl_batch_id").agg(F.count("*").alias("n"))
    first = F.row_number().over(Window.partitionBy("order_id").orderBy(batch.asc_nulls_first())) == 1
    held = stored.select("order_id", F.lit(True).alias("held"))
    marked = versions.withColumn("first", first).join(held, "order_id", "left").withColumn(
        "new", F.col("first") & F.col("held").isNull())
    orders = marked.groupBy(batch.alias("_batch")).agg(
        F.count_if(F.col("n") > 1).alias("duplicate_keys"), F.count_if("new").alias("new_orders"),
        F.count_if(~F.col("new")).alias("replaced_orders"))
    so_far = Window.orderBy(batch.asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)  # one row per batch
    before = stored.agg(F.count("*")).scalar()
    return counts.join(orders, batch.eqNullSafe(F.col("_batch"))).drop("_batch").withColumn(
        "table_rows", F.sum("new_orders").over(so_far) + before)


# --- Reference statements over views named like the tables ---------------------------

ORDER_PERIOD_ROLLUP_SQL = r"""
WITH c AS (
  SELECT customer_id, upper(trim(country_code, E' \t\n\r\f\x0B')) AS country FROM staging_customers
  WHERE trim(country_code, E' \t\n\r\f\x0B') != ''
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY etl_batch_id DESC, country) = 1),
o AS (
  SELECT order_amount AS a, year(order_date) AS y, quarter(order_date) AS q, month(order_date) AS m, country
  FROM staging_orders LEFT JOIN c USING (customer_id))
SELECT CASE WHEN grouping(m) = 0 THEN 'month' WHEN grouping(q) = 0 THEN 'quarter' WHEN grouping(y) = 0 THEN 'year'
       ELSE 'all' END AS period_level, y::INT AS year, q::INT AS quarter, m::INT AS month,
       grouping(country) = 1 AS all_countries, country, count(*)::BIGINT AS order_count,
       sum(a)::DECIMAL(28,2) AS total_amount, sum(a)::DOUBLE / nullif(count(a), 0) AS avg_amount, max(a) AS highest_order,
       min(a) AS lowest_order
FROM o GROUP BY GROUPING SETS ((y, q, m, country), (y, q, m), (y, q, country), (y, q), (y, country), (y), (country), ())
"""

AUDITED_ORDER_LOAD_SQL = """
WITH v AS (SELECT etl_batch_id AS b, order_id, count(*) AS n FROM staging_orders GROUP BY ALL),
f AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY b NULLS FIRST) = 1 AS new FROM v),
k AS (SELECT b, count_if(n > 1) AS duplicate_keys, count_if(new) AS new_orders, count_if(NOT new) AS replaced_orders
      FROM f GROUP BY b),
r AS (SELECT etl_batch_id, count(*) AS record_count, count(DISTINCT etl_load_date) AS load_dates,
             count_if(coalesce(last_updated = etl_load_date::TIMESTAMP, false)) AS updated_records
      FROM staging_orders GROUP BY etl_batch_id)
SELECT r.*, duplicate_keys, new_orders, replaced_orders,
       sum(new_orders) OVER (ORDER BY etl_batch_id NULLS FIRST)::BIGINT AS table_rows
FROM r JOIN k ON etl_batch_id IS NOT DISTINCT FROM b
"""
