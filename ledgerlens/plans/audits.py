"""Data-quality and post-load audit jobs over the staging tables.

Each job reads the named tables from ``data_dir``. Jobs whose result is an
audit record (the suites) also write it below the session's checkpoint
folder and return the rows read back from that table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import batches, quality
from ledgerlens.operators.suite import Check, run_checks
from ledgerlens.session import run_folder
from ledgerlens.sources.tables import read_table, table_path

AS_OF = dt.datetime(2024, 7, 1)
BATCH_DATE = dt.date(2024, 6, 28)
STAGING_TABLES = ("staging_orders", "staging_customers", "staging_payments")


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_date_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per ETL load date of the staged orders, NULL first."""
    return batches.batch_counts(read_table(spark, data_dir, "staging_orders"), "etl_load_date")


def batch_id_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per ETL batch id of the staged orders, NULL first."""
    return batches.batch_counts(read_table(spark, data_dir, "staging_orders"), "etl_batch_id")


def updated_record_count(spark: SparkSession, data_dir: str,
                         batch_date: dt.date = BATCH_DATE) -> DataFrame:
    """Orders whose update time is the batch date at midnight, and anywhere
    in that day."""
    return batches.updated_count(read_table(spark, data_dir, "staging_orders"), "last_updated",
                                 batch_date)


def updated_counts_per_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The update check for every load date of the staged orders at once."""
    return batches.updated_counts_per_date(read_table(spark, data_dir, "staging_orders"),
                                           "etl_load_date", "last_updated")


def batch_load_audit_suite(spark: SparkSession, data_dir: str,
                           batch_date: dt.date = BATCH_DATE) -> DataFrame:
    """The post-load audit of the staged orders as one long table, written
    per run under a ``batch_date`` partition and read back."""
    audit = batches.audit_batch(read_table(spark, data_dir, "staging_orders"), "etl_load_date",
                                "etl_batch_id", "order_id", "last_updated", batch_date)
    out = run_folder(spark, "batch_load_audit")
    tagged = audit.withColumn("batch_date", F.lit(batch_date))
    tagged.write.mode("overwrite").partitionBy("batch_date").parquet(out)
    return (spark.read.schema(tagged.schema).parquet(out)
            .where(F.col("batch_date") == F.lit(batch_date))
            .select("check_name", "group_value", "value"))


def duplicate_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate-key summary of every staged table's key and the key list."""
    pairs = [("staging_orders", "order_id"), ("staging_customers", "customer_id"),
             ("staging_payments", "payment_id"), ("watchlist", "appid")]
    return _union_all([quality.duplicate_profile(read_table(spark, data_dir, t), t, k)
                       for t, k in pairs])


def approx_distinct_keys_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and estimated distinct keys of the staged tables."""
    pairs = [("staging_orders", "order_id"), ("staging_customers", "customer_id"),
             ("staging_payments", "payment_id")]
    return _union_all([quality.approx_distinct_profile(read_table(spark, data_dir, t), t, k)
                       for t, k in pairs])


def null_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of staging_customers.customer_id and staging_orders.order_date."""
    pairs = [("staging_customers", "customer_id"), ("staging_orders", "order_date")]
    return _union_all([
        quality.null_count(read_table(spark, data_dir, t), c)
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "null_count")
        for t, c in pairs])


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids held by more than one staged row, with their row count."""
    return quality.duplicate_keys(read_table(spark, data_dir, "staging_orders"), "order_id")


def orphan_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose customer is NULL or missing from the customer table."""
    return quality.orphan_count(read_table(spark, data_dir, "staging_orders"),
                                read_table(spark, data_dir, "staging_customers"), "customer_id")


def orphan_payment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose order id is NULL or matches no staged order."""
    return quality.orphan_count(read_table(spark, data_dir, "staging_payments"),
                                read_table(spark, data_dir, "staging_orders"), "order_id")


def future_date_check(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Orders dated strictly after the audit clock."""
    return quality.future_date_count(read_table(spark, data_dir, "staging_orders"), "order_date",
                                     as_of)


def negative_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with an amount below zero."""
    return quality.negative_count(read_table(spark, data_dir, "staging_payments"), "amount")


def column_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column counts of the raw customer export and its staging copy."""
    return quality.column_counts(spark, table_path(data_dir, "raw_customers"),
                                 table_path(data_dir, "staging_customers"))


def staging_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts for every column of every staging table."""
    return _union_all([quality.null_profile(read_table(spark, data_dir, t), t)
                       for t in STAGING_TABLES])


INTEGRITY_CHECKS = [
    Check("null_count", "staging_customers", "customer_id"),
    Check("null_count", "staging_orders", "order_date"),
    Check("duplicate_keys", "staging_customers", "customer_id"),
    Check("duplicate_keys", "staging_orders", "order_id"),
    Check("orphan_count", "staging_orders", "customer_id", "staging_customers", "customer_id"),
    Check("future_dates", "staging_orders", "order_date"),
    Check("negative_values", "staging_payments", "amount"),
    Check("column_count", "raw_customers"),
    Check("column_count", "staging_customers"),
]


def integrity_audit_suite(spark: SparkSession, data_dir: str,
                          as_of: dt.datetime = AS_OF) -> DataFrame:
    """The raw-to-staging audit as one long table, written once per run and
    read back."""
    tables = {t: read_table(spark, data_dir, t) for t in STAGING_TABLES}
    paths = {t: table_path(data_dir, t) for t in ("raw_customers", "staging_customers")}
    result = run_checks(spark, tables, INTEGRITY_CHECKS, as_of, paths)
    out = run_folder(spark, "integrity_audit")
    result.coalesce(1).write.mode("overwrite").parquet(out)
    return spark.read.schema(result.schema).parquet(out)


# --- Reference statements over views named like the tables ---------------------------

LOAD_DATE_COUNTS_SQL = """
SELECT etl_load_date, count(*)::BIGINT AS record_count FROM staging_orders
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

BATCH_ID_COUNTS_SQL = """
SELECT etl_batch_id, count(*)::BIGINT AS record_count FROM staging_orders
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

UPDATED_RECORD_COUNT_SQL = """
SELECT count_if(last_updated = TIMESTAMP '2024-06-28 00:00:00')::BIGINT AS updated_records,
       count_if(last_updated >= TIMESTAMP '2024-06-28 00:00:00'
                AND last_updated < TIMESTAMP '2024-06-29 00:00:00')::BIGINT AS updated_records_whole_day
FROM staging_orders
"""

UPDATED_COUNTS_PER_LOAD_DATE_SQL = """
SELECT d.etl_load_date,
       (SELECT count(*) FROM staging_orders o
         WHERE o.last_updated = CAST(d.etl_load_date AS TIMESTAMP))::BIGINT AS updated_at_midnight,
       (SELECT count(*) FROM staging_orders o
         WHERE o.last_updated >= CAST(d.etl_load_date AS TIMESTAMP)
           AND o.last_updated < CAST(d.etl_load_date + INTERVAL 1 DAY AS TIMESTAMP))::BIGINT AS updated_during_day
FROM (SELECT DISTINCT etl_load_date FROM staging_orders WHERE etl_load_date IS NOT NULL) d
ORDER BY 1
"""

BATCH_LOAD_AUDIT_SUITE_SQL = """
SELECT 'records_by_load_date' AS check_name, strftime(etl_load_date, '%Y-%m-%d') AS group_value,
       count(*)::BIGINT AS value FROM staging_orders GROUP BY etl_load_date
UNION ALL
SELECT 'records_by_batch_id', CAST(etl_batch_id AS VARCHAR), count(*)::BIGINT
FROM staging_orders GROUP BY etl_batch_id
UNION ALL
SELECT 'updated_records', NULL, count_if(last_updated = TIMESTAMP '2024-06-28 00:00:00')::BIGINT
FROM staging_orders
UNION ALL
SELECT 'duplicate_keys', CAST(order_id AS VARCHAR), count(*)::BIGINT
FROM staging_orders GROUP BY order_id HAVING count(*) > 1
"""

DUPLICATE_KEY_PROFILE_SQL = """
WITH k AS (
  SELECT 'staging_orders' AS table_name, 'order_id' AS key_column, count(*) AS n
  FROM staging_orders GROUP BY order_id
  UNION ALL SELECT 'staging_customers', 'customer_id', count(*) FROM staging_customers GROUP BY customer_id
  UNION ALL SELECT 'staging_payments', 'payment_id', count(*) FROM staging_payments GROUP BY payment_id
  UNION ALL SELECT 'watchlist', 'appid', count(*) FROM watchlist GROUP BY appid)
SELECT table_name, key_column, count_if(n > 1)::BIGINT AS duplicated_keys,
       coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS rows_in_duplicates,
       sum(n)::BIGINT AS row_count
FROM k GROUP BY 1, 2
"""

NULL_COUNT_CHECK_SQL = """
SELECT 'staging_customers' AS table_name, 'customer_id' AS column_name,
       count_if(customer_id IS NULL)::BIGINT AS null_count FROM staging_customers
UNION ALL
SELECT 'staging_orders', 'order_date', count_if(order_date IS NULL)::BIGINT FROM staging_orders
"""

DUPLICATE_KEY_CHECK_SQL = """
SELECT order_id, count(*)::BIGINT AS duplicate_count FROM staging_orders
GROUP BY order_id HAVING count(*) > 1
"""

ORPHAN_ORDER_CHECK_SQL = """
SELECT count(*)::BIGINT AS orphan_count FROM staging_orders o
WHERE o.customer_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM staging_customers c WHERE c.customer_id = o.customer_id)
"""

ORPHAN_PAYMENT_CHECK_SQL = """
SELECT count(*)::BIGINT AS orphan_count FROM staging_payments p
WHERE p.order_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM staging_orders o WHERE o.order_id = p.order_id)
"""

FUTURE_DATE_CHECK_SQL = """
SELECT count_if(order_date > TIMESTAMP '2024-07-01 00:00:00')::BIGINT AS future_date_count
FROM staging_orders
"""

NEGATIVE_AMOUNT_CHECK_SQL = """
SELECT count_if(amount < 0)::BIGINT AS negative_value_count FROM staging_payments
"""

COLUMN_COUNT_CHECK_SQL = """
SELECT (SELECT count(*) FROM (DESCRIBE raw_customers))::BIGINT AS raw_column_count,
       (SELECT count(*) FROM (DESCRIBE staging_customers))::BIGINT AS staging_column_count
"""

INTEGRITY_AUDIT_SUITE_SQL = """
SELECT 'null_count' AS check_name, 'staging_customers' AS table_name, 'customer_id' AS column_name,
       count_if(customer_id IS NULL)::BIGINT AS value FROM staging_customers
UNION ALL SELECT 'null_count', 'staging_orders', 'order_date', count_if(order_date IS NULL)::BIGINT
FROM staging_orders
UNION ALL SELECT 'duplicate_keys', 'staging_customers', 'customer_id', count(*)::BIGINT
FROM (SELECT customer_id FROM staging_customers GROUP BY customer_id HAVING count(*) > 1)
UNION ALL SELECT 'duplicate_keys', 'staging_orders', 'order_id', count(*)::BIGINT
FROM (SELECT order_id FROM staging_orders GROUP BY order_id HAVING count(*) > 1)
UNION ALL SELECT 'orphan_count', 'staging_orders', 'customer_id', count(*)::BIGINT
FROM staging_orders o WHERE o.customer_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM staging_customers c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT 'future_dates', 'staging_orders', 'order_date',
       count_if(order_date > TIMESTAMP '2024-07-01 00:00:00')::BIGINT FROM staging_orders
UNION ALL SELECT 'negative_values', 'staging_payments', 'amount', count_if(amount < 0)::BIGINT
FROM staging_payments
UNION ALL SELECT 'column_count', 'raw_customers', NULL, (SELECT count(*) FROM (DESCRIBE raw_customers))::BIGINT
UNION ALL SELECT 'column_count', 'staging_customers', NULL,
       (SELECT count(*) FROM (DESCRIBE staging_customers))::BIGINT
"""

STAGING_NULL_PROFILE_SQL = """
SELECT table_name, column_name, row_count::BIGINT AS row_count, null_count::BIGINT AS null_count FROM (
UNPIVOT (
  SELECT 'staging_orders' AS table_name, count(*) AS row_count,
         count_if(order_id IS NULL) AS order_id, count_if(customer_id IS NULL) AS customer_id,
         count_if(order_status IS NULL) AS order_status, count_if(order_amount IS NULL) AS order_amount,
         count_if(order_date IS NULL) AS order_date, count_if(etl_load_date IS NULL) AS etl_load_date,
         count_if(etl_batch_id IS NULL) AS etl_batch_id, count_if(last_updated IS NULL) AS last_updated
  FROM staging_orders)
ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE null_count
UNION ALL BY NAME
UNPIVOT (
  SELECT 'staging_customers' AS table_name, count(*) AS row_count,
         count_if(customer_id IS NULL) AS customer_id, count_if(customer_name IS NULL) AS customer_name,
         count_if(email IS NULL) AS email, count_if(country_code IS NULL) AS country_code,
         count_if(signup_date IS NULL) AS signup_date, count_if(etl_load_date IS NULL) AS etl_load_date,
         count_if(etl_batch_id IS NULL) AS etl_batch_id
  FROM staging_customers)
ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE null_count
UNION ALL BY NAME
UNPIVOT (
  SELECT 'staging_payments' AS table_name, count(*) AS row_count,
         count_if(payment_id IS NULL) AS payment_id, count_if(order_id IS NULL) AS order_id,
         count_if(amount IS NULL) AS amount, count_if(currency IS NULL) AS currency,
         count_if(method IS NULL) AS method, count_if(paid_at IS NULL) AS paid_at,
         count_if(etl_load_date IS NULL) AS etl_load_date
  FROM staging_payments)
ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE null_count)
"""
