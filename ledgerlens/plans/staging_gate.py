"""Gates between the raw export, staging and the reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import strip_whitespace
from ledgerlens.plans.ingest_jobs import Workspace
from ledgerlens.session import store_once
from ledgerlens.sources.tables import read_table

AS_OF = dt.datetime(2024, 7, 1)


def raw_staging_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per customer in the raw export and in staging, and where each customer is found.

    A raw reference is ``C-`` or ``c-`` and digits. Rows of either table
    without a customer id share one row with outcome ``no_id``.
    """
    reference = strip_whitespace(F.col("cust_ref"))
    number = F.when(reference.rlike(r"\A[Cc]-[0-9]+\z"), F.substring(reference, 3, 2 ** 31 - 1).try_cast("bigint"))
    raw = read_table(spark, data_dir, "raw_customers").select(
        number.alias("customer_id"), F.lit(1).alias("raw"), F.lit(0).alias("staging"))
    staging = read_table(spark, data_dir, "staging_customers").select(
        F.col("customer_id").cast("bigint"), F.lit(0).alias("raw"), F.lit(1).alias("staging"))
    counts = raw.unionByName(staging).groupBy("customer_id").agg(
        F.sum("raw").alias("raw_rows"), F.sum("staging").alias("staging_rows"))
    return counts.withColumn("outcome", F.when(F.col("customer_id").isNull(), "no_id")
                             .when(F.col("staging_rows") == 0, "raw_only")
                             .when(F.col("raw_rows") == 0, "staging_only").otherwise("both"))


RAW_STAGING_RECONCILE_SQL = r"""
WITH r AS (SELECT regexp_replace(cust_ref, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS ref FROM raw_customers),
a AS (SELECT CASE WHEN regexp_full_match(ref, '[Cc]-[0-9]+') THEN TRY_CAST(ref[3:] AS BIGINT) END AS customer_id,
             1 AS raw, 0 AS staging FROM r
      UNION ALL SELECT customer_id, 0, 1 FROM staging_customers)
SELECT customer_id, sum(raw)::BIGINT AS raw_rows, sum(staging)::BIGINT AS staging_rows,
       CASE WHEN customer_id IS NULL THEN 'no_id' WHEN sum(staging) = 0 THEN 'raw_only'
            WHEN sum(raw) = 0 THEN 'staging_only' ELSE 'both' END AS outcome
FROM a GROUP BY customer_id
"""


def order_quality_gate(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The distinct staging orders with the checks that each fails.

    Rows that fail none are written to the table ``clean_orders``, the others
    with their failed checks to ``quarantined_orders``.
    """
    orders = store_once(read_table(spark, data_dir, "staging_orders").distinct(), "distinct_orders")
    repeated = store_once(orders.groupBy(F.col("order_id").alias("_order")).count().where("count > 1").select(
        "_order", F.lit(True).alias("_repeated")), "repeated_orders")
    customers = store_once(read_table(spark, data_dir, "staging_customers").select(
        F.col("customer_id").alias("_customer")).where("_customer is not null").distinct(), "known_customers")
    codes = read_table(spark, data_dir, "status_codes").select(
        F.col("status_code").alias("_code")).where("_code is not null").distinct()
    joined = (orders.join(repeated, F.col("order_id").eqNullSafe(F.col("_order")), "left")
              .join(customers, F.col("customer_id") == F.col("_customer"), "left")
              .join(codes, F.col("order_status") == F.col("_code"), "left"))
    checks = {
        "duplicate_key": F.col("_repeated").isNotNull(),
        "null_date": F.col("order_date").isNull(),
        "orphan": F.col("_customer").isNull(),
        "future_date": F.col("order_date") > F.lit(as_of).cast("timestamp_ntz"),
        "unmapped_status": F.col("_code").isNull(),
    }
    failed = F.array_compact(F.array(*[F.when(fails, name) for name, fails in checks.items()]))
    judged = store_once(joined.select(*orders.columns, failed.alias("failed_checks")), "judged_orders")
    ws = Workspace(spark, "order_gate")
    ws.save("clean_orders", judged.where(F.size("failed_checks") == 0).drop("failed_checks"))
    ws.save("quarantined_orders", judged.where(F.size("failed_checks") > 0))
    return judged


ORDER_QUALITY_GATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM staging_orders),
k AS (SELECT order_id FROM d GROUP BY order_id HAVING count(*) > 1)
SELECT d.*, list_filter([
    CASE WHEN EXISTS (SELECT 1 FROM k WHERE k.order_id IS NOT DISTINCT FROM d.order_id) THEN 'duplicate_key' END,
    CASE WHEN order_date IS NULL THEN 'null_date' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM staging_customers c WHERE c.customer_id = d.customer_id) THEN 'orphan' END,
    CASE WHEN order_date > TIMESTAMP '2024-07-01' THEN 'future_date' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM status_codes s WHERE s.status_code = d.order_status) THEN 'unmapped_status' END
  ], lambda x: x IS NOT NULL) AS failed_checks
FROM d
"""
