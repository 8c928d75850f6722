"""Customer jobs: load the raw export into staging, and group records of the same person."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.customers import same_person_groups, typed_customers
from ledgerlens.plans.ingest_jobs import Workspace
from ledgerlens.session import store_once
from ledgerlens.sinks import tables
from ledgerlens.sources.tables import read_table

CUSTOMERS = ("customer_id bigint, customer_name string, email string, country_code string, signup_date date, "
             "etl_load_date date, etl_batch_id bigint")
LOAD_DATE = dt.date(2024, 7, 1)


def customer_staging_load(spark: SparkSession, data_dir: str, load_date: dt.date = LOAD_DATE, run: int = 1,
                          workspace: Workspace | None = None) -> DataFrame:
    """Load the raw export into the staging table, one row per customer; the last raw record of a customer counts.

    Records without a valid customer reference are written aside with a reason.
    Loading the same export again into a lasting workspace changes nothing.
    """
    ws = workspace or Workspace(spark, "customer_staging")
    typed = typed_customers(read_table(spark, data_dir, "raw_customers"))
    table = ws.table("staging_customers")
    tables.ensure_table(spark, table, CUSTOMERS, ["customer_id"], ws.path("tables/staging_customers"))
    batch = int(f"{load_date:%Y%m%d}{run:02d}")
    rows = typed.where("reason IS NULL").withColumn("etl_load_date", F.lit(load_date)).withColumn(
        "etl_batch_id", F.lit(batch).cast("bigint"))
    tables.upsert(spark, table, rows, ["raw_row_id"])
    rejected = typed.where("reason IS NOT NULL").select("raw_row_id", "reason", F.lit(batch).alias("etl_batch_id"))
    rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("etl_batch_id").parquet(
        ws.path("rejects/staging_customers"))
    return spark.table(table)


def duplicate_customers(spark: SparkSession, data_dir: str, threshold: int = 4) -> DataFrame:
    """Raw customer records that belong to the same person as another one, by group."""
    people = store_once(typed_customers(read_table(spark, data_dir, "raw_customers")), "people")
    return same_person_groups(people, threshold)


# --- Reference statement over a view named like the table ---------------------------

CUSTOMER_STAGING_LOAD_SQL = r"""
WITH t AS (
  SELECT raw_row_id, nullif(trim(cust_ref, E' \t\n\r\f\x0B'), '') AS ref,
         nullif(trim(first_name, E' \t\n\r\f\x0B'), '') AS a, nullif(trim(last_name, E' \t\n\r\f\x0B'), '') AS b,
         lower(nullif(trim(email, E' \t\n\r\f\x0B'), '')) AS email,
         upper(nullif(trim(country, E' \t\n\r\f\x0B'), '')) AS country_code,
         trim(signup_ts, E' \t\n\r\f\x0B') AS s
  FROM raw_customers)
SELECT try_cast(ref[3:] AS BIGINT) AS customer_id,
       CASE WHEN a IS NULL THEN b WHEN b IS NULL THEN a ELSE a || ' ' || b END AS customer_name, email, country_code,
       CASE WHEN regexp_full_match(s, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN try_cast(s[:10] AS DATE)
            WHEN regexp_full_match(s, '\d\d/\d\d/\d{4}') THEN try_strptime(s, '%m/%d/%Y')::DATE
            WHEN regexp_full_match(s, '\d\d\.\d\d\.\d{4}') THEN try_strptime(s, '%d.%m.%Y')::DATE END AS signup_date,
       DATE '2024-07-01' AS etl_load_date, 2024070101::BIGINT AS etl_batch_id
FROM t WHERE regexp_full_match(ref, '[Cc]-[0-9]+') AND try_cast(ref[3:] AS BIGINT) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY try_cast(ref[3:] AS BIGINT) ORDER BY raw_row_id DESC) = 1
"""
