"""Feed loads that run month after month into the same tables and files."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators import feeds
from ledgerlens.operators.merge import last_per_key
from ledgerlens.plans.ingest_jobs import LANDING_ORDER, PER_KEY_LOADS, PLATFORM, WHOLE_FEED_LOADS, Workspace
from ledgerlens.session import path_exists, store_once
from ledgerlens.sinks import files, tables
from ledgerlens.sources.tables import read_table

EVERY_ENTRY = 2 ** 31 - 1
RUN_LOG = "run_month date, feed string, loaded bigint, table_rows bigint"


def feed_rows(responses: DataFrame, feed: str, catalog_limit: int) -> tuple[DataFrame, str, list[str], list[str], list[str]]:
    """A feed's extracted rows, and its table's schema, keys, order and columns."""
    if feed in PER_KEY_LOADS:
        extract, schema, columns = PER_KEY_LOADS[feed]
        return extract(responses, PLATFORM), schema, ["game_id"], LANDING_ORDER, columns
    extract, schema, keys, order_by, columns = WHOLE_FEED_LOADS[feed]
    rows = feeds.extract_catalog(responses, catalog_limit) if feed == "catalog" else extract(responses, PLATFORM)
    return rows, schema, keys, order_by, columns


def load_months(ws: Workspace, responses: DataFrame, feed: str, catalog_limit: int = EVERY_ENTRY) -> None:
    """Load every month of one feed that the workspace has not finished yet, in order.

    All months are extracted in one pass. Then each month's rows, the last one
    per key, are upserted into the feed's table, and the month's part of the CSV
    and JSON output is replaced. A month that was stopped half way is loaded
    again from its start, which gives the same table and files; the log, written
    last, says which months are done.
    """
    spark, log, table = ws.spark, ws.path(f"runs/{feed}"), ws.table(feed)
    month = F.trunc("landed_at", "month")
    own = responses.where(F.col("feed") == feed)
    done = ({r[0] for r in spark.read.schema(RUN_LOG).parquet(log).select("run_month").collect()}
            if path_exists(spark, log) else set())
    months = sorted({r[0] for r in own.select(month).distinct().collect()} - done)  # the calendar bounds them
    if not months:
        return
    own = own.where(F.col("landed_at") >= F.lit(months[0]))
    skipped = feeds.rejects(own, catalog_limit, keep=["landed_at"]).withColumn("run_month", month)
    (skipped.where(F.col("run_month").isin(months)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_month").parquet(ws.path(f"rejects/{feed}")))
    rows, schema, keys, order_by, columns = feed_rows(own, feed, catalog_limit)
    latest = last_per_key(rows.withColumn("run_month", month), ["run_month", *keys], order_by)
    # Sorted by month, so that each run skips the files of the others.
    staged = store_once(latest.repartitionByRange("run_month").sortWithinPartitions("run_month"), f"{feed}_months")
    sizes = {r["run_month"]: r["count"] for r in staged.groupBy("run_month").count().collect()}
    tables.ensure_table(spark, table, schema, keys, ws.path(f"tables/{feed}"))
    for at in months:
        if sizes.get(at):
            batch = staged.where(F.col("run_month") == at)
            tables.upsert(spark, table, batch, order_by, materialized=True)
            for kind in ("csv", "json"):
                files.replace_part(batch.select(*columns, "run_month"), ws.path(f"{kind}/{feed}"), "run_month", kind)
        entry = spark.table(table).agg(F.count("*").alias("table_rows")).select(
            F.lit(at).alias("run_month"), F.lit(feed).alias("feed"),
            F.lit(sizes.get(at, 0)).cast("bigint").alias("loaded"), "table_rows")
        entry.write.mode("append").parquet(log)


def run_log(ws: Workspace, feed: str) -> DataFrame:
    """The feed's runs with the rows its CSV output held after each, counted from the files."""
    log = ws.spark.read.schema(RUN_LOG).parquet(ws.path(f"runs/{feed}"))
    path = ws.path(f"csv/{feed}")
    so_far = Window.partitionBy("feed").orderBy("run_month")
    if not path_exists(ws.spark, path):
        return log.withColumn("file_rows", F.lit(0).cast("bigint"))
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ws.spark.table(ws.table(feed)).schema)
    written = files.read_parts(ws.spark, path, f"{columns}, run_month date", "csv").groupBy("run_month").agg(
        F.count("*").alias("_n"))
    return log.join(written, "run_month", "left").select(
        *log.columns, F.coalesce(F.sum("_n").over(so_far), F.lit(0)).cast("bigint").alias("file_rows"))


def feed_load_runs(spark: SparkSession, data_dir: str, workspace: Workspace | None = None,
                   parallel_feeds: int = 5) -> DataFrame:
    """Load all five feeds month by month and return the log of all runs.

    With a lasting ``workspace``, a later call loads only what landed in new
    months. Feeds have tables and files of their own and load at the same time.
    """
    ws = workspace or Workspace(spark, "feed_runs")
    responses = read_table(spark, data_dir, "api_responses")
    names = [*WHOLE_FEED_LOADS, *PER_KEY_LOADS]
    with ThreadPoolExecutor(max_workers=parallel_feeds) as pool:
        list(pool.map(lambda feed: load_months(ws, responses, feed), names))
    logs = [run_log(ws, feed) for feed in names if path_exists(spark, ws.path(f"runs/{feed}"))]
    if not logs:
        return spark.createDataFrame([], f"{RUN_LOG}, file_rows bigint")
    return reduce(DataFrame.unionByName, logs)
