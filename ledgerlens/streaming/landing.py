"""Streaming versions of the feed loads and the staging audit.

Each job reads a landing folder as a file stream in landing order (oldest
file first), keeps its progress in a checkpoint folder and writes through
``foreachBatch`` with writes that are idempotent per micro-batch:

* keyed upserts (current state, snapshot history): re-applying a batch
  replaces rows with themselves;
* per-batch partial counts written to the batch's own partition with a
  dynamic partition overwrite;
* de-duplicated appends that first anti-join the rows already stored.

So a batch that is re-run after a failure, or a restart from the
checkpoint, neither loses rows nor applies them twice. Every job runs until
the available input is processed (``availableNow``) and returns its result
table; call it again with the same workspace to resume.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import feeds
from ledgerlens.session import is_folder, path_exists
from ledgerlens.sinks import tables

PLAYER_COUNTS_SCHEMA = ("game_id bigint, title string, platform string, current_players bigint, "
                        "timestamp timestamp_ntz")
# Streamed tables keep the landing order so that files picked up out of order
# or replayed still leave the newest landed row per key.
ORDER_COLUMNS = ", landed_at timestamp_ntz, response_id bigint"
LANDING_ORDER = ["landed_at", "response_id"]


def read_stream(spark: SparkSession, folder: str, table: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the Parquet files of ``folder``, oldest first.

    With ``table``, only that table is read: a single file, or a folder of
    part files as Spark writes it.

    All files that wait when a run starts are one micro-batch, since each
    micro-batch merges with the rows stored so far: one per file would read and
    write the stored rows as often as there are files. ``max_files_per_trigger``
    cuts the input into smaller micro-batches."""
    if table is not None and is_folder(spark, path := f"{folder}/{table}.parquet"):
        folder, table = path, None
    if table is not None:
        pattern = f"{table}.parquet"
        schema = spark.read.parquet(os.path.join(folder, pattern)).schema
    else:
        pattern = "*.parquet"
        schema = spark.read.parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams that start inside the block keep their state in RocksDB instead of the executors' memory.
    One that resumes keeps the kind of store it began with."""
    conf = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(conf)
    spark.conf.set(conf, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(conf, previous)


def _player_count_responses(stream: DataFrame) -> DataFrame:
    """The landed player-count responses and the columns their loads read.

    They are chosen on the stream, where Spark still leaves out the rest while
    it reads the files. Inside a micro-batch it reads every feed's bodies first."""
    return stream.where(F.col("feed") == "player_counts").select(
        "response_id", "feed", "appid", "title", "status", "body", "fetched_at", "landed_at")


def current_player_counts(spark: SparkSession, stream: DataFrame, table: str, root: str,
                          platform: str = "steam") -> None:
    """Keep one current player-count row per game in keyed ``table``: each
    micro-batch is validated, extracted and upserted (the row landed last
    wins); rejects are appended with their reason."""
    tables.ensure_table(spark, table, PLAYER_COUNTS_SCHEMA + ORDER_COLUMNS, ["game_id"],
                        os.path.join(root, "table"))
    rejects_path = os.path.join(root, "rejects")

    def apply(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        (feeds.rejects(batch).withColumn("batch_id", F.lit(epoch)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(rejects_path))
        tables.upsert(spark, table, feeds.extract_player_counts(batch, platform), LANDING_ORDER, newest_wins=True)
        batch.unpersist()

    _run(_player_count_responses(stream).writeStream.foreachBatch(apply), os.path.join(root, "checkpoint"))


def player_counts_history(spark: SparkSession, stream: DataFrame, table: str, root: str) -> None:
    """Append player-count observations to a snapshot history keyed by
    (game, observation time) and partitioned by observation date."""
    tables.ensure_table(spark, table, "game_id bigint, title string, current_players bigint, "
                        "timestamp timestamp_ntz" + ORDER_COLUMNS + ", obs_date date",
                        ["game_id", "timestamp"],
                        os.path.join(root, "table"), partition_by="obs_date")

    def apply(batch: DataFrame, epoch: int) -> None:
        rows = tables.add_observation_date(feeds.extract_player_counts(batch).drop("platform"))
        tables.upsert(spark, table, rows, LANDING_ORDER, newest_wins=True)

    _run(_player_count_responses(stream).writeStream.foreachBatch(apply), os.path.join(root, "checkpoint"))


def hourly_feed_counts(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Responses and accepted responses per feed and fetch hour.

    Each micro-batch writes one narrow row per response to its own partition.
    Replays are removed when the rows are counted, so neither landing order
    nor lateness loses a response.
    """
    seen = os.path.join(root, "responses")

    def apply(batch: DataFrame, epoch: int) -> None:
        rows = feeds.validate(batch).select(
            "response_id", "feed", F.date_trunc("hour", "fetched_at").cast("timestamp_ntz").alias("window_start"),
            "accepted", F.lit(epoch).alias("batch_id"))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(seen))

    _run(stream.writeStream.foreachBatch(apply), os.path.join(root, "checkpoint"))
    if not path_exists(spark, seen):
        return spark.createDataFrame([], "feed string, window_start timestamp_ntz, "
                                         "window_end timestamp_ntz, responses bigint, accepted bigint")
    return (spark.read.parquet(seen).drop("batch_id").distinct().groupBy("feed", "window_start")
            .agg(F.count(F.lit(1)).alias("responses"), F.count_if("accepted").alias("accepted"))
            .select("feed", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "responses", "accepted")
            .orderBy("feed", "window_start"))


def load_date_audit(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Audit counts per load date kept up to date as orders arrive: a
    streaming aggregation (state: one row per load date) whose complete
    result replaces the audit table after every micro-batch."""
    out = os.path.join(root, "audit")
    audit = stream.groupBy("etl_load_date").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_ids"),
        F.count_if(F.col("order_date").isNull()).alias("null_order_dates"),
        F.count_if(F.col("order_amount") < 0).alias("negative_amounts"))

    def apply(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    _run(audit.writeStream.outputMode("complete").foreachBatch(apply), os.path.join(root, "checkpoint"))
    return spark.read.parquet(out)


def version_alerts(spark: SparkSession, stream: DataFrame, table: str, root: str, key: str = "order_id",
                   status: str = "order_status") -> None:
    """Add one row to ``table`` for each key as soon as a row arrives that differs from the key's first one.

    A streaming aggregation keeps three rows of a key, as status and one hash per
    column: the one that arrived first, and those with the least and the greatest
    hashes. Until a key has an alert, all its rows are equal, so the first
    differing row is one of the latter two. Rows arrive when their file was written;
    ``stream`` must come from ``read_stream``. Keys are kept for good, on disk since
    there is one per order, so versions may arrive any time apart; exact repeats
    raise nothing. An alert that is already stored is never replaced, so a batch
    that runs again adds none.
    """
    columns = stream.columns
    tables.ensure_table(spark, table, f"{key} bigint, first_status string, second_status string, "
                        "changed_columns array<string>", [key], os.path.join(root, "alerts"))
    # NULL has no hash of its own: whether a value is there is part of each.
    version = F.struct(F.array(*[F.xxhash64(F.col(c).isNull(), c) for c in columns]).alias("hashes"), F.col(status).alias("status"))
    seen = stream.select(key, version.alias("v"), F.col("_metadata.file_modification_time").alias("at")).groupBy(key).agg(
        F.min(F.struct("at", "v")).alias("first"), F.min("v").alias("low"), F.max("v").alias("high"))
    first = F.col("first.v")
    other = F.when(F.col("low.hashes") != first["hashes"], F.col("low")).otherwise(F.col("high"))
    changed = F.array_compact(F.array(*[F.when(first["hashes"][i] != other["hashes"][i], c) for i, c in enumerate(columns)]))
    alerts = seen.where("low.hashes != high.hashes").select(
        key, first["status"].alias("first_status"), other["status"].alias("second_status"), changed.alias("changed_columns"))

    def apply(batch: DataFrame, epoch: int) -> None:
        tables.upsert(spark, table, batch.join(spark.table(table).select(key), key, "left_anti"), [key])

    with _state_on_disk(spark):
        _run(alerts.writeStream.outputMode("update").foreachBatch(apply), os.path.join(root, "checkpoint"))


def distinct_rows(spark: SparkSession, stream: DataFrame, root: str,
                  partition_of: str = "etl_load_date") -> DataFrame:
    """Append each arriving row unless an identical row (all columns equal,
    NULL equal to NULL) is already stored.

    Stored rows are partitioned by the month of ``partition_of``; identical
    rows share it, so each micro-batch is compared only with the stored
    partitions it touches. The comparison is an anti join, which also makes
    a re-run batch append nothing.
    """
    out = os.path.join(root, "rows")
    columns = stream.columns
    part = "_month"

    def apply(batch: DataFrame, epoch: int) -> None:
        fresh = batch.dropDuplicates().withColumn(part, F.trunc(partition_of, "month"))
        if path_exists(spark, out):
            stored = spark.read.parquet(out)
            # Months are few; as literals they prune the store's folders.
            months = [r[0] for r in batch.select(F.trunc(partition_of, "month")).distinct().collect()]
            stored = stored.where(F.col(part).isin([m for m in months if m]) | (
                F.col(part).isNull() if None in months else F.lit(False)))
            same = reduce(lambda a, b: a & b, [fresh[c].eqNullSafe(stored[c]) for c in columns])
            fresh = fresh.join(stored, same, "left_anti")
        fresh.hint("rebalance", part).write.mode("append").partitionBy(part).parquet(out)

    _run(stream.writeStream.foreachBatch(apply), os.path.join(root, "checkpoint"))
    if not path_exists(spark, out):
        return spark.createDataFrame([], stream.schema)
    return spark.read.parquet(out).select(*columns)
