"""Keyed Parquet tables in the Spark catalog.

A keyed table is an ordinary catalog table ``USING parquet`` whose key
columns are recorded in its table properties. Writes never modify the files
a reader may be using:

* ``upsert`` on a plain table writes the merged table to a new version
  folder and only then repoints the table (``ALTER TABLE ... SET
  LOCATION``); a failed write leaves the old version in place.
* ``upsert`` on a table partitioned by observation date merges only the
  dates the incoming rows touch and replaces just those partitions with a
  dynamic partition overwrite, which commits all touched dates at the end
  of the job.
* A table of current state can be spread over key buckets instead, which are
  partitions by a hash of the key. An upsert then reads and replaces only the
  buckets that hold incoming keys, so a small batch never rewrites a large
  table.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.merge import insert_or_replace, newest_merge, null_key_rows
from ledgerlens.session import path_exists

KEYS_PROPERTY = "ledgerlens.keys"
ROOT_PROPERTY = "ledgerlens.root"
BUCKETS_PROPERTY = "ledgerlens.buckets"
BUCKET = "key_bucket"

_OVERWRITE_MODE = Lock()


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_database(spark: SparkSession, name: str, location: str) -> str:
    """Create database ``name`` stored below ``location`` if it is absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def ensure_table(spark: SparkSession, name: str, schema: str, keys: Sequence[str], root: str,
                 partition_by: str | None = None, buckets: int | None = None) -> bool:
    """Create an empty keyed table unless one named ``name`` exists; an
    existing table, its rows and its schema are left alone. ``root`` is the
    folder holding the table's versions. When the catalog has lost the table
    but its folder holds rows, the table is attached to them again. With
    ``buckets`` the rows are spread over that many partitions by key, in a
    column ``key_bucket`` that upserts fill. Returns True when it was created."""
    if spark.catalog.tableExists(name):
        return False
    if buckets:
        if partition_by:
            raise ValueError("a table has either a partition column or key buckets")
        schema, partition_by = f"{schema}, {BUCKET} int", BUCKET
    location = root if partition_by else _latest_version(spark, root) or os.path.join(root, "v-initial")
    partition = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({schema}) USING parquet {partition} "
        f"LOCATION '{location}' "
        f"TBLPROPERTIES ('{KEYS_PROPERTY}' = '{','.join(keys)}', '{ROOT_PROPERTY}' = '{root}', "
        f"'{BUCKETS_PROPERTY}' = '{buckets or 0}')")
    if partition_by and path_exists(spark, root):
        spark.sql(f"ALTER TABLE {_quote(name)} RECOVER PARTITIONS")
    return True


def _latest_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the version written last below ``root``, among completed ones."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/v-*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = [(f.getModificationTime(), f.getPath().getParent().toString()) for f in fs.globStatus(pattern) or []]
    return max(done)[1] if done else None


def _property(spark: SparkSession, name: str, key: str) -> str | None:
    rows = spark.sql(f"SHOW TBLPROPERTIES {_quote(name)}").collect()
    return {r["key"]: r["value"] for r in rows}.get(key)


def table_keys(spark: SparkSession, name: str) -> list[str]:
    """The key columns recorded with the table."""
    value = _property(spark, name, KEYS_PROPERTY)
    if not value:
        raise ValueError(f"{name} has no recorded key columns")
    return value.split(",")


def ensure_column(spark: SparkSession, name: str, column: str, dtype: str) -> bool:
    """Add a nullable column unless a column of that name exists, compared
    ignoring case. Existing rows read NULL. Returns True when added."""
    existing = {c.name.lower() for c in spark.catalog.listColumns(name)}
    if column.lower() in existing:
        return False
    spark.sql(f"ALTER TABLE {_quote(name)} ADD COLUMNS (`{column}` {dtype})")
    return True


def _partition_column(spark: SparkSession, name: str) -> str | None:
    parts = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    return parts[0] if parts else None


def upsert(spark: SparkSession, name: str, incoming: DataFrame, order_by: Sequence[str],
           newest_wins: bool = False, materialized: bool = False) -> None:
    """Insert-or-replace ``incoming`` into keyed table ``name``: per key the
    last incoming row (by ``order_by``) replaces the whole stored row; other
    stored rows stay. Incoming rows with a NULL key are refused.

    With ``newest_wins`` the table itself holds the ``order_by`` columns and a
    stored row is replaced only by a greater ``order_by`` tuple, so batches
    may arrive in any order and the result is still the newest row per key.

    ``incoming`` is read three times (key check, touched dates, merge), so
    unless ``materialized`` says it is cheap to read again (a written table
    or a persisted micro-batch) it is first written once below the table's
    root and removed again after the merge. An empty batch changes nothing.
    """
    keys = table_keys(spark, name)
    root = _property(spark, name, ROOT_PROPERTY)
    buckets = int(_property(spark, name, BUCKETS_PROPERTY) or 0)
    if buckets:
        types = {f.name: f.dataType for f in spark.table(name).schema}
        key_hash = F.xxhash64(*[F.col(k).cast(types[k]) for k in keys])
        incoming = incoming.withColumn(BUCKET, F.pmod(key_hash, F.lit(buckets)).cast("int"))
    with nullcontext(incoming) if materialized else staged(incoming, root) as rows:
        null_key = null_key_rows(rows, keys).select(F.lit(1).alias("_bad")).limit(1)
        checked = rows.select(F.lit(0).alias("_bad")).limit(1).unionByName(null_key)
        found = {r["_bad"] for r in checked.collect()}
        if 1 in found:
            raise ValueError(f"incoming rows with a NULL key ({', '.join(keys)}) are refused")
        if found:
            _merge_into(spark, name, rows, keys, root, order_by, newest_wins)


def _merge_into(spark: SparkSession, name: str, incoming: DataFrame, keys: list[str], root: str,
                order_by: Sequence[str], newest_wins: bool) -> None:
    part = _partition_column(spark, name)
    stored = spark.table(name)
    columns = stored.columns
    merge = newest_merge if newest_wins else insert_or_replace
    if part is None:
        merged = merge(stored, incoming, keys, order_by).select(*columns)
        version = os.path.join(root, f"v-{uuid.uuid4().hex}")
        merged.write.mode("errorifexists").parquet(version)
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{version}'")
        spark.catalog.refreshTable(name)
        return
    # The calendar bounds the dates, and a setting the buckets; as literals they prune the table's folders.
    dates = [r[0] for r in incoming.select(part).distinct().collect()]
    stored_touched = stored.where(F.col(part).isin(dates))
    merged = merge(stored_touched, incoming, keys, order_by).select(*columns)
    if stored_touched.limit(1).count():
        changed = _changed_partitions(stored_touched, merged, part)
        if not changed:
            return
        merged = merged.where(F.col(part).isin(changed))
    # A dynamic partition overwrite writes every task's output to a job
    # staging folder and swaps in the touched partitions only when the job
    # commits, so the merge may read the partitions it replaces: retried
    # tasks still find the old files and readers never see a half-written
    # date. Rows are rebalanced by date first: AQE merges small dates into
    # one file each and splits a hot date over several tasks.
    conf = "spark.sql.sources.partitionOverwriteMode"
    # Upserts that share a session take turns, since the mode is a session setting.
    with _OVERWRITE_MODE:
        previous = spark.conf.get(conf)
        spark.conf.set(conf, "dynamic")
        try:
            merged.hint("rebalance", part).write.mode("overwrite").insertInto(name)
        finally:
            spark.conf.set(conf, previous)
    spark.catalog.refreshTable(name)


def _changed_partitions(before: DataFrame, after: DataFrame, part: str) -> list:
    """The partitions whose rows differ, by their number and the sum of their hashes. A replay leaves none."""
    signed = [df.select(part, F.lit(sign).alias("_n"), (F.xxhash64(*df.columns).cast("decimal(20,0)") * sign).alias("_h"))
              for df, sign in ((before, -1), (after, 1))]
    sums = signed[0].unionByName(signed[1]).groupBy(part).agg(F.sum("_n").alias("_n"), F.sum("_h").alias("_h"))
    return [r[0] for r in sums.where("_n != 0 OR _h != 0").select(part).collect()]


def publish(spark: SparkSession, batch: DataFrame, table: str, csv_path: str, json_path: str,
            order_by: Sequence[str], mode: str = "append", staging_root: str | None = None) -> int:
    """Send one batch to a keyed table, a CSV folder and a JSON Lines folder
    and return its row count.

    The batch is first written once to a staging folder, so the three sinks
    read the same rows and a lost executor does not recompute the source. An
    empty batch writes nothing anywhere. The idempotent upsert goes first;
    ``mode`` applies to the files only.
    """
    from ledgerlens.sinks.files import write_csv, write_json

    with staged(batch, staging_root or _property(spark, table, ROOT_PROPERTY)) as rows:
        n = rows.count()
        if n == 0:
            return 0
        upsert(spark, table, rows, order_by, materialized=True)
        columns = [c for c in spark.table(table).columns if c in rows.columns]
        write_csv(rows.select(*columns), csv_path, mode)
        write_json(rows.select(*columns), json_path, mode)
        return n


@contextmanager
def staged(batch: DataFrame, root: str) -> Iterator[DataFrame]:
    """``batch`` written once to a new folder beside ``root`` and read from
    there, so every step of the block reads the same rows without computing
    them again. The folder is removed at the end of the block."""
    spark, path = batch.sparkSession, os.path.join(root.rstrip("/") + "-batches", uuid.uuid4().hex)
    try:
        batch.write.mode("errorifexists").parquet(path)
        yield spark.read.schema(batch.schema).parquet(path)
    finally:
        _remove_own(spark, path)


def _remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created in the same call."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def add_observation_date(df: DataFrame, ts: str = "timestamp", name: str = "obs_date") -> DataFrame:
    """Add the partition column of a snapshot history: the calendar date of
    the observation time."""
    return df.withColumn(name, F.to_date(F.col(ts)))
