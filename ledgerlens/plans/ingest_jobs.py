"""Feed loads and table maintenance jobs.

A feed load validates landed responses, extracts rows, writes the skipped
records with their reasons, upserts the rows into a keyed table (the
response landed last wins per key) and writes the batch as CSV and JSON
Lines. It returns the table as it stands afterwards. A load given the same
lasting ``Workspace`` each time updates the same tables; without one it works
in a fresh database below the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import feeds
from ledgerlens.plans.feed_jobs import (PLAYER_COUNT_ROWS_SQL, RELEASE_DATE_ROWS_SQL,
                                        REVIEW_ROWS_SQL)
from ledgerlens.operators.merge import last_per_key
from ledgerlens.session import path_exists, run_folder, store_once
from ledgerlens.sinks import files as file_sinks
from ledgerlens.sinks import tables
from ledgerlens.sources import fetch
from ledgerlens.sources.tables import read_table

PLATFORM = "steam"
LANDING_ORDER = ["landed_at", "response_id"]
PLAYERS_URL = "https://stats.gamestore.example/v1/players?appid=%s"
SPLIT_AT = dt.datetime(2024, 4, 1)

PLAYER_COUNTS_SCHEMA = ("game_id bigint, title string, platform string, current_players bigint, "
                        "timestamp timestamp_ntz")
PLAYER_COUNTS_COLUMNS = ["game_id", "title", "platform", "current_players", "timestamp"]


class Workspace:
    """A database and folder for a job.

    With ``root``, a folder on storage that all executors share, the workspace
    lasts: every run that names the folder finds the same database, tables and
    progress. Without it, each workspace is new.
    """

    def __init__(self, spark: SparkSession, label: str, root: str | None = None):
        self.spark = spark
        self.root = (root or run_folder(spark, label)).rstrip("/")
        name = hashlib.sha256(self.root.encode()).hexdigest()[:12]
        self.db = tables.create_database(spark, f"ll_{label}_{name}", os.path.join(self.root, "db"))

    def table(self, name: str) -> str:
        return f"{self.db}.{name}"

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the table ``name``, in place of an earlier one, and return the table."""
        path = self.path(f"tables/{name}-{uuid.uuid4().hex}")
        rows.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(self.table(name))
        return self.spark.table(self.table(name))


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def load_feed(spark: SparkSession, ws: Workspace, name: str, rows: DataFrame, rejects: DataFrame,
              schema: str, keys: list[str], order_by: list[str], mode: str = "overwrite",
              add_columns: dict[str, str] | None = None) -> int:
    """The common load: ensure the table, publish the rows, write rejects.
    Nothing is written when no row is accepted."""
    table = ws.table(name)
    tables.ensure_table(spark, table, schema, keys, ws.path(f"tables/{name}"))
    for column, dtype in (add_columns or {}).items():
        tables.ensure_column(spark, table, column, dtype)
    loaded = tables.publish(spark, rows, table, ws.path(f"csv/{name}"), ws.path(f"json/{name}"),
                            order_by, mode, ws.path(f"stage/{name}"))
    if loaded:
        rejects.write.mode("append").parquet(ws.path(f"rejects/{name}"))
    return loaded


def _feed_rejects(responses: DataFrame, feed: str, catalog_limit: int = feeds.CATALOG_LIMIT) -> DataFrame:
    return feeds.rejects(responses.where(F.col("feed") == feed), catalog_limit)


def catalog_ingest(spark: SparkSession, data_dir: str, limit: int = feeds.CATALOG_LIMIT,
                   workspace: Workspace | None = None, mode: str = "overwrite") -> DataFrame:
    """The current app catalog keyed by app id, published to CSV, JSON
    Lines and a keyed table. ``limit`` is the number of entries taken from
    each response; ``mode`` says whether the files are replaced or extended."""
    ws = workspace or Workspace(spark, "catalog_ingest")
    responses = _responses(spark, data_dir)
    rows = feeds.extract_catalog(responses, limit).select("appid", "name", "timestamp", "landed_at",
                                                          "response_id", "pos")
    load_feed(spark, ws, "catalog", rows, _feed_rejects(responses, "catalog", limit),
              "appid bigint, name string, timestamp timestamp_ntz", ["appid"],
              LANDING_ORDER + ["pos"], mode)
    return spark.table(ws.table("catalog")).select("appid", "name", "timestamp")


def deals_ingest(spark: SparkSession, data_dir: str, platform: str = PLATFORM,
                 workspace: Workspace | None = None, mode: str = "overwrite") -> DataFrame:
    """Current deal state per game, published to CSV, JSON Lines and a keyed
    table; within one body the later item wins."""
    ws = workspace or Workspace(spark, "deals_ingest")
    responses = _responses(spark, data_dir)
    rows = feeds.extract_deals(responses, platform)
    load_feed(spark, ws, "deals", rows, _feed_rejects(responses, "deals"),
              "game_id bigint, title string, platform string, price decimal(18,2), discount bigint, "
              "timestamp timestamp_ntz", ["game_id"], LANDING_ORDER + ["item_index"], mode)
    return spark.table(ws.table("deals")).select("game_id", "title", "platform", "price", "discount",
                                                  "timestamp")


def player_counts_ingest(spark: SparkSession, data_dir: str, platform: str = PLATFORM,
                         workspace: Workspace | None = None, mode: str = "overwrite") -> DataFrame:
    """Current player count per game. The table is created with the original
    four columns and gains ``platform`` when it is missing."""
    ws = workspace or Workspace(spark, "player_counts_ingest")
    responses = _responses(spark, data_dir)
    rows = feeds.extract_player_counts(responses, platform)
    load_feed(spark, ws, "player_counts", rows, _feed_rejects(responses, "player_counts"),
              "game_id bigint, title string, current_players bigint, timestamp timestamp_ntz",
              ["game_id"], LANDING_ORDER, mode, add_columns={"platform": "string"})
    return spark.table(ws.table("player_counts")).select(*PLAYER_COUNTS_COLUMNS)


def reviews_ingest(spark: SparkSession, data_dir: str, platform: str = PLATFORM,
                   workspace: Workspace | None = None, mode: str = "overwrite") -> DataFrame:
    """Current review label and count per game."""
    ws = workspace or Workspace(spark, "reviews_ingest")
    responses = _responses(spark, data_dir)
    rows = feeds.extract_reviews(responses, platform)
    load_feed(spark, ws, "reviews", rows, _feed_rejects(responses, "reviews"),
              "game_id bigint, title string, platform string, review_score string, "
              "review_count bigint, timestamp timestamp_ntz", ["game_id"], LANDING_ORDER, mode)
    return spark.table(ws.table("reviews")).select("game_id", "title", "platform", "review_score",
                                                    "review_count", "timestamp")


def release_dates_ingest(spark: SparkSession, data_dir: str, platform: str = PLATFORM,
                         workspace: Workspace | None = None, mode: str = "overwrite") -> DataFrame:
    """Current release-date text per game."""
    ws = workspace or Workspace(spark, "release_dates_ingest")
    responses = _responses(spark, data_dir)
    rows = feeds.extract_release_dates(responses, platform)
    load_feed(spark, ws, "release_dates", rows, _feed_rejects(responses, "release_dates"),
              "game_id bigint, title string, platform string, release_date string, "
              "timestamp timestamp_ntz", ["game_id"], LANDING_ORDER, mode)
    return spark.table(ws.table("release_dates")).select("game_id", "title", "platform",
                                                          "release_date", "timestamp")


# Per-key feeds: extractor, stored schema and returned columns.
PER_KEY_LOADS = {
    "player_counts": (feeds.extract_player_counts, PLAYER_COUNTS_SCHEMA, PLAYER_COUNTS_COLUMNS),
    "reviews": (feeds.extract_reviews,
                "game_id bigint, title string, platform string, review_score string, "
                "review_count bigint, timestamp timestamp_ntz",
                ["game_id", "title", "platform", "review_score", "review_count", "timestamp"]),
    "release_dates": (feeds.extract_release_dates,
                      "game_id bigint, title string, platform string, release_date string, "
                      "timestamp timestamp_ntz",
                      ["game_id", "title", "platform", "release_date", "timestamp"]),
}


def fetch_and_load(spark: SparkSession, keys: DataFrame, feed: str, url_template: str,
                   landing_path: str, transport=None, limit: int | None = None, batch: int | None = None,
                   min_interval: float = 0.2, partitions: int = 1,
                   platform: str = PLATFORM) -> DataFrame:
    """The whole per-key ingestion: take the key list, or its first keys
    when ``limit`` or ``batch`` is given, request each one on the executors, land the responses under
    ``landing_path``, then validate, extract and load them like any landed
    batch (keyed table, rejects, CSV and JSON Lines).

    ``keys`` holds ``pos, appid, name``. ``transport`` defaults to
    ``sources.fetch.http_get``. Returns the keyed table as it stands after
    the load; the landed rows stay in ``landing_path`` for replays.
    """
    if feed not in PER_KEY_LOADS:
        raise ValueError(f"feed must be one of {sorted(PER_KEY_LOADS)}")
    extract, schema, columns = PER_KEY_LOADS[feed]
    cuts = [n for n in (limit, batch) if n is not None]
    chosen = feeds.take_batch(keys, min(cuts), min(cuts)) if cuts else keys
    fetched = fetch.fetch_responses(chosen, feed, url_template, transport or fetch.http_get,
                                    min_interval, partitions)
    landed = fetch.land_responses(spark, fetched, landing_path)
    ws = Workspace(spark, f"{feed}_fetch")
    load_feed(spark, ws, feed, extract(landed, platform), _feed_rejects(landed, feed), schema,
              ["game_id"], LANDING_ORDER)
    return spark.table(ws.table(feed)).select(*columns)


def fetch_by_key(spark: SparkSession, data_dir: str, min_interval: float = 0.0) -> DataFrame:
    """Request current players for the whole key list and land the answers.

    An app listed twice is requested twice; entries without app id are left
    out. The answers are replayed from the responses landed before, so no
    interval is needed between them.
    """
    keys = read_table(spark, data_dir, "watchlist").where(F.col("appid").isNotNull())
    asked = fetch.with_recorded_answers(fetch.request_urls(keys, PLAYERS_URL), _responses(spark, data_dir))
    fetched = fetch.fetch_responses(asked.drop("url"), "player_counts", PLAYERS_URL, fetch.recorded, min_interval,
                                    partitions=spark.sparkContext.defaultParallelism, passed=["answer"])
    return fetch.land_responses(spark, fetched, run_folder(spark, "landing")).select(
        "pos", "appid", "url", "status", "body", "error", "fetched_at")


# Whole-feed feeds: extractor, stored schema, keys, order and returned columns.
WHOLE_FEED_LOADS = {
    "catalog": (lambda landed, platform: feeds.extract_catalog(landed).select(
                    "appid", "name", "timestamp", "landed_at", "response_id", "pos"),
                "appid bigint, name string, timestamp timestamp_ntz", ["appid"],
                LANDING_ORDER + ["pos"], ["appid", "name", "timestamp"]),
    "deals": (feeds.extract_deals,
              "game_id bigint, title string, platform string, price decimal(18,2), discount bigint, "
              "timestamp timestamp_ntz", ["game_id"], LANDING_ORDER + ["item_index"],
              ["game_id", "title", "platform", "price", "discount", "timestamp"]),
}


def fetch_feed_and_load(spark: SparkSession, feed: str, url: str, landing_path: str,
                        transport=None, platform: str = PLATFORM) -> DataFrame:
    """Whole-feed ingestion (catalog, deals): the one-request case of the
    per-key fetch. The response is landed under ``landing_path`` and then
    loaded like any landed batch; returns the keyed table afterwards."""
    if feed not in WHOLE_FEED_LOADS:
        raise ValueError(f"feed must be one of {sorted(WHOLE_FEED_LOADS)}")
    extract, schema, keys, order_by, columns = WHOLE_FEED_LOADS[feed]
    request = spark.range(1).select(F.lit(1).cast("bigint").alias("pos"),
                                    F.lit(None).cast("bigint").alias("appid"),
                                    F.lit(None).cast("string").alias("name"))
    # The URL is a format template; a literal '%' must not be read as one.
    fetched = fetch.fetch_responses(request, feed, url.replace("%", "%%"),
                                    transport or fetch.http_get, min_interval=0.0)
    landed = fetch.land_responses(spark, fetched, landing_path)
    ws = Workspace(spark, f"{feed}_fetch")
    load_feed(spark, ws, feed, extract(landed, platform), _feed_rejects(landed, feed), schema,
              keys, order_by)
    return spark.table(ws.table(feed)).select(*columns)


def _history_load(spark: SparkSession, ws: Workspace, name: str, rows: DataFrame, schema: str,
                  keys: list[str], order_by: list[str]) -> str:
    table = ws.table(name)
    tables.ensure_table(spark, table, schema + ", obs_date date", keys,
                        ws.path(f"tables/{name}"), partition_by="obs_date")
    tables.upsert(spark, table, tables.add_observation_date(rows), order_by)
    return table


def deals_history_ingest(spark: SparkSession, data_dir: str, platform: str = PLATFORM,
                         workspace: Workspace | None = None) -> DataFrame:
    """Every deals observation, keyed by game, platform and observation time,
    in a history partitioned by observation date. A replay changes nothing."""
    ws = workspace or Workspace(spark, "deals_history")
    rows = feeds.extract_deals(_responses(spark, data_dir), platform)
    table = _history_load(spark, ws, "deals_history", rows,
                          "game_id bigint, title string, platform string, price decimal(18,2), "
                          "discount bigint, timestamp timestamp_ntz",
                          ["game_id", "platform", "timestamp"], LANDING_ORDER + ["item_index"])
    return spark.table(table).select("game_id", "title", "platform", "price", "discount", "timestamp")


def player_counts_history_ingest(spark: SparkSession, data_dir: str,
                                 workspace: Workspace | None = None) -> DataFrame:
    """Every player-count observation keyed by game and observation time,
    partitioned by observation date. A replay changes nothing."""
    ws = workspace or Workspace(spark, "player_counts_history")
    rows = feeds.extract_player_counts(_responses(spark, data_dir)).drop("platform")
    table = _history_load(spark, ws, "player_counts_history", rows,
                          "game_id bigint, title string, current_players bigint, timestamp timestamp_ntz",
                          ["game_id", "timestamp"], LANDING_ORDER)
    return spark.table(table).select("game_id", "title", "current_players", "timestamp")


def keyed_upsert(spark: SparkSession, data_dir: str, platform: str = PLATFORM) -> DataFrame:
    """Insert-or-replace shown on player counts: the table holds the rows
    landed before the split time, then the later rows are upserted."""
    ws = Workspace(spark, "keyed_upsert")
    rows = feeds.extract_player_counts(_responses(spark, data_dir), platform)
    table = ws.table("player_counts")
    tables.ensure_table(spark, table, PLAYER_COUNTS_SCHEMA, ["game_id"], ws.path("tables/player_counts"))
    with tables.staged(rows, ws.path("stage/player_counts")) as found:
        for part in (F.col("landed_at") < F.lit(SPLIT_AT), F.col("landed_at") >= F.lit(SPLIT_AT)):
            tables.upsert(spark, table, found.where(part), LANDING_ORDER, materialized=True)
    return spark.table(table).select(*PLAYER_COUNTS_COLUMNS)


def snapshot_history_upsert(spark: SparkSession, data_dir: str, platform: str = PLATFORM) -> DataFrame:
    """Upsert under the key (game, observation time): stored rows landed
    before the split time, then all rows applied twice."""
    ws = Workspace(spark, "snapshot_history")
    rows = tables.add_observation_date(
        feeds.extract_player_counts(_responses(spark, data_dir), platform))
    table = ws.table("player_counts_history")
    tables.ensure_table(spark, table, PLAYER_COUNTS_SCHEMA + ", obs_date date", ["game_id", "timestamp"],
                        ws.path("tables/player_counts_history"), partition_by="obs_date")
    with tables.staged(rows, ws.path("stage/player_counts_history")) as found:
        for part in (found.where(F.col("landed_at") < F.lit(SPLIT_AT)), found, found):
            tables.upsert(spark, table, part, LANDING_ORDER, materialized=True)
    return spark.table(table).select(*PLAYER_COUNTS_COLUMNS)


def fanout_publish(spark: SparkSession, data_dir: str, platform: str = PLATFORM) -> DataFrame:
    """Three publishes of player counts to CSV, JSON Lines and a keyed table:
    rows landed before the split (overwrite), the rest (append), then an
    empty batch (overwrite), which must leave every output untouched."""
    ws = Workspace(spark, "fanout")
    rows = feeds.extract_player_counts(_responses(spark, data_dir), platform)
    table = ws.table("player_counts")
    tables.ensure_table(spark, table, PLAYER_COUNTS_SCHEMA, ["game_id"], ws.path("tables/player_counts"))
    csv_path, json_path = ws.path("csv"), ws.path("json")
    batches = [(rows.where(F.col("landed_at") < F.lit(SPLIT_AT)), "overwrite"),
               (rows.where(F.col("landed_at") >= F.lit(SPLIT_AT)), "append"),
               (rows.limit(0), "overwrite")]
    reported = sum(tables.publish(spark, b, table, csv_path, json_path, LANDING_ORDER, mode)
                   for b, mode in batches)
    counts = [("csv", file_sinks.read_csv(spark, csv_path, PLAYER_COUNTS_SCHEMA).count()),
              ("json", file_sinks.read_json(spark, json_path, PLAYER_COUNTS_SCHEMA).count()),
              ("table", spark.table(table).count())]
    return spark.createDataFrame([(s, n, reported) for s, n in counts],
                                 "sink string, row_count bigint, rows_reported bigint")


WATCHLIST_SCHEMA = "pos bigint, appid bigint, name string, added_at timestamp_ntz"


def table_create_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the keyed table ``key_list``, fill it from the watchlist, then
    call create again with the same and with another schema: neither touches
    the existing table."""
    ws = Workspace(spark, "create_if_absent")
    table = ws.table("key_list")
    root = ws.path("tables/key_list")
    tables.ensure_table(spark, table, WATCHLIST_SCHEMA, ["pos"], root)
    tables.upsert(spark, table, read_table(spark, data_dir, "watchlist"), ["pos"])
    tables.ensure_table(spark, table, WATCHLIST_SCHEMA, ["pos"], root)
    tables.ensure_table(spark, table, "pos bigint, label string", ["pos"], root)
    return spark.table(table)


def table_add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store current player counts without ``platform``, then add the column
    twice and once more in upper case: only the first call changes the table,
    and stored rows read NULL in the new column."""
    ws = Workspace(spark, "add_column")
    rows = feeds.extract_player_counts(_responses(spark, data_dir)).drop("platform")
    table = ws.table("player_counts")
    tables.ensure_table(spark, table, "game_id bigint, title string, current_players bigint, "
                        "timestamp timestamp_ntz", ["game_id"], ws.path("tables/player_counts"))
    tables.upsert(spark, table, rows, LANDING_ORDER)
    for column in ("platform", "platform", "PLATFORM"):
        tables.ensure_column(spark, table, column, "string")
    return spark.table(table)


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the watchlist as CSV (even positions by overwrite, odd ones by
    append) and read it back with the watchlist schema."""
    ws = Workspace(spark, "csv_round_trip")
    keys = read_table(spark, data_dir, "watchlist")
    path = ws.path("csv")
    file_sinks.write_csv(keys.where(F.col("pos") % 2 == 0), path, "overwrite")
    file_sinks.write_csv(keys.where(F.col("pos") % 2 != 0), path, "append")
    return file_sinks.read_csv(spark, path, WATCHLIST_SCHEMA)


def json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the watchlist as JSON Lines (even positions by overwrite, odd
    ones by append to the same folder) and read it back."""
    ws = Workspace(spark, "json_round_trip")
    keys = read_table(spark, data_dir, "watchlist")
    path = ws.path("json")
    file_sinks.write_json(keys.where(F.col("pos") % 2 == 0), path, "overwrite")
    file_sinks.write_json(keys.where(F.col("pos") % 2 != 0), path, "append")
    return file_sinks.read_json(spark, path, WATCHLIST_SCHEMA)


def key_list_handover(spark: SparkSession, data_dir: str, rows_per_file: int = 128) -> DataFrame:
    """Hand the ordered key list to the next job as indented JSON array files
    (``{appid, name}`` objects in list order) and read it back with
    positions."""
    ws = Workspace(spark, "key_list_handover")
    keys = read_table(spark, data_dir, "watchlist").select("pos", "appid", "name")
    path = ws.path("keys")
    file_sinks.write_json_array(keys, path, "pos", rows_per_file)
    return file_sinks.read_json_array(spark, path, "appid: bigint, name: string")


def watchlist_batched_ingest(spark: SparkSession, data_dir: str, platform: str = PLATFORM,
                             batch: int = 5, batches_per_commit: int | None = None,
                             workspace: Workspace | None = None,
                             stop_after_commits: int | None = None) -> DataFrame:
    """Walk the whole key list in batches of ``batch`` keys (ascending
    ``pos``) and load each batch's player counts into current state.

    Batches are committed in order, ``batches_per_commit`` at a time (a
    quarter of them unless given, so that the number of commits does not grow
    with the list): each commit upserts its rows into the keyed table, the
    last batch of a game winning, and then records the batch numbers in a
    progress table. A rerun with the same workspace resumes at the first batch
    that is not recorded; a batch upserted but not recorded is upserted again,
    which changes nothing. ``stop_after_commits`` stops early.
    """
    from ledgerlens.operators.files import running_count

    if batch <= 0 or (batches_per_commit is not None and batches_per_commit <= 0):
        raise ValueError("batch and batches_per_commit must be positive")
    ws = workspace or Workspace(spark, "watchlist_batches")
    table, progress_path = ws.table("player_counts"), ws.path("progress")
    tables.ensure_table(spark, table, PLAYER_COUNTS_SCHEMA, ["game_id"], ws.path("tables/player_counts"))
    keys = read_table(spark, data_dir, "watchlist").select("pos", "appid")
    numbered = running_count(keys.withColumn("_all", F.lit(0)), "_all", "pos", F.lit(True), "_n")
    batched = store_once(numbered.select("appid", F.floor((F.col("_n") - 1) / batch).alias("batch_no")), "batches")
    last_batch = batched.agg(F.max("batch_no")).first()[0]
    # Batches commit in order, so the recorded ones always form a prefix. The
    # schema is given because a stopped write leaves a folder without rows.
    recorded = (spark.read.schema("batch_no bigint").parquet(progress_path).agg(F.max("batch_no")).first()[0]
                if path_exists(spark, progress_path) else None)
    start = 0 if recorded is None else recorded + 1
    if last_batch is not None and start <= last_batch:
        members = store_once(batched.where(F.col("appid").isNotNull() & (F.col("batch_no") >= start)).distinct(),
                             "batch_members")
        rows = feeds.extract_player_counts(_responses(spark, data_dir), platform)
        per_batch = rows.join(members, rows["game_id"] == members["appid"]).drop("appid")
        # Sorted by batch, so that each commit skips the files of the others.
        changes = store_once(last_per_key(per_batch, ["batch_no", "game_id"], LANDING_ORDER)
                             .repartitionByRange("batch_no").sortWithinPartitions("batch_no"), "batch_changes")
        step, commits = batches_per_commit or -(-(last_batch + 1) // 4), 0
        while start <= last_batch and commits != stop_after_commits:
            end = min(start + step, last_batch + 1)
            tables.upsert(spark, table, changes.where(F.col("batch_no").between(start, end - 1)),
                          ["batch_no"] + LANDING_ORDER, materialized=True)
            spark.range(start, end).select(F.col("id").alias("batch_no")).write.mode("append").parquet(progress_path)
            start, commits = end, commits + 1
    return spark.table(table).select(*PLAYER_COUNTS_COLUMNS)


# --- Reference statements over views named like the tables ---------------------------


def _current_sql(rows_sql: str, key: str, columns: str) -> str:
    return (f"SELECT {columns} FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY landed_at DESC, response_id DESC) AS _rn FROM ({rows_sql})) WHERE _rn = 1")


# Without fetched_at, which is the time of the request.
FETCH_BY_KEY_SQL = """
SELECT w.pos, w.appid, w.url, r.status, r.body,
       CASE WHEN r.response_id IS NULL THEN 'not recorded' ELSE r.error END AS error
FROM (SELECT *, 'https://stats.gamestore.example/v1/players?appid=' || appid AS url FROM watchlist
      WHERE appid IS NOT NULL) AS w
LEFT JOIN (SELECT DISTINCT ON (url) * FROM api_responses ORDER BY url, landed_at DESC, response_id DESC) AS r
USING (url)
"""

PLAYER_COUNTS_INGEST_SQL = _current_sql(PLAYER_COUNT_ROWS_SQL, "game_id",
                                        "game_id, title, platform, current_players, timestamp")
KEYED_UPSERT_SQL = PLAYER_COUNTS_INGEST_SQL
REVIEWS_INGEST_SQL = _current_sql(REVIEW_ROWS_SQL, "game_id",
                                  "game_id, title, platform, review_score, review_count, timestamp")
RELEASE_DATES_INGEST_SQL = _current_sql(RELEASE_DATE_ROWS_SQL, "game_id",
                                        "game_id, title, platform, release_date, timestamp")
SNAPSHOT_HISTORY_UPSERT_SQL = _current_sql(PLAYER_COUNT_ROWS_SQL, "game_id, timestamp",
                                           "game_id, title, platform, current_players, timestamp")
PLAYER_COUNTS_HISTORY_INGEST_SQL = _current_sql(PLAYER_COUNT_ROWS_SQL, "game_id, timestamp",
                                                "game_id, title, current_players, timestamp")
TABLE_ADD_COLUMN_SQL = _current_sql(
    PLAYER_COUNT_ROWS_SQL, "game_id",
    "game_id, title, current_players, timestamp, CAST(NULL AS VARCHAR) AS platform")
WATCHLIST_BATCHED_INGEST_SQL = _current_sql(
    f"SELECT * FROM ({PLAYER_COUNT_ROWS_SQL}) "
    "WHERE game_id IN (SELECT appid FROM watchlist WHERE appid IS NOT NULL)",
    "game_id", "game_id, title, platform, current_players, timestamp")
WATCHLIST_ROWS_SQL = "SELECT pos, appid, name, added_at FROM watchlist"
KEY_LIST_HANDOVER_SQL = """
SELECT (row_number() OVER (ORDER BY pos) - 1)::BIGINT AS position, appid, name FROM watchlist
"""
FANOUT_PUBLISH_SQL = f"""
WITH r AS ({PLAYER_COUNT_ROWS_SQL})
SELECT sink, row_count::BIGINT AS row_count, (SELECT count(*) FROM r)::BIGINT AS rows_reported
FROM (SELECT 'csv' AS sink, count(*) AS row_count FROM r
      UNION ALL SELECT 'json', count(*) FROM r
      UNION ALL SELECT 'table', count(DISTINCT game_id) FROM r)
"""
