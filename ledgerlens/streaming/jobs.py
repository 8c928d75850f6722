"""Streaming jobs over the landing tables of a data folder.

Each job reads its table as a stream, processes everything available, and
returns the result table. Progress and results live in the folder ``root``: a
later call with the same one goes on where the last stopped. Without it, a run
gets a new folder below the session's checkpoint root.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import run_folder
from ledgerlens.sinks import tables
from ledgerlens.streaming import landing


def _database(spark: SparkSession, root: str, label: str) -> str:
    return tables.create_database(spark, f"ll_{label}_{hashlib.sha256(root.encode()).hexdigest()[:12]}", os.path.join(root, "db"))


def responses_stream_current_state(spark: SparkSession, data_dir: str,
                                   platform: str = "steam", root: str | None = None) -> DataFrame:
    """Current player counts per game, maintained from the landing stream."""
    root = root or run_folder(spark, "stream_current")
    table = f"{_database(spark, root, 'stream_current')}.player_counts"
    stream = landing.read_stream(spark, data_dir, "api_responses")
    landing.current_player_counts(spark, stream, table, root, platform)
    return spark.table(table).select("game_id", "title", "platform", "current_players", "timestamp")


def player_counts_stream_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Player-count snapshot history appended from the landing stream."""
    root = root or run_folder(spark, "stream_history")
    table = f"{_database(spark, root, 'stream_history')}.player_counts_history"
    stream = landing.read_stream(spark, data_dir, "api_responses")
    landing.player_counts_history(spark, stream, table, root)
    return spark.table(table).select("game_id", "title", "current_players", "timestamp")


def feed_window_counts_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Hourly response and acceptance counts per feed from the landing stream."""
    root = root or run_folder(spark, "stream_windows")
    return landing.hourly_feed_counts(spark, landing.read_stream(spark, data_dir, "api_responses"), root)


def staging_orders_stream_audit(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Audit counts per load date kept up to date from the staging stream."""
    root = root or run_folder(spark, "stream_audit")
    return landing.load_date_audit(spark, landing.read_stream(spark, data_dir, "staging_orders"), root)


def order_stream_dedup(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Distinct staging order rows, de-duplicated as they stream in."""
    root = root or run_folder(spark, "stream_dedup")
    return landing.distinct_rows(spark, landing.read_stream(spark, data_dir, "staging_orders"), root)


def duplicate_order_alerts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One alert per order of which a second, differing version arrived in the staging stream."""
    root = root or run_folder(spark, "stream_alerts")
    table = f"{_database(spark, root, 'stream_alerts')}.order_alerts"
    landing.version_alerts(spark, landing.read_stream(spark, data_dir, "staging_orders"), table, root)
    return spark.table(table)


# --- Reference statements over views named like the tables ---------------------------

FEED_WINDOW_COUNTS_STREAM_SQL = r"""
WITH d AS (SELECT DISTINCT ON (response_id) * FROM api_responses),
v AS (SELECT *, regexp_replace(body, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS s FROM d),
j AS (SELECT *, CASE WHEN json_valid(s) AND NOT regexp_matches(body, ',\s*[}\]]') THEN s END AS js FROM v)
SELECT feed, date_trunc('hour', fetched_at) AS window_start,
       date_trunc('hour', fetched_at) + INTERVAL 1 HOUR AS window_end,
       count(*)::BIGINT AS responses,
       count_if(coalesce(status = 200 AND json_type(js) = 'OBJECT', false))::BIGINT AS accepted
FROM j GROUP BY 1, 2, 3 ORDER BY 1, 2
"""

STAGING_ORDERS_STREAM_AUDIT_SQL = """
SELECT etl_load_date, count(*)::BIGINT AS record_count,
       count_if(customer_id IS NULL)::BIGINT AS null_customer_ids,
       count_if(order_date IS NULL)::BIGINT AS null_order_dates,
       count_if(coalesce(order_amount < 0, false))::BIGINT AS negative_amounts
FROM staging_orders GROUP BY 1
"""

ORDER_STREAM_DEDUP_SQL = """
SELECT DISTINCT order_id, customer_id, order_status, order_amount, order_date, etl_load_date,
       etl_batch_id, last_updated FROM staging_orders
"""
