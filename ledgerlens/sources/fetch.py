"""Fetching one HTTP response per key and landing it.

``fetch_responses`` turns a key list into requests that run on the
executors: the URL is built with ``format_string`` (JVM side), the keys are
dealt to ``partitions`` tasks in list order and each task calls the transport
for its keys in turn. A failed key is recorded with its status or error and
does not stop the others.

The request rate is held by one schedule for the whole job. Time is cut into
slots of ``min_interval`` seconds, and task ``k`` of ``n`` may only send in
slots ``k``, ``k + n``, ``k + 2n`` and so on. So a key's place in the list
sets its slot, two tasks never share one, and a task that starts late or runs
again takes later slots of its own instead of catching up. The clocks of the
executors must agree to well within ``min_interval``.

Requests are side effects inside a lazy plan; a retried task or a second
action would repeat them. ``land_responses`` therefore writes the fetched
rows once to a landing folder and returns them as read back, and everything
downstream (validation, extraction, loads) reads the landed rows. The rows
have the landing table's shape (``response_id, feed, appid, title, url,
status, body, error, fetched_at, landed_at``).

The transport is a function ``(url, timeout) -> (status, body, error)``
that is shipped to the executors; ``http_get`` is the default. Values from
``passed`` columns of the key list follow as further arguments, which is how
``recorded`` replays answers that landed before.
"""

from __future__ import annotations

import datetime as dt
import math
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from ledgerlens.session import store_once

Transport = Callable[..., tuple]

FETCHED_SCHEMA = StructType([
    StructField("pos", LongType()),
    StructField("appid", LongType()),
    StructField("title", StringType()),
    StructField("url", StringType()),
    StructField("status", IntegerType()),
    StructField("body", StringType()),
    StructField("error", StringType()),
    StructField("fetched_at", TimestampNTZType()),
])


def http_get(url: str, timeout: float) -> tuple:
    """GET ``url``: ``(status, body, error)``. An HTTP error status keeps its
    body; a transport failure gives status NULL and the error text."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as exc:
        body = exc.read().decode("utf-8", errors="replace") if exc.fp is not None else None
        return exc.code, body, str(exc)
    except (urllib.error.URLError, OSError, ValueError) as exc:
        return None, None, str(exc)


def recorded(url: str, timeout: float, answer: dict | None) -> tuple:
    """Replay an answer from ``with_recorded_answers`` instead of sending a request."""
    if answer is None:
        return None, None, "not recorded"
    return answer["status"], answer["body"], answer["error"]


def request_urls(keys: DataFrame, url_template: str, key_col: str = "appid") -> DataFrame:
    """Add each key's ``url``; ``url_template`` takes the key as ``%s`` (``format_string`` syntax)."""
    return keys.withColumn("url", F.format_string(url_template, F.col(key_col)))


def with_recorded_answers(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``answer`` to requests with a ``url``: status, body and error of the
    response to exactly that URL which landed last, or NULL.

    The last response per URL is found from narrow rows, and only its body
    meets the requests. A URL requested very often, or answered very often,
    is one row in either join.
    """
    wanted = requests.select("url").distinct()
    last = store_once(
        responses.select("url", "landed_at", "response_id").join(wanted, "url", "left_semi")
        .groupBy("url").agg(F.max(F.struct("landed_at", "response_id")).alias("last"))
        .select("url", F.col("last.response_id").alias("response_id")), "last_answers")
    answers = (responses.select("url", "response_id", F.struct(
        F.col("status").cast("int").alias("status"), "body", "error").alias("answer"))
        .join(last, ["url", "response_id"]).drop("response_id").distinct())
    return requests.join(answers, "url", "left")


def _fetcher(transport: Transport, passed: Sequence[str], start: float, interval: float, tasks: int,
             timeout: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slot = TaskContext.get().partitionId()
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                if interval:
                    late = time.time() - (start + slot * interval)
                    if late > 0:
                        slot += tasks * math.ceil(late / (tasks * interval))
                    time.sleep(max(0.0, start + slot * interval - time.time()))
                    slot += tasks
                fetched_at = dt.datetime.now(dt.UTC).replace(tzinfo=None)
                try:
                    status, body, error = transport(row["url"], timeout, *[row[c] for c in passed])
                except Exception as exc:  # a failing key is recorded, the rest go on
                    status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                out.append((row["_pos"], row["_key"], row["_title"], row["url"], status, body, error, fetched_at))
            if out:
                yield pd.DataFrame(out, columns=[f.name for f in FETCHED_SCHEMA.fields]).astype(
                    {"pos": "Int64", "appid": "Int64", "status": "Int32"})
    return run


def fetch_responses(keys: DataFrame, feed: str, url_template: str, transport: Transport = http_get,
                    min_interval: float = 0.2, partitions: int = 1, timeout: float = 15.0,
                    key_col: str = "appid", title_col: str = "name", pos_col: str = "pos",
                    passed: Sequence[str] = ()) -> DataFrame:
    """One request per key row; ``url_template`` takes the key as ``%s``
    (``format_string`` syntax). Returns the landing shape with ``pos`` and
    without ``landed_at``; pass the result to ``land_responses`` before use.

    ``min_interval`` is the least time between two requests of the whole job,
    and ``partitions`` how many may be under way at the same time.
    ``fetched_at`` is in UTC.
    """
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    if min_interval < 0:
        raise ValueError("min_interval must not be negative")
    requests = request_urls(keys, url_template, key_col).select(
        F.col(pos_col).cast("bigint").alias("_pos"), F.col(key_col).cast("bigint").alias("_key"),
        F.col(title_col).cast("string").alias("_title"), "url", *passed)
    place = F.coalesce(F.pmod(F.col("_pos"), F.lit(partitions)), F.lit(0)).cast("int")
    fetched = (requests.repartitionById(partitions, place).sortWithinPartitions("_pos")
               .mapInPandas(_fetcher(transport, passed, time.time(), min_interval, partitions, timeout),
                            FETCHED_SCHEMA))
    return fetched.select(
        F.xxhash64(F.lit(feed), "pos", "url", "fetched_at").alias("response_id"), "pos",
        F.lit(feed).alias("feed"), "appid", "title", "url", "status", "body", "error", "fetched_at")


def land_responses(spark: SparkSession, fetched: DataFrame, path: str) -> DataFrame:
    """Append fetched rows to the landing folder ``path`` with their landing
    time and return this batch as landed. The requests run during this one
    write; only a task retried after a failure repeats its own keys."""
    batch_id = int(time.time() * 1e6)
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.localtimestamp())
    rows = (fetched.withColumn("landed_at", utc)
            .withColumn("landing_batch", F.lit(batch_id)))
    rows.write.mode("append").partitionBy("landing_batch").parquet(path)
    return (spark.read.schema(rows.schema).parquet(path)
            .where(F.col("landing_batch") == batch_id).drop("landing_batch"))
