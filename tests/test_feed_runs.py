"""Monthly feed loads into lasting outputs, requests by key, and bucketed upserts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import feeds
from ledgerlens.plans import feed_runs, ingest_jobs
from ledgerlens.sinks import files, tables
from ledgerlens.sources import fetch
from tests.compare import assert_same, duck

URL = "https://store.example/players?appid=%s"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fetch_by_key_replays_the_last_answers(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    found = ingest_jobs.fetch_by_key(spark, data_dir)
    assert found.where("fetched_at is null").count() == 0
    assert_same(found.drop("fetched_at").collect(), duck(data_dir).execute(ingest_jobs.FETCH_BY_KEY_SQL).fetchall())


def test_four_tasks_share_one_request_schedule(spark, scratch):
    def transport(url, timeout):
        return 200, "{}", None

    keys = spark.range(12).selectExpr("id AS pos", "100 + id AS appid", "'x' AS name")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        before = dt.datetime.now(dt.UTC).replace(tzinfo=None)
        fetched = fetch.fetch_responses(keys, "player_counts", URL, transport, min_interval=0.2, partitions=4)
        rows = fetch.land_responses(spark, fetched, f"{scratch}/landing").collect()
        after = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    times = sorted(r.fetched_at for r in rows)
    assert len(times) == 12
    assert all((b - a).total_seconds() > 0.15 for a, b in zip(times, times[1:]))
    assert all(before <= t <= after for r in rows for t in (r.fetched_at, r.landed_at))


def _parts(ws, feed, kind):
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ws.spark.table(ws.table(feed)).schema)
    return files.read_parts(ws.spark, ws.path(f"{kind}/{feed}"), f"{columns}, run_month date", kind)


def test_monthly_runs_agree_with_the_single_loads(spark, sf0001):
    ws = ingest_jobs.Workspace(spark, "months")
    log = feed_runs.feed_load_runs(spark, sf0001, ws).collect()
    responses = spark.read.parquet(f"{sf0001}/api_responses.parquet")
    months = {tuple(r) for r in responses.select("feed", F.trunc("landed_at", "month")).distinct().collect()}
    assert {(r.feed, r.run_month) for r in log} == months and len(log) == len(months)
    loads = {"deals": ingest_jobs.deals_ingest, "player_counts": ingest_jobs.player_counts_ingest,
             "reviews": ingest_jobs.reviews_ingest, "release_dates": ingest_jobs.release_dates_ingest}
    for feed in ("catalog", *loads):
        runs, total = sorted((r for r in log if r.feed == feed), key=lambda r: r.run_month), 0
        for r in runs:
            total += r.loaded
            assert r.file_rows == total
        assert runs[-1].table_rows == spark.table(ws.table(feed)).count()
        csv = _parts(ws, feed, "csv")
        assert_same(csv.collect(), _parts(ws, feed, "json").collect())
        assert csv.count() == total
        if feed in loads:
            want = loads[feed](spark, sf0001)
            assert_same(spark.table(ws.table(feed)).select(*want.columns).collect(), want.collect())
        lines = spark.read.text(ws.path(f"csv/{feed}/_header/part-*")).collect()
        assert [r.value for r in lines] == [",".join(c for c in csv.columns if c != "run_month")]
    skipped = spark.read.parquet(ws.path("rejects/reviews")).select("response_id", "feed", "item", "reason")
    assert_same(skipped.collect(), feeds.rejects(responses.where("feed = 'reviews'")).collect())


def test_a_load_stopped_between_its_writes_can_run_again(spark, sf0001, monkeypatch):
    whole, broken = ingest_jobs.Workspace(spark, "whole"), ingest_jobs.Workspace(spark, "broken")
    responses = spark.read.parquet(f"{sf0001}/api_responses.parquet")
    feed_runs.load_months(whole, responses, "reviews")
    write, calls = files.replace_part, []

    def stop_at_fourth(df, path, part, kind):
        calls.append(kind)
        if len(calls) == 4:
            raise RuntimeError("stopped before the second month's JSON")
        write(df, path, part, kind)

    monkeypatch.setattr(files, "replace_part", stop_at_fourth)
    with pytest.raises(RuntimeError):
        feed_runs.load_months(broken, responses, "reviews")
    feed_runs.load_months(broken, responses, "reviews")
    assert_same(feed_runs.run_log(broken, "reviews").collect(), feed_runs.run_log(whole, "reviews").collect())
    for kind in ("csv", "json"):
        assert_same(_parts(broken, "reviews", kind).collect(), _parts(whole, "reviews", kind).collect())
    n = len(calls)
    feed_runs.load_months(broken, responses, "reviews")
    assert len(calls) == n


def test_an_upsert_leaves_the_files_of_other_buckets_alone(spark):
    ws = ingest_jobs.Workspace(spark, "buckets")
    table = ws.table("prices")
    tables.ensure_table(spark, table, "id bigint, price int", ["id"], ws.path("prices"), buckets=8)
    tables.upsert(spark, table, spark.range(500).selectExpr("id", "1 AS price"), ["price"])

    def stored():
        rows = spark.table(table).select("key_bucket", F.col("_metadata.file_path")).distinct().collect()
        return {(r[0], r[1]) for r in rows}

    before = stored()
    assert len({b for b, _ in before}) == 8
    tables.upsert(spark, table, spark.createDataFrame([(77, 2)], "id int, price int"), ["price"])
    bucket = spark.table(table).where("id = 77").first()["key_bucket"]
    assert {f for f in before if f[0] != bucket} == {f for f in stored() if f[0] != bucket}
    assert {f for f in before if f[0] == bucket}.isdisjoint(stored())
    rows = spark.table(table).select("id", "price").collect()
    assert sorted(map(tuple, rows)) == [(i, 2 if i == 77 else 1) for i in range(500)]
