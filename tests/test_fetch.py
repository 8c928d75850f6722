"""Per-key fetching with a transport replaced by a function of the test.

The responses are made up for the test: a fake store that answers some app
ids with a player count, one with a server error, one with a JSON null and
one by raising, as a broken connection would.
"""

from __future__ import annotations

import json
import time

import pytest
from ledgerlens.operators import feeds
from ledgerlens.sources.fetch import fetch_responses, land_responses

URL = "https://store.example/players?appid=%s"


def _keys(spark, n):
    return spark.createDataFrame([(i + 1, 100 + i, f"Game {i}") for i in range(n)],
                                 "pos bigint, appid bigint, name string")


def _fake_store():
    def transport(url, timeout):
        appid = int(url.rsplit("=", 1)[1])
        if appid == 102:
            return 500, "busy", "HTTP Error 500"
        if appid == 103:
            raise ConnectionError("connection reset")
        if appid == 104:
            return 200, json.dumps({"response": {"player_count": None}}), None
        return 200, json.dumps({"response": {"player_count": appid * 10}}), None
    return transport


def test_every_key_is_fetched_once_and_failures_are_recorded(spark, scratch):
    fetched = fetch_responses(_keys(spark, 6), "player_counts", URL, _fake_store(),
                              min_interval=0.0, partitions=3)
    landed = land_responses(spark, fetched, f"{scratch}/landing")
    rows = {r.appid: r for r in landed.collect()}
    assert sorted(rows) == [100, 101, 102, 103, 104, 105]
    assert rows[100].url == "https://store.example/players?appid=100"
    assert rows[100].status == 200 and rows[100].title == "Game 0"
    assert rows[102].status == 500 and rows[102].body == "busy"
    assert rows[103].status is None and "connection reset" in rows[103].error
    assert all(r.landed_at is not None and r.fetched_at is not None for r in rows.values())
    assert landed.select("response_id").distinct().count() == 6
    counts = {r.game_id: r.current_players for r in feeds.extract_player_counts(landed).collect()}
    assert counts == {100: 1000, 101: 1010, 104: None, 105: 1050}


def test_landing_twice_appends_and_returns_only_the_new_batch(spark, scratch):
    path = f"{scratch}/landing"
    first = land_responses(spark, fetch_responses(_keys(spark, 2), "player_counts", URL,
                                                  _fake_store(), 0.0), path)
    assert first.count() == 2
    second = land_responses(spark, fetch_responses(_keys(spark, 3), "player_counts", URL,
                                                   _fake_store(), 0.0), path)
    assert second.count() == 3
    assert spark.read.parquet(path).count() == 5


def test_requests_are_paced(spark, scratch):
    def transport(url, timeout):
        return 200, "{}", None

    start = time.monotonic()
    landed = land_responses(spark, fetch_responses(_keys(spark, 4), "player_counts", URL, transport,
                                                   min_interval=0.3, partitions=1), f"{scratch}/l")
    times = sorted(r.fetched_at for r in landed.select("fetched_at").collect())
    gaps = [(b - a).total_seconds() for a, b in zip(times, times[1:])]
    assert len(times) == 4 and all(g >= 0.29 for g in gaps), gaps
    assert time.monotonic() - start >= 0.9


def test_bad_arguments_are_refused(spark):
    with pytest.raises(ValueError):
        fetch_responses(_keys(spark, 1), "player_counts", URL, partitions=0)
    with pytest.raises(ValueError):
        fetch_responses(_keys(spark, 1), "player_counts", URL, min_interval=-1)


def test_fetch_and_load_runs_the_whole_ingestion(spark, scratch):
    from ledgerlens.plans import ingest_jobs

    keys = _keys(spark, 8)
    table = ingest_jobs.fetch_and_load(spark, keys, "player_counts", URL, f"{scratch}/landing",
                                       _fake_store(), limit=20, batch=5, min_interval=0.0,
                                       partitions=2)
    got = sorted(tuple(r)[:4] for r in table.collect())
    # Keys 1..5 are chosen; 102 failed with 500 and 103 raised, so they are rejected.
    assert got == [(100, "Game 0", "steam", 1000), (101, "Game 1", "steam", 1010),
                   (104, "Game 4", "steam", None)]
    assert spark.read.parquet(f"{scratch}/landing").count() == 5
    with pytest.raises(ValueError):
        ingest_jobs.fetch_and_load(spark, keys, "deals", URL, f"{scratch}/other", _fake_store())


def test_whole_feed_fetch_loads_catalog_and_deals(spark, scratch):
    from ledgerlens.plans import ingest_jobs

    # Made-up feed pages: one bad catalog key, one deal item without an id.
    pages = {
        "catalog": {"20": {"name": "Alpha"}, "x1": {"name": "Bad"}, "21": {}},
        "deals": {"items": [{"id": 5, "name": "Five", "price": {"final": 1999, "discount_percent": 20}},
                            {"name": "No id"}]},
    }
    def transport(url, timeout):
        return 200, json.dumps(pages[url.rsplit("/", 1)[1].split("?")[0]]), None

    catalog = ingest_jobs.fetch_feed_and_load(spark, "catalog", "https://store.example/catalog?q=a%20b",
                                              f"{scratch}/catalog", transport)
    assert sorted(tuple(r)[:2] for r in catalog.collect()) == [(20, "Alpha"), (21, "Unknown")]
    assert spark.read.parquet(f"{scratch}/catalog").first().url == \
        "https://store.example/catalog?q=a%20b"
    deals = ingest_jobs.fetch_feed_and_load(spark, "deals", "https://store.example/deals",
                                            f"{scratch}/deals", transport)
    rows = [tuple(r)[:5] for r in deals.collect()]
    assert len(rows) == 1 and rows[0][:3] == (5, "Five", "steam")
    assert str(rows[0][3]) == "19.99" and rows[0][4] == 20
    with pytest.raises(ValueError):
        ingest_jobs.fetch_feed_and_load(spark, "reviews", "https://store.example/x", f"{scratch}/x")
