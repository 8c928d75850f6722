"""Reports over the feed histories, the staging gates and lasting workspaces."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from ledgerlens.plans import game_reports, ingest_jobs
from ledgerlens.streaming import jobs
from tests.compare import assert_same


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_peaks_and_price_changes_equal_a_walk_through_each_game(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want, best = [], {}
    for r in sorted(ingest_jobs.player_counts_history_ingest(spark, data_dir).collect(), key=lambda r: r["timestamp"]):
        counts = [c for c in (best.get(r["game_id"]), r["current_players"]) if c is not None]
        best[r["game_id"]] = max(counts, default=None)
        want.append((r["game_id"], r["title"], r["current_players"], best[r["game_id"]], r["timestamp"]))
    assert _rows(game_reports.player_peak_history(spark, data_dir)) == sorted(want, key=str)
    want, last = [], {}
    for r in sorted(ingest_jobs.deals_history_ingest(spark, data_dir).collect(), key=lambda r: r["timestamp"]):
        if r["price"] is None:
            continue
        old = last.get(r["game_id"])
        if old and old["price"] != r["price"]:
            want.append((r["game_id"], r["timestamp"], r["title"], old["timestamp"], old["price"], r["price"]))
        last[r["game_id"]] = r
    assert _rows(game_reports.deal_price_changes(spark, data_dir)) == sorted(want, key=str)


def test_profile_holds_every_game_of_the_loads_once(spark, sf0001):
    loads = {"price": ingest_jobs.deals_ingest, "current_players": ingest_jobs.player_counts_ingest,
             "review_count": ingest_jobs.reviews_ingest, "release_date": ingest_jobs.release_dates_ingest}
    want, latest = defaultdict(dict), {}
    for column, load in loads.items():
        for r in load(spark, sf0001).collect():
            want[r["game_id"]][column] = r[column]
            latest[r["game_id"]] = max(r["timestamp"], latest.get(r["game_id"], r["timestamp"]))
    for r in ingest_jobs.catalog_ingest(spark, sf0001, limit=2 ** 31 - 1).collect():
        want[r["appid"]]["name"] = r["name"]
        latest[r["appid"]] = max(r["timestamp"], latest.get(r["appid"], r["timestamp"]))
    found = game_reports.game_profile(spark, sf0001).collect()
    assert len(found) == len(want)
    for r in found:
        assert {c: r[c] for c in loads} == {c: want[r["game_id"]].get(c) for c in loads}
        assert r["last_updated"] == latest[r["game_id"]]


def test_a_second_load_updates_the_tables_of_the_first(spark, sf0001, data_root, tmp_path):
    odd = os.path.join(data_root, "odd")
    ws = ingest_jobs.Workspace(spark, "lasting", str(tmp_path / "loads"))
    first = _rows(ingest_jobs.player_counts_ingest(spark, sf0001, workspace=ws))
    again = ingest_jobs.Workspace(spark, "lasting", str(tmp_path / "loads"))
    both = _rows(ingest_jobs.player_counts_ingest(spark, odd, workspace=again, mode="append"))
    assert {r[0] for r in both} == {r[0] for r in first} | {
        r[0] for r in _rows(ingest_jobs.player_counts_ingest(spark, odd))}
    # A catalog that lost the table finds its rows again.
    spark.sql(f"DROP TABLE {ws.table('player_counts')}")
    assert len(_rows(ingest_jobs.player_counts_ingest(spark, odd, workspace=again))) == len(both)


def test_a_stream_goes_on_in_its_folder_after_the_catalog_lost_its_tables(spark, sf0001, tmp_path):
    for job in (jobs.responses_stream_current_state, jobs.player_counts_stream_history):
        root = str(tmp_path / job.__name__)
        first = _rows(job(spark, sf0001, root=root))
        assert first and _rows(job(spark, sf0001, root=root)) == first
        for t in spark.sql("SHOW DATABASES LIKE 'll_stream*'").collect():
            for name in [x.name for x in spark.catalog.listTables(t[0])]:
                spark.sql(f"DROP TABLE `{t[0]}`.{name}")
        assert _rows(job(spark, sf0001, root=root)) == first


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_discount_effect_equals_brute_force(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    seen = {}
    for r in ingest_jobs.player_counts_history_ingest(spark, data_dir).where("current_players IS NOT NULL").collect():
        seen.setdefault(r.game_id, []).append((r.timestamp, r.current_players))
    want, week = [], dt.timedelta(days=7)
    for r in game_reports.deal_price_changes(spark, data_dir).where("new_price < old_price").collect():
        own = seen.get(r.game_id, [])
        before = [n for t, n in own if r.changed_at - week <= t < r.changed_at]
        after = [n for t, n in own if r.changed_at <= t < r.changed_at + week]
        means = [sum(x) / len(x) if x else None for x in (before, after)]
        want.append((r.game_id, r.changed_at, r.old_price, r.new_price, *means, len(before), len(after)))
    assert want
    assert_same(game_reports.discount_player_effect(spark, data_dir).collect(), want)
