"""Feed loads (current state and snapshot history) checked against a
brute-force Python merge of the same landed responses: per key, the row
landed last wins, ties broken by response id and position in the body."""

from __future__ import annotations

import os

import pytest

from ledgerlens.plans import ingest_jobs
from tests.test_feeds import _distinct_responses, _sorted, brute_catalog, brute_deals


def _last_per_key(rows, key, order):
    best = {}
    for r in rows:
        k = key(r)
        if k not in best or order(r) > order(best[k]):
            best[k] = r
    return list(best.values())


def _landed(data_dir):
    return {r["response_id"]: r["landed_at"] for r in _distinct_responses(data_dir)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_load_keeps_the_last_landed_name(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    landed = _landed(data_dir)
    rows, _ = brute_catalog(data_dir)
    latest = _last_per_key(rows, key=lambda r: r[2], order=lambda r: (landed[r[0]], r[0], r[1]))
    expected = [(r[2], r[3], r[4]) for r in latest]
    got = [tuple(r) for r in ingest_jobs.catalog_ingest(spark, data_dir).collect()]
    assert _sorted(got) == _sorted(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_deals_load_keeps_the_last_item_per_game(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    landed = _landed(data_dir)
    rows, _ = brute_deals(data_dir)
    latest = _last_per_key(rows, key=lambda r: r[2], order=lambda r: (landed[r[0]], r[0], r[1]))
    expected = [tuple(r[2:]) for r in latest]
    got = [tuple(r) for r in ingest_jobs.deals_ingest(spark, data_dir).collect()]
    assert _sorted(got) == _sorted(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_deals_history_keeps_every_observation_once(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    landed = _landed(data_dir)
    rows, _ = brute_deals(data_dir)
    latest = _last_per_key(rows, key=lambda r: (r[2], r[4], r[7]),
                           order=lambda r: (landed[r[0]], r[0], r[1]))
    expected = [tuple(r[2:]) for r in latest]
    got = [tuple(r) for r in ingest_jobs.deals_history_ingest(spark, data_dir).collect()]
    assert _sorted(got) == _sorted(expected)
