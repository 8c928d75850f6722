"""Feed extraction checked against a brute-force Python reading of the
same landed responses, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from ledgerlens.operators import feeds

WS = " \t\n\r\f\v"


def _strict_object(body):
    if body is None:
        return None
    text = body.strip(WS)
    if not text:
        return None

    def no_constants(name):
        raise ValueError(name)

    try:
        value = json.loads(text, parse_constant=no_constants)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _distinct_responses(data_dir):
    rows = pq.read_table(os.path.join(data_dir, "api_responses.parquet")).to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault(r["response_id"], r)
    return list(seen.values())


def brute_catalog(data_dir, limit=500):
    out, rejects = [], []
    for r in _distinct_responses(data_dir):
        if r["feed"] != "catalog" or r["status"] != 200:
            continue
        obj = _strict_object(r["body"])
        if obj is None:
            continue
        for pos, (key, value) in enumerate(obj.items()):
            if pos >= limit:
                break
            if not re.fullmatch(r"[+-]?[0-9]+", key) or not isinstance(value, dict):
                rejects.append((r["response_id"], "catalog", key, "bad_catalog_key"))
                continue
            name = value["name"] if "name" in value else "Unknown"
            out.append((r["response_id"], pos, int(key), name, r["fetched_at"]))
    return out, rejects


def brute_deals(data_dir, platform="steam"):
    out, rejects = [], []
    for r in _distinct_responses(data_dir):
        if r["feed"] != "deals" or r["status"] != 200:
            continue
        obj = _strict_object(r["body"])
        if obj is None or not isinstance(obj.get("items"), list):
            continue
        for i, item in enumerate(obj["items"]):
            if not isinstance(item, dict) or item.get("id") is None:
                rejects.append((r["response_id"], "deals", str(i), "item_without_id"))
                continue
            price = item.get("price")
            final = price.get("final") if isinstance(price, dict) else None
            cents = None if final is None else (decimal.Decimal(final) / 100).quantize(decimal.Decimal("0.01"))
            discount = price.get("discount_percent") if isinstance(price, dict) else None
            out.append((r["response_id"], i, int(item["id"]), item.get("name"), platform, cents,
                        discount, r["fetched_at"]))
    return out, rejects


def _sorted(rows):
    return sorted(rows, key=lambda t: tuple(str(x) for x in t))


def _responses(spark, rows):
    schema = ("response_id bigint, feed string, appid bigint, title string, status int, "
              "body string, fetched_at timestamp_ntz, landed_at timestamp_ntz")
    return spark.createDataFrame(rows, schema)


T0 = dt.datetime(2024, 1, 1, 12, 0, 0, 123456)


def test_absent_and_null_fields(spark):
    rows = [
        (1, "player_counts", 7, "A", 200, '{"response": {"player_count": 42}}', T0, T0),
        (2, "player_counts", 7, "A", 200, '{"response": {}}', T0, T0),
        (3, "player_counts", 7, "A", 200, '{"response": {"player_count": null}}', T0, T0),
        (4, "player_counts", 7, "A", 200, '{"response": null}', T0, T0),
        (5, "player_counts", 7, "A", 200, '{"other": 1}', T0, T0),
        (6, "player_counts", 7, "A", 200, ' \t{"response": {"player_count": 5}}\n', T0, T0),
        (7, "player_counts", None, "A", 200, '{"response": {"player_count": 5}}', T0, T0),
        (8, "player_counts", 7, "A", 200, "[1, 2]", T0, T0),
        (9, "player_counts", 7, "A", 200, "\x0b", T0, T0),
        (10, "player_counts", 7, "A", None, None, T0, T0),
        (11, "player_counts", 7, "A", 503, "<html></html>", T0, T0),
        (12, "player_counts", 7, "A", 200, '{"a": 1,}', T0, T0),
        (1, "player_counts", 7, "A", 200, '{"response": {"player_count": 42}}', T0, T0),
    ]
    df = _responses(spark, rows)
    got = {r.response_id: r.current_players for r in feeds.extract_player_counts(df).collect()}
    assert got == {1: 42, 2: 0, 3: None, 5: 0, 6: 5}
    reasons = {r.response_id: r.reason for r in feeds.validation_split(df).collect()}
    assert reasons[8] == "bad_json" and reasons[9] == "blank_body"
    assert reasons[10] == "no_response" and reasons[11] == "bad_status" and reasons[12] == "bad_json"
    rej = {(r.response_id, r.reason) for r in feeds.rejects(df).collect()}
    assert (4, "null_parent") in rej and (7, "no_key") in rej


def test_reviews_and_release_dates(spark):
    rows = [
        (1, "reviews", 7, "A", 200, '{"query_summary": {"review_score_desc": "Mixed", "total_reviews": 9}}', T0, T0),
        (2, "reviews", 7, "A", 200, '{"success": 1}', T0, T0),
        (3, "reviews", 7, "A", 200, '{"query_summary": {"review_score_desc": null, "total_reviews": null}}', T0, T0),
        (4, "reviews", 7, "A", 200, '{"query_summary": null}', T0, T0),
        (5, "release_dates", 7, "A", 200, '{"7": {"data": {"release_date": {"date": "Mar 5, 2019"}}}}', T0, T0),
        (6, "release_dates", 7, "A", 200, '{"8": {"data": {"release_date": {"date": "x"}}}}', T0, T0),
        (7, "release_dates", 7, "A", 200, '{"7": {"data": {}}}', T0, T0),
        (8, "release_dates", 7, "A", 200, '{"7": {"data": {"release_date": {"date": ""}}}}', T0, T0),
        (9, "release_dates", 7, "A", 200, '{"7": {"data": {"release_date": {}}}}', T0, T0),
        (10, "release_dates", 7, "A", 200, '{"7": {"data": null}}', T0, T0),
    ]
    df = _responses(spark, rows)
    rev = {r.response_id: (r.review_score, r.review_count) for r in feeds.extract_reviews(df).collect()}
    assert rev == {1: ("Mixed", 9), 2: (None, 0), 3: (None, None)}
    rel = {r.response_id: r.release_date for r in feeds.extract_release_dates(df).collect()}
    assert rel == {5: "Mar 5, 2019", 8: "", 9: None}
    rej = {r.response_id for r in feeds.rejects(df).where("reason = 'no_release_data'").collect()}
    assert rej == {6, 7, 10}


def test_catalog_order_and_keys(spark):
    body = '{"9": {"name": "Z"}, "x": {"name": "bad"}, "3": {}, "1": {"name": null}, "2": 5}'
    df = _responses(spark, [(1, "catalog", None, None, 200, body, T0, T0)])
    got = [(r.pos, r.appid, r.name) for r in feeds.extract_catalog(df).orderBy("pos").collect()]
    assert got == [(0, 9, "Z"), (2, 3, "Unknown"), (3, 1, None)]
    limited = feeds.extract_catalog(df, limit=1).collect()
    assert [r.appid for r in limited] == [9]
    bad = sorted(r.item for r in feeds.rejects(df).collect())
    assert bad == ["2", "x"]


def test_take_batch_refuses_negative(spark):
    keys = spark.createDataFrame([(i, i * 10, None) for i in range(30)], "pos long, appid long, name string")
    assert [r.pos for r in feeds.take_batch(keys, 20, 5).collect()] == [0, 1, 2, 3, 4]
    assert feeds.take_batch(keys, 3, 5).count() == 3
    with pytest.raises(ValueError):
        feeds.take_batch(keys, -1, 5)
