"""Landed HTTP responses of the store feeds: validation, payload extraction,
rejects and landing health.

A landed response row carries ``response_id, feed, appid, title, status,
body, fetched_at, landed_at``. Replays land as identical rows with the same
``response_id`` and count once.

Flow
----
``validate`` parses each body once into a VARIANT (map side, no shuffle) and
labels the first failing check. The extractors read fields from the parsed
value and project narrow rows; only those narrow rows are de-duplicated
(replays give identical rows), so the bodies themselves never cross a
shuffle.

Field rules (absent vs JSON null)
---------------------------------
* player counts: ``response.player_count``; 0 when ``response`` or the field
  is absent, NULL when the field is JSON null; ``response: null`` rejects.
* reviews: ``query_summary.review_score_desc`` (NULL when absent or null) and
  ``query_summary.total_reviews`` (0 when absent, NULL when null);
  ``query_summary: null`` rejects.
* release dates: member named by the row's own app id, its ``data``; no row
  when either is absent or null or ``data`` is ``{}``.
* catalog: entries of the top-level object in document order; keys must be
  base-10 integers and values objects.
* deals: one candidate per element of ``items``; an item without ``id`` is
  rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.payload import (count_with_default, is_json_null, member,
                                          parse_object, response_reason, text_or_null)
from ledgerlens.functions.text import strip_whitespace

PER_KEY_FEEDS = ("player_counts", "reviews", "release_dates")
CATALOG_LIMIT = 500
# A catalog key is accepted when it is a base-10 integer.
INTEGER_KEY = r"\A[+-]?[0-9]+\z"


def validate(responses: DataFrame) -> DataFrame:
    """Add ``_v`` (the body as VARIANT when it is a JSON object), ``reason``
    (first failing check, NULL when accepted) and ``accepted``.

    Of a repeated member name the last value counts, which Spark allows by a
    session setting that is switched on here."""
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = responses.withColumn("_v", parse_object("body"))
    reason = response_reason("status", "body", "_v")
    return parsed.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def once_per_response(df: DataFrame) -> DataFrame:
    """Keep one copy of rows derived from a replayed response.

    Replays are identical rows, so everything derived from them is identical
    too and a plain ``distinct`` removes them. Its string columns are
    grouping keys, which keeps it a hash aggregate with map-side partial
    de-duplication; keeping the first row per ``response_id`` would need a
    sort-based aggregate over the same rows.
    """
    return df.distinct()


def validation_split(responses: DataFrame) -> DataFrame:
    """``response_id, feed, accepted, reason`` for each distinct response.

    Every column is derived from the response itself and replays are
    identical rows, so a plain ``distinct`` (a hash aggregate) removes them.
    """
    return validate(responses).select(
        "response_id", "feed", "accepted", parse_reason(F.col("reason")).alias("reason")).distinct()


def parse_reason(reason: Column) -> Column:
    """The reason as reports give it: a body too long to be parsed is ``bad_json``."""
    return F.when(reason == "too_long", "bad_json").otherwise(reason)


def _accepted(responses: DataFrame, feed: str, needs_key: bool) -> DataFrame:
    ok = validate(responses.where(F.col("feed") == feed)).where("accepted")
    return ok.where(F.col("appid").isNotNull()) if needs_key else ok


def _common(platform: str) -> list[Column]:
    return [F.col("response_id"), F.col("appid").alias("game_id"), F.col("title"),
            F.lit(platform).alias("platform")]


def _player_counts_fields(df: DataFrame) -> DataFrame:
    resp = member(F.col("_v"), "$.response")
    return df.select("*", resp.alias("_parent"),
                     count_with_default(resp, "$.player_count").alias("current_players"))


def extract_player_counts(responses: DataFrame, platform: str = "steam") -> DataFrame:
    """Current player count per accepted player-count response."""
    rows = _player_counts_fields(_accepted(responses, "player_counts", True))
    out = rows.where(~is_json_null(F.col("_parent"))).select(
        *_common(platform), "current_players", F.col("fetched_at").alias("timestamp"),
        "landed_at")
    return once_per_response(out)


def extract_reviews(responses: DataFrame, platform: str = "steam") -> DataFrame:
    """Review label and total review count per accepted review response."""
    df = _accepted(responses, "reviews", True)
    qs = member(F.col("_v"), "$.query_summary")
    out = (df.where(~is_json_null(qs))
           .select(*_common(platform),
                   text_or_null(qs, "$.review_score_desc").alias("review_score"),
                   count_with_default(qs, "$.total_reviews").alias("review_count"),
                   F.col("fetched_at").alias("timestamp"), "landed_at"))
    return once_per_response(out)


def _release_data(v: Column) -> Column:
    path = F.concat(F.lit('$["'), F.col("appid").cast("string"), F.lit('"].data'))
    return F.try_variant_get(v, path, "variant")


def _has_release_data(data: Column) -> Column:
    as_map = F.try_variant_get(data, "$", "map<string,variant>")
    empty = as_map.isNotNull() & (F.size(as_map) == 0)
    return data.isNotNull() & ~is_json_null(data) & ~F.coalesce(empty, F.lit(False))


def extract_release_dates(responses: DataFrame, platform: str = "steam") -> DataFrame:
    """Release-date text for the row's own app id per accepted response."""
    df = _accepted(responses, "release_dates", True).withColumn("_data", _release_data(F.col("_v")))
    out = (df.where(_has_release_data(F.col("_data")))
           .select(*_common(platform),
                   F.try_variant_get("_data", "$.release_date.date", "string").alias("release_date"),
                   F.col("fetched_at").alias("timestamp"), "landed_at"))
    return once_per_response(out)


def _catalog_entries(responses: DataFrame, limit: int) -> DataFrame:
    """All entries below ``limit`` of accepted catalog bodies, with a flag
    telling valid ones apart. Entries keep document order because the body is
    decoded as an ordered map rather than a VARIANT object."""
    df = _accepted(responses, "catalog", False)
    entries = df.select("response_id", "feed", "fetched_at", "landed_at",
                        F.posexplode(F.from_json(strip_whitespace("body"),
                                                 "map<string,variant>")).alias("pos", "key", "value"))
    entries = entries.where(F.col("pos") < limit)
    appid = F.when(F.col("key").rlike(INTEGER_KEY), F.col("key").try_cast("bigint"))
    is_object = F.try_variant_get("value", "$", "map<string,variant>").isNotNull()
    return entries.withColumn("appid", appid).withColumn(
        "_valid", F.col("appid").isNotNull() & is_object)


def extract_catalog(responses: DataFrame, limit: int = CATALOG_LIMIT) -> DataFrame:
    """One row per valid catalog entry: ``response_id, pos, appid, name,
    timestamp`` (plus ``landed_at`` for ordering loads)."""
    if limit < 0:
        raise ValueError("limit must not be negative")
    entries = _catalog_entries(responses, limit).where("_valid")
    name = member(F.col("value"), "$.name")
    name_value = (F.when(name.isNull(), F.lit("Unknown"))
                  .when(is_json_null(name), F.lit(None).cast("string"))
                  .otherwise(F.try_variant_get(name, "$", "string")))
    out = entries.select("response_id", F.col("pos").cast("bigint").alias("pos"), "appid",
                         name_value.alias("name"), F.col("fetched_at").alias("timestamp"),
                         "landed_at")
    return once_per_response(out)


def _deal_items(responses: DataFrame) -> DataFrame:
    df = _accepted(responses, "deals", False)
    items = F.try_variant_get("_v", "$.items", "array<variant>")
    exploded = df.select("response_id", "feed", "fetched_at", "landed_at",
                         F.posexplode(items).alias("item_index", "item"))
    return exploded.withColumn("_has_id", ~_deal_item_is_bad(F.col("item")))


def extract_deals(responses: DataFrame, platform: str = "steam") -> DataFrame:
    """One row per listed deal item that has a whole number as its id."""
    items = _deal_items(responses).where("_has_id")
    price = member(F.col("item"), "$.price")
    final = F.try_variant_get(price, "$.final", "decimal(38,0)")
    out = items.select(
        "response_id", F.col("item_index").cast("bigint").alias("item_index"),
        F.try_variant_get("item", "$.id", "bigint").alias("game_id"),
        F.try_variant_get("item", "$.name", "string").alias("title"),
        F.lit(platform).alias("platform"),
        (final / 100).cast("decimal(18,2)").alias("price"),
        F.try_variant_get(price, "$.discount_percent", "bigint").alias("discount"),
        F.col("fetched_at").alias("timestamp"), "landed_at")
    return once_per_response(out)


def _record_rejects(items: Column, key, bad, reason: str) -> Column:
    """``array<struct<item, reason>>`` of the elements of ``items`` for which
    ``bad(element)`` holds; ``item`` is ``key(element, index)``."""
    marked = F.transform(items, lambda e, i: F.struct(key(e, i).alias("item"),
                                                      bad(e).alias("bad")))
    return F.transform(F.filter(marked, lambda m: m["bad"]),
                       lambda m: F.struct(m["item"].alias("item"), F.lit(reason).alias("reason")))


def _catalog_key_is_bad(entry: Column) -> Column:
    key = entry["key"]
    is_object = F.try_variant_get(entry["value"], "$", "map<string,variant>").isNotNull()
    return ~F.coalesce(key.rlike(INTEGER_KEY) & key.try_cast("bigint").isNotNull() & is_object,
                       F.lit(False))


def _deal_item_is_bad(item: Column) -> Column:
    return F.try_variant_get(item, "$.id", "bigint").isNull()


def rejects(responses: DataFrame, catalog_limit: int = CATALOG_LIMIT, keep: Sequence[str] = ()) -> DataFrame:
    """Every response or record the loads skip: ``response_id, feed, item,
    reason`` and the response's columns named in ``keep``. Whole-response reasons carry ``item = ''``; a bad catalog entry
    carries its key and a deal item without id its array index.

    One pass over the responses: each row yields the array of its rejects
    (its whole-response reason, else its bad catalog entries or deal items,
    found with higher-order functions on the parsed body) and one explode
    turns them into rows. The bodies are read once and never shuffled; only
    the narrow reject rows reach the de-duplication of replays.
    """
    if catalog_limit < 0:
        raise ValueError("catalog_limit must not be negative")
    v = validate(responses)
    feed = F.col("feed")
    per_key = feed.isin(*PER_KEY_FEEDS)
    null_parent = (
        ((feed == "player_counts") & is_json_null(member(F.col("_v"), "$.response")))
        | ((feed == "reviews") & is_json_null(member(F.col("_v"), "$.query_summary"))))
    no_release = (feed == "release_dates") & ~_has_release_data(_release_data(F.col("_v")))
    whole = (F.when(~F.col("accepted"), F.col("reason"))
             .when(per_key & F.col("appid").isNull(), F.lit("no_key"))
             .when(null_parent, F.lit("null_parent"))
             .when(no_release, F.lit("no_release_data")))
    entries = F.slice(F.map_entries(F.from_json(strip_whitespace("body"), "map<string,variant>")),
                      1, catalog_limit)
    bad_entries = _record_rejects(entries, lambda e, i: e["key"], _catalog_key_is_bad,
                                  "bad_catalog_key")
    items = F.try_variant_get("_v", "$.items", "array<variant>")
    bad_items = _record_rejects(items, lambda e, i: i.cast("string"), _deal_item_is_bad,
                                "item_without_id")
    record_type = "array<struct<item:string,reason:string>>"
    found = (F.when(whole.isNotNull(), F.array(F.struct(F.lit("").alias("item"),
                                                         whole.alias("reason"))))
             .when(feed == "catalog", bad_entries.cast(record_type))
             .when(feed == "deals", bad_items.cast(record_type)))
    out = v.select("response_id", "feed", *keep, F.explode(found).alias("r"))
    # Replays are identical rows, so their rejects are identical too; a plain
    # distinct (string grouping keys, no string buffers) stays a hash aggregate.
    return (out.select("response_id", "feed", F.col("r.item").alias("item"),
                       F.col("r.reason").alias("reason"), *keep)
            .distinct())


def landing_health(responses: DataFrame) -> DataFrame:
    """Responses, accepted ones and rejects by reason per feed and fetch date.

    ``bad_json`` counts every body that could not be parsed, too long ones included."""
    v = validate(responses).select(
        "response_id", "feed", F.to_date("fetched_at").alias("fetch_date"), "accepted",
        "reason").distinct()
    counts = [F.count(F.lit(1)).alias("responses"), F.count_if("accepted").alias("accepted")]
    counts += [F.count_if(parse_reason(F.col("reason")) == r).alias(r)
               for r in ("no_response", "bad_status", "blank_body", "bad_json")]
    return v.groupBy("feed", "fetch_date").agg(*counts).orderBy("feed", "fetch_date")


def orphan_responses(responses: DataFrame, keys: DataFrame, key: str = "appid") -> DataFrame:
    """Per per-key feed: distinct responses and those whose app id is NULL or
    missing from the key list. Responses are reduced to one row per
    ``(feed, appid)`` before meeting the key list, so a hot app id costs one
    row in the join."""
    per_app = (once_per_response(responses.where(F.col("feed").isin(*PER_KEY_FEEDS))
                                 .select("response_id", "feed", "appid"))
               .groupBy("feed", "appid").agg(F.count(F.lit(1)).alias("_n")))
    known = keys.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    marked = per_app.join(known, per_app["appid"] == known["_k"], "left")
    return (marked.groupBy("feed")
            .agg(F.sum("_n").cast("bigint").alias("responses"),
                 F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0))
                 .cast("bigint").alias("orphan_count"))
            .orderBy("feed"))


def take_batch(keys: DataFrame, limit: int = 20, batch: int = 5, order_by: str = "pos") -> DataFrame:
    """The first ``min(limit, batch)`` keys of an ordered key list. There is
    no cursor: every call returns the same keys."""
    if limit < 0 or batch < 0:
        raise ValueError("limit and batch must not be negative")
    return keys.orderBy(order_by).limit(min(limit, batch))
