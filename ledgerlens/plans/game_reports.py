"""Reports over what the feed loads keep: price changes, peaks and profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators import feeds
from ledgerlens.operators.merge import last_per_key
from ledgerlens.plans.ingest_jobs import (LANDING_ORDER, PER_KEY_LOADS, PLATFORM, WHOLE_FEED_LOADS, Workspace,
                                          deals_history_ingest, player_counts_history_ingest)
from ledgerlens.session import store_once
from ledgerlens.sinks import tables
from ledgerlens.sources.tables import read_table

EVERY_ENTRY = 2 ** 31 - 1


def running_max(history: DataFrame, value: Column, through: int, name: str) -> DataFrame:
    """Add the largest ``value`` among a game's rows up to the row at offset
    ``through`` (0: this row, -1: the one before), in order of ``timestamp``.

    Rows are ordered within a game's day only. What earlier days reached comes
    from one row per game and day, so a game with very many rows is spread
    over as many tasks as it has days.
    """
    dated = tables.add_observation_date(history).withColumn("_value", value)
    keys = ["game_id", "obs_date"]
    day = Window.partitionBy(*keys).orderBy("timestamp").rowsBetween(Window.unboundedPreceding, through)
    past = Window.partitionBy("game_id").orderBy("obs_date").rowsBetween(Window.unboundedPreceding, -1)
    before = dated.groupBy(*keys).agg(F.max("_value").alias("_day")).select(
        *keys, F.max("_day").over(past).alias("_before"))
    joined = dated.withColumn("_within", F.max("_value").over(day)).join(before, keys)
    return joined.select(*history.columns, F.greatest("_within", "_before").alias(name))


def deal_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each price of a game that differs from the one observed just before it.
    Observations without a price are passed over."""
    priced = deals_history_ingest(spark, data_dir).where("price is not null")
    # The latest earlier observation is the largest pair that starts with the time.
    seen = running_max(priced, F.struct("timestamp", "price"), -1, "last")
    return seen.where("price != last.price").select(
        "game_id", F.col("timestamp").alias("changed_at"), "title", F.col("last.timestamp").alias("last_seen_at"),
        F.col("last.price").alias("old_price"), F.col("price").alias("new_price"))


def sums_before(rows: DataFrame, marks: DataFrame, value: str) -> DataFrame:
    """Add to each mark (game_id, at, ...) the number and sum of a game's non-NULL values observed before ``at``.

    Rows and marks are ordered within a game's day only; earlier days come from
    one row per game and day.
    """
    own = [c for c in marks.columns if c not in ("game_id", "at")]
    events = rows.select("game_id", F.col("timestamp").alias("at"), F.col(value).alias("_v"), F.lit(1).alias("_kind")).unionByName(
        marks.withColumn("_kind", F.lit(0)), allowMissingColumns=True).withColumn("_day", F.to_date("at"))
    keys = ["game_id", "_day"]
    # At equal times a mark comes first, since only earlier values count.
    day = Window.partitionBy(*keys).orderBy("at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    past = Window.partitionBy("game_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(*keys).agg(F.count("_v").alias("_n"), F.sum("_v").alias("_s"))
    before = days.select(*keys, F.sum("_n").over(past).alias("_n_before"), F.sum("_s").over(past).alias("_s_before"))
    running = events.withColumns({"_n": F.count("_v").over(day), "_s": F.sum("_v").over(day)}).where("_kind = 0")

    def total(*parts: str) -> Column:
        return reduce(lambda a, b: a + b, [F.coalesce(p, F.lit(0)) for p in parts])

    return running.join(before, keys).select("game_id", "at", *own, total("_n", "_n_before").alias("n"),
                                             total("_s", "_s_before").alias("total"))


def discount_player_effect(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Mean players of a game in the ``days`` before and after each price cut.

    What lies in a window is the difference of two running sums, so no
    observation is ever paired with a cut.
    """
    cuts = store_once(deal_price_changes(spark, data_dir).where("new_price < old_price").select(
        "game_id", "changed_at", "old_price", "new_price"), "price_cuts")
    shifts = F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1)]))
    marks = cuts.select("game_id", "changed_at", shifts.alias("side")).distinct().withColumn(
        "at", F.col("changed_at") + F.make_dt_interval(days=F.col("side") * days))
    sums = sums_before(player_counts_history_ingest(spark, data_dir), marks, "current_players")
    sides = [F.max(F.when(F.col("side") == i, F.struct("n", "total"))).alias(name)
             for i, name in ((-1, "a"), (0, "b"), (1, "c"))]
    wide = sums.groupBy("game_id", "changed_at").agg(*sides)

    def between(low: str, high: str, name: str) -> list[Column]:
        n = F.col(f"{high}.n") - F.col(f"{low}.n")
        mean = F.when(n > 0, (F.col(f"{high}.total") - F.col(f"{low}.total")).cast("double") / n)
        return [mean.alias(f"players_{name}"), n.alias(f"observations_{name}")]

    before, after = between("a", "b", "before"), between("b", "c", "after")
    return cuts.join(wide, ["game_id", "changed_at"]).select(
        "game_id", "changed_at", "old_price", "new_price", before[0], after[0], before[1], after[1])


def player_peak_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player-count history with each game's peak so far, written as a table."""
    ws = Workspace(spark, "player_peaks")
    history = player_counts_history_ingest(spark, data_dir, ws)
    peaks = running_max(history, F.col("current_players"), 0, "peak_players")
    return ws.save("player_peaks", peaks.select("game_id", "title", "current_players", "peak_players", "timestamp"))


def game_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per game with the current state of all five feeds, written as a table.
    A feed that has no row for a game leaves its columns NULL."""
    responses = read_table(spark, data_dir, "api_responses")
    catalog = last_per_key(feeds.extract_catalog(responses, EVERY_ENTRY), ["appid"], LANDING_ORDER + ["pos"])
    extract_deals, _, _, deals_order, _ = WHOLE_FEED_LOADS["deals"]
    current = [catalog.select(F.col("appid").alias("game_id"), F.col("name").alias("title"), "timestamp"),
               last_per_key(extract_deals(responses, PLATFORM), ["game_id"], deals_order)]
    current += [last_per_key(extract(responses, PLATFORM), ["game_id"], LANDING_ORDER).select(*columns)
                for extract, _, columns in PER_KEY_LOADS.values()]
    # Each feed gives a game one row at most, so the largest value is its only one.
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), current)
    values = ["title", "price", "discount", "current_players", "review_score", "review_count", "release_date"]
    return Workspace(spark, "game_profile").save("game_profile", rows.groupBy("game_id").agg(
        *[F.max(c).alias(c) for c in values], F.max("timestamp").alias("last_updated")))
