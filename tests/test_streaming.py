"""Streaming jobs: a run stopped part-way and restarted from its checkpoint
gives the same result as one uninterrupted batch computation."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import feeds
from ledgerlens.operators.merge import last_per_key
from ledgerlens.sinks import tables
from ledgerlens.streaming import jobs, landing


def _land_in_files(spark, data_dir, name, order, folder, pieces=4):
    """Split a table into ``pieces`` files in landing order, written one by
    one so their modification times follow that order."""
    df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    bounds = df.selectExpr(f"percentile_approx({order}, array(0.25, 0.5, 0.75))").collect()[0][0]
    edges = [None, *bounds, None]
    for i in range(pieces):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order) <= edges[i + 1])
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"stage-{i}"))
    return df


def _move_piece(folder, i, landing_dir):
    src = os.path.join(folder, f"stage-{i}")
    part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
    os.makedirs(landing_dir, exist_ok=True)
    with open(os.path.join(src, part), "rb") as fin, \
            open(os.path.join(landing_dir, f"landed-{i}.parquet"), "wb") as fout:
        fout.write(fin.read())


@pytest.fixture()
def landing_folder(tmp_path):
    return str(tmp_path)


def test_current_state_survives_restart(spark, data_root, landing_folder):
    data_dir = os.path.join(data_root, "sf0.01")
    responses = _land_in_files(spark, data_dir, "api_responses", "landed_at", landing_folder)
    landing_dir = os.path.join(landing_folder, "landing")
    root = os.path.join(landing_folder, "job")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS stream_restart LOCATION '{root}/db'")
    table = "stream_restart.player_counts"
    for i in range(2):
        _move_piece(landing_folder, i, landing_dir)
    landing.current_player_counts(spark, landing.read_stream(spark, landing_dir), table, root)
    first = spark.table(table).count()
    for i in range(2, 4):
        _move_piece(landing_folder, i, landing_dir)
    landing.current_player_counts(spark, landing.read_stream(spark, landing_dir), table, root)
    expected = last_per_key(feeds.extract_player_counts(responses), ["game_id"], ["landed_at", "response_id"])
    cols = ["game_id", "title", "platform", "current_players", "timestamp"]
    got = sorted(tuple(r) for r in spark.table(table).select(*cols).collect())
    want = sorted(tuple(r) for r in expected.select(*cols).collect())
    assert first <= len(want)
    assert got == want
    # Re-running with nothing new changes nothing.
    landing.current_player_counts(spark, landing.read_stream(spark, landing_dir), table, root)
    assert sorted(tuple(r) for r in spark.table(table).select(*cols).collect()) == want


def test_dedup_and_audit_survive_restart(spark, data_root, landing_folder):
    data_dir = os.path.join(data_root, "odd")
    orders = _land_in_files(spark, data_dir, "staging_orders", "order_id", landing_folder)
    landing_dir = os.path.join(landing_folder, "landing")
    root = os.path.join(landing_folder, "dedup")
    audit_root = os.path.join(landing_folder, "audit")
    _move_piece(landing_folder, 0, landing_dir)
    landing.distinct_rows(spark, landing.read_stream(spark, landing_dir), root)
    landing.load_date_audit(spark, landing.read_stream(spark, landing_dir), audit_root)
    for i in range(1, 4):
        _move_piece(landing_folder, i, landing_dir)
    rows = landing.distinct_rows(spark, landing.read_stream(spark, landing_dir), root)
    assert rows.count() == orders.distinct().count()
    assert rows.exceptAll(orders.distinct()).count() == 0
    audit = landing.load_date_audit(spark, landing.read_stream(spark, landing_dir), audit_root)
    expected = orders.groupBy("etl_load_date").count()
    joined = audit.join(expected, audit.etl_load_date.eqNullSafe(expected.etl_load_date))
    assert joined.where("record_count != count").count() == 0
    assert audit.count() == expected.count()


def test_history_upsert_is_idempotent(spark, landing_folder):
    rows = spark.createDataFrame(
        [(1, "A", 5, "2024-01-01 10:00:00", "2024-01-01 10:00:01", 1),
         (1, "A2", 6, "2024-01-01 10:00:00", "2024-01-02 00:00:00", 2),
         (2, "B", 7, "2024-01-02 09:00:00", "2024-01-02 09:00:01", 3)],
        "game_id long, title string, current_players long, timestamp string, landed_at string, "
        "response_id long")
    rows = (rows.withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))
            .withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz")))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS hist_test LOCATION '{landing_folder}/db'")
    name = "hist_test.history"
    tables.ensure_table(spark, name, "game_id bigint, title string, current_players bigint, "
                        "timestamp timestamp_ntz, obs_date date", ["game_id", "timestamp"],
                        os.path.join(landing_folder, "t"), partition_by="obs_date")
    dated = tables.add_observation_date(rows)
    tables.upsert(spark, name, dated, ["landed_at", "response_id"])
    once = sorted(tuple(r) for r in spark.table(name).collect())
    tables.upsert(spark, name, dated, ["landed_at", "response_id"])
    assert sorted(tuple(r) for r in spark.table(name).collect()) == once
    assert [(r[0], r[1]) for r in once] == [(1, "A2"), (2, "B")]


def test_window_counts_survive_restart(spark, data_root, landing_folder):
    data_dir = os.path.join(data_root, "odd")
    responses = _land_in_files(spark, data_dir, "api_responses", "landed_at", landing_folder)
    landing_dir = os.path.join(landing_folder, "landing")
    root = os.path.join(landing_folder, "windows")
    for i in range(2):
        _move_piece(landing_folder, i, landing_dir)
    landing.hourly_feed_counts(spark, landing.read_stream(spark, landing_dir), root)
    for i in range(2, 4):
        _move_piece(landing_folder, i, landing_dir)
    got = landing.hourly_feed_counts(spark, landing.read_stream(spark, landing_dir), root)
    distinct = feeds.validate(responses).dropDuplicates(["response_id"])
    want = (distinct.groupBy("feed", F.date_trunc("hour", "fetched_at").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("responses"), F.count_if("accepted").alias("accepted")))
    cols = ["feed", "window_start", "responses", "accepted"]
    rows = sorted(tuple(r) for r in got.select(*cols).collect())
    assert rows == sorted(tuple(r) for r in want.select(*cols).collect())
    assert sum(r[2] for r in rows) == responses.select("response_id").distinct().count()
    again = landing.hourly_feed_counts(spark, landing.read_stream(spark, landing_dir), root)
    assert sorted(tuple(r) for r in again.select(*cols).collect()) == rows


def test_version_alerts_survive_restart(spark, data_root, landing_folder):
    data_dir = os.path.join(data_root, "sf0.01")
    orders = _land_in_files(spark, data_dir, "staging_orders", "etl_batch_id", landing_folder)
    landing_dir, root = os.path.join(landing_folder, "landing"), os.path.join(landing_folder, "job")
    table = f"{tables.create_database(spark, 'alerts_restart', f'{root}/db')}.alerts"
    for pieces in (range(2), range(2, 4), ()):
        for i in pieces:
            _move_piece(landing_folder, i, landing_dir)
        landing.version_alerts(spark, landing.read_stream(spark, landing_dir), table, root)
    landed = orders.where("etl_batch_id IS NOT NULL").distinct()
    versions = {}
    for r in landed.collect():
        versions.setdefault(r["order_id"], []).append(r.asDict())
    want = {k: v for k, v in versions.items() if len(v) > 1}
    alerts = spark.table(table).collect()
    assert len(alerts) == len(want) > 0 and {a["order_id"] for a in alerts} == set(want)
    for a in alerts:
        own = want[a["order_id"]]
        assert any(x["order_status"] == a["first_status"] and y["order_status"] == a["second_status"]
                   and [c for c in orders.columns if x[c] != y[c]] == a["changed_columns"] for x in own for y in own)


def _land_three_files(spark, folder):
    """Made-up orders and responses, each table in three files that arrive a minute apart."""
    for i, status in enumerate(["shipped", "new", "new"]):
        orders = spark.sql(f"""SELECT {i} + id AS order_id, id AS customer_id, '{status}' AS order_status,
            CAST(5 AS decimal(18,2)) AS order_amount, TIMESTAMP_NTZ '2024-01-02 00:00:00' AS order_date,
            DATE '2024-01-03' AS etl_load_date, 1L AS etl_batch_id, TIMESTAMP_NTZ '2024-01-03 00:00:00' AS last_updated
            FROM range(2)""")
        responses = spark.sql(f"""SELECT {i} + 0L AS response_id, 'player_counts' AS feed, 7L AS appid, 'Game' AS title,
            'http://example.test' AS url, 200 AS status, '{{"response": {{"player_count": {i}}}}}' AS body,
            CAST(NULL AS string) AS error, TIMESTAMP_NTZ '2024-01-02 0{i}:00:00' AS fetched_at,
            TIMESTAMP_NTZ '2024-01-02 0{i}:00:01' AS landed_at""")
        for name, rows in (("staging_orders", orders), ("api_responses", responses)):
            rows.coalesce(1).write.parquet(os.path.join(folder, "written", f"{name}-{i}"))
            source = os.path.join(folder, "written", f"{name}-{i}")
            part = next(f for f in os.listdir(source) if f.endswith(".parquet"))
            os.makedirs(os.path.join(folder, f"{name}.parquet"), exist_ok=True)
            target = os.path.join(folder, f"{name}.parquet", f"part-{i}.parquet")
            with open(os.path.join(source, part), "rb") as fin, open(target, "wb") as fout:
                fout.write(fin.read())
            os.utime(target, (1_700_000_000 + 60 * i,) * 2)


@pytest.mark.parametrize("job, rows", [
    (jobs.player_counts_stream_history, 3),
    (jobs.staging_orders_stream_audit, 1),
    (jobs.duplicate_order_alerts, 2),
    (jobs.responses_stream_current_state, 1),
    (jobs.order_stream_dedup, 6),
])
def test_waiting_files_are_merged_at_once(spark, landing_folder, job, rows):
    """Stored rows are read and written once a run, not once for each file that waits."""
    _land_three_files(spark, landing_folder)
    root = os.path.join(landing_folder, "job")
    assert job(spark, landing_folder, root=root).count() == rows
    assert [f for f in os.listdir(os.path.join(root, "checkpoint", "commits")) if f.isdigit()] == ["0"]


def test_an_alert_names_the_version_that_arrived_first(spark, landing_folder):
    _land_three_files(spark, landing_folder)
    alerts = jobs.duplicate_order_alerts(spark, landing_folder, root=os.path.join(landing_folder, "job"))
    assert [tuple(r) for r in alerts.orderBy("order_id").collect()] == [
        (1, "shipped", "new", ["customer_id", "order_status"]), (2, "new", "new", ["customer_id"])]


def test_player_count_loads_parse_no_other_feed(spark, data_root, landing_folder, monkeypatch):
    parsed, validate = set(), feeds.validate

    def watched(responses):
        parsed.update(r["feed"] for r in responses.select("feed").distinct().collect())
        return validate(responses)

    monkeypatch.setattr(feeds, "validate", watched)
    found = jobs.responses_stream_current_state(spark, os.path.join(data_root, "sf0.001"), root=os.path.join(landing_folder, "job"))
    assert found.count() > 0 and parsed == {"player_counts"}
