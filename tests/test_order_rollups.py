"""Rollups, quantiles, status repairs and audited loads of orders."""

from __future__ import annotations

import os
import unicodedata

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import ingest_jobs, order_reports, order_rollups
from ledgerlens.sinks import tables
from tests.compare import assert_same, compare_query, duck

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


@FOLDERS
def test_rollup_and_its_laws(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = order_rollups.order_period_rollup(spark, data_dir).cache()
    compare_query(rows, order_rollups.ORDER_PERIOD_ROLLUP_SQL, data_dir)
    months = rows.where("all_countries AND period_level = 'month'")
    assert_same(months.select("year", "month", "order_count", "total_amount", "avg_amount").collect(),
                order_reports.monthly_summary(spark, data_dir).collect())
    years = rows.where("all_countries AND period_level = 'year'")
    assert_same(years.select("year", "highest_order", "lowest_order").collect(),
                order_reports.yearly_extremes(spark, data_dir).collect())
    rows.unpersist()


def test_rollup_counts_every_order_once(spark, scratch):
    """Repeated orders and customers, unknown and missing ones, and orders without date or amount."""
    duck(scratch).execute(f"""COPY (SELECT customer_id::BIGINT AS customer_id, order_amount::DECIMAL(18,2) AS order_amount,
        order_date::TIMESTAMP AS order_date FROM (VALUES (1, 5, '2024-01-31 23:59:59'), (1, 5, '2024-01-31 23:59:59'),
        (1, NULL, '2024-01-01'), (2, -1.5, '2024-02-01'), (3, 7.25, '2023-12-31 12:00:00'), (NULL, 2, '2024-02-29 10:00:00'),
        (NULL, 2, NULL), (9, NULL, NULL)) AS t(customer_id, order_amount, order_date)) TO '{scratch}/staging_orders.parquet'""")
    duck(scratch).execute(f"""COPY (SELECT customer_id::BIGINT AS customer_id, country_code, etl_batch_id::BIGINT AS etl_batch_id
        FROM (VALUES (1, ' de ', 1), (1, 'FR', 2), (1, 'at', 2), (1, ' ', 3), (2, NULL, 1), (3, 'at', 1), (3, 'at', 1), (NULL, 'us', 1))
        AS t(customer_id, country_code, etl_batch_id)) TO '{scratch}/staging_customers.parquet'""")
    rows = compare_query(order_rollups.order_period_rollup(spark, scratch), order_rollups.ORDER_PERIOD_ROLLUP_SQL, scratch)
    assert {(r[5], r[6]) for r in rows if r[0] == "all"} == {(None, 8), ("AT", 4), (None, 4)}


@FOLDERS
def test_quantiles_lie_within_the_allowed_ranks(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    amounts = {}
    for year, month, amount in duck(data_dir).execute(
            "SELECT year(order_date), month(order_date), order_amount FROM staging_orders").fetchall():
        amounts.setdefault((year, month), []).append(amount)
    found = order_rollups.monthly_amount_quantiles(spark, data_dir).collect()
    assert {(r.year, r.month) for r in found} == set(amounts) and len(found) == len(amounts)
    for r in found:
        own = [a for a in amounts[r.year, r.month] if a is not None]
        assert r.amount_count == len(own)
        for p, value in ((0.5, r.median_amount), (0.95, r.p95_amount)):
            if not own:
                assert value is None
                continue
            assert value in own
            assert sum(a < value for a in own) <= (p + 0.01) * len(own)
            assert sum(a <= value for a in own) >= (p - 0.01) * len(own)


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _fold(text):
    return "".join(c for c in unicodedata.normalize("NFD", text.strip(" \t\n\r\f\v")) if not unicodedata.combining(c)).lower()


@FOLDERS
def test_status_repairs_equal_brute_force(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    con, want = duck(data_dir), []
    codes = [c for c, in con.execute("SELECT status_code FROM status_codes").fetchall()]
    for status, n in con.execute("SELECT order_status, count(*) FROM staging_orders GROUP BY 1").fetchall():
        if status in codes:
            continue
        near = sorted((_distance(_fold(status), _fold(c)), c) for c in codes) if _fold(status or "") else []
        clear = near and near[0][0] <= 2 and near[1][0] > near[0][0]
        want.append((status, n, near[0][1] if clear else None, near[0][0] if near else None))
    ws = ingest_jobs.Workspace(spark, "repairs")
    assert_same(order_rollups.status_code_repairs(spark, data_dir, workspace=ws).collect(), want)
    suggested = {s: c for s, _, c, _ in want if c}
    repaired = spark.table(ws.table("repaired_orders"))
    assert repaired.count() == con.execute("SELECT count(*) FROM staging_orders").fetchone()[0]
    for r in repaired.select("order_status", "original_status").distinct().collect():
        assert r.order_status == suggested.get(r.original_status, r.original_status)


def test_equally_near_codes_give_no_suggestion(spark):
    from ledgerlens.operators.repairs import nearest_codes

    codes = spark.createDataFrame([("PAID",), ("PAIR",)], "code string")
    values = spark.createDataFrame([("pai",), (" Páid ",), ("xx",), ("",), (None,)], "status string")
    found = {r.status: (r.suggested_code, r.edit_distance) for r in nearest_codes(values, codes, "status", "code").collect()}
    assert found == {"pai": (None, 1), " Páid ": ("PAID", 0), "xx": (None, 4), "": (None, None), None: (None, None)}


@FOLDERS
def test_order_batches_load_in_one_go_or_one_after_another(spark, data_root, folder, scratch, monkeypatch):
    data_dir = os.path.join(data_root, folder)
    compare_query(order_rollups.audited_order_load(spark, data_dir), order_rollups.AUDITED_ORDER_LOAD_SQL, data_dir)
    orders = spark.read.parquet(f"{data_dir}/staging_orders.parquet")
    cuts = orders.selectExpr("percentile_approx(etl_batch_id, array(0.3, 0.7))").first()[0]
    ws = ingest_jobs.Workspace(spark, "batches")
    real, calls = tables.upsert, []

    def stop_once(*args, **options):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped before the second merge")
        real(*args, **options)

    monkeypatch.setattr(tables, "upsert", stop_once)
    for i, cut in enumerate([*cuts, None]):
        upto = orders if cut is None else orders.where(F.col("etl_batch_id").isNull() | (F.col("etl_batch_id") <= cut))
        upto.write.parquet(f"{scratch}/{i}/staging_orders.parquet")
        if i == 1:
            calls[:] = []
            with pytest.raises(RuntimeError):
                order_rollups.audited_order_load(spark, f"{scratch}/{i}", ws)
        log = order_rollups.audited_order_load(spark, f"{scratch}/{i}", ws)
    compare_query(log, order_rollups.AUDITED_ORDER_LOAD_SQL, data_dir)
    table = spark.table(ws.table("current_orders"))
    assert table.count() == table.select("order_id").distinct().count() == orders.select("order_id").distinct().count()
    newest = orders.groupBy("order_id").agg(F.max("etl_batch_id").alias("b"))
    assert_same(table.select("order_id", "etl_batch_id").collect(), newest.collect())
