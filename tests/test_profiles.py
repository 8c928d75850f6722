"""Approximate distinct-key profile against exact counts of the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from ledgerlens.plans import audits


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_are_within_five_percent(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {(r.table_name, r.key_column): r for r in
           audits.approx_distinct_keys_profile(spark, data_dir).collect()}
    assert set(got) == {("staging_orders", "order_id"), ("staging_customers", "customer_id"),
                        ("staging_payments", "payment_id")}
    con = duckdb.connect()
    for (table, key), row in got.items():
        path = os.path.join(data_dir, f"{table}.parquet")
        rows, distinct = con.execute(
            f"SELECT count(*), count(DISTINCT {key}) FROM read_parquet('{path}')").fetchone()
        assert row.row_count == rows
        assert abs(row.approx_distinct - distinct) <= 0.05 * distinct
        assert row.approx_distinct <= row.row_count * 1.05
