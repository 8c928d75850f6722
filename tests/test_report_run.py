"""The order report run writes every report to its own folder, on one clock,
with ordered reports stored in their order."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq

from ledgerlens.plans import order_reports


def _stored_rows(folder):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-") and f.endswith(".parquet"))
    rows = []
    for part in parts:
        rows.extend(tuple(r.values()) for r in pq.read_table(os.path.join(folder, part)).to_pylist())
    return rows


def test_each_report_in_its_folder_and_in_order(spark, sf001, tmp_path):
    out = str(tmp_path / "reports")
    as_of = dt.datetime(2024, 7, 1)
    counts = {r.report_name: r.row_count
              for r in order_reports.order_report_run(spark, sf001, as_of, out_dir=out).collect()}
    names = [name for name, _ in order_reports.report_set(spark, sf001, as_of)]
    assert sorted(os.listdir(out)) == sorted(names) and len(counts) == 15
    for name in names:
        assert len(_stored_rows(os.path.join(out, name))) == counts[name]
    # Reports on the same clock as their standalone runs.
    assert counts["recent_orders"] == order_reports.recent_orders(spark, sf001, as_of).count()
    assert counts["ytd_summary"] == order_reports.ytd_summary(spark, sf001, as_of).count()
    # Ordered reports: part files read in name order follow the report's order.
    monthly = _stored_rows(os.path.join(out, "monthly_summary"))
    keys = [(-1 if y is None else y, -1 if m is None else m) for y, m, *_ in monthly]
    assert keys == sorted(keys)
    freq = [r[1] for r in _stored_rows(os.path.join(out, "status_frequency"))]
    assert freq == sorted(freq, reverse=True)
    top = [r[2] for r in _stored_rows(os.path.join(out, "top_ten_orders"))]
    assert top == sorted(top, reverse=True)
