"""Physical plans keep the shapes the jobs rely on at scale: filters and
column pruning reach the Parquet scan, anti joins stay anti joins, per-group
top-k is limited before the shuffle and file listings read no contents."""

from __future__ import annotations

from ledgerlens.operators import reports
from ledgerlens.plans import order_reports, order_rollups
from ledgerlens.sources.files import list_data_files
from ledgerlens.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_lines(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line]


def test_recent_orders_pushes_the_cutoff_into_the_scan(spark, sf001):
    scans = _scan_lines(_plan(order_reports.recent_orders(spark, sf001)))
    assert len(scans) == 1
    assert "GreaterThanOrEqual(order_date" in scans[0]
    assert "ReadSchema: struct<order_id:bigint,customer_id:bigint,order_amount:decimal(18,2)," \
           "order_date:timestamp_ntz>" in scans[0]


def test_monthly_summary_reads_two_columns(spark, sf001):
    scans = _scan_lines(_plan(order_reports.monthly_summary(spark, sf001)))
    assert len(scans) == 1
    assert "ReadSchema: struct<order_amount:decimal(18,2),order_date:timestamp_ntz>" in scans[0]


def test_unmapped_codes_is_an_anti_join(spark, sf001):
    plan = _plan(order_reports.unmapped_status_codes(spark, sf001))
    assert "LeftAnti" in plan
    assert "LeftOuter" not in plan


def test_top_per_customer_limits_before_and_after_the_shuffle(spark, sf001):
    plan = _plan(reports.top_amounts(read_table(spark, sf001, "staging_orders"), "customer_id", "order_amount", 3, "r"))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan
    partial = plan.index("Partial")
    exchange = plan.index("Exchange hashpartitioning(_group")
    assert exchange < partial, "the partial limit must run below (before) the shuffle"


def test_top_ten_is_one_ordered_take(spark, sf001):
    plan = _plan(order_reports.top_ten_orders(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_group_metrics_reads_only_its_columns(spark, sf001):
    orders = read_table(spark, sf001, "staging_orders")
    per_key = reports.group_metrics(orders, "customer_id", "order_amount")
    scans = _scan_lines(_plan(per_key))
    assert scans and all("order_status" not in s and "order_date" not in s for s in scans)


def test_file_listing_reads_no_content(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1\n")
    scans = _scan_lines(_plan(list_data_files(spark, str(tmp_path))))
    assert len(scans) == 1 and "content" not in scans[0]


def test_orphan_check_counts_per_key_below_the_anti_join(spark, sf001):
    from ledgerlens.operators import quality

    orders = read_table(spark, sf001, "staging_orders")
    customers = read_table(spark, sf001, "staging_customers")
    plan = _plan(quality.orphan_count(orders, customers, "customer_id"))
    join = plan.index("LeftAnti")
    assert plan.index("HashAggregate(keys=[customer_id", join) > join


def test_customer_metrics_join_broadcasts_the_small_side(spark, sf001):
    plan = _plan(order_reports.customer_order_metrics(spark, sf001))
    join = [line for line in plan.splitlines() if "HashJoin" in line or "SortMergeJoin" in line]
    assert len(join) == 1 and "BroadcastHashJoin" in join[0] and "BuildRight" in join[0]
    # The per-customer aggregate is written before; no order row is shuffled.
    assert plan.count("Exchange hashpartitioning") == 0


def test_rejects_read_the_responses_once_without_sort_aggregates(spark, sf001):
    from ledgerlens.operators import feeds

    plan = _plan(feeds.rejects(read_table(spark, sf001, "api_responses")))
    assert len(_scan_lines(plan)) == 1
    assert "SortAggregate" not in plan


def test_period_rollup_shuffles_orders_by_customer_once(spark, sf001):
    """Both sides of the join come straight from their shuffle, so Spark can split a customer with many orders; none is sorted."""
    lines = _plan(order_rollups.order_period_rollup(spark, sf001)).splitlines()
    shuffles = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(" in line and "customer_id" in line]
    assert len(shuffles) == 2
    assert "ShuffledHashJoin" in lines[shuffles[0] - 1] and "BuildRight" in lines[shuffles[0] - 1]
    assert not any("Sort" in line or "Aggregate" in line for line in lines[shuffles[0]:])
