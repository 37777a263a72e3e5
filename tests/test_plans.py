"""Plan shape of the batch jobs: no Python in the hot path, no cartesian products,
filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import inspect

import pytest

from bazaar.plans import reports

# Jobs that run models, streams or writes; their plans are checked elsewhere.
SKIPPED = {
    "query_warehouse_by_name", "build_silver", "build_gold", "build_warehouse", "run_quality_checks",
    "stream_daily_order_kpis", "stream_hourly_orders_by_state", "stream_review_dedup",
    "geo_kmeans_regions", "customer_rfm_clusters", "late_delivery_classifier",
    "low_review_classifier", "daily_revenue_forecast",
}
JOBS = sorted(name for name, fn in inspect.getmembers(reports, inspect.isfunction)
              if fn.__module__ == reports.__name__ and not name.startswith("_")
              and name not in SKIPPED)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf_and_no_cartesian_product(spark, sf0001, name):
    plan = plan_text(getattr(reports, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"):
        assert bad not in plan, f"{name} plans {bad}"


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_text(reports.order_status_counts(spark, sf0001))
    assert "ReadSchema: struct<order_status:string>" in plan


def test_filter_reaches_the_scan(spark, sf0001):
    df = reports.silver_orders(spark, sf0001).where("order_status = 'canceled'")
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,canceled)]" in plan_text(df)


@pytest.mark.parametrize("name, table, scans", [
    ("event_quality_checks", "events", 2), ("quality_order_rules", "market_orders", 2),
    ("quality_order_rules", "order_items", 1), ("quality_orphan_references", "market_orders", 2),
    ("quality_orphan_references", "order_reviews", 1), ("payment_type_share", "order_payments", 1),
    ("payment_mix_by_month", "order_payments", 1)])
def test_tables_are_scanned_no_more_than_needed(spark, sf0001, name, table, scans):
    plan = getattr(reports, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    read = [line for line in plan.splitlines() if "FileScan" in line and f"/{table}.parquet" in line]
    assert len(read) == scans
