"""Approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

import math

from helpers import duck

from bazaar.plans import reports

PERSONS_SQL = """
SELECT CAST(date_trunc('month', strptime(o.order_purchase_timestamp,
         ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])) AS DATE) AS month,
  COUNT(DISTINCT c.customer_unique_id) AS persons
FROM market_orders o JOIN customers c ON c.customer_id = o.customer_id
WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1"""

DAYS_SQL = """
SELECT c.customer_state,
  (epoch(strptime(o.order_delivered_customer_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']))
   - epoch(strptime(o.order_purchase_timestamp, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']))) / 86400.0
  AS days
FROM market_orders o JOIN customers c ON c.customer_id = o.customer_id
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL"""


def test_distinct_persons_within_six_percent(spark, sf001):
    exact = dict(duck(sf001).execute(PERSONS_SQL).fetchall())
    got = {r.month: r.approx_persons for r in
           reports.approx_unique_customers_by_month(spark, sf001).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.06 * n, month


def test_quantile_positions_within_bound(spark, sf001):
    values: dict[str, list[float]] = {}
    for state, days in duck(sf001).execute(DAYS_SQL).fetchall():
        values.setdefault(state, []).append(days)
    got = {r.customer_state: r for r in
           reports.approx_delivery_days_quantiles(spark, sf001).collect()}
    assert set(got) == set(values)
    for state, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[state].delivered_orders == n
        for q, v in ((0.5, got[state].p50_days), (0.9, got[state].p90_days)):
            lo = sum(1 for x in xs if x < v - 1e-9)
            hi = sum(1 for x in xs if x <= v + 1e-9)
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1, (state, q)


def test_top_products_error_bounds(spark, sf001):
    exact = dict(duck(sf001).execute(
        "SELECT product_id, COUNT(*) FROM order_items WHERE product_id IS NOT NULL "
        "GROUP BY 1").fetchall())
    n = sum(exact.values())
    got = {r.product_id: r.approx_lines for r in reports.approx_top_products(spark, sf001).collect()}
    assert len(got) == min(20, len(exact))
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.001 * n + 1e-9
    smallest = min(exact[p] for p in got)
    for pid, count in exact.items():
        if pid not in got:
            assert count <= smallest + math.floor(0.002 * n)
