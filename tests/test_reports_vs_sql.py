"""Every report job with reference SQL agrees with DuckDB on clean and odd data."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark

from bazaar.plans import reports, reports_sql

CASES = {
    "silver_orders": reports_sql.SILVER_ORDERS,
    "silver_order_items": reports_sql.SILVER_ORDER_ITEMS,
    "silver_order_payments": reports_sql.SILVER_ORDER_PAYMENTS,
    "silver_order_reviews": reports_sql.SILVER_ORDER_REVIEWS,
    "silver_products": reports_sql.SILVER_PRODUCTS,
    "silver_customers": reports_sql.SILVER_CUSTOMERS,
    "silver_sellers": reports_sql.SILVER_SELLERS,
    "silver_geolocation": reports_sql.SILVER_GEOLOCATION,
    "silver_category_translation": reports_sql.SILVER_CATEGORY_TRANSLATION,
    "primary_key_violations": reports_sql.PRIMARY_KEY_VIOLATIONS,
    "orders_without_payment": reports_sql.ORDERS_WITHOUT_PAYMENT,
    "early_reviews": reports_sql.EARLY_REVIEWS,
    "geolocation_prefix_centroids": reports_sql.GEOLOCATION_PREFIX_CENTROIDS,
    "payment_reconciliation": reports_sql.PAYMENT_RECONCILIATION,
    "review_response_time": reports_sql.REVIEW_RESPONSE_TIME,
    "order_status_counts": reports_sql.ORDER_STATUS_COUNTS,
    "late_delivery_orders": reports_sql.LATE_DELIVERY_ORDERS,
    "daily_order_backlog": reports_sql.DAILY_ORDER_BACKLOG,
    "late_delivery_causes": reports_sql.LATE_DELIVERY_CAUSES,
    "revenue_change_by_segment": reports_sql.REVENUE_CHANGE_BY_SEGMENT,
    "repeat_rate_by_first_order": reports_sql.REPEAT_RATE_BY_FIRST_ORDER,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder, sf001, odd_dir):
    source = sf001 if folder == "sf0.01" else odd_dir
    job = getattr(reports, name)
    con = duck(source)
    assert_same_rows(rows_of_spark(job(spark, source)), rows_of_duck(con, CASES[name]),
                     f"{name}@{folder}")
