"""Dashboard measures and reports on a small marketplace, against results worked out by hand.

All ids, people, places and amounts are made up for the test. Order o1 ships from two
states and is paid in two parts, o2 arrives late, o3 is cancelled, o4 was never approved
and holds an unknown product, o5 has no customer record. Person u1 has two records.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from bazaar.plans import reports
from bazaar.schemas import RAW_SCHEMAS

TABLES = {
    "market_orders": [
        ("o1", "c1", "delivered", "2017-01-05 10:00:00", "2017-01-05", None, "2017-01-10 09:00:00", "2017-01-12"),
        ("o2", "c2", "delivered", "2017-02-01 10:00:00", "2017-02-02", None, "2017-02-11 09:00:00", "2017-02-08"),
        ("o3", "c3", "canceled", "2017-01-20 10:00:00", "2017-01-21", None, None, "2017-02-01"),
        ("o4", "c4", "delivered", "2017-02-15 10:00:00", None, None, "2017-02-18 09:00:00", "2017-02-18"),
        ("o5", "c9", "shipped", "2017-03-01 10:00:00", "2017-03-01", None, None, "2017-03-20"),
    ],
    "order_items": [
        ("o1", 1, "p1", "s1", "2017-01-08", 100.0, 10.0),
        ("o1", 2, "p2", "s2", "2017-01-08", 50.0, 5.0),
        ("o2", 1, "p1", "s1", "2017-02-05", 30.0, 3.0),
        ("o3", 1, "p3", "s2", "2017-01-25", 20.0, 2.0),
        ("o4", 1, "p9", "s1", "2017-02-17", 40.0, 4.0),
        ("o5", 1, "p2", "s2", "2017-03-05", 10.0, 1.0),
    ],
    "order_payments": [
        ("o1", 1, "credit_card", 3, 120.0), ("o1", 2, "voucher", 1, 45.0), ("o2", 1, "boleto", 1, 33.0),
        ("o3", 1, "credit_card", 1, 22.0), ("o4", 1, "boleto", 1, 44.0), ("o5", 1, "voucher", 1, 11.0),
    ],
    "order_reviews": [
        ("r1", "o1", 5, None, None, "2017-01-11", "2017-01-12"),
        ("r2", "o2", 1, None, None, "2017-02-12", "2017-02-13"),
        ("r3", "o3", 3, None, None, "2017-02-01", "2017-02-02"),
        ("r4", "o8", 4, None, None, "2017-02-01", "2017-02-02"),
    ],
    "customers": [("c1", "u1", 1001, "alpha", "AA"), ("c2", "u1", 1002, "beta", "BB"),
                  ("c3", "u2", 1001, "alpha", "AA"), ("c4", "u3", 1003, "beta", "BB")],
    "sellers": [("s1", 2001, "Alpha", "AA"), ("s2", 2002, " beta ", "BB")],
    "products": [("p1", "cat_a", *[1.0] * 7), ("p2", "cat_b", *[1.0] * 7), ("p3", None, *[None] * 7)],
    "product_category_name_translation": [("cat_a", "toys"), ("cat_b", "books")],
    "geolocation": [(1001, 1.0, 2.0, "alpha", "AA"), (1001, 3.0, 4.0, "alpha", "AA"),
                    (1003, 5.0, 6.0, "beta", "BB")],
}


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("market")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def eur(amount: int) -> Decimal:
    return Decimal(amount).quantize(Decimal("0.01"))


JAN, FEB, MAR = (dt.date(2017, month, 1) for month in (1, 2, 3))

EXPECTED = {
    "executive_kpis": [(eur(250), 5, 3, 50.0, 2 / 3)],
    "top_categories": [(1, "toys", eur(130), 2), (2, "books", eur(60), 2), (3, "unknown", eur(60), 2)],
    "top_seller_cities": [(1, "AA", "alpha", eur(170), 1), (2, "BB", "beta", eur(80), 1)],
    "new_vs_returning_customers": [(JAN, 2, 0), (FEB, 1, 1)],
    "orders_per_customer": [(1, 2), (2, 1)],
    "repeat_purchase_rate": [(3, 1, 1 / 3)],
    "revenue_by_customer_state": [("AA", eur(170), 2, 170 / 240, 1), ("BB", eur(70), 2, 70 / 240, 2)],
    "cohort_retention": [(JAN, 0, 2, 2, 1.0), (JAN, 1, 1, 2, 0.5), (FEB, 0, 1, 1, 1.0)],
    "customer_geo_demand": [(1001, 2, 2, eur(170), 2.0, 3.0), (1002, 1, 1, eur(30), None, None),
                            (1003, 1, 1, eur(40), 5.0, 6.0)],
    "delivery_days_by_state": [("AA", 1, 5.0), ("BB", 2, 6.5)],
    "seller_on_time_rate": [("AA", 3, 2, 2 / 3, 0.0), ("BB", 1, 1, 1.0, 1 / 3)],
    "cancellation_by_state": [("AA", 3, 0, 0.0), ("BB", 3, 1, 1 / 3)],
    "cancellation_by_customer_state": [("AA", 2, 1, 0.5), ("BB", 2, 0, 0.0)],
    "review_score_by_delivery": [("late", 1, 1.0), ("on_time", 1, 5.0), ("unknown", 2, 3.5)],
    "payment_type_share": [("boleto", 1, eur(33), 0.25), ("credit_card", 2, eur(142), 0.5),
                           ("voucher", 2, eur(56), 0.5)],
    "payment_mix_by_month": [(JAN, "credit_card", 2, eur(142), 1.0), (JAN, "voucher", 1, eur(45), 0.5),
                             (FEB, "boleto", 1, eur(33), 1.0), (MAR, "voucher", 1, eur(11), 1.0)],
    "cancellation_by_payment_type": [("boleto", 1, 0, 0.0), ("credit_card", 2, 1, 0.5), ("voucher", 2, 0, 0.0)],
    "installments_vs_order_value": [(1, 4, 25.0), (3, 1, 150.0)],
    "customer_summary": [
        ("u1", 2, dt.datetime(2017, 1, 5, 10), dt.datetime(2017, 2, 1, 10), eur(180), eur(198)),
        ("u2", 1, dt.datetime(2017, 1, 20, 10), dt.datetime(2017, 1, 20, 10), eur(20), eur(22)),
        ("u3", 1, dt.datetime(2017, 2, 15, 10), dt.datetime(2017, 2, 15, 10), eur(40), eur(44))],
    "seller_scorecard": [("s1", 3, 3, eur(170), eur(17), 3, 2, 0, 2, 3.0),
                         ("s2", 3, 3, eur(80), eur(8), 1, 1, 1, 2, 4.0)],
    "category_monthly_revenue": [
        (JAN, "books", 1, eur(50)), (JAN, "toys", 1, eur(100)), (JAN, "unknown", 1, eur(20)),
        (FEB, "toys", 1, eur(30)), (FEB, "unknown", 1, eur(40)), (MAR, "books", 1, eur(10))],
    "state_to_state_flows": [("AA", "AA", 1, 1, eur(100), eur(10)), ("AA", "BB", 2, 2, eur(70), eur(7)),
                             ("BB", "AA", 2, 2, eur(70), eur(7))],
    "category_pairs_in_orders": [("books", "toys", 1)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_hand_worked_rows(spark, market, name):
    rows = sorted(tuple(r) for r in getattr(reports, name)(spark, market).collect())
    assert len(rows) == len(EXPECTED[name])
    for row, expected in zip(rows, EXPECTED[name]):
        assert row == tuple(pytest.approx(v) if isinstance(v, float) else v for v in expected)


def test_revenue_per_month_covers_the_calendar(spark, market):
    rows = {r.month: (r.gross_revenue, r.orders_count) for r in reports.revenue_by_month(spark, market).collect()}
    assert len(rows) == 60
    assert {m: v for m, v in rows.items() if v[1]} == {JAN: (eur(170), 2), FEB: (eur(70), 2), MAR: (eur(10), 1)}
    pooled = {tuple(r) for r in reports.revenue_by_month_of_year(spark, market).collect()}
    assert len(pooled) == 12
    assert {(1, "January", eur(170), 2), (4, "April", eur(0), 0)} <= pooled
