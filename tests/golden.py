"""A small hand-made marketplace whose gold results were worked out by hand.

All ids, people and amounts are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.schemas import RAW_SCHEMAS

ORDERS = [
    ("o1", "c1", "delivered", "2017-01-01 10:00:00", "2017-01-01 11:00:00", None,
     "2017-01-10 18:00:00", "2017-01-10"),
    ("o2", "c1", "delivered", "2017-01-01 23:59:59", "2017-01-02", None, "2017-01-12", "2017-01-11"),
    ("o3", "c2", "canceled", "2017-01-01 12:00:00", None, None, None, "2017-01-20"),
    ("o4", "c9", "delivered", "2017-01-03 09:00:00", "2017-01-04", None, None, "2017-01-15"),
    ("o5", "c2", "shipped", "2015-12-31 08:00:00", "2016-01-01", None, None, "2016-01-20"),
]
ITEMS = [
    ("o1", 1, "p1", "s1", "2017-01-05", 100.0, 10.0),
    ("o1", 2, "p1", "s1", "2017-01-05", 50.0, 5.0),
    ("o2", 1, "p1", "s1", "2017-01-05", 30.0, 0.0),
    ("o4", 1, "p1", "s1", "2021-01-01", 20.0, 2.0),
    ("o5", 1, "p1", "s1", "2016-01-05", 40.0, 4.0),
]
PAYMENTS = [
    ("o1", 1, "credit_card", 3, 150.0),
    ("o1", 2, "voucher", 1, 15.0),
    ("o2", 1, "boleto", 1, 30.0),
    ("o3", 1, "voucher", 1, 25.0),
    ("o5", 1, "boleto", 1, 44.0),
]
REVIEWS = [
    ("r1", "o1", 5, None, "fine", "2017-01-01", "2017-01-11"),
    ("r2", "o2", 2, None, "late", "2016-12-31", None),
    ("r3", "o9", 4, None, None, "2017-02-01", "2017-02-02"),
]
CUSTOMERS = [("c1", "u1", 1001, "alpha", "AA"), ("c2", "u2", 1002, "beta", "BB")]
SELLERS = [("s1", 2001, "gamma", "AA")]
PRODUCTS = [("p1", "cat", 10.0, 100.0, 1.0, 500.0, 10.0, 10.0, 10.0)]
TRANSLATION = [("cat", "category")]
GEOLOCATION = [(1001, 1.0, 2.0, "alpha", "AA"), (1001, 3.0, 4.0, "alpha", "AA")]


def golden_raw(spark: SparkSession) -> dict[str, DataFrame]:
    rows = {
        "market_orders": ORDERS, "order_items": ITEMS, "order_payments": PAYMENTS,
        "order_reviews": REVIEWS, "customers": CUSTOMERS, "sellers": SELLERS,
        "products": PRODUCTS, "product_category_name_translation": TRANSLATION,
        "geolocation": GEOLOCATION,
    }
    return {name: spark.createDataFrame(data, RAW_SCHEMAS[name]) for name, data in rows.items()}
