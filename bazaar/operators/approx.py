"""Approximate aggregates for fast dashboards on large data.

Each uses a mergeable sketch built per partition and merged once, so the
shuffle carries sketches, not rows: HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles, and a
frequent-items sketch (``approx_top_k``) for best sellers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.dates import month_start

# Relative standard deviation of the distinct-count sketch (1% -> ~3% at three sigma).
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000
# Counters kept by the frequent-items sketch; its count error is about 3.5 N / this.
TOP_K_TRACKED = 65_536


def approx_unique_customers_by_month(orders: DataFrame, customers: DataFrame,
                                     rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct persons per purchase month (the set of months is exact)."""
    dated = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "customer_id", month_start("order_purchase_timestamp").alias("month"))
    people = customers.select("customer_id", "customer_unique_id")
    return dated.join(people, "customer_id").groupBy("month").agg(
        F.approx_count_distinct("customer_unique_id", rsd).cast("bigint").alias("approx_persons"))


def approx_delivery_days_quantiles(orders: DataFrame, customers: DataFrame,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median and 90th percentile of delivery days per state.

    Delivery days are elapsed seconds over 86,400; negative values are kept.
    """
    delivered = orders.where(
        (F.col("order_status") == "delivered")
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
    ).select(
        "customer_id",
        (F.timestamp_diff("SECOND", F.col("order_purchase_timestamp"),
                          F.col("order_delivered_customer_date")).cast("double") / 86400.0)
        .alias("days"))
    placed = delivered.join(customers.select("customer_id", "customer_state"), "customer_id")
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return placed.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"), q.alias("_q")).select(
        "customer_state", "delivered_orders",
        F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days"))


def approx_top_products(items: DataFrame, k: int = 20, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """About the ``k`` products with the most order lines, with estimated line counts.

    One scan; every partition keeps a frequent-items sketch of ``tracked``
    counters and the sketches are merged, so memory does not grow with the
    number of lines or products.
    """
    top = items.where(F.col("product_id").isNotNull()).agg(
        F.expr(f"approx_top_k(product_id, {int(k)}, {int(tracked)})").alias("_top"))
    return top.select(F.explode("_top").alias("_t")).select(
        F.col("_t.item").alias("product_id"), F.col("_t.count").cast("bigint").alias("approx_lines"))
