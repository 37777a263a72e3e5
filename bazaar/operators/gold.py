"""Gold layer: the star schema over silver.

Five dimensions (customers, sellers, products, geolocation, date), four facts
(reviews, order lines, payments, orders) and the gap-free daily KPI table.

Date keys are ``yyyyMMdd`` integers of the calendar. Because the calendar is
gap-free, "the day's row of the date dimension" is a range test on the day, so
the facts compute keys directly instead of joining the date dimension five
times. Inner calendar joins (drop the row) become filters on a non-NULL key;
left calendar joins (keep the row) leave the key NULL.

``fact_orders`` aggregates lines and payments per order *before* joining them
to orders, so lines never multiply payments. The two aggregates and the join
share one hash partitioning on ``order_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.dates import (
    DEFAULT_CALENDAR_END,
    DEFAULT_CALENDAR_START,
    as_date,
    calendar_key,
)
from bazaar.functions.money import MONEY, money_sum, ratio
from bazaar.operators.ranking import dense_row_number


def dim_customers(customers: DataFrame) -> DataFrame:
    """Customer dimension: silver customers as they are."""
    return customers.select("*")


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Seller dimension: silver sellers as they are."""
    return sellers.select("*")


def dim_geolocation(geolocation: DataFrame) -> DataFrame:
    """Geolocation dimension: silver coordinate samples, repeats included."""
    return geolocation.select("*")


def dim_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with ``product_category_name_en``; NULL when untranslated.

    The translation is a lookup of categories; the planner broadcasts it when its
    measured size is under the broadcast threshold and shuffles it otherwise.
    """
    names = translation.select(
        "product_category_name",
        F.col("product_category_name_english").alias("product_category_name_en"),
    )
    return products.join(names, "product_category_name", "left").select(
        *products.columns, "product_category_name_en")


def fact_order_reviews(reviews: DataFrame, start: dt.date = DEFAULT_CALENDAR_START,
                       end: dt.date = DEFAULT_CALENDAR_END) -> DataFrame:
    """Reviews whose creation and answer days are both on the calendar, with date keys."""
    start, end = as_date(start), as_date(end)
    keyed = reviews.select(
        "review_id", "order_id", "review_score", "review_comment_title",
        "review_comment_message",
        calendar_key("review_creation_date", start, end).alias("review_creation_date_key"),
        calendar_key("review_answer_timestamp", start, end).alias("review_answer_date_key"),
    )
    return keyed.where(F.col("review_creation_date_key").isNotNull()
                       & F.col("review_answer_date_key").isNotNull())


def fact_order_items(orders: DataFrame, items: DataFrame,
                     start: dt.date = DEFAULT_CALENDAR_START,
                     end: dt.date = DEFAULT_CALENDAR_END) -> DataFrame:
    """Order lines of known orders with purchase and shipping-limit keys on the calendar."""
    start, end = as_date(start), as_date(end)
    o = orders.select(
        "order_id", "customer_id",
        calendar_key("order_purchase_timestamp", start, end).alias("order_purchase_date_key"),
    ).where(F.col("order_purchase_date_key").isNotNull())
    i = items.select(
        "order_id", "order_item_id", "product_id", "seller_id",
        calendar_key("shipping_limit_date", start, end).alias("shipping_limit_date_key"),
        "price", "freight_value",
    ).where(F.col("shipping_limit_date_key").isNotNull())
    return i.join(o, "order_id").select(
        "order_id", "order_item_id", "customer_id", "product_id", "seller_id",
        "order_purchase_date_key", "shipping_limit_date_key", "price", "freight_value",
    )


def fact_order_payments(orders: DataFrame, payments: DataFrame,
                        start: dt.date = DEFAULT_CALENDAR_START,
                        end: dt.date = DEFAULT_CALENDAR_END) -> DataFrame:
    """Payments of orders approved on a calendar day; ``order_approved_at`` holds the key."""
    start, end = as_date(start), as_date(end)
    o = orders.select(
        "order_id", "customer_id",
        calendar_key("order_approved_at", start, end).alias("order_approved_at"),
    ).where(F.col("order_approved_at").isNotNull())
    return payments.join(o, "order_id").select(
        "order_id", "customer_id", "order_approved_at", "payment_sequential",
        "payment_type", "payment_installments", "payment_value",
    )


def order_item_totals(items: DataFrame) -> DataFrame:
    """Per order: line count, price sum and freight sum (map-side partial aggregation)."""
    return items.groupBy("order_id").agg(
        F.count("order_item_id").alias("items_count"),
        money_sum("price").alias("items_gross_revenue"),
        money_sum("freight_value").alias("freight_total"),
    )


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """Per order: paid value, largest instalment count and a 0/1 card flag."""
    return payments.groupBy("order_id").agg(
        money_sum("payment_value").alias("payments_total_value"),
        F.max("payment_installments").alias("payments_installments_max"),
        F.max(F.when(F.col("payment_type") == "credit_card", 1).otherwise(0))
        .alias("credit_card_used_flag"),
    )


def order_measures(orders: DataFrame, items: DataFrame, payments: DataFrame,
                   start: dt.date = DEFAULT_CALENDAR_START,
                   end: dt.date = DEFAULT_CALENDAR_END) -> DataFrame:
    """``fact_orders`` without ``order_key``: one row per order with keys and totals.

    The measures built on the order fact never need the dense key, so they use
    this and skip the numbering pass.
    """
    start, end = as_date(start), as_date(end)
    zero = F.lit(0).cast(MONEY)
    base = orders.select(
        "order_id", "customer_id",
        calendar_key("order_purchase_timestamp", start, end).alias("purchase_date_key"),
        calendar_key("order_approved_at", start, end).alias("approved_date_key"),
        calendar_key("order_delivered_carrier_date", start, end).alias("delivered_carrier_date_key"),
        calendar_key("order_delivered_customer_date", start, end).alias("delivered_customer_date_key"),
        calendar_key("order_estimated_delivery_date", start, end).alias("estimated_delivery_date_key"),
        "order_status",
    )
    return (
        base.join(order_item_totals(items), "order_id", "left")
        .join(order_payment_totals(payments), "order_id", "left")
        .select(
            "order_id", "customer_id", "purchase_date_key", "approved_date_key",
            "delivered_carrier_date_key", "delivered_customer_date_key",
            "estimated_delivery_date_key", "order_status",
            F.coalesce("items_count", F.lit(0)).cast("bigint").alias("items_count"),
            F.coalesce("items_gross_revenue", zero).alias("items_gross_revenue"),
            F.coalesce("freight_total", zero).alias("freight_total"),
            F.coalesce("payments_total_value", zero).alias("payments_total_value"),
            F.col("payments_installments_max").cast("bigint").alias("payments_installments_max"),
            F.coalesce("credit_card_used_flag", F.lit(0)).cast("int").alias("credit_card_used_flag"),
        )
    )


def fact_orders(orders: DataFrame, items: DataFrame, payments: DataFrame,
                start: dt.date = DEFAULT_CALENDAR_START,
                end: dt.date = DEFAULT_CALENDAR_END) -> DataFrame:
    """One row per order: five date keys, line and payment totals, dense ``order_key``.

    ``order_key`` numbers orders 1..N by ascending ``order_id``; see
    :mod:`bazaar.operators.ranking` for how that avoids a one-task window.
    """
    measures = order_measures(orders, items, payments, start, end)
    numbered = dense_row_number(measures, "order_id", "order_key",
                                keys=orders.select("order_id"))
    return numbered.select("order_key", *measures.columns)


def on_time(prefix: str = "") -> F.Column:
    """Delivered, both keys known, and delivered on or before the estimated day."""
    p = prefix
    return ((F.col(f"{p}order_status") == "delivered")
            & F.col(f"{p}delivered_customer_date_key").isNotNull()
            & F.col(f"{p}estimated_delivery_date_key").isNotNull()
            & (F.col(f"{p}delivered_customer_date_key") <= F.col(f"{p}estimated_delivery_date_key")))


def daily_order_totals(orders_fact: DataFrame) -> DataFrame:
    """Nine measures per purchase day; orders without a purchase key drop out.

    ``order_id`` is the fact's key, so counting rows counts distinct orders; the
    only distinct count left (customers) plans as a two-phase aggregate with no
    row expansion.
    """
    return (
        orders_fact.where(F.col("purchase_date_key").isNotNull())
        .groupBy(F.col("purchase_date_key").alias("date_key"))
        .agg(
            F.count(F.lit(1)).alias("orders_count"),
            F.sum("items_count").alias("items_sold_count"),
            money_sum("items_gross_revenue").alias("gross_revenue"),
            money_sum("freight_total").alias("freight_revenue"),
            F.count_distinct("customer_id").alias("unique_customers_count"),
            F.count_if(F.col("order_status") == "delivered").alias("delivered_orders_count"),
            F.count_if(F.col("order_status") == "canceled").alias("canceled_orders_count"),
            F.sum("credit_card_used_flag").alias("credit_card_orders_count"),
            F.count_if(on_time()).alias("delivered_on_time_count"),
        )
    )


COUNT_MEASURES = (
    "orders_count", "items_sold_count", "unique_customers_count", "delivered_orders_count",
    "canceled_orders_count", "credit_card_orders_count", "delivered_on_time_count",
)


def fact_daily_marketplace_kpis(orders_fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every calendar day with its purchase-day measures; empty days hold zeros.

    The daily aggregate has at most one row per calendar day (its keys come from
    the calendar range), so broadcasting it is bounded by the calendar length.
    """
    daily = daily_order_totals(orders_fact)
    zero = F.lit(0).cast(MONEY)
    joined = calendar.select("date_key", "full_date").join(F.broadcast(daily), "date_key", "left")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNT_MEASURES}
    return joined.select(
        "date_key", "full_date",
        counts["orders_count"], counts["items_sold_count"],
        F.coalesce("gross_revenue", zero).alias("gross_revenue"),
        F.coalesce("freight_revenue", zero).alias("freight_revenue"),
        counts["unique_customers_count"], counts["delivered_orders_count"],
        counts["canceled_orders_count"], counts["credit_card_orders_count"],
        counts["delivered_on_time_count"],
        ratio("gross_revenue", "orders_count").alias("avg_order_value"),
        ratio("delivered_on_time_count", "delivered_orders_count").alias("on_time_delivery_rate"),
    )
