"""Silver layer: typed one-to-one copies of the raw exports.

No row is filtered, merged or deduplicated here. Typing is a single projection
per table, so each silver table is a narrow, shuffle-free transformation of its
raw scan. Four tables carry a primary key that must hold before silver is
written; ``primary_key_violations`` lists what breaks it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.dates import parse_timestamp
from bazaar.functions.money import to_money
from bazaar.schemas import RAW_SCHEMAS

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# Raw product column -> silver integer column (two raw names are misspelt).
PRODUCT_MEASURES = (
    ("product_name_lenght", "product_name_length"),
    ("product_description_lenght", "product_description_length"),
    ("product_photos_qty", "product_photos_qty"),
    ("product_weight_g", "product_weight_g"),
    ("product_length_cm", "product_length_cm"),
    ("product_height_cm", "product_height_cm"),
    ("product_width_cm", "product_width_cm"),
)


def undeclared(raw: DataFrame, name: str) -> list[Column]:
    """The columns of a raw table beyond its declared ones, as they are."""
    declared = RAW_SCHEMAS[name].names
    return [F.col(f"`{c}`") for c in raw.columns if c not in declared]


def silver_orders(raw: DataFrame) -> DataFrame:
    """Orders with the five lifecycle timestamps parsed."""
    return raw.select(
        "order_id", "customer_id", "order_status",
        *[parse_timestamp(c, c).alias(c) for c in ORDER_TIMESTAMPS],
    )


def silver_order_items(raw: DataFrame) -> DataFrame:
    """Order lines: parsed shipping limit and exact money."""
    return raw.select(
        "order_id",
        F.col("order_item_id").cast("bigint").alias("order_item_id"),
        "product_id", "seller_id",
        parse_timestamp("shipping_limit_date", "shipping_limit_date").alias("shipping_limit_date"),
        to_money("price").alias("price"),
        to_money("freight_value").alias("freight_value"),
    )


def silver_order_payments(raw: DataFrame) -> DataFrame:
    """Payments with exact amounts; every column kept."""
    return raw.select(
        "order_id",
        F.col("payment_sequential").cast("bigint").alias("payment_sequential"),
        "payment_type",
        F.col("payment_installments").cast("bigint").alias("payment_installments"),
        to_money("payment_value").alias("payment_value"),
        *undeclared(raw, "order_payments"),
    )


def silver_order_reviews(raw: DataFrame) -> DataFrame:
    """Reviews with parsed creation and answer times; text untouched."""
    return raw.select(
        "review_id", "order_id",
        F.col("review_score").cast("bigint").alias("review_score"),
        "review_comment_title", "review_comment_message",
        parse_timestamp("review_creation_date", "review_creation_date").alias("review_creation_date"),
        parse_timestamp("review_answer_timestamp", "review_answer_timestamp").alias(
            "review_answer_timestamp"),
    )


def silver_products(raw: DataFrame) -> DataFrame:
    """Products with the measures rounded half to even into integers."""
    return raw.select(
        "product_id", "product_category_name",
        *[F.bround(F.col(src)).cast("int").alias(dst) for src, dst in PRODUCT_MEASURES],
    )


def silver_customers(raw: DataFrame) -> DataFrame:
    """Customer records as given."""
    return raw.select(
        "customer_id", "customer_unique_id",
        F.col("customer_zip_code_prefix").cast("bigint").alias("customer_zip_code_prefix"),
        "customer_city", "customer_state", *undeclared(raw, "customers"),
    )


def silver_sellers(raw: DataFrame) -> DataFrame:
    """Seller records as given."""
    return raw.select(
        "seller_id",
        F.col("seller_zip_code_prefix").cast("bigint").alias("seller_zip_code_prefix"),
        "seller_city", "seller_state", *undeclared(raw, "sellers"),
    )


def silver_geolocation(raw: DataFrame) -> DataFrame:
    """Coordinate samples as given, repeated rows included."""
    return raw.select(
        F.col("geolocation_zip_code_prefix").cast("bigint").alias("geolocation_zip_code_prefix"),
        F.col("geolocation_lat").cast("double").alias("geolocation_lat"),
        F.col("geolocation_lng").cast("double").alias("geolocation_lng"),
        "geolocation_city", "geolocation_state", *undeclared(raw, "geolocation"),
    )


def silver_category_translation(raw: DataFrame) -> DataFrame:
    """Category name translation as given."""
    return raw.select("product_category_name", "product_category_name_english",
                      *undeclared(raw, "product_category_name_translation"))


SILVER_BUILDERS = {
    "market_orders": silver_orders,
    "order_items": silver_order_items,
    "order_payments": silver_order_payments,
    "order_reviews": silver_order_reviews,
    "customers": silver_customers,
    "sellers": silver_sellers,
    "products": silver_products,
    "product_category_name_translation": silver_category_translation,
    "geolocation": silver_geolocation,
}


def key_violations(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """NULL or repeated values of one key column of one table.

    ``groupBy(key).count()`` aggregates map-side first, so a hot key costs one
    partial row per task rather than a skewed shuffle partition.
    """
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("key_value").isNull() | (F.col("row_count") > 1)).select(
        F.lit(table_name).alias("table_name"),
        F.col("key_value").cast("string").alias("key_value"),
        F.col("row_count").cast("bigint").alias("row_count"),
    )


def primary_key_violations(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """Union of ``key_violations`` over ``{table_name: key}``; empty when all keys hold."""
    parts = [key_violations(tables[name], name, key) for name, key in keys.items()]
    return reduce(DataFrame.unionByName, parts)
