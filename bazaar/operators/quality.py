"""Data-quality checks over silver, and the rows behind two of them.

Every check yields zero or one row ``(check_name, run_at, violation_count)``: a
passing check yields nothing. A failing emptiness check reports a count of 0,
so "failed" means "a row exists", not "count above zero".

Plan shape:

* emptiness reads at most one row per table (``limit(1)`` stops the scan);
* row rules on one table are fused into one aggregate, so each table is
  scanned once for all of its rules, then unpivoted into check rows;
* orphan checks first count child rows per reference value (map-side partial
  aggregation folds hot values such as the busiest seller), then anti-join the
  distinct values against the parent key; a NULL reference is an orphan.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType(), False),
    T.StructField("run_at", T.TimestampNTZType(), True),
    T.StructField("violation_count", T.LongType(), True),
])

# Emptiness checks: check name -> silver table it reads.
EMPTY_CHECKS = {
    "empty_customers": "customers",
    "empty_orders": "orders",
    "empty_order_items": "order_items",
    "empty_order_payments": "order_payments",
    "empty_products": "products",
    "empty_sellers": "sellers",
}

# Orphan checks by the key that both tables hold: check name -> (child table, parent table).
ORPHAN_CHECKS = {
    "customer_id": {"orphaned_orders_customer": ("orders", "customers")},
    "order_id": {
        "orphaned_orders_order_payment": ("orders", "order_payments"),
        "orphaned_order_items_order": ("order_items", "orders"),
        "orphaned_order_reviews_order": ("order_reviews", "orders"),
    },
    "product_id": {"orphaned_order_items_product": ("order_items", "products")},
    "seller_id": {"orphaned_order_items_seller": ("order_items", "sellers")},
}


def as_of_literal(as_of: dt.datetime) -> F.Column:
    return F.lit(as_of).cast("timestamp_ntz")


def empty_report(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], REPORT_SCHEMA)


def _check_row(name: str, count: F.Column, as_of: dt.datetime) -> list[F.Column]:
    return [F.lit(name).alias("check_name"), as_of_literal(as_of).alias("run_at"),
            count.cast("bigint").alias("violation_count")]


def empty_table_check(df: DataFrame, name: str, as_of: dt.datetime) -> DataFrame:
    """One row with count 0 when ``df`` has no rows; reads at most one row."""
    probe = df.select(F.lit(1).alias("_x")).limit(1).agg(F.count(F.lit(1)).alias("_n"))
    return probe.where(F.col("_n") == 0).select(*_check_row(name, F.col("_n"), as_of))


def quality_empty_tables(silver: dict[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """Flag each of the six core silver tables that holds no rows."""
    parts = [empty_table_check(silver[table], name, as_of) for name, table in EMPTY_CHECKS.items()]
    return reduce(DataFrame.unionByName, parts)


def _unpivot_positive(counts: DataFrame, names: list[str], as_of: dt.datetime) -> DataFrame:
    long = counts.unpivot([], names, "check_name", "violation_count")
    return long.where(F.col("violation_count") > 0).select(
        "check_name", as_of_literal(as_of).alias("run_at"),
        F.col("violation_count").cast("bigint").alias("violation_count"))


def orphan_counts(silver: dict[str, DataFrame], key: str,
                  checks: dict[str, tuple[str, str]]) -> DataFrame:
    """One row: per check the child rows whose ``key`` matches no parent row (NULL included).

    The tables are counted per key value together, so each is read once however many
    checks use it, and a value held by many rows is added up before the shuffle.
    """
    tables = sorted({table for pair in checks.values() for table in pair})
    keys = reduce(DataFrame.unionByName, [
        silver[table].select(F.col(key).alias("_key"), F.lit(table).alias("_table")) for table in tables])
    rows = keys.groupBy("_key").agg(*[F.count_if(F.col("_table") == table).alias(table) for table in tables])
    return rows.agg(*[
        F.coalesce(F.sum(F.when(F.col("_key").isNull() | (F.col(parent) == 0), F.col(child))), F.lit(0)).alias(name)
        for name, (child, parent) in checks.items()])


def quality_orphan_references(silver: dict[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """Counts of rows whose reference finds no parent, one row per failing check."""
    return reduce(DataFrame.unionByName, [
        _unpivot_positive(orphan_counts(silver, key, checks), list(checks), as_of)
        for key, checks in ORPHAN_CHECKS.items()])


def quality_order_rules(silver: dict[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """Counts of rows breaking the five value rules; NULL comparisons never count."""
    orders, items, reviews = silver["orders"], silver["order_items"], silver["order_reviews"]
    order_counts = orders.agg(
        F.count_if(F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp"))
        .alias("orders_delivered_before_purchase"),
        F.count_if(F.col("order_purchase_timestamp") > as_of_literal(as_of)).alias("orders_in_future"),
    )
    early = early_reviews(reviews, orders).agg(
        F.count(F.lit(1)).alias("reviews_before_order_purchase"))
    item_counts = items.agg(
        F.count_if(F.col("price") <= 0).alias("negative_or_zero_price"),
        F.count_if(F.col("freight_value") < 0).alias("negative_freight_value"),
    )
    return reduce(DataFrame.unionByName, [
        _unpivot_positive(order_counts, ["orders_delivered_before_purchase", "orders_in_future"], as_of),
        _unpivot_positive(early, ["reviews_before_order_purchase"], as_of),
        _unpivot_positive(item_counts, ["negative_or_zero_price", "negative_freight_value"], as_of),
    ])


def quality_report(silver: dict[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """All seventeen checks under one run time."""
    return reduce(DataFrame.unionByName, [
        quality_empty_tables(silver, as_of),
        quality_orphan_references(silver, as_of),
        quality_order_rules(silver, as_of),
    ])


def orders_without_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders with no payment row: the rows behind ``orphaned_orders_order_payment``."""
    return orders.join(payments.select("order_id"), "order_id", "left_anti")


def early_reviews(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Reviews created on a day before their order's purchase day."""
    o = orders.select("order_id", "order_purchase_timestamp")
    r = reviews.select("review_id", "order_id", "review_creation_date", "review_comment_message")
    return r.join(o, "order_id").where(
        F.to_date("review_creation_date") < F.to_date("order_purchase_timestamp")
    ).select("review_id", "order_id", "review_creation_date", "review_comment_message",
             "order_purchase_timestamp")


def event_quality_checks(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Missing event types, duplicate events and missing user ids of an activity stream.

    Duplicates are rows beyond the first per (user, day of ``ts``, event type),
    NULLs grouping together; the grouped count aggregates map-side first.
    """
    blank_type = F.col("event_type").isNull() | F.col("event_type").rlike(r"^(?U)\s*$")
    row_checks = events.agg(
        F.count_if(blank_type).alias("missing_event_types"),
        F.count_if(F.col("user_id").isNull()).alias("missing_user_ids"),
    )
    groups = events.groupBy("user_id", F.to_date("ts").alias("_day"), "event_type").agg(
        F.count(F.lit(1)).alias("_rows"))
    dupes = groups.agg(F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0)).alias("duplicate_events"))
    return reduce(DataFrame.unionByName, [
        _unpivot_positive(row_checks, ["missing_event_types", "missing_user_ids"], as_of),
        _unpivot_positive(dupes, ["duplicate_events"], as_of),
    ])
