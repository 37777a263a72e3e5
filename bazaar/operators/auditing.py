"""Accounting for rows: what the gold facts leave out, and which silver rows break a check."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.dates import calendar_key
from bazaar.functions.money import MONEY, money_sum
from bazaar.operators.gold import order_item_totals
from bazaar.operators.quality import ORPHAN_CHECKS, as_of_literal


def _outcomes(rows: DataFrame, table_name: str, dates: list[str], amount: Column,
              start: dt.date, end: dt.date, has_order: Column | None = None) -> DataFrame:
    """Rows and amount of one gold table per outcome; ``dates`` are the days its rows need."""
    missing = reduce(Column.__or__, [F.col(d).isNull() for d in dates])
    off_calendar = reduce(Column.__or__, [calendar_key(d, start, end).isNull() for d in dates])
    outcome = F.when(missing, "date_missing").when(off_calendar, "date_off_calendar").otherwise("kept")
    if has_order is not None:
        outcome = F.when(has_order, outcome).otherwise("no_order")
    return rows.groupBy(F.lit(table_name).alias("table_name"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("rows_count"), money_sum(amount).alias("amount"))


def gold_row_reconciliation(silver: Mapping[str, DataFrame], start: dt.date, end: dt.date) -> DataFrame:
    """How many silver rows, and how much money, each gold fact keeps or leaves out, and why.

    The first outcome that applies counts: ``no_order``, ``date_missing``,
    ``date_off_calendar``, ``kept``.
    """
    orders = silver["orders"].select("order_id", "order_purchase_timestamp", "order_approved_at",
                                     F.lit(True).alias("_known"))
    known = F.col("_known").isNotNull()
    lines = silver["order_items"].select("order_id", "shipping_limit_date", "price")
    payments = silver["order_payments"].select("order_id", "payment_value")
    revenue = order_item_totals(silver["order_items"]).select("order_id", "items_gross_revenue")
    return reduce(DataFrame.unionByName, [
        _outcomes(lines.join(orders, "order_id", "left"), "fact_order_items",
                  ["order_purchase_timestamp", "shipping_limit_date"], F.col("price"), start, end, known),
        _outcomes(payments.join(orders, "order_id", "left"), "fact_order_payments",
                  ["order_approved_at"], F.col("payment_value"), start, end, known),
        _outcomes(silver["order_reviews"], "fact_order_reviews",
                  ["review_creation_date", "review_answer_timestamp"], F.lit(None).cast(MONEY), start, end),
        _outcomes(orders.join(revenue, "order_id", "left"), "fact_daily_marketplace_kpis",
                  ["order_purchase_timestamp"],
                  F.coalesce("items_gross_revenue", F.lit(0).cast(MONEY)), start, end),
    ])


def _value_rules(as_of: dt.datetime) -> dict[str, dict[str, Column]]:
    """Per silver table, the value checks as conditions that a bad row meets."""
    return {
        "orders": {
            "orders_delivered_before_purchase":
                F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp"),
            "orders_in_future": F.col("order_purchase_timestamp") > as_of_literal(as_of),
        },
        "order_items": {
            "negative_or_zero_price": F.col("price") <= 0,
            "negative_freight_value": F.col("freight_value") < 0,
        },
        "order_reviews": {
            "reviews_before_order_purchase": F.to_date("review_creation_date") < F.col("_purchase_day"),
        },
    }


def with_broken_checks(silver: Mapping[str, DataFrame], table: str, as_of: dt.datetime) -> DataFrame:
    """All rows of ``orders``, ``order_items`` or ``order_reviews`` with the checks that each breaks.

    ``broken_checks`` is an empty array for a clean row. Parents are reduced to their
    distinct keys first, so a row is never repeated by its references.
    """
    rows, checks = silver[table], dict(_value_rules(as_of)[table])
    for key, references in ORPHAN_CHECKS.items():
        for name, (child, parent) in references.items():
            if child == table:
                keys = silver[parent].groupBy(key).agg(F.lit(True).alias(f"_{name}"))
                rows = rows.join(keys, key, "left")
                checks[name] = F.col(f"_{name}").isNull()
    if table == "order_reviews":
        days = silver["orders"].groupBy("order_id").agg(
            F.max(F.to_date("order_purchase_timestamp")).alias("_purchase_day"))
        rows = rows.join(days, "order_id", "left")
    broken = F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in checks.items()]))
    return rows.select(*silver[table].columns, broken.alias("broken_checks"))


def quarantined_checks(quarantined: DataFrame, table: str) -> DataFrame:
    """One row per quarantined row and check that it breaks, with the row's keys."""
    def key(name: str, kind: str) -> Column:
        return (F.col(name) if name in quarantined.columns else F.lit(None)).cast(kind).alias(name)

    return quarantined.select(
        F.explode("broken_checks").alias("check_name"), F.lit(table).alias("table_name"),
        key("order_id", "string"), key("order_item_id", "bigint"), key("review_id", "string"))
