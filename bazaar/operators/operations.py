"""Reports on how the marketplace runs: open orders, causes of delay, returning customers, revenue shifts."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.dates import key_to_date
from bazaar.functions.money import MONEY, money_sum, ratio
from bazaar.operators.measures import UNKNOWN_CATEGORY, product_categories
from bazaar.operators.reports import late_deliveries

STAGES = ("awaiting_approval", "awaiting_carrier", "in_transit")
NEVER = dt.date(9999, 12, 31)


def daily_order_backlog(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Open orders at the end of each calendar day by the stage they wait in, and the overdue ones.

    An order changes the counts on the few days on which it enters or leaves a stage. These changes
    are summed per day and then added up along the calendar, so that no order is expanded into its
    open days. Orders that ended at an unknown time are left out: cancelled and unavailable ones, and
    delivered ones without a delivery time.
    """
    status = F.coalesce("order_status", F.lit(""))
    ended = status.isin("canceled", "unavailable") | (
        (status == "delivered") & F.col("order_delivered_customer_date").isNull())

    def day(column: str) -> Column:
        return F.coalesce(F.to_date(column), F.lit(NEVER))

    def within(value: Column) -> Column:
        """The day on which a stage begins: after the purchase, and at the delivery at the latest."""
        return F.least(F.greatest("bought", value), F.col("delivered"))

    dated = (orders.where(~ended & F.col("order_purchase_timestamp").isNotNull())
             .select(F.to_date("order_purchase_timestamp").alias("bought"), day("order_approved_at").alias("approved"),
                     day("order_delivered_carrier_date").alias("carried"),
                     day("order_delivered_customer_date").alias("delivered"),
                     F.date_add(F.coalesce(F.to_date("order_estimated_delivery_date"), F.date_sub(F.lit(NEVER), 1)), 1)
                     .alias("overdue"))
             .withColumn("delivered", F.greatest("bought", "delivered"))
             .withColumn("carried", within(F.col("carried"))).withColumn("overdue", within(F.col("overdue")))
             .withColumn("approved", F.least(within(F.col("approved")), F.col("carried"))))

    def change(at: str, enters: str | None, leaves: str | None) -> Column:
        return F.struct(F.col(at).alias("day"), *[F.lit((name == enters) - (name == leaves)).alias(name)
                                                  for name in (*STAGES, "overdue_orders")])

    changes = dated.select(F.inline(F.array(
        change("bought", STAGES[0], None), change("approved", STAGES[1], STAGES[0]),
        change("carried", STAGES[2], STAGES[1]), change("delivered", None, STAGES[2]),
        change("overdue", "overdue_orders", None), change("delivered", None, "overdue_orders"))))
    first = calendar.agg(F.min("full_date")).scalar()
    daily = changes.groupBy(F.greatest("day", first).alias("full_date")).agg(
        *[F.sum(name).alias(name) for name in (*STAGES, "overdue_orders")])
    # One row per calendar day: the window's size doesn't depend on the orders.
    so_far = Window.orderBy("date_key")
    counted = calendar.select("date_key", "full_date").join(F.broadcast(daily), "full_date", "left").select(
        "date_key", "full_date", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("bigint").alias(name)
                                   for name in (*STAGES, "overdue_orders")])
    return counted.select("date_key", "full_date", *STAGES, sum(map(F.col, STAGES[1:]), F.col(STAGES[0]))
                          .alias("open_orders"), "overdue_orders")


def late_delivery_causes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """For each seller, how many late orders its own hand-over, the carrier or both explain."""
    limits = items.where("seller_id IS NOT NULL").groupBy("order_id", "seller_id").agg(
        F.to_date(F.max("shipping_limit_date")).alias("limit"))
    late = late_deliveries(orders).select(
        "order_id", F.datediff("delivered_date", "estimated_date").alias("days_late"),
        F.to_date("order_delivered_carrier_date").alias("carried"))
    handover = F.greatest(F.lit(0), F.datediff("carried", "limit"))
    cause = (F.when(F.col("carried").isNull(), "cause_unknown").when(handover >= F.col("days_late"), "caused_by_seller")
             .when(handover > 0, "caused_by_both").otherwise("caused_by_carrier"))
    causes = ("caused_by_seller", "caused_by_carrier", "caused_by_both", "cause_unknown")
    return late.join(limits, "order_id").select("seller_id", cause.alias("cause")).groupBy("seller_id").agg(
        F.count("*").alias("late_orders"), *[F.count_if(F.col("cause") == c).alias(c) for c in causes])


def revenue_change_by_segment(items_fact: DataFrame, products_dim: DataFrame, customers: DataFrame,
                              sellers: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Each month's line revenue against the month before, for every mix of category and states.

    A NULL category or state stands for all of them. Lines are summed before each join and before they
    are expanded into the eight kinds of segments.
    """
    amounts = [F.sum("lines").alias("lines"), money_sum("revenue").alias("revenue")]
    month = F.trunc(key_to_date("order_purchase_date_key"), "month").alias("month")
    lines = (items_fact.select(month, "product_id", "seller_id", "customer_id", F.lit(1).alias("lines"),
                               F.col("price").alias("revenue"))
             .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
             .groupBy("month", "product_id", "seller_id", "customer_state").agg(*amounts)
             .join(product_categories(products_dim), "product_id", "left")
             .join(sellers.select("seller_id", "seller_state"), "seller_id", "left"))
    fixed = ["category", "customer_state", "seller_state"]
    base = lines.groupBy("month", *[F.coalesce(c, F.lit(UNKNOWN_CATEGORY)).alias(c) for c in fixed]).agg(*amounts)
    zero = F.lit(0).cast(MONEY)

    def counted(in_month: Column, now: bool) -> Column:
        pairs = [("gross_revenue", "revenue", zero, now), ("previous_revenue", "revenue", zero, not now),
                 ("lines_count", "lines", F.lit(0).cast("bigint"), now),
                 ("previous_lines", "lines", F.lit(0).cast("bigint"), not now)]
        return F.struct(in_month.alias("month"), *[(F.col(source) if used else none).alias(name)
                                                   for name, source, none, used in pairs])

    both = base.select(*fixed, F.inline(F.array(counted(F.col("month"), True),
                                                counted(F.add_months("month", 1), False))))
    both = both.where((F.col("month") > F.trunc(F.lit(start), "month")) & (F.col("month") <= F.lit(end)))
    segments = [["month", *some] for n in range(4) for some in combinations(fixed, n)]
    return both.groupingSets(segments, "month", *fixed).agg(
        money_sum("gross_revenue").alias("gross_revenue"), money_sum("previous_revenue").alias("previous_revenue"),
        (money_sum("gross_revenue") - money_sum("previous_revenue")).cast(MONEY).alias("revenue_change"),
        F.sum("lines_count").alias("lines_count"), F.sum("previous_lines").alias("previous_lines"))


def repeat_rate_by_first_order(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame,
                               customers: DataFrame, products_dim: DataFrame, within_days: int = 180) -> DataFrame:
    """How many persons order again in time, by what their first order was like.

    Persons whose first order is too recent to tell are left out. Only the first two orders of a
    person leave a task, so that busy persons weigh no more than others.
    """
    placed = orders.join(customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")
    order = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp", "order_id")
    first_two = placed.withColumn("place", F.row_number().over(order)).where("place <= 2")
    day, first = F.to_date("order_purchase_timestamp"), F.col("place") == 1
    status = (F.when((F.col("order_status") != "delivered") | F.col("order_delivered_customer_date").isNull(), "unknown")
              .when(F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date"), "late")
              .otherwise("on_time"))
    persons = first_two.groupBy("customer_unique_id").agg(
        F.max(F.when(first, F.col("order_id"))).alias("order_id"), F.min(day).alias("day"),
        F.max(F.when(~first, day)).alias("next_day"), F.max(F.when(first, status)).alias("delivery_status"),
        F.max(F.when(first, F.col("customer_state"))).alias("customer_state"))
    latest = placed.agg(F.max(day)).scalar()
    persons = persons.where(F.datediff(latest, "day") >= within_days).withColumn(
        "repeats", F.coalesce(F.datediff("next_day", "day") <= within_days, F.lit(False)))

    # The different values of an order: at most as many as scores, payment types or categories.
    categories = items.select("order_id", "product_id").join(product_categories(products_dim), "product_id", "left")
    for name, rows, value in (("review_score", reviews, F.col("review_score").cast("string")),
                              ("payment_type", payments, F.col("payment_type")),
                              ("category", categories, F.coalesce("category", F.lit(UNKNOWN_CATEGORY)))):
        persons = persons.join(rows.groupBy("order_id").agg(F.collect_set(value).alias(name)), "order_id", "left")

    def values(name: str, found: Column) -> Column:
        known = F.when(F.size(found) > 0, found).otherwise(F.array(F.lit("none")))
        return F.transform(known, lambda value: F.struct(F.lit(name).alias("factor"), value.alias("value")))

    factors = [values(name, F.col(name)) for name in ("review_score", "payment_type", "category")]
    factors += [values(name, F.array(name)) for name in ("delivery_status", "customer_state")]
    return persons.select("repeats", F.inline(F.concat(*factors))).groupBy("factor", "value").agg(
        F.count("*").alias("persons"), F.count_if("repeats").alias("repeat_persons")).select(
        "*", ratio("repeat_persons", "persons").alias("repeat_rate"))
