"""Dashboard measures over the gold star schema.

Shared definitions:

* revenue is the sum of line prices, without freight, cancelled orders included;
* the on-time rule is :func:`bazaar.operators.gold.on_time`; rates are ratios of
  totals, never means of daily rates;
* a month is the first day of the month;
* a person is ``customer_unique_id`` of the order's customer record.

The order fact has exactly one row per order, so orders are counted with
``count(*)``; that leaves at most one distinct count per aggregate, which Spark
plans as a two-phase aggregate without row expansion.

Shape rules followed throughout: reduce each side to the grain of the measure
before joining (so nothing multiplies), aggregate map-side before shuffling hot
keys (one seller holds a tenth of all lines, one state a quarter of customers),
and compute shares against totals taken as scalar subqueries (``scalar()``:
evaluated once, no join). Windows without a partition run only over results whose size is
bounded by a calendar or by the number of places, never by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.dates import key_to_date, month_start
from bazaar.functions.money import MONEY, money_sum, ratio
from bazaar.operators.gold import on_time

UNKNOWN_CATEGORY = "unknown"


def dated_orders(orders_fact: DataFrame) -> DataFrame:
    """Orders whose purchase day is on the calendar."""
    return orders_fact.where(F.col("purchase_date_key").isNotNull())


def orders_with_person(orders_fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Dated orders that match a customer record, with that record's person and place."""
    people = customers.select("customer_id", "customer_unique_id", "customer_state",
                              "customer_zip_code_prefix")
    return dated_orders(orders_fact).join(people, "customer_id")


def executive_kpis(orders_fact: DataFrame, customers: DataFrame,
                   include_freight: bool = False) -> DataFrame:
    """One headline row: revenue, orders, persons, order value and on-time rate."""
    o = dated_orders(orders_fact)
    people = customers.select("customer_id", "customer_unique_id")
    revenue = F.col("items_gross_revenue")
    if include_freight:
        revenue = (revenue + F.col("freight_total")).cast(MONEY)
    totals = (
        o.join(people, "customer_id", "left")
        .agg(
            money_sum(revenue).alias("gross_revenue"),
            F.count(F.lit(1)).alias("orders_count"),
            F.count_distinct("customer_unique_id").alias("customers_count"),
            F.count_if(on_time()).alias("_on_time"),
            F.count_if(F.col("order_status") == "delivered").alias("_delivered"),
        )
    )
    zero = F.lit(0).cast(MONEY)
    return totals.select(
        F.coalesce("gross_revenue", zero).alias("gross_revenue"),
        F.col("orders_count").cast("bigint").alias("orders_count"),
        F.col("customers_count").cast("bigint").alias("customers_count"),
        ratio("gross_revenue", "orders_count").alias("avg_order_value"),
        ratio("_on_time", "_delivered").alias("on_time_delivery_rate"),
    )


def revenue_by_month(daily_kpis: DataFrame) -> DataFrame:
    """Monthly revenue and orders from the daily KPI table (months without orders stay)."""
    return (
        daily_kpis.groupBy(month_start("full_date").alias("month"))
        .agg(money_sum("gross_revenue").alias("gross_revenue"),
             F.sum("orders_count").cast("bigint").alias("orders_count"))
    )


def revenue_by_month_of_year(daily_kpis: DataFrame) -> DataFrame:
    """Revenue and orders per month number, pooling years."""
    agg = (
        daily_kpis.groupBy(F.month("full_date").alias("month_of_year"))
        .agg(money_sum("gross_revenue").alias("gross_revenue"),
             F.sum("orders_count").cast("bigint").alias("orders_count"))
    )
    return agg.select(
        F.col("month_of_year").cast("int").alias("month_of_year"),
        F.date_format(F.make_date(F.lit(2000), F.col("month_of_year"), F.lit(1)), "MMMM")
        .alias("month_name"),
        "gross_revenue", "orders_count",
    )


def product_categories(products_dim: DataFrame) -> DataFrame:
    """One English category per product (a repeated product keeps one name)."""
    return products_dim.groupBy("product_id").agg(
        F.max("product_category_name_en").alias("category"))


def _top_k(df: DataFrame, order_cols: list, k: int) -> DataFrame:
    """First ``k`` rows in order with ``rank`` 1..k.

    ``orderBy().limit(k)`` plans as a per-partition top-k plus a merge of k rows
    per partition; the numbering window then runs over k rows only.
    """
    top = df.orderBy(*order_cols).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order_cols)).cast("int"))


def top_categories(items_fact: DataFrame, products_dim: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` English categories by line revenue; unknown products count as 'unknown'."""
    per_product = items_fact.groupBy("product_id").agg(
        money_sum("price").alias("gross_revenue"), F.count(F.lit(1)).alias("lines_count"))
    cats = product_categories(products_dim)
    by_cat = (
        per_product.join(cats, "product_id", "left")
        .groupBy(F.coalesce("category", F.lit(UNKNOWN_CATEGORY)).alias("category"))
        .agg(money_sum("gross_revenue").alias("gross_revenue"),
             F.sum("lines_count").cast("bigint").alias("lines_count"))
    )
    ranked = _top_k(by_cat, [F.desc("gross_revenue"), F.asc("category")], k)
    return ranked.select("rank", "category", "gross_revenue", "lines_count")


def clean_city(c: str) -> F.Column:
    """City text trimmed of surrounding white space and lower-cased; accents kept."""
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


def top_seller_cities(items_fact: DataFrame, sellers: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` seller places (state, city) by line revenue, with selling sellers.

    Lines are summed per seller first, which folds the hot seller's lines into
    one row per task before anything is shuffled or joined.
    """
    per_seller = items_fact.groupBy("seller_id").agg(money_sum("price").alias("revenue"))
    places = sellers.select("seller_id", "seller_state", clean_city("seller_city").alias("seller_city"))
    by_place = (
        per_seller.join(places, "seller_id")
        .groupBy("seller_state", "seller_city")
        .agg(money_sum("revenue").alias("gross_revenue"),
             F.count_distinct("seller_id").alias("sellers_count"))
    )
    ranked = _top_k(by_place, [F.desc("gross_revenue"), F.asc("seller_state"),
                               F.asc("seller_city")], k)
    return ranked.select("rank", "seller_state", "seller_city", "gross_revenue",
                         F.col("sellers_count").cast("bigint").alias("sellers_count"))


def person_months(orders_fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (person, active month) pairs with the person's first month.

    After the distinct step a person has at most one row per month, so the
    per-person window is bounded by the calendar however many orders they place.
    """
    active = (
        orders_with_person(orders_fact, customers)
        .select("customer_unique_id",
                F.trunc(key_to_date("purchase_date_key"), "month").alias("month"))
        .distinct()
    )
    first = Window.partitionBy("customer_unique_id")
    return active.withColumn("first_month", F.min("month").over(first))


def new_vs_returning_customers(orders_fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Active persons per month, split into first-month (new) and returning persons."""
    pm = person_months(orders_fact, customers)
    return pm.groupBy("month").agg(
        F.count_if(F.col("month") == F.col("first_month")).alias("new_customers"),
        F.count_if(F.col("month") > F.col("first_month")).alias("returning_customers"),
    )


def orders_by_person(orders_fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Dated orders per person (the order fact has one row per order)."""
    return orders_with_person(orders_fact, customers).groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"))


def orders_per_customer(orders_fact: DataFrame, customers: DataFrame) -> DataFrame:
    """How many persons placed each number of orders."""
    return (
        orders_by_person(orders_fact, customers)
        .groupBy(F.col("orders").cast("bigint").alias("orders_per_person"))
        .agg(F.count(F.lit(1)).alias("persons"))
    )


def repeat_purchase_rate(orders_fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Persons, persons with two or more orders, and their share."""
    totals = orders_by_person(orders_fact, customers).agg(
        F.count(F.lit(1)).alias("persons"),
        F.count_if(F.col("orders") >= 2).alias("repeat_persons"),
    )
    return totals.select(
        F.col("persons").cast("bigint").alias("persons"),
        F.col("repeat_persons").cast("bigint").alias("repeat_persons"),
        ratio("repeat_persons", "persons").alias("repeat_rate"),
    )


def revenue_by_customer_state(orders_fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, orders, share of revenue and rank (1, 2, 2, 4) per customer state."""
    per_state = orders_with_person(orders_fact, customers).groupBy("customer_state").agg(
        money_sum("items_gross_revenue").alias("gross_revenue"),
        F.count(F.lit(1)).alias("orders_count"),
    )
    total = per_state.agg(F.sum("gross_revenue")).scalar()
    by_revenue = Window.orderBy(F.desc("gross_revenue"))
    return per_state.select(
        "customer_state", "gross_revenue",
        F.col("orders_count").cast("bigint").alias("orders_count"),
        ratio("gross_revenue", total).alias("revenue_share"),
        F.rank().over(by_revenue).cast("int").alias("revenue_rank"),
    )


def cohort_retention(orders_fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Persons of each first-month cohort active 0, 1, 2, ... months later."""
    pm = person_months(orders_fact, customers).withColumn(
        "months_since",
        F.months_between("month", "first_month").cast("int"))
    activity = pm.groupBy(F.col("first_month").alias("cohort_month"), "months_since").agg(
        F.count(F.lit(1)).alias("active_customers"))
    sizes = activity.where(F.col("months_since") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size"))
    return activity.join(sizes, "cohort_month").select(
        "cohort_month", "months_since",
        F.col("active_customers").cast("bigint").alias("active_customers"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        ratio("active_customers", "cohort_size").alias("retention"),
    )


def geolocation_prefix_centroids(geolocation: DataFrame) -> DataFrame:
    """One mean coordinate per zip prefix, repeated samples counted each time."""
    return geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.count(F.lit(1)).alias("sample_count"),
        F.avg("geolocation_lat").alias("lat"),
        F.avg("geolocation_lng").alias("lng"),
    )


def customer_geo_demand(orders_fact: DataFrame, customers: DataFrame,
                        geolocation: DataFrame) -> DataFrame:
    """Orders, persons and revenue per customer zip prefix, at the prefix's mean coordinate.

    Geolocation is reduced to one row per prefix before the join, so repeated
    samples never multiply orders.
    """
    demand = orders_with_person(orders_fact, customers).groupBy(
        F.col("customer_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.count_distinct("customer_unique_id").alias("persons"),
        money_sum("items_gross_revenue").alias("gross_revenue"),
    )
    centroids = geolocation_prefix_centroids(geolocation).select("zip_code_prefix", "lat", "lng")
    return demand.join(centroids, "zip_code_prefix", "left").select(
        "zip_code_prefix",
        F.col("orders_count").cast("bigint").alias("orders_count"),
        F.col("persons").cast("bigint").alias("persons"),
        "gross_revenue", "lat", "lng",
    )


def delivery_days_by_state(orders_fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean calendar days from purchase to delivery per customer state (delivered orders)."""
    delivered = orders_with_person(orders_fact, customers).where(
        (F.col("order_status") == "delivered")
        & F.col("delivered_customer_date_key").isNotNull())
    days = F.datediff(key_to_date("delivered_customer_date_key"), key_to_date("purchase_date_key"))
    return delivered.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg(days.cast("double")).alias("avg_delivery_days"),
    )


def order_seller_states(items_fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """Distinct (order, seller state) pairs over lines whose seller is known.

    Lines are first reduced to distinct (order, seller) pairs, so an order's many
    lines with one seller become one row before the join to sellers.
    """
    pairs = items_fact.select("order_id", "seller_id").distinct()
    return pairs.join(sellers.select("seller_id", "seller_state"), "seller_id").select(
        "order_id", "seller_state").distinct()


def seller_on_time_rate(orders_fact: DataFrame, items_fact: DataFrame,
                        sellers: DataFrame, by: str = "seller_state") -> DataFrame:
    """Delivered orders, on-time orders, rate and gap to the overall rate per seller group.

    ``by`` is ``seller_state`` (default) or ``seller_id``. An order counts once
    in every group one of its lines belongs to. The overall rate is taken over
    the distinct delivered orders with at least one line of a known seller.
    """
    if by not in ("seller_state", "seller_id"):
        raise ValueError(f"by must be seller_state or seller_id, not {by!r}")
    per_order = (
        items_fact.select("order_id", "seller_id").distinct()
        .join(sellers.select("seller_id", "seller_state"), "seller_id")
        .groupBy("order_id").agg(F.collect_set(F.struct(by)).alias("groups"))
    )
    delivered = orders_fact.where(F.col("order_status") == "delivered").select(
        "order_id", on_time().alias("on_time"))
    # Few combinations of groups occur, so both totals below read a small table.
    combinations = per_order.join(delivered, "order_id").groupBy(
        F.array_sort("groups").alias("groups")).agg(
        F.count(F.lit(1)).alias("delivered"), F.count_if("on_time").alias("on_time"))
    overall = combinations.agg(ratio(F.sum("on_time"), F.sum("delivered"))).scalar()
    per_group = combinations.select(F.inline("groups"), "delivered", "on_time").groupBy(by).agg(
        F.sum("delivered").alias("delivered_orders"), F.sum("on_time").alias("on_time_orders"))
    return per_group.select(
        by, "delivered_orders", "on_time_orders",
        ratio("on_time_orders", "delivered_orders").alias("on_time_rate"),
        (ratio("on_time_orders", "delivered_orders") - overall).alias("rate_gap"),
    )


def delivery_performance_by_route(orders_fact: DataFrame, items_fact: DataFrame,
                                  sellers: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders, mean delivery days and late share per (seller state, customer state).

    Orders count when delivered with purchase, delivery and estimated days all
    on the calendar; an order shipped from two seller states counts on both
    routes. Delivery days are calendar days from purchase to delivery; late
    means delivered on a day after the estimated day.
    """
    delivered = dated_orders(orders_fact).where(
        (F.col("order_status") == "delivered")
        & F.col("delivered_customer_date_key").isNotNull()
        & F.col("estimated_delivery_date_key").isNotNull()
    ).select(
        "order_id", "customer_id",
        F.datediff(key_to_date("delivered_customer_date_key"),
                   key_to_date("purchase_date_key")).alias("days"),
        (F.col("delivered_customer_date_key") > F.col("estimated_delivery_date_key"))
        .alias("late"))
    routes = (
        order_seller_states(items_fact, sellers)
        .join(delivered, "order_id")
        .join(customers.select("customer_id", "customer_state"), "customer_id")
    )
    agg = routes.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg(F.col("days").cast("double")).alias("avg_delivery_days"),
        F.count_if("late").alias("_late"),
    )
    return agg.select("seller_state", "customer_state",
                      F.col("delivered_orders").cast("bigint").alias("delivered_orders"),
                      "avg_delivery_days",
                      ratio("_late", "delivered_orders").alias("late_share"))


def _cancellation(grouped: DataFrame, key: str) -> DataFrame:
    agg = grouped.groupBy(key).agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.count_if(F.col("order_status") == "canceled").alias("canceled_orders"),
    )
    return agg.select(
        key,
        F.col("orders_count").cast("bigint").alias("orders_count"),
        F.col("canceled_orders").cast("bigint").alias("canceled_orders"),
        ratio("canceled_orders", "orders_count").alias("cancellation_rate"),
    )


def cancellation_by_state(orders_fact: DataFrame, items_fact: DataFrame,
                          sellers: DataFrame) -> DataFrame:
    """Cancelled share of the orders selling from each seller state."""
    states = order_seller_states(items_fact, sellers).join(
        orders_fact.select("order_id", "order_status"), "order_id")
    return _cancellation(states, "seller_state")


def cancellation_by_customer_state(orders_fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Cancelled share of dated orders per customer state."""
    return _cancellation(orders_with_person(orders_fact, customers), "customer_state")


def delivery_status(prefix: str = "") -> F.Column:
    """'on_time', 'late' or 'unknown' under the on-time rule."""
    p = prefix
    known = ((F.col(f"{p}order_status") == "delivered")
             & F.col(f"{p}delivered_customer_date_key").isNotNull()
             & F.col(f"{p}estimated_delivery_date_key").isNotNull())
    late = known & (F.col(f"{p}delivered_customer_date_key") > F.col(f"{p}estimated_delivery_date_key"))
    return (F.when(on_time(p), F.lit("on_time"))
            .when(late, F.lit("late"))
            .otherwise(F.lit("unknown")))


def review_score_by_delivery(reviews_fact: DataFrame, orders_fact: DataFrame) -> DataFrame:
    """Review count and mean score for on-time, late and unknown deliveries."""
    o = orders_fact.select("order_id", "order_status", "delivered_customer_date_key",
                           "estimated_delivery_date_key")
    return (
        reviews_fact.select("order_id", "review_score").join(o, "order_id", "left")
        .groupBy(delivery_status().alias("delivery_status"))
        .agg(F.count(F.lit(1)).alias("reviews_count"),
             F.avg(F.col("review_score").cast("double")).alias("avg_review_score"))
    )


def _payment_mix(payments_fact: DataFrame, period: list[str]) -> DataFrame:
    """Orders, paid value and share of the period's paid orders per payment type.

    Payments are reduced once to one row per order and type. The first of an order's
    types also counts the order itself, which gives the divisor without a second
    distinct count; the last window runs over the payment types of a period.
    """
    types = payments_fact.groupBy(*period, "order_id", "payment_type").agg(
        money_sum("payment_value").alias("payment_value"))
    of_order = Window.partitionBy(*period, "order_id").orderBy("payment_type")
    per_type = (
        types.withColumn("_first", F.row_number().over(of_order) == 1)
        .groupBy(*period, "payment_type")
        .agg(F.count(F.lit(1)).alias("orders_count"),
             money_sum("payment_value").alias("payment_value"),
             F.count_if("_first").alias("_orders"))
    )
    return per_type.select(
        *period, "payment_type", "orders_count", "payment_value",
        ratio("orders_count", F.sum("_orders").over(Window.partitionBy(*period)))
        .alias("order_share"),
    )


def payment_type_share(payments_fact: DataFrame) -> DataFrame:
    """Orders, paid value and share of paid orders per payment type."""
    return _payment_mix(payments_fact, [])


def payment_mix_by_month(payments_fact: DataFrame) -> DataFrame:
    """Payment type mix per approval month, with the share of the month's paid orders."""
    month = F.trunc(key_to_date("order_approved_at"), "month")
    return _payment_mix(payments_fact.withColumn("month", month), ["month"])


def cancellation_by_payment_type(payments_fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Cancelled share of the (approved) orders that used each payment type."""
    used = payments_fact.select("order_id", "payment_type").distinct().join(
        orders.select("order_id", "order_status"), "order_id")
    return _cancellation(used, "payment_type")


def installments_vs_order_value(orders_fact: DataFrame) -> DataFrame:
    """Orders and mean order value per largest instalment count."""
    o = dated_orders(orders_fact).where(F.col("payments_installments_max").isNotNull())
    agg = o.groupBy("payments_installments_max").agg(
        F.count(F.lit(1)).alias("orders_count"),
        money_sum("items_gross_revenue").alias("_revenue"),
    )
    return agg.select(
        "payments_installments_max",
        F.col("orders_count").cast("bigint").alias("orders_count"),
        ratio("_revenue", "orders_count").alias("avg_order_value"),
    )
