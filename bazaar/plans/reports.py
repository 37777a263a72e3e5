"""Ready-to-run jobs: each reads the raw exports of ``source_dir`` and returns a DataFrame.

Every job takes ``(spark, source_dir)`` plus optional parameters with the
documented defaults. The DataFrames are lazy: write them, or collect small ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from bazaar.functions.dates import DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START
from bazaar.operators import (
    approx, auditing, gold, measures, models, operations, places, quality, references, reports, silver,
)
from bazaar.plans import quarantine, warehouse
from bazaar.plans.marketplace import Marketplace
from bazaar.schemas import PRIMARY_KEYS, RAW_SCHEMAS
from bazaar.sources.tables import read_raw, read_table
from bazaar.streaming import expiring
from bazaar.streaming import orders as stream_orders
from bazaar.streaming import reviews as stream_reviews


def _m(spark: SparkSession, source_dir: str, start=DEFAULT_CALENDAR_START,
       end=DEFAULT_CALENDAR_END) -> Marketplace:
    return Marketplace(spark, source_dir, start, end)


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


# silver ---------------------------------------------------------------------
def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed orders: eight columns, five parsed lifecycle timestamps."""
    return silver.silver_orders(read_raw(spark, source_dir, "market_orders"))


def silver_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed order lines: parsed shipping limit, exact money."""
    return silver.silver_order_items(read_raw(spark, source_dir, "order_items"))


def silver_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed payments with exact amounts."""
    return silver.silver_order_payments(read_raw(spark, source_dir, "order_payments"))


def silver_order_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed reviews with parsed creation and answer times."""
    return silver.silver_order_reviews(read_raw(spark, source_dir, "order_reviews"))


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed products: fixed column names, integer measures."""
    return silver.silver_products(read_raw(spark, source_dir, "products"))


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer records as given."""
    return silver.silver_customers(read_raw(spark, source_dir, "customers"))


def silver_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller records as given."""
    return silver.silver_sellers(read_raw(spark, source_dir, "sellers"))


def silver_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coordinate samples as given."""
    return silver.silver_geolocation(read_raw(spark, source_dir, "geolocation"))


def silver_category_translation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category translation as given."""
    return silver.silver_category_translation(
        read_raw(spark, source_dir, "product_category_name_translation"))


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or repeated keys of orders, customers, products and sellers."""
    tables = {name: read_raw(spark, source_dir, name) for name in PRIMARY_KEYS}
    return silver.primary_key_violations(tables, PRIMARY_KEYS)


# gold -----------------------------------------------------------------------
def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension."""
    return gold.dim_customers(_m(spark, source_dir).customers)


def dim_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller dimension."""
    return gold.dim_sellers(_m(spark, source_dir).sellers)


def dim_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Geolocation dimension."""
    return gold.dim_geolocation(_m(spark, source_dir).geolocation)


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with their English category name."""
    return _m(spark, source_dir).dim_products


def fact_order_reviews(spark: SparkSession, source_dir: str, calendar_start=DEFAULT_CALENDAR_START,
                       calendar_end=DEFAULT_CALENDAR_END) -> DataFrame:
    """Review fact with creation and answer date keys."""
    return _m(spark, source_dir, calendar_start, calendar_end).fact_order_reviews


def fact_order_items(spark: SparkSession, source_dir: str, calendar_start=DEFAULT_CALENDAR_START,
                     calendar_end=DEFAULT_CALENDAR_END) -> DataFrame:
    """Order-line fact with purchase and shipping-limit keys."""
    return _m(spark, source_dir, calendar_start, calendar_end).fact_order_items


def fact_order_payments(spark: SparkSession, source_dir: str,
                        calendar_start=DEFAULT_CALENDAR_START,
                        calendar_end=DEFAULT_CALENDAR_END) -> DataFrame:
    """Payment fact with the approval date key."""
    return _m(spark, source_dir, calendar_start, calendar_end).fact_order_payments


def fact_orders(spark: SparkSession, source_dir: str, calendar_start=DEFAULT_CALENDAR_START,
                calendar_end=DEFAULT_CALENDAR_END) -> DataFrame:
    """Order fact: one row per order with keys, totals and a dense order key."""
    return _m(spark, source_dir, calendar_start, calendar_end).fact_orders


def fact_daily_marketplace_kpis(spark: SparkSession, source_dir: str,
                                calendar_start=DEFAULT_CALENDAR_START,
                                calendar_end=DEFAULT_CALENDAR_END) -> DataFrame:
    """Gap-free daily KPI table by purchase day."""
    return _m(spark, source_dir, calendar_start, calendar_end).fact_daily_marketplace_kpis


# quality --------------------------------------------------------------------
def quality_empty_tables(spark: SparkSession, source_dir: str,
                         as_of: dt.datetime | None = None) -> DataFrame:
    """One row per empty core silver table."""
    return quality.quality_empty_tables(_m(spark, source_dir).silver, as_of or _now())


def quality_orphan_references(spark: SparkSession, source_dir: str,
                              as_of: dt.datetime | None = None) -> DataFrame:
    """Counts of rows whose reference finds no parent."""
    return quality.quality_orphan_references(_m(spark, source_dir).silver, as_of or _now())


def quality_order_rules(spark: SparkSession, source_dir: str,
                        as_of: dt.datetime | None = None) -> DataFrame:
    """Counts of rows breaking the five value rules."""
    return quality.quality_order_rules(_m(spark, source_dir).silver, as_of or _now())


def quality_report(spark: SparkSession, source_dir: str,
                   as_of: dt.datetime | None = None) -> DataFrame:
    """All seventeen checks under one run time (not written)."""
    return quality.quality_report(_m(spark, source_dir).silver, as_of or _now())


def orders_without_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with no payment row."""
    m = _m(spark, source_dir)
    return quality.orders_without_payment(m.orders, m.payments)


def early_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews created on a day before their order's purchase day."""
    m = _m(spark, source_dir)
    return quality.early_reviews(m.reviews, m.orders)


def event_quality_checks(spark: SparkSession, source_dir: str,
                         as_of: dt.datetime | None = None) -> DataFrame:
    """Missing event types, duplicate events and missing user ids of the event stream."""
    return quality.event_quality_checks(read_table(spark, source_dir, "events"), as_of or _now())


# dashboard measures ---------------------------------------------------------
def executive_kpis(spark: SparkSession, source_dir: str, include_freight: bool = False,
                   calendar_start=DEFAULT_CALENDAR_START,
                   calendar_end=DEFAULT_CALENDAR_END) -> DataFrame:
    """Headline row: revenue, orders, persons, average order value, on-time rate."""
    m = _m(spark, source_dir, calendar_start, calendar_end)
    return measures.executive_kpis(m.order_measures, m.customers, include_freight)


def revenue_by_month(spark: SparkSession, source_dir: str, calendar_start=DEFAULT_CALENDAR_START,
                     calendar_end=DEFAULT_CALENDAR_END) -> DataFrame:
    """Monthly revenue and orders over the whole calendar."""
    m = _m(spark, source_dir, calendar_start, calendar_end)
    return measures.revenue_by_month(m.fact_daily_marketplace_kpis)


def revenue_by_month_of_year(spark: SparkSession, source_dir: str,
                             calendar_start=DEFAULT_CALENDAR_START,
                             calendar_end=DEFAULT_CALENDAR_END) -> DataFrame:
    """Revenue and orders per month number, pooling years."""
    m = _m(spark, source_dir, calendar_start, calendar_end)
    return measures.revenue_by_month_of_year(m.fact_daily_marketplace_kpis)


def top_categories(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Top English categories by line revenue."""
    m = _m(spark, source_dir)
    return measures.top_categories(m.fact_order_items, m.dim_products, k)


def top_seller_cities(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Top seller cities by line revenue."""
    m = _m(spark, source_dir)
    return measures.top_seller_cities(m.fact_order_items, m.sellers, k)


def new_vs_returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """New and returning active persons per month."""
    m = _m(spark, source_dir)
    return measures.new_vs_returning_customers(m.order_measures, m.customers)


def orders_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of orders per person."""
    m = _m(spark, source_dir)
    return measures.orders_per_customer(m.order_measures, m.customers)


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of persons with two or more orders."""
    m = _m(spark, source_dir)
    return measures.repeat_purchase_rate(m.order_measures, m.customers)


def revenue_by_customer_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, orders, share and rank per customer state."""
    m = _m(spark, source_dir)
    return measures.revenue_by_customer_state(m.order_measures, m.customers)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly acquisition cohorts and their retention."""
    m = _m(spark, source_dir)
    return measures.cohort_retention(m.order_measures, m.customers)


def customer_geo_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand per customer zip prefix at its mean coordinate."""
    m = _m(spark, source_dir)
    return measures.customer_geo_demand(m.order_measures, m.customers, m.geolocation)


def geolocation_prefix_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """One mean coordinate per zip prefix."""
    return measures.geolocation_prefix_centroids(_m(spark, source_dir).geolocation)


def delivery_days_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean delivery days per customer state."""
    m = _m(spark, source_dir)
    return measures.delivery_days_by_state(m.order_measures, m.customers)


def seller_on_time_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time rate per seller state and its gap to the overall rate."""
    m = _m(spark, source_dir)
    return measures.seller_on_time_rate(m.order_measures, m.fact_order_items, m.sellers)


def cancellation_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancelled share per seller state."""
    m = _m(spark, source_dir)
    return measures.cancellation_by_state(m.order_measures, m.fact_order_items, m.sellers)


def delivery_performance_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders, mean delivery days and late share per seller-to-customer state route."""
    m = _m(spark, source_dir)
    return measures.delivery_performance_by_route(m.order_measures, m.fact_order_items,
                                                  m.sellers, m.customers)


def cancellation_by_customer_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancelled share per customer state."""
    m = _m(spark, source_dir)
    return measures.cancellation_by_customer_state(m.order_measures, m.customers)


def review_score_by_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean review score for on-time, late and unknown deliveries."""
    m = _m(spark, source_dir)
    return measures.review_score_by_delivery(m.fact_order_reviews, m.order_measures)


def payment_type_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, value and share per payment type."""
    return measures.payment_type_share(_m(spark, source_dir).fact_order_payments)


def payment_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment type mix per approval month."""
    return measures.payment_mix_by_month(_m(spark, source_dir).fact_order_payments)


def cancellation_by_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancelled share of the orders using each payment type."""
    m = _m(spark, source_dir)
    return measures.cancellation_by_payment_type(m.fact_order_payments, m.orders)


def installments_vs_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and average order value per largest instalment count."""
    return measures.installments_vs_order_value(_m(spark, source_dir).order_measures)


# operational reports --------------------------------------------------------
def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose payments differ from lines plus freight."""
    m = _m(spark, source_dir)
    return reports.payment_reconciliation(m.orders, m.items, m.payments)


def customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile row per person."""
    m = _m(spark, source_dir)
    return reports.customer_summary(m.orders, m.customers, m.items, m.payments)


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-seller operations scorecard."""
    m = _m(spark, source_dir)
    return reports.seller_scorecard(m.fact_order_items, m.order_measures, m.fact_order_reviews)


def category_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line revenue per English category and purchase month."""
    m = _m(spark, source_dir)
    return reports.category_monthly_revenue(m.fact_order_items, m.dim_products)


def state_to_state_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trade flows between seller and customer states."""
    m = _m(spark, source_dir)
    return reports.state_to_state_flows(m.fact_order_items, m.sellers, m.customers)


def review_response_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review answer times per creation month."""
    return reports.review_response_time(_m(spark, source_dir).reviews)


def order_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and share per status."""
    return reports.order_status_counts(_m(spark, source_dir).orders)


def rolling_daily_kpis(spark: SparkSession, source_dir: str, calendar_start=DEFAULT_CALENDAR_START,
                       calendar_end=DEFAULT_CALENDAR_END) -> DataFrame:
    """Trailing 7- and 28-day orders and revenue per calendar day."""
    m = _m(spark, source_dir, calendar_start, calendar_end)
    return reports.rolling_daily_kpis(m.fact_daily_marketplace_kpis)


def category_pairs_in_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders holding each pair of categories."""
    m = _m(spark, source_dir)
    return reports.category_pairs_in_orders(m.fact_order_items, m.dim_products)


def late_delivery_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders that arrived after their estimated day."""
    m = _m(spark, source_dir)
    return reports.late_delivery_orders(m.orders, m.customers)


def customer_rfm_scores(spark: SparkSession, source_dir: str,
                        as_of: dt.date | None = None) -> DataFrame:
    """Recency, frequency, monetary values and 1-5 scores per person."""
    m = _m(spark, source_dir)
    return reports.customer_rfm_scores(m.orders, m.customers, m.items, as_of)


def daily_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open and overdue orders at the end of every calendar day."""
    m = _m(spark, source_dir)
    return operations.daily_order_backlog(m.orders, m.calendar)


def late_delivery_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each seller's late orders were handed over late, carried slowly or both."""
    m = _m(spark, source_dir)
    return operations.late_delivery_causes(m.orders, m.items)


def revenue_change_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue changes by category, customer state and seller state."""
    m = _m(spark, source_dir)
    return operations.revenue_change_by_segment(m.fact_order_items, m.dim_products, m.customers, m.sellers,
                                                m.start, m.end)


def repeat_rate_by_first_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often persons order again within 180 days, by traits of their first order."""
    m = _m(spark, source_dir)
    return operations.repeat_rate_by_first_order(m.orders, m.items, m.payments, m.reviews, m.customers,
                                                 m.dim_products, within_days=180)


def discover_table_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which columns of the raw tables refer to which keys, and how many rows are orphans."""
    return references.table_references({name: read_raw(spark, source_dir, name) for name in RAW_SCHEMAS})


# builds ---------------------------------------------------------------------
def build_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate keys, type and write the nine silver tables into a new build."""
    return warehouse.build_silver(spark, source_dir)


def run_quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the seventeen checks now and replace today's rows of a quality log."""
    return warehouse.run_quality_checks(spark, source_dir)


def build_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the ten gold tables into a new build."""
    return warehouse.build_gold(spark, source_dir)


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver, quality log and gold, published as one build."""
    return warehouse.build_warehouse(spark, source_dir)


# approximate ----------------------------------------------------------------
def approx_unique_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct persons per purchase month."""
    m = _m(spark, source_dir)
    return approx.approx_unique_customers_by_month(m.orders, m.customers)


def approx_delivery_days_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per customer state."""
    m = _m(spark, source_dir)
    return approx.approx_delivery_days_quantiles(m.orders, m.customers)


def approx_top_products(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """About the k products with the most order lines, in one pass."""
    return approx.approx_top_products(read_raw(spark, source_dir, "order_items"), k)


# models ---------------------------------------------------------------------
def geo_kmeans_regions(spark: SparkSession, source_dir: str, k: int = 8) -> DataFrame:
    """Zip prefixes grouped into k regions by their mean coordinates."""
    centroids = measures.geolocation_prefix_centroids(_m(spark, source_dir).geolocation)
    return models.geo_kmeans_regions(centroids, k)


def customer_rfm_clusters(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    """Behavioural segments of persons from recency, frequency and monetary value."""
    m = _m(spark, source_dir)
    return models.customer_rfm_clusters(m.orders, m.customers, m.items, k)


def late_delivery_classifier(spark: SparkSession, source_dir: str,
                             cutoff: dt.date = dt.date(2019, 7, 1)) -> DataFrame:
    """Late-delivery probability of delivered orders purchased from ``cutoff`` on."""
    m = _m(spark, source_dir)
    return models.late_delivery_classifier(m.orders, m.items, m.customers, m.sellers, cutoff)


def delivery_time_estimates(spark: SparkSession, source_dir: str,
                            cutoff: dt.date = dt.date(2019, 7, 1)) -> DataFrame:
    """Expected delivery days of every order purchased from ``cutoff`` on."""
    m = _m(spark, source_dir)
    return models.delivery_time_estimates(m.orders, m.items, m.customers, m.sellers, cutoff)


def low_review_classifier(spark: SparkSession, source_dir: str,
                          cutoff_key: int = 20190701) -> DataFrame:
    """Low-review probability of reviews of orders purchased from ``cutoff_key`` on."""
    m = _m(spark, source_dir)
    return models.low_review_classifier(m.fact_order_reviews, m.order_measures, cutoff_key)


def daily_revenue_forecast(spark: SparkSession, source_dir: str,
                           horizon_days: int = 28) -> DataFrame:
    """Daily revenue and orders forecast for the days after the last purchase day."""
    m = _m(spark, source_dir)
    return models.daily_revenue_forecast(m.orders, m.items, horizon_days)


# review texts ---------------------------------------------------------------
def review_text_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share and length of review comments per score."""
    return reports.review_text_quality(silver_order_reviews(spark, source_dir))


def review_terms_by_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of the review comments with their reviews and mean score."""
    return reports.review_terms_by_score(silver_order_reviews(spark, source_dir))


def query_warehouse_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse and count its tables by their names."""
    return warehouse.query_warehouse_by_name(spark, source_dir)


def standard_city_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every spelling of a city with its standard name."""
    m = _m(spark, source_dir)
    return places.standard_city_names(m.customers, m.sellers, m.geolocation)


def gold_row_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver rows and money that the gold facts keep or leave out, by reason."""
    m = _m(spark, source_dir)
    return auditing.gold_row_reconciliation(m.silver, m.start, m.end)


def quarantine_invalid_rows(spark: SparkSession, source_dir: str,
                            as_of: dt.datetime | None = None) -> DataFrame:
    """Write clean and quarantined orders, lines and reviews; list what each bad row breaks."""
    return quarantine.quarantine_invalid_rows(spark, _m(spark, source_dir).silver, as_of or _now())


# streaming ------------------------------------------------------------------
def stream_daily_order_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily orders and line revenue kept current from order and line streams."""
    return stream_orders.stream_daily_order_kpis(spark, source_dir)


def stream_daily_order_kpis_with_expiry(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same daily figures with order state that expires 90 days after purchase."""
    return expiring.stream_daily_order_kpis_with_expiry(spark, source_dir, expiry_days=90)


def stream_hourly_orders_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per purchase hour and customer state from the order stream."""
    return stream_orders.stream_hourly_orders_by_state(spark, source_dir)


def stream_review_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The review stream without exact repeated rows."""
    return stream_reviews.stream_review_dedup(spark, source_dir)
