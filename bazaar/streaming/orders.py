"""Streaming order measures: daily order KPIs and hourly orders per customer state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.dates import parse_timestamp
from bazaar.functions.money import MONEY, to_money
from bazaar.operators.silver import silver_customers
from bazaar.session import new_run_dir
from bazaar.sources.tables import read_raw
from bazaar.streaming.common import (
    batch_writer,
    latest_versions,
    read_raw_stream,
    run_to_completion,
)

ORDER_TOTALS_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("purchase_date", T.DateType()),
    T.StructField("orders", T.LongType()),
    T.StructField("lines", T.LongType()),
    T.StructField("price_cents", T.LongType()),
    T.StructField("freight_cents", T.LongType()),
])


def cents(c: str) -> F.Column:
    """An amount as whole cents, exact after rounding to two places."""
    return (to_money(c) * 100).cast("bigint")


def order_events(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders and lines as one stream of per-order events; money in whole cents."""
    o = orders.select(
        "order_id",
        F.to_date(parse_timestamp("order_purchase_timestamp")).alias("purchase_date"),
        F.lit(1).cast("bigint").alias("orders"),
        F.lit(0).cast("bigint").alias("lines"),
        F.lit(0).cast("bigint").alias("price_cents"),
        F.lit(0).cast("bigint").alias("freight_cents"),
    )
    i = items.select(
        "order_id",
        F.lit(None).cast("date").alias("purchase_date"),
        F.lit(0).cast("bigint").alias("orders"),
        F.lit(1).cast("bigint").alias("lines"),
        cents("price").alias("price_cents"),
        cents("freight_value").alias("freight_cents"),
    )
    return o.unionByName(i)


def order_totals(events: DataFrame) -> DataFrame:
    """Running totals per order: its purchase day (once the order arrived), lines and money.

    As a streaming aggregation the state is one small row per order, kept in the
    JVM state store; lines that arrive before their order simply wait there
    with a NULL purchase day.
    """
    return events.groupBy("order_id").agg(
        F.max("purchase_date").alias("purchase_date"),
        F.sum("orders").alias("orders"),
        F.sum("lines").alias("lines"),
        F.sum("price_cents").alias("price_cents"),
        F.sum("freight_cents").alias("freight_cents"),
    )


def daily_totals_from_orders(per_order: DataFrame) -> DataFrame:
    """One row per purchase day from per-order totals; orders never seen are left out."""
    def money(c: str) -> F.Column:
        return (F.sum(c).cast("decimal(38,0)") / 100).cast(MONEY)

    known = per_order.where(F.col("purchase_date").isNotNull() & (F.col("orders") > 0))
    return known.groupBy("purchase_date").agg(
        F.sum("orders").cast("bigint").alias("orders_count"),
        F.sum("lines").cast("bigint").alias("lines_count"),
        money("price_cents").alias("gross_revenue"),
        money("freight_cents").alias("freight_revenue"),
    )


def stream_daily_order_kpis(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep daily order counts and line revenue current as orders and lines stream in.

    No row is dropped for arriving late, and lines may come before their order.
    Per-order totals are a JVM streaming aggregation in update mode; each
    micro-batch writes the new totals of the orders it touched into its own
    ``batch_id`` folder (exactly-once by overwrite), and the daily table sums
    each order's latest totals. Re-running with the same ``work_dir`` resumes.
    """
    work_dir = work_dir or new_run_dir(spark, "daily-order-kpis")
    orders = read_raw_stream(spark, source_dir, "market_orders", max_files_per_trigger)
    items = read_raw_stream(spark, source_dir, "order_items", max_files_per_trigger)
    totals = order_totals(order_events(orders, items))
    run_to_completion(totals.writeStream.outputMode("update")
                      .foreachBatch(batch_writer(f"{work_dir}/updates"))
                      .option("checkpointLocation", f"{work_dir}/checkpoint"))
    latest = latest_versions(spark, f"{work_dir}/updates", ["order_id"], ORDER_TOTALS_SCHEMA)
    return daily_totals_from_orders(latest)


HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("customer_state", T.StringType()),
    T.StructField("orders_count", T.LongType()),
])


def _ntz_epoch() -> F.Column:
    """The zone-less epoch, 1970-01-01 00:00:00."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_clock_as_utc(ntz: F.Column) -> F.Column:
    """A zone-less time as the zoned instant with the same wall-clock reading in UTC.

    Watermarks need a zoned timestamp; this mapping is exact and independent of
    the session time zone, and hour windows on it are wall-clock hours.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _ntz_epoch(), ntz))


def utc_as_wall_clock(ts: F.Column) -> F.Column:
    """Inverse of :func:`wall_clock_as_utc`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _ntz_epoch())


def hourly_orders_by_state(orders: DataFrame, customers: DataFrame,
                           watermark: str | None = None) -> DataFrame:
    """Orders per one-hour purchase window and customer state (NULL without a record).

    Without ``watermark`` every window stays open, so no order is ever dropped;
    the state is one counter per (hour, state). With a watermark such as
    ``"91 days"`` windows older than that are closed and their state freed.
    """
    timed = orders.select(
        "customer_id",
        wall_clock_as_utc(parse_timestamp("order_purchase_timestamp")).alias("event_time"))
    if watermark:
        timed = timed.withWatermark("event_time", watermark)
    placed = timed.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
    return placed.groupBy(F.window("event_time", "1 hour"), "customer_state").agg(
        F.count(F.lit(1)).alias("orders_count")).select(
        utc_as_wall_clock(F.col("window.start")).alias("window_start"), "customer_state",
        "orders_count")


def stream_hourly_orders_by_state(spark: SparkSession, source_dir: str,
                                  work_dir: str | None = None,
                                  watermark: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream orders into hourly per-state counts; returns the latest count per window.

    Update mode emits the new count of each changed window per micro-batch
    into its own ``batch_id`` folder; the result keeps each window's newest row.
    """
    work_dir = work_dir or new_run_dir(spark, "hourly-orders")
    orders = read_raw_stream(spark, source_dir, "market_orders", max_files_per_trigger)
    customers = silver_customers(read_raw(spark, source_dir, "customers"))
    counts = hourly_orders_by_state(orders, customers, watermark)
    run_to_completion(counts.writeStream.outputMode("update")
                      .foreachBatch(batch_writer(f"{work_dir}/updates"))
                      .option("checkpointLocation", f"{work_dir}/checkpoint"))
    return latest_versions(spark, f"{work_dir}/updates", ["window_start", "customer_state"],
                           HOURLY_SCHEMA)
