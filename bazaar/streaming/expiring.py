"""Daily order KPIs on endless streams, with order state that expires.

A line names its order but not the day of purchase, so orders wait in the state for their
lines, and lines for their orders. Once an order purchased more than ``expiry_days`` later has
been read, an order leaves the state, and so does a line that has waited for as long. What comes
too late is never lost: it is set aside in a table of late rows, and the result adds it from there.

Each micro-batch ``n`` writes, by overwrite, so that a replayed batch replaces its first attempt::

    state/batch_id=<n>/    open orders and waiting lines; the next batch starts from it
    daily/batch_id=<n>/    the daily totals so far, one row per day
    orders/batch_id=<n>/   purchase days of the batch's orders, to date late lines with
    late/batch_id=<n>/     rows that came too late

The state and the daily totals are bounded by ``expiry_days`` and by the number of days. A batch
reads and writes the whole state, so the trigger interval should grow with the number of open orders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.session import delete_folder, new_run_dir, path_exists, subfolders
from bazaar.streaming.common import read_raw_stream, run_to_completion
from bazaar.streaming.orders import ORDER_TOTALS_SCHEMA, daily_totals_from_orders, order_events

# Amounts that add up: orders, lines and money in cents.
AMOUNTS = [f.name for f in ORDER_TOTALS_SCHEMA if isinstance(f.dataType, T.LongType)]
DAILY_SCHEMA = T.StructType([f for f in ORDER_TOTALS_SCHEMA if f.name != "order_id"])
# ``since`` is the latest purchase day read when a line began to wait.
STATE_SCHEMA = T.StructType([*ORDER_TOTALS_SCHEMA, T.StructField("since", T.DateType())])
PURCHASES_SCHEMA = T.StructType([f for f in ORDER_TOTALS_SCHEMA if f.name not in AMOUNTS])


def _summed(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(a).alias(a) for a in AMOUNTS])


def _version(spark: SparkSession, work_dir: str, table: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """What a batch wrote, or no rows if there is no such batch."""
    path = f"{work_dir}/{table}/batch_id={batch_id}"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def batch_updater(work_dir: str, expiry_days: int):
    """``foreachBatch`` function that takes a batch of order and line events into the tables."""
    states_of_this_run: list[int] = []

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        daily = _version(spark, work_dir, "daily", batch_id - 1, DAILY_SCHEMA)
        before = daily.agg(F.max("purchase_date")).first()[0]
        batch = batch.persist()
        newest = max(filter(None, [before, batch.agg(F.max("purchase_date")).first()[0]]), default=None)

        def expired(day: str, newest_day) -> F.Column:
            return F.coalesce(F.date_add(F.col(day), expiry_days) < F.lit(newest_day).cast("date"), F.lit(False))

        merged = (_version(spark, work_dir, "state", batch_id - 1, STATE_SCHEMA)
                  .unionByName(batch.withColumn("since", F.lit(newest).cast("date")))
                  .groupBy("order_id").agg(F.max("purchase_date").alias("purchase_date"),
                                           F.coalesce(F.min("since"), F.lit(newest).cast("date")).alias("since"),
                                           *[F.sum(a).alias(a) for a in AMOUNTS]).persist())
        # An order is late if it had expired before this batch; a line if its order is still unknown by then.
        late_order = (F.col("orders") > 0) & expired("purchase_date", before)
        dated = F.col("purchase_date").isNotNull()
        late = late_order | (~dated & expired("since", newest))
        open_orders = merged.where(dated & ~late & ~expired("purchase_date", newest)).select(
            "order_id", "purchase_date", *[F.lit(0).cast("long").alias(a) for a in AMOUNTS], "since")
        tables = {
            "late": merged.where(late).select(ORDER_TOTALS_SCHEMA.names),
            "orders": batch.where("orders > 0").select(PURCHASES_SCHEMA.names),
            "state": open_orders.unionByName(merged.where(~dated & ~late)),
            "daily": _summed(daily.unionByName(merged.where(dated & ~late).select(DAILY_SCHEMA.names)),
                             "purchase_date").coalesce(1),
        }
        for name, rows in tables.items():
            rows.write.mode("overwrite").parquet(f"{work_dir}/{name}/batch_id={batch_id}")
        merged.unpersist()
        batch.unpersist()
        # A replay needs the state before the batch; earlier ones that this run wrote can go.
        states_of_this_run.append(batch_id)
        while states_of_this_run[0] < batch_id - 1:
            delete_folder(spark, f"{work_dir}/state/batch_id={states_of_this_run.pop(0)}")

    return update


def with_late_rows(spark: SparkSession, work_dir: str) -> DataFrame:
    """The daily result of all rows read so far, late and waiting ones included."""
    last = max((int(name.split("=")[1]) for name in subfolders(spark, f"{work_dir}/daily")), default=-1)
    counted = _version(spark, work_dir, "daily", last, DAILY_SCHEMA)
    if last < 0:
        return daily_totals_from_orders(counted)
    late = spark.read.schema(ORDER_TOTALS_SCHEMA).parquet(f"{work_dir}/late")
    waiting = _version(spark, work_dir, "state", last, STATE_SCHEMA).where("purchase_date IS NULL")
    left = _summed(reduce(DataFrame.unionByName, [rows.select("order_id", *AMOUNTS) for rows in (late, waiting)]), "order_id")
    purchases = spark.read.schema(PURCHASES_SCHEMA).parquet(f"{work_dir}/orders")
    found = left.join(purchases, "order_id").groupBy("order_id", *AMOUNTS).agg(
        F.max("purchase_date").alias("purchase_date"))
    return daily_totals_from_orders(_summed(counted.unionByName(found.drop("order_id")), "purchase_date"))


def stream_daily_order_kpis_with_expiry(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                                        expiry_days: int = 90, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily order counts and line revenue from endless streams, equal to a batch run for any expiry.

    Running it again with the same ``work_dir`` goes on where the last run stopped; ``expiry_days`` may change.
    """
    work_dir = work_dir or new_run_dir(spark, "expiring-order-kpis")
    orders, items = (read_raw_stream(spark, source_dir, name, max_files_per_trigger)
                     for name in ("market_orders", "order_items"))
    run_to_completion(order_events(orders, items).writeStream
                      .foreachBatch(batch_updater(work_dir, expiry_days))
                      .option("checkpointLocation", f"{work_dir}/checkpoint"))
    return with_late_rows(spark, work_dir)
