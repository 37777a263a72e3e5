"""What a new build changed in the gold tables, to explain totals that moved.

Each table's differences are written in one pass, with a row's old and new values side by side, and
counted from there::

    <out_dir>/<table>/change=added|removed|changed/    old, new, copies

Tables with a key are matched by it; of the others equal rows are counted on both sides. Equal rows are
summed before they are matched, so a row repeated many times weighs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.concurrency import run_all
from bazaar.plans.warehouse import GOLD_TABLES, write_table
from bazaar.session import new_run_dir

KEYS = {
    "dim_customers": "customer_id", "dim_sellers": "seller_id", "dim_products": "product_id",
    "fact_orders": "order_id", "dim_date": "date_key", "fact_daily_marketplace_kpis": "date_key",
}
# Columns that each build numbers anew.
RENUMBERED = {"order_key"}
SUMMARY = ("table_name string, rows_before long, rows_after long, added_rows long, removed_rows long, "
           "changed_rows long, unchanged_rows long")


def differences(before: DataFrame, after: DataFrame, key: str | None = None) -> DataFrame:
    """``change``, ``old``, ``new`` and ``copies`` of all rows that differ; NULL equals NULL.

    Without a ``key`` a row is added or removed, never changed, and ``copies`` says how many times more
    one side holds it. A column that one side lacks is NULL there.
    """
    columns = [c for c in dict.fromkeys([*after.columns, *before.columns]) if c not in RENUMBERED]

    def row(df: DataFrame) -> DataFrame:
        return df.select(F.struct(*[F.col(f"`{c}`") if c in df.columns else F.lit(None).alias(c)
                                    for c in columns]).alias("row"))

    if key:
        old, new = (row(df).select(F.col(f"row.{key}").alias("key"), F.col("row").alias(name))
                    for df, name in ((before, "old"), (after, "new")))
        matched = old.join(new, old["key"].eqNullSafe(new["key"]), "full").select("old", "new")
        change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
                  .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
        return matched.select(change.alias("change"), "old", "new", F.lit(1).cast("long").alias("copies")).where(
            "change IS NOT NULL")
    more = row(after).withColumn("n", F.lit(1)).unionAll(row(before).withColumn("n", F.lit(-1)))
    more = more.groupBy("row").agg(F.sum("n").alias("n")).where("n != 0")
    return more.select(F.when(F.col("n") > 0, "added").otherwise("removed").alias("change"),
                       F.when(F.col("n") < 0, F.col("row")).alias("old"), F.when(F.col("n") > 0, F.col("row")).alias("new"),
                       F.abs("n").alias("copies"))


def compare_builds(spark: SparkSession, gold_before: str, gold_after: str, out_dir: str | None = None) -> DataFrame:
    """Write the differences of two folders of gold tables; returns their numbers for each table."""
    out_dir = out_dir or new_run_dir(spark, "gold-differences")

    def compare(name: str) -> tuple:
        before, after = (spark.read.parquet(f"{folder}/{name}") for folder in (gold_before, gold_after))
        found = differences(before, after, KEYS.get(name))
        write_table(found, f"{out_dir}/{name}", "errorifexists", partition_by="change")
        schema = "copies long, change string"
        n = {r.change: r.n for r in spark.read.schema(schema).parquet(f"{out_dir}/{name}")
             .groupBy("change").agg(F.sum("copies").alias("n")).collect()}
        added, removed, changed = (n.get(change, 0) for change in ("added", "removed", "changed"))
        rows = after.count()
        return (name, before.count(), rows, added, removed, changed if name in KEYS else None, rows - added - changed)

    return spark.createDataFrame(list(run_all({name: (lambda n=name: compare(n)) for name in GOLD_TABLES}).values()),
                                 SUMMARY)
