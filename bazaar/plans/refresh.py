"""Bringing a published warehouse up to date with one new export.

An export holds new rows and rows that changed since the last one: its orders, customers,
sellers, products and category names replace the stored ones with the same key; its order
lines, payments, reviews and coordinate samples are added, repeats included.

Only the stored warehouse and the new export are read. Facts of orders that the export doesn't
touch are taken over as they are; the joins and sums behind the facts run for the
touched orders alone. The result is a build of its own, published when complete, so a
failed refresh leaves the earlier tables readable. It keeps a ledger of the exports taken
in, told by their contents: the same rows delivered again, also under another path, change nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.concurrency import run_all
from bazaar.operators import gold
from bazaar.operators.ranking import dense_row_number
from bazaar.operators.silver import SILVER_BUILDERS
from bazaar.plans import warehouse
from bazaar.schemas import PRIMARY_KEYS, SILVER_NAMES
from bazaar.session import ensure_checkpoint_dir, new_run_id, path_exists
from bazaar.sources.tables import read_raw, table_path

# Silver tables whose rows an export replaces, with their keys; it adds to the others.
REPLACED_BY = {SILVER_NAMES[name]: key for name, key in PRIMARY_KEYS.items()} | {
    "product_category_name_translation": "product_category_name"}
LEDGER = "export string, taken_at timestamp_ntz"


def contents_digest(tables: Mapping[str, DataFrame]) -> str | None:
    """A text that tells exports with different rows apart; None for one without any row.

    The order of rows and their division into files don't count.
    """
    def digest(df: DataFrame) -> str | None:
        columns = sorted(df.columns)
        row = F.xxhash64(*[F.col(f"`{c}`") for c in columns], *[F.col(f"`{c}`").isNull() for c in columns])
        found = df.agg(F.count("*").alias("n"), F.sum(row.cast("decimal(38,0)")).alias("s"),
                       F.bit_xor(row).alias("x")).first()
        return f"{found.n}:{found.s}:{found.x}" if found.n else None

    found = run_all({name: (lambda df=df: digest(df)) for name, df in tables.items()})
    return " ".join(f"{name}:{text}" for name, text in sorted(found.items()) if text) or None


def merged_silver(stored: Mapping[str, DataFrame], export: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The stored silver tables with an export's typed rows replaced or added."""
    merged = dict(stored)
    for name, rows in export.items():
        key = REPLACED_BY.get(name)
        kept = stored[name].join(rows.select(key), key, "left_anti").select(stored[name].columns) if key else stored[name]
        merged[name] = kept.unionByName(rows, allowMissingColumns=True)
    return merged


def refreshed_facts(facts: Mapping[str, DataFrame], silver: Mapping[str, DataFrame], export: Mapping[str, DataFrame],
                    start: dt.date, end: dt.date) -> dict[str, DataFrame]:
    """The four facts after an export: stored rows of untouched orders, new rows of all others.

    ``silver`` holds the merged tables. An order is touched when the export has the order itself, or a
    line or payment of it; a line stored before its order thereby joins it at last.
    """
    touched = reduce(DataFrame.union, [export[name].select("order_id") for name in
                                       ("orders", "order_items", "order_payments") if name in export]).distinct()
    touched = touched.where("order_id IS NOT NULL").checkpoint()
    orders, items, payments = (silver[name].join(touched, "order_id", "left_semi")
                               for name in ("orders", "order_items", "order_payments"))

    def updated(name: str, rows: DataFrame) -> DataFrame:
        return facts[name].join(touched, "order_id", "left_anti").select(rows.columns).unionByName(rows)

    measures = updated("fact_orders", gold.order_measures(orders, items, payments, start, end))
    numbered = dense_row_number(measures, "order_id", "order_key", keys=silver["orders"].select("order_id"))
    reviews = facts["fact_order_reviews"]
    if "order_reviews" in export:
        added = gold.fact_order_reviews(export["order_reviews"], start, end)
        reviews = reviews.select(added.columns).unionByName(added)
    return {"fact_orders": numbered.select("order_key", *measures.columns),
            "fact_order_items": updated("fact_order_items", gold.fact_order_items(orders, items, start, end)),
            "fact_order_payments": updated("fact_order_payments",
                                           gold.fact_order_payments(orders, payments, start, end)),
            "fact_order_reviews": reviews}


def refresh_warehouse(spark: SparkSession, dest_root: str, export_dir: str, as_of: dt.datetime | None = None,
                      run_id: str | None = None, partition_facts_by_day: bool = False,
                      name_tables: bool = False) -> DataFrame:
    """Take one export into the published warehouse; returns the refreshed daily KPI table.

    ``export_dir`` holds raw tables as ``build_warehouse`` reads them; tables without news may be
    missing. A repeated key in the export or an unparseable timestamp stops the refresh and leaves the
    earlier build published. The calendar stays that of the stored warehouse.
    """
    ensure_checkpoint_dir(spark)
    stored_dir = warehouse.published_build(spark, dest_root)
    if stored_dir is None:
        raise FileNotFoundError(f"no published build in {dest_root}")
    raw = {name: read_raw(spark, export_dir, name) for name in SILVER_BUILDERS
           if path_exists(spark, table_path(export_dir, name))}
    export_id = contents_digest(raw)
    ledger = spark.createDataFrame([], LEDGER)
    if warehouse.is_complete(spark, f"{stored_dir}/exports"):
        ledger = spark.read.schema(LEDGER).parquet(f"{stored_dir}/exports")
    if export_id is None or ledger.where(F.col("export") == export_id).count():
        return spark.read.parquet(f"{stored_dir}/gold/fact_daily_marketplace_kpis")

    warehouse.validate_primary_keys(raw)
    as_of, run_id = as_of or dt.datetime.now().replace(microsecond=0), run_id or new_run_id()
    build_dir = f"{dest_root}/builds/{run_id}"
    if path_exists(spark, build_dir):
        raise FileExistsError(f"{build_dir} exists: a refresh needs a run id of its own")
    stored, facts = (warehouse.read_layer(spark, {name: f"{stored_dir}/{layer}/{name}" for name in names})
                     for layer, names in (("silver", SILVER_NAMES.values()), ("gold", warehouse.GOLD_TABLES)))
    export = {SILVER_NAMES[name]: SILVER_BUILDERS[name](df) for name, df in raw.items()}

    paths = {name: f"{build_dir}/silver/{name}" for name in stored}
    run_all({name: (lambda n=name, df=df: warehouse.write_table(df, paths[n]))
             for name, df in merged_silver(stored, export).items()})
    silver = warehouse.read_layer(spark, paths)
    warehouse.write_log_version(spark, silver, build_dir, stored_dir, as_of)
    start, end = facts["dim_date"].agg(F.min("full_date"), F.max("full_date")).first()
    warehouse.write_gold(spark, silver, f"{build_dir}/gold", start, end, partition_facts_by_day=partition_facts_by_day,
                         facts=refreshed_facts(facts, silver, export, start, end))
    taken = spark.createDataFrame([(export_id, as_of)], LEDGER)
    warehouse.write_table(ledger.unionByName(taken).coalesce(1), f"{build_dir}/exports")
    warehouse.publish_build(spark, dest_root, run_id)
    if name_tables:
        warehouse.set_names(spark, dest_root)
    return spark.read.parquet(f"{build_dir}/gold/fact_daily_marketplace_kpis")
