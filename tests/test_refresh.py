"""Taking exports into a stored warehouse, against a full build of the same rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bazaar.plans import refresh, warehouse
from bazaar.schemas import RAW_SCHEMAS
from bazaar.sources.tables import read_raw, table_path

AS_OF = dt.datetime(2021, 6, 1, 12, 0)


@pytest.fixture(scope="module")
def exports(spark, sf0001, tmp_path_factory):
    """Raw tables in three parts: half of all orders, then two exports that also change earlier rows.

    Lines and payments are dealt out by themselves, so that some come before their order, some after.
    """
    folder = str(tmp_path_factory.mktemp("exports"))
    for name in RAW_SCHEMAS:
        rows = read_raw(spark, sf0001, name)
        part = F.greatest(F.lit(0), F.pmod(F.xxhash64(*rows.columns), F.lit(4)) - 1)
        if name == "product_category_name_translation":
            part = F.lit(0)
        parted = rows.withColumn("part", part).persist()
        for n in range(3):
            mine = parted.where(F.col("part") == n).drop("part")
            if name in ("market_orders", "customers"):
                # Made-up earlier states of rows that a later export brings up to date.
                again = parted.where((F.col("part") == n + 1) & (F.crc32(F.col(rows.columns[0])) % 3 == 0)).drop("part")
                old = "order_status" if name == "market_orders" else "customer_city"
                mine = mine.unionByName(again.withColumn(old, F.lit("created")))
            if n < 2 or name not in ("sellers", "geolocation"):
                mine.write.parquet(table_path(f"{folder}/{n}", name))
        parted.unpersist()
    return folder


@pytest.fixture(scope="module")
def complete(spark, sf0001, exports, tmp_path_factory):
    """A full build of all parts."""
    source, root = (str(tmp_path_factory.mktemp(name)) for name in ("complete", "full"))
    for name in RAW_SCHEMAS:
        rows = read_raw(spark, sf0001, name)
        if name in ("sellers", "geolocation"):
            rows = rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(4)) < 3)
        rows.write.parquet(table_path(source, name))
    warehouse.build_gold(spark, source, root, run_id="full")
    return f"{root}/builds/full/gold"


def test_two_exports_give_the_tables_of_a_full_build(spark, exports, complete, tmp_path, monkeypatch):
    root = str(tmp_path / "warehouse")
    warehouse.build_warehouse(spark, f"{exports}/0", root, AS_OF, run_id="first")
    refresh.refresh_warehouse(spark, root, f"{exports}/1", AS_OF, run_id="second")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopping:
        stopping.setattr(warehouse, "write_gold", stop)
        with pytest.raises(RuntimeError):
            refresh.refresh_warehouse(spark, root, f"{exports}/2", AS_OF, run_id="failed")
    assert warehouse.published_build(spark, root).endswith("/builds/second")

    daily = refresh.refresh_warehouse(spark, root, f"{exports}/2", AS_OF, run_id="third", name_tables=True)
    assert daily.count() == 1827 and spark.table("silver.orders").count() == spark.table("gold.fact_orders").count()
    for table in warehouse.GOLD_TABLES:
        new, full = (spark.read.parquet(f"{folder}/{table}") for folder in (f"{root}/builds/third/gold", complete))
        assert new.columns == full.columns
        assert new.exceptAll(full).count() == 0 and full.exceptAll(new).count() == 0, table

    # The same rows again, from another folder and in another order.
    for name in RAW_SCHEMAS:
        if name not in ("sellers", "geolocation"):
            read_raw(spark, f"{exports}/2", name).repartition(3).write.parquet(table_path(str(tmp_path / "again"), name))
    assert refresh.refresh_warehouse(spark, root, str(tmp_path / "again")).count() == 1827
    assert warehouse.published_build(spark, root).endswith("/builds/third")


def test_refresh_needs_a_published_warehouse(spark, exports, tmp_path):
    with pytest.raises(FileNotFoundError):
        refresh.refresh_warehouse(spark, str(tmp_path), f"{exports}/1")
