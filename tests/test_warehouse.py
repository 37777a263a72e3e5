"""Whole builds: counts, publishing, failure isolation and restarts."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from bazaar.plans import warehouse
from bazaar.schemas import RAW_SCHEMAS
from bazaar.sources.tables import read_raw

AS_OF = dt.datetime(2021, 6, 1, 12, 0)


def counts(df):
    return {(r.layer, r.table_name): r.row_count for r in df.collect()}


def test_build_warehouse_counts_and_publishes(spark, sf0001, tmp_path):
    root = str(tmp_path / "wh")
    got = counts(warehouse.build_warehouse(spark, sf0001, root, AS_OF, run_id="b1"))
    raw_counts = {name: read_raw(spark, sf0001, name).count() for name in RAW_SCHEMAS}
    assert got[("silver", "orders")] == raw_counts["market_orders"]
    assert got[("silver", "geolocation")] == raw_counts["geolocation"]
    assert got[("gold", "dim_date")] == 1827
    assert got[("gold", "fact_daily_marketplace_kpis")] == 1827
    assert got[("gold", "fact_orders")] == raw_counts["market_orders"]
    assert got[("gold", "dim_customers")] == raw_counts["customers"]
    assert len([k for k in got if k[0] == "gold"]) == 10
    assert len([k for k in got if k[0] == "silver"]) == 9
    assert warehouse.published_build(spark, root).endswith("/builds/b1")


def copied(tables, folder):
    """A copy of the raw tables that may be changed, also if the given ones may only be read."""
    folder.mkdir()
    for name in RAW_SCHEMAS:
        shutil.copyfile(f"{tables}/{name}.parquet", folder / f"{name}.parquet")
    return folder


def _copy_with_repeated_customer(spark, source, dest):
    for name in RAW_SCHEMAS:
        df = read_raw(spark, source, name)
        if name == "customers":
            df = df.unionByName(df.limit(1))
        df.write.parquet(f"{dest}/{name}.parquet")


def test_key_failure_keeps_the_published_build(spark, sf0001, tmp_path):
    root = str(tmp_path / "wh")
    warehouse.build_warehouse(spark, sf0001, root, AS_OF, run_id="a")
    bad = str(tmp_path / "bad")
    _copy_with_repeated_customer(spark, sf0001, bad)
    with pytest.raises(warehouse.PrimaryKeyViolation):
        warehouse.build_warehouse(spark, bad, root, AS_OF, run_id="b")
    assert warehouse.published_build(spark, root).endswith("/builds/a")


def test_resumed_build_equals_uninterrupted_build(spark, sf0001, tmp_path):
    whole = str(tmp_path / "whole")
    warehouse.build_warehouse(spark, sf0001, whole, AS_OF, run_id="r")
    resumed = str(tmp_path / "resumed")
    raw = {name: read_raw(spark, sf0001, name) for name in RAW_SCHEMAS}
    warehouse.write_silver(spark, raw, f"{resumed}/builds/r/silver")
    assert warehouse.published_build(spark, resumed) is None
    warehouse.build_warehouse(spark, sf0001, resumed, AS_OF, run_id="r")
    for table in warehouse.GOLD_TABLES:
        a = spark.read.parquet(f"{whole}/builds/r/gold/{table}")
        b = spark.read.parquet(f"{resumed}/builds/r/gold/{table}")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table


def test_rebuild_reflects_changed_input(spark, sf0001, tmp_path):
    root = str(tmp_path / "wh")
    warehouse.build_gold(spark, sf0001, root, run_id="one")
    smaller = str(tmp_path / "smaller")
    for name in RAW_SCHEMAS:
        df = read_raw(spark, sf0001, name)
        if name == "market_orders":
            df = df.orderBy("order_id").limit(100)
        df.write.parquet(f"{smaller}/{name}.parquet")
    got = {r.table_name: r.row_count for r in warehouse.build_gold(spark, smaller, root,
                                                                    run_id="two").collect()}
    assert got["fact_orders"] == 100


def test_day_partitioned_facts_hold_the_same_rows(spark, sf0001, tmp_path):
    plain = {r.table_name: r.row_count for r in warehouse.build_gold(
        spark, sf0001, str(tmp_path / "a"), run_id="p").collect()}
    parted = {r.table_name: r.row_count for r in warehouse.build_gold(
        spark, sf0001, str(tmp_path / "b"), run_id="p", partition_facts_by_day=True).collect()}
    assert plain == parted
    facts = spark.read.parquet(str(tmp_path / "b" / "builds" / "p" / "gold" / "fact_orders"))
    assert facts.where("purchase_date_key = 20170101").count() == spark.read.parquet(
        str(tmp_path / "a" / "builds" / "p" / "gold" / "fact_orders")).where(
        "purchase_date_key = 20170101").count()


def test_unparseable_timestamp_fails_before_publishing(spark, sf0001, tmp_path):
    root = str(tmp_path / "wh")
    warehouse.build_warehouse(spark, sf0001, root, AS_OF, run_id="good")
    bad = str(tmp_path / "bad")
    for name in RAW_SCHEMAS:
        df = read_raw(spark, sf0001, name)
        if name == "market_orders":
            # A made-up broken export value for the test.
            df = df.withColumn("order_approved_at", F.when(
                F.col("order_id") == F.lit(df.first().order_id), F.lit("not a time"))
                .otherwise(F.col("order_approved_at")))
        df.write.parquet(f"{bad}/{name}.parquet")
    with pytest.raises(Exception):
        warehouse.build_warehouse(spark, bad, root, AS_OF, run_id="broken")
    assert warehouse.published_build(spark, root).endswith("/builds/good")


def test_the_build_published_last_is_read_whatever_its_id(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    for run_id in ("9", "0042"):
        warehouse.publish_build(spark, root, run_id)
        assert warehouse.published_build(spark, root).endswith(f"/builds/{run_id}")


def test_a_rerun_with_the_same_id_shows_changed_input_by_name(spark, sf0001, tmp_path):
    root, source = str(tmp_path / "warehouse"), copied(sf0001, tmp_path / "source")
    orders = spark.read.parquet(f"{sf0001}/market_orders.parquet")
    for keep in (orders, orders.limit(100)):
        if keep is not orders:
            (source / "market_orders.parquet").unlink()
            keep.toPandas().to_parquet(source / "market_orders.parquet")
        warehouse.build_warehouse(spark, str(source), root, AS_OF, run_id="same")
        named = {(r.schema_name, r.table_name): (r.row_count, r.column_count)
                 for r in warehouse.name_published_tables(spark, root).collect()}
        assert len(named) == 20 and named["gold", "dim_date"] == (1827, 12)
        assert spark.sql("SELECT count(*) FROM gold.fact_orders").first()[0] == keep.count()


def _stop_in_gold(*args, **kwargs):
    raise RuntimeError("stopped")


def test_a_resumed_run_never_publishes_tables_of_earlier_inputs(spark, sf0001, tmp_path, monkeypatch):
    root, source = str(tmp_path / "warehouse"), copied(sf0001, tmp_path / "source")
    with monkeypatch.context() as stopping:
        stopping.setattr(warehouse, "write_gold", _stop_in_gold)
        with pytest.raises(RuntimeError):
            warehouse.build_warehouse(spark, str(source), root, AS_OF, run_id="r")
        fewer = spark.read.parquet(f"{sf0001}/market_orders.parquet").limit(100).toPandas()
        (source / "market_orders.parquet").unlink()
        fewer.to_parquet(source / "market_orders.parquet")
        stopping.setattr(warehouse, "write_silver", _stop_in_gold)
        with pytest.raises(RuntimeError):
            warehouse.build_warehouse(spark, str(source), root, AS_OF, run_id="r")
    got = counts(warehouse.build_warehouse(spark, str(source), root, AS_OF, run_id="r", resume=True))
    assert got["silver", "orders"] == got["gold", "fact_orders"] == 100


def test_a_resumed_run_keeps_finished_tables_of_the_same_inputs(spark, sf0001, tmp_path, monkeypatch):
    root = str(tmp_path / "warehouse")
    with monkeypatch.context() as stopping:
        stopping.setattr(warehouse, "write_gold", _stop_in_gold)
        with pytest.raises(RuntimeError):
            warehouse.build_warehouse(spark, sf0001, root, AS_OF, run_id="r")
    written = []
    write = warehouse.write_table
    monkeypatch.setattr(warehouse, "write_table", lambda df, path, *a, **k: written.append(path) or write(df, path, *a, **k))
    for _ in range(2):
        warehouse.build_warehouse(spark, sf0001, root, AS_OF, run_id="r", resume=True)
        assert not [path for path in written if "/silver/" in path]
    assert sum("/gold/" in path for path in written) == 10 and sum("/quality_log" in path for path in written) == 1
    assert warehouse.published_build(spark, root).endswith("/builds/r")


def test_a_failed_build_leaves_every_name_as_it_was(spark, sf0001, tmp_path, monkeypatch):
    root, source = str(tmp_path / "warehouse"), copied(sf0001, tmp_path / "source")
    warehouse.build_warehouse(spark, str(source), root, AS_OF, name_tables=True)

    def named():
        return {(layer, name): sorted(map(str, spark.table(f"{layer}.{name}").collect()))
                for layer, name in [*(("gold", t) for t in warehouse.GOLD_TABLES),
                                    ("silver", "orders"), ("silver", "data_quality_violations")]}

    before = named()
    # A later day on fewer orders, which breaks more checks.
    fewer = spark.read.parquet(f"{sf0001}/market_orders.parquet").limit(100).toPandas()
    (source / "market_orders.parquet").unlink()
    fewer.to_parquet(source / "market_orders.parquet")
    later = AS_OF + dt.timedelta(days=1)
    with monkeypatch.context() as stopping:
        stopping.setattr(warehouse, "write_gold", _stop_in_gold)
        with pytest.raises(RuntimeError):
            warehouse.build_warehouse(spark, str(source), root, later, name_tables=True)
    assert named() == before
    warehouse.build_warehouse(spark, str(source), root, later, name_tables=True)
    days = {r.run_date for r in spark.table("silver.data_quality_violations").select("run_date").collect()}
    assert days == {AS_OF.date(), later.date()} and spark.table("gold.fact_orders").count() == 100


def test_stored_ids_take_little_more_than_their_information(spark, tmp_path):
    ids = spark.range(20_000).coalesce(1).select(F.md5(F.col("id").cast("string")).alias("order_id"))
    warehouse.write_table(ids, str(tmp_path / "ids"))
    assert sum(f.stat().st_size for f in (tmp_path / "ids").glob("*.parquet")) < 24 * 20_000
