"""Silver typing: timestamps, integer rounding, exact money and primary keys."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row

from bazaar.functions.dates import parse_timestamp
from bazaar.functions.money import to_money
from bazaar.operators.silver import primary_key_violations, silver_products, silver_sellers
from bazaar.schemas import RAW_SCHEMAS
from bazaar.sources.tables import read_raw


def test_timestamps_accept_unpadded_fields_and_bare_dates(spark):
    df = spark.createDataFrame([("2017-1-5 3:04:05",), ("2017-01-05",), (None,),
                                ("2017-01-05 23:59:59",)], "s string")
    got = [r.t for r in df.select(parse_timestamp("s").alias("t")).collect()]
    assert got == [dt.datetime(2017, 1, 5, 3, 4, 5), dt.datetime(2017, 1, 5), None,
                   dt.datetime(2017, 1, 5, 23, 59, 59)]
    assert dict(df.select(parse_timestamp("s").alias("t")).dtypes)["t"] == "timestamp_ntz"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_unparseable_timestamp_fails_the_job(spark, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([("2017-01-05",), ("junk",)], "s string")
        with pytest.raises(Exception):
            df.select(parse_timestamp("s")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_product_measures_round_half_to_even(spark):
    raw = spark.createDataFrame(
        [Row(product_id="p", product_category_name=None, product_name_lenght=2.5,
             product_description_lenght=2.7, product_photos_qty=3.5,
             product_weight_g=None, product_length_cm=0.5, product_height_cm=-1.5,
             product_width_cm=4.0)], RAW_SCHEMAS["products"])
    row = silver_products(raw).first()
    assert (row.product_name_length, row.product_description_length, row.product_photos_qty,
            row.product_weight_g, row.product_length_cm, row.product_height_cm,
            row.product_width_cm) == (2, 3, 4, None, 0, -2, 4)


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.125,), (-0.005,), (2.5,), (0.0,)], "x double")
    got = [r.m for r in df.select(to_money("x").alias("m")).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.01"), Decimal("2.50"), Decimal("0.00")]


def test_primary_key_violations_list_null_and_repeated_keys(spark):
    orders = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("A",)], "order_id string")
    sellers = spark.createDataFrame([("s1",), ("s2",)], "seller_id string")
    got = primary_key_violations({"market_orders": orders, "sellers": sellers},
                                 {"market_orders": "order_id", "sellers": "seller_id"})
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [("market_orders", "a", 2), ("market_orders", None, 1)], key=str)


def test_copied_tables_keep_undeclared_columns(spark, tmp_path):
    sellers = spark.createDataFrame([("s1", 1, "alpha", "AA", "gold")],
                                    "seller_id string, seller_zip_code_prefix long, seller_city string, "
                                    "seller_state string, tier string")
    sellers.write.parquet(str(tmp_path / "sellers.parquet"))
    kept = silver_sellers(read_raw(spark, str(tmp_path), "sellers"))
    assert [r.asDict() for r in kept.collect()] == [r.asDict() for r in sellers.collect()]
