"""Catalog materialisation modes."""

from __future__ import annotations

import pytest

from bazaar.operators.measures import seller_on_time_rate
from bazaar.plans.marketplace import Marketplace
from bazaar.sources.catalog import materialize


def test_replace_keep_and_fail(spark):
    first = spark.createDataFrame([(1,), (2,)], "x int")
    second = spark.createDataFrame([(3,)], "x int")
    name = materialize(spark, first, "bazaar_test_layer", "numbers")
    assert spark.table(name).count() == 2
    materialize(spark, second, "bazaar_test_layer", "numbers", mode="keep")
    assert spark.table(name).count() == 2
    materialize(spark, second, "bazaar_test_layer", "numbers", mode="replace")
    assert [r.x for r in spark.table(name).collect()] == [3]
    with pytest.raises(Exception):
        materialize(spark, second, "bazaar_test_layer", "numbers", mode="fail")
    spark.sql("DROP TABLE bazaar_test_layer.numbers")
    spark.sql("DROP DATABASE bazaar_test_layer")


def test_seller_grain_on_time_rate(spark, sf001):
    m = Marketplace(spark, sf001)
    per_seller = seller_on_time_rate(m.order_measures, m.fact_order_items, m.sellers, by="seller_id")
    rows = per_seller.collect()
    assert rows and all(0.0 <= r.on_time_rate <= 1.0 for r in rows)
    assert len({r.seller_id for r in rows}) == len(rows)
