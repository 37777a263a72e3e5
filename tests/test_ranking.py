"""Global numbering and ranking against brute force, and without a one-task window over rows."""

from __future__ import annotations

import random

import pytest
from golden import golden_raw

from bazaar.operators.ranking import dense_row_number, rank_by_value
from bazaar.plans.marketplace import Marketplace


def test_dense_row_number_follows_key_order(spark):
    rng = random.Random(3)
    keys = [f"{rng.getrandbits(40):010x}" for _ in range(300)] + [None, "same", "same"]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, v int").repartition(9)
    got = sorted(dense_row_number(df, "k", "n").collect(), key=lambda r: r.n)
    assert [r.n for r in got] == list(range(1, 304))
    assert [r.k for r in got] == sorted(keys, key=lambda k: (k is not None, k))


@pytest.mark.parametrize("ascending", [True, False])
def test_rank_by_value_matches_sql_rank_with_a_hot_value(spark, ascending):
    rng = random.Random(5)
    values = [42] * 100 + [rng.randint(0, 60) for _ in range(200)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r.id: r.r for r in rank_by_value(df, "v", "r", ascending).collect()}
    for i, v in enumerate(values):
        before = sum(1 for w in values if (w < v if ascending else w > v))
        assert got[i] == before + 1


def test_order_fact_plans_no_single_partition(spark):
    facts = Marketplace(spark, "", raw_tables=golden_raw(spark)).fact_orders
    assert "SinglePartition" not in facts._jdf.queryExecution().executedPlan().toString()
