"""Differences between builds against a count of rows in plain Python."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from bazaar.plans import compare, warehouse
from bazaar.schemas import RAW_SCHEMAS
from bazaar.sources.tables import read_raw

ROWS = {
    "before": [(1, "a", 1.5), (2, None, None), (3, "c", 2.0), (4, "d", 1.0), (4, "d", 1.0)],
    "after": [(1, "a", 1.5), (2, None, None), (3, "C", 2.0), (4, "d", 1.0), (5, None, 1.0), (5, None, 1.0)],
}


@pytest.mark.parametrize("old, new", [("before", "after"), ("after", "before"), ("after", "after")])
def test_rows_without_a_key(spark, old, new):
    before, after = (spark.createDataFrame(ROWS[name], "id int, name string, v double") for name in (old, new))
    found = Counter()
    for r in compare.differences(before, after).collect():
        found[r.change, tuple(r.old or r.new)] += r.copies
    expected = {("added", row): n for row, n in (Counter(ROWS[new]) - Counter(ROWS[old])).items()}
    expected |= {("removed", row): n for row, n in (Counter(ROWS[old]) - Counter(ROWS[new])).items()}
    assert found == expected


def test_rows_with_a_key_show_old_and_new_values(spark):
    before = spark.createDataFrame([(1, "a", 7), (2, None, 8), (3, "c", 9)], "id int, name string, order_key int")
    after = spark.createDataFrame([(1, "a", None, 1), (2, None, "x", 2), (4, "d", None, 3)],
                                  "id int, name string, more string, order_key int")
    found = {(r.change, r.old and r.old.id, r.new and r.new.id) for r in compare.differences(before, after, "id").collect()}
    assert found == {("changed", 2, 2), ("removed", 3, None), ("added", None, 4)}


def test_whole_builds(spark, sf0001, tmp_path):
    fewer, root = str(tmp_path / "fewer"), str(tmp_path / "warehouse")
    for name in RAW_SCHEMAS:
        rows = read_raw(spark, sf0001, name)
        (rows.where("order_id > '8'") if name == "market_orders" else rows).write.parquet(f"{fewer}/{name}.parquet")
    for source, run_id in ((sf0001, "all"), (fewer, "fewer")):
        warehouse.build_gold(spark, source, root, run_id=run_id)
    folders = [f"{root}/builds/{name}/gold" for name in ("all", "fewer")]
    there, back, same = ({r.table_name: r for r in compare.compare_builds(spark, *pair).collect()}
                         for pair in (folders, folders[::-1], folders[:1] * 2))
    assert len(there) == 10
    for name, r in there.items():
        assert (r.added_rows, r.removed_rows, r.changed_rows) == (back[name].removed_rows, back[name].added_rows,
                                                                 back[name].changed_rows)
        assert r.rows_before == r.unchanged_rows + r.removed_rows + (r.changed_rows or 0)
        assert same[name].unchanged_rows == r.rows_before and not same[name].changed_rows
    orders = there["fact_orders"]
    assert orders.changed_rows == 0 and orders.removed_rows == orders.rows_before - orders.rows_after > 0
    assert there["fact_order_items"].changed_rows is None and there["fact_daily_marketplace_kpis"].changed_rows > 0


def test_written_differences_are_stored_small(spark, tmp_path):
    ids = spark.range(20_000).coalesce(1).select(F.md5(F.col("id").cast("string")).alias("customer_id"))
    for name in compare.GOLD_TABLES:
        for build, rows in (("before", ids.limit(0)), ("after", ids if name == "dim_customers" else ids.limit(0))):
            rows.withColumn(compare.KEYS.get(name, "customer_id"), F.col("customer_id")).write.parquet(
                str(tmp_path / build / name))
    compare.compare_builds(spark, str(tmp_path / "before"), str(tmp_path / "after"), str(tmp_path / "out"))
    files = (tmp_path / "out" / "dim_customers" / "change=added").glob("*.parquet")
    assert sum(f.stat().st_size for f in files) < 24 * 20_000
