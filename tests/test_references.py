"""Column references against sets in plain Python."""

from __future__ import annotations

from collections import Counter

import pytest

from bazaar.operators.references import table_references
from bazaar.schemas import RAW_SCHEMAS
from bazaar.sources.tables import read_raw


def brute(tables, min_percent):
    columns = {(name, c, kind): [r[c] for r in df.select(f"`{c}`").collect()]
               for name, df in tables.items() for c, kind in df.dtypes if kind in ("string", "bigint")}
    found = set()
    for parent, key in columns.items():
        held = set(key)
        if not key or None in held or len(held) < len(key):
            continue
        for child, cells in columns.items():
            values = Counter(v for v in cells if v is not None)
            matched = values.keys() & held
            if child != parent and child[2] == parent[2] and matched and 100 * len(matched) >= min_percent * len(values):
                found.add((*child[:2], *parent[:2], len(values), len(matched),
                           sum(n for v, n in values.items() if v not in held)))
    return found


@pytest.mark.parametrize("min_percent", [1, 90])
def test_made_up_tables(spark, min_percent):
    tables = {
        "a": spark.createDataFrame([("x", 1, 1.0), ("y", 2, 1.0), ("z", 3, None)], "`the key` string, n bigint, v double"),
        "b": spark.createDataFrame([("x", None), ("x", 1), ("X ", 1), (None, 4)], "ref string, n bigint"),
        "none": spark.createDataFrame([], "k string"), "numbers": spark.createDataFrame([(1.5,)], "v double"),
    }
    found = {tuple(r) for r in table_references(tables, min_percent).collect()}
    assert found == brute(tables, min_percent) and (len(found) > 0) == (min_percent == 1)


def test_marketplace_tables(spark, sf0001):
    tables = {name: read_raw(spark, sf0001, name) for name in RAW_SCHEMAS}
    found = {tuple(r) for r in table_references(tables).collect()}
    assert found == brute(tables, 90)
    assert ("order_items", "order_id", "market_orders", "order_id") in {row[:4] for row in found}
