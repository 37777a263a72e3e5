"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

RAW_TABLES = (
    "market_orders", "order_items", "order_payments", "order_reviews", "customers", "sellers",
    "products", "product_category_name_translation", "geolocation", "events",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB connection with each raw table as a view of its Parquet file."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v)
                 for v in row)


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_result, duck_result, label: str = "") -> None:
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    assert s_cols == d_cols, f"{label}: columns differ {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"{label}: {len(s_rows)} rows vs {len(d_rows)}"
    s_sorted = sorted(s_rows, key=_key)
    d_sorted = sorted(d_rows, key=_key)
    for i, (a, b) in enumerate(zip(s_sorted, d_sorted)):
        if not all(_same(x, y) for x, y in zip(a, b)):
            raise AssertionError(f"{label}: row {i} differs\n spark {a}\n duck  {b}")
