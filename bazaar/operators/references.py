"""Finding which columns refer to which keys, from the values alone.

Every column's distinct values are brought together once, each with the columns that hold it.
From there all pairs of columns are counted in one pass, however many tables there are.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.session import ensure_checkpoint_dir

TYPES = ("string", "bigint")


def column_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``type``, ``table``, ``column``, ``value`` and its ``rows`` for all text and whole-number columns."""
    def long_form(name: str, df: DataFrame) -> DataFrame:
        cells = [F.struct(F.lit(kind).alias("type"), F.lit(name).alias("table"), F.lit(column).alias("column"),
                          F.col(f"`{column}`").cast("string").alias("value"))
                 for column, kind in df.dtypes if kind in TYPES]
        return df.select(F.inline(F.array(*cells)))

    cells = reduce(DataFrame.union, [long_form(name, df) for name, df in tables.items()
                                     if set(TYPES) & {kind for _, kind in df.dtypes}])
    return cells.groupBy(cells.columns).agg(F.count("*").alias("rows"))


def table_references(tables: Mapping[str, DataFrame], min_percent: int = 90) -> DataFrame:
    """Pairs of columns where the parent is a key and holds most distinct values of the child.

    A parent has rows, no NULL and no repeated value. ``min_percent`` of the child's distinct values
    must occur in it; ``orphan_rows`` counts the rows of the others.
    """
    ensure_checkpoint_dir(next(iter(tables.values())).sparkSession)
    values = column_values(tables).checkpoint()
    place = F.struct("table", "column")
    known = F.col("value").isNotNull()
    # One row per column of the tables, whatever their size.
    columns = values.groupBy(place.alias("place")).agg(
        F.count_if(known).alias("child_values"), F.sum(F.when(known, F.col("rows"))).alias("child_rows"),
        (F.bool_and(known) & (F.max("rows") == 1)).alias("is_key"))
    keys = F.broadcast(columns.where("is_key").select(F.col("place").alias("parent")))
    holders = values.where(known).groupBy("type", "value").agg(
        F.collect_list(F.struct(place.alias("child"), "rows")).alias("holders"))
    pairs = holders.select("holders", F.explode("holders.child").alias("parent")).join(keys, "parent").select(
        "parent", F.inline("holders")).where("child != parent")
    matched = pairs.groupBy("child", "parent").agg(F.count("*").alias("matched_values"), F.sum("rows").alias("matched_rows"))
    return (matched.join(F.broadcast(columns), matched["child"] == columns["place"])
            .where(F.col("matched_values") * 100 >= F.col("child_values") * min_percent)
            .select(F.col("child.table").alias("child_table"), F.col("child.column").alias("child_column"),
                    F.col("parent.table").alias("parent_table"), F.col("parent.column").alias("parent_column"),
                    "child_values", "matched_values", (F.col("child_rows") - F.col("matched_rows")).alias("orphan_rows")))
