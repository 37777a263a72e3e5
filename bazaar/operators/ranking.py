"""Global row numbers and ranks without sending the rows to one task.

``row_number().over(Window.orderBy(k))`` moves every row into one task. Here only
the distinct values of the key are ordered, each with its number of rows: they are
range-partitioned and stored with their partition's number; rows are counted per
partition, and the counts before a partition are added to those before a value inside
it. The rows then meet their value's result in a join. A value held by a third of all
rows is one row until then, and the only table that one task sees holds one row per
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import ensure_checkpoint_dir


def rows_before(df: DataFrame, column: str, ascending: bool = True) -> DataFrame:
    """``_value``, ``_before``: for each distinct value the number of rows ordered before it.

    NULL comes first in ascending order. The result is stored, so that whatever
    joins it plans a plain scan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    order = F.col("_value").asc_nulls_first() if ascending else F.col("_value").desc_nulls_last()
    values = (df.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
              .repartitionByRange(order).withColumn("_part", F.spark_partition_id()).checkpoint())
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = values.groupBy("_part").agg(F.sum("_rows").alias("_part_rows")).select(
        "_part", F.coalesce(F.sum("_part_rows").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (values.join(parts, "_part")
            .select("_value", (F.col("_offset") + F.coalesce(F.sum("_rows").over(inside), F.lit(0)))
                    .cast("bigint").alias("_before"))
            .checkpoint())


def dense_row_number(df: DataFrame, order_col: str, out_col: str,
                     keys: DataFrame | None = None) -> DataFrame:
    """Add ``out_col`` = 1..N following ascending ``order_col`` (byte order for text).

    ``keys`` is a cheaper DataFrame with the same ``order_col`` values, one per
    row of ``df`` (for example the key column of the table ``df`` was built
    from); then ``df`` itself is computed only once. Rows that share a value are
    numbered in any order.
    """
    before = rows_before(keys if keys is not None else df, order_col)
    same = Window.partitionBy(order_col).orderBy(order_col)
    return (df.join(before, df[order_col].eqNullSafe(before["_value"]))
            .withColumn(out_col, F.col("_before") + F.row_number().over(same))
            .drop("_value", "_before"))


def rank_by_value(df: DataFrame, value_col: str, out_col: str, ascending: bool = True) -> DataFrame:
    """Add ``out_col`` = 1 + number of rows ordered strictly before this row's value.

    This is SQL ``rank()`` over the whole table (ties share the smallest rank).
    """
    before = rows_before(df, value_col, ascending)
    return (df.join(before, df[value_col].eqNullSafe(before["_value"]))
            .withColumn(out_col, F.col("_before") + 1)
            .drop("_value", "_before"))
