"""Splitting silver tables into clean rows and a quarantine."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.concurrency import run_all
from bazaar.operators.auditing import quarantined_checks, with_broken_checks
from bazaar.session import new_run_dir

CHECKED_TABLES = ("orders", "order_items", "order_reviews")


def split_tables(spark: SparkSession, silver: Mapping[str, DataFrame], as_of: dt.datetime,
                 out_dir: str) -> dict[str, DataFrame]:
    """Write each checked table once, bad rows in a folder of their own, and read it back.

    ``<out_dir>/<table>/quarantined=false`` holds the clean rows, ``quarantined=true``
    those that break a check, with ``broken_checks`` naming the checks.
    """
    checked = {t: with_broken_checks(silver, t, as_of).withColumn(
        "quarantined", F.size("broken_checks") > 0) for t in CHECKED_TABLES}
    run_all({t: (lambda t=t: checked[t].write.partitionBy("quarantined").parquet(f"{out_dir}/{t}"))
             for t in CHECKED_TABLES})
    return {t: spark.read.schema(checked[t].schema).parquet(f"{out_dir}/{t}") for t in CHECKED_TABLES}


def clean_rows(split: DataFrame) -> DataFrame:
    """The clean rows of a split table with the columns of silver."""
    return split.where(~F.col("quarantined")).drop("quarantined", "broken_checks")


def quarantine_invalid_rows(spark: SparkSession, silver: Mapping[str, DataFrame], as_of: dt.datetime,
                            out_dir: str | None = None) -> DataFrame:
    """Split the checked tables and return one row per quarantined row and check it breaks."""
    split = split_tables(spark, silver, as_of, out_dir or new_run_dir(spark, "quarantine"))
    return reduce(DataFrame.unionByName, [
        quarantined_checks(rows.where("quarantined"), table) for table, rows in split.items()])
