"""Intermediate tables of one run, in the shared working folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from bazaar.session import delete_folder, new_run_dir

# Lets Spark delete a query's shuffle files when the query ends, not when the driver collects garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Stores tables, so that a lost executor costs no earlier step, and deletes them once they are used up."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.folder = spark, new_run_dir(spark, purpose)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def drop(self, name: str) -> None:
        delete_folder(self.spark, f"{self.folder}/{name}")


@contextmanager
def prompt_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within it, the session frees the disk space of shuffles as soon as each query ends."""
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(CLEANUP) if before is None else spark.conf.set(CLEANUP, before)
