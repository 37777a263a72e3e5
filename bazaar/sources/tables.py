"""Reading the raw marketplace exports stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bazaar.schemas import COPIED_AS_GIVEN, RAW_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    Columns beyond the declared ones are read only of the tables that silver copies
    as they are; the others need no look at the file footers. Column pruning and
    filters of later steps reach the Parquet scan.
    """
    schema, path = RAW_SCHEMAS.get(name), table_path(folder, name)
    if schema is None:
        return spark.read.parquet(path)
    if name in COPIED_AS_GIVEN:
        stored = spark.read.parquet(path).schema
        schema = T.StructType([*schema.fields, *[f for f in stored if f.name not in schema.names]])
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read any table of a folder as stored, without projection."""
    return spark.read.parquet(table_path(folder, name))
