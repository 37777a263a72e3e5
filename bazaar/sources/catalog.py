"""Materialising results as catalog tables (``<layer>.<name>``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Materialisation mode -> Spark save mode: replace the contents, keep an existing table,
# append rows, or fail when the table exists.
MODES = {"replace": "overwrite", "keep": "ignore", "append": "append", "fail": "errorifexists"}


def materialize(spark: SparkSession, df: DataFrame, layer: str, name: str,
                mode: str = "replace", fmt: str = "parquet") -> str:
    """Create the layer's database if needed and store ``df`` as ``layer.name``.

    ``replace`` (the default) refreshes the table on every run, so a rerun
    reflects changed input; ``keep`` stores it only when it does not exist yet.
    Returns the qualified table name.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {sorted(MODES)}, not {mode!r}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
    qualified = f"`{layer}`.`{name}`"
    df.write.format(fmt).mode(MODES[mode]).saveAsTable(qualified)
    return f"{layer}.{name}"
