"""Schemas of the rows that Python tasks return."""

from __future__ import annotations

from pyspark.sql.types import StructType


def extended(schema: StructType, ddl: str) -> StructType:
    """A new schema: the fields of ``schema``, then those that ``ddl`` declares."""
    return StructType([*schema.fields, *StructType.fromDDL(ddl).fields])
