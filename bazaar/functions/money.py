"""Exact money and safe ratios.

Amounts are ``decimal(18,2)``: sums of decimals do not depend on row order, so
results are identical however Spark partitions the data. Ratios divide two
exact totals as doubles and give NULL for a zero divisor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def to_money(c: str | Column) -> Column:
    """Cast an amount to two decimal places, rounding half away from zero."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY)


def money_sum(c: str | Column) -> Column:
    """Exact sum of a money column, kept as ``decimal(18,2)``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c).cast(MONEY)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the divisor is 0 or NULL."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), d.cast("double"))
