"""The date dimension: one row per day of a gap-free calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.dates import (
    DEFAULT_CALENDAR_END,
    DEFAULT_CALENDAR_START,
    as_date,
    date_key,
)

# Day and month names are blank-padded to nine characters, the width of the
# longest English names (Wednesday, September).
NAME_WIDTH = 9


def calendar_days(start: dt.date | str, end: dt.date | str) -> int:
    start, end = as_date(start), as_date(end)
    if end < start:
        raise ValueError(f"calendar end {end} is before its start {start}")
    return (end - start).days + 1


def dim_date(spark: SparkSession, start: dt.date | str = DEFAULT_CALENDAR_START,
             end: dt.date | str = DEFAULT_CALENDAR_END) -> DataFrame:
    """Twelve-column calendar from ``start`` to ``end``, both included.

    Day of week is ISO (Monday 1 .. Sunday 7); the week number is ISO while the
    year is the calendar year, so early-January days may carry week 52 or 53.
    Its size is fixed by the two dates, never by the data.
    """
    start = as_date(start)
    days = calendar_days(start, end)
    d = F.col("full_date")
    isodow = F.weekday(d) + 1
    return (
        spark.range(0, days, numPartitions=1)
        .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))
        .select(
            date_key(d).alias("date_key"),
            d,
            isodow.cast("int").alias("day_of_week"),
            F.rpad(F.date_format(d, "EEEE"), NAME_WIDTH, " ").alias("day_name"),
            F.dayofmonth(d).alias("day_of_month"),
            F.dayofyear(d).alias("day_of_year"),
            F.weekofyear(d).alias("week_of_year"),
            F.month(d).alias("month"),
            F.rpad(F.date_format(d, "MMMM"), NAME_WIDTH, " ").alias("month_name"),
            F.quarter(d).alias("quarter"),
            F.year(d).alias("year"),
            isodow.isin(6, 7).alias("is_weekend"),
        )
    )
