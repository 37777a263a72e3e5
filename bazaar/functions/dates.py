"""Date and time column helpers.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation. Timestamps are zone-less (``timestamp_ntz``): the exports carry
local wall-clock text without a zone, and keeping them zone-less makes every
date key independent of the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepts 'YYYY-MM-DD HH:MM:SS' with unpadded fields, and a bare date (midnight).
TIMESTAMP_PATTERN = "y-M-d[ H:m:s]"

DEFAULT_CALENDAR_START = dt.date(2016, 1, 1)
DEFAULT_CALENDAR_END = dt.date(2020, 12, 31)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column, label: str | None = None) -> Column:
    """Parse export text into ``timestamp_ntz``; NULL stays NULL, junk fails the job.

    Under ANSI mode the parser itself raises; the explicit ``raise_error`` keeps
    the same behaviour when a session runs with ANSI mode off.
    """
    text = _col(c)
    parsed = F.to_timestamp_ntz(text, F.lit(TIMESTAMP_PATTERN))
    what = label or "timestamp"
    return F.coalesce(parsed, F.when(text.isNotNull(), F.raise_error(
        F.concat(F.lit(f"cannot parse {what} text: "), text)).cast("timestamp_ntz")))


def date_key(d: str | Column) -> Column:
    """Integer ``yyyyMMdd`` key of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_key(ts: str | Column, start: dt.date, end: dt.date) -> Column:
    """Date key of a timestamp's day, NULL when NULL or outside ``[start, end]``.

    The calendar is gap-free, so looking a day up in it is a range test: no join
    against the date dimension is needed.
    """
    d = F.to_date(_col(ts))
    return F.when(d.between(F.lit(start), F.lit(end)), date_key(d))


def key_to_date(key: str | Column) -> Column:
    """Date of a ``yyyyMMdd`` key."""
    k = _col(key)
    return F.make_date(F.floor(k / 10000).cast("int"),
                       (F.floor(k / 100) % 100).cast("int"),
                       (k % 100).cast("int"))


def month_start(d: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(d)), "month")


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
