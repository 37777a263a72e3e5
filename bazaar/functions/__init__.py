"""Column-level helpers: dates, keys, money and ratios."""

from bazaar.functions.dates import (
    DEFAULT_CALENDAR_END,
    DEFAULT_CALENDAR_START,
    TIMESTAMP_PATTERN,
    as_date,
    calendar_key,
    date_key,
    key_to_date,
    month_start,
    parse_timestamp,
)
from bazaar.functions.money import MONEY, money_sum, ratio, to_money

__all__ = [
    "DEFAULT_CALENDAR_END",
    "DEFAULT_CALENDAR_START",
    "MONEY",
    "TIMESTAMP_PATTERN",
    "as_date",
    "calendar_key",
    "date_key",
    "key_to_date",
    "money_sum",
    "month_start",
    "parse_timestamp",
    "ratio",
    "to_money",
]
