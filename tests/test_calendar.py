"""The date dimension."""

from __future__ import annotations

import datetime as dt

from bazaar.operators.calendar import dim_date


def test_default_calendar_has_every_day_once(spark):
    rows = dim_date(spark).collect()
    assert len(rows) == 1827
    assert len({r.date_key for r in rows}) == 1827
    assert sum(r.is_weekend for r in rows) == 522
    assert all(len(r.day_name) == 9 and len(r.month_name) == 9 for r in rows)
    assert rows[0].full_date == dt.date(2016, 1, 1) and rows[-1].full_date == dt.date(2020, 12, 31)


def test_iso_day_and_week_with_calendar_year(spark):
    cal = {r.full_date: r for r in dim_date(spark, "2016-01-01", "2018-12-31").collect()}
    def pick(d):
        return cal[d].day_of_week, cal[d].week_of_year, cal[d].year

    assert pick(dt.date(2016, 1, 1)) == (5, 53, 2016)
    assert pick(dt.date(2016, 1, 3)) == (7, 53, 2016)
    assert pick(dt.date(2018, 12, 31)) == (1, 1, 2018)
    assert cal[dt.date(2016, 1, 1)].date_key == 20160101
    assert cal[dt.date(2016, 1, 1)].day_name == "Friday   "
    assert cal[dt.date(2016, 1, 1)].month_name == "January  "
