"""One standard name for every spelling of a city."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@cache
def accented_letters() -> tuple[str, str]:
    """All characters that are one character plus combining marks, and those plain characters."""
    plain = {}
    for code in range(sys.maxunicode + 1):
        parts = unicodedata.normalize("NFD", chr(code))
        if len(parts) > 1:
            base = [c for c in parts if not unicodedata.category(c).startswith("M")]
            if len(base) == 1:
                plain[chr(code)] = base[0]
    return "".join(plain), "".join(plain.values())


def standard_city(city: str | Column) -> Column:
    """City text in lower case without accents, with single spaces inside and none around.

    An accent counts whether it is part of its letter or a character of its own.
    Letters that are no accented form of another, hyphens and apostrophes stay.
    """
    accented, plain = accented_letters()
    letters = F.translate(F.lower(city), accented, plain)
    spaced = F.regexp_replace(F.regexp_replace(letters, r"\p{M}+", ""), r"(?U)\s+", " ")
    return F.trim(spaced)


def standard_city_names(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Each (state, city) spelling of the three tables with its standard name and row count.

    Rows are counted per spelling before a name is worked out, so the text work
    depends on the number of spellings and not on the number of rows.
    """
    places = reduce(DataFrame.unionAll, [
        customers.select(F.col("customer_state").alias("state"), F.col("customer_city").alias("city")),
        sellers.select("seller_state", "seller_city"),
        geolocation.select("geolocation_state", "geolocation_city"),
    ])
    spellings = places.groupBy("state", "city").agg(F.count(F.lit(1)).alias("rows_count"))
    return spellings.select("state", "city", standard_city("city").alias("standard_city"), "rows_count")
