"""One marketplace data set as lazily built silver and gold DataFrames.

``Marketplace`` reads the nine raw exports of a folder and exposes every silver
table, dimension and fact as a property. Nothing runs until a result is
written or collected; properties are memoised so one query that uses a fact
twice shares one logical subtree, which lets Spark reuse its exchanges.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bazaar.functions.dates import DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START, as_date
from bazaar.operators import gold
from bazaar.operators.calendar import dim_date
from bazaar.operators.silver import SILVER_BUILDERS
from bazaar.schemas import SILVER_NAMES
from bazaar.sources.tables import read_raw


class _LazySilver(Mapping):
    """Silver tables by silver name, each built on first access."""

    def __init__(self, owner: "Marketplace"):
        self._owner = owner
        self._built: dict[str, DataFrame] = {}
        self._raw_of = {silver: raw for raw, silver in SILVER_NAMES.items()}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built and name in self._owner.given_silver:
            self._built[name] = self._owner.given_silver[name]
        if name not in self._built:
            raw = self._raw_of[name]
            self._built[name] = SILVER_BUILDERS[raw](self._owner.raw(raw))
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._raw_of)

    def __len__(self) -> int:
        return len(self._raw_of)


class Marketplace:
    """Silver and gold views of the raw exports stored under ``source_dir``.

    ``raw_tables`` replaces raw tables by name; ``silver_tables`` supplies
    already-typed silver tables (for example a written silver build), which are
    then used as they are.
    """

    def __init__(self, spark: SparkSession, source_dir: str,
                 calendar_start: dt.date | str = DEFAULT_CALENDAR_START,
                 calendar_end: dt.date | str = DEFAULT_CALENDAR_END,
                 raw_tables: Mapping[str, DataFrame] | None = None,
                 silver_tables: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.start = as_date(calendar_start)
        self.end = as_date(calendar_end)
        self._raw = dict(raw_tables or {})
        self.given_silver = dict(silver_tables or {})

    # raw and silver -------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_raw(self.spark, self.source_dir, name)
        return self._raw[name]

    @cached_property
    def silver(self) -> Mapping[str, DataFrame]:
        """Silver tables by silver name (``orders``, ``order_items``, ...), built lazily."""
        return _LazySilver(self)

    @property
    def orders(self) -> DataFrame:
        return self.silver["orders"]

    @property
    def items(self) -> DataFrame:
        return self.silver["order_items"]

    @property
    def payments(self) -> DataFrame:
        return self.silver["order_payments"]

    @property
    def reviews(self) -> DataFrame:
        return self.silver["order_reviews"]

    @property
    def customers(self) -> DataFrame:
        return self.silver["customers"]

    @property
    def sellers(self) -> DataFrame:
        return self.silver["sellers"]

    @property
    def products(self) -> DataFrame:
        return self.silver["products"]

    @property
    def translation(self) -> DataFrame:
        return self.silver["product_category_name_translation"]

    @property
    def geolocation(self) -> DataFrame:
        return self.silver["geolocation"]

    # gold -------------------------------------------------------------------
    @cached_property
    def calendar(self) -> DataFrame:
        return dim_date(self.spark, self.start, self.end)

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(self.products, self.translation)

    @cached_property
    def fact_order_reviews(self) -> DataFrame:
        return gold.fact_order_reviews(self.reviews, self.start, self.end)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return gold.fact_order_items(self.orders, self.items, self.start, self.end)

    @cached_property
    def fact_order_payments(self) -> DataFrame:
        return gold.fact_order_payments(self.orders, self.payments, self.start, self.end)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return gold.fact_orders(self.orders, self.items, self.payments, self.start, self.end)

    @cached_property
    def order_measures(self) -> DataFrame:
        """The order fact without its dense key, which no measure needs."""
        return gold.order_measures(self.orders, self.items, self.payments, self.start, self.end)

    @cached_property
    def fact_daily_marketplace_kpis(self) -> DataFrame:
        return gold.fact_daily_marketplace_kpis(self.order_measures, self.calendar)
