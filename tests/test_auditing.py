"""Row reconciliation, quarantine, city names and delivery estimates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from golden import golden_raw
from pyspark.sql import functions as F

from bazaar.operators import auditing
from bazaar.operators.places import standard_city
from bazaar.operators.quality import quality_report
from bazaar.plans import quarantine, reports
from bazaar.plans.marketplace import Marketplace

AS_OF = dt.datetime(2021, 6, 1)


def test_reconciliation_by_hand(spark):
    m = Marketplace(spark, "", raw_tables=golden_raw(spark))
    rows = auditing.gold_row_reconciliation(m.silver, m.start, m.end).collect()
    d = Decimal
    assert sorted(tuple(r) for r in rows) == [
        ("fact_daily_marketplace_kpis", "date_off_calendar", 1, d("40.00")),
        ("fact_daily_marketplace_kpis", "kept", 4, d("200.00")),
        ("fact_order_items", "date_off_calendar", 2, d("60.00")),
        ("fact_order_items", "kept", 3, d("180.00")),
        ("fact_order_payments", "date_missing", 1, d("25.00")),
        ("fact_order_payments", "kept", 4, d("239.00")),
        ("fact_order_reviews", "date_missing", 1, None),
        ("fact_order_reviews", "kept", 2, None),
    ]


@pytest.mark.parametrize("data", ["sf0001", "odd_dir"])
def test_reconciliation_adds_up(spark, request, data):
    m = Marketplace(spark, request.getfixturevalue(data))
    rows = auditing.gold_row_reconciliation(m.silver, m.start, m.end).collect()
    kept = {r.table_name: r.rows_count for r in rows if r.outcome == "kept"}
    assert kept["fact_order_items"] == m.fact_order_items.count()
    assert kept["fact_order_payments"] == m.fact_order_payments.count()
    assert kept["fact_order_reviews"] == m.fact_order_reviews.count()
    assert sum(r.rows_count for r in rows if r.table_name == "fact_order_reviews") == m.reviews.count()


@pytest.mark.parametrize("data", ["sf0001", "odd_dir"])
def test_quarantine_agrees_with_the_checks_and_keeps_every_row(spark, request, data, tmp_path):
    silver = Marketplace(spark, request.getfixturevalue(data)).silver
    split = quarantine.split_tables(spark, silver, AS_OF, str(tmp_path / "split"))
    counts: dict[str, int] = {}
    for table, rows in split.items():
        clean, bad = quarantine.clean_rows(rows), rows.where("quarantined")
        assert clean.columns == silver[table].columns
        both = clean.unionByName(bad.select(clean.columns))
        assert both.exceptAll(silver[table]).isEmpty() and silver[table].exceptAll(both).isEmpty()
        for r in auditing.quarantined_checks(bad, table).groupBy("check_name").count().collect():
            counts[r.check_name] = r["count"]
    expected = {r.check_name: r.violation_count for r in quality_report(silver, AS_OF).collect()}
    assert counts == expected


def test_standard_city_spellings(spark):
    spellings = [" São  Paulo", "SÃO PAULO ", "sao paulo", "Trøndelag", "D'Oeste-Å", "Ế", "a ́ b", None]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(spellings)], "i int, city string")
    once = df.select("i", standard_city("city").alias("city"))
    expected = ["sao paulo"] * 3 + ["trøndelag", "d'oeste-a", "e", "a b", None]
    assert [r.city for r in once.orderBy("i").collect()] == expected
    assert [r.city for r in once.select("i", standard_city("city").alias("city")).orderBy("i").collect()] == expected


def test_delivery_estimates_beat_the_median(spark, sf001):
    cutoff = dt.date(2019, 7, 1)
    orders = Marketplace(spark, sf001).orders
    days = F.timestamp_diff("SECOND", F.col("order_purchase_timestamp"),
                            F.col("order_delivered_customer_date")) / 86400.0
    timed = orders.where("order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL").select(
        "order_id", "order_purchase_timestamp", days.alias("days"))
    median = timed.where(F.col("order_purchase_timestamp") < F.lit(cutoff)).agg(F.median("days")).first()[0]
    estimates = reports.delivery_time_estimates(spark, sf001)
    assert estimates.count() == orders.where(F.col("order_purchase_timestamp") >= F.lit(cutoff)).count()
    assert estimates.where("expected_days IS NULL OR isnan(expected_days) OR expected_days < 0").isEmpty()
    errors = timed.join(estimates, "order_id").agg(
        F.avg(F.abs(F.col("days") - F.col("expected_days"))), F.avg(F.abs(F.col("days") - median))).first()
    assert errors[0] <= 0.85 * errors[1]
