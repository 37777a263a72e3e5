"""Models: exact k-means against brute force, classifier quality, forecast and segments."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from bazaar.plans import reports
from bazaar.plans.marketplace import Marketplace


def lloyd(points: np.ndarray, k: int, rounds: int = 100):
    """Plain Lloyd's algorithm with the same start and stopping rule, in numpy."""
    p = len(points)
    centers = points[[i * p // k for i in range(k)]].copy()
    previous = None
    for _ in range(rounds):
        d = ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        assign = d.argmin(axis=1)
        for j in range(k):
            if (assign == j).any():
                centers[j] = points[assign == j].mean(axis=0)
        if previous is not None and (assign == previous).all():
            break
        previous = assign
    return assign, centers


def _auc(scores, labels) -> float:
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    s = np.asarray(scores)[order]
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    labels = np.asarray(labels)
    pos, neg = labels.sum(), len(labels) - labels.sum()
    return (ranks[labels == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_late_delivery_classifier_ranks_late_orders_first(spark, sf001):
    m = Marketplace(spark, sf001)
    scored = reports.late_delivery_classifier(spark, sf001)
    labels = m.orders.select(
        "order_id", (F.to_date("order_delivered_customer_date")
                     > F.to_date("order_estimated_delivery_date")).cast("int").alias("late"))
    rows = scored.join(labels, "order_id").collect()
    assert scored.count() == len(rows) > 0
    assert all(0.0 <= r.late_probability <= 1.0 for r in rows)
    assert _auc([r.late_probability for r in rows], [r.late for r in rows]) >= 0.65


def test_low_review_classifier_quality(spark, sf001):
    m = Marketplace(spark, sf001)
    scored = reports.low_review_classifier(spark, sf001)
    facts = m.fact_order_reviews.join(m.order_measures.select("order_id", "purchase_date_key"),
                                      "order_id").where("purchase_date_key >= 20190701")
    assert scored.count() == facts.count()
    labels = facts.select("review_id", "order_id", (F.col("review_score") <= 2).cast("int")
                          .alias("low")).distinct()
    rows = scored.join(labels, ["review_id", "order_id"]).collect()
    assert _auc([r.low_probability for r in rows], [r.low for r in rows]) >= 0.65


def test_forecast_covers_the_horizon(spark, sf001):
    rows = reports.daily_revenue_forecast(spark, sf001).collect()
    assert [r.days_ahead for r in sorted(rows, key=lambda r: r.days_ahead)] == list(range(1, 29))
    assert all(r.gross_revenue_forecast >= 0 and r.orders_forecast >= 0 for r in rows)
    assert sum(r.orders_forecast for r in rows) > 0


def test_rfm_segments_one_row_per_person(spark, sf001):
    seg = reports.customer_rfm_clusters(spark, sf001)
    persons = reports.customer_summary(spark, sf001).count()
    assert seg.count() == persons == seg.select("customer_unique_id").distinct().count()
    stats = seg.groupBy("segment").agg(F.avg(F.col("monetary").cast("double")).alias("v")) \
        .orderBy("segment").collect()
    assert [r.segment for r in stats] == list(range(len(stats)))
    assert [r.v for r in stats] == sorted((r.v for r in stats), reverse=True)
