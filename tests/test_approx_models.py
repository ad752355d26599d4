"""Approximate operators within their error bounds, components on a
hand-built graph, and held-out accuracy of the churn model."""

import datetime as dt
import math
import os
from decimal import Decimal

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from orderlake.operators import approx, graph, models
from orderlake.operators.lines import month_text
from orderlake.plans.tables import shop_tables
from orderlake.schema import CLEAN_ORDER_ITEMS


def _tables(spark, data_root):
    return shop_tables(spark, os.path.join(data_root, "sf0.01"))


def _within_rank_band(sorted_values, q, estimate):
    n = len(sorted_values)
    lo = min(max(math.floor((q - 0.01) * n), 1), n)
    hi = min(max(math.ceil((q + 0.01) * n), 1), n)
    return sorted_values[lo - 1] <= estimate <= sorted_values[hi - 1]


def test_unique_customers_estimate(spark, data_root):
    t = _tables(spark, data_root)
    exact = dict(
        t.orders.where(F.col("order_date").isNotNull())
        .groupBy(month_text("order_date").alias("m")).agg(F.count_distinct("customer_id")).collect()
    )
    got = dict(approx.approx_monthly_unique_customers(t.orders).collect())
    assert set(got) == set(exact)
    for m, v in got.items():
        assert abs(v - exact[m]) <= 0.06 * exact[m], m


def test_percentiles_in_band(spark, data_root):
    t = _tables(spark, data_root)
    got = approx.approx_line_revenue_percentiles(t.items, t.products).collect()
    from orderlake.functions import line_revenue_expr
    lines = t.items.select("product_id", line_revenue_expr().cast("double").alias("rev")).where("rev is not null").join(
        t.products.select("product_id", "category"), "product_id")
    for row in got:
        values = sorted(r.rev for r in lines.where(F.col("category").eqNullSafe(F.lit(row.category))).collect())
        assert row.lines == len(values)
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _within_rank_band(values, q, est), (row.category, q)


def test_top_products_error_and_recall(spark, data_root):
    t = _tables(spark, data_root)
    exact = {r.product_id: r.u for r in t.items.where("quantity > 0 and product_id is not null").groupBy("product_id").agg(
        F.sum("quantity").alias("u")).collect()}
    total = sum(exact.values())
    got = {r.product_id: r.approx_units for r in approx.approx_top_products(t.items, k=20).collect()}
    assert len(got) == 20
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.001 * total
    kth = sorted(exact.values(), reverse=True)[19]
    for pid, units in exact.items():
        if units > kth + 0.002 * total:
            assert pid in got


def test_small_summary_keeps_its_bound(spark, data_root):
    t = _tables(spark, data_root)
    exact = {r.product_id: r.u for r in t.items.where("quantity > 0 and product_id is not null").groupBy("product_id").agg(
        F.sum("quantity").alias("u")).collect()}
    total = sum(exact.values())
    partitions = t.items.rdd.getNumPartitions()
    got = approx.approx_top_products(t.items, k=20, capacity=50).collect()
    for r in got:
        assert 0 <= exact[r.product_id] - r.approx_units <= total / 51 + 1e-9 * partitions


def test_components_on_small_graph(spark):
    t0 = dt.datetime(2024, 1, 1)
    baskets = {"O1": ["P5", "P4"], "O2": ["P4", "P3"], "O3": ["P3", "P2"], "O4": ["P9", "P8"], "O5": ["P7"]}
    rows = []
    for rep in range(3):
        for oid, prods in baskets.items():
            for j, p in enumerate(prods):
                rows.append((f"I{oid}{rep}{j}", f"{oid}-{rep}", p, 1, Decimal("1.00"), Decimal("0"), t0))
    # a pair seen in only two orders is no link
    rows += [("IX1", "OX1", "P1", 1, Decimal("1.00"), None, t0), ("IX2", "OX1", "P2", 1, Decimal("1.00"), None, t0),
             ("IX3", "OX2", "P1", 1, Decimal("1.00"), None, t0), ("IX4", "OX2", "P2", 1, Decimal("1.00"), None, t0)]
    items = spark.createDataFrame(rows, CLEAN_ORDER_ITEMS)
    got = sorted(tuple(r) for r in graph.co_purchase_components(items, 3).collect())
    assert got == [("P2", "P2", 4), ("P3", "P2", 4), ("P4", "P2", 4), ("P5", "P2", 4), ("P8", "P8", 2), ("P9", "P8", 2)]


def test_churn_scores_rank_held_out_customers(spark, data_root):
    t = _tables(spark, data_root)
    features = models.churn_features(t.orders, t.items, t.customers)
    scores = models.churn_risk_scores(t.orders, t.items, t.customers)
    assert scores.count() == features.count() == scores.select("customer_id").distinct().count()
    assert scores.where((F.col("churn_score") < 0) | (F.col("churn_score") > 1)).count() == 0
    held = features.where("held_out").select("customer_id", "label").join(scores, "customer_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_score", labelCol="label").evaluate(held)
    assert auc >= 0.65, auc


def test_rfm_segments_cover_customers(spark, data_root):
    t = _tables(spark, data_root)
    seg = models.customer_rfm_segments(t.orders, t.items, k=4)
    assert seg.count() == seg.select("customer_id").distinct().count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} == {1, 2, 3, 4}
    means = {r.segment: r.m for r in seg.groupBy("segment").agg(F.avg(F.col("monetary").cast("double")).alias("m")).collect()}
    assert means[1] == max(means.values())


def test_forecast_has_horizon_per_category(spark, data_root):
    t = _tables(spark, data_root)
    fc = models.revenue_forecast(t.orders, t.items, t.products, horizon=6).collect()
    per_cat = {}
    for r in fc:
        per_cat.setdefault(r.category, []).append(r.month)
    assert all(len(v) == 6 for v in per_cat.values())


def test_order_dated_in_the_future_changes_no_model_input(spark, data_root):
    t = _tables(spark, data_root)
    first = t.orders.where("order_date < received_at and status = 'DELIVERED'").limit(1)
    stray = first.withColumn("order_id", F.lit("O-stray")).withColumn("order_date", F.col("order_date") + F.expr("interval 20 years"))
    more = t.orders.union(stray.select(t.orders.columns))
    assert models.rfm_table(more, t.items).exceptAll(models.rfm_table(t.orders, t.items)).isEmpty()
    month = lambda orders: models.revenue_forecast(orders, t.items, t.products, horizon=1).agg(F.max("month")).first()[0]
    assert month(more) == month(t.orders) == "2026-01"


def test_too_many_segments_are_refused(spark, data_root):
    t = _tables(spark, data_root)
    with pytest.raises(ValueError):
        models.customer_rfm_segments(t.orders, t.items, k=7)


def test_components_on_a_long_chain(spark):
    n = 200
    edges = spark.createDataFrame([(f"V{i:04d}", f"V{i + 1:04d}") for i in range(n - 1)], "src string, dst string")
    comps = graph.connected_components(edges, max_iterations=40).collect()
    assert len(comps) == n and {r.component for r in comps} == {"V0000"}
