"""Recommendations keep their rules, beat plain chance and follow taste."""

import datetime as dt

from orderlake.operators import recommend
from orderlake.plans.tables import shop_tables
from orderlake.schema import CLEAN_ORDER_ITEMS, CLEAN_ORDERS, CLEAN_PRODUCTS
from orderlake.testing import compare_rows


def test_rules_and_hit_share(spark, sf001):
    t = shop_tables(spark, sf001)
    cutoff, n = "2025-07-01", 10
    bought = recommend.purchases(t.orders, t.items, t.products).cache()
    before = bought.where(f"day < '{cutoff}'")
    got = recommend.product_recommendations(t.orders, t.items, t.products, cutoff, n).cache()
    each = got.groupBy("customer_id").agg({"rank": "max", "product_id": "count"}).toDF("c", "a", "b")
    assert each.where("a <> 10 or b <> 10").isEmpty() and each.count() == before.select("customer_id").distinct().count()
    assert got.dropDuplicates(["customer_id", "product_id"]).count() == got.count()
    assert got.join(before, ["customer_id", "product_id"]).isEmpty()
    assert got.join(before, "product_id", "left_anti").isEmpty()
    plain = recommend.product_recommendations(t.orders, t.items, t.products, cutoff, n, taste=0)
    share = lambda r: recommend.hit_share(r, bought, cutoff).first()[0]
    assert share(got) >= 0.8 * share(plain) > 0


def test_customers_get_what_customers_like_them_buy(spark):
    """Two groups of customers, each with products of its own; the last product of
    each customer is kept back."""
    day = dt.datetime(2024, 5, 1)
    orders, items = [], []
    for c in range(40):
        own = [f"P{(c % 2) * 10 + (c // 2 + k) % 10:02}" for k in range(9)]
        orders.append((f"O{c}", f"C{c:02}", day, "PLACED", "EAST", day))
        items += [(f"I{c}-{p}", f"O{c}", p, 1, None, None, day) for p in own]
    products = spark.createDataFrame([(f"P{p:02}", "x", "x", "x", None) for p in range(21)], CLEAN_PRODUCTS)
    o, i = spark.createDataFrame(orders, CLEAN_ORDERS), spark.createDataFrame(items, CLEAN_ORDER_ITEMS)
    got = recommend.product_recommendations(o, i, products, n=3, hidden=2).where("rank = 1").collect()
    assert len(got) == 40
    assert sum(int(r.product_id[1:]) // 10 == int(r.customer_id[1:]) % 2 for r in got) >= 38
    rest = recommend.product_recommendations(o, i, products, n=50).groupBy("customer_id").count().collect()
    assert {r["count"] for r in rest} == {11}  # all that anyone bought but this customer
    assert recommend.product_recommendations(o, i, products, "2024-01-01").count() == 0


def test_scores_are_made_where_their_customer_is(spark, sf001, monkeypatch):
    """The plan deals out no row for a customer and a best-seller before the choice,
    and a longer reach than can be sent to every task gives the same rows."""
    t = shop_tables(spark, sf001)
    got = recommend.product_recommendations(t.orders, t.items, t.products)
    plan = got._jdf.queryExecution().executedPlan().toString()
    scores = plan[plan.index("WindowGroupLimit") : plan.index("Generate explode")]
    assert "BroadcastHashJoin" in scores and "Exchange hashpartitioning" not in scores
    monkeypatch.setattr(recommend, "SENT", 0)
    assert not compare_rows(recommend.product_recommendations(t.orders, t.items, t.products).collect(), got.collect())
