"""The value forecast against what customers really spent."""

import datetime as dt
import math

from pyspark.sql import functions as F

from orderlake.operators import value
from orderlake.plans.tables import shop_tables

CUTOFF = "2025-07-01"


def test_forecast_finds_the_best_customers(spark, sf001):
    t = shop_tables(spark, sf001)
    history = value.spending_history(value.order_values(t.orders, t.items), dt.date.fromisoformat(CUTOFF))
    real = {r.customer_id: (r.spent, r.revenue_180) for r in history.collect()}
    forecast = {r.customer_id: r.expected_value for r in value.customer_value_forecast(t.orders, t.items, CUTOFF).collect()}
    assert forecast.keys() == real.keys() and len(real) >= 1000
    tenth = -(-len(real) // 10)
    chosen = sorted(real, key=lambda c: (-forecast[c], c))[:tenth]
    recent = sorted(real, key=lambda c: (-real[c][1], c))[:tenth]
    assert sum(real[c][0] for c in chosen) >= 1.1 * sum(real[c][0] for c in recent)
    assert 0.5 <= sum(forecast.values()) / sum(spent for spent, _ in real.values()) <= 2


def test_forecast_ignores_later_orders(spark, data_root):
    t = shop_tables(spark, f"{data_root}/sf0.001")
    past = t.orders.where(F.col("order_date") < CUTOFF)
    with_later, without = (
        {r.customer_id: round(r.expected_value, 2) for r in value.customer_value_forecast(o, t.items, CUTOFF).collect()} for o in (t.orders, past)
    )
    assert with_later == without


def test_no_half_year_to_learn_from(spark, data_root):
    t = shop_tables(spark, f"{data_root}/sf0.001")
    got = value.customer_value_forecast(t.orders, t.items, "2023-02-01").collect()
    assert got and all(math.isfinite(r.expected_value) for r in got)
    assert value.customer_value_forecast(t.orders, t.items, "2020-01-01").collect() == []
