"""Batch jobs over a folder of raw shop tables.

Each job takes a session and the folder holding ``customers``, ``products``,
``shop_orders`` and ``order_items`` as Parquet, and returns the result
DataFrame of one analysis or check with its default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import (
    approx,
    bridge,
    cleaning,
    current,
    customers,
    graph,
    history,
    models,
    products,
    profile,
    recommend,
    reports,
    revenue,
    validation,
    value,
)
from orderlake.plans.tables import shop_tables

# Default range of the single-period reports: one month of the data.
DEFAULT_PERIOD = ("2025-03-01", "2025-03-31")


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    return shop_tables(spark, folder).clean_orders


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    return shop_tables(spark, folder).clean_products


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    return shop_tables(spark, folder).customers


def clean_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return shop_tables(spark, folder).clean_items


def invalid_emails(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.invalid_emails(shop_tables(spark, folder).raw.customers)


def orphan_order_items(spark: SparkSession, folder: str) -> DataFrame:
    raw = shop_tables(spark, folder).raw
    return cleaning.orphan_order_items(raw.order_items, raw.shop_orders)


def item_anomaly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.item_anomaly_counts(shop_tables(spark, folder).raw.order_items)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.quality_report(shop_tables(spark, folder).raw)


def daily_quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    raw = shop_tables(spark, folder).raw
    return cleaning.daily_quality_trend(raw.shop_orders, raw.order_items)


def current_orders(spark: SparkSession, folder: str) -> DataFrame:
    return shop_tables(spark, folder).orders


def current_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return shop_tables(spark, folder).items


def current_products(spark: SparkSession, folder: str) -> DataFrame:
    return shop_tables(spark, folder).products


def schema_violations(spark: SparkSession, folder: str) -> DataFrame:
    return validation.schema_violations(shop_tables(spark, folder).raw)


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return validation.primary_key_violations(shop_tables(spark, folder).raw)


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return validation.foreign_key_violations(
        t.clean_orders, t.customers, t.raw.order_items, t.raw.shop_orders, t.raw.products
    )


def future_orders(spark: SparkSession, folder: str) -> DataFrame:
    return validation.future_orders(shop_tables(spark, folder).clean_orders)


def line_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return current.line_revenue(shop_tables(spark, folder).items)


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return revenue.revenue_by_category(t.orders, t.items, t.products)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return customers.top_customers(t.orders, t.items)


def monthly_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.monthly_order_counts(shop_tables(spark, folder).orders)


def never_delivered_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.never_delivered_customers(shop_tables(spark, folder).orders)


def over_returned_products(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return products.over_returned_products(t.products, t.items)


def return_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return products.return_rate_by_category(t.products, t.items)


def running_revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return revenue.running_revenue_by_region(t.orders, t.items)


def product_rank_in_category(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return products.product_rank_in_category(t.products, t.items)


def order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return customers.order_gaps(shop_tables(spark, folder).orders)


def monthly_revenue_tiers(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return customers.monthly_revenue_tiers(t.orders, t.items)


def lifetime_value_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return customers.lifetime_value_quartiles(t.orders, t.items)


def yoy_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return revenue.yoy_revenue(t.orders, t.items)


def yoy_revenue_calendar(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return revenue.yoy_revenue_calendar(t.orders, t.items)


def category_shift(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return customers.category_shift(t.orders, t.items, t.products)


def category_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return customers.category_transition_matrix(t.orders, t.items, t.products)


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return customers.revenue_concentration(t.orders, t.items)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return customers.cohort_retention(t.customers, t.orders)


def cohort_retention_long(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return customers.cohort_retention_long(t.customers, t.orders)


def frequently_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return products.frequently_bought_together(t.items, t.products)


def co_purchase_rules(spark: SparkSession, folder: str) -> DataFrame:
    return products.co_purchase_rules(shop_tables(spark, folder).items)


def period_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return reports.period_revenue(t.orders, t.items, *DEFAULT_PERIOD)


def period_activity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.period_activity(shop_tables(spark, folder).orders, *DEFAULT_PERIOD)


def period_over_period(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return reports.period_over_period(t.orders, t.items, *DEFAULT_PERIOD)


def period_top_products(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return reports.period_top_products(t.orders, t.items, t.products, *DEFAULT_PERIOD)


def period_report(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    summary, _top = reports.period_report(t.orders, t.items, t.products, "monthly", *DEFAULT_PERIOD)
    return summary


def calendar_period_reports(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return reports.calendar_period_reports(t.orders, t.items, "month")


def monthly_top_products(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return products.monthly_top_products(t.orders, t.items, t.products)


def product_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return products.product_scorecard(t.products, t.items)


def region_month_kpis(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return reports.region_month_kpis(t.orders, t.items)


def at_risk_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.at_risk_customers(shop_tables(spark, folder).orders)


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    tagged_orders, tagged_items = validation.quarantine_reasons(
        t.clean_orders, t.clean_items, t.customers, t.raw.products
    )
    return validation.quarantine_rows(tagged_orders, tagged_items)



def approx_monthly_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_monthly_unique_customers(shop_tables(spark, folder).orders)


def approx_line_revenue_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return approx.approx_line_revenue_percentiles(t.items, t.products)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_products(shop_tables(spark, folder).items)


def approx_ltv_quartile_bounds(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return approx.approx_ltv_quartile_bounds(t.orders, t.items)


def approx_frequently_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_frequently_bought_together(shop_tables(spark, folder).items)


def co_purchase_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.co_purchase_components(shop_tables(spark, folder).items)


def churn_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return models.churn_risk_scores(t.orders, t.items, t.customers)


def customer_rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return models.customer_rfm_segments(t.orders, t.items)


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return models.revenue_forecast(t.orders, t.items, t.products)


def customer_360(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return customers.customer_360(t.customers, t.orders, t.items, t.products)


def discount_summary_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return products.discount_summary_by_category(t.orders, t.items, t.products)


def weekday_revenue_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return reports.weekday_revenue_profile(t.orders, t.items)


def customer_type_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return customers.customer_type_revenue(t.customers, t.orders, t.items)


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.order_history(shop_tables(spark, folder).clean_orders)


def month_close_restatement(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return history.month_close_restatement(t.clean_orders, t.clean_items)


def product_recommendations(spark: SparkSession, folder: str, cutoff: str = "2025-07-01", n: int = 10) -> DataFrame:
    t = shop_tables(spark, folder)
    return recommend.product_recommendations(t.orders, t.items, t.products, cutoff, n)


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return bridge.revenue_bridge(t.orders, t.items)


def product_margin_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_tables(spark, folder)
    return bridge.product_margin_by_category(t.orders, t.items, t.products)


def profile_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_raw_tables(shop_tables(spark, folder).raw)


def customer_value_forecast(spark: SparkSession, folder: str, cutoff: str = "2025-07-01") -> DataFrame:
    t = shop_tables(spark, folder)
    return value.customer_value_forecast(t.orders, t.items, cutoff)
