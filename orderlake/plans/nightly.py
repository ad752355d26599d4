"""The nightly batch: clean, validate, publish a snapshot of the current
tables, then run every analysis from that snapshot.

Each step replaces its own output folder, and analyses read the newest
committed snapshot, so rerunning after a stop at any point gives the same
outputs. Reading the analyses from the written snapshot also cuts the
lineage: the cleaning and de-duplication run once, not once per analysis.
"""

from __future__ import annotations

import os
from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import customers, products, reports, revenue, validation
from orderlake.parallel import run_all
from orderlake.plans.jobs import run_cleaning
from orderlake.plans.tables import SNAPSHOT_TABLES, published_tables, shop_tables
from orderlake.session import new_run_id, work_dir
from orderlake.sources import publish

def analyses() -> dict:
    """Every analysis of the nightly run, as a function of the snapshot."""
    return {
        "revenue_by_category": lambda s: revenue.revenue_by_category(s.orders, s.items, s.products),
        "top_customers": lambda s: customers.top_customers(s.orders, s.items),
        "monthly_order_counts": lambda s: revenue.monthly_order_counts(s.orders),
        "never_delivered_customers": lambda s: customers.never_delivered_customers(s.orders),
        "over_returned_products": lambda s: products.over_returned_products(s.products, s.items),
        "return_rate_by_category": lambda s: products.return_rate_by_category(s.products, s.items),
        "running_revenue_by_region": lambda s: revenue.running_revenue_by_region(s.orders, s.items),
        "product_rank_in_category": lambda s: products.product_rank_in_category(s.products, s.items),
        "order_gaps": lambda s: customers.order_gaps(s.orders),
        "monthly_revenue_tiers": lambda s: customers.monthly_revenue_tiers(s.orders, s.items),
        "lifetime_value_quartiles": lambda s: customers.lifetime_value_quartiles(s.orders, s.items),
        "yoy_revenue": lambda s: revenue.yoy_revenue(s.orders, s.items),
        "yoy_revenue_calendar": lambda s: revenue.yoy_revenue_calendar(s.orders, s.items),
        "category_shift": lambda s: customers.category_shift(s.orders, s.items, s.products),
        "revenue_concentration": lambda s: customers.revenue_concentration(s.orders, s.items),
        "cohort_retention": lambda s: customers.cohort_retention(s.customers, s.orders),
        "cohort_retention_long": lambda s: customers.cohort_retention_long(s.customers, s.orders),
        "frequently_bought_together": lambda s: products.frequently_bought_together(s.items, s.products),
        "co_purchase_rules": lambda s: products.co_purchase_rules(s.items),
        "calendar_period_reports": lambda s: reports.calendar_period_reports(s.orders, s.items, "month"),
        "monthly_top_products": lambda s: products.monthly_top_products(s.orders, s.items, s.products),
        "product_scorecard": lambda s: products.product_scorecard(s.products, s.items),
        "region_month_kpis": lambda s: reports.region_month_kpis(s.orders, s.items),
        "at_risk_customers": lambda s: customers.at_risk_customers(s.orders),
        "category_transition_matrix": lambda s: customers.category_transition_matrix(s.orders, s.items, s.products),
        "daily_revenue": lambda s: reports.daily_revenue(s.orders, s.items),
        "customer_360": lambda s: customers.customer_360(s.customers, s.orders, s.items, s.products),
        "discount_summary_by_category": lambda s: products.discount_summary_by_category(s.orders, s.items, s.products),
        "weekday_revenue_profile": lambda s: reports.weekday_revenue_profile(s.orders, s.items),
        "customer_type_revenue": lambda s: customers.customer_type_revenue(s.customers, s.orders, s.items),
    }


def nightly_refresh(spark: SparkSession, folder: str, output: str | None = None, workers: int = 4) -> DataFrame:
    """Run the whole nightly batch over the raw tables in ``folder``; one
    summary row per written output: step, name, rows and path.

    Independent writes (the checks, then the analyses) are submitted
    ``workers`` at a time.
    """
    root = output or work_dir(spark, "nightly_refresh")
    t = shop_tables(spark, folder)
    written: list[tuple[str, str, str]] = []

    def record(step: str, name: str, path: str) -> None:
        written.append((step, name, path))

    cleaning_dir = os.path.join(root, "cleaning")
    report = run_cleaning(t, cleaning_dir, workers)
    report_path = os.path.join(cleaning_dir, "quality_report")
    report.write.mode("overwrite").parquet(report_path)
    record("clean", "quality_report", report_path)

    checks = {
        "schema_violations": validation.schema_violations(t.raw),
        "primary_key_violations": validation.primary_key_violations(t.raw),
        "foreign_key_violations": validation.foreign_key_violations(
            t.clean_orders, t.customers, t.raw.order_items, t.raw.shop_orders, t.raw.products
        ),
    }
    def write(df: DataFrame, path: str):
        return lambda: df.write.mode("overwrite").parquet(path)

    check_paths = {name: os.path.join(root, "validation", name) for name in checks}
    run_all([write(df, check_paths[name]) for name, df in checks.items()], workers)
    for name in checks:
        record("validate", name, check_paths[name])

    published = os.path.join(root, "published")
    # Orders are sorted by order date within each file, so the Parquet
    # min/max statistics let date-range reports skip row groups.
    frames = {
        "orders": t.orders.sortWithinPartitions("order_date"),
        "items": t.items,
        "products": t.products,
        "customers": t.customers,
    }
    version = publish.publish(spark, frames, published, new_run_id(), workers)
    for name in SNAPSHOT_TABLES:
        record("publish", name, os.path.join(published, version, name))

    snap = published_tables(spark, published)
    analysis_paths = {name: os.path.join(root, "analyses", name) for name in analyses()}
    run_all([write(build(snap), analysis_paths[name]) for name, build in analyses().items()], workers)
    for name in analyses():
        record("analyse", name, analysis_paths[name])

    counts = run_all([(lambda p=p: spark.read.parquet(p).count()) for _, _, p in written], workers)
    summary = [(step, name, n, path) for (step, name, path), n in zip(written, counts)]
    return spark.createDataFrame(summary, "step string, name string, rows bigint, path string")
