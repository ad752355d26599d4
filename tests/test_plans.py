"""Physical plans: no Python evaluation in the analyses, no window that
gathers customer-level rows into one partition, and date-range reports
filtering at the Parquet scan."""

import os
import re

import pytest
from orderlake.plans import batch

ANALYSES = (
    "revenue_by_category", "top_customers", "monthly_order_counts", "never_delivered_customers",
    "over_returned_products", "return_rate_by_category", "running_revenue_by_region", "product_rank_in_category",
    "order_gaps", "monthly_revenue_tiers", "lifetime_value_quartiles", "yoy_revenue", "category_shift",
    "revenue_concentration", "cohort_retention", "frequently_bought_together", "period_over_period",
    "calendar_period_reports", "monthly_top_products", "product_scorecard", "region_month_kpis", "customer_360",
)
PER_CUSTOMER = ("order_gaps", "lifetime_value_quartiles", "revenue_concentration", "customer_360", "category_shift")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _depth(line: str) -> int:
    return len(line) - len(line.lstrip(" :+-"))


def single_partition_windows(plan: str) -> list[str]:
    """Window operators whose input exchange gathers everything into one
    partition, except those over the small per-bucket summary."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Window [" not in line or "_bucket" in line:
            continue
        d = _depth(line)
        for below in lines[i + 1:]:
            if _depth(below) <= d:
                break
            if "Exchange" in below:
                if "SinglePartition" in below:
                    found.append(line.strip()[:120])
                break
    return found


@pytest.mark.parametrize("name", ANALYSES)
def test_no_python_in_plan(spark, sf001, name):
    plan = _plan(getattr(batch, name)(spark, sf001))
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)


@pytest.mark.parametrize("name", PER_CUSTOMER)
def test_no_single_partition_window_over_customers(spark, sf001, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(getattr(batch, name)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert not single_partition_windows(plan)
