"""Approximate answers for very large tables: sketches instead of exact
distinct counts, sorts and pair tables."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import line_revenue_expr
from orderlake.operators.customers import customer_revenue
from orderlake.operators.lines import month_text
from orderlake.operators.products import top_pairs


def approx_monthly_unique_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ordering customers per month.

    The month set is exact; each month's sketch is built map-side and merged,
    so no distinct customer list is shuffled.
    """
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy(month_text("order_date").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))
        .orderBy("month")
    )


def approx_line_revenue_percentiles(items: DataFrame, products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th/99th percentile of line revenue per category from
    mergeable quantile sketches (rank error about 1/accuracy)."""
    lines = (
        items.select("product_id", line_revenue_expr().alias("rev"))
        .where(F.col("rev").isNotNull())
        .join(products.select("product_id", "category"), "product_id")
    )
    q = F.percentile_approx(F.col("rev").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return lines.groupBy("category").agg(F.count(F.lit(1)).cast("bigint").alias("lines"), q.alias("_q")).select(
        "category",
        "lines",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_ltv_quartile_bounds(orders: DataFrame, items: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartile boundaries of customer lifetime revenue from a quantile
    sketch, without a global sort; the customer count is exact."""
    values = customer_revenue(orders, items).where(F.col("revenue").isNotNull())
    q = F.percentile_approx(F.col("revenue").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return values.agg(F.count(F.lit(1)).cast("bigint").alias("customers"), q.alias("_q")).select(
        "customers", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


def _misra_gries(capacity: int):
    """Per-partition heavy-hitter summary in bounded memory.

    Arrow batches are summed per product and folded into at most
    ``2 x capacity`` counters; whenever the counters overflow, every counter
    is lowered by the (capacity + 1)-th largest value and non-positive ones
    are dropped. Each kept estimate is a lower bound whose error is at most
    the partition's units / (capacity + 1).
    """

    def prune(counts: pd.Series) -> pd.Series:
        if len(counts) <= capacity:
            return counts
        ordered = counts.sort_values(ascending=False)
        floor = float(ordered.iloc[capacity])
        kept = ordered.iloc[:capacity] - floor
        return kept[kept > 0]

    def summarize(batches):
        counts = pd.Series(dtype="float64")
        for pdf in batches:
            sums = pdf.groupby("product_id", sort=False)["units"].sum().astype("float64")
            counts = counts.add(sums, fill_value=0.0)
            if len(counts) > 2 * capacity:
                counts = prune(counts)
        counts = prune(counts)
        if len(counts):
            yield pd.DataFrame({"product_id": counts.index.astype(str), "units": counts.values.astype("float64")})

    return summarize


def approx_top_products(items: DataFrame, k: int = 20, capacity: int = 2000) -> DataFrame:
    """Approximate best-sellers by units: one pass over the lines builds a
    bounded summary per partition; the summaries are summed per product and
    the top ``k`` kept. Error per product is at most total units /
    (capacity + 1)."""
    positive = items.where((F.col("quantity") > 0) & F.col("product_id").isNotNull()).select(
        "product_id", F.col("quantity").cast("double").alias("units")
    )
    summaries = positive.mapInPandas(_misra_gries(capacity), "product_id string, units double")
    return (
        summaries.groupBy("product_id")
        .agg(F.sum("units").alias("approx_units"))
        .orderBy(F.col("approx_units").desc(), "product_id")
        .limit(k)
    )


def approx_frequently_bought_together(items: DataFrame, n: int = 50, seed_products: int = 200) -> DataFrame:
    """Most frequent product pairs without materialising every pair: the
    pruned pair count of ``top_pairs``, whose answer is in fact exact."""
    return top_pairs(items, n, seed_products=seed_products).select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"),
        F.col("orders").cast("double").alias("approx_orders"),
    )
