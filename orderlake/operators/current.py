"""The current version of each order, item line and product.

Rows can land more than once (exact copies and re-sent versions). The analyses
read one row per id. Picking the winner is a max (or min) over a struct whose
first field is the landing time, so it is one partially aggregated shuffle by
id, with no window and no second pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import line_revenue_expr


# Of versions that landed at the same moment, the greatest in these columns counts.
ORDER_TIES = ["status", "customer_id", "order_date", "region_code"]
ITEM_TIES = ["quantity", "unit_price", "discount_percent", "order_id", "product_id"]


def _latest(df: DataFrame, key: str, order_fields: list[str], pick=F.max) -> DataFrame:
    others = [c for c in df.columns if c != key]
    winner = pick(F.struct(*[F.col(c) for c in order_fields])).alias("_v")
    return df.groupBy(key).agg(winner).select(
        key, *[F.col(f"_v.{c}").alias(c) for c in others]
    ).select(*df.columns)


def current_orders(clean_orders: DataFrame) -> DataFrame:
    """One row per order id: the latest landed version.

    Ties on the landing time go to the greatest (status, customer_id,
    order_date, region_code), nulls lowest.
    """
    return _latest(
        clean_orders,
        "order_id",
        ["received_at", *ORDER_TIES],
    )


def current_order_items(clean_items: DataFrame) -> DataFrame:
    """One row per item id: the latest landed version.

    Ties on the landing time go to the greatest (quantity, unit_price,
    discount_percent, order_id, product_id), nulls lowest.
    """
    return _latest(
        clean_items,
        "item_id",
        ["received_at", *ITEM_TIES],
    )


def current_products(clean_products: DataFrame) -> DataFrame:
    """One row per product id: the smallest (name, category, subcategory,
    cost_price), text by code point, nulls first."""
    return _latest(
        clean_products,
        "product_id",
        ["product_name", "category", "subcategory", "cost_price"],
        pick=F.min,
    )


def line_revenue(items: DataFrame) -> DataFrame:
    """Net revenue of each current item line, exact, returns negative."""
    return items.select("item_id", "order_id", "product_id", line_revenue_expr().alias("rev"))
