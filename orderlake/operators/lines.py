"""Order lines with their revenue: the join most analyses start from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import is_cancelled, line_revenue_expr
from orderlake.schema import UNKNOWN_CUSTOMER


def known_customers(orders: DataFrame, include_unknown: bool = True) -> DataFrame:
    """Orders, without the sentinel customer unless ``include_unknown``."""
    if include_unknown:
        return orders
    return orders.where(~F.col("customer_id").eqNullSafe(F.lit(UNKNOWN_CUSTOMER)))


def order_lines(
    orders: DataFrame,
    items: DataFrame,
    exclude_cancelled: bool = False,
    include_unknown: bool = True,
) -> DataFrame:
    """Current item lines joined to their current order (inner, by order_id).

    Columns: order_id, item_id, product_id, quantity, rev, customer_id,
    order_date, order_day, status, region_code. Lines of unknown orders drop
    out here; the order side is filtered before the join.
    """
    o = known_customers(orders, include_unknown)
    if exclude_cancelled:
        o = o.where(~is_cancelled())
    o = o.select(
        "order_id", "customer_id", "order_date",
        F.to_date("order_date").alias("order_day"), "status", "region_code",
    )
    i = items.select(
        "order_id", "item_id", "product_id", "quantity", line_revenue_expr().alias("rev")
    )
    return i.join(o, "order_id")


def order_day(col: str = "order_date"):
    return F.to_date(col)


def month_text(col: str = "order_date"):
    """yyyy-MM of a timestamp or date; null stays null."""
    return F.date_format(col, "yyyy-MM")
