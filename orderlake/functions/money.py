"""The shared money measure and exact rounding and ratio helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.schema import CANCELLED, REVENUE, ROUNDED


def line_revenue_expr(
    quantity: Column | str = "quantity",
    unit_price: Column | str = "unit_price",
    discount_percent: Column | str = "discount_percent",
) -> Column:
    """Net revenue of one item line: quantity x price x (100 - discount) / 100.

    Computed exactly as decimal(38,6). A null price or discount counts as 0;
    a null quantity gives null; returns (negative quantities) give negative
    revenue.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    d = F.col(discount_percent) if isinstance(discount_percent, str) else discount_percent
    price = F.coalesce(p, F.lit(0).cast("decimal(12,2)"))
    keep = F.lit(100).cast("decimal(5,2)") - F.coalesce(d, F.lit(0).cast("decimal(5,2)"))
    exact = q.cast("decimal(10,0)") * price * keep * F.lit(0.01).cast("decimal(2,2)")
    return exact.cast(REVENUE)


def round_money(col: Column) -> Column:
    """Round half away from zero to 2 places, as decimal(38,2)."""
    return F.round(col, 2).cast(ROUNDED)


def safe_percent(part: Column, whole: Column) -> Column:
    """100 x part / whole as a double; null when whole is 0 or null."""
    w = whole.cast("double")
    return F.when(w != 0, F.lit(100.0) * part.cast("double") / w)


def percent_change(current: Column, previous: Column) -> Column:
    """100 x (current - previous) / previous from exact values, as a double.

    Null when previous is null or 0; the divisor keeps its sign.
    """
    return F.when(
        previous != 0,
        F.lit(100.0) * (current - previous).cast("double") / previous.cast("double"),
    )


def is_cancelled(status: Column | str = "status") -> Column:
    """True only for the exact status CANCELLED; null, lower-case or padded
    statuses are not cancelled."""
    s = F.col(status) if isinstance(status, str) else status
    return s.eqNullSafe(F.lit(CANCELLED))
