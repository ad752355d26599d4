"""Why revenue changed from one month to the next, and what it cost to earn."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import line_revenue_expr, round_money, safe_percent
from orderlake.operators.lines import month_text, order_lines
from orderlake.schema import REVENUE

PARTS = ["new_revenue", "returned_revenue", "increase", "decrease", "lost_revenue"]


def _total(column) -> F.Column:
    return F.coalesce(F.sum(column), F.lit(0).cast(REVENUE)).cast(REVENUE)


def revenue_bridge(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each month's net revenue, that of the month before, and the change between
    them split over new, returning, growing, shrinking and lost customers.

    A customer is active in each month with a dated order of theirs, with or
    without lines. Months without any customer are rows too, from the first active
    month to the last. Before rounding, the previous revenue and the five parts add
    up to the revenue.
    """
    per_order = items.groupBy("order_id").agg(F.sum(line_revenue_expr()).alias("rev"))
    active = (
        orders.where(F.col("order_date").isNotNull())
        .select("order_id", "customer_id", F.trunc("order_date", "month").alias("month"))
        .join(per_order, "order_id", "left")
        .groupBy("customer_id", "month")
        .agg(_total("rev").alias("rev"))
    )
    # A customer has at most one row for each month of the calendar.
    by_month = Window.partitionBy("customer_id").orderBy("month")
    near = active.select(
        "month", "rev",
        F.lag("month").over(by_month).alias("last_month"),
        F.lag("rev").over(by_month).alias("last_rev"),
        F.lead("month").over(by_month).alias("next_month"),
    )
    following = F.add_months("month", 1)
    stayed = F.col("last_month") == F.add_months("month", -1)
    change = (F.col("rev") - F.col("last_rev")).cast(REVENUE)
    nothing = F.lit(None).cast(REVENUE)

    def entry(month, **amounts):
        names = ["revenue", "previous_revenue", *PARTS]
        return F.struct(month.alias("month"), *[amounts.get(name, nothing).cast(REVENUE).alias(name) for name in names])

    # Each active month counts in its own month and, as the past, in the next one.
    entries = F.array(
        entry(
            F.col("month"),
            revenue=F.col("rev"),
            new_revenue=F.when(F.col("last_month").isNull(), F.col("rev")),
            returned_revenue=F.when(~stayed, F.col("rev")),
            increase=F.when(stayed & (change > 0), change),
            decrease=F.when(stayed & (change < 0), change),
        ),
        entry(
            following,
            previous_revenue=F.col("rev"),
            lost_revenue=F.when(F.col("next_month").isNull() | (F.col("next_month") > following), -F.col("rev")),
        ),
    )
    columns = ["revenue", "previous_revenue", *PARTS]
    sums = near.select(F.inline(entries)).groupBy("month").agg(*[_total(c).alias(c) for c in columns])
    # Every active month is followed by a row, so the last row is one past the end,
    # and a row stands for itself and for the empty months up to the next row.
    until = F.lead("month").over(Window.orderBy("month"))
    filled = sums.withColumn("_until", until).where("_until is not null").withColumn(
        "_month", F.explode(F.sequence("month", F.add_months("_until", -1), F.expr("interval 1 month")))
    )
    own = F.col("_month") == F.col("month")
    return filled.select(
        month_text("_month").alias("month"),
        *[round_money(F.when(own, F.col(c)).otherwise(F.lit(0).cast(REVENUE))).alias(c) for c in columns],
    ).orderBy("month")


def product_margin_by_category(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Net revenue of each category and order month against the cost of the units
    sold, returns negative in both.

    Lines of cancelled orders and lines without a quantity are left out. Revenue of
    products without a cost price stands apart and is no part of the margin. Lines
    are summed for each product and month before products are joined.
    """
    per_product = (
        order_lines(orders, items, exclude_cancelled=True)
        .where(F.col("quantity").isNotNull())
        .groupBy("product_id", month_text().alias("month"))
        .agg(F.sum("rev").alias("rev"), F.sum("quantity").alias("units"))
    )
    costed = per_product.join(products.select("product_id", "category", "cost_price"), "product_id")
    cost = F.col("units").cast("decimal(20,0)") * F.col("cost_price")
    sums = costed.groupBy("category", "month").agg(
        _total("rev").alias("revenue"),
        _total(F.when(F.col("cost_price").isNull(), F.col("rev"))).alias("uncosted"),
        _total(cost).alias("cost"),
    )
    known = (F.col("revenue") - F.col("uncosted")).cast(REVENUE)
    margin = (known - F.col("cost")).cast(REVENUE)
    return sums.select(
        "category", "month",
        round_money(F.col("revenue")).alias("revenue"),
        round_money(F.col("uncosted")).alias("uncosted_revenue"),
        round_money(F.col("cost")).alias("cost"),
        round_money(margin).alias("margin"),
        safe_percent(margin, known).alias("margin_percent"),
    ).orderBy(F.col("category").asc_nulls_first(), F.col("month").asc_nulls_first())
