"""Orders and item lines over two times: when they happened and when they were known.

Every re-sent row is a version of its order or line, known from its landing time
until the next version lands. Copies of a version count once; of different
versions that landed at the same moment, the one that the current tables keep counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import is_cancelled, line_revenue_expr, round_money
from orderlake.operators import current
from orderlake.operators.lines import month_text
from orderlake.schema import REVENUE


def versions(rows: DataFrame, key: str, ties: list[str]) -> DataFrame:
    """One row for each key and landing time, with ``next_at``, the landing time
    of the key's next version (null for the current one), and ``first_at``."""
    single = rows.repartition(key).groupBy(key, "received_at").agg(F.max(F.struct(*ties)).alias("_v"))
    in_order = Window.partitionBy(key).orderBy("received_at")
    return single.select(key, "received_at", "_v.*", F.lead("received_at").over(in_order).alias("next_at"), F.first("received_at").over(in_order).alias("first_at"))


def order_history(clean_orders: DataFrame) -> DataFrame:
    """Each state that an order had, from when to when it was known.

    Neighbouring versions with equal customer, date, status and region are one
    period, numbered from 1 for each order.
    """
    state = F.struct("customer_id", "order_date", "status", "region_code")
    in_order = Window.partitionBy("order_id").orderBy("received_at")
    rows = versions(clean_orders, "order_id", current.ORDER_TIES).withColumn("_state", state)
    changed = ~F.lag("_state").over(in_order).eqNullSafe(F.col("_state"))
    periods = rows.withColumn("_changed", changed).where("_changed")
    until = F.lead("received_at").over(in_order)
    return periods.select(
        "order_id",
        F.row_number().over(in_order).alias("version"),
        "customer_id", "order_date", "status", "region_code",
        F.col("received_at").alias("valid_from"),
        until.alias("valid_to"),
        until.isNull().alias("is_current"),
    )


def known_at(moment) -> F.Column:
    """Whether a version was the latest at a moment; a null moment is now."""
    return F.when(moment.isNull(), F.col("next_at").isNull()).otherwise(
        (F.col("received_at") < moment) & (F.col("next_at").isNull() | (F.col("next_at") >= moment))
    )


def month_close_restatement(clean_orders: DataFrame, clean_items: DataFrame) -> DataFrame:
    """Net revenue of each order month as known when the month closed and now,
    and what moved it: orders that landed late, and revisions.

    An order version can only count at the close of its own month, so every
    version is looked at once, whatever the number of months. The lines known at
    that moment meet it by order id.
    """
    month_end = F.add_months(F.trunc("order_date", "month"), 1).cast("timestamp_ntz")
    orders = versions(clean_orders, "order_id", current.ORDER_TIES).where("order_date is not null")
    orders = orders.select("order_id", month_text().alias("month"), is_cancelled().alias("cancelled"), "received_at", "next_at", "first_at", month_end.alias("close"))
    closing = orders.where(known_at(F.col("close"))).withColumn("moment", F.col("close"))
    today = orders.where("next_at is null").withColumn("moment", F.lit(None).cast("timestamp_ntz"))
    asked = closing.union(today).select("order_id", "month", "cancelled", "moment", (F.col("first_at") >= F.col("close")).alias("late"))
    lines = versions(clean_items, "item_id", current.ITEM_TIES).select("order_id", line_revenue_expr().alias("rev"), "received_at", "next_at")
    found = asked.join(lines.withColumnRenamed("order_id", "of"), (F.col("order_id") == F.col("of")) & known_at(F.col("moment")), "left")
    add = lambda rule: F.coalesce(F.sum(F.when(rule & ~F.col("cancelled"), F.col("rev"))), F.lit(0).cast(REVENUE))
    now = F.col("moment").isNull()
    sums = found.groupBy("month").agg(add(~now).alias("closed"), add(now & F.col("late")).alias("late"), add(now).alias("now"))
    return sums.select(
        "month",
        round_money(F.col("closed")).alias("revenue_at_close"),
        round_money(F.col("late")).alias("late_order_revenue"),
        round_money(F.col("now") - F.col("closed") - F.col("late")).alias("revision"),
        round_money(F.col("now")).alias("revenue_now"),
    ).orderBy("month")
