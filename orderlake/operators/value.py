"""How much each customer will spend in the half year from a given day.

A forest of regression trees learns from earlier half years what customers with a
like history spent next. Each customer is one row, trained on by the cluster.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import line_revenue_expr
from orderlake.operators.lines import known_customers
from orderlake.session import checkpointed

HORIZON = 180  # days forecast
WINDOWS = (30, 90, 180, 365)  # days before the cutoff whose orders and revenue are summed
PAST_CUTOFFS = 3  # earlier cutoffs, a quarter apart, that the model learns from


def order_values(orders: DataFrame, items: DataFrame) -> DataFrame:
    """customer_id, day and revenue of each dated order of a known customer."""
    per_order = items.groupBy("order_id").agg(F.sum(line_revenue_expr()).cast("double").alias("rev"))
    dated = known_customers(orders, include_unknown=False).where(F.col("order_date").isNotNull())
    return dated.join(per_order, "order_id", "left").select(
        "customer_id", F.to_date("order_date").alias("day"), F.coalesce("rev", F.lit(0.0)).alias("rev")
    )


def spending_history(values: DataFrame, cutoff: dt.date) -> DataFrame:
    """One row for each customer with an order before ``cutoff``: features of those
    orders, and as ``spent`` the revenue of the half year that starts with it."""
    cut = F.lit(cutoff)
    past = F.col("day") < cut
    ago = F.datediff(cut, F.col("day"))
    recent = [
        column
        for n in WINDOWS
        for column in (
            F.sum(F.when(past & (ago <= n), F.col("rev")).otherwise(0.0)).alias(f"revenue_{n}"),
            F.count_if(past & (ago <= n)).cast("double").alias(f"orders_{n}"),
        )
    ]
    ahead = ~past & (F.col("day") < F.date_add(cut, HORIZON))
    return (
        values.groupBy("customer_id")
        .agg(
            F.count_if(past).cast("double").alias("orders"),
            F.sum(F.when(past, F.col("rev")).otherwise(0.0)).alias("revenue"),
            F.min(F.when(past, ago)).cast("double").alias("days_since_last"),
            F.max(F.when(past, ago)).cast("double").alias("days_since_first"),
            *recent,
            F.sum(F.when(ahead, F.col("rev")).otherwise(0.0)).alias("spent"),
        )
        .where("orders > 0")
        .withColumn("days_between", (F.col("days_since_first") - F.col("days_since_last")) / F.col("orders"))
        .withColumn("revenue_a_day", F.col("revenue") / (F.col("days_since_first") - F.col("days_since_last") + 30))
    )


def customer_value_forecast(orders: DataFrame, items: DataFrame, cutoff: str = "2025-07-01") -> DataFrame:
    """Expected revenue of each known customer in the 180 days from ``cutoff`` on.

    Only orders dated before ``cutoff`` are read. Without any half year to learn
    from, the revenue of the last half year is the forecast.
    """
    day = dt.date.fromisoformat(cutoff)
    values = checkpointed(order_values(orders, items).where(F.col("day") < F.lit(day)))
    now = spending_history(values, day).drop("spent")
    past = [day - dt.timedelta(days=HORIZON + 90 * i) for i in range(PAST_CUTOFFS)]
    known = checkpointed(reduce(DataFrame.union, [spending_history(values, cut) for cut in past]))
    if known.isEmpty():
        return now.select("customer_id", F.col("revenue_180").alias("expected_value"))
    names = [c for c in now.columns if c != "customer_id"]
    features = VectorAssembler(inputCols=names, outputCol="features")
    forest = RandomForestRegressor(labelCol="spent", numTrees=40, maxDepth=7, minInstancesPerNode=10, seed=7)
    model = Pipeline(stages=[features, forest]).fit(known)
    return model.transform(now).select("customer_id", F.col("prediction").alias("expected_value"))
