"""Remove customers who have long been inactive, and keep every figure of their
orders: the orders stay and belong to the unknown customer from then on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.tables import shop_tables
from orderlake.schema import UNKNOWN_CUSTOMER
from orderlake.session import new_run_id, work_dir
from orderlake.sources.publish import publish, read_published


def inactive_customers(customers: DataFrame, orders: DataFrame, since: str) -> DataFrame:
    """Ids of customers who registered or ordered at some time, but not on ``since``
    or later. All versions of an order count. The unknown customer is never one."""
    days = customers.select("customer_id", F.col("registration_date").alias("day")).union(
        orders.select("customer_id", F.to_date("order_date"))
    )
    last = days.where(F.col("customer_id") != UNKNOWN_CUSTOMER).groupBy("customer_id").agg(F.max("day").alias("day"))
    return last.where(F.col("day") < F.to_date(F.lit(since))).select("customer_id")


def erase(customers: DataFrame, orders: DataFrame, since: str) -> dict[str, DataFrame]:
    """Both cleaned tables without the inactive customers. Erasing again from the
    result changes nothing."""
    gone = inactive_customers(customers, orders, since)
    marked = orders.join(gone.withColumn("_gone", F.lit(True)), "customer_id", "left")
    owner = F.when(F.col("_gone"), F.lit(UNKNOWN_CUSTOMER)).otherwise(F.col("customer_id"))
    return {
        "customers": customers.join(gone, "customer_id", "left_anti").select(customers.columns),
        "shop_orders": marked.withColumn("customer_id", owner).select(orders.columns),
    }


def erase_inactive_customers(
    spark: SparkSession, folder: str, inactive_since: str = "2024-07-01", output: str | None = None
) -> DataFrame:
    """Publish the customers and orders of ``folder`` without inactive customers, both
    as one version; returns the orders."""
    root = output or work_dir(spark, "erased", new_run_id())
    t = shop_tables(spark, folder)
    publish(spark, erase(t.customers, t.clean_orders, inactive_since), root, new_run_id())
    return read_published(spark, root, "shop_orders")
