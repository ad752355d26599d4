"""Load a shop's daily CSV drops.

A drop is a folder ``day=yyyy-MM-dd`` below each table's folder, with headered
files. Rows carry no landing time, so they count as landed at midnight of their
drop's day. Tables are rebuilt from all drops and published together: loading a
drop again, or drops in another order, gives the same tables, and a stop leaves
readers the last complete set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import line_revenue_expr, round_money
from orderlake.operators import cleaning, current
from orderlake.parallel import run_all
from orderlake.schema import RAW_SCHEMAS
from orderlake.session import new_run_id, work_dir
from orderlake.sources import files, publish
from orderlake.sources.raw import RawTables, load_raw_tables

DROPPED = ("shop_orders", "order_items")


def write_drops(raw: RawTables, root: str) -> None:
    """Write the raw tables as drops: orders and items by landing day, without
    their landing time, customers and products whole. Replaces only the days it writes."""
    run_all(
        [lambda name=name: files.write_csv(raw.table(name), f"{root}/{name}") for name in ("customers", "products")]
        + [lambda name=name: files.write_daily_csv(raw.table(name), "received_at", f"{root}/{name}") for name in DROPPED]
    )


def read_drops(spark: SparkSession, root: str) -> RawTables:
    """All drops below ``root`` as raw tables."""
    whole = [files.read_csv(spark, f"{root}/{name}", RAW_SCHEMAS[name]) for name in ("customers", "products")]
    return RawTables(*whole, *[files.read_daily_csv(spark, f"{root}/{name}", RAW_SCHEMAS[name], "received_at") for name in DROPPED])


def load_drops(spark: SparkSession, drops: str, output: str) -> str:
    """Clean all drops, keep the latest version of each order and line, and publish
    the four tables with the quality report; returns the version's folder."""
    raw = read_drops(spark, drops)
    tables = {
        "customers": cleaning.clean_customers(raw.customers),
        "products": cleaning.clean_products(raw.products),
        "shop_orders": current.current_orders(cleaning.clean_orders(raw.shop_orders)),
        "order_items": current.current_order_items(cleaning.clean_order_items(raw.order_items)),
        "quality_report": cleaning.quality_report(raw),
    }
    return f"{output.rstrip('/')}/{publish.publish(spark, tables, output, new_run_id())}"


def order_values(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order with the day of its drop, the number of its lines and their value."""
    lines = items.where("order_id is not null").groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"), F.sum(line_revenue_expr()).alias("value"))
    return orders.join(lines, "order_id", "left").select(
        "order_id", "customer_id", "order_date", "status", "region_code",
        F.to_date("received_at").alias("drop_day"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        round_money(F.col("value")).alias("order_value"),
    )


def load_csv_drops(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the tables in ``folder`` as daily drops, load them, and value every order."""
    out = output or work_dir(spark, "load_csv_drops", new_run_id())
    write_drops(load_raw_tables(spark, folder), f"{out}/drops")
    loaded = load_drops(spark, f"{out}/drops", f"{out}/tables")
    return order_values(spark.read.parquet(f"{loaded}/shop_orders"), spark.read.parquet(f"{loaded}/order_items"))
