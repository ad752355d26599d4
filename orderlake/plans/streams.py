"""Streaming jobs over a folder of raw tables: each reads the raw order and
item tables as streams, runs until they are drained, and returns the
resulting table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import cleaning, reports, revenue
from orderlake.operators.current import current_orders, current_products
from orderlake.session import new_run_id, work_dir
from orderlake.sources.paths import path_exists
from orderlake.sources.raw import read_raw_parquet
from orderlake.streaming import ingest, live
from orderlake.schema import CLEAN_ORDER_ITEMS, CLEAN_ORDERS


def _root(spark: SparkSession, name: str, output: str | None) -> str:
    return output or work_dir(spark, name, new_run_id())


def _source(spark: SparkSession, folder: str, table: str) -> str:
    """``<folder>/<table>.parquet``, or a folder ``<folder>/<table>`` of
    landing files."""
    single = os.path.join(folder, f"{table}.parquet")
    return single if path_exists(spark, single) else os.path.join(folder, table)


def stream_ingest_orders(spark: SparkSession, folder: str, output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuously clean raw orders into the clean order table, each
    (order_id, received_at) once."""
    paths = ingest.layout(_root(spark, "stream_ingest_orders", output))
    stream = ingest.read_raw_stream(spark, _source(spark, folder, "shop_orders"), "shop_orders", max_files_per_trigger)
    ingest.run_to_end(ingest.ingest_orders(stream, paths["sink"], paths["checkpoint"]))
    return ingest.read_sink(spark, paths["sink"], CLEAN_ORDERS.fieldNames())


def stream_ingest_order_items(spark: SparkSession, folder: str, output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuously clean raw item lines into the clean item table, then
    quarantine lines whose order never arrived."""
    paths = ingest.layout(_root(spark, "stream_ingest_order_items", output))
    stream = ingest.read_raw_stream(spark, _source(spark, folder, "order_items"), "order_items", max_files_per_trigger)
    ingest.run_to_end(ingest.ingest_items(stream, paths["sink"], paths["checkpoint"]))
    orders = read_raw_parquet(spark, _source(spark, folder, "shop_orders"), "shop_orders")
    ingest.quarantine_orphan_lines(spark, paths["sink"], orders, paths["quarantine"])
    return ingest.read_sink(spark, paths["sink"], CLEAN_ORDER_ITEMS.fieldNames())


def stream_orders_upsert(spark: SparkSession, folder: str, output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuously maintained current order table."""
    paths = ingest.layout(_root(spark, "stream_orders_upsert", output))
    stream = ingest.read_raw_stream(spark, _source(spark, folder, "shop_orders"), "shop_orders", max_files_per_trigger)
    ingest.run_to_end(ingest.upsert_orders(stream, paths["target"], paths["checkpoint"]))
    return current_orders(ingest.read_landed(spark, paths["target"], CLEAN_ORDERS))


def _live(spark, folder, name, refresh, output, max_files_per_trigger) -> DataFrame:
    tables = live.LiveTables(_root(spark, name, output))
    orders = ingest.read_raw_stream(spark, _source(spark, folder, "shop_orders"), "shop_orders", max_files_per_trigger)
    items = ingest.read_raw_stream(spark, _source(spark, folder, "order_items"), "order_items", max_files_per_trigger)
    ingest.run_to_end(live.run_live(orders, items, tables, refresh))
    return spark.read.parquet(tables.result)


def stream_running_revenue_by_region(spark: SparkSession, folder: str, output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily revenue per region and its running total, kept current."""
    def refresh(s: SparkSession, t: live.LiveTables) -> DataFrame:
        return revenue.running_revenue_by_region(t.current_orders(s), t.current_items(s))

    return _live(spark, folder, "stream_running_revenue_by_region", refresh, output, max_files_per_trigger)


def stream_revenue_by_category(spark: SparkSession, folder: str, output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Net revenue per category, kept current; products are read as a table."""
    products = current_products(cleaning.clean_products(read_raw_parquet(spark, _source(spark, folder, "products"), "products")))

    def refresh(s: SparkSession, t: live.LiveTables) -> DataFrame:
        return revenue.revenue_by_category(t.current_orders(s), t.current_items(s), products)

    return _live(spark, folder, "stream_revenue_by_category", refresh, output, max_files_per_trigger)


def stream_daily_revenue(spark: SparkSession, folder: str, output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Orders and net revenue per order day, late rows and re-sent versions
    included."""
    def refresh(s: SparkSession, t: live.LiveTables) -> DataFrame:
        return reports.daily_revenue(t.current_orders(s), t.current_items(s))

    return _live(spark, folder, "stream_daily_revenue", refresh, output, max_files_per_trigger)


def stream_quality_counters(spark: SparkSession, folder: str, output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Live data-quality counters over every raw row, repeats included."""
    root = _root(spark, "stream_quality_counters", output)
    orders = ingest.read_raw_stream(spark, _source(spark, folder, "shop_orders"), "shop_orders", max_files_per_trigger)
    items = ingest.read_raw_stream(spark, _source(spark, folder, "order_items"), "order_items", max_files_per_trigger)
    ingest.run_to_end(live.run_quality_counters(orders, items, root))
    return spark.read.parquet(os.path.join(root, "result"))
