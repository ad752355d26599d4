"""Upsert of newly landed rows into a published table with one row per id.

The stored rows and the batch are one shuffle by id, which keeps the version that
landed last; on equal landing times the stored row stays. The merged table is
published as a new version, so a stop at any point leaves readers the table as it
was, and applying a batch twice gives the same table. One writer at a time may merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import cleaning, current
from orderlake.session import new_run_id, work_dir
from orderlake.sources.publish import publish, read_published
from orderlake.sources.raw import load_raw_tables


def merged(stored: DataFrame, batch: DataFrame, key: str, ties: list[str]) -> DataFrame:
    """One row per id of both tables: the one that landed last."""
    both = stored.withColumn("_stored", F.lit(1)).unionByName(batch.withColumn("_stored", F.lit(0)))
    winner = F.max(F.struct("received_at", "_stored", *ties)).alias("_v")
    return both.groupBy(key).agg(winner).select(key, "_v.*").select(*stored.columns)


def merge_into(spark: SparkSession, root: str, table: str, batch: DataFrame, key: str, ties: list[str]) -> None:
    """Merge cleaned rows into the published table below ``root``."""
    publish(spark, {table: merged(read_published(spark, root, table), batch, key, ties)}, root, new_run_id())


def _merge_job(spark: SparkSession, clean: DataFrame, table: str, key: str, ties: list[str], latest, cutoff: str, output: str | None) -> DataFrame:
    root = output or work_dir(spark, f"merge_{table}", new_run_id())
    before = F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")
    publish(spark, {table: latest(clean.where(before))}, root, new_run_id())
    merge_into(spark, root, table, clean.where(~before), key, ties)
    return read_published(spark, root, table)


def merge_order_batch(spark: SparkSession, folder: str, cutoff: str = "2025-07-01 00:00:00", output: str | None = None) -> DataFrame:
    """Build the current order table from rows landed before ``cutoff``, then
    upsert the orders landed since; the result is the current order table."""
    clean = cleaning.clean_orders(load_raw_tables(spark, folder).shop_orders)
    return _merge_job(spark, clean, "shop_orders", "order_id", current.ORDER_TIES, current.current_orders, cutoff, output)


def merge_order_item_batch(spark: SparkSession, folder: str, cutoff: str = "2025-07-01 00:00:00", output: str | None = None) -> DataFrame:
    """The same incremental load for item lines, keyed by item_id."""
    clean = cleaning.clean_order_items(load_raw_tables(spark, folder).order_items)
    return _merge_job(spark, clean, "order_items", "item_id", current.ITEM_TIES, current.current_order_items, cutoff, output)
