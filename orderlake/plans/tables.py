"""The cleaned and current tables that the analyses read, derived lazily."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import cleaning, current
from orderlake.sources.publish import read_published
from orderlake.sources.raw import RawTables, load_raw_tables


@dataclass
class ShopTables:
    """Raw tables plus their cleaned and current forms.

    ``orders`` (O), ``items`` (I) and ``products`` (P) hold one current row per
    id; ``customers`` is the cleaned customer table with the sentinel.
    Everything is a lazy plan: nothing runs until an analysis is collected or
    written.
    """

    raw: RawTables

    @cached_property
    def clean_orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw.shop_orders)

    @cached_property
    def clean_items(self) -> DataFrame:
        return cleaning.clean_order_items(self.raw.order_items)

    @cached_property
    def clean_products(self) -> DataFrame:
        return cleaning.clean_products(self.raw.products)

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw.customers)

    # The current tables hash-partition the raw rows by id before cleaning:
    # the de-duplication then needs no further exchange, and the per-row
    # parsing runs spread over the shuffle partitions even when the raw
    # table arrives in a few large files.

    @cached_property
    def orders(self) -> DataFrame:
        return current.current_orders(cleaning.clean_orders(self.raw.shop_orders.repartition("order_id")))

    @cached_property
    def items(self) -> DataFrame:
        return current.current_order_items(cleaning.clean_order_items(self.raw.order_items.repartition("item_id")))

    @cached_property
    def products(self) -> DataFrame:
        return current.current_products(cleaning.clean_products(self.raw.products.repartition("product_id")))


def shop_tables(spark: SparkSession, folder: str) -> ShopTables:
    """The shop tables stored as Parquet in ``folder``."""
    return ShopTables(load_raw_tables(spark, folder))


@dataclass
class PublishedTables:
    """Current tables read from a committed snapshot (see ``plans.nightly``):
    analyses over it skip cleaning and de-duplication entirely."""

    orders: DataFrame
    items: DataFrame
    products: DataFrame
    customers: DataFrame


SNAPSHOT_TABLES = ("orders", "items", "products", "customers")


def published_tables(spark: SparkSession, root: str) -> PublishedTables:
    """The newest committed snapshot under ``root``."""
    return PublishedTables(*[read_published(spark, root, name) for name in SNAPSHOT_TABLES])
