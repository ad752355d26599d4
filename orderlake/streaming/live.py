"""Live aggregates over the order and item streams.

Both raw streams are read as one stream of envelopes. Each micro-batch lands
its cleaned orders and lines in folders that a replay overwrites. The result table
is then refreshed from the latest versions of all that landed, with the batch
operator, so after the streams are read it
equals the batch result over the whole tables, whatever the batch split and
however late a row lands.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators import cleaning, current
from orderlake.schema import CLEAN_ORDER_ITEMS, CLEAN_ORDERS, RAW_ORDER_ITEMS, RAW_ORDERS
from orderlake.sources.paths import path_exists
from orderlake.streaming.ingest import land_batch, read_landed

KIND = "_kind"


def envelope_stream(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Union the two raw streams as (kind, order struct, item struct)."""
    o = orders.select(
        F.lit("order").alias(KIND),
        F.struct(*[F.col(f.name) for f in RAW_ORDERS.fields]).alias("o"),
        F.lit(None).cast(RAW_ORDER_ITEMS).alias("i"),
    )
    i = items.select(
        F.lit("item").alias(KIND),
        F.lit(None).cast(RAW_ORDERS).alias("o"),
        F.struct(*[F.col(f.name) for f in RAW_ORDER_ITEMS.fields]).alias("i"),
    )
    return o.unionByName(i)


class LiveTables:
    """Folders of one live pipeline: current tables, raw landing and result."""

    def __init__(self, root: str):
        self.root = root
        self.orders = os.path.join(root, "current_orders")
        self.items = os.path.join(root, "current_items")
        self.result = os.path.join(root, "result")
        self.checkpoint = os.path.join(root, "checkpoint")

    def current_orders(self, spark: SparkSession) -> DataFrame:
        return current.current_orders(read_landed(spark, self.orders, CLEAN_ORDERS))

    def current_items(self, spark: SparkSession) -> DataFrame:
        return current.current_order_items(read_landed(spark, self.items, CLEAN_ORDER_ITEMS))


def run_live(
    orders_stream: DataFrame,
    items_stream: DataFrame,
    tables: LiveTables,
    refresh: Callable[[SparkSession, LiveTables], DataFrame],
) -> StreamingQuery:
    """Start the pipeline; ``refresh`` recomputes the result after each batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        # The files are read once for the orders and once for the lines: they are
        # much smaller than the rows, which a cache would hold a whole file at a time.
        o = batch.where(F.col(KIND) == "order").select("o.*")
        i = batch.where(F.col(KIND) == "item").select("i.*")
        land_batch(current.current_orders(cleaning.clean_orders(o)), tables.orders, batch_id)
        land_batch(current.current_order_items(cleaning.clean_order_items(i)), tables.items, batch_id)
        refresh(batch.sparkSession, tables).write.mode("overwrite").parquet(tables.result)

    return (
        envelope_stream(orders_stream, items_stream)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", tables.checkpoint)
        .trigger(availableNow=True)
        .start()
    )


ADDITIVE_METRICS = (
    "missing_customer_id",
    "unparseable_order_date",
    "negative_quantities",
    "zero_quantities",
    "discounts_over_100",
)
COUNTER_ORDER = (
    "missing_customer_id",
    "unparseable_order_date",
    "invalid_order_references",
    "negative_quantities",
    "zero_quantities",
    "discounts_over_100",
)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def run_quality_counters(orders_stream: DataFrame, items_stream: DataFrame, root: str) -> StreamingQuery:
    """Live cleaning counters over every raw row, repeats included.

    Each micro-batch stores only its own counts, its distinct order ids and
    its line counts per referenced order id, each in a partition of its
    batch id that a replay overwrites. The refresh adds the counts and finds
    orphan lines among the per-order-id line counts, so it reads compact
    tables, never the raw rows again. An order landing after its lines
    clears them on the next refresh.
    """
    parts = os.path.join(root, "counter_parts")
    order_ids = os.path.join(root, "order_ids")
    item_refs = os.path.join(root, "item_refs")
    result = os.path.join(root, "result")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        o = batch.where(F.col(KIND) == "order").select("o.*")
        i = batch.where(F.col(KIND) == "item").select("i.*")
        oc = cleaning.order_quality_counts(o)
        ic = cleaning.item_anomaly_counts(i).select(
            F.col("negative_qty").alias("negative_quantities"),
            F.col("zero_qty").alias("zero_quantities"),
            F.col("over_discount").alias("discounts_over_100"),
        )
        pairs = F.array(*[
            F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias("value"))
            for m in ADDITIVE_METRICS
        ])
        land_batch(oc.crossJoin(ic).select(F.inline(pairs)), parts, batch_id)
        land_batch(o.select("order_id").where(F.col("order_id").isNotNull()).distinct(), order_ids, batch_id)
        land_batch(i.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")), item_refs, batch_id)

        sums = _read_or_empty(spark, parts, "metric string, value bigint, _batch int").groupBy("metric").agg(
            F.sum("value").cast("bigint").alias("value")
        )
        ids = _read_or_empty(spark, order_ids, "order_id string, _batch int").select("order_id").distinct()
        refs = _read_or_empty(spark, item_refs, "order_id string, n bigint, _batch int").groupBy("order_id").agg(
            F.sum("n").alias("n")
        )
        orphans = refs.join(ids, "order_id", "left_anti").agg(
            F.lit("invalid_order_references").alias("metric"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("value"),
        )
        order = F.array_position(F.array(*[F.lit(m) for m in COUNTER_ORDER]), F.col("metric"))
        all_metrics = spark.createDataFrame([(m,) for m in COUNTER_ORDER], "metric string")
        (
            all_metrics.join(sums.unionByName(orphans), "metric", "left")
            .select("metric", F.coalesce(F.col("value"), F.lit(0)).cast("bigint").alias("value"))
            .orderBy(order)
            .write.mode("overwrite").parquet(result)
        )

    return (
        envelope_stream(orders_stream, items_stream)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
