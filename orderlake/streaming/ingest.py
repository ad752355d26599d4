"""Continuous ingest of the raw order and item streams.

Each micro-batch is cleaned with the batch cleaners and written by a
``foreachBatch`` sink that is idempotent per batch, so the checkpointed
stream plus the sink give exactly-once results: a batch replayed after a
stop neither loses nor repeats rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from orderlake.operators import cleaning, current
from orderlake.schema import RAW_SCHEMAS
from orderlake.sources.paths import path_exists

DAY = "received_day"
BATCH = "_batch"


def read_raw_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table read as a file stream with its explicit all-text schema.

    ``path`` is a folder of Parquet files, which arrive in file order, or a
    single Parquet file.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile():
        return reader.option("pathGlobFilter", jvm_path.getName()).parquet(jvm_path.getParent().toString())
    return reader.parquet(path)


def append_new_versions(batch: DataFrame, sink: str, keys: list[str]) -> None:
    """Append rows whose ``keys`` are not yet in ``sink``.

    The sink is partitioned by landing day and only the days present in the
    batch, a set bounded by the calendar, are read back for the anti join. After
    a stop in its very first write the sink can exist without files.
    """
    spark = batch.sparkSession
    rows = batch.dropDuplicates(keys).withColumn(DAY, F.to_date("received_at"))
    if path_exists(spark, sink):
        days = [r[0] for r in rows.select(DAY).distinct().collect()]
        stored = spark.read.schema(rows.schema).parquet(sink).where(F.col(DAY).isin(days)).select(*keys, DAY)
        rows = rows.join(stored, [*keys, DAY], "left_anti")
    # Rebalance by landing day: adaptive execution merges small day groups
    # and splits large ones, so each day gets few, well-sized files.
    rows.hint("rebalance", DAY).write.mode("append").partitionBy(DAY).parquet(sink)


def read_sink(spark: SparkSession, sink: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(sink).select(*columns)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its source."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_orders(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Clean arriving raw orders and append each (order_id, received_at) once."""
    def write(batch: DataFrame, _batch_id: int) -> None:
        append_new_versions(cleaning.clean_orders(batch), sink, ["order_id", "received_at"])

    return (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def ingest_items(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Clean arriving raw item lines and append each (item_id, received_at)
    once."""
    def write(batch: DataFrame, _batch_id: int) -> None:
        append_new_versions(cleaning.clean_order_items(batch), sink, ["item_id", "received_at"])

    return (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def quarantine_orphan_lines(spark: SparkSession, items_sink: str, orders: DataFrame, quarantine: str) -> DataFrame:
    """Lines whose order id is null or names no order of the final order
    table; an order may land after its lines, so this runs on the final
    tables and replaces the quarantine each time."""
    ids = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    orphans = spark.read.parquet(items_sink).drop(DAY).join(ids, "order_id", "left_anti")
    orphans.write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine)


def land_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch into a folder of its own, which a replay overwrites."""
    rows = rows.withColumn(BATCH, F.lit(batch_id))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path)


def read_landed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all micro-batches; none before the first."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(StructType([*schema.fields, StructField(BATCH, IntegerType())])).parquet(path).drop(BATCH)


def upsert_orders(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Keep the latest landed version of every order in Spark's streaming state.

    Each micro-batch touches only the orders that arrive in it, and lands those
    whose current version changed; ``read_landed`` and ``current_orders`` give the table.
    """
    latest = current.current_orders(cleaning.clean_orders(stream))
    return (
        latest.writeStream.outputMode("update")
        .foreachBatch(lambda changed, batch_id: land_batch(changed, target, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def layout(root: str) -> dict[str, str]:
    names = ("sink", "checkpoint", "quarantine", "target")
    return {n: os.path.join(root, n) for n in names}
