"""Read the four raw shop tables with explicit all-text schemas.

Columns bind by name, never by position, and nothing is inferred: a business
column is text exactly as it arrived, so cleaning sees padding and junk.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.schema import RAW_SCHEMAS

RAW_TABLES = ("customers", "products", "shop_orders", "order_items")


def _bind(df: DataFrame, table: str) -> DataFrame:
    schema = RAW_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A raw table stored as Parquet, columns bound by name to the raw schema."""
    return _bind(spark.read.parquet(path), table)


def read_raw_csv(spark: SparkSession, path: str, table: str, missing_tokens: tuple[str, ...] = ()) -> DataFrame:
    """A raw table from headered UTF-8 CSV, every field kept as text.

    Padding is kept, doubled quotes are unescaped, quoted fields may span
    lines and CRLF line ends are accepted; the header names bind the columns,
    in any order. Fields equal to one of ``missing_tokens`` (for example
    ``("NA", "N/A", "null")``) are read as null; by default only empty
    fields are.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    bound = _bind(df, table)
    if not missing_tokens:
        return bound
    tokens = F.array(*[F.lit(t) for t in missing_tokens])
    return bound.select(*[
        F.when(F.array_contains(tokens, F.col(f.name)), F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType.typeName() == "string" else F.col(f.name)
        for f in RAW_SCHEMAS[table].fields
    ])


@dataclass(frozen=True)
class RawTables:
    """The four raw tables of one data set."""

    customers: DataFrame
    products: DataFrame
    shop_orders: DataFrame
    order_items: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def load_raw_tables(spark: SparkSession, folder: str) -> RawTables:
    """Read ``<folder>/<table>.parquet`` for the four raw tables."""
    return RawTables(
        *[read_raw_parquet(spark, os.path.join(folder, f"{t}.parquet"), t) for t in RAW_TABLES]
    )
