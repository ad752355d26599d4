"""Reading tables, and cutting lineage in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake.session import work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keep(df: DataFrame) -> DataFrame:
    """Write rows below the shared checkpoint folder and read them back, so
    that later stages neither repeat the work nor depend on one executor."""
    path = work_dir(df.sparkSession, "llm", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def add_columns(rows: DataFrame, fields: str, compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """Add columns that are computed from batches of whole texts.

    fields declares the new columns; any of that name are replaced, all others
    stay. compute gets the text column of an Arrow batch."""
    new = StructType.fromDDL(fields)
    old = rows.drop(*new.names)
    text = old.columns.index("text")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *compute(batch.column(text))], [*batch.schema.names, *new.names])

    return old.mapInArrow(extend, StructType([*old.schema.fields, *new.fields]))
