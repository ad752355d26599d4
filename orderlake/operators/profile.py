"""What the values of raw columns look like, before rules are written for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlake.schema import RAW_SCHEMAS
from orderlake.sources.raw import RawTables


def layout(value: Column) -> Column:
    """The shape of a text: a run of capitals is A, a run of other letters a, each
    digit 9, and every other character stays."""
    capitals = F.regexp_replace(value, r"\p{Lu}+", "A")
    letters = F.regexp_replace(capitals, r"[\p{Ll}\p{Lt}\p{Lm}\p{Lo}]+", "a")
    return F.regexp_replace(letters, r"\p{Nd}", "9")


def text_values(rows: DataFrame, table: str) -> DataFrame:
    """table_name, column_name and value of every text cell."""
    columns = [f.name for f in RAW_SCHEMAS[table].fields if f.dataType == StringType()]
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    return rows.select(F.lit(table).alias("table_name"), F.inline(cells))


def profile_raw_tables(raw: RawTables) -> DataFrame:
    """Layouts of each text column, with their rows, different values and the
    smallest value as an example.

    Null values have a null layout, no different values and no example. Equal values
    are counted first, so a layout is found once for each of them, and a layout that
    most rows share reaches its group as partial sums.
    """
    cells = None
    for table in RAW_SCHEMAS:
        rows = text_values(raw.table(table), table)
        cells = rows if cells is None else cells.union(rows)
    values = cells.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return (
        values.groupBy("table_name", "column_name", layout(F.col("value")).alias("layout"))
        .agg(
            F.sum("n").cast("bigint").alias("row_count"),
            F.count("value").alias("distinct_values"),
            F.min("value").alias("example"),
        )
        .orderBy("table_name", "column_name", F.col("layout").asc_nulls_first())
    )
