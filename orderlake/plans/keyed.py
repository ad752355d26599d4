"""Turn dirty tables into keyed ones: one row for each id, and no broken reference.

Rows that name a missing customer, product or order are set aside with their
reasons, and a rejected order takes its lines along. All other rows are published
together as one version, after keys and references were checked once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.validation import count_ids, dealt
from orderlake.plans.tables import ShopTables, shop_tables
from orderlake.schema import PRIMARY_KEYS
from orderlake.session import checkpointed, new_run_id, work_dir
from orderlake.sources import publish

TABLES = ("customers", "products", "shop_orders", "order_items")


def one_customer_each(customers: DataFrame) -> DataFrame:
    """The greatest row of each customer id, the same on every run."""
    others = [c for c in customers.columns if c != "customer_id"]
    return customers.groupBy("customer_id").agg(F.max(F.struct(*others)).alias("_v")).select("customer_id", "_v.*")


def missing(rows: DataFrame, column: str, known: DataFrame, key: str, flag: str) -> DataFrame:
    """Mark rows whose ``column`` is null or names no row of ``known``."""
    ids = known.select(F.col(key).alias(column), F.lit(False).alias(flag))
    return rows.join(ids, column, "left").withColumn(flag, F.coalesce(flag, F.lit(True)))


def reasons(**flags: str) -> Column:
    """Names of the flags that are set, as an array."""
    return F.array_compact(F.array(*[F.when(F.col(flag), F.lit(name)) for name, flag in flags.items()]))


def keyed_tables(t: ShopTables) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The tables to publish, and the orders and lines rejected, with ``reasons``."""
    customers, products = checkpointed(one_customer_each(t.customers)), checkpointed(t.products)
    orders = missing(t.orders, "customer_id", customers, "customer_id", "_customer")
    orders = checkpointed(orders.withColumn("reasons", reasons(unknown_customer="_customer")).select(*t.orders.columns, "reasons"))
    valid = lambda rows: rows.where(F.size("reasons") == 0).drop("reasons")
    lines = missing(t.items, "product_id", products, "product_id", "_product")
    ids = orders.select("order_id", (F.size("reasons") > 0).alias("_rejected"))
    lines = lines.join(ids, "order_id", "left").withColumn("_order", F.col("_rejected").isNull())
    lines = lines.withColumn("reasons", reasons(unknown_product="_product", unknown_order="_order", rejected_order="_rejected"))
    lines = checkpointed(lines.select(*t.items.columns, "reasons"))
    tables = {"customers": customers, "products": products, "shop_orders": valid(orders), "order_items": valid(lines)}
    refused = lambda rows: rows.where(F.size("reasons") > 0)
    return tables, {"shop_orders": refused(orders), "order_items": refused(lines)}


def broken_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name and key of every repeated id and every reference to no row, each once."""
    repeated = [
        count_ids(tables[name], key).where("row_count > 1").select(F.lit(name).alias("table_name"), "key")
        for name, key in PRIMARY_KEYS.items()
    ]
    links = [("shop_orders", "customer_id", "customers"), ("order_items", "order_id", "shop_orders"), ("order_items", "product_id", "products")]
    dangling = []
    for child, column, parent in links:
        named = tables[child].select(F.col(column).alias("key"), F.lit(False).alias("known"))
        ids = tables[parent].where(F.col(column).isNotNull()).select(F.col(column).alias("key"), F.lit(True).alias("known"))
        missing_ids = dealt(named.union(ids)).groupBy("key").agg(F.bool_or("known").alias("known")).where("not known")
        dangling.append(missing_ids.select(F.lit(child).alias("table_name"), "key"))
    out = repeated[0]
    for rows in repeated[1:] + dangling:
        out = out.union(rows)
    return out


def publish_keyed(t: ShopTables, root: str) -> DataFrame:
    """Publish the keyed tables and the quarantine as one version below ``root``,
    register them as views, and count the rows of each table."""
    spark = t.raw.customers.sparkSession
    tables, rejected = keyed_tables(t)
    quarantine = [
        rows.select(F.lit(name).alias("table_name"), F.col(PRIMARY_KEYS[name]).alias("key"), "reasons", F.to_json(F.struct(*[c for c in rows.columns if c != "reasons"])).alias("row"))
        for name, rows in rejected.items()
    ]
    broken = broken_keys(tables).limit(1).collect()
    if broken:
        raise ValueError(f"{broken[0].table_name} would break a key: {broken[0].key}")
    publish.publish(spark, {**tables, "quarantine": quarantine[0].union(quarantine[1])}, root, new_run_id())
    publish.register_views(spark, root, TABLES)
    return row_counts(t, root)


def row_counts(t: ShopTables, root: str) -> DataFrame:
    """Rows read, repeated, rejected and published of each table."""
    spark = t.raw.customers.sparkSession
    rejected = publish.read_published(spark, root, "quarantine").groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_rejected"))
    counts = None
    for name in TABLES:
        ids = count_ids(t.raw.table(name), PRIMARY_KEYS[name])  # a null id is an id of its own
        read = ids.agg(F.coalesce(F.sum("row_count"), F.lit(0)).alias("rows_read"), F.count(F.lit(1)).alias("ids"))
        published = publish.read_published(spark, root, name).agg(F.count(F.lit(1)).alias("rows_published"))
        row = read.crossJoin(published).withColumn("table_name", F.lit(name))
        counts = row if counts is None else counts.union(row)
    return counts.join(rejected, "table_name", "left").select(
        "table_name", "rows_read", (F.col("rows_read") - F.col("ids")).alias("rows_repeated"),
        F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected"), "rows_published",
    )


def publish_valid_tables(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Publish the valid rows of the tables in ``folder``."""
    return publish_keyed(shop_tables(spark, folder), output or work_dir(spark, "valid_tables"))
