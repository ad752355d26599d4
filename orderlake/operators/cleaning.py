"""Cleaning of the raw shop tables.

Every cleaner keeps every raw row, repeats included: repairs are column
expressions, so each is a narrow, codegen'd projection over the scan with no
shuffle. Only the checks against another table (orphan lines) join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import (
    is_above,
    is_blank,
    is_negative,
    is_valid_email,
    is_zero,
    parse_date,
    parse_decimal,
    parse_order_timestamp,
    strip_white_space,
    title_case_letter_runs,
    truncate_to_int,
)
from orderlake.schema import (
    CLEAN_CUSTOMERS,
    MONEY,
    PERCENT,
    UNKNOWN_CUSTOMER,
    UNKNOWN_CUSTOMER_ROW,
)


def clean_customer_id(col):
    """Strip the id; a null or empty result becomes the sentinel customer."""
    stripped = strip_white_space(col)
    return F.when(F.coalesce(stripped, F.lit("")) == "", F.lit(UNKNOWN_CUSTOMER)).otherwise(stripped)


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    """Impute missing customer ids and parse the order date layouts."""
    return raw_orders.select(
        "order_id",
        clean_customer_id(F.col("customer_id")).alias("customer_id"),
        parse_order_timestamp(F.col("order_date")).alias("order_date"),
        "status",
        "region_code",
        "received_at",
    )


def normalize_product_name(col):
    """Null to empty text, strip, then title-case every run of letters."""
    return title_case_letter_runs(strip_white_space(F.coalesce(col, F.lit(""))))


def clean_products(raw_products: DataFrame) -> DataFrame:
    """Normalise names to trimmed title case and type the cost price."""
    return raw_products.select(
        "product_id",
        normalize_product_name(F.col("product_name")).alias("product_name"),
        "category",
        "subcategory",
        parse_decimal(F.col("cost_price")).try_cast(MONEY).alias("cost_price"),
    )


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """Trim names, type registration dates and add the sentinel customer.

    The sentinel row is appended unless a row already carries its id, so
    applying the cleaner twice adds no second one. The existence check is a
    one-row global aggregate joined back, never a collect.
    """
    spark = raw_customers.sparkSession
    cleaned = raw_customers.select(
        "customer_id",
        strip_white_space(F.col("customer_name")).alias("customer_name"),
        "email",
        parse_date(F.col("registration_date")).alias("registration_date"),
        "customer_type",
    )
    sentinel = spark.createDataFrame([UNKNOWN_CUSTOMER_ROW], "customer_id string, customer_name string, email string, registration_date string, customer_type string")
    sentinel = sentinel.select(
        "customer_id", "customer_name", "email",
        F.to_date("registration_date").alias("registration_date"), "customer_type",
    )
    present = raw_customers.agg(
        F.count_if(F.col("customer_id") == F.lit(UNKNOWN_CUSTOMER)).alias("_present")
    )
    missing_sentinel = sentinel.crossJoin(present).where(F.col("_present") == 0).drop("_present")
    return cleaned.unionByName(missing_sentinel).select(
        *[F.col(f.name).cast(f.dataType) for f in CLEAN_CUSTOMERS.fields]
    )


def whole_quantity(col):
    """The quantity truncated toward zero; null if it is no number or does not fit."""
    return F.when(is_zero(col), F.lit(0)).otherwise(truncate_to_int(parse_decimal(col, 38, 27)))


def clamped_discount(col):
    """The discount held within 0 to 100, however large the number; null if it is none."""
    inside = parse_decimal(col).try_cast(PERCENT)
    return F.when(is_negative(col) | is_zero(col), F.lit(0).cast(PERCENT)).when(is_above(col, 100), F.lit(100).cast(PERCENT)).otherwise(inside)


def clean_order_items(raw_items: DataFrame) -> DataFrame:
    """Type quantities and prices and clamp discounts, keeping every line."""
    return raw_items.select(
        "item_id",
        "order_id",
        "product_id",
        whole_quantity(F.col("quantity")).alias("quantity"),
        parse_decimal(F.col("unit_price")).try_cast(MONEY).alias("unit_price"),
        clamped_discount(F.col("discount_percent")).alias("discount_percent"),
        "received_at",
    )


def invalid_emails(raw_customers: DataFrame) -> DataFrame:
    """Ids of customer rows whose email is null or not name@domain.tld."""
    return raw_customers.where(~is_valid_email(F.col("email"))).select("customer_id")


def orphan_order_items(raw_items: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Raw item lines whose order id is null or names no raw order.

    An anti join keeps null keys; the order side is reduced to its distinct
    ids first, so the join shuffles one row per order.
    """
    order_ids = raw_orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return raw_items.join(order_ids, "order_id", "left_anti").select(
        "item_id", "order_id", "product_id", "quantity", "unit_price",
        "discount_percent", "received_at",
    )


def item_anomaly_flags(raw_items: DataFrame) -> DataFrame:
    """Per raw line: is it a return, a zero line, an over-100 discount."""
    q, d = F.col("quantity"), F.col("discount_percent")
    return raw_items.select(
        "received_at",
        F.coalesce(is_negative(q), F.lit(False)).alias("negative_qty"),
        F.coalesce(is_zero(q), F.lit(False)).alias("zero_qty"),
        F.coalesce(is_above(d, 100), F.lit(False)).alias("over_discount"),
    )


def item_anomaly_counts(raw_items: DataFrame) -> DataFrame:
    """Counts of return lines, zero lines and discounts above 100."""
    flags = item_anomaly_flags(raw_items)
    return flags.agg(
        F.count_if("negative_qty").cast("bigint").alias("negative_qty"),
        F.count_if("zero_qty").cast("bigint").alias("zero_qty"),
        F.count_if("over_discount").cast("bigint").alias("over_discount"),
    ).select(
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
          for c in ("negative_qty", "zero_qty", "over_discount")]
    )


QUALITY_METRICS = (
    "missing_customer_id",
    "unparseable_order_date",
    "product_names_normalized",
    "invalid_emails",
    "invalid_order_references",
    "negative_quantities",
    "zero_quantities",
    "discounts_over_100",
)


def order_quality_counts(raw_orders: DataFrame) -> DataFrame:
    """One row: missing customer ids and unparseable dates over raw orders."""
    return raw_orders.agg(
        F.count_if(is_blank(F.col("customer_id"))).cast("bigint").alias("missing_customer_id"),
        F.count_if(parse_order_timestamp(F.col("order_date")).isNull()).cast("bigint").alias("unparseable_order_date"),
    )


def quality_report(raw) -> DataFrame:
    """The eight cleaning counters, one row each, positions 1 to 8.

    Each table is scanned once for all of its counters (one global aggregate
    per table); the five one-row results are put side by side and unpivoted.
    """
    orders = order_quality_counts(raw.shop_orders)
    products = raw.products.agg(
        F.count_if(
            ~F.col("product_name").eqNullSafe(normalize_product_name(F.col("product_name")))
        ).cast("bigint").alias("product_names_normalized")
    )
    emails = invalid_emails(raw.customers).agg(F.count("*").cast("bigint").alias("invalid_emails"))
    orphans = orphan_order_items(raw.order_items, raw.shop_orders).agg(
        F.count("*").cast("bigint").alias("invalid_order_references")
    )
    items = item_anomaly_counts(raw.order_items).select(
        F.col("negative_qty").alias("negative_quantities"),
        F.col("zero_qty").alias("zero_quantities"),
        F.col("over_discount").alias("discounts_over_100"),
    )
    wide = orders.crossJoin(products).crossJoin(emails).crossJoin(orphans).crossJoin(items)
    pairs = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(m).alias("metric"),
                 F.coalesce(F.col(m), F.lit(0).cast("bigint")).alias("value"))
        for i, m in enumerate(QUALITY_METRICS)
    ])
    return wide.select(F.inline(pairs)).select(
        F.col("position").cast("int"), "metric", F.col("value").cast("bigint")
    )


def daily_quality_trend(raw_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """The cleaning counters per landing day of the raw rows.

    Orders and lines are aggregated per day separately (partial aggregation
    keeps each shuffle to one row per day and task) and the two day tables are
    full-outer joined; a day with rows in one table only has zeros for the
    other.
    """
    orders = raw_orders.groupBy(F.to_date("received_at").alias("received_day")).agg(
        F.count("*").alias("orders_landed"),
        F.count_if(is_blank(F.col("customer_id"))).alias("orders_missing_customer"),
        F.count_if(parse_order_timestamp(F.col("order_date")).isNull()).alias("orders_bad_date"),
    )
    order_ids = raw_orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    flagged = raw_items.join(
        order_ids.withColumn("_known", F.lit(True)), "order_id", "left"
    )
    q, d = F.col("quantity"), F.col("discount_percent")
    items = flagged.groupBy(F.to_date("received_at").alias("received_day")).agg(
        F.count("*").alias("items_landed"),
        F.count_if(F.col("_known").isNull()).alias("items_orphan"),
        F.count_if(F.coalesce(is_negative(q), F.lit(False))).alias("items_negative_qty"),
        F.count_if(F.coalesce(is_zero(q), F.lit(False))).alias("items_zero_qty"),
        F.count_if(F.coalesce(is_above(d, 100), F.lit(False))).alias("items_over_discount"),
    )
    joined = orders.join(items, "received_day", "full_outer")
    counters = [
        "orders_landed", "orders_missing_customer", "orders_bad_date", "items_landed",
        "items_orphan", "items_negative_qty", "items_zero_qty", "items_over_discount",
    ]
    return joined.select(
        "received_day",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counters],
    )
