"""Table layouts of the shop data, raw and cleaned."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The four raw tables as they land: every business column is untrimmed text,
# only the landing time is typed.
RAW_CUSTOMERS = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("customer_name", StringType()),
        StructField("email", StringType()),
        StructField("registration_date", StringType()),
        StructField("customer_type", StringType()),
    ]
)
RAW_PRODUCTS = StructType(
    [
        StructField("product_id", StringType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("subcategory", StringType()),
        StructField("cost_price", StringType()),
    ]
)
RAW_ORDERS = StructType(
    [
        StructField("order_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("order_date", StringType()),
        StructField("status", StringType()),
        StructField("region_code", StringType()),
        StructField("received_at", TimestampNTZType()),
    ]
)
RAW_ORDER_ITEMS = StructType(
    [
        StructField("item_id", StringType()),
        StructField("order_id", StringType()),
        StructField("product_id", StringType()),
        StructField("quantity", StringType()),
        StructField("unit_price", StringType()),
        StructField("discount_percent", StringType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

RAW_SCHEMAS = {
    "customers": RAW_CUSTOMERS,
    "products": RAW_PRODUCTS,
    "shop_orders": RAW_ORDERS,
    "order_items": RAW_ORDER_ITEMS,
}

MONEY = DecimalType(12, 2)
PERCENT = DecimalType(5, 2)
REVENUE = DecimalType(38, 6)
ROUNDED = DecimalType(38, 2)

CLEAN_CUSTOMERS = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("customer_name", StringType()),
        StructField("email", StringType()),
        StructField("registration_date", DateType()),
        StructField("customer_type", StringType()),
    ]
)
CLEAN_PRODUCTS = StructType(
    [
        StructField("product_id", StringType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("subcategory", StringType()),
        StructField("cost_price", MONEY),
    ]
)
CLEAN_ORDERS = StructType(
    [
        StructField("order_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("order_date", TimestampNTZType()),
        StructField("status", StringType()),
        StructField("region_code", StringType()),
        StructField("received_at", TimestampNTZType()),
    ]
)
CLEAN_ORDER_ITEMS = StructType(
    [
        StructField("item_id", StringType()),
        StructField("order_id", StringType()),
        StructField("product_id", StringType()),
        StructField("quantity", IntegerType()),
        StructField("unit_price", MONEY),
        StructField("discount_percent", PERCENT),
        StructField("received_at", TimestampNTZType()),
    ]
)

CLEAN_SCHEMAS = {
    "customers": CLEAN_CUSTOMERS,
    "products": CLEAN_PRODUCTS,
    "shop_orders": CLEAN_ORDERS,
    "order_items": CLEAN_ORDER_ITEMS,
}

# Primary key column of each table.
PRIMARY_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "shop_orders": "order_id",
    "order_items": "item_id",
}

# The customer that owns orders whose customer id is missing, as it is added
# to the cleaned customer table.
UNKNOWN_CUSTOMER = "UNKNOWN_CUSTOMER"
UNKNOWN_CUSTOMER_ROW = (
    UNKNOWN_CUSTOMER,
    "Unknown Customer",
    "unknown@example.com",
    "1900-01-01",
    "REGULAR",
)

CANCELLED = "CANCELLED"
DELIVERED = "DELIVERED"
