"""Declared schemas of the input tables, their keys and text length limits."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
PERCENT = DecimalType(5, 2)

CUSTOMERS = StructType([
    StructField("customer_id", LongType()),
    StructField("name", StringType()),
    StructField("email", StringType()),
    StructField("country", StringType()),
    StructField("age", IntegerType()),
    StructField("signup_date", DateType()),
    StructField("marketing_opt_in", BooleanType()),
])

PRODUCTS = StructType([
    StructField("product_id", LongType()),
    StructField("category", StringType()),
    StructField("name", StringType()),
    StructField("price_usd", MONEY),
    StructField("cost_usd", MONEY),
    StructField("margin_usd", MONEY),
])

ORDERS = StructType([
    StructField("order_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("order_time", TimestampNTZType()),
    StructField("payment_method", StringType()),
    StructField("discount_pct", PERCENT),
    StructField("subtotal_usd", MONEY),
    StructField("total_usd", MONEY),
    StructField("country", StringType()),
    StructField("device", StringType()),
    StructField("source", StringType()),
])

ORDER_ITEMS = StructType([
    StructField("order_id", LongType()),
    StructField("product_id", LongType()),
    StructField("unit_price_usd", MONEY),
    StructField("quantity", IntegerType()),
    StructField("line_total_usd", MONEY),
])

LINE_FEED = StructType([*ORDER_ITEMS.fields, StructField("posted_at", TimestampNTZType())])

ORDER_FILES = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
    StructField("received_at", TimestampNTZType()),
])

# Primary keys as declared for the three entity tables; order lines have none.
KEYS = {"customers": "customer_id", "products": "product_id", "shop_orders": "order_id"}

# Declared varchar lengths, in characters.
TEXT_LIMITS = {
    "customers": {"name": 100, "email": 150, "country": 50},
    "products": {"category": 50, "name": 100},
    "shop_orders": {"payment_method": 50, "country": 50, "device": 50, "source": 30},
}

SCHEMAS = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "shop_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "order_files": ORDER_FILES,
    "new_accounts": CUSTOMERS,
    "line_feed": LINE_FEED,
}


def columns(table: str) -> list[str]:
    return SCHEMAS[table].fieldNames()
