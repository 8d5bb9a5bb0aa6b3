"""Declared schemas of the raw collections and the prepared base tables.

Every reader applies one of these instead of inferring types, and casts once,
at ingestion.
"""

from __future__ import annotations

from pyspark.sql import types as T

ADDRESS = T.StructType(
    [
        T.StructField("street_name", T.StringType()),
        T.StructField("street_number", T.LongType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

MONEY = T.DecimalType(18, 2)

RAW_PARTNERS = T.StructType(
    [
        T.StructField("partner_id", T.LongType()),
        T.StructField("partner_name", T.StringType()),
        T.StructField("partner_commission", T.DoubleType()),
    ]
)

RAW_PRODUCTS = T.StructType(
    [
        T.StructField("sku", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price_amount", T.DoubleType()),
        T.StructField("price_currency", T.StringType()),
    ]
)

RAW_USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("created_date", T.TimestampNTZType()),
        T.StructField("browser", T.StringType()),
        T.StructField("shipping_address", ADDRESS),
    ]
)

RAW_ORDER_BATCHES = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("batch", T.IntegerType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("ordered_product_skus", T.ArrayType(T.LongType())),
        T.StructField("currency", T.StringType()),
        T.StructField("partner_id", T.StringType()),
        T.StructField("referrer", T.StringType()),
    ]
)

RAW_REQUEST_BATCHES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("batch", T.IntegerType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("request_date", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
        T.StructField("feedback_rating", T.StringType()),
    ]
)

RAW = {
    "partners": RAW_PARTNERS,
    "products": RAW_PRODUCTS,
    "users": RAW_USERS,
    "order_batches": RAW_ORDER_BATCHES,
    "request_batches": RAW_REQUEST_BATCHES,
}

# Prepared base tables.
PARTNERS = T.StructType(
    [
        T.StructField("partner_id", T.LongType()),
        T.StructField("partner_name", T.StringType()),
        T.StructField("partner_commission", T.DoubleType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("sku", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price_amount", MONEY),
        T.StructField("price_currency", T.StringType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("created_date", T.TimestampNTZType()),
        T.StructField("browser", T.StringType()),
        T.StructField("shipping_address", T.StringType()),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("partner_id", T.LongType()),
        T.StructField("ordered_product_skus", T.ArrayType(T.LongType())),
        T.StructField("currency", T.StringType()),
        T.StructField("basket_total", MONEY),
        T.StructField("profit", T.DoubleType()),
        T.StructField("referrer", T.StringType()),
    ]
)

BASKETS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("basket_item_id", T.LongType()),
        T.StructField("ordered_product_skus", T.LongType()),
        T.StructField("price_amount", MONEY),
        T.StructField("basket_total", MONEY),
    ]
)

SUPPORT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("request_date", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
        T.StructField("feedback_rating", T.LongType()),
    ]
)

BASE = {
    "orders": ORDERS,
    "baskets": BASKETS,
    "products": PRODUCTS,
    "partners": PARTNERS,
    "users": USERS,
    "support_requests": SUPPORT_REQUESTS,
}
