"""The five reporting marts, built from the base tables.

Partners and products are fixed catalogues and are broadcast after a size
check. Users and orders grow with the data and are joined by shuffle; the
very busy accounts are handled by adaptive skew-join splitting, which breaks
the oversized partition of the many side into several tasks (the one side
holds a single row per key, so replicating it is cheap). Ids are joined as
numbers and cast to text only in the output.

Joins to users split the very busy accounts away from the shuffle: their rows
join a broadcast of just those accounts (see ``verdant.operators.skew``), and
adaptive skew-join splitting stays on as a second line of defence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.operators.lookups import rows_referred_to, small_side
from verdant.plans.prepare import basket_items
from verdant.operators.skew import join_splitting_hot_keys

MART_NAMES = ("mart_orders", "mart_orders_no_preagg", "mart_baskets", "mart_support_requests", "mart_users")


def _text(col: str, alias: str | None = None):
    return F.col(col).cast("string").alias(alias or col)


def mart_orders(orders: DataFrame, users: DataFrame, partners: DataFrame, hot_users: DataFrame | None = None) -> DataFrame:
    """One row per order with partner details, buyer details and shipping city and country."""
    sellers = small_side(partners.select("partner_id", "partner_name", "partner_commission"))
    buyers = users.select(
        F.col("user_id").alias("_uid"),
        "email",
        F.col("created_date").alias("user_created_date"),
        "browser",
        F.get_json_object("shipping_address", "$.city").alias("shipping_city"),
        F.get_json_object("shipping_address", "$.country").alias("shipping_country"),
    )
    # Partner details come last, so that they aren't shuffled with the orders.
    joined = join_splitting_hot_keys(orders, buyers, "user_id", "_uid", "left", hot_users).join(sellers, "partner_id", "left")
    return joined.select(
        _text("order_id"),
        "order_date",
        _text("partner_id"),
        "partner_name",
        F.lit(None).cast("string").alias("partner_logo"),
        "partner_commission",
        "currency",
        "basket_total",
        "profit",
        "referrer",
        _text("user_id"),
        "email",
        "user_created_date",
        "browser",
        "shipping_city",
        "shipping_country",
    )


def mart_orders_no_preagg(mart: DataFrame) -> DataFrame:
    """The same rows and columns as the orders mart, always queried from detail rows."""
    return mart.select(*mart.columns)


def mart_baskets(orders: DataFrame, products: DataFrame, partners: DataFrame) -> DataFrame:
    """One row per unit sold, straight from its order, which already holds the partner, time and profit."""
    catalogue = small_side(
        products.select(F.col("sku").alias("_sku"), "product_name", F.col("price_currency").alias("currency"))
    )
    sellers = small_side(partners.select(F.col("partner_id").alias("_pid"), "partner_name", "partner_commission"))
    items = basket_items(orders, products, ("order_date", "profit", "partner_id"))
    joined = items.join(catalogue, items["ordered_product_skus"] == catalogue["_sku"], "left").join(
        sellers, F.col("partner_id") == sellers["_pid"], "left"
    )
    return joined.select(
        _text("order_id"),
        _text("basket_item_id", "item_id"),
        _text("ordered_product_skus", "sku"),
        "product_name",
        "currency",
        F.col("price_amount").alias("item_price"),
        "basket_total",
        "order_date",
        "profit",
        (F.col("price_amount").cast("double") * F.col("partner_commission")).alias("item_profit"),
        _text("partner_id"),
        "partner_name",
        "partner_commission",
    )


def items_of(mart: DataFrame) -> DataFrame:
    """The baskets base table, as it stands in the basket mart."""
    return mart.select(
        F.col("order_id").cast("long"),
        F.col("item_id").cast("long").alias("basket_item_id"),
        F.col("sku").cast("long").alias("ordered_product_skus"),
        F.col("item_price").alias("price_amount"),
        "basket_total",
    )


def mart_support_requests(
    requests: DataFrame, orders: DataFrame, partners: DataFrame, users: DataFrame, hot_users: DataFrame | None = None
) -> DataFrame:
    """One row per ticket with its order's money, referrer, partner and buyer."""
    sellers = small_side(partners.select(F.col("partner_id").alias("_pid"), "partner_name", "partner_commission"))
    order_side = orders.select(
        F.col("order_id").alias("_oid"), "order_date", "basket_total", "profit", "referrer", "partner_id", "user_id"
    )
    order_side = rows_referred_to(order_side, "_oid", requests, "order_id")
    buyers = users.select(F.col("user_id").alias("_uid"), "email", "created_date", "browser")
    with_orders = join_splitting_hot_keys(requests, order_side, "order_id", "_oid", "left").join(
        sellers, F.col("partner_id") == sellers["_pid"], "left"
    )
    joined = join_splitting_hot_keys(with_orders, buyers, "user_id", "_uid", "left", hot_users)
    return joined.select(
        _text("request_id"),
        _text("order_id"),
        "request_date",
        "reason",
        "feedback_rating",
        "order_date",
        "basket_total",
        "profit",
        "referrer",
        _text("partner_id"),
        "partner_name",
        "partner_commission",
        _text("user_id"),
        "email",
        "created_date",
        "browser",
    )


def mart_users(users: DataFrame) -> DataFrame:
    """One row per account; the address stays JSON text."""
    return users.select(_text("user_id"), "email", "created_date", "browser", "shipping_address")
