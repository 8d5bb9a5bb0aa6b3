"""Preparation: raw collections to the six base tables.

* users: one row per account, address cleaned of apostrophes and stored as JSON text;
* orders: both batches as one bag, kept only when placed by a known user after
  sign-up and before the cut-off, renumbered 1..N in time order, partner id
  read from text, optionally thinned, priced and given a profit;
* baskets: one row per unit of each order, numbered 1..M;
* support_requests: both batches as one bag, kept only when raised after
  their (renumbered) order and before the cut-off, renumbered 1..M in time order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions.calendar import ntz
from verdant.functions.text import whole_number
from verdant.operators.baskets import basket_total, explode_basket, thin_unpopular_products
from verdant.operators.lookups import is_small, lookup_map, rows_referred_to
from verdant.operators.numbering import gap_free_ids
from verdant.operators.skew import join_splitting_hot_keys
from verdant.session import target_partitions
from verdant.sources.raw import distinct_rows
from verdant.sources.schemas import MONEY

DEFAULT_CUTOFF = dt.datetime(2027, 1, 1)
_RANGES_PER_PARTITION = 4
DEFAULT_SEED = 11

ORDER_COLUMNS = [
    "order_id",
    "order_date",
    "user_id",
    "partner_id",
    "ordered_product_skus",
    "currency",
    "basket_total",
    "profit",
    "referrer",
]

# Address fields from which apostrophes are removed.
ADDRESS_TEXT_FIELDS = ("street_name", "country", "city")


def prepare_products(products: DataFrame) -> DataFrame:
    """Catalogue with prices as money decimals."""
    return products.select(
        F.col("sku").cast("long"),
        "product_name",
        F.col("price_amount").cast(MONEY).alias("price_amount"),
        "price_currency",
    )


def prepare_partners(partners: DataFrame) -> DataFrame:
    return partners.select(F.col("partner_id").cast("long"), "partner_name", F.col("partner_commission").cast("double"))


def prepare_users(users: DataFrame) -> DataFrame:
    """One row per account; apostrophes removed from street, country and city; address as JSON text."""
    accounts = distinct_rows(users, ["user_id"])
    address = F.col("shipping_address")
    for field in ADDRESS_TEXT_FIELDS:
        address = address.withField(field, F.translate(address.getField(field), "'", ""))
    as_json = F.to_json(address, {"ignoreNullFields": "false"})
    cleaned = F.when(F.col("shipping_address").isNull(), F.lit(None)).otherwise(as_json)
    return accounts.select("user_id", "email", "created_date", "browser", cleaned.alias("shipping_address"))


def orders_after_signup(orders: DataFrame, users: DataFrame, hot_users: DataFrame | None = None) -> DataFrame:
    """Orders whose user exists and signed up strictly before the order.

    The very busy accounts (``hot_users``, found here when not given) are
    joined by broadcast, the rest by shuffle.
    """
    signups = distinct_rows(users.select("user_id", "created_date"), ["user_id"]).select(
        F.col("user_id").alias("_uid"), F.col("created_date").alias("_created")
    )
    matched = join_splitting_hot_keys(orders, signups, "user_id", "_uid", "inner", hot_users)
    return matched.filter(F.col("_created") < F.col("order_date")).drop("_uid", "_created")


def before_cutoff(df: DataFrame, ts: str, cutoff) -> DataFrame:
    """Rows strictly before the cut-off (a plain comparison, pushed to the scan)."""
    return df.filter(F.col(ts) < ntz(cutoff))


def surviving_orders(
    order_batches: DataFrame, users: DataFrame, cutoff=DEFAULT_CUTOFF, hot_users: DataFrame | None = None
) -> DataFrame:
    """Raw orders of both batches, repeated deliveries included, that pass the causal and cut-off rules."""
    return orders_after_signup(before_cutoff(order_batches, "order_date", cutoff), users, hot_users)


def renumbered_orders(
    order_batches: DataFrame, users: DataFrame, cutoff=DEFAULT_CUTOFF, hot_users: DataFrame | None = None
) -> DataFrame:
    """Surviving orders with ``raw_order_id``, ``batch`` and a new gap-free ``order_id``.

    Numbering follows (order_date, batch, raw order id); repeated deliveries count once.
    """
    kept = surviving_orders(order_batches, users, cutoff, hot_users).withColumnRenamed("order_id", "raw_order_id")
    return gap_free_ids(kept, ["order_date", "batch", "raw_order_id"], "order_id", drop_copies=True)


def prepare_orders(
    order_batches: DataFrame,
    users: DataFrame,
    products: DataFrame,
    partners: DataFrame,
    cutoff=DEFAULT_CUTOFF,
    thin: bool = True,
    seed: int = DEFAULT_SEED,
    hot_users: DataFrame | None = None,
) -> DataFrame:
    """The orders base table (see the module docstring)."""
    orders = renumbered_orders(order_batches, users, cutoff, hot_users).withColumn(
        "partner_id", whole_number(F.col("partner_id"))
    )
    return finish_orders(orders, products, partners, thin, seed)


def finish_orders(orders: DataFrame, products: DataFrame, partners: DataFrame, thin: bool, seed: int = DEFAULT_SEED) -> DataFrame:
    """Thin (optionally), price and give a profit to renumbered orders.

    Row-local work only: the catalogues travel as maps when their size allows,
    so no shuffle happens here. Applied to the unthinned orders table it
    yields the thinned one, as both share the same numbering.
    """
    catalogue = prepare_products(products)
    sellers = prepare_partners(partners)
    if thin:
        orders = thin_unpopular_products(orders, catalogue, seed)
    if is_small(catalogue) and is_small(sellers):
        prices = lookup_map(catalogue, "sku", "price_amount")
        rates = lookup_map(sellers, "partner_id", "partner_commission")
        # Subqueries may not sit inside the lambda, so the map is a column first.
        priced = (
            orders.withColumn("_prices", prices)
            .withColumn("basket_total", basket_total(F.col("ordered_product_skus"), F.col("_prices")))
            .withColumn("_rate", F.try_element_at(rates, F.col("partner_id")))
        )
    else:
        priced = _priced_by_join(orders.drop("basket_total", "profit"), catalogue, sellers)
    priced = priced.withColumn("profit", F.col("basket_total").cast("double") * F.col("_rate"))
    return priced.select(*ORDER_COLUMNS)


def _priced_by_join(orders: DataFrame, catalogue: DataFrame, sellers: DataFrame) -> DataFrame:
    """Pricing through shuffled joins, for catalogues too large to ship to every task."""
    items = explode_basket(orders.select("order_id", "ordered_product_skus"))
    totals = (
        items.join(catalogue.select(F.col("sku").alias("ordered_product_skus"), "price_amount"), "ordered_product_skus", "left")
        .groupBy("order_id")
        .agg(F.coalesce(F.sum("price_amount"), F.lit(0)).cast(MONEY).alias("basket_total"))
    )
    rates = sellers.select("partner_id", F.col("partner_commission").alias("_rate"))
    return orders.join(totals, "order_id", "left").join(rates, "partner_id", "left")


def basket_items(orders: DataFrame, products: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per unit of each order, numbered 1..M by (order_id, position), with the order's ``keep`` columns.

    An empty or NULL list gives one row with a NULL SKU and price. Order ids run from 1 without gaps, so a running sum
    of basket sizes, within ranges of ids and then over the ranges, gives each order its first number. Only orders are
    shuffled, never their items. There are a few ranges for every partition of the session, whatever the number of
    orders, which should be a stored table, as they are counted first.
    """
    catalogue = prepare_products(products)
    per_range = orders.count() // (_RANGES_PER_PARTITION * target_partitions(orders.sparkSession)) + 1
    sized = orders.select("order_id", "ordered_product_skus", "basket_total", *keep, F.floor(F.col("order_id") / per_range).alias("_range"))
    sized = sized.withColumn("_rows", F.greatest(F.size("ordered_product_skus"), F.lit(1)))
    earlier = (Window.unboundedPreceding, -1)
    ranges = sized.groupBy("_range").agg(F.sum("_rows").alias("_n"))
    offsets = ranges.select("_range", F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(*earlier)), F.lit(0)).alias("_offset"))
    within = F.coalesce(F.sum("_rows").over(Window.partitionBy("_range").orderBy("order_id").rowsBetween(*earlier)), F.lit(0))
    items = explode_basket(sized.withColumn("_within", within).join(F.broadcast(offsets), "_range"))
    items = items.withColumn("basket_item_id", (F.col("_offset") + F.col("_within") + F.coalesce("_pos", F.lit(0)) + 1).cast("long"))
    if is_small(catalogue):
        prices = lookup_map(catalogue, "sku", "price_amount")
        items = items.withColumn("price_amount", F.try_element_at(prices, F.col("ordered_product_skus")).cast(MONEY))
    else:
        items = items.join(
            catalogue.select(F.col("sku").alias("ordered_product_skus"), "price_amount"), "ordered_product_skus", "left"
        )
    return items.select("order_id", "basket_item_id", "ordered_product_skus", "price_amount", "basket_total", *keep)


def requests_after_order(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Tickets whose (prepared) order exists and was placed strictly before the ticket.

    Ticket order numbers stay in a fixed range however large the data grows,
    so heavily ticketed orders are joined by broadcast and the rest by shuffle.
    Orders without tickets are left out before it.
    """
    placed = orders.select(F.col("order_id").alias("_oid"), F.col("order_date").alias("_ordered"))
    placed = rows_referred_to(placed, "_oid", requests, "order_id")
    matched = join_splitting_hot_keys(requests, placed, "order_id", "_oid", "inner")
    return matched.filter(F.col("_ordered") < F.col("request_date")).drop("_oid", "_ordered")


def prepare_support_requests(request_batches: DataFrame, orders: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """The support_requests base table, matched on prepared order ids."""
    rows = before_cutoff(request_batches, "request_date", cutoff)
    kept = requests_after_order(rows, orders).withColumnRenamed("request_id", "raw_request_id")
    numbered = gap_free_ids(kept, ["request_date", "batch", "raw_request_id"], "request_id", drop_copies=True)
    return numbered.select(
        "request_id",
        "order_id",
        "request_date",
        "reason",
        whole_number(F.col("feedback_rating")).alias("feedback_rating"),
    )
