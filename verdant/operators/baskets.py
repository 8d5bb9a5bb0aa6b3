"""Basket operators: thinning unpopular products, pricing and exploding baskets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.random import keyed_uniform
from verdant.sources.schemas import MONEY

# Chance that a catalogue SKU is unpopular, and that an order holding an
# unpopular SKU loses its first copy of it.
UNPOPULAR_SKU_CHANCE = 7 / 11
REMOVAL_CHANCE = 8 / 11


def unpopular_skus(products: DataFrame, seed: int) -> DataFrame:
    """Catalogue SKUs drawn as unpopular: one keyed draw per SKU."""
    return products.select("sku").filter(keyed_uniform(seed, "unpopular_sku", "sku") < F.lit(UNPOPULAR_SKU_CHANCE))


def thin_skus(skus: Column, order_key: Column, unpopular: Column, seed: int) -> Column:
    """The SKU list after removing the first copy of unpopular SKUs at random.

    Visiting SKUs in ascending order and removing the first copy of each hit
    SKU, unless only one item is left, equals this one-pass form: drop the first
    copy of every SKU hit for this order, and if a non-empty list would become
    empty keep its largest SKU (the last one visited, which the sequential rule
    would refuse to remove). Element order is kept; NULL and empty lists pass
    through unchanged.
    """

    def dropped(x: Column, i: Column) -> Column:
        first_copy = F.array_position(skus, x) == i + F.lit(1)
        hit = F.array_contains(unpopular, x) & (
            keyed_uniform(seed, "remove_sku", order_key, x) < F.lit(REMOVAL_CHANCE)
        )
        return F.coalesce(first_copy & hit, F.lit(False))

    kept = F.filter(skus, lambda x, i: ~dropped(x, i))
    return (
        F.when(skus.isNull(), skus)
        .when((F.size(skus) > F.lit(0)) & (F.size(kept) == F.lit(0)), F.array(F.array_max(skus)))
        .otherwise(kept)
    )


def thin_unpopular_products(
    orders: DataFrame, products: DataFrame, seed: int, key: str = "order_id", skus: str = "ordered_product_skus"
) -> DataFrame:
    """Replace each order's SKU list by its thinned list (see :func:`thin_skus`)."""
    unpopular = unpopular_skus(products, seed).agg(F.collect_list("sku")).scalar()
    return (
        orders.withColumn("_unpopular", F.coalesce(unpopular, F.array().cast("array<bigint>")))
        .withColumn(skus, thin_skus(F.col(skus), F.col(key), F.col("_unpopular"), seed))
        .drop("_unpopular")
    )


def basket_total(skus: Column, prices: Column) -> Column:
    """Sum of catalogue prices over the list; unknown or unpriced SKUs add 0; empty or NULL gives 0."""
    zero = F.lit(0).cast(MONEY)
    total = F.aggregate(
        F.coalesce(skus, F.array().cast("array<bigint>")),
        zero,
        lambda acc, x: (acc + F.coalesce(F.try_element_at(prices, x), zero)).cast(MONEY),
    )
    return total.cast(MONEY)


def explode_basket(orders: DataFrame, skus: str = "ordered_product_skus") -> DataFrame:
    """One row per list element with its position; an empty or NULL list gives one NULL row."""
    return orders.select("*", F.posexplode_outer(skus).alias("_pos", "_sku")).drop(skus).withColumnRenamed("_sku", skus)
