"""Lookups against small, fixed catalogues with a checked size.

Partners and products are fixed catalogues that never grow with the order
history. They are broadcast, or folded into a map carried by a scalar
subquery, only after their row count has been checked against a limit;
beyond it the callers fall back to ordinary shuffled joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension we are willing to ship whole to every task.
BROADCAST_ROW_LIMIT = 100_000


def is_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` holds at most ``limit`` rows (reads at most limit + 1)."""
    return df.limit(limit + 1).count() <= limit


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``F.broadcast(df)`` when its size is within the limit, else ``df`` unchanged."""
    return F.broadcast(df) if is_small(df, limit) else df


def lookup_map(df: DataFrame, key: str, value: str | Column) -> Column:
    """A scalar-subquery column holding ``{key: value}`` for the whole table.

    Only for tables that passed :func:`is_small`; keys must be unique and not NULL.
    """
    val = F.col(value) if isinstance(value, str) else value
    return df.filter(F.col(key).isNotNull()).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(key), val)))
    ).scalar()


def rows_referred_to(dim: DataFrame, dim_key: str, facts: DataFrame, fact_key: str, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The rows of ``dim`` whose whole-number key stands in ``facts``, found without shuffling ``dim``.

    For few facts about a large table numbered without large gaps, such as tickets about orders. The keys are broadcast
    as bits, those of 4096 numbers in a row. With more than ``limit`` such rows, ``dim`` comes back unchanged.
    """
    key = F.col(fact_key)
    known = key.between(*(dim.agg(f(dim_key)).scalar() for f in (F.min, F.max)))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), key.bitwiseAND(63).cast("int"))
    words = facts.filter(known).groupBy(F.shiftright(key, 6).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    blocks = words.groupBy(F.shiftright("_word", 6).alias("_block")).agg(F.map_from_entries(F.collect_list(F.struct(F.col("_word").bitwiseAND(63), "_bits"))).alias("_words"))
    if not is_small(blocks, limit):
        return dim
    found = dim.join(F.broadcast(blocks), F.shiftright(dim_key, 12) == F.col("_block"))
    bits = F.coalesce(F.try_element_at("_words", F.shiftright(dim_key, 6).bitwiseAND(63)), F.lit(0).cast("long"))
    return found.filter(F.getbit(bits, F.col(dim_key).bitwiseAND(63)) == 1).select(*dim.columns)
