"""Joins that split hot keys away from the shuffle.

A many-to-one join shuffles both sides by key, so every row of one key lands in
one task. When a key holds a large share of the rows (one very busy account
places about a tenth of all orders), that task dominates the stage. Here the
keys holding more than ``1 / max_hot_keys`` of the rows are found exactly: a
sketch of fixed size names the likely ones, and only these are counted, so rare
keys are never shuffled. By construction there are at most ``max_hot_keys`` hot
keys, so their few rows of the other side can be broadcast: the hot rows join
them without a shuffle, in as many tasks as the hot rows already occupy, and
only the remaining rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 1000


def hot_keys(facts: DataFrame, key: str, max_hot_keys: int = MAX_HOT_KEYS) -> DataFrame:
    """Keys with more than 1/max_hot_keys of the non-NULL keyed rows (at most max_hot_keys rows)."""
    keys = facts.select(F.col(key).alias("_hot")).filter("_hot is not null")
    # With eight times as many keys tracked, counts are off by less than a third of the share that makes a key hot.
    top = F.call_function("approx_top_k", "_hot", F.lit(2 * max_hot_keys), F.lit(8 * max_hot_keys))
    likely = keys.agg(F.count(F.lit(1)).alias("_total"), top.alias("_top")).select("_total", F.explode("_top.item").alias("_likely"))
    counts = keys.join(F.broadcast(likely), F.col("_hot") == F.col("_likely")).groupBy("_hot", "_total").agg(F.count(F.lit(1)).alias("_rows"))
    return counts.filter(F.col("_rows") * F.lit(max_hot_keys) > F.col("_total")).select("_hot")


def join_splitting_hot_keys(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "left",
    hot: DataFrame | None = None,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """``facts.join(dim, facts[fact_key] == dim[dim_key], how)`` with hot keys joined by broadcast.

    ``dim`` must hold at most one row per key (a many-to-one join); ``how`` is
    'left', 'inner' or 'left_semi'. ``hot`` may pass a precomputed key set
    (column ``_hot``, at most ``max_hot_keys`` rows), for example the busy
    accounts found once for several joins; it only decides which rows avoid the
    shuffle, so the result has the same rows as the plain join whatever it holds.
    A larger set is refused.
    """
    if hot is not None and hot.limit(max_hot_keys + 1).count() > max_hot_keys:
        raise ValueError(f"more than {max_hot_keys} hot keys were given")
    hot = F.broadcast(hot if hot is not None else hot_keys(facts, fact_key, max_hot_keys))
    hot_facts = facts.join(hot, facts[fact_key] == hot["_hot"], "left_semi")
    cold_facts = facts.join(hot, facts[fact_key] == hot["_hot"], "left_anti")
    hot_dim = F.broadcast(dim.join(hot, dim[dim_key] == hot["_hot"], "left_semi"))
    hot_part = hot_facts.join(hot_dim, hot_facts[fact_key] == hot_dim[dim_key], how)
    cold_part = cold_facts.join(dim, cold_facts[fact_key] == dim[dim_key], how)
    return hot_part.unionByName(cold_part)
