"""Repeatable randomness keyed on data, not on partitions.

``F.rand(seed)`` depends on how rows fall into partitions, so a rerun on a
different cluster would draw differently. Here every draw is a hash of the
seed, a purpose label and the row's own key, which gives the same value
wherever and however often the row is processed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 52) - 1
_SCALE = float(1 << 52)


def keyed_uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A uniform draw in [0, 1) determined by (seed, purpose, keys)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)
    return (h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(_SCALE)).alias(f"u_{purpose}")


def uniform_int(u: Column, low: int, high: int) -> Column:
    """Map a uniform draw to an integer in [low, high)."""
    return (F.lit(low) + F.floor(u * F.lit(high - low))).cast("long")


def weighted_choice(u: Column, choices: list[tuple[object, float]]) -> Column:
    """Pick a value by cumulative weights: one ``when`` branch per choice."""
    total = float(sum(w for _, w in choices))
    acc = 0.0
    expr = None
    for value, weight in choices[:-1]:
        acc += weight / total
        expr = (F.when(u < F.lit(acc), F.lit(value))) if expr is None else expr.when(u < F.lit(acc), F.lit(value))
    last = F.lit(choices[-1][0])
    return last if expr is None else expr.otherwise(last)
