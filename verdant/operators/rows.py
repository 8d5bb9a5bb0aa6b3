"""Row-set helpers: appending batches, the first row per key, and time order at a sink."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def append_batches(*batches: DataFrame, tag: str = "batch") -> DataFrame:
    """Bag union of raw batches, tagged 1, 2, ... in argument order.

    Equal ids in two batches stay two rows (they are different records). A
    later batch may lack columns; they come out NULL.
    """
    out = None
    for number, frame in enumerate(batches, start=1):
        tagged = frame.withColumn(tag, F.lit(number).cast("int"))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def first_row_per_key(df: DataFrame, key: str | list[str], order: str | list[str]) -> DataFrame:
    """One row per key: the row that sorts first by ``order``.

    ``min_by`` over a struct of the row keeps the choice exact and repeatable
    (``dropDuplicates`` keeps an arbitrary row) and aggregates map-side, so a
    key holding many rows is reduced before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    rest = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in orders]))
    return df.groupBy(*keys).agg(picked.alias("_row")).select(*keys, "_row.*").select(*df.columns)


def sort_by_time(df: DataFrame, ts: str, *tie_breaks: str) -> DataFrame:
    """Rows in ascending time order (ties by the given columns), for writing sorted exports.

    A global sort range-partitions the rows; use it at the sink only.
    """
    cols: list[Column] = [F.col(ts).asc()] + [F.col(c).asc() for c in tie_breaks]
    return df.orderBy(*cols)
