"""Gap-free 1..N numbering in a global order, without a single-partition window.

A window with no partition key would move every row into one task. Instead
the rows are range-partitioned on the ordering keys (balanced even when many
rows share a time, because the full key is unique), sorted within each
partition and tagged with their partition and position. The per-partition
row counts form a table with one row per partition, so its running sum is
cheap and can be broadcast with a proven size bound. The tagged rows are
written as a Parquet table in the shared folder and read back, which cuts the
lineage: a lost executor rereads stored positions instead of recomputing them,
and the tag is an ordinary column, so how the table is read back does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.session import scratch_path, target_partitions

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def gap_free_ids(df: DataFrame, order_by: list[str | Column], id_col: str, partitions: int | None = None, drop_copies: bool = False) -> DataFrame:
    """Add ``id_col`` numbering the rows 1..N in ``order_by`` order.

    ``order_by`` must identify rows uniquely, so the numbering is a function of
    the data alone. With ``drop_copies``, exact copies of a row count once; they
    meet in one partition anyway, so this takes no shuffle of its own.
    """
    spark = df.sparkSession
    n_parts = partitions or target_partitions(spark)
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    path = scratch_path(spark, f"numbering-{id_col}")
    dealt = df.repartitionByRange(n_parts, *keys)
    (
        (dealt.distinct() if drop_copies else dealt)
        .sortWithinPartitions(*keys)
        .withColumn("_row_tag", F.monotonically_increasing_id())
        .write.parquet(path)
    )
    tagged = spark.read.parquet(path)
    part = F.shiftright(F.col("_row_tag"), _POSITION_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part"), "inner")
    new_id = F.col("_offset") + F.col("_row_tag").bitwiseAND(F.lit(_POSITION_MASK)) + F.lit(1)
    return numbered.withColumn(id_col, new_id.cast("long")).drop("_row_tag", "_part", "_offset")
