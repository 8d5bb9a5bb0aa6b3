"""Profiling and inspection: column profiles, frequency tables, ranked counts,
equal-width histograms and exact random samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.random import keyed_uniform
from verdant.operators.numbering import gap_free_ids


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """One row per top-level column: name, declared type, non-NULL count and the table's row count.

    One pass computes every count; the wide result is unpivoted into rows.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(df.columns)],
    )
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"_nn{i}").alias("non_null"),
                )
                for i, f in enumerate(df.schema.fields)
            ]
        )
    )
    return counts.select(F.lit(table_name).alias("table_name"), stacked, F.col("_rows").alias("row_count"))


def ranked_counts(df: DataFrame, key: Column | str, count_name: str, rank_name: str = "frequency_rank", tie_break: Column | None = None) -> DataFrame:
    """Frequencies of a column's values with a 1..K rank (most frequent first).

    Ties are broken by ``tie_break`` (default: the value) ascending. The rank
    is assigned by the range-partitioned numbering, so a column with many
    distinct values is never ranked in a single task.
    """
    k = F.col(key) if isinstance(key, str) else key
    counts = df.groupBy(k.alias("_key")).agg(F.count(F.lit(1)).alias(count_name))
    order_tie = tie_break if tie_break is not None else F.col("_key")
    counts = counts.withColumn("_tie", order_tie)
    ranked = gap_free_ids(counts, [F.col(count_name).desc(), F.col("_tie").asc()], rank_name)
    return ranked.withColumn(rank_name, F.col(rank_name).cast("int")).drop("_tie")


def histogram(values: DataFrame, col: str, bins: int, count_name: str) -> DataFrame:
    """Equal-width bins between the minimum and maximum, empty bins included.

    bin_lower = lo + (bin - 1) * w and bin_upper = lo + bin * w with
    w = (hi - lo) / bins; a value v falls in the bin with
    bin_lower <= v < bin_upper, the last bin also taking hi; when lo = hi
    everything is in bin 1. The bounds come from one aggregate and reach the
    rows as scalar subqueries.
    """
    v = F.col(col).cast("double")
    present = values.select(v.alias("_v")).filter(F.col("_v").isNotNull())
    stats = present.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))

    def lower(b: Column) -> Column:
        return lo + (b - F.lit(1)).cast("double") * width

    guess = F.floor(F.try_divide(F.col("_v") - lo, width)) + F.lit(1)
    guess = F.least(F.greatest(F.coalesce(guess, F.lit(1)), F.lit(1)), F.lit(bins))
    # Correct a guess that floating-point division put one bin off.
    fixed = (
        F.when((guess < F.lit(bins)) & (F.col("_v") >= lower(guess + F.lit(1))), guess + F.lit(1))
        .when((guess > F.lit(1)) & (F.col("_v") < lower(guess)), guess - F.lit(1))
        .otherwise(guess)
    )
    assigned = present.select(F.when(width == F.lit(0.0), F.lit(1)).otherwise(fixed).cast("int").alias("bin"))
    counts = assigned.groupBy("bin").agg(F.count(F.lit(1)).alias(count_name))
    spark = values.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = all_bins.join(counts, "bin", "left")
    return out.select(
        "bin",
        lower(F.col("bin")).alias("bin_lower"),
        (lo + F.col("bin").cast("double") * width).alias("bin_upper"),
        F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name),
    ).orderBy("bin")


def sample_exact(df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, repeatable for a seed.

    Each row gets a keyed uniform draw and the n smallest draws win, which
    makes every set of n rows equally likely. Each partition keeps only its
    own n best before the final merge.
    """
    u = keyed_uniform(seed, "sample", key)
    return df.withColumn("_u", u).orderBy("_u", key).limit(n).drop("_u")
