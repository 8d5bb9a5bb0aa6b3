"""Gap-free numbering equals a global row_number, whatever the partitioning."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from verdant.operators.numbering import gap_free_ids


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_matches_row_number(spark, parts):
    df = spark.range(0, 500).select((F.col("id") % 13).alias("t"), (F.col("id") * 7919 % 500).alias("k"))
    got = gap_free_ids(df, ["t", "k"], "n", partitions=parts).select("t", "k", "n")
    want = df.withColumn("n", F.row_number().over(Window.orderBy("t", "k")))
    assert sorted(got.collect()) == sorted(want.collect())


def test_descending_keys(spark):
    df = spark.createDataFrame([("a", 3), ("b", 5), ("c", 5), ("d", 1)], "k string, c long")
    out = gap_free_ids(df, [F.col("c").desc(), F.col("k")], "r", partitions=2).orderBy("r").collect()
    assert [r.k for r in out] == ["b", "c", "a", "d"]
