"""Thinning against a brute-force model that visits SKUs one by one."""

from pyspark.sql import functions as F

from verdant.functions.random import keyed_uniform
from verdant.operators.baskets import REMOVAL_CHANCE, thin_skus


def sequential(skus, unpopular, hits):
    current = list(skus)
    for sku in sorted(set(skus)):
        if sku in unpopular and (sku in hits) and len(current) > 1 and sku in current:
            current.remove(sku)
    return current


def test_one_pass_equals_sequential_visits(spark):
    # Small made-up baskets over four SKUs, including repeats and single items.
    import itertools

    lists = [list(p) for n in range(1, 5) for p in itertools.product([1, 2, 3, 4], repeat=n)]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lists)], "id long, skus array<bigint>")
    unpopular = [1, 2, 3, 4]
    draws = df.select("id", F.explode(F.array_distinct("skus")).alias("s")).withColumn(
        "hit", keyed_uniform(3, "remove_sku", F.col("id"), F.col("s")) < F.lit(REMOVAL_CHANCE)
    )
    hits = {}
    for r in draws.collect():
        if r.hit:
            hits.setdefault(r.id, set()).add(r.s)
    out = df.withColumn("_u", F.array(*[F.lit(x) for x in unpopular]).cast("array<bigint>")).select(
        "id", "skus", thin_skus(F.col("skus"), F.col("id"), F.col("_u"), 3).alias("t")
    )
    mismatches = [(r.skus, r.t) for r in out.collect() if r.t != sequential(r.skus, set(unpopular), hits.get(r.id, set()))]
    assert not mismatches, mismatches[:5]
