"""Connected components of links between integer ids, as joins and grouped minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.storage import stored


def smallest_reachable(links: DataFrame, a: str, b: str) -> DataFrame:
    """For each id in a link, the smallest id that links reach: columns ``node`` and ``root``.

    Each round moves every node to its smallest neighbour, and on to that neighbour's own choice, until no link joins
    two different nodes. The smallest node of a component never moves, so all others end there.
    """
    edges = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b")
    roots = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("to"))
        on = step.select(F.col("node").alias("to"), F.col("to").alias("next"))
        step = stored(step.join(on, "to").select("node", F.least("to", "next").alias("to")), "steps")
        if roots is None:
            roots = step.select("node", F.col("to").alias("root"))
        else:
            onward = step.select(F.col("node").alias("root"), "to")
            roots = roots.join(onward, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
        left, right = step.select(F.col("node").alias("a"), F.col("to").alias("x")), step.select(F.col("node").alias("b"), F.col("to").alias("y"))
        edges = stored(edges.join(left, "a").join(right, "b").where("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "edges")
        if edges.isEmpty():
            return stored(roots, "roots")
